"""Test word splitting, word hashing and batch slicing."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from meshgauge.llm.batches import slice_batch
from meshgauge.llm.words import WordSpans, reduce_sliding_windows
from tests.llm.corpus import split_words

TEXTS = st.lists(st.none() | st.text("ab\x00é😀 \n\u00a0", max_size=40), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_words_and_hashes_match_regex_tokenization(texts):
    words = WordSpans.of(pa.array(["skipped", *texts], pa.string()).slice(1))
    expected = [word for text in texts for word in split_words(text)]
    vocabulary, indices = words.vocabulary()
    assert vocabulary.take(indices).to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(zip(hashes, expected))) == len(vocabulary)


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=30), st.integers(1, 12))
def test_sliding_reductions_cover_each_window_exactly(values, width):
    windows = [tuple(values[i : i + width]) for i in range(len(values) - width + 1)]
    word_hashes = WordSpans.of(pa.array([" ".join(map(str, values))])).hashes()
    hashes = reduce_sliding_windows(word_hashes, width).tolist()
    assert (
        len(set(hashes))
        == len(set(zip(hashes, windows, strict=True)))
        == len(set(windows))
    )
    assert reduce_sliding_windows(np.array(values), width, np.minimum).tolist() == list(
        map(min, windows)
    )


def test_slices_batch_by_byte_size_without_dropping_rows():
    batch = pa.record_batch({"text": ["x" * 4, None, "x" * 50, "x", "x" * 9]})
    parts = [part["text"].to_pylist() for part in slice_batch(batch, 10)]
    assert parts == [["x" * 4, None, "x" * 50], ["x", "x" * 9]]
