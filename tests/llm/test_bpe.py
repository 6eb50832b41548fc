"""Test BPE encoding and decoding against the ``tokenizers`` library."""

import itertools
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meshgauge.llm import bpe
from meshgauge.llm.merges import MergeRules
from meshgauge.llm.queries import load_standard_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    collect_records,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"' '  \n\t\x1c\x85\u00a0\u3000stredvmlS9²!é語😀\u0301",
    "<|endoftext|>",
    "<|endof",
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_standard_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


@pytest.fixture(scope="module")
def assert_encoded_alike(vocabulary, library):
    encoder = bpe.Encoder(vocabulary)

    def check(texts):
        actual = encoder.encode(pa.array(texts, pa.string()))["tokens"].to_pylist()
        for text, tokens in zip(texts, actual, strict=True):
            assert (
                unpack_token_ids(tokens)
                == library.encode(text, add_special_tokens=False).ids
            )

    return check


def unpack_token_ids(tokens):
    return np.frombuffer(tokens, "<u4").tolist()


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join))
)
def test_encode_matches_reference_for_arbitrary_texts(assert_encoded_alike, texts):
    assert_encoded_alike(texts)


def test_encodes_mixed_fragments_and_sampled_code_points(assert_encoded_alike):
    rng = random.Random(1)
    assert_encoded_alike(
        ["".join(rng.choices(FRAGMENTS, k=n % 12)) for n in range(9000)]
    )
    code_points = [*range(0, 0xD800, 7), *range(0xE000, 0x32000, 7)]
    assert_encoded_alike(
        [f"a{chr(code_point)}1 {chr(code_point)}!" for code_point in code_points]
    )


def test_encodes_long_words_and_repeated_characters(assert_encoded_alike):
    rng = random.Random(2)
    runs = [
        character * length
        for character in "a-= 0é"
        for length in (2, 3, 63, 64, 65, 1001)
    ]
    assert_encoded_alike([*runs, "".join(rng.choices("etaoinshr", k=100_000))])


def test_token_pair_is_compatible_iff_it_reencodes_to_itself(vocabulary, library):
    rules = MergeRules(*vocabulary.merges.T.astype(np.int64), len(vocabulary.tokens))
    tie_ids = [
        library.token_to_id(token)
        for token in ("a", "aa", "aaa", "aaaa", "-", "--", "---")
    ]
    pairs = list(
        itertools.product(
            [*tie_ids, *random.Random(3).sample(range(9000), 150)], repeat=2
        )
    )
    expected = [
        tuple(
            token.id
            for token in library.model.tokenize("".join(map(library.id_to_token, pair)))
        )
        == pair
        for pair in pairs
    ]
    assert rules.compatible(*np.array(pairs).T).tolist() == expected
    assert 100 < sum(expected) < len(pairs) - 100


def test_round_trip_with_edge_cases_and_conflicting_columns(spark, vocabulary, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "a <|endoftext|> b",
        generate_prose(random.Random(4), 50_000),
    ] * 2
    docs = with_conflicting_columns(documents(spark, texts), "tokens", "decoded")
    result = collect_records(bpe.decode(bpe.encode(docs, vocabulary), vocabulary))
    for text, row in zip(texts, result, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (unpack_token_ids(row["tokens"]), row["n_tokens"]) == (ids, len(ids))
        assert row["decoded"] == (text or "")
    assert bpe.decode(
        bpe.encode(documents(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_decode_matches_reference_for_invalid_utf8_and_unknown_ids(
    spark, vocabulary, library
):
    rng = random.Random(5)
    id_lists = [rng.choices([*range(90, 260), 50_256, 99_999], k=6) for _ in range(300)]
    rows = [(n, np.array(ids, "<u4").tobytes()) for n, ids in enumerate(id_lists)] + [
        (300, None)
    ]
    decoded = bpe.decode(
        spark.createDataFrame(rows, "doc_id long, tokens binary"), vocabulary
    )
    expected = [
        library.decode(ids, skip_special_tokens=False) for ids in [*id_lists, []]
    ]
    assert [row["decoded"] for row in collect_records(decoded)] == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="plain byte-level"):
        bpe.Vocabulary.from_file(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
