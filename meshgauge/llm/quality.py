"""Quality filtering: label lines as content or boilerplate and keep documents with enough content.

A conditional random field labels a document's lines as a sequence, so the same short line can be
content within prose and boilerplate within a menu. Scoring takes a single pass with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshgauge.llm import ragged
from meshgauge.llm.batches import Columns, map_slices, with_computed_columns
from meshgauge.llm.chain_crf import ChainCrf
from meshgauge.llm.sampling import sample_labelled_docs
from meshgauge.llm.words import WordSpans, combine, reduce_sliding_windows

SYMBOLS = b"#*$%&|<>"
# As a standalone character at the start of a line, these mark a heading, list item or blockquote.
_LINE_MARKERS = b"#*>"

# Common phrases in legal, consent and account notices.
_NOTICE_PATTERN = (
    r"all rights reserved|(licensed|released) under|copyright|©|privacy policy|cookies"
    r"|terms of (use|service)|enable javascript|subscribe|sign (in|up)|log in|click here|read more"
)

# Feature weights before training; positive values indicate content. Rates range from 0 to 1.
_PRIOR_WEIGHTS = {
    "bias": -1.5,
    "log_words": 1.0,
    "ends_sentence": 1.0,
    "symbols_per_word": -12.0,
    "exclamations_per_word": -6.0,
    "capital_share": -5.0,
    "digit_excess": -15.0,
    "repeat_share": -3.0,
    "stutter_share": -6.0,
    "is_duplicate": -2.0,
    "is_notice": -4.0,
    "is_menu_item": -4.0,
    "is_paragraph": 1.0,
}
PRIOR_LINE_MODEL = ChainCrf(np.array([*_PRIOR_WEIGHTS.values()]), 0.7 * np.eye(2))

_REPEAT_NGRAM_SIZE = 3
_MAX_NOTICE_WORDS = 25
_MAX_LABEL_WORDS = 3
# Prose containing dates, phone numbers or keys can reach this fraction of digits.
_DIGIT_SHARE_OF_PROSE = 0.3
# During training, a short line found in at least this many distinct sampled texts is a template.
_TEMPLATE_TEXTS = 4

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "content_share double, boilerplate_lines array<int>"
)


@dataclass(frozen=True)
class QualityRules:
    """The thresholds that a document must meet."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5


def score_quality(
    docs: DataFrame,
    model: ChainCrf = PRIOR_LINE_MODEL,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality metrics and filter flags for ``text``, overwriting columns with the same names.

    Each row is scored independently, so duplicate rows get the same result. A null, empty or blank
    text scores zero on all metrics and is not kept.

    Returns:
        The input rows with ``n_words``; ``word_chars``, the number of code points in words;
        ``n_symbols``, the number of :data:`SYMBOLS` characters; ``n_dup_lines``, the number of
        non-blank lines that duplicate an earlier line; ``n_repeat_words``, the number of words in
        trigrams repeated within the text; ``content_share``, the fraction of ``word_chars`` in
        content lines; ``boilerplate_lines``, as zero-based line numbers; ``base_failed``, true if
        the text is too short or too repetitive; and ``kept``, true if it passes the base rules
        and meets the minimum content share.
    """
    too_short = F.col("n_words") < rules.min_words
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    has_enough_content = F.col("content_share") >= rules.min_content_share
    return (
        with_computed_columns(
            docs, ["text"], partial(_compute_metrics, model), _METRICS_SCHEMA
        )
        .withColumn("base_failed", too_short | too_repetitive)
        .withColumn("kept", ~F.col("base_failed") & has_enough_content)
    )


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 3000,
    max_lines: int = 50_000,
) -> ChainCrf:
    """Fine-tune the prior line model on documents labelled by ``labels.quality``.

    Line labels are derived from document labels: all lines of a low-quality document are
    boilerplate, and those of a high-quality one are content, except for duplicates, notices, menus
    and templates. If there are no labelled documents, the prior model is returned.

    Args:
        max_documents: The maximum number of labelled documents to sample.
        max_lines: The maximum number of sampled lines whose features are collected for fitting.
    """
    sample = sample_labelled_docs(docs, labels, "quality", max_documents)
    lines = (
        map_slices(
            sample.select("text", "label", F.xxhash64("text", "label")),
            _training_lines,
            "chain long, number int, good boolean, wording long, features array<double>",
        )
        .orderBy("chain", "number")
        .limit(max_lines)
        .toArrow()
    )
    features = (
        pc.list_flatten(lines["features"]).to_numpy().reshape(-1, len(_PRIOR_WEIGHTS))
    )
    lines_pdf = lines.drop_columns("features").to_pandas()
    lines_pdf[list(_PRIOR_WEIGHTS)] = features
    is_frequent = (
        lines_pdf.groupby("wording")["chain"].transform("nunique") >= _TEMPLATE_TEXTS
    )
    is_template = is_frequent & (lines_pdf["log_words"] <= np.log(_MAX_NOTICE_WORDS))
    is_boilerplate = lines_pdf[["is_duplicate", "is_notice", "is_menu_item"]].any(
        axis=1
    )
    is_content = lines_pdf["good"] & ~is_template & ~is_boilerplate
    offsets = ragged.run_offsets(lines_pdf["chain"].to_numpy())
    return PRIOR_LINE_MODEL.fitted(
        features, offsets, is_content.to_numpy(np.int64), stiffness=2.0
    )


class _Lines:
    """The non-blank lines in a batch of texts, with per-line counts and features."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = words = WordSpans.of(texts)
        breaks = np.union1d(
            np.flatnonzero(words.data == ord("\n")) + 1, words.byte_offsets
        )
        first_words = np.searchsorted(words.starts, breaks)
        non_blank_idx = np.flatnonzero(np.diff(first_words))
        starts = breaks[non_blank_idx]
        ends = breaks[non_blank_idx + 1]
        ends -= words.data[ends - 1] == ord("\n")

        self.offsets = np.searchsorted(starts, words.byte_offsets)
        self.text = ragged.owners(self.offsets)
        self.number = (
            non_blank_idx - np.searchsorted(breaks, words.byte_offsets)[self.text]
        )
        self.word_offsets = np.append(first_words[non_blank_idx], len(words))
        self._byte_offsets = np.append(starts, len(words.data))
        bounds = np.append(np.column_stack([starts, ends]).ravel(), len(words.data))
        self.strings = ragged.binary_array(words.data, bounds).take(
            2 * np.arange(len(starts))
        )

        self.n_words = np.diff(self.word_offsets)
        word_bytes = ragged.sums(words.ends - words.starts, self.word_offsets)
        self.chars = word_bytes - self._count((words.data & 0xC0) == 0x80)
        self.symbols = self._count(
            np.logical_or.reduce([words.data == s for s in SYMBOLS])
        )
        line_codes = self.strings.dictionary_encode().indices.to_numpy()
        self.is_duplicate = pd.Index(self.text * len(starts) + line_codes).duplicated()
        self._hashes = words.hashes()
        self.repeat_words = ragged.sums(self._in_repeated_window(), self.word_offsets)

    def features(self) -> np.ndarray:
        data = self.words.data
        repeats_previous = np.zeros(len(self.words), bool)
        repeats_previous[1:] = self._hashes[1:] == self._hashes[:-1]
        repeats_previous[self.word_offsets[:-1]] = False
        last_byte = data[self.words.ends[self.word_offsets[1:] - 1] - 1]
        n_digits = self._count((data >= ord("0")) & (data <= ord("9")))
        ends_sentence = np.isin(last_byte, list(b".?!\"'"))
        features_by_name = {
            "bias": np.ones(len(self.text)),
            "log_words": np.log(self.n_words),
            "ends_sentence": ends_sentence,
            "symbols_per_word": np.minimum(
                (self.symbols - self._has_marker()) / self.n_words, 1
            ),
            "exclamations_per_word": np.minimum(
                self._count(data == ord("!")) / self.n_words, 1
            ),
            "capital_share": self._count((data >= ord("A")) & (data <= ord("Z")))
            / self.chars,
            "digit_excess": np.maximum(
                n_digits / self.chars - _DIGIT_SHARE_OF_PROSE, 0
            ),
            "repeat_share": self.repeat_words / self.n_words,
            "stutter_share": ragged.sums(repeats_previous, self.word_offsets)
            / self.n_words,
            "is_duplicate": self.is_duplicate,
            "is_notice": self._is_notice(),
            "is_menu_item": self._in_runs(
                (self.n_words <= _MAX_LABEL_WORDS) & ~ends_sentence
            ),
            "is_paragraph": self.n_words > _MAX_NOTICE_WORDS,
        }
        return np.column_stack([features_by_name[name] for name in _PRIOR_WEIGHTS])

    def wording_hashes(self) -> np.ndarray:
        return ragged.sums(self._hashes.view(np.int64), self.word_offsets)

    def _count(self, byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), self._byte_offsets))

    def _has_marker(self) -> np.ndarray:
        first_word = self.word_offsets[:-1]
        start = self.words.starts[first_word]
        end = self.words.ends[first_word]
        return (end - start == 1) & np.isin(self.words.data[start], list(_LINE_MARKERS))

    def _in_runs(self, line_mask: np.ndarray, min_length: int = 3) -> np.ndarray:
        """Flag lines in runs of at least ``min_length`` consecutive true values within a text."""
        run_lengths = np.diff(ragged.run_offsets(line_mask, self.text))
        return line_mask & np.repeat(run_lengths >= min_length, run_lengths)

    def _in_repeated_window(self) -> np.ndarray:
        starts = self.words.window_starts(_REPEAT_NGRAM_SIZE)
        text_idx = ragged.owners(self.words.offsets)[starts]
        ngram_keys = combine(
            reduce_sliding_windows(self._hashes, _REPEAT_NGRAM_SIZE)[starts],
            text_idx.view(np.uint64),
        )
        repeat_starts = starts[pd.Index(ngram_keys).duplicated(keep=False)]
        return ragged.covered(
            repeat_starts, repeat_starts + _REPEAT_NGRAM_SIZE, len(self.words)
        )

    def _is_notice(self) -> np.ndarray:
        is_notice = self.n_words <= _MAX_NOTICE_WORDS
        short_lines = self.strings.filter(is_notice).view(pa.large_string())
        matches = pc.match_substring_regex(
            short_lines, _NOTICE_PATTERN, ignore_case=True
        )
        is_notice[is_notice] = matches.to_numpy(zero_copy_only=False)
        return is_notice


def _compute_metrics(model: ChainCrf, texts: pa.Array) -> Columns:
    lines = _Lines(texts)
    is_content = model.decode(lines.features(), lines.offsets)
    sum_per_text = partial(ragged.sums, offsets=lines.offsets)
    word_chars = sum_per_text(lines.chars)
    return {
        "n_words": lines.words.counts,
        "word_chars": word_chars,
        "n_symbols": sum_per_text(lines.symbols),
        "n_dup_lines": sum_per_text(lines.is_duplicate),
        "n_repeat_words": sum_per_text(lines.repeat_words),
        "content_share": sum_per_text(lines.chars * is_content)
        / np.maximum(word_chars, 1),
        "boilerplate_lines": pa.LargeListArray.from_arrays(
            ragged.lengths_to_offsets(sum_per_text(~is_content)),
            lines.number[~is_content],
        ),
    }


def _training_lines(texts: pa.Array, labels: pa.Array, chain_ids: pa.Array) -> Columns:
    lines = _Lines(texts)
    features = lines.features()
    return {
        "chain": chain_ids.take(lines.text),
        "number": lines.number,
        "good": labels.take(lines.text),
        "wording": lines.wording_hashes(),
        "features": pa.FixedSizeListArray.from_arrays(
            features.ravel(), features.shape[1]
        ),
    }
