"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts: each task pre-aggregates its partition into one
vector per language, and Spark sums the vectors. Feature hashing fixes their length, so model size
is independent of corpus size. Scoring is a single pass with a broadcast log-probability matrix.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshgauge.llm import ragged
from meshgauge.llm.batches import Columns, map_partition, with_computed_columns

UNDETERMINED = "und"

# 2**32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SCORING_SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class NgramConfig:
    """Character n-gram features of length 1 to ``longest``, hashed to ``bits`` bits."""

    longest: int = 4
    bits: int = 18

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a sparse text-by-bucket matrix per n-gram length, as (column indices, row offsets).

        Texts are lowercased, and each run of non-letter ASCII characters is collapsed to one
        space. N-grams that extend past the end of a text are padded with spaces.
        """
        characters, offsets = _normalize_texts(texts)
        ends = offsets[1:]
        hashes = np.zeros(len(characters), np.uint32)
        for length in range(self.longest):
            if length:
                characters = np.roll(characters, -1)
                characters[ends - 1] = ord(" ")
            hashes ^= hashes >> np.uint32(15)
            hashes += characters
            hashes *= _HASH_MULTIPLIER
            yield (hashes >> np.uint32(32 - self.bits)).astype(np.intp), offsets


@dataclass(frozen=True)
class LanguageModel:
    """Sorted languages, with a log prior and a row of log n-gram probabilities for each."""

    ngrams: NgramConfig
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def fit_language_model(
    docs: DataFrame,
    ngrams: NgramConfig = NgramConfig(),
    smoothing: float = 0.1,
    max_languages: int = 256,
) -> LanguageModel:
    """Train on all rows with a non-null ``lang`` and a letter in ``text``, including duplicates.

    Raises:
        ValueError: If there are more than ``max_languages`` languages. This limits the size of
            the collected and broadcast matrix: one megabyte per language by default.
    """
    labelled = docs.select("lang", "text").filter("lang IS NOT NULL")
    lang_rows = labelled.select("lang").distinct().limit(max_languages + 1).collect()
    if len(lang_rows) > max_languages:
        raise ValueError(f"more than {max_languages} languages")
    languages = sorted(row.lang for row in lang_rows)

    # An extra column after the hash buckets stores each language's document count.
    counts = np.zeros((len(languages), (1 << ngrams.bits) + 1))
    totals = (
        map_partition(
            labelled, partial(_count, ngrams, languages), "cell long, count long"
        )
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    observed_langs = np.flatnonzero(counts[:, -1])
    smoothed = counts[observed_langs, :-1] + smoothing
    doc_counts = counts[observed_langs, -1]
    return LanguageModel(
        ngrams,
        [languages[i] for i in observed_langs],
        np.log(doc_counts / doc_counts.sum()),
        np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).astype(np.float32),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each full ``text``, and its ``score``.

    The score is the posterior probability; ties go to the language that sorts first. Null texts
    and texts without letters get ``und`` and 0, as do all texts if the model has no languages.
    Rows are scored independently, and existing columns with the same names are replaced.
    """
    log_probs_bc = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)
    ngrams = model.ngrams
    log_priors = model.log_priors
    labels = np.array([*model.languages, UNDETERMINED], object)

    def predict(texts: pa.Array) -> Columns:
        label_idx = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        has_letter = _has_letter(texts)
        if len(log_priors) and has_letter.any():
            log_joint = np.repeat(log_priors[:, None], has_letter.sum(), axis=1)
            for buckets, offsets in ngrams.of(texts.filter(has_letter)):
                log_joint += [
                    ragged.sums(row.take(buckets), offsets)
                    for row in log_probs_bc.value
                ]
            label_idx[has_letter] = log_joint.argmax(axis=0)
            score[has_letter] = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(
                axis=0
            )
        return {"lang_pred": labels[label_idx], "score": score}

    return with_computed_columns(
        docs, ["text"], predict, "lang_pred string, score double", _SCORING_SLICE_BYTES
    )


def _count(
    ngrams: NgramConfig, languages: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    width = (1 << ngrams.bits) + 1
    totals = defaultdict(partial(np.zeros, width, np.int64))
    for batch in batches:
        langs, texts = batch.filter(_has_letter(batch["text"])).columns
        for lang in langs.unique():
            lang_texts = texts.filter(pc.equal(langs, lang))
            counts = totals[lang.as_py()]
            counts[-1] += len(lang_texts)
            for buckets, _ in ngrams.of(lang_texts):
                np.add.at(counts, buckets, 1)
    for lang, counts in totals.items():
        nonzero_idx = np.flatnonzero(counts)
        yield {
            "cell": languages.index(lang) * width + nonzero_idx,
            "count": counts[nonzero_idx],
        }


def _has_letter(texts: pa.Array) -> np.ndarray:
    return np.asarray(pc.match_substring_regex(texts, r"\pL").fill_null(False))


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return normalized code points and offsets of non-empty texts, each with a leading space."""
    lowered = pc.binary_replace_slice(pc.utf8_lower(texts), 0, 0, " ")
    data, _ = ragged.flat_bytes(lowered)
    translation_table = bytes(
        b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)
    )
    utf32_bytes = (
        data.tobytes().translate(translation_table).decode().encode("utf-32-le")
    )
    characters = np.frombuffer(utf32_bytes, "<u4")
    offsets = ragged.lengths_to_offsets(pc.utf8_length(lowered).to_numpy())
    is_extra_space = characters == ord(" ")
    is_extra_space[1:] &= is_extra_space[:-1].copy()
    is_extra_space[offsets[:-1]] = False
    return characters[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )
