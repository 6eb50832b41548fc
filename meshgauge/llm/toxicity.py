"""Toxicity scoring with gradient-boosted trees on dense features and isotonic calibration.

No fixed word list covers every language and community, so a lexicon is first learned from the
labelled sample. A lexicon overfits its own training texts, which would make the trees rely on it
too heavily. To avoid this target leakage, the sample is split into folds and each training text
is featurized with an out-of-fold lexicon. One fold is also held out from tree training and used
for calibration.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshgauge.llm import ragged
from meshgauge.llm.batches import Columns, map_slices, with_computed_columns
from meshgauge.llm.columns import unique_name
from meshgauge.llm.sampling import sample_labelled_docs
from meshgauge.llm.toxic_features import (
    FEATURES,
    compute_dense_features,
    normalize_words,
    extract_terms,
)
from meshgauge.llm.words import WordSpans
from meshgauge.session import ScratchTables, parallelism

Lexicon = Mapping[str, float]

_NUM_FOLDS = 4
# Cap each term's count per text so that a single text cannot put a term in the lexicon.
_MAX_TERM_COUNT_PER_TEXT = 4
# Minimum ratio of a term's occurrences per toxic text to its occurrences per clean text.
_MIN_RATE_RATIO = 8
# Calibration is a step function. Blending in the raw score preserves the ranking within a step.
_RAW_SCORE_WEIGHT = 0.02

_VECTOR, _CHANCES, _RAW, _CALIBRATED = (unique_name() for _ in range(4))


@dataclass(frozen=True)
class ToxicityModel:
    """Model fitted by :func:`fit_toxicity_model`. Without trees, all texts score ``base_rate``."""

    base_rate: float
    lexicon: Lexicon
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_terms: int = 1000,
    n_trees: int = 20,
) -> ToxicityModel:
    """Fit a model on the documents whose ``labels.toxic`` is 0 or 1, deduplicated by text.

    No trees are trained if the sample has fewer than two classes. Calibration is skipped unless
    both classes appear in the calibration fold and in the remaining training data.

    Args:
        max_documents: Maximum number of labelled documents to sample.
        max_terms: Maximum number of terms in the lexicon.
    """
    spark = docs.sparkSession
    with ScratchTables(spark) as scratch:
        fold = F.pmod(F.hash("text"), F.lit(_NUM_FOLDS)).alias("fold")
        sample = scratch.save(
            sample_labelled_docs(docs, labels, "toxic", max_documents)
            .select("text", "label", fold)
            .repartition(min(parallelism(spark), 16))
        )
        class_counts = np.zeros((_NUM_FOLDS, 2))
        for row in sample.groupBy("fold", "label").count().collect():
            class_counts[row.fold, row.label] = row["count"]
        base_rate = float(class_counts[:, 1].sum() / max(class_counts.sum(), 1))
        if not class_counts.sum(axis=0).all():
            return ToxicityModel(base_rate, {})

        lexicon, out_of_fold_lexicons = _learn_lexicons(sample, class_counts, max_terms)
        features_df = _with_features(sample, out_of_fold_lexicons, F.col("fold"))
        features_df = scratch.save(features_df.select("label", "fold", _VECTOR))
        # The sample is bounded, so sort it in one partition to break split ties deterministically.
        features_df = features_df.coalesce(1).sortWithinPartitions(
            "fold", "label", _VECTOR
        )
        can_calibrate = class_counts[0].all() and class_counts[1:].sum(axis=0).all()
        classifier = GBTClassifier(
            featuresCol=_VECTOR,
            maxIter=n_trees,
            maxDepth=3,
            stepSize=0.2,
            maxBins=128,
            seed=0,
        )
        trees = classifier.fit(
            features_df.filter("fold > 0") if can_calibrate else features_df
        )
        trees.setProbabilityCol(_CHANCES).setRawPredictionCol("").setPredictionCol("")
        if not can_calibrate:
            return ToxicityModel(base_rate, lexicon, trees)
        isotonic = IsotonicRegression(featuresCol=_RAW, predictionCol=_CALIBRATED)
        calibration = isotonic.fit(
            _with_raw_score(features_df.filter("fold = 0"), trees)
        )
        return ToxicityModel(base_rate, lexicon, trees, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, the probability that each ``text`` as a whole is toxic.

    Null text is treated as empty, with all features 0. Rows are scored independently in a
    single pass without a shuffle.
    """
    if model.trees is None:
        return docs.withColumn("score", F.lit(model.base_rate))
    scored = _with_raw_score(
        _with_features(docs, [model.lexicon], F.lit(0)), model.trees
    )
    score = F.col(_RAW)
    if model.calibration is not None:
        scored = model.calibration.transform(scored)
        score = (1 - _RAW_SCORE_WEIGHT) * F.col(_CALIBRATED) + _RAW_SCORE_WEIGHT * score
    return scored.withColumn("score", score).drop(_VECTOR, _CHANCES, _RAW, _CALIBRATED)


def _with_raw_score(features_df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(features_df).withColumn(
        _RAW, vector_to_array(F.col(_CHANCES))[1]
    )


def _with_features(
    docs: DataFrame, lexicons: Sequence[Lexicon], lexicon_index: Column
) -> DataFrame:
    """Add each text's feature vector, computed with the lexicon at ``lexicon_index``."""
    col_name = _VECTOR

    def featurize(texts: pa.Array, lexicon_indices: pa.Array) -> Columns:
        features = np.zeros((len(texts), len(FEATURES)))
        for index, lexicon in enumerate(lexicons):
            mask = lexicon_indices.to_numpy() == index
            features[mask] = compute_dense_features(texts.filter(mask), lexicon)
        return {
            col_name: pa.FixedSizeListArray.from_arrays(features.ravel(), len(FEATURES))
        }

    features_df = with_computed_columns(
        docs, ["text", lexicon_index], featurize, f"{col_name} array<double>"
    )
    return features_df.withColumn(col_name, array_to_vector(F.col(col_name)))


def _learn_lexicons(
    sample: DataFrame, class_counts: np.ndarray, max_terms: int
) -> tuple[Lexicon, list[Lexicon]]:
    """Return the full-sample lexicon and an out-of-fold lexicon for each fold."""
    count_cols = [
        f"uses_{fold}_{label}" for fold in range(_NUM_FOLDS) for label in range(2)
    ]
    schema = ", ".join(["term string", *(f"{name} long" for name in count_cols)])
    clean_count, toxic_count = (
        sum(map(F.col, count_cols[label::2])) for label in range(2)
    )
    n_clean, n_toxic = class_counts.sum(axis=0).tolist()
    candidates = (
        map_slices(sample, partial(_count_terms, count_cols), schema)
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .filter(toxic_count / n_toxic > _MIN_RATE_RATIO / 2 * clean_count / n_clean)
        .orderBy(toxic_count.desc(), "term")
        .limit(max_terms)
        .collect()
    )
    terms = [row.term for row in candidates]
    term_counts = np.array([row[1:] for row in candidates]).reshape(-1, _NUM_FOLDS, 2)

    def build_lexicon(fold_mask: np.ndarray) -> Lexicon:
        """Weight terms by their rate per toxic text times the log toxic-to-clean rate ratio."""
        clean_counts, toxic_counts = term_counts[:, fold_mask].sum(axis=1).T
        n_clean_texts, n_toxic_texts = np.maximum(
            class_counts[fold_mask].sum(axis=0), 1
        )
        rate = toxic_counts / n_toxic_texts
        ratio = rate * n_clean_texts / (clean_counts + 1)
        selected = np.flatnonzero(
            (ratio >= _MIN_RATE_RATIO) & (toxic_counts > _MAX_TERM_COUNT_PER_TEXT)
        )
        return {terms[i]: float(rate[i] * np.log(ratio[i])) for i in selected}

    return build_lexicon(np.ones(_NUM_FOLDS, bool)), list(
        map(build_lexicon, ~np.eye(_NUM_FOLDS, dtype=bool))
    )


def _count_terms(
    count_cols: list[str], texts: pa.Array, labels: pa.Array, folds: pa.Array
) -> Columns:
    """Count term occurrences in a batch, capped per text, with one column per fold and label."""
    words = WordSpans.of(texts)
    vocabulary, word_ids = words.vocabulary()
    terms, word_positions = extract_terms(normalize_words(vocabulary)[0].take(word_ids))
    encoded = terms.dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    text_ids = ragged.owners(words.offsets)[word_positions]
    pair_keys, pair_counts = np.unique(
        len(texts) * term_ids + text_ids, return_counts=True
    )
    term_ids, text_ids = np.divmod(pair_keys, len(texts))
    term_counts = np.zeros((len(count_cols), len(encoded.dictionary)), np.int64)
    col_indices = 2 * folds.to_numpy() + labels.to_numpy()
    np.add.at(
        term_counts,
        (col_indices[text_ids], term_ids),
        np.minimum(pair_counts, _MAX_TERM_COUNT_PER_TEXT),
    )
    return {"term": encoded.dictionary, **dict(zip(count_cols, term_counts))}
