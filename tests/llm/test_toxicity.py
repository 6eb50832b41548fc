"""Test hand-computed toxicity features and held-out accuracy. The insults are synthetic examples."""

import random

import pyarrow as pa
import pytest

from meshgauge.llm import queries
from meshgauge.llm.toxic_features import FEATURES, compute_dense_features
from meshgauge.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    collect_records,
    with_conflicting_columns,
)


def compute_feature_dicts(*texts, lexicon=None):
    matrix = compute_dense_features(pa.array(texts, pa.string()), lexicon or {})
    return [dict(zip(FEATURES, row)) for row in matrix]


def labels(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "doc_id long, toxic int")


def test_detects_obfuscated_insults_near_second_person_pronouns():
    abusive, distant, next_doc = compute_feature_dicts(
        "YOU 1d10t, s.c.u.m!!", "idiot a b c d e you", "idiot"
    )
    assert (
        abusive["insult_density"]
        == abusive["obfuscated_abuse"]
        == abusive["obfuscation"]
        == 2 / 3
    )
    assert (abusive["second_person_proximity"], abusive["second_person_density"]) == (
        2 / 3,
        1 / 3,
    )
    assert (abusive["capitals"], abusive["exclamations"], abusive["punctuation"]) == (
        0.15,
        0.1,
        0.3,
    )
    assert (
        distant["second_person_proximity"] == next_doc["second_person_proximity"] == 0
    )


def test_lexicon_terms_match_word_prefixes():
    (row,) = compute_feature_dicts(
        "Zorgling zorg, azorg oaf oafs", lexicon={"zorg": 2.0, "oaf ": 0.1}
    )
    assert (row["tier_0_density"], row["tier_2_density"]) == (3 / 5, 2 / 5)
    assert (row["top_weight"], row["distinct_terms"]) == (2.0, 2)
    assert all(not any(row.values()) for row in compute_feature_dicts(None, "", " "))


def test_learns_out_of_lexicon_abuse_and_scores_edge_cases(spark):
    def generate_text(toxic, n_words=80):
        abuse = [
            "zorg" + suffix for suffix in generate_words(rng, toxic * n_words // 25)
        ]
        return " ".join(generate_words(rng, n_words) + abuse)

    rng = random.Random(1)
    is_toxic = [int(n % 5 == 0) for n in range(300)]
    docs = with_conflicting_columns(
        documents(spark, [*map(generate_text, is_toxic), None, "x"]), "label", "fold"
    )
    model = fit_toxicity_model(docs, labels(spark, [*is_toxic, 1, None]), n_trees=5)

    texts = [
        generate_text(1),
        generate_text(1, 300_000),
        generate_text(0),
        *EDGE_CASE_TEXTS,
    ]
    conflicting_columns = ("score", "features", "probability", "prediction")
    unseen_df = with_conflicting_columns(
        documents(spark, texts * 2), *conflicting_columns
    )
    scored_df = score_toxicity(unseen_df, model)
    scores = [row["score"] for row in collect_records(scored_df)]
    assert (
        scored_df.columns == unseen_df.columns
        and scores[: len(texts)] == scores[len(texts) :]
    )
    assert 0.9 < min(scores[:2]) <= 1 and 0 <= max(scores[2 : len(texts)]) < 0.1
    assert score_toxicity(unseen_df.limit(0), model).isEmpty()


@pytest.mark.parametrize(
    ("known", "scores"), [([], [0, 0]), ([1, 1], [1, 1]), ([0, 1], [0, 1])]
)
def test_scores_documents_with_few_or_no_labels(spark, known, scores):
    docs = documents(spark, ["good day", "you idiot"])
    model = fit_toxicity_model(docs, labels(spark, known), n_trees=2)
    assert [
        round(row["score"]) for row in collect_records(score_toxicity(docs, model))
    ] == scores


def test_held_out_accuracy_and_calibration(spark, large_snapshot):
    scored_df = queries.document_toxicity(spark, large_snapshot).where("held_out")
    rows = scored_df.join(
        queries.read_table(spark, large_snapshot, "labels"), "doc_id"
    ).toPandas()
    true_positives = (rows.predicted & rows.toxic).sum()
    assert 2 * true_positives / (rows.predicted.sum() + rows.toxic.sum()) >= 0.9
    assert ((rows.score - rows.toxic) ** 2).mean() <= 0.02
