"""Test language identification against a naive Bayes reference and on held-out data."""

import math
import re
from collections import Counter

import pytest

from meshgauge.llm import queries
from meshgauge.llm.language import NgramConfig, fit_language_model, identify_languages
from tests.llm.corpus import documents, collect_records, with_conflicting_columns

EXAMPLES = [
    ("en", "The weather is nice, they think."),
    ("en", "What is this thing?"),
    ("de", "Das Wetter ist schön, denken sie."),
    ("ru", "Погода хорошая."),
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [*EXAMPLES, (None, "unlabelled"), ("fr", None), ("es", "123")]
    docs = documents(spark, [text for _, text in rows], lang=[lang for lang, _ in rows])
    return fit_language_model(
        with_conflicting_columns(docs, "cell", "count"), NgramConfig(longest=2)
    )


def extract_ngrams(text):
    normalized = re.sub(r"[\x00-\x60\x7b-\x7f]+", " ", " " + text.lower())
    return [
        (normalized + " ")[i : i + n] for n in (1, 2) for i in range(len(normalized))
    ]


def test_scores_match_naive_bayes_posteriors(spark, model):
    texts = ["i", "E", "is", "sie!", "ö", "Да"]
    for text, row in zip(
        texts, collect_records(identify_languages(documents(spark, texts), model))
    ):
        scores = {}
        for lang, n_documents in Counter(lang for lang, _ in EXAMPLES).items():
            counts = Counter(
                g
                for label, example in EXAMPLES
                if label == lang
                for g in extract_ngrams(example)
            )
            likelihoods = [
                (counts[g] + 0.1) / (counts.total() + 0.1 * 2**18)
                for g in extract_ngrams(text)
            ]
            scores[lang] = n_documents * math.prod(likelihoods)
        assert row["lang_pred"] == max(scores, key=scores.get)
        assert row["score"] == pytest.approx(
            max(scores.values()) / sum(scores.values()), abs=1e-4
        )


def test_handles_non_alphabetic_and_long_texts_duplicates_and_conflicting_columns(
    spark, model
):
    assert model.languages == ["de", "en", "ru"]
    texts = [
        None,
        "",
        "12 ?! 😀",
        "the thing " * 50_000 + "schön denken " * 150_000,
        "что",
        "что",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, doc_id=[0, 1, 2, 3, 4, 4]), "score", "lang"
    )
    actual = [
        (row["lang_pred"], row["score"])
        for row in collect_records(identify_languages(docs, model))
    ]
    assert actual[:4] == [("und", 0), ("und", 0), ("und", 0), ("de", 1)]
    assert actual[4] == actual[5] and actual[4][0] == "ru"
    assert identify_languages(docs.limit(0), model).isEmpty()


def test_model_without_training_data_predicts_undetermined(spark):
    empty_model = fit_language_model(documents(spark, []))
    assert (
        identify_languages(documents(spark, ["words"]), empty_model).first().lang_pred
        == "und"
    )


def test_rejects_too_many_languages_for_broadcast_matrix(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_model(documents(spark, "xyz", lang=list("xyz")), max_languages=2)


def test_held_out_accuracy(spark, medium_snapshot):
    docs = queries.read_table(spark, medium_snapshot, "documents").select(
        "doc_id", "lang"
    )
    held_out = queries.document_languages(spark, medium_snapshot).where("held_out")
    predictions = held_out.join(docs, "doc_id").toPandas()
    assert 200 < len(predictions) < 300
    assert (predictions.lang == predictions.lang_pred).mean() >= 0.97
