"""Test quality metrics against brute force, and the line model against enumeration and labels."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from meshgauge.llm.chain_crf import ChainCrf
from meshgauge.llm.quality import PRIOR_LINE_MODEL, fit_line_model, score_quality
from meshgauge.llm.queries import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    collect_records,
    with_conflicting_columns,
    split_words,
)
from tests.support.results import executed_plan


def reference_metrics(text):
    words = split_words(text)
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    }


def score_all_labellings(model, features):
    """Return the score of every possible label sequence for one chain."""
    return {
        labels: labels @ features @ model.weights
        + sum(model.transitions[pair] for pair in itertools.pairwise(labels))
        for labels in itertools.product((0, 1), repeat=len(features))
    }


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab#é>  \n\n\r", k=rng.randrange(400))) for _ in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 49),
        generate_prose(rng, 50),
        "\n".join([generate_prose(rng, 90)] * 4000),
    ]
    repeated = [f"w{n}" for n in range(13)]
    texts += [
        " ".join([*repeated, *map(str, range(n_unique)), *repeated])
        for n_unique in (25, 26)
    ]
    for text, row in zip(
        texts, collect_records(score_quality(documents(spark, texts))), strict=True
    ):
        assert row | reference_metrics(text) == row
        assert not (row["kept"] and row["base_failed"])


def test_viterbi_finds_the_best_labelling_of_every_chain():
    rng = np.random.default_rng(2)
    model = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    chains = [rng.normal(size=(length, 3)) for length in (5, 0, 1, 8, 2, 8)]
    chain_scores = [
        score_all_labellings(model, chain) for chain in chains if len(chain)
    ]
    decoded = model.decode(np.vstack(chains), np.cumsum([0, *map(len, chains)]))
    assert decoded.tolist() == [
        label for scores in chain_scores for label in max(scores, key=scores.get)
    ]


def test_training_recovers_true_model_parameters():
    rng = np.random.default_rng(3)
    true_model = ChainCrf(np.array([1.5, -1.0]), np.array([[0.6, -0.6], [-0.6, 0.6]]))
    chains, labels = rng.normal(size=(1500, 4, 2)), []
    for chain in chains:
        scores = score_all_labellings(true_model, chain)
        exp_scores = np.exp(list(scores.values()))
        labels += list(scores)[
            rng.choice(len(exp_scores), p=exp_scores / exp_scores.sum())
        ]
    initial = ChainCrf(np.zeros(2), np.zeros((2, 2)))
    fitted = initial.fitted(
        np.vstack(chains), np.arange(0, 6001, 4), np.array(labels), stiffness=1.0
    )
    assert fitted.weights == pytest.approx(true_model.weights, abs=0.15)
    self_transition_margin = np.trace(fitted.transitions) - np.trace(
        fitted.transitions[::-1]
    )
    assert self_transition_margin == pytest.approx(2.4, abs=0.3)


def test_labels_ambiguous_lines_by_context_and_filters_by_content_ratio(spark):
    rng = random.Random(4)
    menu = ["Home | Shop | About", "News | Jobs | Help"]
    paragraphs = [generate_prose(rng, 40), generate_prose(rng, 40)]
    texts = [
        "\n".join(
            [paragraphs[0], "Quite so then", "", paragraphs[1], "All rights reserved."]
        ),
        "\n".join([menu[0], "Quite so then", menu[1], *paragraphs]),
        "\n".join([paragraphs[0], " | ".join(split_words(generate_prose(rng, 60)))]),
    ]
    scored_rows = collect_records(score_quality(documents(spark, texts)))
    assert [row["boilerplate_lines"] for row in scored_rows] == [[4], [0, 1, 2], [1]]
    assert [row["kept"] for row in scored_rows] == [True, True, False]


def test_fitted_model_matches_held_out_labels(spark, medium_snapshot):
    docs, labels = (
        read_table(spark, medium_snapshot, name) for name in ("documents", "labels")
    )
    model = fit_line_model(docs, labels.where("doc_id % 2 = 0"))
    held_out_df = score_quality(docs, model).join(
        labels.where("doc_id % 2 = 1"), "doc_id"
    )
    keep_rate = (
        held_out_df.where("n_words >= 50").toPandas().groupby("quality")["kept"].mean()
    )
    assert keep_rate[1] >= 0.99 and keep_rate[0] <= 0.05
    text_with_digits = f"{generate_prose(random.Random(6), 60)} {'0123456789' * 6}."
    assert score_quality(documents(spark, [text_with_digits]), model).first().kept


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs = documents(
        spark, [generate_prose(random.Random(5), 60)] * 3, doc_id=[None, 1, 1]
    )
    null_labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    model = fit_line_model(with_conflicting_columns(docs, "label"), null_labels)
    assert model.weights == pytest.approx(PRIOR_LINE_MODEL.weights)

    scored_df = score_quality(with_conflicting_columns(docs, "kept", "N_WORDS"), model)
    assert [(row["n_words"], row["kept"]) for row in collect_records(scored_df)] == [
        (60, True)
    ] * 3
    assert score_quality(documents(spark, [])).isEmpty()


def test_filtering_on_kept_evaluates_udf_once_without_shuffle(spark, small_snapshot):
    docs = read_table(spark, small_snapshot, "documents")
    plan = executed_plan(score_quality(docs).where("kept"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_fitted_model_distinguishes_menus_from_sentence_lists(spark, medium_snapshot):
    tables = (
        read_table(spark, medium_snapshot, name) for name in ("documents", "labels")
    )
    rng = random.Random(7)
    menu = "\n".join(generate_prose(rng, 2).rstrip(".") for _ in range(40))
    sentence_list = "\n".join(
        f"{marker} {generate_prose(rng, 8)}" for marker in "#****>>>"
    )
    scored_df = score_quality(
        documents(spark, [menu, sentence_list]), fit_line_model(*tables)
    )
    assert [
        (row["base_failed"], row["kept"]) for row in collect_records(scored_df)
    ] == [(0, 0), (0, 1)]
