"""Test substring deduplication against a brute-force lookup of every window."""

import random

import pytest

from meshgauge.llm import queries
from meshgauge.llm.substrings import SubstringDedupConfig, remove_duplicate_substrings
from meshgauge.plain_sql import resolve_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    collect_records,
    with_conflicting_columns,
    split_words,
)
from tests.support.results import assert_same_rows, run_sql


def assert_matches_reference(spark, texts, config):
    seen_windows, width = set(), config.min_words
    result = collect_records(
        remove_duplicate_substrings(documents(spark, texts), config)
    )
    for text, row in zip(texts, result, strict=True):
        words = split_words(text)
        windows = [
            hash(tuple(words[i : i + width])) for i in range(len(words) - width + 1)
        ]
        starts = [i for i, window in enumerate(windows) if window in seen_windows]
        removed = {start + n for start in starts for n in range(width)}
        seen_windows.update(windows)
        assert split_words(row["text"]) == [
            word for i, word in enumerate(words) if i not in removed
        ]
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed))
        assert [r["start"] for r in row["repeats"]] == sorted(
            i for i in removed if i - 1 not in removed
        )
        assert removed or row["text"] == text


def test_deduplicates_passages_copies_and_word_runs_with_default_config(spark):
    rng = random.Random(1)
    original, passage, long_doc = (generate_words(rng, n) for n in (400, 70, 100_000))
    word_lists = [
        apply_random_edits(rng, original, rng.randrange(8)) for _ in range(60)
    ]
    word_lists += [
        generate_words(rng, 5) + passage[rng.randrange(25) :] for _ in range(40)
    ]
    word_lists += [
        ["the"] * rng.randint(45, 1200) + list("ab") * rng.randint(20, 30)
        for _ in range(6)
    ]
    word_lists += [
        long_doc[1000:1049],
        long_doc[2020:2070],
        long_doc,
        long_doc[900:50_000],
        long_doc[70_000:70_050],
    ]
    assert_matches_reference(
        spark, [*map(" ".join, word_lists), *EDGE_CASE_TEXTS], SubstringDedupConfig()
    )


@pytest.mark.parametrize(
    "search", [SubstringDedupConfig(11, 3, 7), SubstringDedupConfig(9, 9, 1000)]
)
def test_handles_windows_that_differ_from_first_anchor_occurrence(spark, search):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(50))) for _ in range(80)]
    assert_matches_reference(spark, texts, search)


def test_handles_whitespace_duplicate_rows_and_conflicting_columns(spark):
    first = "a b c d"
    second = " x\ta  b\nc\n\ny b c d "
    rows = [
        (1, first),
        (1, first),
        (1, "z a b c"),
        (2, second),
        (2, second),
        (None, first),
    ]
    docs = documents(
        spark, [text for _, text in rows], doc_id=[doc_id for doc_id, _ in rows]
    )
    conflicting_df = with_conflicting_columns(
        docs, "n_words", "repeats", "spans", "version", "segment"
    )
    deduplicated = collect_records(
        remove_duplicate_substrings(conflicting_df, SubstringDedupConfig(3, 2)),
        "doc_id",
        "text",
    )
    assert [row["text"] for row in deduplicated] == [
        first,
        first,
        "z a b c",
        " x\ty ",
        " x\ty ",
        first,
    ]
    assert deduplicated[0]["spans"] == ["clash"] and deduplicated[0]["n_words"] == 4


def test_query_matches_reference_sql(spark, small_snapshot):
    result = queries.repeated_passages(spark, small_snapshot).toArrow()
    assert_same_rows(result, run_sql(small_snapshot, resolve_sql("repeated_passages")))
