"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import itertools
import random
import string

import numpy as np
import pytest

from meshgauge.llm import near_duplicates, queries, set_links
from meshgauge.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from meshgauge.llm.set_links import JaccardTest
from meshgauge.plain_sql import resolve_sql
from meshgauge.session import sql_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    collect_records,
    with_conflicting_columns,
    split_words,
)
from tests.support.results import assert_same_rows, executed_plan, collect_rows, run_sql

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_groups(texts, width):
    shingle_sets = []
    for text in texts:
        words = split_words((text or "").translate(ASCII_LOWER))
        starts = range(max(len(words) - width + 1, 1)) if words else []
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    groups = [{i} for i in range(len(texts))]
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if (
            left
            and j not in groups[i]
            and 100 * len(left & right) >= 80 * len(left | right)
        ):
            for member in (merged := groups[i] | groups[j]):
                groups[member] = merged
    return [
        (i, len(shingle_sets[i]), min(groups[i]), i == min(groups[i]))
        for i in range(len(texts))
    ]


@pytest.fixture(scope="module")
def tangled_texts():
    """Return texts with near-threshold variants, chained edits, a shared passage and tiny sets."""
    rng = random.Random(1)
    original = generate_words(rng, 150)
    passage = generate_words(rng, 60)
    word_lists = [
        apply_random_edits(rng, original, rng.randrange(30)) for _ in range(250)
    ] + [original] * 40
    word_lists += itertools.accumulate(
        range(25),
        lambda words, _: apply_random_edits(rng, words, 3),
        initial=generate_words(rng, 200),
    )
    word_lists += [passage + generate_words(rng, rng.randrange(40)) for _ in range(40)]
    word_lists += [rng.choices("ab", k=rng.randrange(9)) for _ in range(40)]
    numbers = list(map(str, range(1001)))
    word_lists += [
        numbers,
        numbers[:801],
        numbers[201:],
        list("pqrstu"),
        list("pqrst"),
        list("rstu"),
    ]
    long_doc = generate_words(rng, 200_000)
    texts = [
        *map(" ".join, [*word_lists, long_doc, apply_random_edits(rng, long_doc, 500)]),
        *EDGE_CASE_TEXTS,
        "É",
        "é",
        None,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("width", [2, 5])
def test_groups_match_brute_force(spark, monkeypatch, tangled_texts, width):
    for module in (set_links, near_duplicates):
        monkeypatch.setattr(module, "BLOCK_MEMBERS", 40)
    actual = near_duplicate_groups(
        documents(spark, tangled_texts), SimilarityConfig(width)
    )
    assert collect_rows(actual) == brute_force_groups(tangled_texts, width)


def test_jaccard_estimate_is_shared_fraction_of_union_sketch():
    def meets_threshold(left, right):
        bottom_k = set(sorted(left | right)[:8])
        return 100 * len(bottom_k & left & right) >= (
            50 if len(bottom_k) == 8 else 80
        ) * len(bottom_k)

    rng = random.Random(2)
    sets = [set(rng.sample(range(-n, n), rng.randint(1, 2 * n))) for n in [3, 20] * 30]
    sketches = [sorted(values)[:8] for values in sets]
    flat_sketches = np.concatenate(sketches)
    offsets = np.cumsum([0, *map(len, sketches)])
    for left, sketch in zip(sets, sketches):
        actual = JaccardTest(80, 8, 50)(np.array(sketch), flat_sketches, offsets)
        assert actual.tolist() == [meets_threshold(left, right) for right in sets]


def test_large_cluster_produces_one_link_per_near_duplicate(spark):
    sets = [(n, np.array([*range(50), 100 + n]).tobytes()) for n in range(3000)]
    sets = spark.createDataFrame(sets, "doc_id long, values binary")
    members = sets.selectExpr("0L AS group", "doc_id", "1.0 AS centrality")
    assert set_links.link_within_groups(members, sets, JaccardTest(80)).count() == 2999


def test_documents_sharing_only_a_template_are_not_compared_pairwise(
    spark, monkeypatch
):
    def tiles_spy(*args):
        tile_row_counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    rng = random.Random(3)
    original_tiles = set_links._tiles
    tile_row_counts = []
    template = generate_words(rng, 140)
    texts = [" ".join(template + generate_words(rng, 60)) for _ in range(3000)]
    monkeypatch.setattr(set_links, "_tiles", tiles_spy)
    groups = near_duplicate_groups(documents(spark, [*texts, texts[7] + " more"]))
    assert collect_rows(groups.filter("NOT kept"), "doc_id", "component_id") == [
        (3000, 7)
    ]
    assert sum(tile_row_counts) < 2 * len(texts)


def test_keeps_one_row_per_group_with_duplicate_rows_and_conflicting_columns(spark):
    long_text, short_text = "a b c d e f g h", "x y"
    docs = documents(
        spark,
        [long_text, long_text, long_text, short_text, None, long_text],
        doc_id=[3, 3, 4, 3, 5, None],
    )
    input_df = with_conflicting_columns(
        docs, "kept", "version", "group", "values", "component_id"
    )
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert [(row["doc_id"], row["text"]) for row in collect_records(deduped_df)] == [
        (3, long_text),
        (5, None),
    ]
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert executed_plan(deduped_df.select("text")).count("- Exchange") == 2


def test_query_matches_reference_sql(spark, small_snapshot):
    result = queries.near_duplicates(spark, small_snapshot).toArrow()
    assert_same_rows(result, run_sql(small_snapshot, resolve_sql("near_duplicates")))
