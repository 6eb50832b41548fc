"""Test the generic operators against brute-force results on small random inputs."""

import itertools
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from meshgauge.operators import joins
from meshgauge.operators.components import connected_components
from meshgauge.operators.cube import multi_valued_cube
from meshgauge.operators.joins import join_nulls_equal, lookup
from meshgauge.operators.sequences import (
    find_streaks,
    with_global_rank,
    with_running_total,
    with_sessions,
    with_range_buckets,
)
from meshgauge.session import ScratchTables, sql_settings
from tests.support.records import minutes_after_start
from tests.support.results import collect_rows


@pytest.fixture
def many_slices(spark):
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "40",
    }
    with sql_settings(spark, settings):
        yield


def test_null_keys_match_in_null_safe_join_but_not_in_lookup(spark):
    left_df = spark.createDataFrame([("a",), ("",), (None,)], "key string")
    right_df = spark.createDataFrame([("", 1), (None, 2)], "key string, n int")
    assert collect_rows(join_nulls_equal(left_df, right_df, ["key"])) == [
        (None, 2),
        ("", 1),
    ]
    assert collect_rows(lookup(left_df, right_df, ["key"], "left")) == [
        (None, None),
        ("", 1),
        ("a", None),
    ]


def test_bitmap_prefilter_keeps_all_matches_with_few_false_positives(spark):
    filtered_df = joins.prefilter_by_bitmap(
        spark.range(100_000), spark.range(0, 100_000, 10), "id"
    )
    assert (
        filtered_df.filter("id % 10 = 0").count()
        == 10_000
        <= filtered_df.count()
        < 10_100
    )


@pytest.mark.parametrize("wildcard", ["All", None])
@pytest.mark.parametrize(
    "limit", [0, joins.MOST_BROADCAST_KEYS], ids=["shuffled", "broadcast"]
)
def test_cube_counts_each_row_once_per_combination(spark, monkeypatch, wildcard, limit):
    monkeypatch.setattr(joins, "MOST_BROADCAST_KEYS", limit)
    rng = random.Random(1)
    values = ["x", "y", "All", None]
    rows = [
        (rng.choices(values, k=rng.randrange(4)), *rng.choices(values, k=2), 1)
        for _ in range(60)
    ]
    expected = Counter(
        combination
        for a_values, b, c, _ in rows
        for combination in itertools.product(
            {*a_values, wildcard}, {b, wildcard}, {c, wildcard}
        )
    )
    df = spark.createDataFrame(rows, "a array<string>, b string, c string, n long")
    excluded_rows = [("x", None, "All"), ("unseen", "x", "y")]
    excluded_df = spark.createDataFrame(excluded_rows, "a string, b string, c string")
    del expected["x", None, "All"]

    cube_df = multi_valued_cube(
        df, [["b"], ["a", "c"]], wildcard, ["n"], exclude=excluded_df
    )
    actual = collect_rows(cube_df, "a", "b", "c", "n")
    assert Counter(actual) == Counter(
        (*combination, n) for combination, n in expected.items()
    )


def test_streaks_are_merged_across_range_buckets(spark, many_slices):
    rng, rows, expected = random.Random(2), [], []
    history_specs = [(1, 0), (40, 0), (30, 0.5), (400, 0.03), (400, 0.6)]
    for key, (count, switch_rate) in enumerate(history_specs):
        value, history = "a", []
        for minute in sorted(rng.sample(range(900), count)):
            value = rng.choice("abc") if rng.random() < switch_rate else value
            history.append((minutes_after_start(minute), value))
        rows += [(key, *event) for event in history]
        grouped = itertools.groupby(history, lambda event: event[1])
        streaks = [
            (None, [None]),
            *((v, [ts for ts, _ in streak]) for v, streak in grouped),
            (None, [None]),
        ]
        for (prev_value, _), (v, times), (next_value, next_times) in zip(
            streaks, streaks[1:], streaks[2:]
        ):
            expected.append(
                (
                    key,
                    v,
                    times[0],
                    times[-1],
                    len(times),
                    prev_value,
                    next_value,
                    next_times[0],
                )
            )

    streaks_df = find_streaks(
        spark.createDataFrame(rows, "key int, at timestamp, value string"), ["key"]
    )
    assert Counter(collect_rows(streaks_df)) == Counter(expected)


def test_key_with_identical_timestamps_is_split_across_buckets(spark, many_slices):
    events_df = spark.range(4000).selectExpr(
        "0 AS key", "timestamp_seconds(0) AS at", "id AS value"
    )
    bucket_sizes_df = (
        with_range_buckets(events_df, "key", "at", "value").groupBy("slice").count()
    )
    assert max(size for _, size in bucket_sizes_df.collect()) < 400
    transitions = collect_rows(find_streaks(events_df, ["key"]), "value", "next_value")
    assert transitions == list(itertools.pairwise([*range(4000), None]))


def test_running_total_accumulates_across_buckets(spark):
    rows = [(key, n, n % 3) for key in ("a", None) for n in range(25)]
    df = spark.createDataFrame(rows, "key string, n int, weight long")
    totals_df = with_running_total(
        df, ["key"], "n", F.floor(F.col("n") / 4), F.col("weight")
    )
    expected = [(key, n, sum(m % 3 for m in range(n + 1)), 24) for key, n, _ in rows]
    assert Counter(
        collect_rows(totals_df, "key", "n", "running_total", "total")
    ) == Counter(expected)


def test_new_session_starts_only_when_gap_is_exceeded(spark):
    minutes = [0, 0, 30, 60, 90.001, 119, 149, 400]
    events_df = spark.createDataFrame(
        [("a", minutes_after_start(m)) for m in minutes], "key string, at timestamp"
    )
    sessions = collect_rows(with_sessions(events_df, ["key"], 30), "at", "session")
    assert [session for _, session in sessions] == [1, 1, 1, 1, 2, 2, 2, 3]


def test_global_rank_is_contiguous_across_range_buckets(spark, many_slices):
    ranked_df = with_global_rank(spark.range(500), F.struct(F.col("id") % 2, "id"))
    assert collect_rows(ranked_df) == list(
        enumerate([*range(0, 500, 2), *range(1, 500, 2)], 1)
    )


def test_scratch_tables_are_deleted_on_exit_unless_kept(spark):
    with ScratchTables(spark) as scratch:
        dfs = [scratch.save(spark.range(3)), scratch.keep(scratch.save(spark.range(3)))]
        files = [Path(df.inputFiles()[0].removeprefix("file:")) for df in dfs]
    assert [path.exists() for path in files] == [False, True]


def test_connected_components_on_chains_stars_and_random_edges(spark):
    rng = random.Random(4)
    chain = rng.sample(range(1000, 1300), 300)
    edges = list(itertools.pairwise(chain)) + [(2999, n) for n in range(2000, 2100)]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(120)]
    components = {vertex: {vertex} for edge in edges for vertex in edge}
    for a, b in edges:
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    expected = sorted(
        (vertex, min(members))
        for vertex, members in components.items()
        if vertex > min(members)
    )
    assert (
        collect_rows(connected_components(spark.createDataFrame(edges, "a int, b int")))
        == expected
    )


def test_long_chain_forms_single_component(spark):
    edges_df = spark.range(20_000).selectExpr(
        "xxhash64(id) AS a", "xxhash64(id + 1) AS b"
    )
    component_sizes_df = connected_components(edges_df).groupBy("component").count()
    assert collect_rows(component_sizes_df, "count") == [(20_000,)]
