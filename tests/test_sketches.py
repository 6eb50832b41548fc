"""Test that sketch estimates match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from meshgauge.plain_sql import resolve_sql
from meshgauge.sketches import distinct_counts, frequencies, queries
from tests.support.records import node, radio, run
from tests.support.results import collect_rows, sql_connection


@pytest.fixture(params=["messy_snapshot", "large_snapshot"])
def snapshot(request):
    return request.getfixturevalue(request.param)


def query_exact_results(snapshot, query_name, key_length):
    with sql_connection(snapshot) as connection:
        return index_by_key(
            connection.sql(resolve_sql(query_name)).fetchall(), key_length
        )


def index_by_key(rows, key_length):
    return {tuple(row[:key_length]): tuple(row[key_length:]) for row in rows}


def assert_counts_and_estimates(result_df, expected, key_length):
    actual = index_by_key(collect_rows(result_df), key_length)
    assert actual.keys() == expected.keys()
    for key, (count, *estimates) in actual.items():
        assert count == expected[key][0]
        assert estimates == pytest.approx(list(expected[key][1:]), rel=0.05, abs=2)


def test_fleet_size(spark, snapshot):
    result_df = queries.approx_fleet_size(spark, snapshot)
    assert_counts_and_estimates(
        result_df, query_exact_results(snapshot, "exact_fleet_size", 3), 3
    )


def test_rolling_changed_homes(spark, snapshot):
    result_df = queries.approx_rolling_changed_homes(spark, snapshot)
    assert_counts_and_estimates(
        result_df, query_exact_results(snapshot, "exact_changed_homes", 2), 2
    )


def test_weekly_counts_use_only_stored_sketches(warehouse, staged):
    for day, home_ids in (("01", "ab"), ("07", "bc"), ("08", "c")):
        channel_change = {"optimizedtopology": [node("g", radio(channel="44"))]}
        rows = (
            run(slot=f"2025-03-{day} 10:00", locationid=home_id, **channel_change)
            for home_id in home_ids
        )
        distinct_counts.store_changed_home_sketches(warehouse, staged(*rows))
    sketches_df = distinct_counts.changed_home_sketches(warehouse).read()
    weekly_df = distinct_counts.rolling_changed_homes(sketches_df)
    assert [
        count for _, count in collect_rows(weekly_df, "source_day", "approx_homes_week")
    ] == [2, 3, 2]


@pytest.mark.parametrize("tables", ["messy_snapshot", "small_snapshot"])
def test_selection_growth(spark, request, tables):
    snapshot_dir = request.getfixturevalue(tables)
    result_df = queries.approx_selection_growth(spark, snapshot_dir)
    assert_counts_and_estimates(
        result_df, query_exact_results(snapshot_dir, "exact_selection_growth", 1), 1
    )


def test_busiest_nodes(spark, snapshot):
    actual = index_by_key(
        collect_rows(queries.approx_busiest_nodes(spark, snapshot)), 1
    )
    assert actual and actual == query_exact_results(snapshot, "exact_busiest_nodes", 1)


def test_busiest_nodes_when_every_node_meets_threshold(staged):
    large_run = run(
        topology=[node(str(n)) for n in range(6000)], optimizedtopology=None
    )
    assert frequencies.approx_busiest_nodes(staged(large_run, run())).count() == 6001


def test_busiest_nodes_handles_hash_collisions(staged):
    runs_df = staged(*(run(topology=[node("busy"), node(str(n))]) for n in range(10)))
    assert collect_rows(frequencies.approx_busiest_nodes(runs_df, 0.5, counters=1)) == [
        ("busy", 10, 10)
    ]


def test_runtime_quantiles(spark, snapshot):
    runtimes_by_key = query_exact_results(snapshot, "sorted_cluster_runtimes", 2)
    actual = index_by_key(
        collect_rows(queries.approx_runtime_quantiles(spark, snapshot)), 2
    )
    assert actual.keys() == runtimes_by_key.keys()
    for key, (count, *quantiles) in actual.items():
        (runtimes,), rank_tolerance = runtimes_by_key[key], 0.005 * count + 1
        assert count == len(runtimes)
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            ranks = range(
                bisect_left(runtimes, value) + 1, bisect_right(runtimes, value) + 1
            )
            assert any(
                abs(rank - probability * count) <= rank_tolerance for rank in ranks
            )
