"""Test that every query expressible in SQL exactly matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from meshgauge.plain_sql import resolve_sql, stated_results
from meshgauge.registry import discover_snapshot_queries
from tests.support.results import assert_same_rows, run_sql

QUERIES = discover_snapshot_queries()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & stated_results().keys())


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(
    spark, name, messy_snapshot, small_snapshot, empty_snapshot
):
    def run_query(snapshot_dir):
        return QUERIES[name](spark.newSession(), snapshot_dir).toArrow()

    # Spark is mostly idle on inputs this small, so query the three snapshots concurrently.
    with ThreadPoolExecutor() as pool:
        messy_result, small_result, empty_result = pool.map(
            run_query, [messy_snapshot, small_snapshot, empty_snapshot]
        )

    reference_sql = resolve_sql(name)
    assert (
        messy_result.num_rows > 0
    ), "the made-up rows should give every query something to find"
    assert_same_rows(messy_result, run_sql(messy_snapshot, reference_sql))
    assert_same_rows(small_result, run_sql(small_snapshot, reference_sql))
    assert_same_rows(empty_result, run_sql(empty_snapshot, reference_sql))


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_WITH_SQL))
def test_estimates_and_models_accept_empty_tables(spark, empty_snapshot, name):
    assert QUERIES[name](spark, empty_snapshot).collect() == []
