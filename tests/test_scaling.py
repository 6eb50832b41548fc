"""Test the physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F

from meshgauge.kpis.summary import _deduplicate_records, core_summary
from meshgauge.operators.joins import lookup
from meshgauge.plans.progress import filter_by_hours
from meshgauge.registry import discover_snapshot_queries
from meshgauge.session import sql_settings
from meshgauge.settings import DEFAULT_RULES
from meshgauge.sources.snapshot import staged_runs
from tests.support.records import make_full_hour_runs, node, radio, run
from tests.support.results import data_files, executed_plan

QUERIES = discover_snapshot_queries()


@pytest.fixture
def tiny_tasks(spark):
    """Disable auto-broadcast joins and lower AQE size thresholds to simulate large inputs."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.shuffle.partitions": "64",
    }
    with sql_settings(spark, settings):
        yield


@pytest.fixture
def hot_rows(spark):
    """A skewed DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    return spark.range(0, 90_000, numPartitions=16).select(
        key, F.xxhash64("id").alias("n")
    )


@pytest.mark.parametrize(
    "name",
    [
        "radio_kpi_flags",
        "run_attributes",
        "cluster_unpivot",
        "device_roles",
        "topology_radios",
        "backhaul_mismatch_causes",
        "parse_landing_records",
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(spark, small_snapshot, name):
    plan = executed_plan(QUERIES[name](spark, small_snapshot))
    assert not re.search("Exchange|Python|Arrow", plan)


@pytest.mark.parametrize(
    "name", ["release_comparison", "channel_flapping", "islanded_streaks"]
)
def test_topologies_are_scanned_once(spark, small_snapshot, tiny_tasks, name):
    plan = executed_plan(QUERIES[name](spark, small_snapshot))
    assert len(re.findall(r"FileScan parquet \[[^\]]*topology", plan)) == 1


def test_summary_branches_reuse_shuffle_exchanges(spark, small_snapshot, tiny_tasks):
    plan = executed_plan(core_summary(staged_runs(spark, small_snapshot)))
    assert plan.count("- Exchange hashpartitioning(record") == 1
    assert plan.count("- Exchange hashpartitioning(coalesce(optimizationid") == 1


def test_summary_shuffles_equipment_fields_once_per_node(staged):
    nodes = [
        node("a", radio("2.4G"), radio("5G"), radio("6G"), model="EX-9", firmware="fw9")
    ]
    records_df = _deduplicate_records(
        staged(run(topology=nodes, optimizedtopology=nodes)), DEFAULT_RULES
    )
    (record_json,) = records_df.select(F.to_json("record")).first()
    assert [record_json.count(text) for text in ("freqband", "EX-9", "fw9")] == [
        3,
        1,
        1,
    ]


@pytest.mark.parametrize("name", ["kpis_for_saved_views", "cascading_filter_options"])
def test_views_are_matched_without_cross_join(spark, small_snapshot, tiny_tasks, name):
    plan = executed_plan(QUERIES[name](spark, small_snapshot))
    assert not re.search("Cartesian|NestedLoop", plan)


def test_summary_prunes_unused_nested_fields(spark, small_snapshot):
    with sql_settings(spark, {"spark.sql.maxMetadataStringLength": "100000"}):
        plan = executed_plan(core_summary(staged_runs(spark, small_snapshot)))
    read_schemas = " ".join(re.findall("ReadSchema: .*", plan))
    assert "channelWidth" in read_schemas
    assert not re.search(
        "nickname|solver_mipgap|radarsPerHour|powerManagement", read_schemas
    )


def test_filter_by_hours_prunes_partitions(warehouse, staged):
    warehouse.staging.append(
        staged(
            *make_full_hour_runs("2025-03-05 09"), *make_full_hour_runs("2025-03-05 10")
        )
    )
    plan = executed_plan(
        filter_by_hours(warehouse.staging.read(), ["2025-03-05 10"]).select("id")
    )
    assert "PartitionFilters: []" not in plan
    assert "DataFilters: []" in plan and "Filter (" not in plan


def test_top_n_limit_is_applied_before_shuffle(spark, small_snapshot):
    plan = executed_plan(QUERIES["slowest_runs"](spark, small_snapshot))
    assert re.search("WindowGroupLimit .*Partial", plan)


def test_lookup_uses_skew_join_for_hot_key(tiny_tasks, hot_rows):
    joined_df = lookup(hot_rows, hot_rows.groupBy("key").count(), ["key"])
    assert "skew=true" in executed_plan(
        joined_df.groupBy("key").agg(F.max("n"), F.max("count"))
    )


def test_summary_uses_skew_join_for_hot_run_id(staged, tiny_tasks):
    row_index = F.explode(F.sequence(F.lit(0), F.lit(8999)))
    records_df = staged(run()).withColumn("n", row_index).repartition(16)
    records_df = records_df.withColumns(
        {
            "id": F.expr("IF(n % 3 = 0, 'hot', string(n))"),
            "status": F.expr("md5(string(n))"),
        }
    )
    summary_df = core_summary(records_df)
    assert re.search(r"skew=true\) \[coalesce\(node", executed_plan(summary_df))
    band_counts_df = summary_df.groupBy("bandcount").count()
    assert band_counts_df.orderBy("bandcount").collect() == [(1, 6000), (3000, 3000)]


def test_skewed_table_partition_is_written_by_multiple_tasks(
    warehouse, tiny_tasks, hot_rows
):
    table = warehouse.table("hot", "is_hot")
    table.append(hot_rows.withColumn("is_hot", F.col("key") == 0))
    assert sum("is_hot=true" in str(path) for path in data_files(table)) > 4


@pytest.mark.parametrize(
    "name", ["gateway_reachability", "relay_load", "backhaul_loops"]
)
def test_graph_traversal_uses_one_shuffle_regardless_of_depth(
    spark, small_snapshot, name
):
    assert executed_plan(QUERIES[name](spark, small_snapshot)).count("- Exchange") == 1
