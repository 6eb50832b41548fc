"""Snapshot queries for the approximate aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meshgauge.kpis.queries import core_summary
from meshgauge.sketches import distinct_counts, frequencies
from meshgauge.sources.snapshot import staged_runs
from meshgauge.sources.warehouse import Warehouse


def approx_fleet_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct devices and homes per partner, model and firmware version."""
    return distinct_counts.approx_fleet_size(staged_runs(spark, data_dir))


def approx_rolling_changed_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches of changed homes and return daily and rolling 7-day estimates."""
    warehouse = Warehouse.scratch(spark)
    distinct_counts.store_changed_home_sketches(warehouse, staged_runs(spark, data_dir))
    sketches = distinct_counts.changed_home_sketches(warehouse).read()
    return distinct_counts.rolling_changed_homes(sketches)


def approx_selection_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct filter combinations per source day and cumulatively."""
    return distinct_counts.approx_selection_growth(core_summary(spark, data_dir))


def approx_busiest_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the access points that appear in at least 1% of all records."""
    return frequencies.approx_busiest_nodes(staged_runs(spark, data_dir))


def approx_runtime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 per-cluster solver runtimes by source day and solver version."""
    return frequencies.approx_runtime_quantiles(staged_runs(spark, data_dir))
