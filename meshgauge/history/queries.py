"""Home and device history queries over a snapshot directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meshgauge.functions import times
from meshgauge.history import devices, home_state, homes
from meshgauge.sources.snapshot import DEFAULT_SPLIT_DAY, change_outcomes, staged_runs
from meshgauge.sources.warehouse import Warehouse


def latest_home_state(
    spark: SparkSession, data_dir: str, split_day: date = DEFAULT_SPLIT_DAY
) -> DataFrame:
    """Upsert the snapshot in two batches split at ``split_day`` and return each home's state."""
    staged = staged_runs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    is_before_split = times.source_day() < times.date_literal(split_day)
    home_state.upsert_home_state(warehouse, staged.filter(is_before_split))
    home_state.upsert_home_state(warehouse, staged.filter(~is_before_split))
    return home_state.home_state(warehouse).read()


def optimization_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of repeated optimization runs for each home."""
    return homes.optimization_bursts(staged_runs(spark, data_dir))


def proposal_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether proposed channel changes took effect by the home's next run."""
    return homes.proposal_adoption(
        staged_runs(spark, data_dir), change_outcomes(spark, data_dir)
    )


def node_firmware_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods of each access point's firmware versions."""
    return devices.node_firmware_history(staged_runs(spark, data_dir))


def channel_flapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find radios whose proposed channel alternates between two values."""
    return devices.channel_flapping(staged_runs(spark, data_dir))


def islanded_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive proposals that leave an extender without a parent."""
    return devices.islanded_streaks(staged_runs(spark, data_dir))
