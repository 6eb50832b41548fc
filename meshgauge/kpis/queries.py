"""KPI and drill-down queries over a snapshot directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meshgauge.kpis import outcomes, runs, summary, topology
from meshgauge.settings import Calendar
from meshgauge.sources.snapshot import DEFAULT_CALENDAR, change_outcomes, staged_runs


def core_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one KPI row per run by comparing its current and proposed radios."""
    return summary.core_summary(staged_runs(spark, data_dir))


def run_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's dashboard attributes, creation hour, versions and solver runtime."""
    return runs.run_attributes(staged_runs(spark, data_dir))


def cluster_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each record's solver clusters into rows."""
    return runs.cluster_unpivot(staged_runs(spark, data_dir))


def device_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current access points with their effective roles."""
    return topology.device_roles(staged_runs(spark, data_dir))


def explode_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten both topologies into one table of access points."""
    return topology.explode_nodes(staged_runs(spark, data_dir))


def topology_radios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten both topologies into one table of radios."""
    return topology.topology_radios(staged_runs(spark, data_dir))


def node_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each access point's current and proposed bands and parents."""
    return topology.node_pairing(staged_runs(spark, data_dir))


def radio_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each radio's current and proposed channel, width, parent and VAPs."""
    return topology.radio_pairing(staged_runs(spark, data_dir))


def radio_kpi_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPI flags for each radio pair."""
    return topology.radio_kpi_flags(staged_runs(spark, data_dir))


def node_link_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each access point has a parent or is islanded in each run's proposal."""
    return topology.node_link_status(staged_runs(spark, data_dir))


def outcome_normalize(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the outcomes, one per run and day, that the next merge would apply to the summary."""
    return outcomes.daily_outcomes(
        change_outcomes(spark, data_dir), calendar.first_outcome_day
    )
