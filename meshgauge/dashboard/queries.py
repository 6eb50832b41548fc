"""Dashboard table and chart queries that run against a snapshot directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meshgauge.dashboard import partners, runtimes, saved_views, selections, trends
from meshgauge.kpis.outcomes import merge_outcome_flags, daily_outcomes
from meshgauge.kpis.queries import core_summary
from meshgauge.sources.snapshot import change_outcomes, dashboard_views, staged_runs


def selection_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct run configurations and their frequencies."""
    return selections.selection_tuples(core_summary(spark, data_dir))


def selection_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every combination of the 13 filters that matches at least one run."""
    return selections.selection_cube(core_summary(spark, data_dir))


def selection_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headline counts for every combination of the 13 filters."""
    return selections.selection_kpis(core_summary(spark, data_dir))


def hourly_kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet-wide KPIs and rollout results by creation hour, using outcomes of any date."""
    outcomes_df = daily_outcomes(change_outcomes(spark, data_dir))
    return trends.hourly_kpi_trend(
        merge_outcome_flags(core_summary(spark, data_dir), outcomes_df)
    )


def kpis_by_filter_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily KPIs for every value of each filter."""
    return trends.kpis_by_filter_value(core_summary(spark, data_dir))


def release_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each solver release's fault rate with other releases on comparable runs."""
    return trends.release_comparison(core_summary(spark, data_dir))


def kpis_for_saved_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headline KPIs for each saved view."""
    summary_df = core_summary(spark, data_dir)
    views_df = dashboard_views(spark, data_dir)
    return saved_views.kpis_for_saved_views(summary_df, views_df)


def cascading_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values still available for each filter in each saved view."""
    summary_df = core_summary(spark, data_dir)
    views_df = dashboard_views(spark, data_dir)
    return saved_views.cascading_filter_options(summary_df, views_df)


def partner_kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs, homes and devices by partner, region and DFS mode, with subtotals."""
    return partners.partner_kpi_rollup(staged_runs(spark, data_dir))


def rollout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each partner's runs at each stage from proposal to successful rollout."""
    return partners.rollout_funnel(
        staged_runs(spark, data_dir), change_outcomes(spark, data_dir)
    )


def hourly_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours in which a partner's failure rate is far above its trailing 24-hour baseline."""
    return partners.hourly_failure_alerts(staged_runs(spark, data_dir))


def runtime_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact runtime percentiles by optimization type and network size."""
    return runtimes.runtime_percentiles(staged_runs(spark, data_dir))


def slowest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten slowest runs per partner and day."""
    return runtimes.slowest_runs(staged_runs(spark, data_dir))
