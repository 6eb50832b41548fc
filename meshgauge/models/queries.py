"""Query entry points that run the models on a snapshot directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meshgauge.kpis.queries import core_summary
from meshgauge.models import anomalies, kpi_shift, patterns, predictions, segments
from meshgauge.sources.snapshot import (
    DEFAULT_SPLIT_DAY,
    change_outcomes,
    staged_runs,
    summary_archive,
)


def rollout_failure_model(
    spark: SparkSession, data_dir: str, split_day: date = DEFAULT_SPLIT_DAY
) -> DataFrame:
    """Train on rollouts before ``split_day`` and predict the failure probability of the rest."""
    staged = staged_runs(spark, data_dir)
    outcomes = change_outcomes(spark, data_dir)
    return predictions.rollout_failure_model(staged, outcomes, split_day)


def runtime_model(
    spark: SparkSession, data_dir: str, split_day: date = DEFAULT_SPLIT_DAY
) -> DataFrame:
    """Train on runs before ``split_day`` and predict the runtime of the rest."""
    return predictions.runtime_model(staged_runs(spark, data_dir), split_day)


def home_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster homes into six segments by activity, size, failures and channel churn."""
    return segments.home_segments(staged_runs(spark, data_dir))


def fault_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the combinations of equipment and settings with a high rate of faulty proposals."""
    return patterns.fault_patterns(core_summary(spark, data_dir))


def explain_kpi_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the slices behind the most significant day-over-day shift among five dashboard KPIs."""
    return kpi_shift.explain_kpi_shift(core_summary(spark, data_dir))


def explain_archived_kpi_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the slices behind the most significant day-over-day KPI shift in the summary archive."""
    return kpi_shift.explain_kpi_shift(summary_archive(spark, data_dir))


def unusual_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all anomalous proposals and list the reasons for each."""
    return anomalies.unusual_proposals(staged_runs(spark, data_dir))
