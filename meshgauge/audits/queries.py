"""Audit queries that run against a snapshot directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meshgauge.audits import band_spellings, landed_lines, staged_rows
from meshgauge.settings import Calendar
from meshgauge.sources.snapshot import (
    DEFAULT_CALENDAR,
    change_outcomes,
    landing_lines,
    staged_runs,
)
from meshgauge.sources.warehouse import Warehouse


def parse_landing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each landed line with the declared schema, keeping its source location."""
    return landed_lines.parse_landing_records(landing_lines(spark, data_dir))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split lines by validity in a scratch warehouse and return the invalid ones with reasons."""
    return landed_lines.quarantine_lines(
        landing_lines(spark, data_dir), Warehouse.scratch(spark)
    )


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incoming JSON keys, their types, and whether the schema declares them."""
    return landed_lines.landing_schema_drift(landing_lines(spark, data_dir))


def slot_discovery(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Classify each 15-minute slot in the retention period as loaded, late, new or missing."""
    lines_df = landing_lines(spark, data_dir)
    staged_df = staged_runs(spark, data_dir)
    return landed_lines.slot_discovery(lines_df, staged_df, calendar)


def staging_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows that fail each data quality check, by day."""
    return staged_rows.staging_quality_report(staged_runs(spark, data_dir))


def repeated_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs with duplicate deliveries."""
    return staged_rows.repeated_run_audit(staged_runs(spark, data_dir))


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize record arrival lag by day."""
    return staged_rows.arrival_lag_profile(staged_runs(spark, data_dir))


def outcome_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outcomes that conflict or would not match their run in the same-day merge."""
    staged_df = staged_runs(spark, data_dir)
    outcomes_df = change_outcomes(spark, data_dir)
    return staged_rows.outcome_match_audit(outcomes_df, staged_df)


def band_spelling_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how daily KPIs would change if both 2.4 GHz spellings counted as one band."""
    return band_spellings.band_spelling_impact(staged_runs(spark, data_dir))
