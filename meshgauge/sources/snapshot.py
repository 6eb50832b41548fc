"""Readers for a snapshot: a folder with one ``<table>.parquet`` export per input table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meshgauge.settings import Calendar

# The as-of date for snapshot queries, unless they are given another calendar.
DEFAULT_CALENDAR = Calendar(as_of=date(2025, 3, 6))

# The date that splits a snapshot into earlier and later loads, or into training and test runs.
DEFAULT_SPLIT_DAY = date(2025, 3, 3)


def _read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def staged_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the staging table: one parsed optimizer record per row, with its slot and file name."""
    return _read_table(spark, folder, "staged_runs")


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the landing folder export: ``path``, ``line_no``, ``landed_at`` and ``payload``."""
    return _read_table(spark, folder, "landing_lines")


def change_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the reported attempts to apply a topology change."""
    return _read_table(spark, folder, "change_outcomes")


def finished_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Read the progress log of the hourly summary."""
    return _read_table(spark, folder, "finished_hours")


def dashboard_views(spark: SparkSession, folder: str) -> DataFrame:
    """Read the filter settings saved by dashboard users."""
    return _read_table(spark, folder, "dashboard_views")


def summary_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read archived per-run KPIs by ``source_day``, for a period whose staged rows have expired."""
    return _read_table(spark, folder, "summary_archive")
