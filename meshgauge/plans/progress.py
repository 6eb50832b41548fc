"""Progress tracking for ingestion and summarization."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshgauge.functions import times
from meshgauge.functions.times import QUARTERS, SLOT_COLUMNS
from meshgauge.functions.values import flag, holds, named


def rows_per_slot(staged: DataFrame) -> DataFrame:
    """Return the ``row_count`` of each non-empty ``slot``, reading only the partition columns."""
    slot_counts = staged.groupBy(*SLOT_COLUMNS).count()
    return slot_counts.select(*named(slot=times.slot(), row_count=F.col("count")))


def newest_slot(staged: DataFrame) -> DataFrame:
    """Return one row with ``newest_slot`` and its count ``newest_rows`` (null and 0 if empty)."""
    return rows_per_slot(staged).agg(
        F.max("slot").alias("newest_slot"),
        F.coalesce(F.max_by("row_count", "slot"), F.lit(0)).alias("newest_rows"),
    )


def ingest_cursor(staged: DataFrame, as_of: date) -> DataFrame:
    """Extend :func:`newest_slot` with the day ingestion resumes from and its lag in days.

    ``cursor_day`` is the newest slot's day, or the next day if it is that day's last slot.
    """
    last_slot_flag = flag(F.col("newest_slot").endswith("23:45"))
    cursor_day = F.date_add(times.label_to_date("newest_slot"), last_slot_flag)
    return newest_slot(staged).withColumns(
        {
            "cursor_day": cursor_day,
            "days_behind": F.datediff(times.date_literal(as_of), cursor_day),
        }
    )


def hour_completeness(staged: DataFrame) -> DataFrame:
    """Return ``row_count``, ``missing_minutes`` and a ``complete`` flag per ``source_hour``."""
    missing_minutes = F.array_except(F.lit(list(QUARTERS)), F.collect_set("minute"))
    return (
        staged.groupBy(*SLOT_COLUMNS)
        .count()
        .groupBy(times.source_hour().alias("source_hour"))
        .agg(*named(row_count=F.sum("count"), missing_minutes=missing_minutes))
        .withColumn("complete", F.array_size("missing_minutes") == 0)
    )


def hour_backlog(staged: DataFrame, finished_hours: DataFrame) -> DataFrame:
    """Extend :func:`hour_completeness` with ``finished`` and ``pending`` flags."""
    finished = finished_hours.select(
        "source_hour", F.lit(True).alias("finished")
    ).distinct()
    return (
        hour_completeness(staged)
        .join(finished, "source_hour", "left")
        .withColumn("finished", holds(F.col("finished")))
        .withColumn("pending", F.col("complete") & ~F.col("finished"))
    )


def collect_source_hours(df: DataFrame) -> list[str]:
    """Collect the sorted distinct ``source_hour`` values: at most 24 per day at any data volume."""
    return sorted(
        row.source_hour for row in df.select("source_hour").distinct().collect()
    )


def filter_by_hours(staged: DataFrame, hours: Collection[str]) -> DataFrame:
    """Filter staged rows to the given source hours, pruning all other partitions."""
    # Single-column predicates can be pushed down to the metastore or Parquet footer statistics.
    for col_name, span in (
        ("year", slice(0, 4)),
        ("month", slice(5, 7)),
        ("day", slice(8, 10)),
    ):
        staged = staged.filter(
            F.col(col_name).isin(sorted({hour[span] for hour in hours}))
        )
    return staged.filter(times.source_hour().isin(list(hours)))
