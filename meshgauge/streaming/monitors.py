"""Streaming monitors: a deduplicated run feed, channel change rates and failures per home."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from meshgauge.functions import profile, radios, times
from meshgauge.functions.values import holds, named
from meshgauge.history.homes import valid_home_rows
from meshgauge.operators.joins import lookup
from meshgauge.sources.folded import MergeOnReadTable
from meshgauge.sources.tables import Table
from meshgauge.sources.warehouse import Warehouse
from meshgauge.streaming.runner import for_each_batch, configure_state_store


def stream_distinct_runs(staged: DataFrame, feed_path: str) -> DataStreamWriter:
    """Append each distinct (run, home, creation time, status) to a Parquet feed exactly once.

    Duplicates are dropped no matter how late they arrive, so the state store keeps one entry
    per emitted row.
    """
    configure_state_store(staged)
    runs_df = staged.dropna(subset="id").selectExpr(
        "id AS optimizationid", "locationid", "createdat", "status"
    )
    return (
        runs_df.dropDuplicates().writeStream.format("parquet").option("path", feed_path)
    )


def stream_sliding_change_rate(
    staged: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Count rows and channel changes per partner in one-hour sliding windows of creation time.

    Windows slide every 15 minutes. The stream emits totals rather than increments, so writing
    a batch is idempotent.
    """
    configure_state_store(staged)
    runs_df = staged.select(
        *named(
            created_at=times.creation_time(),
            partnerid=profile.partner(),
            changed=radios.has_retuned_pair(),
        )
    )
    window_counts_df = (
        runs_df.groupBy(F.window("created_at", "1 hour", "15 minutes"), "partnerid")
        .agg(*named(row_count=F.count("*"), changed_rows=F.count_if("changed")))
        .withColumn("window_start", F.col("window.start"))
        .withColumn("day_number", times.period_number("window_start", 24 * 60))
        .drop("window")
    )
    table = _change_rate_table(warehouse)
    upsert_keys = ["window_start", "partnerid"]
    return for_each_batch(
        window_counts_df, lambda batch_df, _: table.upsert(batch_df, upsert_keys)
    )


def change_rates(warehouse: Warehouse) -> DataFrame:
    """Read the stored window counts and compute their ``change_rate``."""
    return (
        _change_rate_table(warehouse)
        .read()
        .select("window_start", "partnerid", "row_count", "changed_rows")
        .withColumn("change_rate", F.col("changed_rows") / F.col("row_count"))
    )


def _change_rate_table(warehouse: Warehouse) -> Table:
    return warehouse.table("change_rate_windows", "day_number")


def stream_home_failure_state(
    staged: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Track each home's last success and the runs that have failed since.

    The state is a table with one row for the last success (``failed_run`` is null) and one per
    open failure, because a home stuck in a loop can accumulate more failures than fit in one
    state store entry. Merging a batch keeps the latest timestamp per key and drops failures
    resolved by a success. Event order and duplicates do not affect the result.
    """
    failed_run = F.when(F.col("status") != profile.SUCCEEDED, F.col("id")).alias(
        "failed_run"
    )
    events_df = (
        valid_home_rows(staged)
        .dropna(subset="status")
        .select("locationid", failed_run, "at")
    )
    return for_each_batch(
        events_df, lambda batch_df, _: home_failure_state(warehouse).add(batch_df)
    )


def _compact_failure_state(events_df: DataFrame) -> DataFrame:
    """Keep each home's last success and the latest failure of each run that failed after it."""
    latest_df = events_df.groupBy("locationid", "failed_run").agg(
        F.max("at").alias("at")
    )
    successes_by_home = events_df.filter("failed_run IS NULL").groupBy("locationid")
    last_success_df = successes_by_home.agg(F.max("at").alias("last_success_at"))
    is_resolved = F.col("failed_run").isNotNull() & holds(
        F.col("at") <= F.col("last_success_at")
    )
    joined_df = lookup(latest_df, last_success_df, ["locationid"], "left")
    return joined_df.filter(~is_resolved).drop("last_success_at")


def home_failures(warehouse: Warehouse, alert_threshold: int = 3) -> DataFrame:
    """Summarize state per home, setting ``alert`` once open failures reach ``alert_threshold``."""
    open_failures = F.count("failed_run")
    return (
        home_failure_state(warehouse)
        .read()
        .groupBy("locationid")
        .agg(
            *named(
                last_run_at=F.max("at"),
                last_success_at=F.max(
                    F.when(F.col("failed_run").isNull(), F.col("at"))
                ),
                open_failures=open_failures,
                alert=open_failures >= alert_threshold,
            )
        )
    )


def home_failure_state(warehouse: Warehouse) -> MergeOnReadTable:
    """Return the state table of each home's last success and open failures."""
    return MergeOnReadTable(warehouse, "home_failure_state", _compact_failure_state)
