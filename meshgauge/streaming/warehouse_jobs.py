"""Streaming versions of the ingest, hourly summary and outcome merge jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from meshgauge.functions import times
from meshgauge.functions.values import named
from meshgauge.kpis.outcomes import daily_outcomes
from meshgauge.plans.ingest import UnstagedFiles
from meshgauge.plans.progress import (
    hour_completeness,
    collect_source_hours,
    filter_by_hours,
)
from meshgauge.plans.reconcile import merge_verdicts
from meshgauge.plans.summarize import replace_hours
from meshgauge.session import materialize
from meshgauge.settings import DEFAULT_RULES, KpiRules
from meshgauge.sources import landing
from meshgauge.sources.schemas import FILE_COLUMNS, STAGED_LAYOUT
from meshgauge.sources.tables import Table
from meshgauge.sources.warehouse import Warehouse
from meshgauge.streaming.runner import (
    run_available_now,
    for_each_batch,
    configure_state_store,
)

_DAY_COLUMNS = ("year", "month", "day")


def stream_ingest(landing_root: str, staging: Table, checkpoint: str) -> list[date]:
    """Ingest new files from the landing directory and return the days that changed.

    Spark's file source tracks every file it has ever seen in memory, so each day directory gets
    its own stream and checkpoint. A stream is resumed only if the digest of that day's file names
    differs from the stored one. Late files are picked up regardless of the day's age.
    """
    files = landing.list_all_files(staging.spark, landing_root)
    digest = F.bit_xor(F.xxhash64(*FILE_COLUMNS)).alias("digest")
    daily_digests = materialize(
        files.groupBy(times.source_day().alias("source_day")).agg(digest)
    )
    digest_table = staging.companion("streamed_days")
    changed_digests = daily_digests.subtract(
        digest_table.read_or_empty(daily_digests.schema)
    )
    changed_days = sorted(row.source_day for row in changed_digests.collect())

    staging.create(STAGED_LAYOUT.staging_schema)
    for day in changed_days:
        run_available_now(stream_day(landing_root, staging, day), f"{checkpoint}/{day}")
    if changed_days:
        digest_table.overwrite(daily_digests)
    return changed_days


def stream_day(landing_root: str, staging: Table, day: date) -> DataStreamWriter:
    """Stage each of a day's files once on arrival, including late files for already loaded slots.

    Files that already have staged rows, from a batch load or an earlier attempt at the same
    micro-batch, are skipped. The check reads only the slots present in the batch. A finished
    hour that receives new rows is summarized again by the next refresh.
    """

    def stage_batch(batch_df: DataFrame, _: int) -> None:
        new_files = UnstagedFiles.among(
            batch_df.select(*FILE_COLUMNS).distinct(), staging
        )
        new_files.stage(new_files.parse(batch_df), announce=True)

    lines = landing.stream_lines(staging.spark, landing_root, [landing.day_folder(day)])
    return lines.writeStream.foreachBatch(stage_batch)


def stream_core_summary(
    staged: DataFrame, warehouse: Warehouse, rules: KpiRules = DEFAULT_RULES
) -> DataStreamWriter:
    """Write each source hour's summary once the hour is complete, and recompute it on late data.

    A run's KPIs depend on all its records in the hour, so incoming records are stored in the
    ``streamed_runs`` table and the hours affected by a batch are recomputed from it. Each batch
    writes its own partitions, which are overwritten if it is replayed. The table is tied to the
    checkpoint: a new checkpoint requires a new warehouse.
    """
    runs_table = streamed_runs(warehouse)

    def update_summary(batch_df: DataFrame, batch_id: int) -> None:
        runs_table.overwrite(
            batch_df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        )
        hours = _complete_hours(runs_table.read(), touched_by=batch_df)
        replace_hours(
            warehouse.summary, runs_table.read(), collect_source_hours(hours), rules
        )

    return staged.writeStream.foreachBatch(update_summary)


def streamed_runs(warehouse: Warehouse) -> Table:
    """Return the table of records stored by :func:`stream_core_summary`.

    It is partitioned by source hour and batch id. :func:`meshgauge.plans.ingest.expire_staging`
    applies retention to it as it does to staging.
    """
    return warehouse.table("streamed_runs", *_DAY_COLUMNS, "hour", "batch_id")


def stream_outcome_upsert(outcomes: DataFrame, summary: Table) -> DataStreamWriter:
    """Update the summary's rollout flags as outcomes arrive, never overwriting a success."""

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        merge_verdicts(summary, daily_outcomes(batch_df), keep_successes=True)

    return outcomes.writeStream.foreachBatch(merge_batch)


def stream_hour_release(staged: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append one row to ``hour_releases`` for each hour, in the batch that completes it.

    The stream counts rows per file and upserts the counts into ``arrived_files``.
    """
    configure_state_store(staged)
    files_table, releases_table = _release_tables(warehouse)

    def release_hours(counts: DataFrame, batch_id: int) -> None:
        files_table.upsert(counts, FILE_COLUMNS)
        hours = _complete_hours(files_table.read(), touched_by=counts).withColumns(
            {
                "batch_id": F.lit(batch_id).cast("long"),
                "released_at": F.current_timestamp(),
            }
        )
        releases_table.append(
            hours.join(
                releases_table.read_or_empty(hours.schema), "source_hour", "left_anti"
            )
        )

    return for_each_batch(staged.groupBy(*FILE_COLUMNS).count(), release_hours)


def released_hours(warehouse: Warehouse) -> DataFrame:
    """Return the current row, file and release counts for each released hour."""
    files_table, releases_table = _release_tables(warehouse)
    hourly_counts = (
        files_table.read()
        .groupBy(times.source_hour().alias("source_hour"))
        .agg(*named(row_count=F.sum("count"), files=F.count("*")))
    )
    release_counts = (
        releases_table.read().groupBy("source_hour").agg(F.count("*").alias("releases"))
    )
    return hourly_counts.join(release_counts, "source_hour")


def _release_tables(warehouse: Warehouse) -> tuple[Table, Table]:
    return warehouse.table("arrived_files", *_DAY_COLUMNS), warehouse.table(
        "hour_releases"
    )


def _complete_hours(received_df: DataFrame, touched_by: DataFrame) -> DataFrame:
    """Return the source hours in ``touched_by`` that have all four slots in ``received_df``."""
    batch_hours = collect_source_hours(
        touched_by.select(times.source_hour().alias("source_hour"))
    )
    return (
        hour_completeness(filter_by_hours(received_df, batch_hours))
        .filter("complete")
        .select("source_hour")
    )
