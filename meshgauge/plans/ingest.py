"""Ingest landing files into the staging table and expire staged data after a week."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshgauge.functions import times
from meshgauge.functions.times import SLOT_COLUMNS
from meshgauge.functions.values import length_or_zero, named
from meshgauge.operators.joins import broadcast_if_small
from meshgauge.session import materialize
from meshgauge.settings import Calendar
from meshgauge.sources import landing
from meshgauge.sources.schemas import FILE_COLUMNS, STAGED_LAYOUT, RecordLayout
from meshgauge.sources.tables import Partition, Table

log = logging.getLogger(__name__)

_DAY_COLUMNS = SLOT_COLUMNS[:3]


def _slot_to_date(slot: Partition) -> date:
    return date(*map(int, slot[:3]))


def days_to_load(loaded_slots: Collection[Partition], calendar: Calendar) -> list[date]:
    """Return the days to scan for new slots, from the cursor minus the backfill window to today.

    Scanning through today ensures that a day whose last slot never arrives does not block
    ingestion. Days outside the retention period are excluded.
    """
    if not loaded_slots:
        return calendar.retained_days
    latest = max(loaded_slots)
    cursor = _slot_to_date(latest) + timedelta(
        days=1 if latest[3:] == ("23", "45") else 0
    )
    start_day = cursor - timedelta(days=calendar.backfill_days)
    return [day for day in calendar.retained_days if day >= start_day]


def get_staged_layout(staging: Table) -> RecordLayout:
    """Derive the record layout from the staging table's schema, which every load re-reads."""
    return (
        STAGED_LAYOUT.covering(staging.read().schema)
        if staging.exists()
        else STAGED_LAYOUT
    )


def load_new_slots(
    landing_root: str, staging: Table, calendar: Calendar
) -> set[Partition]:
    """Stage the slots that have files but no staged rows, and return them.

    Only the folders for :func:`days_to_load` are listed, staging is not scanned, and rows are
    written without a shuffle. A slot counts as loaded once it is registered in the catalog;
    partial output left in an unregistered slot by an interrupted load is overwritten. Late
    files in a loaded slot are handled by :func:`meshgauge.plans.refresh.rebuild_late_hours`.
    """
    roll_back_incomplete_append(staging)
    spark = staging.spark
    loaded = staging.partitions()
    day_folders = map(landing.day_folder, days_to_load(loaded, calendar))
    new_slots = (
        staging.partitions_of(landing.list_files(spark, landing_root, day_folders))
        - loaded
    )
    lines = landing.read_lines(
        spark, landing_root, map(landing.slot_folder, sorted(new_slots))
    )
    staging.overwrite(
        landing.parse_lines(lines, get_staged_layout(staging)), regroup=False
    )
    log.info("loaded %d slots into %s", len(new_slots), staging.name)
    return new_slots


@dataclass(frozen=True)
class UnstagedFiles:
    """Landing files that have no rows in a staging table yet, and the slots they belong to."""

    staging: Table
    files: DataFrame
    count: int
    slots: set[Partition]

    @classmethod
    def among(cls, files: DataFrame, staging: Table) -> UnstagedFiles:
        """Find which of the given files are not staged, reading only their slot partitions."""
        roll_back_incomplete_append(staging)
        if staging.exists():
            staged = staging.read_partitions(staging.partitions_of(files)).select(
                *FILE_COLUMNS
            )
            files = files.join(staged.distinct(), list(FILE_COLUMNS), "left_anti")
        files = materialize(files)
        file_counts = {
            row[:-1]: row[-1] for row in files.groupBy(*SLOT_COLUMNS).count().collect()
        }
        return cls(staging, files, sum(file_counts.values()), set(file_counts))

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse the lines that belong to these files into staging rows."""
        matched = lines.join(
            broadcast_if_small(self.files, self.count), list(FILE_COLUMNS), "left_semi"
        )
        return landing.parse_lines(matched, get_staged_layout(self.staging))

    def read(self, landing_root: str) -> DataFrame:
        """Read and parse these files from the landing folder."""
        folders = map(landing.slot_folder, sorted(self.slots))
        return self.parse(landing.read_lines(self.staging.spark, landing_root, folders))

    def stage(self, df: DataFrame, *, announce: bool = False) -> None:
        """Append the rows of these files, so that each file ends up fully staged or not at all.

        Several tasks may write one file's rows, and an interruption can commit only some of them.
        The files are therefore journalled for :func:`roll_back_incomplete_append` while appending.

        Args:
            announce: Record the append in the log read by :func:`count_appends_by_hour`.
        """
        if not self.slots:
            self.staging.widen(df.schema)
            return
        journal = _journal_table(self.staging)
        journal.overwrite(self.files.withColumn("open", F.lit(True)), regroup=False)
        self.staging.append(df, regroup=False)
        if announce:
            hours = self.files.select(
                times.source_hour().alias("source_hour"), *_DAY_COLUMNS
            )
            _append_log_table(self.staging).append(hours.distinct(), regroup=False)
        journal.drop_partitions(journal.partitions())


def roll_back_incomplete_append(staging: Table) -> None:
    """Delete the rows written by an interrupted append, so that its files count as unstaged."""
    staging.finish_rewrite()
    journal = _journal_table(staging)
    if journal_partitions := journal.partitions():
        if staging.exists():
            files = journal.read()
            slots = staging.partitions_of(files)
            staging.add_partitions(slots)
            staging.thin_out(
                slots, lambda df: df.join(files, list(FILE_COLUMNS), "left_anti")
            )
        journal.drop_partitions(journal_partitions)


def count_appends_by_hour(staging: Table) -> dict[str, int]:
    """Count logged appends per source hour; each added files that an earlier summary would miss."""
    append_log = _append_log_table(staging)
    if not append_log.exists():
        return {}
    return dict(append_log.read().groupBy("source_hour").count().collect())


def _journal_table(staging: Table) -> Table:
    # The journal's single partition is registered only after all its files are written.
    return staging.companion("appending", "open")


def _append_log_table(staging: Table) -> Table:
    return staging.companion("appended", *_DAY_COLUMNS)


def widen_staging(landing_root: str, staging: Table, layout: RecordLayout) -> None:
    """Evolve the staging schema to ``layout`` for future loads, then stage all unstaged files."""
    staging.widen(layout.staging_schema)
    unstaged = UnstagedFiles.among(
        landing.list_all_files(staging.spark, landing_root), staging
    )
    unstaged.stage(unstaged.read(landing_root))


def expire_staging(staging: Table, calendar: Calendar) -> set[Partition]:
    """Drop the slots that are older than the retention period, and return them.

    No rows are read or rewritten. Slots are dropped one day at a time, oldest first, so an
    interrupted run leaves no gaps in the table and the next run completes the cleanup.
    """

    def get_expired_partitions(table: Table) -> set[Partition]:
        return {
            part
            for part in table.partitions()
            if _slot_to_date(part) < calendar.first_kept_day
        }

    _append_log_table(staging).drop_partitions(
        get_expired_partitions(_append_log_table(staging))
    )
    expired_slots = get_expired_partitions(staging)
    for day in sorted(set(map(_slot_to_date, expired_slots))):
        staging.drop_partitions(
            [slot for slot in expired_slots if _slot_to_date(slot) == day]
        )
    log.info("dropped %d slots from %s", len(expired_slots), staging.name)
    return expired_slots


def file_inventory(staged: DataFrame, staged_before: DataFrame) -> DataFrame:
    """Return row, run id and proposed node counts per staged file, with an ``is_new`` flag."""
    inventory = staged.groupBy(*FILE_COLUMNS).agg(
        *named(
            row_count=F.count("*"),
            run_ids=F.count_distinct("id"),
            proposed_nodes=F.sum(length_or_zero("optimizedtopology.id")),
        )
    )
    known_files = staged_before.select(
        *FILE_COLUMNS, F.lit(True).alias("known")
    ).distinct()
    return inventory.join(known_files, list(FILE_COLUMNS), "left").select(
        times.slot().alias("slot"),
        "filename",
        "row_count",
        "run_ids",
        "proposed_nodes",
        F.col("known").isNull().alias("is_new"),
    )
