"""A small index table describing the contents of each hourly summary partition.

The summary never expires, so the outcome merge and the filter lists use the digest to avoid a full
scan. The digest is derived data: a missing hour is read once and added, so code that modifies the
runs of a stored hour only needs to call :func:`invalidate_digest_hours` first.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshgauge.dashboard.selections import filter_options
from meshgauge.kpis.outcomes import labelled_day
from meshgauge.plans.progress import collect_source_hours
from meshgauge.session import materialize
from meshgauge.sources.tables import Table

# The ``dimension`` value for entries that list the creation days reported by an hour's runs.
LABELLED_DAY = "labelled_day"


def hour_digest(summary: Table) -> DataFrame:
    """Add any missing hours to the digest and return it.

    Each row holds a ``source_hour`` and the ``dimension`` and ``value`` of one of its filter
    options or creation days.
    """
    digest = summary.companion("digest")
    missing_partitions = summary.partitions() - {
        (hour,) for hour in _list_digest_hours(digest)
    }
    if missing_partitions or not digest.exists():
        summary_df = summary.read_partitions(missing_partitions)
        days = summary_df.select(
            "source_hour", F.lit(LABELLED_DAY), labelled_day("timewindow")
        )
        entries = filter_options(summary_df, per=["source_hour"]).union(days.distinct())
        # A single file is committed atomically, so an hour is never partially indexed.
        digest.append(entries.repartition(1), regroup=False)
    return digest.read()


def invalidate_digest_hours(summary: Table, hours: Collection[str]) -> None:
    """Remove the given hours from the digest. Call this before modifying their runs."""
    digest = summary.companion("digest")
    if stale_hours := set(_list_digest_hours(digest)).intersection(hours):
        remaining_df = digest.read().filter(~F.col("source_hour").isin(*stale_hours))
        digest.overwrite(materialize(remaining_df.repartition(1)), regroup=False)


def _list_digest_hours(digest: Table) -> list[str]:
    return collect_source_hours(digest.read()) if digest.exists() else []
