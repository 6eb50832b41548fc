"""Write the hourly partitions of the core summary and track finished hours."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshgauge.kpis.outcomes import merge_outcome_flags
from meshgauge.kpis.summary import core_summary
from meshgauge.plans.digest import invalidate_digest_hours
from meshgauge.plans.progress import hour_backlog, collect_source_hours, filter_by_hours
from meshgauge.settings import DEFAULT_RULES, KpiRules
from meshgauge.sources.tables import Table
from meshgauge.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_LOG_SCHEMA = "source_hour string, finished_at timestamp"
_HOUR_FORMAT = "%Y-%m-%d %H"


def pending_hours(warehouse: Warehouse, slots: DataFrame) -> list[str]:
    """Return the source hours that have all four slots and are not yet marked finished."""
    backlog = hour_backlog(slots, warehouse.finished_hours.read_or_empty(_LOG_SCHEMA))
    return collect_source_hours(backlog.filter("pending"))


def logged_hours(warehouse: Warehouse) -> list[str]:
    """Return the source hours marked finished in the progress log."""
    return collect_source_hours(warehouse.finished_hours.read_or_empty(_LOG_SCHEMA))


def replace_hours(
    summary: Table,
    staged: DataFrame,
    hours: Sequence[str],
    rules: KpiRules = DEFAULT_RULES,
    verdicts: DataFrame | None = None,
) -> None:
    """Recompute the given source hours from staged rows and overwrite their summary partitions.

    Rows are partitioned by arrival time rather than creation time, so a late-arriving record
    never affects another partition. If ``verdicts`` is provided, the new rows are written with
    their rollout flags set.
    """
    rows = core_summary(filter_by_hours(staged, hours), rules)
    if verdicts is not None:
        rows = merge_outcome_flags(rows, verdicts)
    invalidate_digest_hours(summary, hours)
    summary.replace_partitions([(hour,) for hour in hours], rows)
    log.info("replaced %d hours of %s", len(hours), summary.name)


def read_summary_hours(summary: Table, hours: Sequence[str]) -> DataFrame:
    """Read the summary partitions for the given source hours."""
    return summary.read_partitions([(hour,) for hour in hours])


def mark_hours_finished(warehouse: Warehouse, hours: Sequence[str]) -> None:
    """Append hours to the progress log as one file. Call after all other writes for those hours."""
    if hours:
        entries = warehouse.spark.range(0, 1, numPartitions=1).select(
            F.explode(F.lit(list(hours))).alias("source_hour"),
            F.current_timestamp().alias("finished_at"),
        )
        warehouse.finished_hours.append(entries, regroup=False)


def store_pending_hours(
    warehouse: Warehouse,
    rules: KpiRules = DEFAULT_RULES,
    *,
    staged: DataFrame | None = None,
    verdicts: DataFrame | None = None,
) -> list[str]:
    """Write the summary for all pending hours and return them without marking them finished.

    Uses ``staged`` if provided. Otherwise reads the warehouse's staging table, whose slots come
    from the catalog's partition metadata without a table scan.
    """
    if staged is None:
        staged = warehouse.staging.read()
        slots = warehouse.staging.partition_rows()
    else:
        slots = staged
    hours = pending_hours(warehouse, slots)
    replace_hours(warehouse.summary, staged, hours, rules, verdicts)
    return hours


def summarize_pending_hours(
    warehouse: Warehouse,
    rules: KpiRules = DEFAULT_RULES,
    *,
    staged: DataFrame | None = None,
) -> list[str]:
    """Run :func:`store_pending_hours`, then mark the hours finished and return them."""
    hours = store_pending_hours(warehouse, rules, staged=staged)
    mark_hours_finished(warehouse, hours)
    return hours


def hours_between(first_hour: str, last_hour: str) -> list[str]:
    """Return all ``yyyy-MM-dd HH`` labels from ``first_hour`` to ``last_hour``, inclusive."""
    first, last = (
        datetime.strptime(label, _HOUR_FORMAT) for label in (first_hour, last_hour)
    )
    if first > last:
        raise ValueError(f"{first_hour!r} is after {last_hour!r}")
    step = timedelta(hours=1)
    return [
        (first + n * step).strftime(_HOUR_FORMAT)
        for n in range((last - first) // step + 1)
    ]
