"""Merge rollout outcomes into the summary table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshgauge.kpis.outcomes import merge_outcome_flags, daily_outcomes
from meshgauge.kpis.summary import OUTCOME_FLAGS
from meshgauge.plans.digest import LABELLED_DAY, hour_digest
from meshgauge.plans.progress import collect_source_hours
from meshgauge.plans.summarize import read_summary_hours
from meshgauge.session import materialize
from meshgauge.settings import Calendar
from meshgauge.sources.tables import Table

log = logging.getLogger(__name__)


def reconcile_outcomes(
    summary: Table, outcomes: DataFrame, calendar: Calendar
) -> list[str]:
    """Update rollout flags from outcomes in the lookback window and return the changed hours."""
    return merge_verdicts(summary, daily_outcomes(outcomes, calendar.first_outcome_day))


def merge_verdicts(
    summary: Table, verdicts: DataFrame, *, keep_successes: bool = False
) -> list[str]:
    """Merge daily rollout verdicts into the summary and return the source hours that changed.

    A first pass scans only four columns to find the hours in which a flag changes. Only those
    partitions are rewritten, so rerunning the same merge is a no-op.
    """
    if not summary.exists():
        return []
    summary.finish_rewrite()
    verdicts = materialize(verdicts)
    flags = F.struct(*OUTCOME_FLAGS)
    candidates = (
        prune_summary_by_verdicts(summary, verdicts)
        .select("source_hour", "optimizationid", "timewindow", *OUTCOME_FLAGS)
        .withColumn("before", flags)
    )
    updated = merge_outcome_flags(candidates, verdicts, keep_successes=keep_successes)
    changed_hours = collect_source_hours(updated.filter(flags != F.col("before")))
    if changed_hours:
        rows = read_summary_hours(summary, changed_hours)
        summary.rewrite(
            merge_outcome_flags(rows, verdicts, keep_successes=keep_successes)
        )
    log.info(
        "updated rollout flags in %d hours of %s", len(changed_hours), summary.name
    )
    return changed_hours


def prune_summary_by_verdicts(summary: Table, verdicts: DataFrame) -> DataFrame:
    """Read only the summary partitions that contain a run created on a verdict's attempt day.

    Clock skew can place such a run in any source hour. The digest identifies the matching
    partitions, so no others are listed or scanned.
    """
    attempt_days = verdicts.selectExpr("attempt_day AS value").distinct()
    day_index = hour_digest(summary).filter(F.col("dimension") == LABELLED_DAY)
    return read_summary_hours(
        summary,
        collect_source_hours(day_index.join(attempt_days, "value", "left_semi")),
    )
