"""Rollout outcomes: whether a proposal's rollout was attempted and whether it succeeded."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshgauge.functions.profile import SUCCEEDED
from meshgauge.functions.times import date_literal
from meshgauge.functions.values import holds
from meshgauge.operators.joins import lookup

# The ``source_type`` of changes requested by the optimizer.
OPTIMIZER_SOURCE = "MESH"


def optimizer_outcomes(outcomes: DataFrame, since: date | None = None) -> DataFrame:
    """Filter to optimizer-initiated attempts and add ``succeeded``, false for a null status."""
    attempts = outcomes.filter(F.col("source_type") == OPTIMIZER_SOURCE)
    if since:
        attempts = attempts.filter(F.col("dt") >= date_literal(since))
    succeeded = holds(F.col("topology_change_status") == SUCCEEDED)
    return attempts.select(
        "optimizationid", "dt", "reported_at", succeeded.alias("succeeded")
    )


def run_outcomes(outcomes: DataFrame) -> DataFrame:
    """Aggregate attempts per run into ``applied`` (any succeeded) and ``first_applied_at``."""
    return (
        optimizer_outcomes(outcomes)
        .dropna(subset="optimizationid")
        .groupBy("optimizationid")
        .agg(
            F.max("succeeded").alias("applied"),
            F.min(F.when(F.col("succeeded"), F.col("reported_at"))).alias(
                "first_applied_at"
            ),
        )
    )


def daily_outcomes(outcomes: DataFrame, since: date | None = None) -> DataFrame:
    """Aggregate attempts per run and ``attempt_day``; ``applied`` is true if any succeeded."""
    return (
        optimizer_outcomes(outcomes, since)
        .dropna(subset=["optimizationid", "dt"])
        .groupBy("optimizationid", F.col("dt").cast("string").alias("attempt_day"))
        .agg(F.max("succeeded").alias("applied"))
    )


def labelled_day(timewindow: Column | str) -> Column:
    """Extract the ``yyyy-MM-dd`` date from an hour label, or an empty string if there is none.

    A 13-character label contains at most one date. Extracting it lets Spark use an equi-join
    instead of a substring match.
    """
    return F.regexp_extract(timewindow, r"\d{4}-\d\d-\d\d", 0)


def merge_outcome_flags(
    summary: DataFrame, outcomes: DataFrame, *, keep_successes: bool = False
) -> DataFrame:
    """Update both outcome flags on summary rows that have an outcome on their creation day.

    Unmatched rows keep their flags.

    Args:
        summary: Rows with at least ``optimizationid``, ``timewindow`` and the two flags.
        outcomes: The result of :func:`daily_outcomes`.
        keep_successes: Never overwrite a stored success with a failure. Needed when
            ``outcomes`` covers only some of a day's attempts, as in a micro-batch.
    """
    applied = F.col("applied")
    if keep_successes:
        applied = applied | (F.col("topology_change_succeeded") == 1)
    flags = {
        "topology_change_succeeded": F.coalesce(
            applied.cast("int"), "topology_change_succeeded"
        ),
        "topology_change_failed": F.coalesce(
            (~applied).cast("int"), "topology_change_failed"
        ),
    }
    return (
        summary.withColumn("attempt_day", labelled_day("timewindow"))
        .transform(lookup, outcomes, ["optimizationid", "attempt_day"], "left")
        .withColumns(flags)
        .selectExpr(*summary.columns)
    )
