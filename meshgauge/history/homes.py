"""History of each home across optimization runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshgauge.functions import profile, radios, times
from meshgauge.functions.radios import CURRENT, RadioPair
from meshgauge.functions.values import collect_union, holds, named
from meshgauge.kpis.outcomes import run_outcomes
from meshgauge.kpis.topology import pair_rows, radio_rows
from meshgauge.operators.sequences import find_streaks, with_sessions


def valid_home_rows(staged: DataFrame) -> DataFrame:
    """Add the creation time as ``at`` and drop rows with a null home, run id or creation time."""
    return staged.withColumn("at", times.creation_time()).dropna(
        subset=["locationid", "id", "at"]
    )


def optimization_bursts(
    staged: DataFrame, gap_minutes: int = 30, min_runs: int = 3
) -> DataFrame:
    """Return each home's sessions of at least ``min_runs`` runs, with their triggers.

    A new session starts when the gap between consecutive records exceeds ``gap_minutes``.
    """
    failed = holds(F.col("status") != profile.SUCCEEDED).alias("failed")
    events = (
        valid_home_rows(staged)
        .select("locationid", "id", "at", "triggers", failed)
        .distinct()
    )
    runs = (
        with_sessions(events, ["locationid"], gap_minutes)
        .groupBy("locationid", "session", "id")
        .agg(
            *named(
                started_at=F.min("at"),
                ended_at=F.max("at"),
                failed=F.max("failed"),
                triggers=collect_union("triggers"),
            )
        )
    )
    sessions = runs.groupBy("locationid", "session").agg(
        *named(
            started_at=F.min("started_at"),
            ended_at=F.max("ended_at"),
            runs=F.count("*"),
            failed_runs=F.count_if("failed"),
            triggers=collect_union("triggers"),
        )
    )
    return sessions.filter(F.col("runs") >= min_runs).drop("session")


def proposal_adoption(staged: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compare each run's proposed channel changes with the current topology of the home's next run.

    ``adopted`` counts the ``moves`` that took effect; it is null for a home's last run.
    Comparing it with ``reported_applied`` shows how reliable rollout reports are.
    """

    def pair_columns(pair: RadioPair) -> dict[str, Column]:
        return {
            "nodemac": pair.node["id"],
            "freqband": radios.band(pair.current),
            "channel": F.when(radios.changes_channel(pair), pair.proposed["channel"]),
        }

    valid_rows = valid_home_rows(staged)
    location_id = F.col("locationid")
    run_keys = ["locationid", "optimizationid"]
    next_run_keys = ["locationid", "next_optimizationid"]
    channel_keys = ["nodemac", "freqband", "channel"]

    # Using the run id as the value makes each run its own streak, so next_value is the next run id.
    run_starts = valid_rows.groupBy(location_id, F.col("id").alias("value")).agg(
        F.min("at").alias("at")
    )
    next_runs = find_streaks(run_starts, ["locationid"]).selectExpr(
        "locationid", "value AS optimizationid", "next_value AS next_optimizationid"
    )
    changes = pair_rows(
        valid_rows, pair_columns, locationid=location_id, optimizationid=F.col("id")
    ).dropna()
    current_radios = radio_rows(
        valid_rows, CURRENT, locationid=location_id, next_optimizationid=F.col("id")
    )
    observed_channels = current_radios.selectExpr(
        *next_run_keys,
        "node.id AS nodemac",
        "radio.freqBand AS freqband",
        "radio.channel",
        "true AS in_place",
    )
    adopted_count = F.when(
        F.col("next_optimizationid").isNotNull(), F.count("in_place")
    )
    # Force sort-merge joins: Spark's size estimates ignore explode, so it might broadcast all radios.
    return (
        changes.distinct()
        .join(next_runs.hint("merge"), run_keys)
        .join(
            observed_channels.distinct().hint("merge"),
            [*next_run_keys, *channel_keys],
            "left",
        )
        .groupBy(*run_keys, "next_optimizationid")
        .agg(*named(moves=F.count("*"), adopted=adopted_count))
        .join(run_outcomes(outcomes), "optimizationid", "left")
        .select(
            *run_keys,
            "moves",
            "next_optimizationid",
            "adopted",
            holds(F.col("applied")).alias("reported_applied"),
        )
    )
