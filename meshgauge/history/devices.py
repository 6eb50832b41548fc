"""History of each access point and radio across optimization runs.

An *observation* is a distinct (device, creation time) pair, so results are unaffected by
duplicate or out-of-order records. Devices are tracked across homes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshgauge.functions import radios, times
from meshgauge.functions.radios import CURRENT, PROPOSED, RadioPair
from meshgauge.functions.values import holds, named, sum_columns
from meshgauge.kpis.topology import ROLE_FIELDS, node_rows, pair_rows, radio_rows
from meshgauge.operators.joins import lookup
from meshgauge.operators.sequences import (
    find_streaks,
    with_running_total,
    with_range_buckets,
)
from meshgauge.session import materialize
from meshgauge.settings import DEFAULT_RULES, KpiRules


def _observed_intervals(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return intervals of constant ``value`` per key, taking the maximum on timestamp ties."""
    observations = (
        events.dropna().groupBy(*keys, "at").agg(F.max("value").alias("value"))
    )
    return find_streaks(observations, keys)


def node_firmware_history(staged: DataFrame) -> DataFrame:
    """Return each access point's firmware history as contiguous validity periods (SCD Type 2).

    ``valid_to`` is null for the current period; ``is_return`` marks a rollback to a version
    that the node ran before.
    """
    events = node_rows(
        staged, CURRENT, "firmwareVersion", at=times.creation_time()
    ).selectExpr("node.id AS nodemac", "at", "node.firmwareVersion AS value")
    periods = _observed_intervals(events, ["nodemac"])
    periods = materialize(with_range_buckets(periods, "nodemac", "started_at"))
    first_use = periods.groupBy("nodemac", "value").agg(
        F.min("started_at").alias("first_used_at")
    )
    return (
        with_running_total(periods, ["nodemac"], "started_at", F.col("slice"), F.lit(1))
        .transform(lookup, first_use, ["nodemac", "value"])
        .selectExpr(
            "nodemac",
            "int(running_total) AS period_no",
            "value AS firmware",
            "observations",
            "started_at AS valid_from",
            "next_started_at AS valid_to",
            "started_at > first_used_at AS is_return",
        )
    )


def channel_flapping(staged: DataFrame, within_hours: int = 24) -> DataFrame:
    """Find radios whose proposed channel alternates between two values.

    A *flap* is a channel switch that reverts the previous switch (A -> B -> A) at most
    ``within_hours`` after it.
    """
    events = radio_rows(staged, PROPOSED, at=times.creation_time()).selectExpr(
        "node.id AS nodemac",
        "radio.freqBand AS freqband",
        "at",
        "radio.channel AS value",
    )
    duration_us = F.unix_micros("next_started_at") - F.unix_micros("started_at")
    is_reverted = F.col("next_value") == F.col("previous_value")
    return (
        _observed_intervals(events, ["nodemac", "freqband"])
        .groupBy("nodemac", "freqband")
        .agg(
            *sum_columns("observations"),
            F.count("previous_value").alias("switches"),
            F.count_if(
                is_reverted & (duration_us <= within_hours * times.MICROS_PER_HOUR)
            ).alias("flaps"),
        )
        .filter(F.col("flaps") > 0)
    )


def islanded_streaks(
    staged: DataFrame, min_length: int = 3, rules: KpiRules = DEFAULT_RULES
) -> DataFrame:
    """Find streaks of consecutive proposals that leave an extender without a parent."""

    def pair_columns(pair: RadioPair) -> dict[str, Column]:
        return {
            "nodemac": F.when(radios.is_extender(pair.node, rules), pair.node["id"]),
            "value": holds(radios.is_link(pair.proposed)),
        }

    events = pair_rows(staged, pair_columns, *ROLE_FIELDS, at=times.creation_time())
    has_parent = F.col("value")
    return (
        _observed_intervals(events, ["nodemac"])
        .filter(~has_parent & (F.col("observations") >= min_length))
        .select(
            "nodemac",
            "started_at",
            "ended_at",
            "observations",
            *named(ongoing=F.col("next_value").isNull()),
        )
    )
