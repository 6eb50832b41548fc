"""Skew-resistant operators for ordered data.

A window partitioned by key sorts all rows of a key on one core, and a single home can
account for a third of the log. These operators split each key into buckets (the ``slice``
column), then combine the results using only one or two rows per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meshgauge.functions.times import MICROS_PER_MINUTE, period_number
from meshgauge.functions.values import flag, holds, named
from meshgauge.operators.joins import join_nulls_equal
from meshgauge.session import materialize


def with_range_buckets(df: DataFrame, *order_cols: str) -> DataFrame:
    """Range-partition rows into buckets of similar size and add the bucket id as ``slice``.

    Buckets are sized by row count rather than time, so bursts are split evenly too. Boundaries
    are stable across task retries but are resampled on each evaluation, so a caller that reads
    the result more than once must materialize it.
    """
    return df.repartitionByRange(*order_cols).withColumn(
        "slice", F.spark_partition_id()
    )


def find_streaks(observations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group each key's consecutive observations of equal value into streaks (gaps and islands).

    Args:
        observations: The key columns, a non-null timestamp ``at`` and a non-null ``value``.
            Timestamp ties are broken by value.

    Returns:
        One row per streak: the keys, ``value``, ``started_at``, ``ended_at`` and
        ``observations``, plus ``previous_value``, ``next_value`` and ``next_started_at``
        from the adjacent streaks (null where there is none).
    """
    value = F.col("value")
    streak_start_flag = flag(~value.eqNullSafe(F.col("previous_value")))

    bucket_window = Window.partitionBy(*keys, "slice").orderBy("at", "value")
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = with_range_buckets(observations, *keys, "at", "value").withColumns(
        {
            "position": F.row_number().over(bucket_window),
            "previous_value": F.lag(value).over(bucket_window),
            "previous_at": F.lag("at").over(bucket_window),
            "slice_end": F.count("*").over(full_window) + 1,
            "slice_ended_at": F.max("at").over(full_window),
        }
    )
    segments = numbered.filter(streak_start_flag == 1).select(
        *keys,
        "slice",
        "value",
        "previous_value",
        *named(
            started_at=F.col("at"),
            ended_at=F.coalesce(
                F.lead("previous_at").over(bucket_window), "slice_ended_at"
            ),
            observations=F.coalesce(F.lead("position").over(bucket_window), "slice_end")
            - F.col("position"),
            next_value=F.lead(value).over(bucket_window),
            next_started_at=F.lead("at").over(bucket_window),
        ),
    )

    # An interior segment is a complete streak and stays in its bucket. Only a bucket's first and
    # last segments can continue in another bucket, so those are merged under a null bucket id.
    is_interior = F.col("previous_value").isNotNull() & F.col("next_value").isNotNull()
    merge_window = Window.partitionBy(*keys, "slice").orderBy("started_at", "value")
    neighbour_cols = {
        "previous_value": F.coalesce("previous_value", F.lag(value).over(merge_window)),
        "next_value": F.coalesce("next_value", F.lead(value).over(merge_window)),
        "next_started_at": F.coalesce(
            "next_started_at", F.lead("started_at").over(merge_window)
        ),
    }
    is_first = F.col("previous_value") != value
    is_last = F.col("next_value") != value
    return (
        segments.withColumn("slice", F.when(is_interior, F.col("slice")))
        .withColumns(neighbour_cols)
        .withColumn("stretch", F.sum(streak_start_flag).over(merge_window))
        .groupBy(*keys, "slice", "stretch", "value")
        .agg(
            *named(
                started_at=F.min("started_at"),
                ended_at=F.max("ended_at"),
                observations=F.sum("observations"),
                previous_value=F.max(F.when(is_first, F.col("previous_value"))),
                next_value=F.max(F.when(is_last, F.col("next_value"))),
                next_started_at=F.max(F.when(is_last, F.col("next_started_at"))),
            )
        )
        .drop("slice", "stretch")
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    bucket_expr: Column,
    weight: Column,
) -> DataFrame:
    """Add each key's inclusive cumulative sum of ``weight`` (``running_total``) and its ``total``.

    ``order_col`` must be unique within a key. ``bucket_expr`` must be non-decreasing in that
    order and have bounded cardinality.
    """
    bucketed = df.withColumn("slice", bucket_expr)
    bucket_totals = bucketed.groupBy(*keys, "slice").agg(F.sum(weight).alias("weight"))
    key_window = Window.partitionBy(*keys)
    offsets = bucket_totals.select(
        *keys,
        "slice",
        (F.sum("weight").over(key_window.orderBy("slice")) - F.col("weight")).alias(
            "offset"
        ),
        F.sum("weight").over(key_window).alias("total"),
    )
    bucket_window = Window.partitionBy(*keys, "slice").orderBy(order_col)
    return (
        join_nulls_equal(bucketed, offsets, [*keys, "slice"])
        .withColumn(
            "running_total", F.col("offset") + F.sum(weight).over(bucket_window)
        )
        .drop("slice", "offset")
    )


def with_sessions(
    events: DataFrame, keys: Sequence[str], gap_minutes: int
) -> DataFrame:
    """Sessionize events per key, starting a new ``session`` when a gap exceeds ``gap_minutes``.

    Events are bucketed by ``at`` into intervals of ``gap_minutes``. Events in a bucket always
    share a session, so only each bucket's first and last timestamps need to be sorted.
    """
    bucketed = events.withColumn("slice", period_number("at", gap_minutes))
    micros = F.unix_micros("at")
    bounds = bucketed.groupBy(*keys, "slice").agg(
        *named(first=F.min(micros), last=F.max(micros))
    )
    key_window = Window.partitionBy(*keys).orderBy("slice")
    gap_micros = F.col("first") - F.lag("last").over(key_window)
    start_flag = flag(~holds(gap_micros <= gap_minutes * MICROS_PER_MINUTE))
    sessions = bounds.select(
        *keys, "slice", F.sum(start_flag).over(key_window).alias("session")
    )
    return join_nulls_equal(bucketed, sessions, [*keys, "slice"]).drop("slice")


def with_global_rank(df: DataFrame, sort_key: Column) -> DataFrame:
    """Prepend ``place``, the 1-based global rank by a unique sort key, using range buckets."""
    bucketed = materialize(
        with_range_buckets(
            df.withColumns({"order": sort_key, "all": F.lit(0)}), "order"
        )
    )
    ranked = with_running_total(bucketed, ["all"], "order", F.col("slice"), F.lit(1))
    return ranked.select(F.col("running_total").alias("place"), *df.columns)
