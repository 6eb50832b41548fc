"""Reconcile the stored summary against the staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshgauge.functions import times
from meshgauge.functions.values import named, sum_columns
from meshgauge.kpis.summary import OUTCOME_FLAGS, core_summary
from meshgauge.settings import DEFAULT_RULES, KpiRules


def summary_drift(
    stored_df: DataFrame, staged_df: DataFrame, rules: KpiRules = DEFAULT_RULES
) -> DataFrame:
    """Compare the stored summary with a recomputed one by hour, ignoring rollout flags.

    ``missing_rows`` are expected but not stored; ``surplus_rows`` are stored but not expected.

    States:
        expired: The hour is no longer in staging, so it cannot be checked.
        current: There are no missing or surplus rows.
        unsummarized: Rows are expected, but none are stored.
        stale: The hour has new rows or was computed with different rules, and needs restating.
    """
    expected_df = core_summary(staged_df, rules).drop(*OUTCOME_FLAGS)
    # Wrap each row in a struct so the aggregation copies it as a single value.
    compare_cols = ("source_hour", F.struct(*expected_df.columns).alias("row"))
    combined_df = expected_df.select(
        *compare_cols, *named(stored_rows=F.lit(0), expected_rows=F.lit(1))
    ).union(stored_df.select(*compare_cols, F.lit(1), F.lit(0)))
    sum_exprs = sum_columns("stored_rows", "expected_rows")
    per_hour_df = (
        combined_df.groupBy("source_hour", "row")
        .agg(*sum_exprs)
        .groupBy("source_hour")
        .agg(
            *sum_exprs,
            F.expr("sum(greatest(expected_rows - stored_rows, 0)) AS missing_rows"),
            F.expr("sum(greatest(stored_rows - expected_rows, 0)) AS surplus_rows"),
        )
    )
    staged_hours_df = staged_df.select(
        *named(source_hour=times.source_hour(), staged=F.lit(True))
    )
    state = (
        F.when(F.col("staged").isNull(), "expired")
        .when(F.col("missing_rows") + F.col("surplus_rows") == 0, "current")
        .when(F.col("stored_rows") == 0, "unsummarized")
        .otherwise("stale")
    )
    hours_df = per_hour_df.join(
        staged_hours_df.distinct(), "source_hour", "full"
    ).fillna(0)
    return hours_df.withColumn("state", state).drop("staged")
