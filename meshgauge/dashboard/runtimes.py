"""End-to-end runtime metrics for optimization runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meshgauge.functions import profile, times
from meshgauge.functions.values import named
from meshgauge.operators.sequences import with_running_total

# Runtimes are ranked within log-scale buckets, with this many buckets per doubling.
_BUCKETS_PER_OCTAVE = 256


def _filter_valid_runtimes(staged_df: DataFrame) -> DataFrame:
    """Return the staged rows with a valid, non-negative ``runtime``."""
    return staged_df.select(
        *named(
            source_day=times.source_day(),
            partnerid=profile.partner(),
            optimizationid=F.col("id"),
            optimizationtype=F.col("optimizationtype"),
            node_count=profile.node_count(),
            runtime=profile.e2e_runtime(),
        )
    ).filter(F.col("runtime") >= 0)


def runtime_percentiles(
    staged_df: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact nearest-rank runtime percentiles by optimization type and network size.

    Spark's exact percentile holds all of a group's values in one task. To avoid that, rows are
    pre-aggregated by runtime and then ranked within buckets.
    """
    group_cols = ("optimizationtype", "node_count")
    counts_df = (
        _filter_valid_runtimes(staged_df).groupBy(*group_cols, "runtime").count()
    )
    bucket = F.floor(
        F.log2("runtime") * _BUCKETS_PER_OCTAVE
    )  # Null for 0; nulls sort first.
    ranked_df = with_running_total(
        counts_df, group_cols, "runtime", bucket, F.col("count")
    )
    return ranked_df.groupBy(*group_cols).agg(
        F.sum("count").alias("row_count"),
        *(
            F.expr(
                f"min(runtime) FILTER (WHERE 100 * running_total >= {p} * total) AS p{p}"
            )
            for p in percentiles
        ),
        F.max("runtime").alias("max_runtime"),
    )


def slowest_runs(staged_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the slowest runs per partner and source day, breaking ties by ascending run ID.

    Spark applies the top-N limit within each task before the shuffle for the final ranking.
    """
    group_cols = ("source_day", "partnerid")
    runs_df = (
        _filter_valid_runtimes(staged_df)
        .filter(F.col("optimizationid").isNotNull())
        .groupBy(*group_cols, "optimizationid")
        .agg(*named(runtime=F.max("runtime"), node_count=F.max("node_count")))
    )
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("runtime"), "optimizationid"
    )
    return (
        runs_df.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(*group_cols, "place", "optimizationid", "runtime", "node_count")
    )
