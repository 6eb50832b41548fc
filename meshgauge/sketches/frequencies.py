"""Heavy hitters and quantiles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshgauge.functions import clusters, times
from meshgauge.kpis.runs import cluster_rows


def approx_busiest_nodes(
    staged: DataFrame, min_share: float = 0.01, counters: int = 16_384
) -> DataFrame:
    """Return the access points that appear in at least ``min_share`` of all staged rows.

    Node IDs are hashed into ``counters`` buckets, as in one row of a count-min sketch. Bucket
    counts never underestimate, so only nodes in buckets that reach the threshold are counted,
    which avoids shuffling every ID in the fleet. The reported counts are exact.
    """
    total_rows = staged.count()
    is_frequent = F.col("count") >= math.ceil(round(min_share * total_rows, 6))
    node_occurrences = (
        staged.select(F.explode(F.array_distinct("topology.id")).alias("nodemac"))
        .dropna()
        .withColumn("counter", F.pmod(F.xxhash64("nodemac"), F.lit(counters)))
    )
    frequent_buckets = node_occurrences.groupBy("counter").count().filter(is_frequent)
    return (
        node_occurrences.join(F.broadcast(frequent_buckets), "counter", "left_semi")
        .groupBy("nodemac")
        .count()
        .filter(is_frequent)
        .withColumnRenamed("count", "approx_rows")
        .withColumn("total_rows", F.lit(total_rows).cast("long"))
    )


def approx_runtime_quantiles(staged: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p95 and p99 per-cluster solver runtimes by source day and solver version.

    Each quantile is an observed runtime, with a relative rank error of at most ``1 / accuracy``.
    """
    fields = ["solver_version", "solver_runtime"]
    runtimes = (
        cluster_rows(staged, fields, source_day=times.source_day())
        .withColumn("runtime", clusters.last_runtime("solver_runtime"))
        .dropna(subset="runtime")
    )
    quantiles = F.percentile_approx("runtime", [0.5, 0.95, 0.99], accuracy)
    return runtimes.groupBy("source_day", "solver_version").agg(
        F.count("*").alias("clusters"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(("p50", "p95", "p99"))
        ),
    )
