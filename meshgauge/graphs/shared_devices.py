"""Connected components of homes linked by moved or reused access points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshgauge.functions.values import named
from meshgauge.operators.components import connected_components
from meshgauge.operators.joins import lookup
from meshgauge.session import materialize


def linked_homes(staged_df: DataFrame) -> DataFrame:
    """Group homes that share access points, directly or transitively.

    ``group_id`` is the smallest home id in the group. Homes sharing a node are linked only to
    the one with the smallest id, so the edge count per node is linear in the number of homes.
    """
    home_nodes_df = materialize(
        staged_df.dropna(subset="locationid")
        .select("locationid", F.explode_outer("topology.id").alias("nodemac"))
        .distinct()
    )
    shared_nodes_df = (
        home_nodes_df.groupBy("nodemac")
        .agg(*named(holders=F.count("*"), first_holder=F.min("locationid")))
        .filter(F.col("holders") > 1)
    )
    edges_df = materialize(
        lookup(home_nodes_df, shared_nodes_df, ["nodemac"]).select(
            "locationid", "first_holder"
        )
    )

    components_df = connected_components(edges_df).toDF("locationid", "group_id")
    group_sizes_df = components_df.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_homes")
    )
    linked_homes_df = (
        edges_df.groupBy("locationid")
        .agg(F.count("*").alias("shared_nodes"))
        .join(components_df, "locationid", "left")
        .withColumn("group_id", F.coalesce("group_id", "locationid"))
        .transform(lookup, group_sizes_df, ["group_id"])
    )
    return (
        home_nodes_df.select("locationid")
        .distinct()
        .join(linked_homes_df, "locationid", "left")
        .selectExpr(
            "locationid",
            "coalesce(group_id, locationid) AS group_id",
            "coalesce(group_homes, 1) AS group_homes",
            "coalesce(shared_nodes, 0) AS shared_nodes",
        )
    )
