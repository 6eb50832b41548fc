"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The number of edges never grows, and even a long chain takes only a logarithmic number of
steps in practice. Each step is an aggregation and a join, so the edges at the centre of a
giant component are never collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshgauge.operators.joins import lookup
from meshgauge.session import ScratchTables


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with ``component``, the smallest node in its connected component.

    The smallest node of each component has no output row of its own.

    Args:
        edges: Two non-null columns of the same type. Direction and duplicates are ignored.
    """
    endpoint_cols = edges.columns
    with ScratchTables(edges.sparkSession) as scratch:
        # Invariant: every edge points from its larger endpoint to its smaller one.
        directed_edges = scratch.save(
            edges.select(
                F.greatest(*endpoint_cols).alias("node"),
                F.least(*endpoint_cols).alias("component"),
            )
            .filter("node <> component")
            .distinct()
        )
        while not _is_star_forest(directed_edges):
            directed_edges = scratch.save(
                _small_star(_large_star(directed_edges)), replacing=directed_edges
            )
        return scratch.keep(directed_edges)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("component").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "component")
    return lookup(edges, min_neighbours, ["component"], "left").selectExpr(
        "node", "coalesce(smallest, component) AS component"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        lookup(edges, _min_neighbours(edges), ["node"])
        .selectExpr(
            "IF(component = smallest, node, component) AS node", "smallest AS component"
        )
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller one has no other edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, component, false) AS (end, points)"
    )
    per_node = endpoints.groupBy("end").agg(
        F.expr("max(points) AND count(*) > 1 AS unsettled")
    )
    return per_node.filter("unsettled").isEmpty()
