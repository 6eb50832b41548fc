"""Graph analyses of the proposed backhaul.

Each run has one graph, built from the union of its records. Vertices are the proposed nodes,
and each link is an edge from a node to its parent, provided the parent is in the proposal.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshgauge.functions import radios
from meshgauge.functions.radios import PROPOSED
from meshgauge.functions.values import sorted_distinct, named, record
from meshgauge.graphs import routes
from meshgauge.operators.networks import map_networks


def _backhaul_graphs(staged_df: DataFrame) -> DataFrame:
    """Build one subgraph per record, keyed by run id, with gateways flagged as ``marked``."""

    def to_vertex(node: Column) -> Column:
        parents = F.filter(node["wifiConfig"], radios.is_link)["parentId"]
        return record(
            node=node["id"], marked=node["isGateway"], targets=sorted_distinct(parents)
        )

    nodes = radios.nodes(PROPOSED, "isGateway", "wifiConfig")
    vertices = F.transform(
        F.filter(nodes, lambda node: node["id"].isNotNull()), to_vertex
    )
    return staged_df.dropna(subset="id").select(
        *named(graph=F.col("id"), vertices=vertices)
    )


def gateway_reachability(staged_df: DataFrame) -> DataFrame:
    """Find each proposed node's nearest ``gateway`` and ``hops`` to it; null if none is reachable.

    Unlike the islanding KPI, this also detects nodes downstream of an islanded node or in a loop.
    """
    return _analyse_per_run(
        staged_df, routes.nearest_gateways, "nodemac string, hops int, gateway string"
    )


def relay_load(staged_df: DataFrame) -> DataFrame:
    """Compute the child count, descendant count and depth for each proposed relay node."""
    return _analyse_per_run(
        staged_df,
        routes.loads,
        "nodemac string, children int, dependents int, depth int",
    )


def backhaul_loops(staged_df: DataFrame) -> DataFrame:
    """Find the cyclic strongly connected components and whether each has an outgoing link."""
    schema = "first_node string, members array<string>, loop_size int, has_exit boolean"
    return _analyse_per_run(staged_df, routes.loops, schema)


def _analyse_per_run(staged_df: DataFrame, analyse: Callable, schema: str) -> DataFrame:
    result_df = map_networks(_backhaul_graphs(staged_df), analyse, schema)
    return result_df.withColumnRenamed("graph", "optimizationid")
