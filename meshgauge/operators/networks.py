"""Analyse large numbers of directed graphs, one connected component (network) at a time.

Input rows are *subgraphs*: a ``graph`` id and ``vertices``, an array of structs with a non-null
string ``node``, a boolean ``marked`` and the node's ``targets``. A graph's subgraphs are merged.
A vertex is marked if any of its entries is, and targets that are not vertices are ignored.

Subgraphs are deduplicated first, and only those that reference a common node are co-located.
A graph id reused by millions of unrelated subgraphs is therefore spread across the cluster, and a
task holds one component in memory at a time. Deeper components need no additional shuffles.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from meshgauge.functions.values import sorted_distinct, flat_map
from meshgauge.operators.components import connected_components
from meshgauge.operators.joins import lookup
from meshgauge.session import save_table

# Pickle this module by value so that executors do not need meshgauge installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_PER_BATCH = 10_000


class Network(NamedTuple):
    """A directed graph as adjacency sets (``targets``) and the set of ``marked`` vertices."""

    targets: dict[str, set[str]]
    marked: set[str]


def map_networks(
    subgraphs: DataFrame, func: Callable[[Network], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each network and return its rows as ``graph`` plus ``schema`` columns."""
    output_schema = StructType.fromDDL(f"graph string, {schema}")
    arrow_type = to_arrow_type(output_schema)

    def analyse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sorted_subgraphs = (
            subgraph for batch in batches for subgraph in batch.to_pylist()
        )
        rows = (
            (graph, *row)
            for (graph, _), component in groupby(
                sorted_subgraphs, itemgetter("graph", "part")
            )
            for row in func(_merge_subgraphs(component))
        )
        while batch := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(batch, arrow_type))

    sorted_df = (
        _with_component_ids(subgraphs)
        .repartition("part")
        .sortWithinPartitions("part", "graph")
    )
    return sorted_df.mapInArrow(analyse_partition, output_schema)


def _with_component_ids(subgraphs: DataFrame) -> DataFrame:
    """Deduplicate subgraphs and assign one component id (``part``) to those linked by nodes.

    A subgraph's initial id is the hash of its graph id and smallest node. Hash collisions are
    harmless: they only group two unrelated networks together.
    """
    initial_id = F.xxhash64("graph", F.array_min("vertices.node"))
    subgraphs = save_table(
        subgraphs.where("size(vertices) > 0").distinct().withColumn("part", initial_id)
    )
    node_ids = F.concat(
        "vertices.node", flat_map(F.col("vertices.targets"), lambda ids: ids)
    )
    node_refs = subgraphs.select(
        "graph", "part", F.explode(sorted_distinct(node_ids)).alias("id")
    )
    shared_nodes = (
        node_refs.groupBy("graph", "id")
        .agg(F.min("part").alias("first"), F.max("part").alias("last"))
        .where("first < last")
    )
    components = connected_components(
        lookup(node_refs, shared_nodes, ["graph", "id"]).select("part", "first")
    )
    return subgraphs.join(
        components.withColumnRenamed("node", "part"), "part", "left"
    ).select("graph", F.coalesce("component", "part").alias("part"), "vertices")


def _merge_subgraphs(subgraphs: Iterable[dict]) -> Network:
    adjacency, marked = {}, set()
    for subgraph in subgraphs:
        for vertex in subgraph["vertices"]:
            adjacency.setdefault(vertex["node"], set()).update(vertex["targets"] or ())
            if vertex["marked"]:
                marked.add(vertex["node"])
    return Network(
        {node: {t for t in ids if t in adjacency} for node, ids in adjacency.items()},
        marked,
    )
