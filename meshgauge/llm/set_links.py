"""Link similar sets within groups without enumerating all pairs in a group.

Only connectivity matters, so each member is first compared with just its group's leader. Two
members that both match the leader need not be compared, so a group of near-duplicates costs one
comparison per member. Unmatched members (flagged ``stray``) are compared with all other members
in bounded-size tiles, each emitting at most a spanning forest. Both steps preserve connectivity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshgauge.llm import ragged
from meshgauge.llm.batches import Columns, map_partition, map_slices
from meshgauge.operators.joins import lookup
from meshgauge.session import ScratchTables, save_table

# Target number of members per tile block; fewer if their sets would exceed the byte budget.
BLOCK_MEMBERS = 256
_BLOCK_BYTES = 8 << 20
_EDGES_PER_BATCH = 10_000


@dataclass(frozen=True)
class JaccardTest:
    """Test whether two sets have a Jaccard similarity of at least ``percent``.

    If ``sketch_size`` is set, the inputs are bottom-k sketches. Their k smallest combined values
    form the sketch of the union, and the fraction of those present in both estimates similarity.
    The estimate need only reach ``estimated_percent``. Sketches too short to have been truncated
    are compared exactly against ``percent``.
    """

    percent: int
    sketch_size: int | None = None
    estimated_percent: int = 0

    def __call__(
        self, query: np.ndarray, candidates: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Test a sorted, non-empty query set against each candidate set."""
        sizes = offsets[1:] - offsets[:-1]
        query_rank = query.searchsorted(candidates)
        in_both = query.take(query_rank, mode="clip") == candidates
        intersection_size = np.add.reduceat(in_both, offsets[:-1])
        union_size = len(query) + sizes - intersection_size
        passes_exact = 100 * intersection_size >= self.percent * union_size
        if not (k := self.sketch_size):
            return passes_exact
        unshared_cumsum = ragged.lengths_to_offsets(~in_both)
        union_rank = (
            query_rank
            + unshared_cumsum[:-1]
            - unshared_cumsum[offsets[:-1]].repeat(sizes)
        )
        sketch_overlap = np.add.reduceat(in_both & (union_rank < k), offsets[:-1])
        return np.where(
            union_size < k,
            passes_exact,
            100 * sketch_overlap >= self.estimated_percent * k,
        )


def link_within_groups(
    members: DataFrame, sets: DataFrame, is_similar: JaccardTest
) -> DataFrame:
    """Return similar pairs with the same connected components as all within-group similar pairs.

    Args:
        members: Distinct rows of ``group``, ``doc_id`` and ``centrality``. The most central
            member becomes the group leader; this choice affects only performance.
        sets: One row per ``doc_id``, with ``values`` holding the bytes of sorted 64-bit integers.
    """
    with ScratchTables(members.sparkSession) as scratch:
        groups = members.groupBy("group").agg(
            F.min(F.struct(-F.col("centrality"), "doc_id"))["doc_id"].alias("leader"),
            F.count("*").alias("size"),
        )
        non_leaders = scratch.save(
            lookup(members, groups.filter("size > 1"), ["group"])
            .filter("doc_id <> leader")
            .select("group", "size", "doc_id", "leader")
        )
        pairs = (
            non_leaders.select("doc_id", "leader")
            .distinct()
            .join(sets, "doc_id")
            .join(
                sets.selectExpr("doc_id AS leader", "values AS leader_values"), "leader"
            )
            .select("doc_id", "leader", "values", "leader_values")
        )
        comparisons = scratch.save(
            map_slices(
                pairs,
                partial(_compare_with_leaders, is_similar),
                "doc_id long, leader long, bytes long, stray boolean",
            )
        )
        candidates = scratch.save(
            non_leaders.filter("size > 2").join(comparisons, ["doc_id", "leader"])
        )
        tile_edges = map_partition(
            _tiles(candidates, sets),
            partial(_link_tiles, is_similar),
            "doc_id long, other long",
        )
        return save_table(
            tile_edges.union(comparisons.filter("NOT stray").select("doc_id", "leader"))
        )


def _compare_with_leaders(
    is_similar: JaccardTest,
    ids: pa.Array,
    leaders: pa.Array,
    sets: pa.Array,
    leader_sets: pa.Array,
) -> Columns:
    data, byte_offsets = ragged.flat_bytes(sets)
    values = data.view(np.int64)
    offsets = byte_offsets // 8
    matches_leader = np.empty(len(ids), bool)
    runs = ragged.run_offsets(leaders.to_numpy())
    for start, end, leader_set in zip(
        runs, runs[1:], leader_sets.take(runs[:-1]).to_pylist()
    ):
        matches_leader[start:end] = is_similar(
            np.frombuffer(leader_set, np.int64),
            values[offsets[start] : offsets[end]],
            offsets[start : end + 1] - offsets[start],
        )
    return {
        "doc_id": ids,
        "leader": leaders,
        "bytes": np.diff(byte_offsets),
        "stray": ~matches_leader,
    }


def _tiles(non_leaders: DataFrame, sets: DataFrame) -> DataFrame:
    """Partition each group into tiles: blocks of unmatched members by blocks of all non-leaders."""
    effective_bytes = F.greatest("bytes", F.lit(_BLOCK_BYTES // BLOCK_MEMBERS))

    def count_blocks(sizes: Column) -> Column:
        return F.ceil(F.sum(sizes) / _BLOCK_BYTES).cast("int")

    grids = non_leaders.groupBy("group").agg(
        count_blocks(F.when(F.col("stray"), effective_bytes)).alias("n_rows"),
        count_blocks(effective_bytes).alias("n_columns"),
    )
    column_tiles = "transform(sequence(0, n_rows - 1), r -> struct(r AS row, own_column AS column))"
    row_tiles = "transform(sequence(0, n_columns - 1), c -> struct(own_row AS row, c AS column))"
    tile_key = ["group", "row", "column"]
    return (
        lookup(non_leaders, grids.filter("n_rows > 0"), ["group"])
        .join(sets, "doc_id")
        .selectExpr(
            "*",
            "pmod(hash(doc_id, 1), n_rows) own_row",
            "pmod(hash(doc_id), n_columns) own_column",
        )
        .selectExpr(
            "*",
            f"inline(IF(stray, array_union({column_tiles}, {row_tiles}), {column_tiles}))",
        )
        .selectExpr(
            *tile_key,
            "doc_id",
            "stray",
            "stray AND row = own_row AS in_row",
            "column = own_column AS in_column",
            "values",
        )
        .repartition(*tile_key)
        .sortWithinPartitions(*tile_key, "doc_id")
    )


def _link_tiles(
    is_similar: JaccardTest, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    tiles = (
        [row[3:] for row in tile] for _, tile in groupby(rows, itemgetter(0, 1, 2))
    )
    edges = (edge for tile in tiles for edge in _spanning_links(is_similar, tile))
    while batch := list(islice(edges, _EDGES_PER_BATCH)):
        yield dict(zip(("doc_id", "other"), zip(*batch)))


def _spanning_links(
    is_similar: JaccardTest, tile: list[tuple]
) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges from a tile's row block to its column block, using union-find."""
    # Members that match the leader are already connected, so they share the union-find node None.
    targets = [
        (doc_id, doc_id if is_unmatched else None, values)
        for doc_id, is_unmatched, _, in_column, values in tile
        if in_column
    ]
    if not targets:
        return
    target_ids, target_nodes, target_sets = zip(*targets)
    target_values = np.frombuffer(b"".join(target_sets), np.int64)
    offsets = ragged.lengths_to_offsets([len(values) // 8 for values in target_sets])
    parent: dict[int | None, int | None] = {}

    def find_root(node: int | None) -> int | None:
        while node in parent:
            node = parent[node]
        return node

    for doc_id, _, in_row, _, values in tile:
        if in_row:
            for match_idx in is_similar(
                np.frombuffer(values, np.int64), target_values, offsets
            ).nonzero()[0]:
                if (doc_root := find_root(doc_id)) != (
                    target_root := find_root(target_nodes[match_idx])
                ):
                    parent[doc_root] = target_root
                    yield doc_id, target_ids[match_idx]
