"""Exact nearest-neighbour search over binary codes using incremental multi-index hashing.

Implements Norouzi, Punjani and Fleet, "Fast Exact Search in Hamming Space with Multi-Index
Hashing" (2014). Codes are split into segments, each with its own hash table. Every step increases
the search radius of one segment by one bit, and by the pigeonhole principle all codes within
distance d have been seen after d + 1 steps. A query stops as soon as its kth best verified
distance is within the searched radius.

The corpus is hash-partitioned into shards and the queries into blocks. Each task indexes one shard
for one block, so neither side is broadcast or has to fit on one machine. The global kth neighbour
is much closer than the kth neighbour within one shard, so the first pass uses a small radius, and
only queries with fewer than k results are retried with a larger one.
"""

from __future__ import annotations

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meshgauge.llm import ragged
from meshgauge.llm.batches import Columns, with_computed_columns
from meshgauge.session import ScratchTables, save_table

# Search radius for each pass, as a fraction of the code length in bits.
_SEARCH_RADIUS_FRACTIONS = (1 / 8, 1 / 4, 1)
# Limits the candidates a task holds in memory, even if all its codes share one bucket.
_CANDIDATES_PER_BATCH = 1 << 21


def sign_codes(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Add a binary ``code`` with one bit per component, set where the component is positive.

    Null and NaN components map to 0. Null and empty vectors produce a null code.
    """

    def binarize(batch: pa.Array) -> Columns:
        sizes = batch.value_lengths().fill_null(0).to_numpy()
        offsets = ragged.lengths_to_offsets((sizes + 7) // 8)
        bits = np.zeros(8 * offsets[-1], bool)
        bits[ragged.concat_ranges(8 * offsets[:-1], sizes)] = (
            np.asarray(batch.flatten()) > 0
        )
        codes = ragged.binary_array(np.packbits(bits), offsets)
        return {"code": codes.take(pa.array(np.arange(len(sizes)), mask=sizes == 0))}

    return with_computed_columns(vectors, [column], binarize, "code binary")


def nearest_codes(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 10,
    shard_rows: int = 1 << 18,
    block_rows: int = 1 << 17,
) -> DataFrame:
    """Return the ``k`` nearest corpus rows for each query by Hamming distance.

    Both inputs need ``vec_id`` and a binary ``code``. Ties go to the smaller id, and a query that
    is in the corpus matches itself. Other columns and rows with a null id or code are ignored.
    Rows are deduplicated by id, keeping the maximum code. Shorter codes are zero-padded.

    Args:
        shard_rows: Approximate maximum number of corpus rows indexed per task.
        block_rows: Approximate maximum number of queries processed per task.

    Returns:
        ``query_id``, 1-based ``rank``, ``vec_id`` and ``distance``. A query has fewer than ``k``
        results only if the corpus has fewer than ``k`` rows.
    """
    spark = corpus.sparkSession
    with ScratchTables(spark) as scratch:
        corpus, pending = (
            scratch.save(_deduplicate_codes(df)) for df in (corpus, queries)
        )
        n_bytes = corpus.union(pending).agg(F.max(F.length("code"))).first()[0] or 1
        n_cores = spark.sparkContext.defaultParallelism
        n_shards = max(n_cores, math.ceil(corpus.count() / shard_rows))
        results = []
        for fraction in _SEARCH_RADIUS_FRACTIONS:
            n_blocks = max(1, math.ceil(pending.count() / block_rows))
            search = partial(_search_tile, k, n_bytes, int(8 * n_bytes * fraction))
            matches = _top_k(
                _search_tiles(corpus, pending, n_shards, n_blocks, search), k
            )
            results.append(
                save_table(
                    matches if fraction == 1 else _filter_complete_results(matches, k)
                )
            )
            completed = results[-1].selectExpr("query_id AS vec_id")
            pending = scratch.save(
                pending.join(completed, "vec_id", "left_anti"), replacing=pending
            )
            if pending.isEmpty():
                break
        return reduce(DataFrame.union, results)


class MultiIndex:
    """Per-segment hash tables for one shard, built from a byte matrix with one code per row."""

    def __init__(self, codes: np.ndarray) -> None:
        n_bits = 8 * codes.shape[1]
        # With as many buckets as codes, a probe finds one code on average.
        n_segments = math.ceil(n_bits / max(len(codes).bit_length(), 4))
        self._segments = np.array_split(np.arange(n_bits), n_segments)
        self._words = _to_uint64_words(codes)
        self._tables = []
        for keys, segment in zip(self._keys(codes), self._segments):
            counts = np.bincount(keys, minlength=1 << len(segment))
            self._tables.append(
                (np.argsort(keys), ragged.lengths_to_offsets(counts), counts)
            )
        self._bits_set = np.bitwise_count(np.arange(1 << len(self._segments[0])))
        self._flips: dict[tuple[int, int], np.ndarray] = {}

    def search(self, queries: np.ndarray, k: int, reach: int) -> tuple[np.ndarray, ...]:
        """Find each query's ``k`` nearest codes within Hamming distance ``reach``.

        Returns arrays of query index, distance and row index. Ties go to the lower row index.
        """
        words = _to_uint64_words(queries)
        keys = self._keys(queries)
        shape = (len(queries), reach + 1, len(self._words))
        top_hits = np.empty(0, np.int64)
        active = np.arange(len(queries))
        for search_radius in range(reach + 1):
            segment_radius, segment = divmod(search_radius, len(self._segments))
            query, row = self._probe(segment, segment_radius, keys[segment][active])
            query = active[query]
            distance = np.bitwise_count(words[query] ^ self._words[row]).sum(
                axis=1, dtype=int
            )
            in_range = distance <= reach
            hits = np.ravel_multi_index(
                (query[in_range], distance[in_range], row[in_range]), shape
            )

            top_hits = np.sort(np.concatenate([top_hits, hits]))
            top_hits = top_hits[ragged.run_offsets(top_hits)[:-1]]
            query, distance, _ = np.unravel_index(top_hits, shape)
            rank = ragged.concat_ranges(1, np.diff(ragged.run_offsets(query)))
            top_hits = top_hits[rank <= k]
            active = np.setdiff1d(
                active, query[(rank == k) & (distance <= search_radius)]
            )
            if not len(active):
                break
        return np.unravel_index(top_hits, shape)

    def _probe(
        self, segment: int, radius: int, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (key, row) index pairs that differ by exactly ``radius`` bits in this segment."""
        rows, offsets, counts = self._tables[segment]
        if (len(counts), radius) not in self._flips:
            flip_masks = np.flatnonzero(self._bits_set[: len(counts)] == radius)
            self._flips[len(counts), radius] = flip_masks
        buckets = keys[:, None] ^ self._flips[len(counts), radius]
        sizes = counts[buckets]
        candidates = rows[ragged.concat_ranges(offsets[buckets.ravel()], sizes.ravel())]
        return np.repeat(np.arange(len(keys)), sizes.sum(axis=1)), candidates

    def _keys(self, codes: np.ndarray) -> list[np.ndarray]:
        bits = np.unpackbits(codes, axis=1)
        return [
            bits[:, segment] @ (1 << np.arange(len(segment)))
            for segment in self._segments
        ]


def _deduplicate_codes(df: DataFrame) -> DataFrame:
    valid_rows = df.filter("vec_id IS NOT NULL AND code IS NOT NULL")
    by_id = valid_rows.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.max("code").alias("code"))


def _search_tiles(
    corpus: DataFrame, queries: DataFrame, n_shards: int, n_blocks: int, search: partial
) -> DataFrame:
    def hash_bucket(n_buckets: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets)).cast("int")

    def explode_buckets(n_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))

    shards = corpus.withColumn("shard", hash_bucket(n_shards)).withColumn(
        "block", explode_buckets(n_blocks)
    )
    blocks = queries.withColumn("shard", explode_buckets(n_shards)).withColumn(
        "block", hash_bucket(n_blocks)
    )
    # Tiles (shard-block pairs) are small but CPU-heavy, so Spark must not coalesce them by size.
    shards, blocks = (
        df.repartition(2 * n_shards, "shard", "block").groupBy("shard", "block")
        for df in (shards, blocks)
    )
    return shards.cogroup(blocks).applyInArrow(
        lambda shard, block: search(shard, block),
        "query_id long, vec_id long, distance int",
    )


def _search_tile(
    k: int, n_bytes: int, reach: int, shard: pa.Table, block: pa.Table
) -> pa.Table:
    query_ids, queries = _ids_and_codes(block, n_bytes)
    ids, codes = _ids_and_codes(shard.sort_by("vec_id"), n_bytes)
    # Among rows with the same code, only the first k can appear in any query's top k.
    words = _to_uint64_words(codes).T
    by_code = np.lexsort(words)
    duplicate_rank = ragged.concat_ranges(
        0, np.diff(ragged.run_offsets(*words[:, by_code]))
    )
    eligible = np.sort(by_code[duplicate_rank < k])

    results = [np.empty((3, 0), np.int64)]
    if len(eligible):
        index = MultiIndex(codes[eligible])
        batch_size = max(1, _CANDIDATES_PER_BATCH // len(eligible))
        for start in range(0, len(queries), batch_size):
            query, distance, row = index.search(
                queries[start : start + batch_size], k, reach
            )
            results.append(
                np.stack([query_ids[start + query], ids[eligible[row]], distance])
            )
    query_id, vec_id, distance = np.hstack(results)
    return pa.table(
        {"query_id": query_id, "vec_id": vec_id, "distance": distance.astype(np.int32)}
    )


def _ids_and_codes(table: pa.Table, n_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = ragged.flat_bytes(table["code"].combine_chunks())
    codes = np.zeros((table.num_rows, n_bytes), np.uint8)
    codes[np.arange(n_bytes) < np.diff(offsets)[:, None]] = data
    return table["vec_id"].to_numpy(), codes


def _to_uint64_words(codes: np.ndarray) -> np.ndarray:
    return np.pad(codes, [(0, 0), (0, -codes.shape[1] % 8)]).view(np.uint64)


def _top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "distance"
    ).filter(f"rank <= {k}")


def _filter_complete_results(matches: DataFrame, k: int) -> DataFrame:
    n_found = F.count("*").over(Window.partitionBy("query_id"))
    return (
        matches.withColumn("n_found", n_found).filter(f"n_found = {k}").drop("n_found")
    )
