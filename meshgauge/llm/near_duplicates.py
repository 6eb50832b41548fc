"""Near-duplicate detection using bottom-k MinHash sketches, verified on the full shingle sets.

1. Hash each document's shingles with a single hash function and keep the k smallest values.
   Documents with identical shingle sets are deduplicated to one representative.
2. Build an inverted index to find documents with overlapping sketches. Near duplicates share most
   of their values, so each document can skip its most frequent ones (prefix filtering). This
   stops phrases like "of the" from producing long posting lists.
3. Within each posting list, filter pairs on the Jaccard estimate from the union sketch, with a
   wide safety margin. The connected components of the remaining pairs are the candidate groups.
4. Within each candidate group, verify pairs by exact Jaccard similarity. Full shingle sets are
   materialized only for candidates. The connected components of the matches are the final groups.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meshgauge.llm import ragged
from meshgauge.llm.batches import Columns, map_slices, with_computed_columns
from meshgauge.llm.columns import unique_name
from meshgauge.llm.set_links import BLOCK_MEMBERS, JaccardTest, link_within_groups
from meshgauge.llm.words import WordSpans, reduce_sliding_windows
from meshgauge.operators.components import connected_components
from meshgauge.operators.joins import lookup, prefilter_by_bitmap
from meshgauge.session import ScratchTables, save_table

# The version column is a checksum of the text that distinguishes rows with the same id.
_TEXT_KEY = ["doc_id", "version"]
_POSTINGS_SCHEMA = "group long, doc_id long, size long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Attributes:
        shingle_words: The number of consecutive words in a shingle, after ASCII lowercasing.
        percent: The minimum Jaccard similarity of the shingle sets, as a percentage.
        sketch_size: The number of hash values retained per document.
        miss_chance: The maximum false negative probability for a pair exactly at the threshold.
            It drops sharply for more similar pairs, and small sets are compared exactly.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_chance: float = 1e-6

    @property
    def least_overlap(self) -> int:
        """The minimum number of values a matching pair shares in a full union sketch.

        The bound holds except with probability ``miss_chance``.
        """
        k, p = self.sketch_size, self.percent / 100
        cdf = accumulate(
            math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k + 1)
        )
        return max(1, sum(probability <= self.miss_chance for probability in cdf))


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents transitively by near-duplicate ``text``.

    A text shorter than the shingle size is treated as a single shingle. A text that is null or has
    no words has no shingles and forms a singleton group. Shingles are compared by 64-bit hashes.
    If several rows share a ``doc_id``, one with the most shingles is used. Rows with a null id and
    all other columns are ignored.

    Returns:
        One row per ``doc_id``: ``n_shingles``, the size of its shingle set; ``component_id``, the
        smallest id in its group; and ``kept``, true for the document with that id.
    """
    return _assign_groups(docs, config).drop("version")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the ``kept`` row of each group from :func:`near_duplicate_groups`, unchanged."""
    join_keys = ["doc_id", unique_name()]
    kept_keys = (
        _assign_groups(docs, config)
        .filter("kept")
        .select("doc_id", "version")
        .toDF(*join_keys)
    )
    return (
        docs.withColumn(join_keys[1], F.xxhash64("text"))
        .join(kept_keys, join_keys, "left_semi")
        .dropDuplicates(join_keys)
        .to(docs.schema)
    )


def _assign_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts = docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text"
    )
    with ScratchTables(docs.sparkSession) as scratch:
        all_sketches = scratch.save(_compute_sketches(texts, config))
        members = scratch.save(_with_representatives(all_sketches))
        sketches = scratch.save(
            all_sketches.join(
                members.filter("doc_id = representative"), _TEXT_KEY, "left_semi"
            )
            .dropDuplicates(_TEXT_KEY)
            .select("doc_id", "values"),
            replacing=all_sketches,
        )
        candidates = scratch.save(
            _candidate_groups(sketches, config), replacing=sketches
        )
        candidate_keys = scratch.save(
            members.select(*_TEXT_KEY).join(candidates, "doc_id", "left_semi")
        )
        full_sets = scratch.save(_full_shingle_sets(texts, candidate_keys, config))
        unmatchable_docs = _find_unmatchable_docs(candidates, full_sets, config)
        pruned_candidates = scratch.save(
            candidates.join(unmatchable_docs, "doc_id", "left_anti")
        )
        edges = link_within_groups(
            pruned_candidates, full_sets, JaccardTest(config.percent)
        )

        components = connected_components(edges).withColumnRenamed(
            "node", "representative"
        )
        return save_table(
            members.join(components, "representative", "left")
            .withColumn(
                "component_id", F.coalesce("component", "representative", "doc_id")
            )
            .withColumn("kept", F.expr("doc_id = component_id"))
            .select("doc_id", "n_shingles", "component_id", "kept", "version")
        )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> Columns:
        sets = list(_shingle_sets(config.shingle_words, batch))
        return {
            "n_shingles": [len(values) for values in sets],
            "fingerprint": [
                hashlib.blake2b(values, digest_size=16).digest() for values in sets
            ],
            "values": [values[: config.sketch_size].tobytes() for values in sets],
        }

    schema = "n_shingles long, fingerprint binary, values binary"
    return with_computed_columns(texts, ["text"], sketch_batch, schema).drop("text")


def _with_representatives(sketches: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id`` and add a ``representative`` column.

    The representative is the smallest id with the same shingle set, or null if the set is empty.
    """
    unique_docs = (
        sketches.groupBy("doc_id")
        .agg(F.max(F.struct("n_shingles", "version", "fingerprint")).alias("chosen"))
        .select("doc_id", "chosen.*")
    )
    by_fingerprint = unique_docs.filter("n_shingles > 0").groupBy("fingerprint")
    representatives = by_fingerprint.agg(F.min("doc_id").alias("representative"))
    return lookup(unique_docs, representatives, ["fingerprint"], "left").drop(
        "fingerprint"
    )


def _candidate_groups(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Group by estimated similarity, returning ``group``, ``doc_id`` and ``centrality``."""
    size = config.sketch_size
    # Doubling this threshold would not lose any matches. It is kept low so that heavily templated
    # documents all match their group leader, which avoids comparing them pairwise.
    sketch_test = JaccardTest(config.percent, size, 50 * config.least_overlap // size)
    postings = save_table(_rare_postings(sketches, config))
    components = connected_components(
        link_within_groups(postings, sketches, sketch_test)
    )
    members = components.selectExpr(
        "component AS group", "explode(array(node, component)) AS doc_id"
    )
    return members.distinct().join(
        postings.select("doc_id", "centrality").distinct(), "doc_id"
    )


def _rare_postings(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the inverted index postings (``group``, ``doc_id``) that can produce a match.

    If two sketches share n values, they still share one after each drops its n - 1 most frequent
    values. A document's ``centrality`` is the mean posting list length across all its values.
    """
    postings = map_slices(sketches, _build_postings, _POSTINGS_SCHEMA)
    doc_frequencies = postings.groupBy("group").count().filter("count > 1")
    doc_window = Window.partitionBy("doc_id")
    frequency_rank = F.row_number().over(doc_window.orderBy(F.desc("count"), "group"))
    min_overlap = F.least(
        F.expr(f"(size * {config.percent} + 99) DIV 100"), F.lit(config.least_overlap)
    )
    return (
        lookup(postings, doc_frequencies, ["group"])
        .select(
            "group",
            "doc_id",
            (F.sum("count").over(doc_window) / F.col("size")).alias("centrality"),
            (frequency_rank >= min_overlap).alias("rare"),
        )
        .filter("rare")
        .drop("rare")
    )


def _build_postings(ids: pa.Array, sets: pa.Array) -> Columns:
    data, offsets = ragged.flat_bytes(sets)
    sizes = np.diff(offsets) // 8
    return {
        "group": data.view(np.int64),
        "doc_id": np.repeat(ids.to_numpy(), sizes),
        "size": np.repeat(sizes, sizes),
    }


def _full_shingle_sets(
    texts: DataFrame, keys: DataFrame, config: SimilarityConfig
) -> DataFrame:
    compute_sets = partial(_shingle_sets, config.shingle_words)
    candidate_texts = prefilter_by_bitmap(texts, keys, "doc_id").join(
        keys, _TEXT_KEY, "left_semi"
    )
    return map_slices(
        candidate_texts.dropDuplicates(_TEXT_KEY).select("doc_id", "text"),
        lambda ids, batch: {
            "doc_id": ids,
            "values": [s.tobytes() for s in compute_sets(batch)],
        },
        "doc_id long, values binary",
    )


def _find_unmatchable_docs(
    candidates: DataFrame, full_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find documents in large candidate groups that have too many unshared shingles to match.

    Counting prunes them in linear time, whereas pairwise comparison would take quadratic time.
    """
    large_groups = (
        candidates.groupBy("group").count().filter(F.col("count") > BLOCK_MEMBERS)
    )
    sets = full_sets.join(
        lookup(candidates, large_groups, ["group"]), "doc_id", "left_semi"
    )
    return (
        map_slices(sets, _build_postings, _POSTINGS_SCHEMA)
        .groupBy("group")
        .agg(
            F.expr("count(*) holders"),
            F.expr("min(doc_id) doc_id"),
            F.expr("min(size) size"),
        )
        .filter("holders = 1")
        .groupBy("doc_id", "size")
        .count()
        .filter(f"100 * (size - count) < {config.percent} * size")
    )


def _shingle_sets(width: int, texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    words = WordSpans.of(pc.ascii_lower(texts))
    # Zero-pad short texts so that all their words form a single shingle.
    offsets = ragged.lengths_to_offsets(np.maximum(words.counts, width))
    padded_hashes = np.zeros(offsets[-1], np.uint64)
    padded_hashes[ragged.concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    shingles = reduce_sliding_windows(padded_hashes, width).view(np.int64)
    n_shingles = (np.diff(offsets) - width + 1) * (words.counts > 0)
    for start, count in zip(offsets.tolist(), n_shingles.tolist()):
        values = np.sort(shingles[start : start + count])
        is_first = np.ones(count, bool)
        is_first[1:] = values[1:] != values[:-1]
        yield values[is_first]
