"""Join helpers for null-safe keys, skewed keys and size-bounded broadcasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of short keys to broadcast (a few tens of megabytes).
MOST_BROADCAST_KEYS = 500_000
_BITMAP_WORDS = 1 << 19


def join_nulls_equal(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe version of ``left.join(right, keys, how)`` that keeps the left key columns."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(key_aliases), F.expr(condition), how)
    return joined.drop(*key_aliases.values())


def lookup(
    rows: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows with potentially skewed keys to an aggregate grouped by the same keys.

    Spark splits a skewed join partition only if both inputs come directly from a shuffle
    and nothing downstream relies on the join's partitioning. A plain join would reuse the
    aggregate's partitioning and disable skew handling; a null-safe join does not. Null keys
    still never match.
    """
    return join_nulls_equal(rows, agg_df.dropna(subset=list(keys)), keys, how)


def broadcast_if_small(keys: DataFrame, key_count: int) -> DataFrame:
    """Hint a broadcast join for short keys if ``key_count`` is small, else a sort-merge join."""
    return F.broadcast(keys) if key_count <= MOST_BROADCAST_KEYS else keys.hint("merge")


def prefilter_by_bitmap(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose key is not in ``keys_df``, to reduce the shuffle in a later join.

    The keys are hashed into a fixed-size bitmap (a single-hash Bloom filter), which is broadcast.
    Matching rows are always kept. Beyond about ten million keys, false positives become common.
    """
    key_hash = F.xxhash64(key)
    word = F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_WORDS))
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, F.lit(64)).cast("int")
    )
    bitmap = keys_df.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    is_set = (word == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) != 0)
    return rows.join(F.broadcast(bitmap), is_set, "left_semi")
