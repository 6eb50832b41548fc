"""Feature extraction from staged rows.

Numeric features are used as is. String features are hashed into indicator columns, so a new
firmware version or partner needs no code change and no extra pass over the data.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from meshgauge.functions import profile, radios
from meshgauge.functions.radios import CURRENT, RadioPair
from meshgauge.functions.values import (
    sorted_distinct,
    bind,
    flat_map,
    holds,
    length_or_zero,
    count_occurrences,
    or_empty,
    record,
)

_NUM_HASHED_FEATURES = 512
_NUM_HASHED_LIST_FEATURES = 128

# The effects a proposal can have on a radio; :func:`proposal_effects` counts each.
EFFECTS = ("moved", "resized", "reparented", "unchecked", "mismatched", "put_to_sleep")


def request_features() -> dict[str, Column]:
    """Return the features known before the optimizer starts: home size, equipment and settings."""
    reported_count = F.nullif(F.array_size(f"{CURRENT}.id"), F.lit(0))
    node_count = F.coalesce(reported_count, profile.node_count(), F.lit(0))
    all_radios = flat_map(
        F.col(f"{CURRENT}.wifiConfig"), lambda node_radios: node_radios
    )
    return {
        "log_nodes": F.log(F.greatest(node_count, F.lit(1))),
        "size_unknown": (node_count == 0).cast("double"),
        "radios_per_node": F.coalesce(
            length_or_zero(all_radios) / reported_count, F.lit(0.0)
        ),
        "optimizationtype": F.col("optimizationtype"),
        "partnerid": profile.partner(),
        "dfsstate": profile.dfs_mode(),
        "triggers": sorted_distinct(or_empty("triggers")),
        "firmware": F.array_join(sorted_distinct(f"{CURRENT}.firmwareVersion"), "+"),
    }


def proposal_effects() -> Column:
    """Return a struct with the number of affected radios for each of the :data:`EFFECTS`."""

    def flag_effects(pair: RadioPair, unchecked_channels: Column) -> Column:
        effects = (
            radios.changes_channel(pair),
            radios.changes_width(pair),
            pair.current["parentId"] != pair.proposed["parentId"],
            F.array_contains(unchecked_channels, pair.proposed["channel"]),
            radios.has_parent_channel_mismatch(pair),
            radios.is_dormant(pair.proposed) & ~holds(radios.is_dormant(pair.current)),
        )
        return record(**dict(zip(EFFECTS, map(holds, effects), strict=True)))

    def count_effects(flags: Column) -> Column:
        return record(
            **{name: count_occurrences(flags[name], F.lit(True)) for name in EFFECTS}
        )

    effect_flags = bind(
        radios.unchecked_radar_channels(),
        lambda unchecked: radios.map_radio_pairs(
            lambda pair: flag_effects(pair, unchecked)
        ),
    )
    return bind(effect_flags, count_effects)


def with_feature_vector(df: DataFrame, feature_cols: Collection[str]) -> DataFrame:
    """Add a ``features`` vector built from ``feature_cols``, hashing arrays element by element."""
    array_cols = [
        name for name in feature_cols if isinstance(df.schema[name].dataType, ArrayType)
    ]
    scalar_cols = [name for name in feature_cols if name not in array_cols]
    hashers = [FeatureHasher(numFeatures=_NUM_HASHED_FEATURES, inputCols=scalar_cols)]
    hashers += [
        HashingTF(numFeatures=_NUM_HASHED_LIST_FEATURES, inputCol=name)
        for name in array_cols
    ]
    hashed_cols = [f"hashed_{index}" for index in range(len(hashers))]
    for hasher, output_col in zip(hashers, hashed_cols):
        df = hasher.setOutputCol(output_col).transform(df)
    return (
        VectorAssembler(inputCols=hashed_cols, outputCol="features")
        .transform(df)
        .drop(*hashed_cols)
    )
