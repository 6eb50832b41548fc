"""Anomaly detection for optimizer proposals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meshgauge.functions import profile, radios
from meshgauge.functions.radios import RadioPair
from meshgauge.functions.values import sorted_distinct, flat_map, named, record
from meshgauge.kpis.topology import ROLE_FIELDS
from meshgauge.operators.joins import broadcast_if_small
from meshgauge.operators.sequences import with_global_rank
from meshgauge.session import materialize

_TRAIT_COLUMNS = ("aspect", "context", "value")


def unusual_proposals(staged: DataFrame) -> DataFrame:
    """Rank all runs with anomalous proposals and list the reasons for each.

    A proposal is described by traits such as "in region EU, band 5G goes to channel 149". The
    model uses only each trait's frequency within its context, so it needs no labels or defect
    definitions. A trait's ``surprise`` is its information content minus the entropy of its
    context, in bits. A run's ``score`` sums the maximum ``surprise`` per aspect, so a large
    home does not score higher merely for having many radios.

    Returns:
        One row per run with an anomalous trait: ``place``, ``optimizationid``, ``score`` and
        ``reasons``, the top trait of each aspect with its frequency, most anomalous first.
    """
    proposals = staged.filter(F.col("id").isNotNull() & radios.has_proposal())
    proposal_traits = proposals.select(
        *named(optimizationid=F.col("id"), traits=_extract_traits())
    ).distinct()
    traits = materialize(proposal_traits).select("optimizationid", F.inline("traits"))
    anomalous_traits = materialize(_find_anomalous_traits(traits))

    per_aspect = (
        traits.join(
            broadcast_if_small(anomalous_traits, anomalous_traits.count()),
            list(_TRAIT_COLUMNS),
        )
        .groupBy("optimizationid", "aspect")
        .agg(F.max(F.struct("surprise", "reason")).alias("worst"))
    )
    scored = per_aspect.groupBy("optimizationid").agg(
        F.round(F.sum("worst.surprise"), 6).alias("score"),
        F.sort_array(F.collect_list("worst"), asc=False)["reason"].alias("reasons"),
    )
    return with_global_rank(scored, F.struct(-F.col("score"), "optimizationid"))


def _find_anomalous_traits(traits: DataFrame) -> DataFrame:
    """Return the traits whose information content exceeds their context's entropy by over 1 bit."""
    context_window = Window.partitionBy("aspect", "context")
    trait_counts = (
        traits.groupBy(*_TRAIT_COLUMNS)
        .count()
        .withColumn("total", F.sum("count").over(context_window))
    )
    probability = F.col("count") / F.col("total")
    entropy = F.sum(-probability * F.log2(probability)).over(context_window)
    reason = F.format_string(
        "%s [%s]: %s (%d of %d)", *_TRAIT_COLUMNS, "count", "total"
    )
    scored = trait_counts.select(
        *_TRAIT_COLUMNS, *named(surprise=-F.log2(probability) - entropy, reason=reason)
    )
    return scored.filter(F.col("surprise") > 1)


def _to_display_string(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit("?"))


def _build_trait(aspect: str, context: list[Column], *values: Column) -> Column:
    return record(
        aspect=F.lit(aspect),
        context=F.concat_ws(" ", *map(_to_display_string, context)),
        value=F.concat_ws(" -> ", *map(_to_display_string, values)),
    )


def _extract_traits() -> Column:
    """Extract a row's distinct traits: the proposed changes to each radio pair and to the home."""

    def build_radio_traits(pair: RadioPair) -> Column:
        configs = (pair.current, pair.proposed)
        band = radios.band(pair.current)
        role = F.when(radios.is_extender(pair.node), "extender").otherwise("gateway")
        parent_id = pair.proposed["parentId"]
        uplink = (
            F.when(
                ~radios.is_link(pair.proposed) & radios.is_link(pair.current), "removed"
            )
            .when(~radios.is_link(pair.proposed), "none")
            .when(parent_id == pair.node["id"], "to itself")
            .when(
                ~F.array_contains(pair.proposed_nodes["id"], parent_id),
                "to an absent node",
            )
            .when(radios.has_parent_channel_mismatch(pair), "off the parent's channel")
            .when(parent_id == pair.current["parentId"], "kept")
            .when(parent_id.isNotNull(), "to a new parent")
        )
        return F.array(
            _build_trait("channel", [profile.region(), band], pair.proposed["channel"]),
            _build_trait(
                "width", [band], *(config["channelWidth"] for config in configs)
            ),
            _build_trait(
                "service",
                [role, band],
                *(sorted_distinct(config["vaps"]) for config in configs),
            ),
            _build_trait("uplink", [role, band], uplink),
        )

    def build_home_traits(current: Column, proposed: Column) -> Column:
        def count_left_only_nodes(left: Column, right: Column) -> Column:
            return F.array_size(F.array_except(left["id"], right["id"]))

        size_bucket = F.when(F.array_size(current) > 3, "large home").otherwise(
            "small home"
        )
        return F.array(
            _build_trait(
                "nodes dropped", [size_bucket], count_left_only_nodes(current, proposed)
            ),
            _build_trait(
                "nodes added", [size_bucket], count_left_only_nodes(proposed, current)
            ),
        )

    radio_traits = flat_map(
        radios.map_radio_pairs(build_radio_traits, *ROLE_FIELDS), lambda traits: traits
    )
    return F.array_distinct(
        F.concat(radio_traits, radios.with_topologies(build_home_traits))
    )
