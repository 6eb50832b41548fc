"""Reports on proposed changes to the backhaul links between access points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshgauge.functions import profile, radios
from meshgauge.functions.radios import CURRENT, RadioPair
from meshgauge.functions.values import sorted_distinct, bind, record
from meshgauge.kpis.runs import run_key
from meshgauge.operators.nested import unnest


def backhaul_band_shifts(staged: DataFrame) -> DataFrame:
    """Count nodes by their current and proposed sets of backhaul bands, per partner.

    Band sets are formatted like ``5GU+6G``; an empty string means no link. ``reparented`` counts
    the nodes whose set of parents changes.
    """

    def get_uplinks(nodes: Column, node_id: Column) -> Column:
        return bind(
            F.filter(radios.node_radios(nodes, node_id), radios.is_link),
            lambda links: record(bands=links["freqBand"], parents=links["parentId"]),
        )

    def pair_uplinks(current: Column, proposed: Column) -> Column:
        return F.transform(
            radios.shared_node_ids(current, proposed),
            lambda node: record(
                before=get_uplinks(current, node), after=get_uplinks(proposed, node)
            ),
        )

    return (
        unnest(
            staged, radios.with_topologies(pair_uplinks), partnerid=profile.partner()
        )
        .groupBy(
            "partnerid",
            F.array_join(sorted_distinct("before.bands"), "+").alias("from_bands"),
            F.array_join(sorted_distinct("after.bands"), "+").alias("to_bands"),
        )
        .agg(
            F.count("*").alias("nodes"),
            F.count_if(
                sorted_distinct("before.parents") != sorted_distinct("after.parents")
            ).alias("reparented"),
        )
    )


def backhaul_mismatch_causes(staged: DataFrame) -> DataFrame:
    """Return proposed links whose channel is not used by the parent, with the most likely cause.

    Causes:
        parent_unknown: The parent is missing from both topologies.
        parent_dropped: The parent is missing from the proposed topology only.
        parent_moved: The parent currently uses the channel, but the proposal moves it off.
        wrong_channel: The parent does not use the channel in either topology.
    """

    def classify_mismatch(pair: RadioPair) -> Column:
        parent_id = pair.proposed["parentId"]
        channel = pair.proposed["channel"]
        current_nodes = radios.nodes(CURRENT, "wifiConfig")
        not_in_proposed = (
            F.array_size(radios.filter_nodes_by_id(pair.proposed_nodes, parent_id)) == 0
        )
        not_in_current = (
            F.array_size(radios.filter_nodes_by_id(current_nodes, parent_id)) == 0
        )
        currently_on_channel = F.array_contains(
            radios.node_radios(current_nodes, parent_id)["channel"], channel
        )
        cause = (
            F.when(not_in_proposed & not_in_current, "parent_unknown")
            .when(not_in_proposed, "parent_dropped")
            .when(currently_on_channel, "parent_moved")
            .otherwise("wrong_channel")
        )
        mismatch = record(
            nodemac=pair.node["id"],
            freqband=radios.band(pair.current),
            channel=channel,
            parentid=parent_id,
            parent_channels=sorted_distinct(radios.parent_channels(pair)),
            cause=cause,
        )
        return F.when(radios.has_parent_channel_mismatch(pair), mismatch)

    return unnest(
        staged, F.array_compact(radios.map_radio_pairs(classify_mismatch)), **run_key()
    )
