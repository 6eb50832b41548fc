"""Column expressions for nodes, radios and topology matching.

A staged row contains both the current and the proposed topology, so they are matched within
the row, without a join or a shuffle. A *radio pair* is a current and a proposed radio with
the same node id and band. Predicates return null when the record lacks the data to evaluate
them; callers decide how to handle nulls.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from meshgauge.functions.values import (
    bind,
    flat_map,
    holds,
    length_or_zero,
    select_struct_fields,
)
from meshgauge.settings import BAND_24, BAND_24_UNDOTTED, DEFAULT_RULES, KpiRules

CURRENT = "topology"
PROPOSED = "optimizedtopology"
SIDES = {"current": CURRENT, "proposed": PROPOSED}

# The virtual access point that serves clients, and the radar state of an unchecked channel.
CLIENT_VAP = "home"
RADAR_UNCHECKED = "not_started"


def nodes(topology_col: str, *fields: str) -> Column:
    """Return a topology's nodes, projected to ``id`` and the given fields; never null."""
    return select_struct_fields(topology_col, "id", *fields)


def filter_nodes_by_id(topology_nodes: Column, node_id: Column) -> Column:
    """Return the topology entries with the given node id."""
    return F.filter(topology_nodes, lambda node: node["id"] == node_id)


def node_radios(topology_nodes: Column, node_id: Column) -> Column:
    """Return the radios of all topology entries with the given node id."""
    return flat_map(
        filter_nodes_by_id(topology_nodes, node_id), lambda node: node["wifiConfig"]
    )


def shared_node_ids(current_nodes: Column, proposed_nodes: Column) -> Column:
    """Return the distinct node ids present in both topologies."""
    return F.array_compact(F.array_intersect(current_nodes["id"], proposed_nodes["id"]))


def with_topologies(func: Callable[[Column, Column], Column]) -> Column:
    """Apply ``func`` to the current and proposed nodes, each with ``id`` and ``wifiConfig``."""
    current = nodes(CURRENT, "wifiConfig")
    proposed = nodes(PROPOSED, "wifiConfig")
    return bind(
        current, lambda before: bind(proposed, lambda after: func(before, after))
    )


class RadioPair(NamedTuple):
    """Column expressions for one radio pair, passed to the :func:`map_radio_pairs` callback."""

    node: Column
    current: Column
    proposed: Column
    proposed_nodes: Column


def map_radio_pairs(
    func: Callable[[RadioPair], Column],
    *node_fields: str,
    rules: KpiRules = DEFAULT_RULES,
) -> Column:
    """Return an array of ``func(pair)`` for every radio pair in the row; never null.

    ``pair.node`` is the current node, projected to ``id`` and ``node_fields``. Duplicate
    node ids or bands fan out, as they would in a join.
    """
    current_nodes = nodes(CURRENT, "wifiConfig", *node_fields)
    return bind(
        nodes(PROPOSED, "wifiConfig"),
        lambda proposed: flat_map(
            current_nodes, lambda node: map_pairs_of_node(func, node, proposed, rules)
        ),
    )


def map_pairs_of_node(
    func: Callable[[RadioPair], Column],
    node: Column,
    proposed_nodes: Column,
    rules: KpiRules,
) -> Column:
    """Return an array of ``func(pair)`` for the radio pairs of one current node; never null."""

    def map_matching_radios(proposed: Column) -> Column:
        proposed_band = band(proposed, rules)
        return F.transform(
            F.filter(
                node["wifiConfig"],
                lambda current: band(current, rules) == proposed_band,
            ),
            lambda current: func(RadioPair(node, current, proposed, proposed_nodes)),
        )

    return flat_map(node_radios(proposed_nodes, node["id"]), map_matching_radios)


def normalize_band(band_name: Column) -> Column:
    """Normalize the band name ``24G`` to ``2.4G``."""
    return F.when(band_name == BAND_24_UNDOTTED, BAND_24).otherwise(band_name)


def band(radio: Column, rules: KpiRules = DEFAULT_RULES) -> Column:
    """Return the band used to pair and count a radio."""
    return (
        normalize_band(radio["freqBand"])
        if rules.merge_24g_spellings
        else radio["freqBand"]
    )


def is_link(radio: Column) -> Column:
    """Check whether a radio carries backhaul to a parent node."""
    return radio["parentId"] != ""


def is_dormant(radio: Column) -> Column:
    """Check whether a radio has an empty parent id and no named virtual access point."""
    return (radio["parentId"] == "") & (F.array_join(radio["vaps"], ",") == "")


def count_client_vaps(radio: Column) -> Column:
    """Count a radio's client-facing virtual access points."""
    return F.array_size(F.filter(radio["vaps"], lambda vap: vap == CLIENT_VAP))


def changes_channel(pair: RadioPair) -> Column:
    """Check whether the proposal changes a radio's channel."""
    return pair.current["channel"] != pair.proposed["channel"]


def changes_width(pair: RadioPair) -> Column:
    """Check whether the proposal changes a radio's channel width."""
    return pair.current["channelWidth"] != pair.proposed["channelWidth"]


def is_retuned(pair: RadioPair) -> Column:
    """Check whether the proposal changes a radio's channel or channel width."""
    return changes_channel(pair) | changes_width(pair)


@cache
def has_retuned_pair() -> Column:
    """Check whether the row's proposal retunes any paired radio; never null."""
    return holds(F.array_contains(map_radio_pairs(is_retuned), True))


def has_proposal() -> Column:
    """Check whether the proposed topology has at least one node; never null."""
    return length_or_zero(f"{PROPOSED}.id") > 0


def is_pod(node: Column, rules: KpiRules = DEFAULT_RULES) -> Column:
    """Check whether a node's model is a pod; never null."""
    return holds(F.lower(node["model"]).contains(rules.pod_pattern.lower()))


def acts_as_gateway(node: Column, rules: KpiRules = DEFAULT_RULES) -> Column:
    """Return a node's gateway flag, overridden to false for pods."""
    return node["isGateway"] & ~is_pod(node, rules)


def is_extender(node: Column, rules: KpiRules = DEFAULT_RULES) -> Column:
    """Check whether a node is known to need a parent; never null."""
    return holds(~acts_as_gateway(node, rules))


def unchecked_radar_entries(*fields: str) -> Column:
    """Return the row's radar entries for unchecked channels, including the given fields."""
    entries = select_struct_fields("nol", "channel", "state", *fields)
    return F.filter(entries, lambda entry: entry["state"] == RADAR_UNCHECKED)


def unchecked_radar_channels(rules: KpiRules = DEFAULT_RULES) -> Column:
    """Return the DFS channels that at least one node in the home has not checked for radar."""
    return F.array_intersect(
        F.lit(list(rules.dfs_channels)), unchecked_radar_entries()["channel"]
    )


def parent_channels(pair: RadioPair) -> Column:
    """Return the channels proposed for a radio's parent on any band, or null if unreported."""
    parent_nodes = filter_nodes_by_id(pair.proposed_nodes, pair.proposed["parentId"])
    return F.flatten(parent_nodes["wifiConfig"])["channel"]


def has_parent_channel_mismatch(pair: RadioPair) -> Column:
    """Check whether a proposed link uses a channel that its parent is known not to use.

    A parent missing from the proposal has no channels, so it counts as a mismatch.
    """
    channel = pair.proposed["channel"]
    return is_link(pair.proposed) & F.forall(
        parent_channels(pair), lambda ch: ch != channel
    )
