"""Flatten the nested topologies into tables of nodes, radios and radio pairs."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshgauge.functions import radios, times
from meshgauge.functions.radios import CURRENT, PROPOSED, SIDES, RadioPair
from meshgauge.functions.values import (
    sorted_distinct,
    bind,
    flag,
    flat_map,
    holds,
    named,
    or_empty,
    record,
)
from meshgauge.kpis.runs import RUN_KEY, run_key
from meshgauge.operators.nested import unnest
from meshgauge.settings import DEFAULT_RULES, KpiRules

ROLE_FIELDS = ("model", "isGateway")
_RADIO_FIELDS = (
    "freqBand",
    "channel",
    "channelWidth",
    "parentId",
    "parentVapType",
    "region",
    "vaps",
)


def node_rows(
    staged: DataFrame, side: str, /, *fields: str, **passthrough: Column
) -> DataFrame:
    """Explode a topology to one row per node: passthrough columns, ``node_pos`` and ``node``."""
    projected = staged.select(*named(**passthrough), side)
    return projected.select(
        *passthrough,
        F.posexplode(radios.nodes(side, *fields)).alias("node_pos", "node"),
    )


def radio_rows(
    staged: DataFrame, side: str, /, *fields: str, **passthrough: Column
) -> DataFrame:
    """Explode :func:`node_rows` to one row per radio, adding ``radio_pos`` and struct ``radio``."""
    nodes = node_rows(staged, side, "wifiConfig", *fields, **passthrough)
    return nodes.select(
        "*", F.posexplode("node.wifiConfig").alias("radio_pos", "radio")
    )


def pair_rows(
    staged: DataFrame,
    pair_columns: Callable[[RadioPair], dict[str, Column]],
    /,
    *node_fields: str,
    **passthrough: Column,
) -> DataFrame:
    """Return one row per radio pair: passthrough columns and those ``pair_columns`` returns."""
    pairs = radios.map_radio_pairs(
        lambda pair: record(**pair_columns(pair)), *node_fields
    )
    return unnest(staged, pairs, **passthrough)


def _equipment_columns(node: Column, rules: KpiRules) -> dict[str, Column]:
    is_gateway = radios.acts_as_gateway(node, rules)
    return {
        "nodemac": node["id"],
        "device_firmwareversion": node["firmwareVersion"],
        "isgateway": is_gateway,
        "gateway_model": F.when(is_gateway, node["model"]),
        "extender_model": F.when(~node["isGateway"], node["model"]),
    }


def _pair_kpi_columns(
    pair: RadioPair, unchecked_channels: Column, rules: KpiRules
) -> dict[str, Column]:
    band = radios.band(pair.current, rules)
    optional_kpis = {"widthchanges": flag(radios.changes_width(pair))}
    return {
        "freqband": band,
        "fhvaps": radios.count_client_vaps(pair.current),
        "bhtype": F.when(radios.is_link(pair.proposed), band),
        "dormant": flag(radios.is_dormant(pair.proposed)),
        "channelchange": flag(radios.is_retuned(pair)),
        "dfsbadrecomm": flag(
            F.array_contains(unchecked_channels, pair.proposed["channel"])
        ),
        "bhmismatch": flag(radios.has_parent_channel_mismatch(pair)),
        **{name: optional_kpis[name] for name in rules.optional_kpis},
    }


@cache
def assessed_pairs(rules: KpiRules = DEFAULT_RULES) -> Column:
    """Return the row's radio pairs as an array of structs with equipment fields and KPI flags."""

    def pair_struct(pair: RadioPair, unchecked_channels: Column) -> Column:
        return record(
            **_equipment_columns(pair.node, rules),
            **_pair_kpi_columns(pair, unchecked_channels, rules),
        )

    return bind(
        radios.unchecked_radar_channels(rules),
        lambda unchecked: radios.map_radio_pairs(
            lambda pair: pair_struct(pair, unchecked),
            "firmwareVersion",
            *ROLE_FIELDS,
            rules=rules,
        ),
    )


@cache
def assessed_nodes(rules: KpiRules = DEFAULT_RULES) -> Column:
    """Return the row's current nodes that have a radio pair, as structs of equipment and ``pairs``.

    Contains the same data as :func:`assessed_pairs`, but computes and stores the equipment fields
    once per node instead of once per radio.
    """

    def node_struct(node: Column, proposed: Column, unchecked: Column) -> Column:
        pairs = radios.map_pairs_of_node(
            lambda pair: record(**_pair_kpi_columns(pair, unchecked, rules)),
            node,
            proposed,
            rules,
        )
        return record(**_equipment_columns(node, rules), pairs=pairs)

    current = radios.nodes(CURRENT, "wifiConfig", "firmwareVersion", *ROLE_FIELDS)
    nodes = bind(
        radios.unchecked_radar_channels(rules),
        lambda unchecked: bind(
            radios.nodes(PROPOSED, "wifiConfig"),
            lambda proposed: F.transform(
                current, lambda node: node_struct(node, proposed, unchecked)
            ),
        ),
    )
    return F.filter(nodes, lambda node: F.array_size(node["pairs"]) > 0)


def device_roles(staged: DataFrame, rules: KpiRules = DEFAULT_RULES) -> DataFrame:
    """Return one row per current node with its effective role.

    A pod is never a gateway. Both ``gateway_model`` and ``extender_model`` are null for a pod
    that reports itself as a gateway and for any node that does not report its role.
    """
    nodes = node_rows(staged, CURRENT, "firmwareVersion", *ROLE_FIELDS, **run_key())
    return nodes.select(*RUN_KEY, *named(**_equipment_columns(F.col("node"), rules)))


def _provenance_columns(side_label: str) -> dict[str, Column]:
    return {
        "optimizationid": F.col("id"),
        "slot": times.slot(),
        "side": F.lit(side_label),
    }


def explode_nodes(staged: DataFrame) -> DataFrame:
    """Return every node of both topologies with its reported attributes and ``radios`` count."""

    def flatten_topology(label: str) -> DataFrame:
        fields = ("firmwareVersion", "wifiConfig", *ROLE_FIELDS)
        return node_rows(
            staged, SIDES[label], *fields, **_provenance_columns(label)
        ).selectExpr(
            *_provenance_columns(label),
            "node_pos",
            "node.id AS nodemac",
            "node.model",
            "node.firmwareVersion AS firmware",
            "node.isGateway AS claims_gateway",
            "array_size(node.wifiConfig) AS radios",
        )

    return flatten_topology("current").unionByName(flatten_topology("proposed"))


def node_pairing(staged: DataFrame) -> DataFrame:
    """Match current and proposed nodes by id and return the bands and parents of every match."""

    def band_and_parent_columns(label: str, node: Column) -> dict[str, Column]:
        node_radios = or_empty(node["wifiConfig"])
        return {
            f"{label}_bands": sorted_distinct(node_radios["freqBand"]),
            f"{label}_parents": sorted_distinct(
                F.filter(node_radios, radios.is_link)["parentId"]
            ),
        }

    def build_node_pairs(node: Column, proposed_nodes: Column) -> Column:
        current_columns = {
            "nodemac": node["id"],
            "model": node["model"],
            "firmware": node["firmwareVersion"],
            **band_and_parent_columns("current", node),
        }
        return F.transform(
            radios.filter_nodes_by_id(proposed_nodes, node["id"]),
            lambda proposed: record(
                **current_columns, **band_and_parent_columns("proposed", proposed)
            ),
        )

    current_nodes = radios.nodes(CURRENT, "model", "firmwareVersion", "wifiConfig")
    pairs = bind(
        radios.nodes(PROPOSED, "wifiConfig"),
        lambda proposed_nodes: flat_map(
            current_nodes, lambda node: build_node_pairs(node, proposed_nodes)
        ),
    )
    return unnest(staged, pairs, **run_key())


def radio_pairing(staged: DataFrame) -> DataFrame:
    """Return one row per radio pair with its current and proposed settings."""

    def pair_columns(pair: RadioPair) -> dict[str, Column]:
        settings = {
            f"{label}_{field.lower()}": radio[field]
            for field in ("channel", "channelWidth", "parentId", "vaps")
            for label, radio in (("current", pair.current), ("proposed", pair.proposed))
        }
        return {
            "nodemac": pair.node["id"],
            "freqband": radios.band(pair.current),
            **settings,
        }

    return pair_rows(staged, pair_columns, **run_key())


def topology_radios(staged: DataFrame) -> DataFrame:
    """Return every radio of both topologies, paired or not, with its position in the record."""

    def flatten_topology(label: str) -> DataFrame:
        return radio_rows(
            staged, SIDES[label], "model", **_provenance_columns(label)
        ).select(
            *_provenance_columns(label),
            "node_pos",
            "radio_pos",
            F.col("node.id").alias("nodemac"),
            "node.model",
            *(F.col(f"radio.{field}").alias(field.lower()) for field in _RADIO_FIELDS),
        )

    return flatten_topology("current").unionByName(flatten_topology("proposed"))


def radio_kpi_flags(staged: DataFrame, rules: KpiRules = DEFAULT_RULES) -> DataFrame:
    """Return one row per radio pair with the metrics that are aggregated into the run's KPIs.

    Columns:
        fhvaps: Number of client-facing virtual access points currently on the radio.
        bhtype: The band, if the proposal makes the radio a backhaul link.
        dormant: The proposal leaves the radio with neither a parent nor a service.
        channelchange: The proposal changes its channel or its width.
        dfsbadrecomm: The proposed channel has not been checked for radar.
        bhmismatch: The radio's proposed parent does not use its channel.
    """
    pairs = unnest(staged, assessed_pairs(rules), **run_key())
    return pairs.drop(
        "device_firmwareversion", "isgateway", "gateway_model", "extender_model"
    )


def node_link_status(staged: DataFrame, rules: KpiRules = DEFAULT_RULES) -> DataFrame:
    """Return one row per run and paired node, flagged as having a proposed parent or islanded.

    Only extenders need a parent. This checks the direct parent only; for multi-hop
    reachability, see :func:`meshgauge.graphs.backhaul.gateway_reachability`.
    """

    def pair_struct(pair: RadioPair) -> Column:
        is_extender = radios.is_extender(pair.node, rules)
        return record(
            nodemac=pair.node["id"],
            freqband=radios.band(pair.current, rules),
            extender=is_extender,
            uplink=is_extender & holds(radios.is_link(pair.proposed)),
        )

    pairs = radios.map_radio_pairs(pair_struct, *ROLE_FIELDS, rules=rules)
    node_keys = ("source_hour", "optimizationid", "nodemac")
    band_stats = (
        unnest(staged, pairs, **run_key())
        .groupBy(*node_keys, "freqband")
        .agg(
            *named(
                pairs=F.count("*"), extender=F.max("extender"), uplink=F.max("uplink")
            )
        )
    )
    return band_stats.groupBy(*node_keys).agg(
        F.sum("pairs").alias("radio_pairs"),
        F.min("freqband").alias("first_band"),
        F.sum(F.col("pairs") * F.col("pairs")).alias("bandcount"),
        F.max("uplink").alias("has_parent"),
        (F.max("extender") & ~F.max("uplink")).alias("islanded"),
    )
