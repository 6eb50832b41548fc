"""Coverage impact of proposals: dormant radios, unmatched equipment and fronthaul loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshgauge.functions import profile, radios
from meshgauge.functions.radios import RadioPair
from meshgauge.functions.values import (
    bind,
    flat_map,
    holds,
    named,
    count_occurrences,
    record,
)
from meshgauge.kpis.topology import pair_rows
from meshgauge.operators.nested import unnest


def dormant_radio_breakdown(staged: DataFrame) -> DataFrame:
    """Count dormant radios and sleep/wake transitions by power mode, model and band.

    Both spellings of the 2.4 GHz band are normalized to one value.
    """

    def extract_fields(pair: RadioPair) -> dict[str, Column]:
        return {
            "model": pair.node["model"],
            "freqband": radios.normalize_band(radios.band(pair.current)),
            "before": holds(radios.is_dormant(pair.current)),
            "after": holds(radios.is_dormant(pair.proposed)),
        }

    dormant_before = F.col("before")
    dormant_after = F.col("after")
    return (
        pair_rows(staged, extract_fields, "model", power_mode=profile.power_mode())
        .groupBy("power_mode", "model", "freqband")
        .agg(
            *named(
                radios=F.count("*"),
                dormant_now=F.count_if(dormant_before),
                dormant_proposed=F.count_if(dormant_after),
                put_to_sleep=F.count_if(dormant_after & ~dormant_before),
                woken=F.count_if(dormant_before & ~dormant_after),
            )
        )
    )


def unpaired_equipment(staged: DataFrame) -> DataFrame:
    """Return nodes and radios present in only one topology and therefore excluded from all KPIs.

    ``side`` is the topology that contains them; ``freqband`` is null for an unmatched node.
    Records with a missing or empty topology are skipped.
    """

    def symmetric_difference(current: Column, proposed: Column) -> Column:
        def diff(side: str, left: Column, right: Column) -> Column:
            names = F.array_compact(F.array_except(left, right))
            return F.transform(names, lambda name: record(name=name, side=F.lit(side)))

        removed = diff("current", current, proposed)
        added = diff("proposed", proposed, current)
        return F.concat(removed, added)

    def find_unmatched(current: Column, proposed: Column) -> Column:
        def diff_radios(node_id: Column) -> Column:
            bands = (
                radios.node_radios(side, node_id)["freqBand"]
                for side in (current, proposed)
            )
            return F.transform(
                symmetric_difference(*bands),
                lambda band: record(
                    nodemac=node_id, freqband=band["name"], side=band["side"]
                ),
            )

        null_band = F.lit(None).cast("string")
        unmatched_nodes = F.transform(
            symmetric_difference(current["id"], proposed["id"]),
            lambda node: record(
                nodemac=node["name"], freqband=null_band, side=node["side"]
            ),
        )
        unmatched = F.concat(
            unmatched_nodes,
            flat_map(radios.shared_node_ids(current, proposed), diff_radios),
        )
        return F.when(
            F.least(F.array_size(current), F.array_size(proposed)) > 0, unmatched
        )

    return unnest(
        staged, radios.with_topologies(find_unmatched), optimizationid=F.col("id")
    ).distinct()


def fronthaul_loss(staged: DataFrame) -> DataFrame:
    """Find proposals that would leave a node, or an entire band in a home, without client service.

    ``scope`` indicates whether ``target`` is a node or a band. ``lost_radios`` counts its radios
    that currently serve clients. Radios with null ``vaps`` in either topology are ignored.
    """

    def build_service_status(pair: RadioPair) -> Column:
        before = radios.count_client_vaps(pair.current) > 0
        after = radios.count_client_vaps(pair.proposed) > 0
        vaps_reported = (
            pair.current["vaps"].isNotNull() & pair.proposed["vaps"].isNotNull()
        )
        band = radios.band(pair.current)
        return F.when(
            vaps_reported,
            record(node=pair.node["id"], band=band, before=before, after=after),
        )

    def find_losses(pairs: Column, scope: str) -> Column:
        serving_before = F.filter(pairs, lambda pair: pair["before"])[scope]
        serving_after = F.filter(pairs, lambda pair: pair["after"])[scope]
        return F.transform(
            F.array_except(serving_before, serving_after),
            lambda target: record(
                scope=F.lit(scope),
                target=target,
                lost=count_occurrences(serving_before, target),
            ),
        )

    losses = bind(
        F.array_compact(radios.map_radio_pairs(build_service_status)),
        lambda pairs: F.concat(find_losses(pairs, "node"), find_losses(pairs, "band")),
    )
    return (
        unnest(
            staged, losses, optimizationid=F.col("id"), locationid=F.col("locationid")
        )
        .groupBy("optimizationid", "locationid", "scope", "target")
        .agg(F.max("lost").cast("long").alias("lost_radios"))
    )
