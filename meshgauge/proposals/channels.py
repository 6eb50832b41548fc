"""Reports on the optimizer's channel selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meshgauge.functions import profile, radios
from meshgauge.functions.radios import RadioPair
from meshgauge.functions.values import bind, named, number, record, select_struct_fields
from meshgauge.kpis.topology import pair_rows
from meshgauge.operators.nested import unnest
from meshgauge.settings import DEFAULT_RULES, KpiRules


def channel_transition_matrix(staged: DataFrame) -> DataFrame:
    """Count transitions from current to proposed channel, per region and band.

    Unchanged channels are included, so ``share`` sums to 1 for each source channel.
    """

    def extract_fields(pair: RadioPair) -> dict[str, Column]:
        return {
            "freqband": radios.band(pair.current),
            "from_channel": pair.current["channel"],
            "to_channel": pair.proposed["channel"],
            "width_changes": radios.changes_width(pair),
        }

    from_keys = ("regulatory_domain", "freqband", "from_channel")
    return (
        pair_rows(staged, extract_fields, regulatory_domain=profile.region())
        .dropna(subset=["from_channel", "to_channel"])
        .groupBy(*from_keys, "to_channel")
        .agg(*named(radios=F.count("*"), width_changes=F.count_if("width_changes")))
        .withColumn(
            "share",
            F.col("radios") / F.sum("radios").over(Window.partitionBy(*from_keys)),
        )
    )


def dfs_risk_by_channel(
    staged: DataFrame, rules: KpiRules = DEFAULT_RULES
) -> DataFrame:
    """Compare proposal counts with reported radar activity, per region and DFS channel.

    ``unchecked`` counts proposals of a channel that at least one node in the home has not
    checked for radar, matching the KPI definition. ``unchecked_own_radio`` counts those where
    the radio assigned to the channel has not checked it itself.
    """

    def build_proposal_event(pair: RadioPair, unchecked_entries: Column) -> Column:
        channel = pair.proposed["channel"]
        unchecked_on_own_radio = F.exists(
            unchecked_entries,
            lambda entry: (entry["channel"] == channel)
            & (entry["nodeId"] == pair.node["id"])
            & (entry["freqBand"] == radios.band(pair.current)),
        )
        return record(
            channel=channel,
            proposed=F.lit(True),
            unchecked=F.array_contains(unchecked_entries["channel"], channel),
            on_own_radio=unchecked_on_own_radio,
            radars=F.lit(None).cast("string"),
        )

    def build_radar_event(entry: Column) -> Column:
        false_lit = F.lit(False)
        return record(
            channel=entry["channel"],
            proposed=false_lit,
            unchecked=false_lit,
            on_own_radio=false_lit,
            radars=entry["radarsPerHour"],
        )

    # Combine proposals and radar reports in one array so the table is scanned only once.
    channel_events = F.concat(
        bind(
            radios.unchecked_radar_entries("nodeId", "freqBand"),
            lambda entries: radios.map_radio_pairs(
                lambda pair: build_proposal_event(pair, entries)
            ),
        ),
        F.transform(
            select_struct_fields("nol", "channel", "radarsPerHour"), build_radar_event
        ),
    )
    return (
        unnest(staged, channel_events, regulatory_domain=profile.region())
        .filter(F.col("channel").isin(*rules.dfs_channels))
        .groupBy("regulatory_domain", "channel")
        .agg(
            *named(
                proposals=F.count_if("proposed"),
                unchecked=F.count_if("unchecked"),
                unchecked_own_radio=F.count_if("on_own_radio"),
                radar_entries=F.count_if(~F.col("proposed")),
                avg_radars_per_hour=F.avg(number("radars")),
            )
        )
    )
