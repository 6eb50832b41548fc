"""The core summary: one KPI row per optimization run.

Nearly every run is delivered once, so its KPIs are computed from that record with array
functions, without exploding to a row per radio. Only runs with several records in one source
hour, or with duplicate nodes or radios, take a second path that explodes and aggregates pairs.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meshgauge.functions.values import (
    sorted_distinct,
    collect_union,
    named,
    count_occurrences,
    or_empty,
)
from meshgauge.kpis.runs import RUN_COLUMNS, RUN_KEY, attribute_columns, run_key
from meshgauge.kpis.topology import assessed_nodes
from meshgauge.operators.joins import join_nulls_equal
from meshgauge.settings import BAND_24_UNDOTTED, BANDS, DEFAULT_RULES, KpiRules

OUTCOME_FLAGS = ("topology_change_succeeded", "topology_change_failed")

_DEVICE_COLUMNS = ("device_firmwareversion", "gateway_model", "extender_model")
_EQUIPMENT_COLUMNS = (*_DEVICE_COLUMNS, "bhtype")
_CHANNEL_CHANGE_COLUMNS = (
    *(f"channelchange{suffix}" for suffix in BANDS),
    "channelchangeall",
)
_DORMANT_COLUMNS = ("dormantall", *(f"dormant{suffix}" for suffix in BANDS))
_BACKHAUL_COLUMNS = (
    "bhrecomm5g",
    "bhrecomm5gu",
    "bhrecomm5gl",
    "bhrecomm6g",
    "bhrecomm24g",
    "bhrecomm",
)

SUMMARY_COLUMNS = (
    *(name for name in RUN_COLUMNS if name != "source_hour"),
    *OUTCOME_FLAGS,
    *_EQUIPMENT_COLUMNS,
    *_CHANNEL_CHANGE_COLUMNS,
    *_DORMANT_COLUMNS,
    *_BACKHAUL_COLUMNS,
    "islanded_nodes",
    "dfsbadrecomm",
    "bhmismatch",
    "bandcount",
    "fhvaps",
    "nodemac",
    "source_hour",
)

# How partial KPIs are aggregated per run. The channel change flags use max.
_UNION_COLUMNS = (*_EQUIPMENT_COLUMNS, "nodemac", "islanded")
_SUM_COLUMNS = (
    *_DORMANT_COLUMNS,
    *_BACKHAUL_COLUMNS,
    "dfsbadrecomm",
    "bhmismatch",
    "bandcount",
    "fhvaps",
)


def core_summary(staged: DataFrame, rules: KpiRules = DEFAULT_RULES) -> DataFrame:
    """Compare each run's current and proposed topology radio by radio.

    Returns one row, in :data:`SUMMARY_COLUMNS`, per distinct set of run attributes that has
    a radio pair. Records that are delivered twice count twice. The outcome flags start at 0;
    :func:`meshgauge.kpis.outcomes.merge_outcome_flags` sets them. The README explains each KPI.
    """
    duplicate_runs = (
        staged.groupBy(*named(**run_key()))
        .agg(F.count("*").alias("deliveries"))
        .filter(F.col("deliveries") > 1)
    )
    # Shuffle the record as one struct and unpack it with a generator, which blocks pushdown.
    # All branches below therefore reuse the shuffles, and each row's radios are paired only once.
    records = (
        join_nulls_equal(
            _deduplicate_records(staged, rules), duplicate_runs, RUN_KEY, "left"
        )
        .select(F.inline(F.array("record")), "copies", "deliveries")
        .filter(F.array_size("nodes") > 0)
    )

    # The counts match only if the run has a single record with no duplicate nodes or radios.
    delivered_node_count = F.coalesce("deliveries", "copies") * F.array_size("nodes")
    is_unique = delivered_node_count == F.col("plain_nodes")

    unique_kpis = _with_kpis(records.filter(is_unique), rules)
    merged_kpis = _merge_duplicates(records.filter(~is_unique), rules)
    return (
        unique_kpis.selectExpr(*merged_kpis.columns)
        .union(merged_kpis)
        .withColumn("islanded_nodes", F.array_size("islanded").cast("long"))
        .withColumns(dict.fromkeys(OUTCOME_FLAGS, F.lit(0)))
        .selectExpr(*SUMMARY_COLUMNS, *rules.optional_kpis)
    )


def is_faulty() -> Column:
    """Flag summary rows with an islanded node, unchecked radar channel or backhaul mismatch."""
    return F.greatest("islanded_nodes", "dfsbadrecomm", "bhmismatch") > 0


def _deduplicate_records(staged: DataFrame, rules: KpiRules) -> DataFrame:
    """Return each distinct ``record`` (run attributes and nodes) with its run key and ``copies``.

    Partial aggregation combines duplicates before the shuffle, however many there are. A
    record's ``plain_nodes`` counts the distinct ids of its nodes that have no duplicate bands.
    """
    filter_sql = "filter(nodes, node -> size(array_distinct(node.pairs.freqband)) = size(node.pairs))"
    unique_node_count = F.expr(
        f"size(array_distinct({filter_sql}.nodemac)) AS plain_nodes"
    )
    return (
        staged.select(*attribute_columns(staged), assessed_nodes(rules).alias("nodes"))
        .select(F.struct(*RUN_COLUMNS, "nodes", unique_node_count).alias("record"))
        .groupBy("record")
        .agg(F.count("*").alias("copies"))
        .select("record", "copies", *(f"record.{name}" for name in RUN_KEY))
    )


def _with_kpis(records: DataFrame, rules: KpiRules, *passthrough: str) -> DataFrame:
    """Replace ``nodes`` with KPI columns. Assumes no duplicate nodes or radios within a row."""
    with_pairs = records.withColumn("pairs", F.flatten("nodes.pairs"))
    return with_pairs.selectExpr(
        "*",
        "filter(pairs, pair -> pair.channelchange = 1).freqband AS changed_bands",
        "filter(pairs, pair -> pair.dormant = 1).freqband AS dormant_bands",
        "array_compact(pairs.bhtype) AS link_bands",
    ).select(*RUN_COLUMNS, "copies", *passthrough, *_kpi_columns(rules))


@cache
def _kpi_columns(rules: KpiRules) -> tuple[Column, ...]:
    def sum_pair_field(name: str) -> Column:
        return F.expr(
            f"aggregate(pairs.{name}, bigint(NULL), (s, n) -> coalesce(s + n, s, n))"
        )

    def is_islanded(node: Column) -> Column:
        return ~node["isgateway"] & F.forall(
            node["pairs"], lambda pair: pair["bhtype"].isNull()
        )

    kpis = {
        name: sorted_distinct(f"nodes.{name}") for name in (*_DEVICE_COLUMNS, "nodemac")
    }
    for suffix, band in BANDS.items():
        kpis[f"channelchange{suffix}"] = F.array_contains("changed_bands", band).cast(
            "int"
        )
        kpis[f"dormant{suffix}"] = count_occurrences("dormant_bands", band)
        kpis[f"bhrecomm{suffix}"] = count_occurrences("link_bands", band)
    if not rules.merge_24g_spellings:
        kpis["dormant24g"] = count_occurrences("dormant_bands", BAND_24_UNDOTTED)

    kpis.update(
        bhtype=sorted_distinct("link_bands"),
        channelchangeall=(F.array_size("changed_bands") > 0).cast("int"),
        dormantall=F.array_size("dormant_bands"),
        bhrecomm=F.array_size(F.array_remove("link_bands", "")),
        islanded=F.filter("nodes", is_islanded)["nodemac"],
        dfsbadrecomm=sum_pair_field("dfsbadrecomm"),
        bhmismatch=sum_pair_field("bhmismatch"),
        bandcount=F.array_size("pairs"),
        fhvaps=sum_pair_field("fhvaps"),
    )
    kpis.update({name: kpis[name].cast("long") for name in _SUM_COLUMNS})
    kpis.update({name: sum_pair_field(name) for name in rules.optional_kpis})
    return tuple(named(**kpis))


def _merge_duplicates(records: DataFrame, rules: KpiRules) -> DataFrame:
    """Compute KPIs for runs with multiple records or duplicate nodes or radios.

    Two KPIs depend on all of a run's records for a node: ``bandcount`` weights each pair by
    its radio's pair count, and a node is islanded only if it has no parent in any record.
    The records are therefore exploded into pairs, joined to per-radio aggregates and
    re-aggregated. Spark can split that join if a heavily reused run id causes skew.
    """
    node = F.col("entry")
    pair = F.col("pair")
    radio_keys = ["node", "band", *RUN_KEY]
    pair_columns = named(
        nodes=F.array(node.withField("pairs", F.array(pair))),
        node=node["nodemac"],
        band=pair["freqband"],
        uplink=F.when(~node["isgateway"], pair["bhtype"]),
    )
    pairs = (
        records.withColumn("entry", F.explode("nodes"))
        .withColumn("pair", F.explode("entry.pairs"))
        .select(*RUN_COLUMNS, "copies", *pair_columns)
    )

    radio_counts = (
        pairs.groupBy(*radio_keys)
        .agg(*named(radio_pairs=F.sum("copies"), uplinks=F.count("uplink")))
        .withColumn(
            "uplinks", F.sum("uplinks").over(Window.partitionBy("node", *RUN_KEY))
        )
    )
    enriched_pairs = join_nulls_equal(pairs, radio_counts, radio_keys)
    pair_kpis = _with_kpis(enriched_pairs, rules, "radio_pairs", "uplinks").withColumns(
        {
            "bandcount": F.col("radio_pairs"),
            "islanded": or_empty(F.when(F.col("uplinks") == 0, F.col("islanded"))),
        }
    )
    return pair_kpis.groupBy(*RUN_COLUMNS).agg(*_kpi_aggregates(rules))


@cache
def _kpi_aggregates(rules: KpiRules) -> tuple[Column, ...]:
    return (
        *(collect_union(name).alias(name) for name in _UNION_COLUMNS),
        *(F.max(name).alias(name) for name in _CHANNEL_CHANGE_COLUMNS),
        *(
            F.expr(f"sum(copies * {name}) AS {name}")
            for name in (*_SUM_COLUMNS, *rules.optional_kpis)
        ),
    )
