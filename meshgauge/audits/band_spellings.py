"""Measure how the two spellings of the 2.4 GHz band affect the KPIs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshgauge.functions import times
from meshgauge.functions.values import sum_columns
from meshgauge.kpis.summary import core_summary
from meshgauge.settings import DEFAULT_RULES, KpiRules

_KPIS = (
    "channelchange24g",
    "dormant24g",
    "bhrecomm24g",
    "channelchangeall",
    "dormantall",
    "bhrecomm",
    "islanded_nodes",
    "bhmismatch",
    "bandcount",
)


def band_spelling_impact(
    staged_df: DataFrame, rules: KpiRules = DEFAULT_RULES
) -> DataFrame:
    """Compare daily KPI totals with and without normalizing the band spelling.

    This previews a restatement, so dashboard users can be told which charts will change.
    """

    def compute_daily_totals(merge_spellings: bool, value_col: str) -> DataFrame:
        summary_df = core_summary(
            staged_df, replace(rules, merge_24g_spellings=merge_spellings)
        )
        daily_df = summary_df.groupBy(
            times.label_to_date("source_hour").alias("source_day")
        ).agg(*sum_columns(*_KPIS))
        return daily_df.unpivot("source_day", list(_KPIS), "kpi", value_col)

    return (
        compute_daily_totals(False, "as_stored")
        .join(compute_daily_totals(True, "if_merged"), ["source_day", "kpi"], "full")
        .fillna(0)
        .withColumn("difference", F.col("if_merged") - F.col("as_stored"))
    )
