"""Contribution analysis for day-over-day shifts in dashboard KPIs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from meshgauge.dashboard.dimensions import DIMENSIONS, configuration, facets
from meshgauge.functions import times
from meshgauge.functions.values import named, record, sum_columns
from meshgauge.session import materialize, parallelism

DASHBOARD_KPIS = (
    "channelchangeall",
    "dormantall",
    "islanded_nodes",
    "dfsbadrecomm",
    "bhmismatch",
)

_REPORT_SCHEMA = (
    "kpi string, source_day date, kpi_before double, kpi_after double, z_score double, "
    "place int, slice array<string>, runs_before bigint, runs_after bigint, "
    "slice_before double, slice_after double, contribution double, explained_share double"
)

# Smoothing term added to a slice's share of the runs during scoring, so that a few outlier runs
# do not outrank a slice that explains far more.
_SIZE_PRIOR = 0.02


def explain_kpi_shift(
    summary: DataFrame,
    kpis: Sequence[str] = DASHBOARD_KPIS,
    day: date | None = None,
    max_slices: int = 5,
    target_share: float = 0.9,
) -> DataFrame:
    """Find the slices of the dashboard's dimensions that explain a shift in a KPI's daily mean.

    The shift decomposes exactly into per-configuration contributions, which capture both rate
    effects (a slice got worse) and mix effects (a bad slice grew). Slices of one or two
    ``dimension=value`` items are then selected greedily, by contribution divided by the square
    root of size, which favours concentrated shifts. Slices may overlap: a run counts towards
    the ``contribution`` of the first one that covers it, so contributions are additive.

    Args:
        summary: The core summary, or a similar DataFrame with a ``source_day`` column.
        kpis: Numeric summary columns. The one with the most significant shift is explained.
        day: The source day to compare with the previous day. Defaults to the day of the most
            significant shift.
        max_slices: Maximum number of slices to report.
        target_share: Stop once this share of the shift is explained. ``explained_share`` is
            cumulative and can exceed 1 when the other runs moved in the opposite direction.

    Returns:
        One row per slice, ordered by ``place``, with the KPI's mean per run on both days,
        overall and in the slice. ``z_score`` is the shift in standard errors; below a magnitude
        of about 3, the shift and its slices may be noise. Empty if nothing changed.
    """
    daily = materialize(_daily_moments(summary, kpis))
    shift = _find_most_significant_shift(daily, day)
    report = (
        [] if shift is None else _select_slices(daily, shift, max_slices, target_share)
    )
    return summary.sparkSession.createDataFrame(report, _REPORT_SCHEMA)


def _daily_moments(summary: DataFrame, kpis: Sequence[str]) -> DataFrame:
    """Compute the count, sum and sum of squares per day, configuration and KPI."""

    def aggregate_moments(kpi: str) -> Column:
        value = F.col(kpi).cast("double")
        return record(
            kpi=F.lit(kpi),
            runs=F.count(value),
            total=F.sum(value),
            squares=F.sum(value * value),
        )

    day = (
        F.col("source_day")
        if "source_day" in summary.columns
        else times.label_to_date("source_hour")
    )
    return (
        summary.groupBy(day.alias("day"), *configuration())
        .agg(F.array(*map(aggregate_moments, kpis)).alias("moments"))
        .select("day", *DIMENSIONS, F.inline("moments"))
        .filter(F.col("runs") > 0)
    )


def _find_most_significant_shift(daily: DataFrame, day: date | None) -> Row | None:
    """Return the KPI and day to explain, with run counts and means for it and the previous day."""
    daily_stats = (
        daily.groupBy("kpi", "day")
        .agg(*sum_columns("runs", "total", "squares"))
        .selectExpr(
            "kpi",
            "day",
            "struct(runs, total / runs AS mean, abs(squares - total * total / runs) AS scatter)",
        )
    )
    previous_stats = daily_stats.toDF("kpi", "day", "before").withColumn(
        "day", F.date_add("day", 1)
    )
    shifts = daily_stats.toDF("kpi", "day", "after").join(
        previous_stats, ["kpi", "day"]
    )
    if day is not None:
        shifts = shifts.filter(F.col("day") == times.date_literal(day))
    standard_error = "sqrt((before.scatter + after.scatter) / before.runs / after.runs)"
    return (
        shifts.filter("after.mean <> before.mean")
        .selectExpr(
            "kpi",
            "day AS source_day",
            "before.mean AS kpi_before",
            "after.mean AS kpi_after",
            f"try_divide(after.mean - before.mean, {standard_error}) AS z_score",
            "before.runs AS all_before",
            "after.runs AS all_after",
        )
        # Zero variance gives a null z-score; such a shift ranks as the most significant.
        .orderBy(F.abs("z_score").desc_nulls_first(), F.desc("source_day"), "kpi")
        .first()
    )


def _select_slices(
    daily: DataFrame, shift: Row, max_slices: int, target_share: float
) -> list[dict]:
    contributions = materialize(
        _compute_contributions(daily, shift).repartition(
            parallelism(daily.sparkSession)
        )
    )
    kpi_delta = shift.kpi_after - shift.kpi_before
    report = []
    is_covered = F.lit(False)
    explained_share = 0.0
    while len(report) < max_slices and explained_share < target_share:
        best = _find_best_slice(
            contributions.withColumn("covered", is_covered), kpi_delta
        )
        if best is None:
            break
        is_covered |= F.array_size(F.array_except(F.lit(best.slice), "items")) == 0
        explained_share += best.contribution / kpi_delta
        progress = {"place": len(report) + 1, "explained_share": explained_share}
        report.append(shift.asDict() | best.asDict() | progress)
    return report


def _compute_contributions(daily: DataFrame, shift: Row) -> DataFrame:
    """Compute each configuration's ``share`` of the runs and its ``effect`` for both days."""

    def format_item(facet: Column) -> Column:
        return F.concat_ws(
            "=", facet["dimension"], F.coalesce(facet["value"], F.lit("(null)"))
        )

    is_before = F.col("day") == times.date_literal(shift.source_day - timedelta(days=1))
    is_after = F.col("day") == times.date_literal(shift.source_day)
    runs, total = F.col("runs"), F.col("total")
    weight = F.when(is_after, 1 / shift.all_after).otherwise(-1 / shift.all_before)
    return daily.filter((F.col("kpi") == shift.kpi) & (is_before | is_after)).select(
        *named(
            items=F.sort_array(F.array_distinct(F.transform(facets(), format_item))),
            share=runs * F.abs(weight) / 2,
            effect=(total - runs * shift.kpi_before) * weight,
            runs_before=F.when(is_before, runs).otherwise(0),
            runs_after=F.when(is_after, runs).otherwise(0),
            total_before=F.when(is_before, total),
            total_after=F.when(is_after, total),
        )
    )


def _find_best_slice(contributions: DataFrame, kpi_delta: float) -> Row | None:
    """Return the slice whose uncovered runs contribute most to the shift, adjusted for size."""

    def build_candidate_slices(item: Column, index: Column) -> Column:
        item_pairs = F.transform(
            F.slice("items", 1, index), lambda other: F.array(other, item)
        )
        return F.array_append(item_pairs, F.array(item))

    slices = (
        contributions.withColumn(
            "slice", F.explode(F.flatten(F.transform("items", build_candidate_slices)))
        )
        .groupBy("slice")
        .agg(
            *sum_columns("runs_before", "runs_after"),
            F.expr("try_divide(sum(total_before), sum(runs_before)) AS slice_before"),
            F.expr("try_divide(sum(total_after), sum(runs_after)) AS slice_after"),
            F.expr("sum(effect) FILTER (WHERE NOT covered) AS contribution"),
            F.expr("sum(share) FILTER (WHERE NOT covered) AS share"),
        )
    )
    # Round so that equivalent slices tie regardless of summation order; ties go to the shorter one.
    score = F.round(
        F.col("contribution") / kpi_delta / F.sqrt(F.col("share") + _SIZE_PRIOR), 9
    )
    return (
        slices.filter(score > 0)
        .orderBy(score.desc(), F.array_size("slice"), "slice")
        .first()
    )
