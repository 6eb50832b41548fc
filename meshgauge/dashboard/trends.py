"""Aggregations of the core summary for dashboard charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meshgauge.dashboard.dimensions import configuration, facets
from meshgauge.functions import times
from meshgauge.functions.values import named, sum_columns
from meshgauge.kpis.summary import is_faulty

_FAULT_COLUMNS = ("islanded_nodes", "dfsbadrecomm", "bhmismatch")


def hourly_kpi_trend(summary: DataFrame) -> DataFrame:
    """Aggregate fleet-wide KPIs and rollout results by creation hour.

    The summary's flag columns must already be populated.
    """
    changed = F.sum("channelchangeall")
    applied = F.sum("topology_change_succeeded")
    failed = F.sum("topology_change_failed")
    return summary.groupBy("timewindow").agg(
        *named(
            runs=F.count("*"),
            changed_runs=changed,
            applied_runs=applied,
            failed_runs=failed,
        ),
        *sum_columns("dormantall", "bhrecomm", *_FAULT_COLUMNS),
        *named(
            change_rate=changed / F.count("*"),
            success_rate=F.try_divide(applied, applied + failed),
            avg_solver_runtime=F.avg("solver_runtime"),
            avg_e2e_runtime=F.avg("optimizer_e2e_runtime"),
        ),
    )


def kpis_by_filter_value(summary: DataFrame) -> DataFrame:
    """Aggregate daily KPIs by filter value, treating each filter independently.

    A run counts once per distinct value. An empty array contributes nothing to its dimension.
    """
    count_cols = ("runs", "changed_runs", "dormantall", *_FAULT_COLUMNS)
    daily_df = summary.groupBy(
        times.label_to_date("source_hour").alias("source_day"), *configuration()
    ).agg(
        *named(runs=F.count("*"), changed_runs=F.sum("channelchangeall")),
        *sum_columns("dormantall", *_FAULT_COLUMNS, "solver_runtime"),
    )
    return (
        daily_df.select("source_day", F.inline(facets()), *count_cols, "solver_runtime")
        .groupBy("source_day", "dimension", "value")
        .agg(
            *sum_columns(*count_cols),
            F.expr("sum(solver_runtime) / sum(runs) AS avg_solver_runtime"),
        )
    )


def release_comparison(summary: DataFrame) -> DataFrame:
    """Test each solver release's faulty proposal rate against that of the other releases.

    Runs are stratified by partner and optimization type to control for differences in the
    homes each release served. ``z_score`` is the pooled two-proportion z-statistic; it is
    null when the stratum has no other release or the variance is zero.
    """
    stratum_cols = ("partnerid", "optimizationtype")
    releases_df = (
        summary.filter(F.col("solver_version").isNotNull())
        .groupBy(*stratum_cols, "solver_version")
        .agg(
            *named(
                runs=F.count("*"),
                faulty_runs=F.count_if(is_faulty()),
                avg_solver_runtime=F.avg("solver_runtime"),
            )
        )
    )
    runs, faulty = F.col("runs"), F.col("faulty_runs")
    total_runs = F.sum(runs).over(Window.partitionBy(*stratum_cols))
    total_faulty = F.sum(faulty).over(Window.partitionBy(*stratum_cols))
    other_runs = total_runs - runs
    other_faulty = total_faulty - faulty

    rate_gap = faulty / runs - F.try_divide(other_faulty, other_runs)
    pooled_rate = total_faulty / total_runs
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * (1 / runs + F.try_divide(F.lit(1), other_runs))
    )
    return releases_df.select(
        *stratum_cols,
        "solver_version",
        "runs",
        "faulty_runs",
        *named(other_runs=other_runs, other_faulty_runs=other_faulty),
        "avg_solver_runtime",
        *named(rate_gap=rate_gap, z_score=F.try_divide(rate_gap, F.sqrt(variance))),
    )
