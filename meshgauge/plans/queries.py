"""Dry runs of the batch jobs against a snapshot.

Each query restores its job's inputs into a scratch warehouse, runs the job and returns the
resulting table state.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meshgauge.dashboard.dimensions import DIMENSIONS
from meshgauge.dashboard.selections import count_selections
from meshgauge.functions import times
from meshgauge.functions.values import length_or_zero, named
from meshgauge.kpis.outcomes import daily_outcomes
from meshgauge.kpis.queries import core_summary
from meshgauge.kpis.summary import SUMMARY_COLUMNS
from meshgauge.operators.joins import join_nulls_equal
from meshgauge.plans import (
    filters,
    ingest,
    progress,
    purge,
    reconcile,
    refresh,
    summarize,
)
from meshgauge.plans.rehearsal import restore_landing, restore_warehouse
from meshgauge.session import materialize, new_scratch_path
from meshgauge.settings import Calendar, KpiRules
from meshgauge.sources import landing
from meshgauge.sources.schemas import STAGED_LAYOUT, RecordLayout
from meshgauge.sources.snapshot import (
    DEFAULT_CALENDAR,
    DEFAULT_SPLIT_DAY,
    change_outcomes,
    finished_hours,
    landing_lines,
    staged_runs,
)
from meshgauge.sources.warehouse import Warehouse

WIDE_LAYOUT = RecordLayout(clusters=16, extra_keys=("planGain", "gatewayNodes"))


def ingest_cursor(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the latest staged slot and the day the next load resumes from."""
    return progress.ingest_cursor(staged_runs(spark, data_dir), calendar.as_of)


def pending_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary backlog: which staged hours are complete, finished or pending."""
    return progress.hour_backlog(
        staged_runs(spark, data_dir), finished_hours(spark, data_dir)
    )


def load_new_slots(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Load the slots missing from staging and return one row per staged file."""
    staging = restore_warehouse(spark, data_dir, staging=True).staging
    ingest.load_new_slots(restore_landing(spark, data_dir), staging, calendar)
    return ingest.file_inventory(staging.read(), staged_runs(spark, data_dir))


def expire_staging(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Drop expired slots and return each slot's row count before and after."""
    staging = restore_warehouse(spark, data_dir, staging=True).staging
    ingest.expire_staging(staging, calendar)
    before = progress.rows_per_slot(staged_runs(spark, data_dir)).toDF(
        "slot", "rows_before"
    )
    after = progress.rows_per_slot(staging.read()).toDF("slot", "rows_after")
    return before.join(after, "slot", "left").fillna(0)


def widen_staging_schema(
    spark: SparkSession, data_dir: str, layout: RecordLayout = WIDE_LAYOUT
) -> DataFrame:
    """Stage the remaining files with a wider schema and return daily counts of populated fields."""

    def count_clusters(indices: range) -> Column:
        return sum(
            (F.count(f"info.cluster_{i}") for i in indices), F.lit(0).cast("long")
        )

    staging = restore_warehouse(spark, data_dir, staging=True).staging
    ingest.widen_staging(restore_landing(spark, data_dir), staging, layout)
    by_day = staging.read().groupBy(times.source_day().alias("source_day"))
    return by_day.agg(
        *named(
            row_count=F.count("*"),
            plan_gain_rows=F.count("plangain"),
            gateway_nodes=F.sum(length_or_zero("gatewaynodes")),
            clusters=count_clusters(range(layout.clusters)),
            added_clusters=count_clusters(
                range(STAGED_LAYOUT.clusters, layout.clusters)
            ),
        )
    )


def summarize_pending_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the complete hours not yet marked finished and return the summary table."""
    warehouse = restore_warehouse(spark, data_dir, progress=True)
    summarize.summarize_pending_hours(warehouse, staged=staged_runs(spark, data_dir))
    return warehouse.summary.read()


def reconcile_outcomes(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Mark whether each recent proposal was applied and return the summary table."""
    summary = restore_warehouse(spark, data_dir, summary=True).summary
    reconcile.reconcile_outcomes(summary, change_outcomes(spark, data_dir), calendar)
    return summary.read()


def restate_hours(
    spark: SparkSession,
    data_dir: str,
    first_hour: str = "2025-03-01 00",
    last_hour: str = "2025-03-02 23",
) -> DataFrame:
    """Recompute an hour range with both 2.4 GHz spellings merged and return the summary table."""
    warehouse = restore_warehouse(spark, data_dir, summary=True)
    hours = summarize.hours_between(first_hour, last_hour)
    rules = KpiRules(merge_24g_spellings=True)
    refresh.restate_hours(warehouse, staged_runs(spark, data_dir), hours, rules)
    return warehouse.summary.read()


def rebuild_late_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill late-arriving files, recompute the affected hours and return the summary table."""
    warehouse = restore_warehouse(spark, data_dir, staging=True, summary=True)
    outcomes = change_outcomes(spark, data_dir)
    refresh.rebuild_late_hours(warehouse, restore_landing(spark, data_dir), outcomes)
    return warehouse.summary.read()


def maintain_selections(
    spark: SparkSession, data_dir: str, split_day: date = DEFAULT_SPLIT_DAY
) -> DataFrame:
    """Merge selections in two batches: the hours before ``split_day``, then the rest.

    Returns, per dimension and value, the stored row count and the rows added by the second merge.
    """
    selections = Warehouse.scratch(spark).selections
    summary = materialize(core_summary(spark, data_dir))
    is_before_split = F.col("source_hour") < split_day.isoformat()

    filters.merge_selections(selections, summary.filter(is_before_split))
    before = materialize(
        count_selections(selections.read()).withColumnRenamed("rows", "before")
    )
    filters.merge_selections(selections, summary.filter(~is_before_split))
    return (
        count_selections(selections.read())
        .transform(join_nulls_equal, before, ["dimension", "value"], "left")
        .selectExpr(
            "dimension",
            "value",
            "rows AS stored_rows",
            "rows - coalesce(before, 0) AS added_rows",
        )
    )


def build_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the options for each dashboard filter and return the filter table."""
    options_table = Warehouse.scratch(spark).filter_options
    filters.publish_filter_options(options_table, core_summary(spark, data_dir))
    return options_table.read()


def refresh_kpi_tables(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Summarize pending hours, merge selections and outcomes, and return the summary table."""
    warehouse = restore_warehouse(spark, data_dir, progress=True)
    staged = staged_runs(spark, data_dir)
    outcomes = change_outcomes(spark, data_dir)
    refresh.refresh_kpi_tables(warehouse, outcomes, calendar, staged=staged)
    return warehouse.summary.read()


def refresh_after_stop(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    stop_after: str = "summary",
) -> DataFrame:
    """Simulate failure recovery by interrupting the refresh after a step and rerunning it.

    Returns the final state of each hour that was pending before the first attempt.
    """
    warehouse = restore_warehouse(spark, data_dir, progress=True)
    staged = staged_runs(spark, data_dir)
    outcomes = change_outcomes(spark, data_dir)
    for step in refresh.refresh_steps(warehouse, outcomes, calendar, staged=staged):
        if step == stop_after:
            break
    refresh.refresh_kpi_tables(warehouse, outcomes, calendar, staged=staged)

    log_counts = warehouse.finished_hours.read().groupBy("source_hour").count()
    return (
        pending_hours(spark, data_dir)
        .filter("pending")
        .select("source_hour")
        .join(_hourly_totals(warehouse).drop("changed_runs"), "source_hour", "left")
        .join(
            log_counts.withColumnRenamed("count", "log_entries"), "source_hour", "left"
        )
        .fillna(0)
        .withColumn(
            "selection_rows", F.lit(warehouse.selections.row_count()).cast("long")
        )
    )


def scheduled_refresh(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Run the scheduled job and return the final state of each hour in staging after the load."""
    warehouse = restore_warehouse(spark, data_dir, staging=True, progress=True)
    outcomes = change_outcomes(spark, data_dir)
    refresh.scheduled_refresh(
        warehouse, restore_landing(spark, data_dir), outcomes, calendar
    )

    # The load never adds hours old enough to expire, so every expired hour is in the snapshot.
    hour = times.source_hour().alias("source_hour")
    initial_hours = staged_runs(spark, data_dir).select(hour, F.lit(0).alias("kept"))
    all_hours = initial_hours.union(warehouse.staging.read().select(hour, F.lit(1)))
    finished = warehouse.finished_hours.read().select(
        "source_hour", F.lit(True).alias("finished")
    )
    return (
        all_hours.groupBy("source_hour")
        .agg(F.sum("kept").alias("staged_rows"))
        .join(finished.distinct(), "source_hour", "left")
        .join(_hourly_totals(warehouse).drop("bandcount"), "source_hour", "left")
        .fillna(0)
        .fillna(False)
        .withColumn(
            "filter_options", F.lit(warehouse.filter_options.row_count()).cast("long")
        )
    )


def refresh_widened_staging(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    layout: RecordLayout = WIDE_LAYOUT,
    widened_at_hour: int = 6,
) -> DataFrame:
    """Evolve the staging schema during a day, load and refresh, and return the summary table."""
    warehouse = restore_warehouse(spark, data_dir, staging=True, progress=True)
    lines = landing_lines(spark, data_dir)
    landing_root = new_scratch_path(spark)
    is_earlier = (
        F.col("path")
        < f"{landing.day_folder(calendar.as_of)}/hour={widened_at_hour:02}"
    )

    landing.write_files(lines.filter(is_earlier), landing_root)
    ingest.widen_staging(landing_root, warehouse.staging, layout)
    landing.write_files(lines.filter(~is_earlier), landing_root)
    ingest.load_new_slots(landing_root, warehouse.staging, calendar)
    refresh.refresh_kpi_tables(warehouse, change_outcomes(spark, data_dir), calendar)
    return warehouse.summary.read()


def widen_summary_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pending hours with a KPI that finished hours lack and return the summary table."""
    warehouse = restore_warehouse(spark, data_dir, progress=True)
    staged = staged_runs(spark, data_dir)
    rules = KpiRules(count_width_changes=True)
    finished = progress.collect_source_hours(warehouse.finished_hours.read())
    summarize.replace_hours(warehouse.summary, staged, finished)

    summarize.summarize_pending_hours(warehouse, rules, staged=staged)
    reconcile.merge_verdicts(
        warehouse.summary, daily_outcomes(change_outcomes(spark, data_dir))
    )
    return warehouse.summary.read().select(*SUMMARY_COLUMNS, *rules.optional_kpis)


def refresh_environments(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    dev_filters: Sequence[str] = ("partnerid", "Regulatory_domain", "trigger_type"),
) -> DataFrame:
    """Refresh prod and dev from shared staging and return their filter option counts and totals."""
    staging_name = restore_warehouse(spark, data_dir, staging=True).staging.name
    prod = Warehouse.scratch(spark, staging_name)
    dev = Warehouse.scratch(spark, staging_name)
    prod.finished_hours.append(finished_hours(spark, data_dir), regroup=False)
    landing_root = restore_landing(spark, data_dir)
    outcomes = change_outcomes(spark, data_dir)

    refresh.scheduled_refresh(
        prod, landing_root, outcomes, calendar, filter_list=DIMENSIONS
    )
    refresh.scheduled_refresh(
        dev, landing_root, outcomes, calendar, filter_list=dev_filters
    )
    return _environment_totals("prod", prod).union(_environment_totals("dev", dev))


def purge_partner(
    spark: SparkSession, data_dir: str, partner: str = "p-d453"
) -> DataFrame:
    """Purge a partner and return per-bucket row counts for the four tables, before and after."""
    warehouse = restore_warehouse(spark, data_dir, staging=True, summary=True)
    filters.merge_selections(warehouse.selections, warehouse.summary.read())
    filters.publish_stored_filter_options(warehouse.filter_options, warehouse.summary)
    before = materialize(_rows_per_bucket(warehouse, "rows_before"))

    purge.purge_partner(warehouse, partner)
    after = _rows_per_bucket(warehouse, "rows_after")
    return join_nulls_equal(before, after, ["table_name", "bucket"], "left").fillna(0)


def _rows_per_bucket(warehouse: Warehouse, count_col: str) -> DataFrame:
    buckets = {
        "staging": (warehouse.staging, times.slot()),
        "summary": (warehouse.summary, "source_hour"),
        "selections": (warehouse.selections, "partnerid"),
        "filters": (warehouse.filter_options, "dimension"),
    }
    counts = (
        table.read().groupBy(F.lit(name), bucket).count()
        for name, (table, bucket) in buckets.items()
    )
    return reduce(DataFrame.union, counts).toDF("table_name", "bucket", count_col)


def _environment_totals(environment: str, warehouse: Warehouse) -> DataFrame:
    applied_count = F.count_if(F.col("topology_change_succeeded") == 1)
    summary_rows, applied_runs = (
        warehouse.summary.read().agg(F.count("*"), applied_count).first()
    )
    totals = {
        "summary_rows": summary_rows,
        "selection_rows": warehouse.selections.row_count(),
        "applied_runs": applied_runs,
        "logged_hours": len(summarize.logged_hours(warehouse)),
    }
    return (
        warehouse.filter_options.read()
        .groupBy(F.lit(environment).alias("environment"), "dimension")
        .agg(F.count("*").alias("options"))
        .withColumns(
            {column: F.lit(total).cast("long") for column, total in totals.items()}
        )
    )


def _hourly_totals(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.summary.read()
        .groupBy("source_hour")
        .agg(
            *named(
                summary_rows=F.count("*"),
                bandcount=F.sum("bandcount"),
                changed_runs=F.sum("channelchangeall"),
                applied_runs=F.sum("topology_change_succeeded"),
                failed_runs=F.sum("topology_change_failed"),
            )
        )
    )
