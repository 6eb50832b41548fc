"""Tests for incremental processing, failure recovery, schema evolution and purge propagation."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from meshgauge import cli
from meshgauge.audits.summary_drift import summary_drift
from meshgauge.history.home_state import home_state, upsert_home_state
from meshgauge.kpis.outcomes import daily_outcomes
from meshgauge.kpis.summary import core_summary
from meshgauge.plans import filters, ingest, queries, reconcile, refresh, summarize
from meshgauge.plans.purge import purge_partner
from meshgauge.session import materialize
from meshgauge.settings import Calendar, KpiRules
from meshgauge.sources import landing
from meshgauge.sources.folded import MergeOnReadTable
from meshgauge.sources.tables import Table
from meshgauge.sources.warehouse import Warehouse
from meshgauge.streaming.warehouse_jobs import stream_ingest
from tests.support.records import (
    as_json,
    cluster,
    make_landing_lines,
    make_full_hour_runs,
    home_profile,
    write_landing_file,
    node,
    outcome,
    radio,
    run,
    slot_path,
    write_snapshot,
)
from tests.support.results import data_files, executed_plan, collect_rows

CALENDAR = Calendar(date(2025, 3, 6))
NINE, TEN = "2025-03-05 09", "2025-03-05 10"


def test_outcome_merge_prunes_hours_without_runs_on_outcome_date(
    warehouse, staged, outcomes
):
    summary = warehouse.summary
    outcomes_df = outcomes(outcome("wrong_clock"))
    hours = ["2025-01-05 10", "2025-02-05 10"]
    summarize.replace_hours(
        summary, staged(*(run(slot=f"{hour}:00") for hour in hours)), hours
    )
    assert reconcile.reconcile_outcomes(summary, outcomes_df, CALENDAR) == []

    future_dated_run = run(
        "wrong_clock", "2025-02-05 10:00", createdat="2025-03-05T10:00:00Z"
    )
    summarize.replace_hours(summary, staged(future_dated_run), hours[1:])
    pruned_df = reconcile.prune_summary_by_verdicts(
        summary, daily_outcomes(outcomes_df)
    ).select("source_hour")
    assert "DataFilters: []" in executed_plan(pruned_df) and collect_rows(
        pruned_df
    ) == [(hours[1],)]
    assert reconcile.reconcile_outcomes(summary, outcomes_df, CALENDAR) == hours[1:]


def test_refresh_writes_new_hour_once_and_skips_known_filter_combinations(
    monkeypatch, warehouse, staged, outcomes
):
    def spy_insert(table, df, **options):
        written_tables.append(table)
        original_insert(table, df, **options)

    outcomes_df = outcomes(outcome(f"{TEN}:00"))
    written_tables = []
    original_insert = Table._insert
    refresh.refresh_kpi_tables(
        warehouse, outcomes_df, CALENDAR, staged=staged(*make_full_hour_runs(NINE))
    )
    monkeypatch.setattr(Table, "_insert", spy_insert)
    monkeypatch.setattr(filters, "combinations", None)
    refresh.refresh_kpi_tables(
        warehouse, outcomes_df, CALENDAR, staged=staged(*make_full_hour_runs(TEN))
    )

    summary = warehouse.summary
    assert written_tables == [
        summary,
        warehouse.finished_hours,
        summary.companion("digest"),
    ]
    applied_df = summary.read().filter("topology_change_succeeded = 1")
    assert collect_rows(applied_df, "optimizationid") == [(f"{TEN}:00",)]


def test_home_state_upsert_is_order_independent_and_preserves_existing_files(
    warehouse, staged
):
    newer_df = staged(*(run("new", locationid=f"h{i}") for i in range(100)))
    older_df = staged(run("old", "2025-03-01 10:00", locationid="h0", status="failed"))
    upsert_home_state(warehouse, newer_df)
    files_before = data_files(home_state(warehouse).deltas)
    for batch_df in (older_df, newer_df):
        upsert_home_state(warehouse, batch_df)

    assert files_before < data_files(home_state(warehouse).deltas)
    state_df = home_state(warehouse).read()
    counts_df = state_df.groupBy(
        "optimizationid", "status", F.day("first_created_at")
    ).count()
    assert collect_rows(counts_df) == [
        ("new", "succeeded", 1, 1),
        ("new", "succeeded", 5, 99),
    ]


def test_deltas_are_compacted_level_by_level(spark, warehouse):
    table = MergeOnReadTable(warehouse, "numbers", lambda df: df.distinct(), fan_in=2)
    for number in range(5):
        table.add(spark.range(number, number + 2))
    assert sorted(level for level, _ in table.deltas.partitions()) == ["0", "2"]
    assert collect_rows(table.read()) == [(number,) for number in range(6)]


def test_retry_completes_partially_staged_files(
    monkeypatch, spark, tmp_path, warehouse, staged
):
    def fail_mid_append(table, df, **_):
        writer = (
            df.filter("id = 'first'")
            .write.mode("append")
            .partitionBy(*table.partition_by)
        )
        writer.parquet(table.location())
        raise ConnectionError("stopped")

    def stage_all():
        unstaged = ingest.UnstagedFiles.among(
            landing.list_all_files(spark, str(tmp_path)), staging
        )
        unstaged.stage(unstaged.read(str(tmp_path)))

    staging = warehouse.staging
    staging.append(staged(run("old")))
    for slot in (f"{TEN}:00", f"{TEN}:15"):
        write_landing_file(
            tmp_path,
            slot_path(slot, "late.json"),
            as_json(run("first")),
            as_json(run("second")),
        )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "append", fail_mid_append)
        stage_all()
    stage_all()
    counts = collect_rows(staging.read().groupBy("id").count())
    assert counts == [("first", 2), ("old", 1), ("second", 2)]


def test_finished_hour_is_recomputed_after_late_streamed_rows(
    tmp_path, warehouse, staged, outcomes
):
    root = tmp_path / "landing"
    outcomes_df = outcomes(outcome(f"{TEN}:00"))
    warehouse.staging.append(staged(*make_full_hour_runs(TEN)))
    summarize.summarize_pending_hours(warehouse)
    write_landing_file(root, slot_path(f"{TEN}:30", "late.json"), as_json(run("late")))
    stream_ingest(str(root), warehouse.staging, str(tmp_path / "checkpoint"))

    refresh.refresh_kpi_tables(warehouse, outcomes_df, Calendar(date(2025, 3, 9)))
    flags = collect_rows(
        warehouse.summary.read(), "optimizationid", "topology_change_succeeded"
    )
    assert (flags[0], flags[4:]) == ((f"{TEN}:00", 1), [("late", 0)])
    files_before = data_files(warehouse.summary)
    refresh.restate_grown_hours(warehouse, outcomes_df)
    assert data_files(warehouse.summary) == files_before


def test_cli_rejects_tables_missing_from_catalog_before_writing(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "staged_runs"))
    with pytest.raises(RuntimeError, match="does not know"):
        cli.main(["expire", "--database", "forgotten", "--location", str(tmp_path)])
    assert not spark.catalog.databaseExists("forgotten")


def test_added_clusters_propagate_to_kpis_in_later_loads(spark, tmp_path):
    def make_hour_lines(hour):
        rows = make_full_hour_runs(
            hour, info=base_info | {"cluster_12": cluster(["g", "x"], "12", ["5"])}
        )
        return [
            line
            for row in rows
            for line in make_landing_lines(slot_path(row["id"]), as_json(row))
        ]

    base_info = {"cluster_0": cluster(["g"], "0", ["1"])}
    snapshot_dir = write_snapshot(
        tmp_path,
        staged_runs=make_full_hour_runs(TEN, info=base_info),
        landing_lines=make_hour_lines("2025-03-06 05")
        + make_hour_lines("2025-03-06 06"),
    )
    summary_df = queries.refresh_widened_staging(spark, snapshot_dir)
    assert collect_rows(
        summary_df.groupBy("source_hour", "solver_version", "solver_runtime").count()
    ) == [
        (TEN, "s0", 1.0, 4),
        ("2025-03-06 05", "s12", 6.0, 4),
        ("2025-03-06 06", "s12", 6.0, 4),
    ]


def test_new_kpi_column_is_stored_and_preserved_by_outcome_merge(
    warehouse, staged, outcomes
):
    width_change = {"optimizedtopology": [node("g", radio(width="160"))]}
    runs_df = staged(
        run("old", f"{NINE}:00", **width_change),
        run("new", **width_change),
        run("new", **width_change),
    )
    summary = warehouse.summary
    summarize.replace_hours(summary, runs_df, [NINE])
    files_before = data_files(summary)
    summarize.replace_hours(summary, runs_df, [TEN], KpiRules(count_width_changes=True))
    assert files_before < data_files(summary)

    reconcile.reconcile_outcomes(
        summary, outcomes(outcome("old"), outcome("new")), CALENDAR
    )
    stored_df = Warehouse(
        warehouse.spark.newSession(), warehouse.database
    ).summary.read()
    columns = ("optimizationid", "widthchanges", "topology_change_succeeded")
    assert collect_rows(stored_df, *columns) == [("new", 2, 1), ("old", None, 1)]


def test_deployment_supports_shared_staging_table_and_custom_filters(
    spark, tmp_path, warehouse, staged, outcomes
):
    warehouse.staging.append(staged(*make_full_hour_runs(TEN)))
    outcomes_table = warehouse.table("outcomes")
    target_warehouse = Warehouse.scratch(spark)
    outcomes_table.append(outcomes())
    table_args = [
        "--database",
        target_warehouse.database,
        "--staging",
        f"spark_catalog.{warehouse.staging.name}",
    ]
    input_args = [
        "--landing",
        str(tmp_path),
        "--outcomes",
        outcomes_table.name,
        "--as-of",
        "2025-03-06",
    ]
    cli.main(["scheduled", *table_args, *input_args, "--filters", "PartnerId"])

    assert collect_rows(target_warehouse.filter_options.read()) == [
        ("partnerid", "All"),
        ("partnerid", "p0"),
    ]
    assert not target_warehouse.staging.exists() and not warehouse.summary.exists()


def test_interrupted_purge_resumes_and_preserves_other_rows(
    monkeypatch, warehouse, staged
):
    def fail_mid_overwrite(table, df, **options):
        if table != warehouse.summary:
            return original_overwrite(table, df, **options)
        table.drop_partitions([(TEN,)])
        raise ConnectionError("stopped")

    purged_partner_fields = {"locationprofile": home_profile("gone", region="EU")}
    runs_df = staged(
        run("elsewhere", f"{NINE}:00"),
        run("unknown", locationprofile=None),
        run("beside", **purged_partner_fields),
        run("alone", "2025-03-05 11:00", **purged_partner_fields),
    )
    warehouse.staging.append(runs_df)
    warehouse.summary.append(core_summary(runs_df))
    filters.publish_stored_filter_options(warehouse.filter_options, warehouse.summary)
    unaffected_files = {
        path for path in data_files(warehouse.staging) if "hour=09" in str(path)
    }

    original_overwrite = Table.overwrite
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "overwrite", fail_mid_overwrite)
        purge_partner(warehouse, "gone")
    purge_partner(warehouse, "gone")

    assert collect_rows(warehouse.staging.read(), "id") == [
        ("elsewhere",),
        ("unknown",),
    ]
    assert collect_rows(warehouse.summary.read(), "optimizationid") == [
        ("elsewhere",),
        ("unknown",),
    ]
    assert unaffected_files and unaffected_files < data_files(warehouse.staging)
    assert warehouse.selections.read().filter("regulatory_domain = 'EU'").isEmpty()
    assert warehouse.filter_options.read().filter("value IN ('gone', 'EU')").isEmpty()


def test_summary_drift_distinguishes_stale_expired_and_unsummarized_hours(staged):
    expired, current, stale, new = (
        run(slot=f"2025-03-05 0{hour}:00") for hour in range(4)
    )
    stored_df = materialize(core_summary(staged(expired, current, stale)))
    flagged_df = stored_df.withColumn("topology_change_failed", F.lit(1))
    drift_df = summary_drift(
        flagged_df, staged(current, stale, stale, new, run(topology=None))
    )
    assert [row[1:] for row in collect_rows(drift_df)] == [
        (1, 0, 0, 1, "expired"),
        (1, 1, 0, 0, "current"),
        (1, 1, 1, 1, "stale"),
        (0, 1, 1, 0, "unsummarized"),
        (0, 0, 0, 0, "current"),
    ]
