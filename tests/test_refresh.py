"""Test the warehouse jobs: idempotency, failure recovery, late files and partition isolation."""

from datetime import date, timedelta

import pytest

from meshgauge import cli
from meshgauge.kpis.summary import OUTCOME_FLAGS, core_summary
from meshgauge.plans import filters, ingest, reconcile, refresh, summarize
from meshgauge.session import materialize
from meshgauge.settings import Calendar
from meshgauge.sources.tables import Table
from meshgauge.sources.warehouse import Warehouse
from tests.support.records import (
    as_json,
    make_df,
    make_full_hour_runs,
    home_profile,
    write_landing_file,
    outcome,
    run,
    slot_path,
)
from tests.support.results import data_files, collect_rows

CALENDAR = Calendar(date(2025, 3, 6))
NINE = "2025-03-05 09"
TEN = "2025-03-05 10"
ELEVEN = "2025-03-05 11"
RUNS = make_full_hour_runs(NINE) + make_full_hour_runs(
    TEN, locationprofile=home_profile(partner=None)
)


def stage(warehouse, runs):
    warehouse.staging.append(make_df(warehouse.spark, "staged_runs", runs))


def read_warehouse_state(warehouse):
    return (
        collect_rows(warehouse.summary.read()),
        collect_rows(warehouse.selections.read()),
        collect_rows(warehouse.finished_hours.read(), "source_hour"),
    )


@pytest.fixture(scope="module")
def reported(spark):
    return make_df(
        spark,
        "change_outcomes",
        [outcome(f"{NINE}:00"), outcome(f"{TEN}:15", "timeout")],
    )


@pytest.fixture(scope="module")
def refreshed(spark, reported):
    warehouse = Warehouse.scratch(spark)
    stage(warehouse, RUNS)
    refresh.refresh_kpi_tables(warehouse, reported, CALENDAR)
    return warehouse


def test_repeated_refresh_writes_nothing(refreshed, reported):
    tables = (refreshed.summary, refreshed.selections, refreshed.finished_hours)
    files_before = list(map(data_files, tables))
    refresh.refresh_kpi_tables(refreshed, reported, CALENDAR)
    assert all(files_before) and list(map(data_files, tables)) == files_before


@pytest.mark.parametrize("last_step", ["summary", "selections", "progress"])
def test_refresh_recovers_from_interruption_after_any_write(
    refreshed, reported, warehouse, last_step
):
    stage(warehouse, RUNS)
    # The membership test advances the generator only as far as last_step.
    assert last_step in refresh.refresh_steps(warehouse, reported, CALENDAR)
    restarted_warehouse = Warehouse(warehouse.spark.newSession(), warehouse.database)
    refresh.refresh_kpi_tables(restarted_warehouse, reported, CALENDAR)
    assert read_warehouse_state(restarted_warehouse) == read_warehouse_state(refreshed)


def test_incremental_refresh_matches_full_refresh(refreshed, reported, warehouse):
    for batch in (RUNS[1:], RUNS[:1]):
        stage(warehouse, batch)
        refresh.refresh_kpi_tables(warehouse, reported, CALENDAR)
    assert read_warehouse_state(warehouse) == read_warehouse_state(refreshed)


def test_late_records_do_not_complete_or_overwrite_another_hour(warehouse, staged):
    late_runs = make_full_hour_runs(TEN, createdat="2025-03-05T09:59:00Z")
    assert summarize.summarize_pending_hours(warehouse, staged=staged(*late_runs)) == [
        TEN
    ]
    runs_without_proposal = make_full_hour_runs(ELEVEN, optimizedtopology=None)
    all_runs_df = staged(*late_runs, *make_full_hour_runs(NINE), *runs_without_proposal)
    assert summarize.summarize_pending_hours(warehouse, staged=all_runs_df) == [
        NINE,
        ELEVEN,
    ]

    counts_df = warehouse.summary.read().groupBy("timewindow", "source_hour").count()
    assert collect_rows(counts_df) == [(NINE, NINE, 4), (NINE, TEN, 4)]
    assert summarize.pending_hours(warehouse, all_runs_df) == []


def test_restate_clears_empty_hours_and_preserves_other_partitions(warehouse, staged):
    runs_df = staged(
        *make_full_hour_runs(NINE),
        *make_full_hour_runs(TEN),
        *make_full_hour_runs(ELEVEN),
    )
    warehouse.summary.append(core_summary(runs_df))
    unaffected_files = {
        path for path in data_files(warehouse.summary) if NINE in str(path)
    }

    refresh.restate_hours(
        warehouse, staged(run("only")), summarize.hours_between(TEN, ELEVEN)
    )
    assert collect_rows(warehouse.summary.read().groupBy("source_hour").count()) == [
        (NINE, 4),
        (TEN, 1),
    ]
    assert unaffected_files and unaffected_files < data_files(warehouse.summary)


def test_reconcile_matches_same_day_outcomes_and_prefers_success(
    warehouse, staged, outcomes
):
    run_ids = ["both", "foreign", "next_day", "null_status", None]
    old_run = run("too_old", "2025-03-04 10:00")
    warehouse.summary.append(core_summary(staged(old_run, *map(run, run_ids))))
    unaffected_files = {
        path for path in data_files(warehouse.summary) if "03-04" in str(path)
    }
    outcomes_df = outcomes(
        outcome("both", "timeout"),
        outcome("both"),
        outcome("foreign", source="mesh"),
        outcome("next_day", day=date(2025, 3, 6)),
        outcome("null_status", None),
        outcome("too_old", day=date(2025, 3, 4)),
        outcome(None),
    )

    assert reconcile.reconcile_outcomes(warehouse.summary, outcomes_df, CALENDAR) == [
        TEN
    ]
    assert collect_rows(warehouse.summary.read(), "optimizationid", *OUTCOME_FLAGS) == [
        (None, 0, 0),
        ("both", 1, 0),
        ("foreign", 0, 0),
        ("next_day", 0, 0),
        ("null_status", 0, 1),
        ("too_old", 0, 0),
    ]
    assert unaffected_files and unaffected_files < data_files(warehouse.summary)
    assert reconcile.reconcile_outcomes(warehouse.summary, outcomes_df, CALENDAR) == []


def test_reconcile_matches_outcomes_across_long_lookback(warehouse, staged, outcomes):
    warehouse.summary.append(core_summary(staged(run(slot="2025-01-20 10:00"))))
    outcomes_df = outcomes(
        *(outcome(day=CALENDAR.as_of - timedelta(days=n)) for n in range(60))
    )
    long_lookback = Calendar(CALENDAR.as_of, lookback_days=60)
    changed_hours = reconcile.reconcile_outcomes(
        warehouse.summary, outcomes_df, long_lookback
    )
    assert changed_hours == ["2025-01-20 10"]


def test_merge_interrupted_during_overwrite_loses_no_partitions(
    monkeypatch, warehouse, reported
):
    def drop_partition_and_fail(table, df, **options):
        if table != summary_table:
            return original_overwrite(table, df, **options)
        summary_table.drop_partitions([(TEN,)])
        raise ConnectionError("stopped")

    summary_table = warehouse.summary
    original_overwrite = Table.overwrite
    summary_table.append(core_summary(make_df(warehouse.spark, "staged_runs", RUNS)))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "overwrite", drop_partition_and_fail)
        reconcile.reconcile_outcomes(summary_table, reported, CALENDAR)

    reconcile.reconcile_outcomes(summary_table, reported, CALENDAR)
    assert collect_rows(summary_table.read().groupBy(*OUTCOME_FLAGS).count()) == [
        (0, 0, 6),
        (0, 1, 1),
        (1, 0, 1),
    ]


def test_merge_selections_recovers_from_partial_write(warehouse, refreshed):
    expected_df = refreshed.selections.read()
    warehouse.selections.append(
        expected_df.filter("status <> 'All' OR bhtype <> 'All'")
    )
    filters.merge_selections(warehouse.selections, refreshed.summary.read())
    assert collect_rows(warehouse.selections.read()) == collect_rows(expected_df)


def test_publish_overwrites_filter_options(warehouse, staged):
    summary_df = materialize(
        core_summary(staged(run("a"), run("b", status="failed", triggers=None)))
    )
    filters.publish_filter_options(warehouse.filter_options, summary_df)
    filters.publish_filter_options(
        warehouse.filter_options, summary_df, ["status", "bhtype"]
    )
    expected = [("bhtype", "All"), ("status", "All"), ("status", "succeeded")]
    assert collect_rows(warehouse.filter_options.read()) == expected


def test_interrupted_backfill_completes_on_retry(
    monkeypatch, tmp_path, warehouse, staged, outcomes
):
    def fail_append(*_, **__):
        raise ConnectionError("stopped")

    warehouse.staging.append(staged(run("first", "2025-03-01 10:00"), run("newest")))
    late_run = run("late", "2025-03-01 10:00")
    write_landing_file(
        tmp_path, slot_path("2025-03-01 10:00", "late.json"), as_json(late_run)
    )
    write_landing_file(tmp_path, slot_path("2025-03-05 10:15"), as_json(run("ahead")))
    outcomes_df = outcomes(outcome("first", day=date(2025, 3, 1)))

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "append", fail_append)
        refresh.rebuild_late_hours(warehouse, str(tmp_path), outcomes_df)
    assert refresh.rebuild_late_hours(warehouse, str(tmp_path), outcomes_df) == [
        "2025-03-01 10"
    ]
    assert refresh.rebuild_late_hours(warehouse, str(tmp_path), outcomes_df) == []

    assert collect_rows(warehouse.staging.read(), "id") == [
        ("first",),
        ("late",),
        ("newest",),
    ]
    flags = collect_rows(warehouse.summary.read(), "optimizationid", *OUTCOME_FLAGS)
    assert flags == [("first", 1, 0), ("late", 0, 0)]


def test_staging_is_not_expired_when_refresh_fails(
    tmp_path, warehouse, staged, outcomes
):
    warehouse.staging.append(staged(run(slot="2025-01-01 00:00")))
    with pytest.raises(Exception, match="source_type"):
        refresh.scheduled_refresh(
            warehouse, str(tmp_path), outcomes().groupBy().count(), CALENDAR
        )
    assert warehouse.staging.row_count() == 1
    assert not warehouse.filter_options.exists()


def test_filter_options_are_published_when_expiry_fails(
    monkeypatch, tmp_path, warehouse, outcomes
):
    def fail_expiry(*_):
        raise PermissionError("expiry refused")

    monkeypatch.setattr(ingest, "expire_staging", fail_expiry)
    with pytest.raises(PermissionError):
        refresh.scheduled_refresh(warehouse, str(tmp_path), outcomes(), CALENDAR)
    assert warehouse.filter_options.exists()


def test_cli_runs_scheduled_refresh_end_to_end(tmp_path, warehouse, outcomes):
    for row in make_full_hour_runs(TEN):
        write_landing_file(tmp_path, slot_path(row["id"]), as_json(row))
    outcomes_table = warehouse.table("outcomes")
    outcomes_table.append(outcomes(outcome(f"{TEN}:30")))

    location_args = ["--database", warehouse.database, "--landing", str(tmp_path)]
    cli.main(
        [
            "scheduled",
            *location_args,
            "--outcomes",
            outcomes_table.name,
            "--as-of",
            "2025-03-06",
        ]
    )
    success_flags = collect_rows(
        warehouse.summary.read(), "optimizationid", "topology_change_succeeded"
    )
    assert [flag for _, flag in success_flags] == [0, 0, 1, 0]
    assert ("gateway_model", "GW-0") in collect_rows(warehouse.filter_options.read())


def test_cli_does_not_reprocess_expired_hours(tmp_path, warehouse, outcomes):
    stage(warehouse, RUNS)
    write_landing_file(tmp_path, slot_path("2025-01-01 00:00"), as_json(run("expired")))
    outcomes_table = warehouse.table("outcomes")
    outcomes_table.append(outcomes())
    table_args = ["--database", warehouse.database, "--outcomes", outcomes_table.name]

    cli.main(
        ["backfill", *table_args, "--landing", str(tmp_path), "--as-of", "2025-03-06"]
    )
    assert warehouse.staging.row_count() == len(RUNS)
    with pytest.raises(SystemExit, match="does not reach back"):
        cli.main(
            [
                "restate",
                *table_args,
                "--first-hour",
                "2025-01-01 00",
                "--last-hour",
                TEN,
            ]
        )
    cli.main(["restate", *table_args, "--first-hour", NINE, "--last-hour", NINE])
    assert warehouse.summary.partitions() == {(NINE,)}


def test_append_ignores_uncommitted_output_from_killed_job(spark, warehouse):
    table = warehouse.table("numbers")
    table.create(spark.range(0).schema)
    # Hadoop's output committer stages completed task output here until the job commits.
    spark.range(3).write.parquet(
        f"{table.location()}/_temporary/0/task_1_0000_m_000000"
    )
    table.append(spark.range(3))
    assert collect_rows(table.read()) == [(0,), (1,), (2,)]
