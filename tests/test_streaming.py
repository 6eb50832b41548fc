"""Test that streaming jobs produce the same tables regardless of batch boundaries or retries."""

import os
import random
from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from meshgauge.kpis.summary import OUTCOME_FLAGS
from meshgauge.plain_sql import resolve_sql
from meshgauge.plans.ingest import expire_staging
from meshgauge.plans.progress import filter_by_hours
from meshgauge.plans.rehearsal import restore_warehouse
from meshgauge.settings import Calendar
from meshgauge.sources.snapshot import change_outcomes, staged_runs
from meshgauge.streaming import answers, monitors, warehouse_jobs
from meshgauge.streaming.runner import Feed, run_available_now, replay
from tests.support.records import (
    as_json,
    make_full_hour_runs,
    minutes_after_start,
    write_landing_file,
    outcome,
    run,
    slot_path,
)
from tests.support.results import assert_same_rows, executed_plan, collect_rows, run_sql


@pytest.fixture(autouse=True)
def every_batch_runs_twice(monkeypatch):
    """Run each micro-batch twice to simulate a failure between its writes and its checkpoint."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def patched_foreach_batch(writer, process_batch):
        def process_batch_twice(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            process_batch(batch_df, batch_id)

        return original_foreach_batch(writer, process_batch_twice)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", patched_foreach_batch)


@pytest.fixture
def scattered_records(spark, messy_snapshot):
    return Feed(
        staged_runs(spark, messy_snapshot),
        F.xxhash64("createdat", "status", "filename"),
    )


@pytest.fixture
def scattered_outcomes(spark, messy_snapshot):
    batch_key = F.xxhash64("topology_change_status", "reported_at")
    return Feed(change_outcomes(spark, messy_snapshot), batch_key)


@pytest.mark.parametrize(
    ("job", "read"),
    [
        (warehouse_jobs.stream_hour_release, warehouse_jobs.released_hours),
        (
            warehouse_jobs.stream_core_summary,
            lambda warehouse: warehouse.summary.read(),
        ),
        (monitors.stream_sliding_change_rate, monitors.change_rates),
        (monitors.stream_home_failure_state, monitors.home_failures),
    ],
)
def test_jobs_match_reference_sql_on_out_of_order_records(
    warehouse, messy_snapshot, scattered_records, job, read
):
    replay(partial(job, warehouse=warehouse), scattered_records, deliveries=2)
    assert_same_rows(
        read(warehouse).toArrow(), run_sql(messy_snapshot, resolve_sql(job.__name__))
    )


def test_out_of_order_outcomes_never_overwrite_success(
    spark, messy_snapshot, scattered_outcomes
):
    summary_table = restore_warehouse(spark, messy_snapshot, summary=True).summary
    replay(
        partial(warehouse_jobs.stream_outcome_upsert, summary=summary_table),
        scattered_outcomes,
    )
    flags_df = summary_table.read().select(
        "source_hour", "optimizationid", "timewindow", *OUTCOME_FLAGS
    )
    assert_same_rows(
        flags_df.toArrow(),
        run_sql(messy_snapshot, resolve_sql("stream_outcome_upsert")),
    )


@pytest.mark.parametrize("outcomes_first", [0, 1])
def test_outcome_join_spans_midnight_in_either_arrival_order(
    warehouse, staged, outcomes, outcomes_first
):
    proposal_minute, window_minutes = 13 * 60, 6 * 60
    proposals_df = staged(
        *(run(run_id, "2025-03-05 23:00") for run_id in ("edges", "outside", "silent"))
    )
    outcomes_df = outcomes(
        outcome("edges", "failed", at=minutes_after_start(proposal_minute)),
        outcome("edges", at=minutes_after_start(proposal_minute + window_minutes)),
        outcome("outside", at=minutes_after_start(proposal_minute - 0.001)),
        outcome(
            "outside", at=minutes_after_start(proposal_minute + window_minutes + 0.001)
        ),
    )
    replay(
        partial(answers.stream_run_outcome_join, warehouse=warehouse),
        Feed(proposals_df, F.lit(outcomes_first)),
        Feed(outcomes_df, F.lit(1 - outcomes_first)),
        deliveries=2,
    )
    assert collect_rows(answers.proposal_answers(warehouse).drop("created_at")) == [
        ("edges", 2, minutes_after_start(proposal_minute), "succeeded"),
        ("outside", 0, None, "none"),
        ("silent", 0, None, "none"),
    ]


def test_outcome_matching_equals_brute_force_on_bursty_events(spark):
    rng, window = random.Random(5), timedelta(hours=2)
    # Use 250 ms steps around three bucket boundaries so many timestamps are exactly one window apart.
    timestamps = [
        minutes_after_start() + bucket * window + timedelta(milliseconds=250 * step)
        for bucket in range(3)
        for step in range(-12, 13)
    ]
    events, expected = [], []
    for run_id, n_outcomes in [("busy", 50), ("quiet", 2), ("unanswered", 0)]:
        success_by_ts = {
            ts: rng.random() < 0.05 for ts in rng.sample(timestamps, n_outcomes)
        }
        events += [
            (run_id, ts, False, succeeded) for ts, succeeded in success_by_ts.items()
        ]
        for created_at in sorted(rng.sample(timestamps, 40)):
            events.append((run_id, created_at, True, False))
            matches = [
                ts for ts in success_by_ts if created_at <= ts <= created_at + window
            ]
            status = (
                "succeeded"
                if any(map(success_by_ts.get, matches))
                else "failed" if matches else "none"
            )
            expected.append(
                (run_id, created_at, len(matches), min(matches, default=None), status)
            )

    schema = (
        "optimizationid string, at timestamp, is_proposal boolean, succeeded boolean"
    )
    result_df = answers.match_proposal_outcomes(
        spark.createDataFrame(events * 2, schema), within_hours=2
    )
    assert collect_rows(result_df) == expected


def test_hour_is_released_by_the_batch_that_completes_it(warehouse, staged):
    incomplete_hour_run = run(slot="2025-03-05 08:00")
    runs_df = staged(
        incomplete_hour_run,
        *make_full_hour_runs("2025-03-05 09"),
        *make_full_hour_runs("2025-03-05 10"),
    )
    is_delayed = ((F.col("hour") == "09") & (F.col("minute") == "30")).cast("int")
    job = partial(warehouse_jobs.stream_hour_release, warehouse=warehouse)
    replay(job, Feed(runs_df, is_delayed), deliveries=2)
    releases = collect_rows(
        warehouse.table("hour_releases").read(), "source_hour", "batch_id"
    )
    assert releases == [("2025-03-05 09", 1), ("2025-03-05 10", 0)]


def test_files_are_staged_exactly_once_despite_checkpoint_loss(tmp_path, warehouse):
    def ingest(checkpoint_name):
        job = warehouse_jobs.stream_day(
            str(landing_dir), warehouse.staging, date(2025, 3, 5)
        )
        run_available_now(job, str(tmp_path / checkpoint_name))

    landing_dir = tmp_path / "landing"
    late_path = slot_path("2025-03-05 10:00", "late.json")
    write_landing_file(
        landing_dir, slot_path("2025-03-05 10:00"), as_json(run("first"))
    )
    ingest("checkpoint")
    write_landing_file(landing_dir, late_path, as_json(run("late")))
    os.utime(
        landing_dir / late_path, (0, minutes_after_start().timestamp() - 365 * 86_400)
    )
    ingest("checkpoint")
    assert collect_rows(warehouse.staging.read(), "id") == [("first",), ("late",)]
    ingest("fresh")
    assert warehouse.staging.row_count() == 2


def test_ingest_resumes_only_days_with_new_files_regardless_of_age(tmp_path, warehouse):
    landing_dir = tmp_path / "landing"
    old_day = date(2019, 1, 1)
    today = date(2025, 3, 5)
    checkpoint_dir = str(tmp_path / "checkpoint")
    ingest = partial(
        warehouse_jobs.stream_ingest,
        str(landing_dir),
        warehouse.staging,
        checkpoint_dir,
    )
    for day in (old_day, today):
        write_landing_file(
            landing_dir, slot_path(f"{day} 10:00"), as_json(run("punctual"))
        )
    assert ingest() == [old_day, today]

    expire_staging(warehouse.staging, Calendar(today))
    write_landing_file(
        landing_dir, slot_path(f"{old_day} 10:00", "late.json"), as_json(run("late"))
    )
    assert (ingest(), ingest()) == ([old_day], [])
    staged_rows = collect_rows(warehouse.staging.read(), "year", "id")
    assert staged_rows == [("2019", "late"), ("2025", "punctual")]


def test_streaming_summary_prunes_partitions_to_batch_hours(warehouse, staged):
    feed = Feed(
        staged(
            *make_full_hour_runs("2025-03-05 09"), *make_full_hour_runs("2025-03-05 10")
        ),
        F.lit(0),
    )
    replay(
        partial(warehouse_jobs.stream_core_summary, warehouse=warehouse),
        feed,
        deliveries=1,
    )
    runs_df = filter_by_hours(
        warehouse_jobs.streamed_runs(warehouse).read(), ["2025-03-05 10"]
    )
    assert (
        "DataFilters: []" in executed_plan(runs_df.select("id"))
        and runs_df.count() == 4
    )


def test_streaming_deduplication_uses_rocksdb_state_store(spark, tmp_path, staged):
    session = spark.newSession()
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "feed")
    for batch in ([run(), run(None)], [run(month="09"), run(status=None)]):
        staged(*batch).write.mode("append").parquet(input_dir)
        stream_df = session.readStream.schema(staged().schema).parquet(input_dir)
        run_available_now(
            monitors.stream_distinct_runs(stream_df, output_dir),
            str(tmp_path / "checkpoint"),
        )
    assert collect_rows(spark.read.parquet(output_dir), "status") == [
        (None,),
        ("succeeded",),
    ]
    assert "RocksDB" in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
