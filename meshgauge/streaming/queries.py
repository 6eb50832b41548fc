"""Queries that run the streaming jobs against a snapshot.

Each query replays full tables through its job, out of order and with a restart after every
batch, and returns the job's final stored output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshgauge.functions import times
from meshgauge.functions.times import SLOT_COLUMNS
from meshgauge.kpis.summary import OUTCOME_FLAGS
from meshgauge.plans.ingest import file_inventory
from meshgauge.plans.rehearsal import restore_warehouse
from meshgauge.session import new_scratch_path
from meshgauge.sources import landing
from meshgauge.sources.snapshot import change_outcomes, landing_lines, staged_runs
from meshgauge.sources.warehouse import Warehouse
from meshgauge.streaming import answers, monitors, warehouse_jobs
from meshgauge.streaming.runner import DEFAULT_REPLAY_BATCHES, Feed, replay

# Arrivals are grouped into 12.5-hour periods, so some hours span two replay batches.
_ARRIVAL_BATCH_MINUTES = 750


def _build_record_feed(spark: SparkSession, data_dir: str, *columns: str) -> Feed:
    staged = staged_runs(spark, data_dir)
    batch_key = times.period_number(
        times.slot_start(times.slot()), _ARRIVAL_BATCH_MINUTES
    )
    return Feed(
        staged.select(*SLOT_COLUMNS, *columns) if columns else staged, batch_key
    )


def _build_outcome_feed(spark: SparkSession, data_dir: str) -> Feed:
    batch_key = times.period_number("reported_at", _ARRIVAL_BATCH_MINUTES)
    return Feed(change_outcomes(spark, data_dir), batch_key)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landing files as they arrive and return one row per staged file."""
    staging = restore_warehouse(spark, data_dir, staging=True).staging
    landing_root = new_scratch_path(spark)
    checkpoint = new_scratch_path(spark)
    file_feed = Feed(landing_lines(spark, data_dir), F.xxhash64("path"))
    for batch_index in range(DEFAULT_REPLAY_BATCHES):
        landing.write_files(
            file_feed.delivery(batch_index, DEFAULT_REPLAY_BATCHES), landing_root
        )
        warehouse_jobs.stream_ingest(landing_root, staging, checkpoint)
    return file_inventory(staging.read(), staged_runs(spark, data_dir))


def stream_hour_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release each hour once it has all four slots and return one row per released hour."""
    warehouse = Warehouse.scratch(spark)
    job = partial(warehouse_jobs.stream_hour_release, warehouse=warehouse)
    replay(job, _build_record_feed(spark, data_dir, "filename"))
    return warehouse_jobs.released_hours(warehouse)


def stream_core_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally summarize complete hours and return the stored summary."""
    warehouse = Warehouse.scratch(spark)
    job = partial(warehouse_jobs.stream_core_summary, warehouse=warehouse)
    replay(job, _build_record_feed(spark, data_dir))
    return warehouse.summary.read()


def stream_outcome_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming outcomes into the stored summary and return each row's rollout flags."""
    summary = restore_warehouse(spark, data_dir, summary=True).summary
    job = partial(warehouse_jobs.stream_outcome_upsert, summary=summary)
    replay(job, _build_outcome_feed(spark, data_dir))
    return summary.read().select(
        "source_hour", "optimizationid", "timewindow", *OUTCOME_FLAGS
    )


def stream_run_outcome_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join proposals to outcomes within the next six hours and return one row per proposal."""
    warehouse = Warehouse.scratch(spark)
    records = _build_record_feed(
        spark, data_dir, "id", "createdat", "optimizedtopology"
    )
    job = partial(answers.stream_run_outcome_join, warehouse=warehouse)
    replay(job, records, _build_outcome_feed(spark, data_dir))
    return answers.proposal_answers(warehouse)


def stream_distinct_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered records and return the feed of distinct runs and statuses."""
    feed_path = new_scratch_path(spark)
    records = _build_record_feed(
        spark, data_dir, "id", "locationid", "createdat", "status"
    )
    replay(partial(monitors.stream_distinct_runs, feed_path=feed_path), records)
    return spark.read.parquet(feed_path)


def stream_sliding_change_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's channel change rate over sliding one-hour windows."""
    warehouse = Warehouse.scratch(spark)
    columns = ("createdat", "locationprofile", "topology", "optimizedtopology")
    job = partial(monitors.stream_sliding_change_rate, warehouse=warehouse)
    replay(job, _build_record_feed(spark, data_dir, *columns))
    return monitors.change_rates(warehouse)


def stream_home_failure_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the failures since each home's last success and return one row per home."""
    warehouse = Warehouse.scratch(spark)
    records = _build_record_feed(
        spark, data_dir, "id", "locationid", "createdat", "status"
    )
    replay(partial(monitors.stream_home_failure_state, warehouse=warehouse), records)
    return monitors.home_failures(warehouse)
