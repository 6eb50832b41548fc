"""The command line: one subcommand per job."""

from __future__ import annotations

import argparse
import logging
import time
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from meshgauge.audits.summary_drift import summary_drift
from meshgauge.dashboard.dimensions import DIMENSIONS
from meshgauge.functions import times
from meshgauge.plans import ingest, refresh, summarize
from meshgauge.plans.purge import purge_partner
from meshgauge.registry import discover_snapshot_queries
from meshgauge.session import build_session
from meshgauge.settings import DEFAULT_RULES, Calendar, KpiRules
from meshgauge.sources.schemas import RecordLayout
from meshgauge.sources.warehouse import Warehouse
from meshgauge.streaming import warehouse_jobs

log = logging.getLogger(__name__)

Job = Callable[[SparkSession, argparse.Namespace], None]


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage the slots that have landed since the last load."""
    ingest.load_new_slots(
        args.landing, _open_warehouse(spark, args).staging, _build_calendar(args)
    )


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage each file as it lands, late ones too."""
    staging = _open_warehouse(spark, args).staging
    warehouse_jobs.stream_ingest(args.landing, staging, args.checkpoint)
    while args.every is not None:
        time.sleep(args.every)
        warehouse_jobs.stream_ingest(args.landing, staging, args.checkpoint)


def update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Summarize the pending hours, extend the selections and merge recent outcomes."""
    warehouse = _open_warehouse(spark, args)
    outcomes = spark.table(args.outcomes)
    refresh.refresh_kpi_tables(warehouse, outcomes, _build_calendar(args), _rules(args))


def expire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop the staged slots that have outlived retention."""
    warehouse = _open_warehouse(spark, args)
    for table in (warehouse.staging, warehouse_jobs.streamed_runs(warehouse)):
        ingest.expire_staging(table, _build_calendar(args))


def scheduled(spark: SparkSession, args: argparse.Namespace) -> None:
    """The whole periodic job: load, update, expire and publish the filter lists."""
    warehouse = _open_warehouse(spark, args)
    outcomes = spark.table(args.outcomes)
    settings = _build_calendar(args), _rules(args), args.filters
    refresh.scheduled_refresh(warehouse, args.landing, outcomes, *settings)


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage the files that landed late within retention, and recompute their hours."""
    warehouse = _open_warehouse(spark, args)
    outcomes = spark.table(args.outcomes)
    days = _build_calendar(args).retained_days
    refresh.rebuild_late_hours(warehouse, args.landing, outcomes, _rules(args), days)


def restate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute a range of hours from staging."""
    warehouse = _open_warehouse(spark, args)
    outcomes = spark.table(args.outcomes)
    hours = summarize.hours_between(args.first_hour, args.last_hour)
    oldest = (
        warehouse.staging.partition_rows().agg(F.min(times.source_hour())).first()[0]
    )
    if oldest is None or hours[0] < oldest:
        raise SystemExit(
            f"staging does not reach back to {hours[0]}; its summary would be lost"
        )
    refresh.restate_hours(
        warehouse, warehouse.staging.read(), hours, _rules(args), outcomes
    )


def widen(spark: SparkSession, args: argparse.Namespace) -> None:
    """Have staging keep more solver clusters or JSON keys from the next load on."""
    layout = RecordLayout(args.clusters, tuple(args.keys))
    _open_warehouse(spark, args).staging.widen(layout.staging_schema)


def purge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove a departed partner's rows, and the filters that only they supported."""
    purge_partner(_open_warehouse(spark, args), args.partner, args.filters)


def drift(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the hours whose stored summary differs from what staging gives now."""
    warehouse = _open_warehouse(spark, args)
    hours = summary_drift(
        warehouse.summary.read(), warehouse.staging.read(), _rules(args)
    )
    for hour in hours.filter("state = 'stale'").orderBy("source_hour").collect():
        print(
            f"{hour.source_hour}: {hour.missing_rows} missing, {hour.surplus_rows} surplus"
        )


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report, or rehearse a job, on a snapshot folder."""
    result = discover_snapshot_queries()[args.name](spark, args.snapshot)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job that the arguments name. A failure ends the process with its exception."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("meshgauge").setLevel(logging.INFO)
    args.job(build_session(f"meshgauge {args.job.__name__}"), args)


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        log.warning(
            "no metastore is configured, so the next run will refuse these tables"
        )
    return Warehouse.open(spark, args.database, args.location, args.staging)


def _build_calendar(args: argparse.Namespace) -> Calendar:
    return Calendar(
        args.as_of, args.backfill_days, args.lookback_days, args.retention_days
    )


def _rules(args: argparse.Namespace) -> KpiRules:
    return KpiRules(
        args.pod_pattern,
        args.merge_24g_spellings,
        count_width_changes=args.count_width_changes,
    )


def _build_parser() -> argparse.ArgumentParser:
    groups = (argparse.ArgumentParser(add_help=False) for _ in range(6))
    target, source, calendar, rollouts, kpis, filters = groups
    target.add_argument(
        "--database", required=True, help="the catalog database of the tables"
    )
    target.add_argument("--location", help="the folder for the database, if it is new")
    target.add_argument("--staging", help="a shared staging table, as database.table")
    source.add_argument(
        "--landing", required=True, help="the folder in which JSON files land"
    )
    today = datetime.now(timezone.utc).date()
    calendar.add_argument(
        "--as-of", type=date.fromisoformat, default=today, help="default: today"
    )
    calendar.add_argument("--backfill-days", type=int, default=Calendar.backfill_days)
    calendar.add_argument("--lookback-days", type=int, default=Calendar.lookback_days)
    calendar.add_argument("--retention-days", type=int, default=Calendar.retention_days)
    rollouts.add_argument(
        "--outcomes", required=True, help="the table of rollout outcomes"
    )
    kpis.add_argument(
        "--pod-pattern", default=DEFAULT_RULES.pod_pattern, help="marks pod models"
    )
    kpis.add_argument(
        "--merge-24g-spellings", action="store_true", help="read 24G as 2.4G"
    )
    kpis.add_argument("--count-width-changes", action="store_true", help="add this KPI")
    filters.add_argument(
        "--filters", nargs="+", default=DIMENSIONS, help="the lists to publish"
    )

    parser = argparse.ArgumentParser(
        prog="meshgauge", description="Mesh Wi-Fi optimizer KPIs."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(job: Job, *options: argparse.ArgumentParser) -> argparse.ArgumentParser:
        added = commands.add_parser(job.__name__, help=job.__doc__, parents=options)
        added.set_defaults(job=job)
        return added

    command(scheduled, target, source, calendar, rollouts, kpis, filters)
    command(load, target, source, calendar)
    command(update, target, calendar, rollouts, kpis)
    command(expire, target, calendar)
    command(backfill, target, source, calendar, rollouts, kpis)
    command(drift, target, kpis)
    command(purge, target, filters).add_argument("--partner", required=True)
    wider = command(widen, target)
    wider.add_argument("--clusters", type=int, default=RecordLayout.clusters)
    wider.add_argument(
        "--keys", nargs="+", default=(), help="further declared JSON keys"
    )
    hours = command(restate, target, rollouts, kpis)
    hours.add_argument("--first-hour", required=True, help="as 'yyyy-MM-dd HH'")
    hours.add_argument("--last-hour", required=True, help="included")
    streamed = command(stream, target, source)
    streamed.add_argument(
        "--checkpoint", required=True, help="a folder that all executors share"
    )
    streamed.add_argument(
        "--every", type=float, help="seconds; default: catch up and stop"
    )
    named = command(query)
    named.add_argument(
        "name", choices=sorted(discover_snapshot_queries()), metavar="name"
    )
    named.add_argument(
        "--snapshot", required=True, help="a folder of <table>.parquet exports"
    )
    named.add_argument(
        "--output", help="a new folder for the result; default: print its start"
    )
    return parser
