"""Entry points for scheduled and manual jobs. Each orchestrates several table updates."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshgauge.dashboard.dimensions import DIMENSIONS, parse_dimensions
from meshgauge.functions import times
from meshgauge.functions.times import SLOT_COLUMNS
from meshgauge.kpis.outcomes import daily_outcomes
from meshgauge.plans import ingest, summarize
from meshgauge.plans.filters import merge_selections, publish_stored_filter_options
from meshgauge.plans.progress import (
    hour_completeness,
    collect_source_hours,
    filter_by_hours,
)
from meshgauge.plans.reconcile import merge_verdicts
from meshgauge.session import materialize
from meshgauge.settings import DEFAULT_RULES, Calendar, KpiRules
from meshgauge.sources import landing
from meshgauge.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def refresh_steps(
    warehouse: Warehouse,
    outcomes: DataFrame,
    calendar: Calendar,
    rules: KpiRules = DEFAULT_RULES,
    *,
    staged: DataFrame | None = None,
) -> Iterator[str]:
    """Run the KPI refresh one write at a time, yielding the name of each completed step.

    The refresh is safe to interrupt at any point: every step is idempotent, and hours are marked
    finished only after their summary rows and selections are written. New hours are written
    with their rollout flags, so the last step does not have to rewrite them.
    """
    restate_grown_hours(warehouse, outcomes, rules)
    verdicts = daily_outcomes(outcomes, calendar.first_outcome_day)
    hours = summarize.store_pending_hours(
        warehouse, rules, staged=staged, verdicts=verdicts
    )
    yield "summary"
    if hours:
        merge_selections(
            warehouse.selections, summarize.read_summary_hours(warehouse.summary, hours)
        )
    yield "selections"
    summarize.mark_hours_finished(warehouse, hours)
    yield "progress"
    merge_verdicts(warehouse.summary, verdicts)
    yield "outcomes"


def refresh_kpi_tables(
    warehouse: Warehouse,
    outcomes: DataFrame,
    calendar: Calendar,
    rules: KpiRules = DEFAULT_RULES,
    *,
    staged: DataFrame | None = None,
) -> None:
    """Summarize pending hours, add new selections and merge recent outcomes.

    Missing target tables are treated as empty. If provided, ``staged`` is used instead of the
    warehouse's staging table.
    """
    for step in refresh_steps(warehouse, outcomes, calendar, rules, staged=staged):
        log.info("refresh of %s: %s done", warehouse.database, step)


def scheduled_refresh(
    warehouse: Warehouse,
    landing_root: str,
    outcomes: DataFrame,
    calendar: Calendar,
    rules: KpiRules = DEFAULT_RULES,
    filter_list: Sequence[str] = DIMENSIONS,
) -> None:
    """Ingest new slots, refresh the KPIs, expire old staging data and publish filter options.

    A failure skips downstream tasks, so no data expires while the refresh is failing. The last
    two tasks are independent, and each is attempted even if the other fails.
    ``filter_list`` names the dimensions whose values are published (case-insensitive).
    """
    filter_list = parse_dimensions(filter_list)
    ingest.load_new_slots(landing_root, warehouse.staging, calendar)
    refresh_kpi_tables(warehouse, outcomes, calendar, rules)
    try:
        ingest.expire_staging(warehouse.staging, calendar)
    finally:
        publish_stored_filter_options(
            warehouse.filter_options, warehouse.summary, filter_list
        )


def restate_hours(
    warehouse: Warehouse,
    staged: DataFrame,
    hours: Sequence[str],
    rules: KpiRules = DEFAULT_RULES,
    outcomes: DataFrame | None = None,
) -> None:
    """Recompute the given summary hours, even if incomplete, e.g. after a rule change.

    An hour that produces no rows is cleared, so only restate hours that are still in staging.
    Rollout flags are restored from ``outcomes`` if provided, and reset to 0 otherwise. If the
    selections table exists, new filter combinations are merged into it.
    """
    verdicts = None if outcomes is None else daily_outcomes(outcomes)
    summarize.replace_hours(warehouse.summary, staged, hours, rules, verdicts)
    if warehouse.selections.exists():
        merge_selections(
            warehouse.selections, summarize.read_summary_hours(warehouse.summary, hours)
        )


def restate_grown_hours(
    warehouse: Warehouse, outcomes: DataFrame, rules: KpiRules = DEFAULT_RULES
) -> None:
    """Restate finished hours that have received streaming appends since the last call.

    Each warehouse tracks its own append counts, so several can share one staging table.
    """
    if not (append_counts := ingest.count_appends_by_hour(warehouse.staging)):
        return
    state_table = warehouse.table("seen_appends")
    schema = "source_hour string, appends long"
    seen_counts = dict(state_table.read_or_empty(schema).collect())
    if changed_hours := {
        hour for hour, n in append_counts.items() if seen_counts.get(hour) != n
    }:
        if stale_hours := changed_hours.intersection(summarize.logged_hours(warehouse)):
            # Skip incomplete hours: once an hour has expired, staging holds only its late files.
            slots = filter_by_hours(warehouse.staging.partition_rows(), stale_hours)
            complete_hours = collect_source_hours(
                hour_completeness(slots).filter("complete")
            )
            restate_hours(
                warehouse, warehouse.staging.read(), complete_hours, rules, outcomes
            )
        state_table.overwrite(
            warehouse.spark.createDataFrame(list(append_counts.items()), schema)
        )


def rebuild_late_hours(
    warehouse: Warehouse,
    landing_root: str,
    outcomes: DataFrame,
    rules: KpiRules = DEFAULT_RULES,
    days: Sequence[date] | None = None,
) -> list[str]:
    """Stage late-arriving files for slots up to the latest staged one and restate their hours.

    The files are staged last and count as late until then, so a retry after an interruption
    picks up the same hours. Returns the restated hours.

    All days are searched unless ``days`` is given. Pass the retained days if the landing folder
    has a longer retention than staging, or files from expired slots will be staged again.
    """
    staging = warehouse.staging
    if not (staged_slots := staging.partitions()):
        return []
    up_to_latest_slot = F.concat(*SLOT_COLUMNS) <= "".join(max(staged_slots))
    if days is None:
        files = landing.list_all_files(warehouse.spark, landing_root)
    else:
        files = landing.list_files(
            warehouse.spark, landing_root, map(landing.day_folder, days)
        )
    late_files = ingest.UnstagedFiles.among(files.filter(up_to_latest_slot), staging)
    late_rows = materialize(late_files.read(landing_root))
    hours = collect_source_hours(
        late_rows.select(times.source_hour().alias("source_hour"))
    )
    if hours:
        staged = filter_by_hours(staging.read(), hours)
        restate_hours(
            warehouse, staged.union(late_rows.to(staged.schema)), hours, rules, outcomes
        )
        late_files.stage(late_rows)
    return hours
