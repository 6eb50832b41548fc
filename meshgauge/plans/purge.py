"""Delete all stored data for an offboarded partner."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import functions as F

from meshgauge.dashboard.dimensions import DIMENSIONS
from meshgauge.functions import profile
from meshgauge.plans.digest import invalidate_digest_hours
from meshgauge.plans.filters import publish_stored_filter_options, rebuild_selections
from meshgauge.plans.ingest import roll_back_incomplete_append
from meshgauge.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def purge_partner(
    warehouse: Warehouse, partner_id: str, filter_list: Sequence[str] = DIMENSIONS
) -> None:
    """Delete a partner's staging and summary rows, and any filter values unique to those rows.

    Only partitions containing the partner's rows are rewritten. Every step works from the stored
    state, so rerunning completes an interrupted purge. This library does not modify the landing
    folder, so a later backfill would stage the partner's files again.
    """
    staging = warehouse.staging
    summary = warehouse.summary
    if staging.exists():
        roll_back_incomplete_append(staging)
        is_partner_row = profile.partner().eqNullSafe(partner_id)
        slots = staging.partitions_of(staging.read().filter(is_partner_row))
        staging.thin_out(slots, lambda df: df.filter(~is_partner_row))
        log.info("purged %d slots of %s", len(slots), staging.name)
    if summary.exists():
        summary.finish_rewrite()
        is_partner_run = F.col("partnerid").eqNullSafe(partner_id)
        hours = summary.partitions_of(summary.read().filter(is_partner_run))
        invalidate_digest_hours(summary, [hour for (hour,) in hours])
        summary.thin_out(hours, lambda df: df.filter(~is_partner_run))
        log.info("purged %d hours of %s", len(hours), summary.name)

        rebuild_selections(warehouse.selections, summary.read())
        publish_stored_filter_options(warehouse.filter_options, summary, filter_list)
