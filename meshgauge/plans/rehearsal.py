"""Restore a snapshot into a scratch warehouse to run jobs in isolation from production."""

from __future__ import annotations

from pyspark.sql import SparkSession

from meshgauge.kpis.queries import core_summary
from meshgauge.plans.digest import hour_digest
from meshgauge.session import new_scratch_path
from meshgauge.sources import landing, snapshot
from meshgauge.sources.warehouse import Warehouse


def restore_landing(spark: SparkSession, data_dir: str) -> str:
    """Write the snapshot's raw landing lines to files in a scratch folder and return its path."""
    root = new_scratch_path(spark)
    landing.write_files(snapshot.landing_lines(spark, data_dir), root)
    return root


def restore_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    staging: bool = False,
    progress: bool = False,
    summary: bool = False,
) -> Warehouse:
    """Create a scratch warehouse seeded with the selected tables.

    Snapshots do not include the summary, so it and its digest are rebuilt from all staged rows.
    """
    warehouse = Warehouse.scratch(spark)
    if staging:
        warehouse.staging.append(snapshot.staged_runs(spark, data_dir))
    if progress:
        warehouse.finished_hours.append(
            snapshot.finished_hours(spark, data_dir), regroup=False
        )
    if summary:
        warehouse.summary.append(core_summary(spark, data_dir))
        hour_digest(warehouse.summary)
    return warehouse
