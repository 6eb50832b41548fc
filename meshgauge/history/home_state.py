"""The home state table: one row per home with its latest run and that run's equipment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshgauge.functions import times
from meshgauge.functions.values import collect_union, named
from meshgauge.history.homes import valid_home_rows
from meshgauge.operators.joins import lookup
from meshgauge.sources.folded import MergeOnReadTable
from meshgauge.sources.warehouse import Warehouse

# Columns that order a home's records by recency, most significant first.
_VERSION_COLUMNS = ("created_at", "optimizationid", "slot")


def home_state(warehouse: Warehouse) -> MergeOnReadTable:
    """Return the state table, which is merged on read to one row per home."""
    return MergeOnReadTable(warehouse, "home_state", _get_latest_versions)


def upsert_home_state(warehouse: Warehouse, staged: DataFrame) -> None:
    """Upsert a batch of staged rows into the state table without rewriting it.

    Stored and incoming records are compared by version, so an older record never overwrites
    a newer one. The upsert is idempotent and independent of batch boundaries and order.
    """
    grouped = valid_home_rows(staged).groupBy(
        "locationid",
        *named(created_at=F.col("at"), optimizationid=F.col("id"), slot=times.slot()),
    )
    versions = grouped.agg(
        *_state_aggregates("topology.id", "topology.firmwareVersion"),
        F.min("at").alias("first_created_at"),
    )
    home_state(warehouse).add(versions)


def _state_aggregates(node_ids_col: str, firmware_versions_col: str) -> list[Column]:
    """Build the aggregate expressions that merge a home's records of the same version."""
    return named(
        status=F.max("status"),
        nodemac=collect_union(node_ids_col),
        device_firmwareversion=collect_union(firmware_versions_col),
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each home as one row, merging duplicates across batches."""
    latest = versions.groupBy("locationid").agg(
        *named(
            version=F.max(F.struct(*_VERSION_COLUMNS)),
            earliest=F.min("first_created_at"),
        )
    )
    join_keys = ["locationid", *_VERSION_COLUMNS]
    return (
        lookup(
            versions, latest.select("locationid", "version.*", "earliest"), join_keys
        )
        .groupBy(*join_keys)
        .agg(
            *_state_aggregates("nodemac", "device_firmwareversion"),
            F.min("earliest").alias("first_created_at"),
        )
    )
