"""Queries that run the graph analyses on a snapshot directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meshgauge.graphs import backhaul, shared_devices
from meshgauge.sources.snapshot import staged_runs


def gateway_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each proposed access point's nearest gateway and hop count."""
    return backhaul.gateway_reachability(staged_runs(spark, data_dir))


def backhaul_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cycles in each proposal's backhaul links."""
    return backhaul.backhaul_loops(staged_runs(spark, data_dir))


def relay_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the access points downstream of each proposed relay node."""
    return backhaul.relay_load(staged_runs(spark, data_dir))


def linked_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of homes connected by moved or reused access points."""
    return shared_devices.linked_homes(staged_runs(spark, data_dir))
