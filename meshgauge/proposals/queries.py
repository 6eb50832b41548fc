"""Snapshot queries for the proposal reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meshgauge.proposals import channels, convergence, coverage, links
from meshgauge.sources.snapshot import staged_runs


def channel_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions from current to proposed channel, per region and band."""
    return channels.channel_transition_matrix(staged_runs(spark, data_dir))


def dfs_risk_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare proposals of unchecked DFS channels with reported radar activity."""
    return channels.dfs_risk_by_channel(staged_runs(spark, data_dir))


def backhaul_band_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count backhaul band transitions and parent changes of access points."""
    return links.backhaul_band_shifts(staged_runs(spark, data_dir))


def backhaul_mismatch_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return proposed links whose channel is not used by the parent, with the cause."""
    return links.backhaul_mismatch_causes(staged_runs(spark, data_dir))


def dormant_radio_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dormant radios and sleep/wake transitions by power mode, model and band."""
    return coverage.dormant_radio_breakdown(staged_runs(spark, data_dir))


def unpaired_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nodes and radios present in only one topology."""
    return coverage.unpaired_equipment(staged_runs(spark, data_dir))


def fronthaul_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find proposals that would leave a node or a band without client service."""
    return coverage.fronthaul_loss(staged_runs(spark, data_dir))


def cluster_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate convergence metrics by solver version and pass number."""
    return convergence.cluster_convergence(staged_runs(spark, data_dir))
