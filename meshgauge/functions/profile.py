"""Column expressions for the settings and statistics in a staged row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meshgauge.functions.values import map_size, number

SUCCEEDED = "succeeded"


def partner() -> Column:
    """Return the internet provider that operates the home's network."""
    return F.col("locationprofile.features.partnerId")


def region() -> Column:
    """Return the home's regulatory domain."""
    return F.col("locationprofile.region")


def dfs_mode() -> Column:
    """Return the DFS mode, which controls whether the home may use radar channels."""
    return F.col("locationprofile.features.dfsMode")


def power_mode() -> Column:
    """Return the home's power management mode."""
    return F.col("locationprofile.features.powerManagement.mode")


def node_count() -> Column:
    """Count the home's registered nodes, which may not all appear in the topologies."""
    return map_size("nodes")


def e2e_runtime() -> Column:
    """Return the end-to-end runtime in seconds, or null if it is not numeric."""
    return number("info.optimizer_e2e_runtime")
