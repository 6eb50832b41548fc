"""The 13 dimensions the dashboard uses to filter the core summary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Wildcard value that leaves a dimension unfiltered.
ALL = "All"

# Dashboard filters, in display order.
DIMENSIONS = (
    "gateway_model",
    "extender_model",
    "node_count",
    "optimizationtype",
    "partnerid",
    "dfsstate",
    "regulatory_domain",
    "trigger_type",
    "device_firmware_version",
    "app_version",
    "solver_version",
    "bhtype",
    "status",
)

# Multi-valued dimensions, mapped to their array columns in the summary.
LIST_DIMENSIONS = {
    "gateway_model": "gateway_model",
    "extender_model": "extender_model",
    "trigger_type": "triggers",
    "device_firmware_version": "device_firmwareversion",
    "bhtype": "bhtype",
}
SCALAR_DIMENSIONS = tuple(name for name in DIMENSIONS if name not in LIST_DIMENSIONS)


def parse_dimensions(names: Sequence[str]) -> list[str]:
    """Validate dimension names case-insensitively and return them in display order."""
    requested = {name.lower() for name in names}
    if unknown := requested - set(DIMENSIONS):
        raise ValueError(f"unknown dimensions: {sorted(unknown)}")
    return [name for name in DIMENSIONS if name in requested]


def configuration(dimensions: Sequence[str] = DIMENSIONS) -> list[Column]:
    """Return one column per dimension, normalized to a string or a sorted, deduplicated array.

    There are far fewer distinct configurations than runs, so grouping by these columns first
    makes any later expansion cheap.
    """
    return [
        (
            F.expr(
                f"sort_array(array_distinct(coalesce({LIST_DIMENSIONS[name]}, array()))) AS {name}"
            )
            if name in LIST_DIMENSIONS
            else F.expr(f"string({name}) AS {name}")
        )
        for name in dimensions
    ]


def facets(dimensions: Sequence[str] = DIMENSIONS) -> Column:
    """Flatten a :func:`configuration` into an array of (``dimension``, ``value``) structs.

    Spark compares struct fields with null-safe equality, so null matches like any other value.
    """

    def build_facet_sql(name: str) -> str:
        values = name if name in LIST_DIMENSIONS else f"array({name})"
        return f"transform({values}, value -> struct('{name}' AS dimension, value AS value))"

    return F.expr(f"concat({', '.join(map(build_facet_sql, dimensions))})")


def selectable(summary: DataFrame) -> DataFrame:
    """Return the summary rows with non-null triggers, used to populate the filter lists."""
    return summary.filter(F.col("triggers").isNotNull())
