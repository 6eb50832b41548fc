"""Filter combinations and filter values available in the dashboard."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshgauge.dashboard.dimensions import (
    ALL,
    DIMENSIONS,
    LIST_DIMENSIONS,
    configuration,
    facets,
    selectable,
)
from meshgauge.functions.values import flag, named, record
from meshgauge.kpis.summary import is_faulty
from meshgauge.operators.cube import multi_valued_cube

# High-cardinality dimensions come first: rolling them up reduces the row count the most.
CUBE_STAGES = (
    tuple(LIST_DIMENSIONS),
    ("node_count", "partnerid", "status", "solver_version"),
    ("app_version", "optimizationtype", "dfsstate", "regulatory_domain"),
)


def selection_tuples(summary: DataFrame) -> DataFrame:
    """Count ``runs`` per equipment and software configuration, leaving array columns unchanged."""
    group_cols = (LIST_DIMENSIONS.get(name, name) for name in DIMENSIONS)
    return summary.groupBy(*group_cols).agg(F.count("*").alias("runs"))


def selection_cube(summary: DataFrame) -> DataFrame:
    """Return every combination of the 13 filters (each a value or ``All``) that matches a run."""
    return combinations(selectable_configurations(summary))


def selectable_configurations(summary: DataFrame) -> DataFrame:
    """Return the distinct configurations used to build :func:`selection_cube`."""
    return selectable(summary).select(*configuration()).distinct()


def combinations(configs_df: DataFrame, exclude: DataFrame | None = None) -> DataFrame:
    """Return the filter combinations matching any configuration, except those in ``exclude``."""
    return multi_valued_cube(configs_df, CUBE_STAGES, ALL, exclude=exclude).select(
        *DIMENSIONS
    )


def selection_kpis(summary: DataFrame) -> DataFrame:
    """Count total, changed and faulty runs for each combination of the 13 filters.

    This lets the dashboard serve any filter combination with a single-row lookup.
    ``All`` matches every run, including runs with unknown triggers.
    """
    measures = {
        "runs": F.lit(1),
        "changed_runs": F.col("channelchangeall"),
        "faulty_runs": flag(is_faulty()),
    }
    runs_df = summary.select(*configuration(), *named(**measures))
    return multi_valued_cube(runs_df, CUBE_STAGES, ALL, list(measures)).select(
        *DIMENSIONS, *measures
    )


def filter_options(
    summary: DataFrame, dimensions: Sequence[str] = DIMENSIONS, per: Sequence[str] = ()
) -> DataFrame:
    """Return one row per filter ``dimension`` and available ``value``, including ``All``.

    These are the distinct column values of :func:`selection_cube`, computed without building
    the cube. Options are listed separately for each group of the ``per`` columns.
    """
    wildcards = F.array(
        *(record(dimension=F.lit(name), value=F.lit(ALL)) for name in dimensions)
    )
    configs_df = selectable(summary).select(*per, *configuration(dimensions)).distinct()
    return configs_df.select(
        *per, F.inline(F.concat(facets(dimensions), wildcards))
    ).distinct()


def count_selections(selections_df: DataFrame) -> DataFrame:
    """Count the ``rows`` of a selections table by ``dimension`` and ``value``."""
    # Pre-aggregate a few dimensions at a time to reduce the number of rows to unpivot.
    stage_counts = [
        selections_df.groupBy(*stage)
        .count()
        .unpivot("count", list(stage), "dimension", "value")
        for stage in CUBE_STAGES
    ]
    return (
        reduce(DataFrame.union, stage_counts)
        .groupBy("dimension", "value")
        .agg(F.sum("count").alias("rows"))
    )
