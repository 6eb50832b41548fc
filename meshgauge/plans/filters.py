"""Keep the dashboard's filter tables in sync with the summary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshgauge.dashboard.dimensions import DIMENSIONS, parse_dimensions
from meshgauge.dashboard.selections import (
    combinations,
    filter_options,
    selectable_configurations,
)
from meshgauge.plans.digest import hour_digest
from meshgauge.session import materialize
from meshgauge.sources.tables import Table


def merge_selections(selections: Table, new_summary_rows: DataFrame) -> None:
    """Insert the filter combinations from new summary rows that are not already in the table.

    A companion table tracks fully expanded configurations. Only new configurations are expanded,
    and if there are none the selections table is not read. The merge is insert-only and
    null-safe, so repeating or restarting it adds no duplicates.
    """
    if not selections.exists():
        rebuild_selections(selections, new_summary_rows)
        return
    expanded = _expanded_configs_table(selections)
    configs = selectable_configurations(new_summary_rows)
    new_configs = materialize(configs.subtract(expanded.read_or_empty(configs.schema)))
    if not new_configs.isEmpty():
        selections.append(
            combinations(new_configs, exclude=selections.read()), regroup=False
        )
        expanded.append(new_configs, regroup=False)


def rebuild_selections(selections: Table, summary: DataFrame) -> None:
    """Overwrite the selections table with the filter combinations of the given summary rows."""
    expanded = _expanded_configs_table(selections)
    configs = materialize(selectable_configurations(summary))
    if expanded.exists():
        expanded.overwrite(configs.limit(0), regroup=False)
    selections.overwrite(combinations(configs), regroup=False)
    expanded.overwrite(configs, regroup=False)


def publish_filter_options(
    options_table: Table, summary: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> None:
    """Overwrite the filter table with the distinct values of the given dimensions."""
    # Materialize before writing so that a failed computation leaves the published lists intact.
    options_table.overwrite(
        materialize(filter_options(summary, parse_dimensions(dimensions)))
    )


def publish_stored_filter_options(
    options_table: Table, summary: Table, dimensions: Sequence[str] = DIMENSIONS
) -> None:
    """Like :func:`publish_filter_options`, but read only the new hours of a summary table."""
    entries = hour_digest(summary).filter(
        F.col("dimension").isin(parse_dimensions(dimensions))
    )
    options_table.overwrite(
        materialize(entries.select("dimension", "value").distinct())
    )


def _expanded_configs_table(selections: Table) -> Table:
    return selections.companion("expanded")
