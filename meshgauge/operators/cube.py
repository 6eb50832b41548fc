"""Cube aggregation over multi-valued dimensions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from meshgauge.functions.values import sum_columns
from meshgauge.operators.joins import join_nulls_equal, broadcast_if_small
from meshgauge.session import materialize, parallelism


def multi_valued_cube(
    df: DataFrame,
    stages: Sequence[Sequence[str]],
    wildcard: str | None,
    measures: Sequence[str] = (),
    *,
    prune: Callable[[DataFrame, list[str]], DataFrame] | None = None,
    exclude: DataFrame | None = None,
) -> DataFrame:
    """Return every distinct combination in which each dimension is a row's value or the wildcard.

    With 13 dimensions, one row expands to about ten thousand combinations, most of them shared
    with other rows. Dimensions are therefore expanded in stages, with deduplication after each.
    Expanded rows are shuffled only once, after the first stage, while there are still few of
    them. Partitioning by that stage's dimensions keeps all later aggregation partition-local.

    Args:
        df: Input with string or string-array dimension columns, and the measures.
        stages: Groups of dimensions, in expansion order. The first group should have high
            enough cardinality to spread the work across partitions.
        wildcard: The value that stands for "any"; it may also occur in the data.
        measures: Columns to sum. A row counts once for each of its combinations.
        prune: Called after each stage with the rows and the dimensions expanded so far,
            to drop rows that cannot lead to a required combination.
        exclude: Combinations to remove, matched with null-safe equality. Before the shuffle,
            they are filtered to those whose values in each stage can be produced by ``df``.
    """
    dimensions = [name for stage in stages for name in stage]

    def aggregate_cells(cells: DataFrame) -> DataFrame:
        return (
            cells.groupBy(*dimensions).agg(*sum_columns(*measures))
            if measures
            else cells.distinct()
        )

    df = materialize(aggregate_cells(df.select(*dimensions, *measures)))
    cells, expanded_dims = df, []
    for stage in stages:
        cells = _expand_dimensions(cells, stage, wildcard)
        if not expanded_dims:
            cells = cells.repartition(parallelism(df.sparkSession), *stage)
        expanded_dims += stage
        cells = aggregate_cells(cells)
        if prune:
            cells = prune(cells, expanded_dims)
    if exclude is None:
        return cells
    for stage in stages:
        stage_keys = materialize(
            _expand_dimensions(df.select(*stage), stage, wildcard).distinct()
        )
        stage_keys = broadcast_if_small(stage_keys, stage_keys.count())
        exclude = join_nulls_equal(exclude, stage_keys, stage, "left_semi")
    return _exclude_cells(cells, exclude, dimensions, measures)


def _expand_dimensions(
    df: DataFrame, dimensions: Sequence[str], wildcard: str | None
) -> DataFrame:
    """Explode each row into all combinations of its values and the wildcard in ``dimensions``."""
    wildcard_lit = F.lit(wildcard).cast("string")
    for name in dimensions:
        if isinstance(df.schema[name].dataType, ArrayType):
            values = F.array_union(name, F.array(wildcard_lit))
        else:
            is_wildcard = F.col(name).eqNullSafe(wildcard_lit)
            values = F.when(is_wildcard, F.array(wildcard_lit)).otherwise(
                F.array(name, wildcard_lit)
            )
        df = df.withColumn(name, F.explode(values))
    return df


def _exclude_cells(
    cells: DataFrame,
    excluded_cells: DataFrame,
    dimensions: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Remove ``excluded_cells`` using a union and aggregation instead of an anti-join.

    A stored cube compresses to about a byte per row, so Spark would underestimate its size
    and try to broadcast millions of rows.
    """
    combined = cells.withColumn("unwanted", F.lit(False)).unionByName(
        excluded_cells.withColumn("unwanted", F.lit(True)), allowMissingColumns=True
    )
    flagged = combined.groupBy(*dimensions).agg(
        *sum_columns(*measures), F.max("unwanted").alias("unwanted")
    )
    return flagged.filter(~F.col("unwanted")).drop("unwanted")
