"""Frequent pattern mining over the equipment, software and settings of faulty proposals."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meshgauge.dashboard.dimensions import DIMENSIONS, configuration
from meshgauge.dashboard.selections import CUBE_STAGES
from meshgauge.functions.values import named
from meshgauge.kpis.summary import is_faulty
from meshgauge.operators.cube import multi_valued_cube
from meshgauge.session import materialize

_COUNT_COLUMNS = ("runs", "faulty_runs")


def fault_patterns(
    summary: DataFrame,
    min_faulty_runs: int = 5,
    min_faulty_share: Fraction = Fraction(1, 100),
    min_lift: Fraction = Fraction(3, 2),
) -> DataFrame:
    """Find the ``dimension=value`` itemsets whose runs have an unusually high fault rate.

    ``lift`` is a pattern's fault rate divided by the overall fault rate. A pattern is reported
    only if each of its items raises the lift, which excludes the many redundant patterns that
    add an irrelevant item to a useful one. Rates are compared as exact fractions.

    The search is an iceberg cube over the distinct configurations: itemsets with too few
    faulty runs are pruned before further dimensions are expanded.

    Args:
        summary: The core summary.
        min_faulty_runs: Minimum number of faulty runs in a pattern.
        min_faulty_share: Minimum faulty runs in a pattern, as a share of all runs.
        min_lift: Minimum lift for a pattern to be reported.
    """
    configurations = materialize(
        summary.groupBy(*configuration()).agg(
            *named(runs=F.count("*"), faulty_runs=F.count_if(is_faulty()))
        )
    )
    total_runs, total_faulty = (
        n or 0 for n in configurations.agg(*map(F.sum, _COUNT_COLUMNS)).first()
    )
    min_support = max(min_faulty_runs, math.ceil(min_faulty_share * total_runs))

    def prune_infrequent(cells: DataFrame, expanded_dims: list[str]) -> DataFrame:
        support = F.sum("faulty_runs").over(Window.partitionBy(*expanded_dims))
        return (
            cells.withColumn("frequent", support >= min_support)
            .filter("frequent")
            .drop("frequent")
        )

    items = F.array(*(F.concat(F.lit(f"{name}="), name) for name in DIMENSIONS))
    frequent_patterns = materialize(
        multi_valued_cube(
            configurations, CUBE_STAGES, None, _COUNT_COLUMNS, prune=prune_infrequent
        ).select(F.sort_array(F.array_compact(items)).alias("pattern"), *_COUNT_COLUMNS)
    )

    meets_min_lift = _multiply_counts(
        "faulty_runs", F.lit(total_runs * min_lift.denominator)
    ) >= _multiply_counts("runs", F.lit(total_faulty * min_lift.numerator))
    lift = F.try_divide(
        F.col("faulty_runs") / F.col("runs") * total_runs, F.lit(total_faulty)
    )
    parent_patterns = F.transform(
        "pattern", lambda item: F.array_remove("pattern", item)
    )
    exceeds_parent_rate = _multiply_counts(
        "faulty_runs", "parent_runs"
    ) > _multiply_counts("parent_faulty_runs", "runs")
    return (
        frequent_patterns.filter(meets_min_lift)
        .withColumn("parent", F.explode(parent_patterns))
        .join(
            frequent_patterns.toDF("parent", "parent_runs", "parent_faulty_runs"),
            "parent",
        )
        .groupBy("pattern", *_COUNT_COLUMNS)
        .agg(F.every(exceeds_parent_rate).alias("every_item_matters"))
        .filter("every_item_matters")
        .select("pattern", *_COUNT_COLUMNS, lift.alias("lift"))
    )


def _multiply_counts(left: str, right: Column | str) -> Column:
    """Multiply two counts as decimals, since the product can overflow 64 bits."""
    return F.col(left).cast("decimal(19, 0)") * (
        F.col(right) if isinstance(right, str) else right
    )
