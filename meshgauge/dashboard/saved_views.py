"""Compute KPIs and cascading filter options for all saved dashboard views in one batch.

Views are matched against distinct configurations rather than individual runs. Matching uses
an equi-join on one of each view's filter selections to avoid a cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshgauge.dashboard.dimensions import (
    ALL,
    DIMENSIONS,
    configuration,
    facets,
    selectable,
)
from meshgauge.functions.values import named, record, sum_columns
from meshgauge.operators.joins import lookup, broadcast_if_small
from meshgauge.session import materialize, parallelism

_COUNT_COLUMNS = (
    "runs",
    "changed_runs",
    "islanded_nodes",
    "dfsbadrecomm",
    "bhmismatch",
)


def kpis_for_saved_views(summary: DataFrame, views_df: DataFrame) -> DataFrame:
    """Aggregate KPIs over the runs matching each view's filters; counts are 0 if none match."""
    measures = record(
        runs=F.lit(1),
        changed_runs=F.col("channelchangeall"),
        **{name: F.col(name) for name in (*_COUNT_COLUMNS[2:], "solver_runtime")},
    )
    sum_cols = (*_COUNT_COLUMNS, "solver_runtime")
    # Counting distinct nodes needs a row per node. Assign a run's measures to its first node only.
    per_node_df = materialize(
        summary.select(*configuration(), measures.alias("measures"), "nodemac")
        .select(
            F.struct(*DIMENSIONS).alias("configuration"),
            "measures",
            F.posexplode("nodemac"),
        )
        .groupBy("configuration", F.col("col").alias("node"))
        .agg(
            *(
                F.expr(f"sum(IF(pos = 0, measures.{name}, 0)) AS {name}")
                for name in sum_cols
            )
        )
    )
    configs_df = (
        per_node_df.select("configuration").distinct().select("*", "configuration.*")
    )
    matching_views_df = (
        _match_views(configs_df, views_df, tolerance=0)
        .groupBy("configuration")
        .agg(F.collect_list("view_id").alias("view_ids"))
    )
    # Repartition by node before exploding the views to avoid shuffling the exploded rows.
    totals_df = (
        lookup(per_node_df, matching_views_df, ["configuration"])
        .repartition(parallelism(summary.sparkSession), "node")
        .withColumn("view_id", F.explode("view_ids"))
        .groupBy("view_id", "node")
        .agg(*sum_columns(*sum_cols))
        .groupBy("view_id")
        .agg(*sum_columns(*sum_cols), F.count("*").alias("distinct_nodes"))
    )
    count_cols = [*_COUNT_COLUMNS, "distinct_nodes"]
    return (
        views_df.select("view_id")
        .join(totals_df, "view_id", "left")
        .select(
            "view_id",
            *count_cols,
            F.expr("solver_runtime / runs AS avg_solver_runtime"),
        )
        .fillna(0, count_cols)
    )


def cascading_filter_options(summary: DataFrame, views_df: DataFrame) -> DataFrame:
    """Return each filter's available values and their ``runs``, given the view's other filters.

    A configuration that matches all selections contributes values to every filter. One that
    fails exactly one selection contributes values to that filter only.
    """
    configs_df = materialize(
        selectable(summary).groupBy(*configuration()).agg(F.count("*").alias("runs"))
    )
    failed_filter = F.get("failed_picks", 0)["dimension"]
    return (
        _match_views(configs_df, views_df, tolerance=1)
        .select("view_id", "runs", failed_filter.alias("failed_filter"), "facets")
        .select("view_id", "runs", "failed_filter", F.inline("facets"))
        .filter("failed_filter IS NULL OR failed_filter = dimension")
        .filter(~F.col("value").eqNullSafe(ALL))
        .groupBy("view_id", "dimension", "value")
        .agg(*sum_columns("runs"))
    )


def _match_views(
    configs_df: DataFrame, views_df: DataFrame, tolerance: int
) -> DataFrame:
    """Join configurations to views, allowing up to ``tolerance`` failed filter selections.

    Returns one row per matching pair, including ``facets`` and ``failed_picks``. If at most *t*
    selections fail, at least one of any *t + 1* matches, so the first *t + 1* serve as join keys
    (``anchors``). Views with fewer selections use a wildcard key shared by all configurations.
    """
    wildcard = F.array(record(dimension=F.lit(""), value=F.lit(ALL)))
    structs = (f"struct('{name}' AS dimension, {name} AS value)" for name in DIMENSIONS)
    selections = F.expr(
        f"filter(array({', '.join(structs)}), pick -> NOT pick.value <=> '{ALL}')"
    )
    join_keys = F.when(
        F.array_size("picks") > tolerance, F.slice("picks", 1, tolerance + 1)
    )
    keyed_views_df = (
        views_df.select("view_id", selections.alias("picks"))
        .withColumn("anchors", join_keys.otherwise(wildcard))
        .withColumn("anchor", F.explode("anchors"))
    )
    keyed_configs_df = (
        configs_df.repartition(parallelism(views_df.sparkSession))
        .withColumn("facets", facets())
        .withColumn("anchor", F.explode(F.concat("facets", wildcard)))
    )
    max_selections = views_df.count() * (tolerance + 1) * len(DIMENSIONS)
    first_matching_key = F.get(F.array_except("anchors", "failed_picks"), 0)
    return (
        keyed_configs_df.join(
            broadcast_if_small(keyed_views_df, max_selections), "anchor"
        )
        .select(
            "*",
            *named(failed_picks=F.explode(F.array(F.array_except("picks", "facets")))),
        )
        .filter(F.array_size("failed_picks") <= tolerance)
        .filter(F.col("anchor") == first_matching_key)
    )
