"""Approximate distinct counts of devices, homes and filter combinations using HyperLogLog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meshgauge.dashboard.dimensions import ALL, LIST_DIMENSIONS, configuration
from meshgauge.dashboard.selections import CUBE_STAGES
from meshgauge.functions import profile, radios, times
from meshgauge.functions.radios import CURRENT
from meshgauge.functions.values import named
from meshgauge.kpis.topology import node_rows
from meshgauge.session import materialize, parallelism
from meshgauge.sources.tables import Table
from meshgauge.sources.warehouse import Warehouse

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8%.
LOG_REGISTERS = 14


def _hll_sketch(id_col: Column | str) -> Column:
    """Aggregate non-null IDs into an HLL sketch, hashing first so empty strings are counted."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(id_col), F.xxhash64(id_col)), LOG_REGISTERS
    )


def approx_fleet_size(staged: DataFrame) -> DataFrame:
    """Estimate distinct devices and homes per partner, model and firmware version."""
    home_cols = {"partnerid": profile.partner(), "locationid": F.col("locationid")}
    return (
        node_rows(staged, CURRENT, "model", "firmwareVersion", **home_cols)
        .filter(F.col("node.id").isNotNull())
        .groupBy(
            "partnerid", "node.model", F.col("node.firmwareVersion").alias("firmware")
        )
        .agg(
            *named(
                sightings=F.count("*"),
                approx_devices=F.hll_sketch_estimate(_hll_sketch("node.id")),
                approx_homes=F.hll_sketch_estimate(_hll_sketch("locationid")),
            )
        )
    )


def changed_home_sketches(warehouse: Warehouse) -> Table:
    """Return the sketch table: one small row per partner and day, retained longer than staging."""
    return warehouse.table("changed_home_sketches", "source_day")


def store_changed_home_sketches(warehouse: Warehouse, staged: DataFrame) -> None:
    """Write daily sketches of homes with a channel change, overwriting days that have changes."""
    daily_sketches = (
        staged.filter(F.col("locationid").isNotNull() & radios.has_retuned_pair())
        .groupBy(*named(partnerid=profile.partner(), source_day=times.source_day()))
        .agg(*named(changed_rows=F.count("*"), homes=_hll_sketch("locationid")))
    )
    changed_home_sketches(warehouse).overwrite(daily_sketches)


def rolling_changed_homes(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily and rolling 7-day distinct counts of changed homes from the sketches."""
    window = (
        Window.partitionBy("partnerid")
        .orderBy(F.unix_date("source_day"))
        .rangeBetween(-6, 0)
    )
    return daily_sketches.select(
        "partnerid",
        "source_day",
        "changed_rows",
        F.hll_sketch_estimate("homes").alias("approx_homes_day"),
        F.hll_sketch_estimate(F.hll_union_agg("homes").over(window)).alias(
            "approx_homes_week"
        ),
    )


def approx_selection_growth(summary: DataFrame) -> DataFrame:
    """Estimate distinct filter combinations per source day and cumulatively.

    Full combinations are never materialized. Each is a running hash of the values selected so
    far, and the final, largest expansion is aggregated directly into the sketches.
    """
    day = times.label_to_date("source_hour").alias("source_day")
    selectable = F.col("triggers").isNotNull().alias("selectable")
    configurations = materialize(
        summary.groupBy(day, selectable, *configuration()).count()
    )

    cube = configurations.filter("selectable").drop("selectable", "count")
    cube = cube.withColumn("picks", F.lit(0).cast("long"))
    for stage_index, stage in enumerate(CUBE_STAGES):
        if stage_index == 1:
            cube = cube.repartition(
                parallelism(summary.sparkSession), "source_day", "picks"
            )
        if stage_index > 0:
            cube = cube.distinct()
        for dimension in stage:
            values = (
                F.col(dimension) if dimension in LIST_DIMENSIONS else F.array(dimension)
            )
            selection_hash = F.xxhash64("picks", F.isnull("pick"), "pick")
            cube = cube.withColumn("pick", F.explode(F.array_append(values, ALL)))
            cube = cube.withColumn("picks", selection_hash).drop("pick", dimension)
    sketch_agg = F.hll_sketch_agg("picks", LOG_REGISTERS).alias("seen")
    sketches = cube.groupBy("source_day").agg(sketch_agg)

    # An unpartitioned window is safe here because there is only one row per day.
    cumulative_sketch = F.hll_union_agg("seen").over(Window.orderBy("source_day"))
    return (
        configurations.groupBy("source_day")
        .agg(F.sum("count").alias("summary_rows"))
        .join(sketches, "source_day", "left")
        .select(
            "source_day",
            "summary_rows",
            F.hll_sketch_estimate("seen").alias("approx_day"),
            F.hll_sketch_estimate(cumulative_sketch).alias("approx_total"),
        )
        .fillna(0)
    )
