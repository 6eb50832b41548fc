"""Run-level attributes and solver cluster details."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshgauge.functions import clusters, profile, times
from meshgauge.functions.values import length_or_zero, named
from meshgauge.operators.nested import unnest

# Rows with the same composite key are deliveries of one run and are evaluated together.
RUN_KEY = ("optimizationid", "source_hour")

RUN_COLUMNS = (
    "optimizationid",
    "node_count",
    "timewindow",
    "status",
    "optimizationtype",
    "partnerid",
    "dfsstate",
    "regulatory_domain",
    "triggers",
    "solver_version",
    "app_version",
    "solver_runtime",
    "optimizer_e2e_runtime",
    "source_hour",
)


def run_key() -> dict[str, Column]:
    """Return the expressions that derive :data:`RUN_KEY` from a staged row."""
    return {"optimizationid": F.col("id"), "source_hour": times.source_hour()}


@cache
def _build_attribute_columns(cluster_numbers: tuple[int, ...]) -> tuple[Column, ...]:
    return tuple(
        named(
            optimizationid=F.col("id"),
            node_count=profile.node_count(),
            timewindow=times.creation_hour_label(),
            status=F.col("status"),
            optimizationtype=F.col("optimizationtype"),
            partnerid=profile.partner(),
            dfsstate=profile.dfs_mode(),
            regulatory_domain=profile.region(),
            triggers=F.col("triggers"),
            solver_version=clusters.dominant_cluster_field(
                cluster_numbers, "solver_version"
            ),
            app_version=clusters.dominant_cluster_field(cluster_numbers, "app_version"),
            solver_runtime=clusters.total_runtime(cluster_numbers),
            optimizer_e2e_runtime=profile.e2e_runtime(),
            source_hour=times.source_hour(),
        )
    )


def attribute_columns(staged: DataFrame) -> tuple[Column, ...]:
    """Return the expressions for :data:`RUN_COLUMNS`, covering every cluster in the schema."""
    return _build_attribute_columns(clusters.cluster_numbers(staged))


def run_attributes(staged: DataFrame) -> DataFrame:
    """Select the attributes that the dashboard filters and groups by, one row per staged row.

    ``timewindow`` is the creation hour as written in the record, and ``source_hour`` is the
    arrival hour. The versions come from the cluster with the most access points, and
    ``solver_runtime`` sums the last pass of every cluster.
    """
    return staged.select(*attribute_columns(staged))


def cluster_rows(
    staged: DataFrame, fields: Sequence[str], **passthrough: Column
) -> DataFrame:
    """Return one row per non-null cluster: passthrough columns, ``cluster_no`` and ``fields``."""

    def struct_sql(number: int) -> str:
        field_refs = ", ".join(f"info.cluster_{number}.{field}" for field in fields)
        return f"IF(info.cluster_{number} IS NULL, NULL, struct({number} AS cluster_no, {field_refs}))"

    structs = F.array(
        *(F.expr(struct_sql(number)) for number in clusters.cluster_numbers(staged))
    )
    return unnest(staged, structs, **passthrough).filter(
        F.col("cluster_no").isNotNull()
    )


def cluster_unpivot(staged: DataFrame) -> DataFrame:
    """Unpivot to one row per solver cluster with its size, versions, passes and final runtime.

    ``dominant`` marks the cluster that supplies the run-level versions.
    """
    unpivoted = cluster_rows(
        staged,
        ["ap_list", "solver_version", "app_version", "solver_runtime"],
        **run_key(),
        dominant_no=clusters.dominant_cluster_no(clusters.cluster_numbers(staged)),
    )
    return unpivoted.select(
        *RUN_KEY,
        "cluster_no",
        F.array_size("ap_list").alias("ap_count"),
        "solver_version",
        "app_version",
        length_or_zero("solver_runtime").alias("passes"),
        clusters.last_runtime("solver_runtime").alias("last_runtime"),
        F.col("cluster_no").eqNullSafe(F.col("dominant_no")).alias("dominant"),
    )
