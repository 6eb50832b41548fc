"""Solver convergence metrics by pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshgauge.functions.values import named, number
from meshgauge.kpis.runs import cluster_rows

_PER_PASS_FIELDS = (
    "solver_runtime",
    "solver_status",
    "solver_mipgap",
    "solver_objvalue",
)


def cluster_convergence(staged: DataFrame) -> DataFrame:
    """Aggregate optimality, MIP gap and objective improvement by solver version and pass number.

    ``last_passes`` counts the clusters that stop at this pass. ``improved`` counts the passes
    whose objective value is higher than that of the previous pass.
    """
    passes = cluster_rows(staged, ["solver_version", *_PER_PASS_FIELDS]).select(
        "*", F.posexplode("solver_runtime").alias("index", "runtime")
    )
    index = F.col("index")
    objective = number(F.get("solver_objvalue", index))
    previous_objective = number(F.get("solver_objvalue", index - 1))
    return passes.groupBy("solver_version", (index + 1).alias("pass_no")).agg(
        *named(
            passes=F.count("*"),
            optimal=F.count_if(F.get("solver_status", index) == "optimal"),
            last_passes=F.count_if(index + 1 == F.array_size("solver_runtime")),
            avg_runtime=F.avg(number("runtime")),
            avg_mipgap=F.avg(number(F.get("solver_mipgap", index))),
            improved=F.count_if(objective > previous_objective),
        )
    )
