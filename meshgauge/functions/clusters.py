"""Column expressions for solver clusters.

The optimizer splits a home into clusters of access points, solves each in one or more
passes and reports them as the fields ``cluster_0``, ``cluster_1``, ... of ``info``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshgauge.functions.values import number

_CLUSTER_FIELD = re.compile(r"cluster_(0|[1-9]\d*)")


def cluster_numbers(staged_df: DataFrame) -> tuple[int, ...]:
    """Return the cluster numbers found in the ``info`` schema, in ascending order."""
    matches = map(_CLUSTER_FIELD.fullmatch, staged_df.schema["info"].dataType.names)
    cluster_ids = sorted(int(match[1]) for match in matches if match)
    if not cluster_ids:
        raise ValueError("the info column has no cluster_<number> field")
    return tuple(cluster_ids)


def last_runtime(solver_runtime: Column | str) -> Column:
    """Return the runtime of a cluster's last pass, or null if it is not numeric."""
    return number(F.try_element_at(solver_runtime, F.lit(-1)))


def total_runtime(cluster_ids: Sequence[int]) -> Column:
    """Sum the runtime of each cluster's last pass, treating missing or invalid values as 0."""
    zero = F.lit(0.0)
    last_runtimes = (
        last_runtime(f"info.cluster_{n}.solver_runtime") for n in cluster_ids
    )
    return sum((F.coalesce(seconds, zero) for seconds in last_runtimes), zero)


def dominant_cluster_no(cluster_ids: Sequence[int]) -> Column:
    """Return the number of the cluster with the most access points, taking the lowest on ties."""
    return F.get(F.lit(list(cluster_ids)), _dominant_index(cluster_ids))


def dominant_cluster_field(cluster_ids: Sequence[int], field: str) -> Column:
    """Return a field of the cluster selected by :func:`dominant_cluster_no`."""
    values = F.array(*(f"info.cluster_{n}.{field}" for n in cluster_ids))
    return F.get(values, _dominant_index(cluster_ids))


def _dominant_index(cluster_ids: Sequence[int]) -> Column:
    sizes = F.array(*(F.array_size(f"info.cluster_{n}.ap_list") for n in cluster_ids))
    return (F.array_position(sizes, F.array_max(sizes)) - 1).cast("int")
