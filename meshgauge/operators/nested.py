"""Helpers for exploding array columns into rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unnest(df: DataFrame, array_col: Column, /, **parent_cols: Column) -> DataFrame:
    """Explode an array of structs into rows of ``parent_cols`` followed by the struct fields.

    The ``parent_cols`` expressions are evaluated once per input row rather than once per element.
    """
    return df.withColumns(parent_cols).select(*parent_cols, F.inline(array_col))
