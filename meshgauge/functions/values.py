"""Column expressions for the loosely typed values in an optimizer record."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"^[ \t]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[ \t]*\z"


def number(text: Column | str) -> Column:
    """Parse a finite decimal string as a double, returning null for any other input.

    A plain cast would also accept ``inf``, ``NaN``, ``1d`` and hexadecimal floats.
    """
    value = F.regexp_extract(text, _DECIMAL, 1).try_cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def uri_decode(text: Column) -> Column:
    """Decode a percent-encoded path, preserving literal "+" characters."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def holds(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def length_or_zero(values: Column | str) -> Column:
    """Return the length of an array, or 0 if it is null."""
    return F.coalesce(F.array_size(values), F.lit(0))


def map_size(map_col: Column | str) -> Column:
    """Return the number of entries in a map, or null if the map is null."""
    return F.array_size(F.map_keys(map_col))


def or_empty(values: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(values, F.array())


def flat_map(values: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to each element and flatten the results, skipping null arrays."""
    return F.flatten(F.transform(values, lambda value: or_empty(func(value))))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if a lambda references it."""
    # Aggregating over an empty array avoids the deep copy of the result that ``transform`` makes.
    return F.aggregate(F.array(), value, lambda acc, _: acc, func)


def select_struct_fields(column: str, *fields: str) -> Column:
    """Project an array of structs to the given fields, returning an empty array for null.

    Spark cannot prune nested columns through a lambda. Selecting the fields up front keeps the
    others, such as long node nicknames, out of the Parquet scan.
    """
    return or_empty(F.arrays_zip(*(f"{column}.{field}" for field in fields)))


def sorted_distinct(values: Column | str) -> Column:
    """Return the sorted distinct non-null elements of an array."""
    return F.sort_array(F.array_except(values, F.array(F.lit(None))))


def count_occurrences(values: Column | str, value: Column | str) -> Column:
    """Count the occurrences of a non-null value in an array."""
    return F.array_size(values) - F.array_size(F.array_remove(values, value))


def collect_sorted(value: Column | str) -> Column:
    """Aggregate a group's distinct non-null values into a sorted array."""
    return F.sort_array(F.collect_set(value))


def collect_union(values: Column | str) -> Column:
    """Aggregate a group's arrays into one sorted array of distinct non-null elements."""
    return sorted_distinct(F.flatten(F.collect_set(values)))


def named(**columns: Column) -> list[Column]:
    """Alias each column to its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def record(**fields: Column) -> Column:
    """Build a struct from the given named fields."""
    return F.struct(*named(**fields))


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in names]


def sql_string_literal(value: str) -> str:
    """Escape and quote a value as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
