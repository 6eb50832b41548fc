"""Helpers for collecting and comparing query results."""

from __future__ import annotations

import contextlib
import io
import math
import re
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

# Larger results are compared in DuckDB, unless they have floating-point columns.
_MAX_ROWS_IN_PYTHON = 50_000


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps in UTC."""
    return _sorted_rows(df.select(*(columns or df.columns)).toArrow())


def collect_single_row(df: DataFrame) -> dict:
    (row,) = df.toArrow().to_pylist()
    return row


def sql_connection(snapshot: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each snapshot table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(snapshot).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def run_sql(snapshot: str, statement: str) -> pa.Table:
    with sql_connection(snapshot) as connection:
        return connection.sql(statement).arrow().read_all()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, including duplicates; ignore row order and float rounding."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    has_floats = any(map(pa.types.is_floating, actual.schema.types))
    if actual.num_rows > _MAX_ROWS_IN_PYTHON and not has_floats:
        extra_rows = (
            duckdb.sql("FROM actual EXCEPT ALL FROM expected").limit(3).fetchall()
        )
        assert not extra_rows, f"unexpected rows: {extra_rows}"
        return
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        cells = zip(actual.column_names, actual_row, expected_row)
        mismatches = {name: (a, b) for name, a, b in cells if not _values_match(a, b)}
        assert not mismatches, f"{mismatches} in row {actual_row}"


def executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return re.sub(r"#\d+L?", "", output.getvalue().split("== Initial Plan ==")[0])


def data_files(table) -> set[Path]:
    """Return the paths of a table's Parquet files, relative to its location."""
    folder = Path(table.location().removeprefix("file:"))
    return {path.relative_to(folder) for path in folder.rglob("*.parquet")}


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected and type(actual) is type(expected)


def _sort_key(value):
    if isinstance(value, list | tuple):
        return (1, [_sort_key(element) for element in value])
    if isinstance(value, dict):
        return _sort_key(sorted(value.items()))
    if isinstance(value, float):
        return (1, round(value, 6))
    return (0, 0) if value is None else (1, value)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)
