"""Apply vectorised Python functions to a DataFrame in size-limited Arrow batches.

Documents differ in length by orders of magnitude, so batches are bounded in bytes rather than in
rows. A task's memory usage then scales with its longest document, not its partition size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meshgauge.llm.columns import unique_name

Columns = Mapping[str, Any]

# Small enough for a slice's temporary arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 20

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_VARIABLE_WIDTH = (pa.string(), pa.large_string(), pa.binary(), pa.large_binary())


def with_computed_columns(
    df: DataFrame,
    input_cols: Sequence[Column | str],
    compute: Callable[..., Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, replacing any with the same names.

    ``compute`` takes one Arrow array per input column and returns a mapping of column names to
    arrays of the same length. The other columns of ``df`` never leave the JVM.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_batch(*arrays):
        batch = pa.record_batch(
            list(arrays), names=[str(i) for i in range(len(arrays))]
        )
        results = (compute(*chunk.columns) for chunk in slice_batch(batch, slice_bytes))
        return pa.concat_arrays(
            [_to_record_batch(r, arrow_schema).to_struct_array() for r in results]
        )

    _limit_arrow_batch_size(df)
    result_col = unique_name()
    # Unpack with a generator so that a pushed-down filter cannot evaluate the UDF a second time.
    return (
        df.withColumn(result_col, F.arrow_udf(compute_batch, spark_schema)(*input_cols))
        .drop(*spark_schema.names)
        .select("*", F.inline(F.array(result_col)))
        .drop(result_col)
    )


def map_partition(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``transform`` to each partition, passed as an iterator of Arrow batch slices."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def transform_partition(batches):
        chunks = (
            chunk for batch in batches for chunk in slice_batch(batch, slice_bytes)
        )
        for columns in transform(chunks):
            yield _to_record_batch(columns, arrow_schema)
        # The worker is reused across tasks and would otherwise retain its peak memory while idle.
        pa.default_memory_pool().release_unused()

    _limit_arrow_batch_size(df)
    return df.mapInArrow(transform_partition, schema)


def map_slices(
    df: DataFrame, compute: Callable[..., Columns], schema: str
) -> DataFrame:
    """Apply ``compute`` to each batch slice, passing one Arrow array per column."""
    return map_partition(
        df, lambda chunks: (compute(*chunk.columns) for chunk in chunks), schema
    )


def slice_batch(
    batch: pa.RecordBatch, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries into slices of at most ``slice_bytes`` plus one row."""
    row_sizes = np.ones(batch.num_rows, np.int64)
    for column in batch.columns:
        if column.type in _VARIABLE_WIDTH:
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    _, offsets = np.unique(
        (np.cumsum(row_sizes) - row_sizes) // slice_bytes, return_index=True
    )
    for start, end in pairwise([*offsets, batch.num_rows]):
        yield batch.slice(start, end - start)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_array(values, dtype):
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    return pa.record_batch(
        [to_array(columns[field.name], field.type) for field in schema], schema
    )


def _limit_arrow_batch_size(df: DataFrame) -> None:
    """Limit Arrow batches sent to Python to 8 MB, unless the session already sets a limit."""
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES, None) is None:
        conf.set(_ARROW_BATCH_BYTES, "8m")
