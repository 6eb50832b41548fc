"""Parquet tables in the session catalog, with the write patterns that the jobs need.

Plain Parquet supports neither ``MERGE`` nor ``DELETE``, so every change is an append, a
partition overwrite or a partition drop. The catalog manages the files; nothing here deletes
by path. Concurrent writes to the same table are not supported.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from meshgauge.functions.values import all_of, sql_string_literal, uri_decode
from meshgauge.operators.joins import join_nulls_equal
from meshgauge.session import materialize, sql_settings

# The values of a table's partition columns, as strings.
Partition = tuple[str, ...]


@dataclass(frozen=True)
class Table:
    """A catalog table that is created on first write and evolves its schema as writes add fields.

    Tables are partitioned by calendar period or into a fixed number of buckets, so partition
    lists stay small regardless of row count.
    """

    spark: SparkSession
    name: str
    partition_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def companion(self, suffix: str, *partition_by: str) -> Table:
        """Return the auxiliary table ``<name>_<suffix>``, used for bookkeeping about this one."""
        return Table(self.spark, f"{self.name}_{suffix}", partition_by)

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema.toNullable().toDDL()}) "
            f"USING parquet OPTIONS (partitionOverwriteMode 'dynamic') {partition_clause}"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``schema`` if it does not exist."""
        return (
            self.read()
            if self.exists()
            else self.spark.createDataFrame([], schema).limit(0)
        )

    def row_count(self) -> int:
        return self.read().count() if self.exists() else 0

    def partitions(self) -> set[Partition]:
        """Return the partitions in the catalog. A write registers them only after it commits."""
        return (
            set(map(tuple, self.partition_rows().collect())) if self.exists() else set()
        )

    def partition_rows(self) -> DataFrame:
        """Return one row of string values per partition, using only catalog metadata."""
        values = F.str_to_map("partition", F.lit("/"), F.lit("="))
        return self.spark.sql(f"SHOW PARTITIONS {self.name}").select(
            *(uri_decode(values[name]).alias(name) for name in self.partition_by)
        )

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the partitions that ``df`` would be written to."""
        partitions_df = df.select(
            *(F.col(name).cast("string") for name in self.partition_by)
        )
        return {tuple(row) for row in partitions_df.distinct().collect()}

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read the given partitions, pruning the others before file listing."""
        if not partitions:
            return self.read().limit(0)
        columns = [F.col(name).cast("string") for name in self.partition_by]
        # Per-column filters can be pushed down to a metastore; the last ensures an exact match.
        column_filters = (
            column.isin(*set(values))
            for column, values in zip(columns, zip(*partitions))
        )
        exact_filter = F.concat_ws("/", *columns).isin(*map("/".join, partitions))
        return self.read().filter(all_of([*column_filters, exact_filter]))

    def append(self, df: DataFrame, *, regroup: bool = True) -> None:
        """Append rows. Set ``regroup=False`` to skip the rebalance shuffle."""
        self._insert(df, overwrite=False, regroup=regroup)

    def overwrite(self, df: DataFrame, *, regroup: bool = True) -> None:
        """Overwrite the partitions present in ``df``, or the whole table if unpartitioned."""
        self._insert(df, overwrite=True, regroup=regroup)

    def rewrite(self, df: DataFrame) -> None:
        """Safely :meth:`overwrite` partitions with rows derived from those same partitions.

        Spark replaces a partition in two steps, and a crash between them would lose the only copy
        of the data. The rows are first saved to an auxiliary table for :meth:`finish_rewrite`.
        """
        self._saved_rewrite.overwrite(
            df.withColumn("saved", F.lit(True)), regroup=False
        )
        self.finish_rewrite()

    def finish_rewrite(self) -> None:
        """Apply the pending rewrite, if any. Call this before deriving new rows from the table."""
        rewrite_table = self._saved_rewrite
        if partitions := rewrite_table.partitions():
            self.overwrite(rewrite_table.read().drop("saved"))
            rewrite_table.drop_partitions(partitions)

    def replace_partitions(
        self, partitions: Iterable[Partition], df: DataFrame
    ) -> None:
        """Run :meth:`overwrite`, then drop any of ``partitions`` that have no rows in ``df``."""
        self.finish_rewrite()
        stale_partitions = self.partitions().intersection(partitions)
        if stale_partitions:
            df = materialize(df)
            stale_partitions -= self.partitions_of(df)
        self.overwrite(df)
        self.drop_partitions(stale_partitions)

    def thin_out(
        self,
        partitions: Collection[Partition],
        filter_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Delete the rows in the given partitions that ``filter_fn`` does not return."""
        self.finish_rewrite()
        remaining_partitions = self.partitions_of(
            filter_fn(self.read_partitions(partitions))
        )
        self.drop_partitions(set(partitions) - remaining_partitions)
        if remaining_partitions:
            self.rewrite(filter_fn(self.read_partitions(remaining_partitions)))

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert or replace rows by key. The keys must determine the partition."""
        if not self.exists():
            self.overwrite(df)
            return
        self.finish_rewrite()
        existing_df = self.read_partitions(self.partitions_of(df))
        self.rewrite(
            join_nulls_equal(existing_df, df, keys, "left_anti").unionByName(df)
        )

    def add_partitions(self, partitions: Collection[Partition]) -> None:
        """Register partitions in the catalog, including any files left by an interrupted write."""
        if partitions:
            specs = " ".join(map(self._spec, sorted(partitions)))
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {specs}")

    def drop_partitions(self, partitions: Collection[Partition]) -> None:
        """Drop partitions from the catalog. For a managed table, this also deletes their files."""
        if partitions:
            specs = ", ".join(map(self._spec, sorted(partitions)))
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {specs}")

    def widen(self, schema: StructType) -> None:
        """Add missing columns and nested fields to the table; they read as null in older files."""
        self.create(schema)
        current_schema = self.read().drop(*self.partition_by).schema
        new_schema = StructType(
            [field for field in schema if field.name not in self.partition_by]
        )
        if (
            merged_schema := _merge_types(current_schema, new_schema.toNullable())
        ) != current_schema:
            # SQL can only add top-level Parquet columns; the catalog API also allows nested fields.
            session = self.spark._jsparkSession
            state = session.sessionState()
            table_id = state.sqlParser().parseTableIdentifier(
                ".".join(self.name.split(".")[-2:])
            )
            state.catalog().alterTableDataSchema(
                table_id, session.parseDataType(merged_schema.json())
            )
            self.spark.catalog.refreshTable(self.name)

    def location(self) -> str:
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        return [row.data_type for row in details if row.col_name == "Location"][-1]

    @property
    def _saved_rewrite(self) -> Table:
        # Its single partition is a commit marker: it is registered only once all files are written.
        return self.companion("rewrite", "saved")

    def _spec(self, partition: Partition) -> str:
        pairs = zip(self.partition_by, partition, strict=True)
        return f"PARTITION ({', '.join(f'{name} = {sql_string_literal(value)}' for name, value in pairs)})"

    def _write_settings(self) -> dict[str, str]:
        # Writes share one temporary folder by default, so without a unique attempt ID the next
        # write would commit files left by a killed one and produce duplicate rows.
        settings = {"mapreduce.job.application.attempt.id": str(secrets.randbits(31))}
        if self.partition_by:
            # A table created elsewhere may lack this option; an overwrite would then truncate it.
            settings["spark.sql.sources.partitionOverwriteMode"] = "dynamic"
            # Per-file overhead dominates for small partitions, so spread them over many tasks.
            settings["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = "4k"
        return settings

    def _insert(self, df: DataFrame, *, overwrite: bool, regroup: bool) -> None:
        self.widen(df.schema)
        # A micro-batch DataFrame belongs to a cloned session, which has its own caches.
        df.sparkSession.catalog.refreshTable(self.name)
        schema = self.read().schema
        # insertInto resolves fields by position, even inside structs, so align them by name first.
        df = df.select(*(name for name in schema.names if name in df.columns))
        if df.schema.simpleString() != schema.simpleString():
            df = df.to(schema)
        if regroup:
            # Unlike repartition, rebalance splits a partition that is too large for one task.
            df = df.hint("rebalance", *self.partition_by)
        with sql_settings(df.sparkSession, self._write_settings()):
            df.write.insertInto(self.name, overwrite=overwrite)
        self.spark.catalog.refreshTable(self.name)


def _merge_types(existing: DataType, incoming: DataType) -> DataType:
    """Recursively merge ``incoming`` into ``existing``, appending new fields to each struct."""
    match existing, incoming:
        case StructType(), StructType():
            fields = {field.name.lower(): field for field in existing}
            for new in incoming:
                old = fields.get(new.name.lower(), new)
                data_type = _merge_types(old.dataType, new.dataType)
                fields[new.name.lower()] = StructField(
                    old.name, data_type, old.nullable, old.metadata
                )
            return StructType(list(fields.values()))
        case ArrayType(), ArrayType():
            return ArrayType(_merge_types(existing.elementType, incoming.elementType))
        case MapType(), MapType():
            return MapType(
                existing.keyType, _merge_types(existing.valueType, incoming.valueType)
            )
    return existing
