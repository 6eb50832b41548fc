"""Spark session helpers: configuration, shared scratch storage and checkpointing."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Shuffle files are not needed once a table is written; clean them up to free executor disk space.
TABLE_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def build_session(app_name: str, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Set master, memory and catalog via ``spark-submit`` or ``conf``."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Long-running streams checkpoint every batch; let Spark clean up unreferenced checkpoints.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    settings = {**defaults, **(conf or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the URI of this application's folder under ``spark.checkpoint.dir``.

    The folder must be accessible to all executors. The setting is optional only in local mode,
    which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="meshgauge-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared folder without creating it."""
    return f"{get_shared_folder(spark)}/meshgauge_{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def save_table(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write a Parquet table that is deleted on application exit.

    Unlike a checkpoint, a table is compressed, supports column pruning and has accurate size
    statistics. A checkpoint inherits the size estimate, which each self-join in a loop squares.
    """
    with ScratchTables(df.sparkSession) as scratch:
        return scratch.keep(scratch.save(df))


class ScratchTables:
    """Context manager that tracks a computation's intermediate tables and deletes them on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> ScratchTables:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.drop(*self._folders)

    def save(self, df: DataFrame, *, replacing: DataFrame | None = None) -> DataFrame:
        """Write a DataFrame to the shared folder, then drop the ``replacing`` table, if any."""
        folder = new_scratch_path(self._spark)
        table = _write_table(df, folder)
        self._folders[table] = folder
        if replacing is not None:
            self.drop(replacing)
        return table

    def keep(self, table: DataFrame) -> DataFrame:
        """Defer deletion of a saved table until the application exits."""
        file_system, path = resolve_hadoop_path(self._spark, self._folders.pop(table))
        file_system.deleteOnExit(path)
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`save`. They must not be read afterwards."""
        for table in tables:
            file_system, path = resolve_hadoop_path(
                self._spark, self._folders.pop(table)
            )
            file_system.delete(path, True)


def _write_table(df: DataFrame, folder: str) -> DataFrame:
    spark = df.sparkSession
    with sql_settings(spark, TABLE_SETTINGS):
        df.coalesce(_max_output_files(df)).write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def _max_output_files(df: DataFrame) -> int:
    """Return a limit of two files per core plus one per input split, to avoid small files."""
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    num_splits = (
        input_bytes
        // spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return min(2 * spark.sparkContext.defaultParallelism + num_splits, 2**31 - 1)


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for a location."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(location)
    file_system = path.getFileSystem(sc._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(path)


def parallelism(spark: SparkSession) -> int:
    """Return a partition count large enough to use every core.

    Intended for high fan-out steps, where Spark would size tasks based on the small input.
    """
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions))


@contextmanager
def sql_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
