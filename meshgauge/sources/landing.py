"""Read and write the landing folder, where the optimizer puts JSON Lines files every 15 minutes.

A *slot file* has the path ``year=yyyy/month=MM/day=dd/hour=HH/minute=mm/NAME``, where the slot
is a valid quarter hour and the name does not start with ``_`` or ``.``. All other files are
ignored. Slots are parsed from the paths rather than by partition discovery, which would fail on
any unexpected folder.
"""

from __future__ import annotations

import itertools
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meshgauge.functions import json_text
from meshgauge.functions.times import QUARTERS, SLOT_COLUMNS
from meshgauge.functions.values import uri_decode
from meshgauge.session import (
    TABLE_SETTINGS,
    resolve_hadoop_path,
    parallelism,
    save_table,
    sql_settings,
)
from meshgauge.sources.schemas import FILE_COLUMNS, STAGED_LAYOUT, RecordLayout

_SLOT_FILE_PATTERN = (
    r"^year=(\d{4})/month=(\d\d)/day=(\d\d)/hour=([01]\d|2[0-3])"
    rf"/minute=({'|'.join(QUARTERS)})/([^_./][^/]*)\z"
)
ALL_YEAR_GLOBS = ("year=*",)
_LISTING_BATCH_DAYS = 8
# Without this, Spark checks the glob for streaming sink metadata and logs a warning.
_IGNORE_SINK_METADATA_CONF = {
    "spark.sql.streaming.fileStreamSink.ignoreMetadata": "true"
}


def day_folder(day: date) -> str:
    """Return a day's folder path, relative to the landing folder."""
    return f"year={day.year:04}/month={day.month:02}/day={day.day:02}"


def slot_folder(slot: Sequence[str]) -> str:
    """Return the path for a slot's five partition values, relative to the landing folder."""
    return "/".join(
        f"{name}={value}" for name, value in zip(SLOT_COLUMNS, slot, strict=True)
    )


def is_slot_file(path: Column | str) -> Column:
    """Check whether a path, relative to the landing folder, is a valid slot file path."""
    day = F.concat_ws(
        "-", *(F.regexp_extract(path, _SLOT_FILE_PATTERN, group) for group in (1, 2, 3))
    )
    return day.try_cast("date").isNotNull()


def filter_slot_files(df: DataFrame) -> DataFrame:
    """Keep rows whose ``path`` is a slot file, adding the slot columns and ``filename``."""
    file_columns = {
        name: F.regexp_extract("path", _SLOT_FILE_PATTERN, group)
        for group, name in enumerate(FILE_COLUMNS, start=1)
    }
    return df.filter(is_slot_file("path")).withColumns(file_columns)


def parse_lines(lines: DataFrame, layout: RecordLayout = STAGED_LAYOUT) -> DataFrame:
    """Replace ``payload`` with the parsed record columns, returning one row per non-blank line.

    Malformed lines never fail the job: a line that is not a JSON object yields a row of nulls,
    and a type mismatch nulls only the affected field.
    """
    schema = layout.json_schema
    metadata_columns = [name for name in lines.columns if name != "payload"]
    return (
        lines.filter(~json_text.is_blank("payload"))
        .select(
            json_text.parse_object("payload", schema).alias("record"), *metadata_columns
        )
        .selectExpr(
            *(f"record.{key} AS {key.lower()}" for key in schema.names),
            *metadata_columns,
        )
    )


def list_files(spark: SparkSession, root: str, folders: Iterable[str]) -> DataFrame:
    """List the slot and ``filename`` of each slot file under the folders, without opening it."""
    return _scan(spark, "binaryFile", root, folders, F.lit("")).select(*FILE_COLUMNS)


def list_all_files(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`list_files` for every day in the landing folder.

    Spark keeps file listings in memory, so only a few days are listed at a time. Each thread
    saves its listing to a table before starting the next day.
    """
    file_system, pattern = resolve_hadoop_path(
        spark, _build_glob(root, ALL_YEAR_GLOBS) + "/month=*/day=*"
    )
    paths = (
        status.getPath().toString() for status in file_system.globStatus(pattern) or ()
    )
    days = re.findall(r"year=\d+/month=\d+/day=\d+$", "\n".join(paths), re.MULTILINE)
    # The threads share one session, so apply their settings once, outside the pool.
    settings = _IGNORE_SINK_METADATA_CONF | TABLE_SETTINGS
    with sql_settings(spark, settings), ThreadPoolExecutor(_LISTING_BATCH_DAYS) as pool:
        listings = list(
            pool.map(lambda day: save_table(list_files(spark, root, [day])), days)
        )
    return reduce(DataFrame.union, listings, list_files(spark, root, []))


def read_lines(
    spark: SparkSession, root: str, folders: Iterable[str] = ALL_YEAR_GLOBS
) -> DataFrame:
    """Read each line of the slot files under the folders as ``payload``, slot and ``filename``."""
    return _scan(spark, "text", root, folders, F.col("value"))


def stream_lines(
    spark: SparkSession,
    root: str,
    folders: Iterable[str],
    max_files_per_batch: int = 10_000,
) -> DataFrame:
    """Stream the same rows as :func:`read_lines`, picking up new files as they arrive."""
    options = {
        "recursiveFileLookup": "true",
        "maxFilesPerTrigger": str(max_files_per_batch),
        # By default Spark skips files a week older than the newest, but late files must be read.
        "maxFileAge": "36500d",
    }
    files_df = spark.readStream.options(**options).text(_build_glob(root, folders))
    return _with_file_columns(files_df, F.col("value"))


def _build_glob(root: str, folders: Iterable[str]) -> str:
    if "/year=" in f"/{root}":
        raise ValueError(
            f"the landing folder must lie above the year folders: {root!r}"
        )
    escaped_root = re.sub(r"([\\*?\[\]{}])", r"\\\1", root.rstrip("/"))
    return f"{escaped_root}/{{{','.join(folders)}}}"


def _scan(
    spark: SparkSession,
    file_format: str,
    root: str,
    folders: Iterable[str],
    payload: Column,
) -> DataFrame:
    """Scan the folders, treating missing ones as empty. Any other listing error is raised."""
    if folders := list(folders):
        reader = spark.read.format(file_format).option("recursiveFileLookup", "true")
        try:
            with sql_settings(spark, _IGNORE_SINK_METADATA_CONF):
                return _with_file_columns(
                    reader.load(_build_glob(root, folders)), payload
                )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    return spark.range(0).select(
        *(F.lit("").alias(name) for name in ("payload", *FILE_COLUMNS))
    )


def _with_file_columns(df: DataFrame, payload: Column) -> DataFrame:
    path = uri_decode(F.regexp_extract("_metadata.file_path", "/(year=.*)", 1))
    return filter_slot_files(
        df.select(payload.alias("payload"), path.alias("path"))
    ).drop("path")


def write_files(lines: DataFrame, root: str) -> None:
    """Restore a landing folder from rows of ``path``, ``line_no`` and ``payload``.

    Spark's writers cannot set file names, so the executors write each file through Arrow's
    file systems. Each file is written under a temporary name and renamed once complete, which
    makes task retries safe and prevents a running stream from reading a partial file.
    """
    # Qualify the path with Hadoop; Arrow would treat one without a scheme as executor-local.
    qualified_root = resolve_hadoop_path(lines.sparkSession, root)[1].toString()
    uri = quote(re.sub(r"^s3[an]:", "s3:", qualified_root), safe=":/@")

    # Nested functions are serialized with the task, so executors do not need this package.
    def iter_file_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.Buffer]]:
        """Yield the path and concatenated lines of each file in each batch."""
        for batch in batches:
            paths = pc.run_end_encode(batch["path"])
            file_lines = pa.ListArray.from_arrays(
                [0, *paths.run_ends.to_pylist()], batch["line"]
            )
            contents = pc.binary_join(file_lines, pa.scalar("", batch["line"].type))
            yield from zip(
                paths.values.to_pylist(), (text.as_buffer() for text in contents)
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = fs.FileSystem.from_uri(uri)
        for path, chunks in itertools.groupby(
            iter_file_chunks(batches), key=lambda chunk: chunk[0]
        ):
            if path.startswith("/") or ".." in path.split("/"):
                raise ValueError(f"path leaves the landing folder: {path!r}")
            folder, name = posixpath.split(posixpath.join(base_path, path))
            file_system.create_dir(folder)
            # Keep the extension so that Arrow can infer the compression codec.
            temp_path = posixpath.join(
                folder, f".{uuid.uuid4().hex}{posixpath.splitext(name)[1]}"
            )
            with file_system.open_output_stream(temp_path) as stream:
                for _, buffer in chunks:
                    stream.write(buffer)
            file_system.move(temp_path, posixpath.join(folder, name))
            yield pa.record_batch({"path": [path]})

    (
        lines.repartition(parallelism(lines.sparkSession), "path")
        .sortWithinPartitions("path", "line_no")
        .select("path", F.concat("payload", F.lit("\n")).alias("line"))
        .mapInArrow(write_partition, "path string")
        .write.format("noop")
        .mode("overwrite")
        .save()
    )
