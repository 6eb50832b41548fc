"""The database containing the tables maintained by the jobs."""

from __future__ import annotations

import posixpath
import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

from meshgauge.functions.times import SLOT_COLUMNS
from meshgauge.functions.values import sql_string_literal
from meshgauge.session import resolve_hadoop_path, parallelism, new_scratch_path
from meshgauge.sources.tables import Table

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass(frozen=True)
class Warehouse:
    """The tables of one deployment, such as production or a trial run.

    Attributes:
        staging_name: The qualified name of a staging table outside the database, which several
            deployments can share. By default each has its own.
    """

    spark: SparkSession
    database: str
    staging_name: str | None = None

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        database: str,
        location: str | None = None,
        staging_name: str | None = None,
    ) -> Warehouse:
        """Open a database, creating it if needed at ``location`` or the catalog's default.

        Raises:
            RuntimeError: If the database is not in the catalog but its folder contains files,
                for example after a restart without a metastore. Only the catalog records which
                of those files belong to committed writes.
        """
        for name in filter(None, (database, staging_name)):
            if not re.fullmatch(r"\w+(\.\w+)*", name, re.ASCII):
                raise ValueError(f"not a plain or qualified name: {name!r}")
        if not spark.catalog.databaseExists(database):
            unqualified_name = database.rpartition(".")[2].lower()
            folder = (
                location
                or f"{spark.conf.get('spark.sql.warehouse.dir')}/{unqualified_name}.db"
            )
            file_system, path = resolve_hadoop_path(spark, folder)
            if file_system.exists(path) and len(file_system.listStatus(path)):
                raise RuntimeError(
                    f"{folder} holds tables that this catalog does not know; "
                    "use the metastore that they were written with, or a new folder"
                )
            location_clause = (
                f"LOCATION {sql_string_literal(location)}" if location else ""
            )
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} {location_clause}")
        if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
            # By default Spark launches one listing task for each of the hundreds of slot folders.
            spark.conf.set(_LISTING_PARALLELISM_KEY, parallelism(spark))
        return cls(spark, database, staging_name)

    @classmethod
    def scratch(cls, spark: SparkSession, staging_name: str | None = None) -> Warehouse:
        """Create an empty warehouse in the shared scratch folder."""
        folder = new_scratch_path(spark)
        return cls.open(spark, posixpath.basename(folder), folder, staging_name)

    def table(self, name: str, *partition_by: str) -> Table:
        return Table(self.spark, f"{self.database}.{name}", partition_by)

    @property
    def staging(self) -> Table:
        """The staging table: one row per ingested line, parsed but not cleaned."""
        return Table(
            self.spark,
            self.staging_name or f"{self.database}.staged_runs",
            SLOT_COLUMNS,
        )

    @property
    def summary(self) -> Table:
        """The summary table: one KPI row per run."""
        return self.table("core_summary", "source_hour")

    @property
    def finished_hours(self) -> Table:
        """The progress log: the source hours that are fully summarized."""
        return self.table("finished_hours")

    @property
    def selections(self) -> Table:
        """The dashboard filter combinations that match at least one run."""
        return self.table("selections")

    @property
    def filter_options(self) -> Table:
        """The available values for each dashboard filter."""
        return self.table("filter_options")
