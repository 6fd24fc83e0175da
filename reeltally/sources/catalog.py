"""External warehouse tables over date-partitioned files, registered in the session's catalog."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.sources.dated_folders import DatePartitionedFolder
from reeltally.sources.folders import full_path, make_folder


def _quote_sql_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def query_database(
    spark: SparkSession, database: str, query: str, catalog: str | None = None
) -> DataFrame:
    """Run a read-only query against registered tables, resolving them by name.

    The query runs in a new session and is wrapped in parentheses, where DDL and DML are invalid,
    so it cannot modify ``spark`` or any table. Unresolved names raise an error.
    """
    session = spark.newSession()
    if catalog:
        session.catalog.setCurrentCatalog(catalog)
    session.catalog.setCurrentDatabase(database)
    return session.sql(f"(\n{query.strip().removesuffix(';')}\n)")


@dataclass(frozen=True)
class WarehouseTable:
    """A date-partitioned external table backed by ``files``.

    ``database_path`` overrides the default warehouse location when creating the database.
    """

    files: DatePartitionedFolder
    database: str
    name: str = "videos"
    database_path: str | None = None

    def __post_init__(self):
        for identifier in (self.database, self.name):
            if not re.fullmatch(r"[a-z_][a-z0-9_]*", identifier):
                raise ValueError(f"Not a plain lower-case name: {identifier!r}")

    @property
    def spark(self) -> SparkSession:
        return self.files.spark

    @property
    def full_name(self) -> str:
        return f"{self.database}.{self.name}"

    def register(self) -> None:
        """Create the database and table if they do not exist, then recover all partitions."""
        if not self.spark.catalog.tableExists(self.full_name):
            self._create()
        elif full_path(self.spark, self._location()) != self.files.full_path():
            raise ValueError(
                f"{self.full_name} is registered over {self._location()} already."
            )
        self.refresh()

    def refresh(self) -> None:
        """Refresh table metadata to pick up new or overwritten partitions."""
        self.spark.catalog.recoverPartitions(self.full_name)
        self.spark.catalog.refreshTable(self.full_name)

    def drop(self) -> None:
        """Drop the table from the catalog without deleting its data files."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.full_name}")

    def sql(self, query: str, **parameters) -> DataFrame:
        """Run SQL in the table's database, binding ``:name`` markers to ``parameters``."""
        with self._database_selected():
            return self.spark.sql(query, args=parameters)

    def read(self) -> DataFrame:
        """Read the full table."""
        return self.sql(f"SELECT * FROM {self.name}")

    def describe(self) -> DataFrame:
        """Look up the table in the catalog listing and return its column and storage metadata."""
        catalog = self.spark.catalog
        if not catalog.listDatabases(self.database):
            raise LookupError(f"The catalog has no database {self.database}.")
        with self._database_selected():
            matching_tables = catalog.listTables(pattern=self.name)
        table = next(
            (entry for entry in matching_tables if not entry.isTemporary), None
        )
        if table is None:
            raise LookupError(f"The catalog has no table {self.full_name}.")

        column_structs = [
            F.struct(
                F.lit(ordinal).alias("ordinal"),
                F.lit(column.name).alias("column_name"),
                F.lit(column.dataType).alias("data_type"),
                F.lit(column.isPartition).alias("is_partition"),
            )
            for ordinal, column in enumerate(
                catalog.listColumns(self.full_name), start=1
            )
        ]
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.full_name}")
        return partitions.agg(F.count("*").alias("partition_count")).select(
            F.inline(F.array(*column_structs)),
            F.lit(table.tableType == "EXTERNAL").alias("is_external"),
            "partition_count",
            F.lit(table.database).alias("database_name"),
            F.lit(table.name).alias("table_name"),
            F.lit(self._location()).alias("table_location"),
        )

    def _create(self) -> None:
        location_sql = (
            f"LOCATION {_quote_sql_literal(self.database_path)}"
            if self.database_path
            else ""
        )
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} {location_sql}")
        make_folder(self.spark, self.files.path)
        options = {**self.files.read_options(), "path": self.files.full_path()}
        # The metastore cannot store null options, so use a random sentinel that matches no data.
        sentinel = uuid.uuid4().hex
        options_sql = ", ".join(
            f"{key} {_quote_sql_literal(value or sentinel)}"
            for key, value in options.items()
        )
        self.spark.sql(
            f"CREATE TABLE {self.full_name} ({self.files.schema}) USING {self.files.file_format} "
            f"OPTIONS ({options_sql}) PARTITIONED BY ({self.files.date_column})"
        )

    def _location(self) -> str:
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.full_name}")
        return details.filter(F.col("col_name") == "Location").first()["data_type"]

    @contextmanager
    def _database_selected(self) -> Iterator[None]:
        catalog = self.spark.catalog
        previous_database = catalog.currentDatabase()
        catalog.setCurrentDatabase(self.database)
        try:
            yield
        finally:
            catalog.setCurrentDatabase(previous_database)
