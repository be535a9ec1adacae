"""The database that jobs load and maintain: Parquet tables in Spark's catalog.

An overwrite writes to a new folder and then updates the location of the table or of individual
partitions. Readers see the previous data until the write completes, a failed write changes nothing,
and a job may overwrite the table that it is reading. Files are never deleted. Each table expects
one writer at a time.
"""

import re
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import cached_property
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.operators.filters import filter_partitions
from balancete.operators.partitioning import repartition_for_write
from balancete.schemas import Table
from balancete.scratch import new_scratch_path
from balancete.sources import filesystem
from balancete.sources.datasets import MissingTableError
from balancete.sources.scans import (
    with_small_shuffle_partitions,
    scan_with_small_splits,
)

# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Warehouse:
    """A database in the session's catalog, created at ``location`` on first write."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(
                f"A database name has only letters, digits and _, not {database!r}"
            )
        self.spark = spark
        self.database = database
        self._location = location

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Return an empty, uniquely named warehouse in the shared scratch folder."""
        return cls(
            spark, f"balancete_{uuid.uuid4().hex}", new_scratch_path(spark, "database")
        )

    @cached_property
    def folder(self) -> str:
        """The database's root folder, which holds the data files of all tables."""
        return unquote(
            self.spark.catalog.getDatabase(self.database).locationUri
        ).rstrip("/")

    def exists(self, table: Table) -> bool:
        """Return whether the database exists and contains the table."""
        return self.spark.catalog.tableExists(self._name(table))

    def require(self, *tables: Table) -> None:
        """Raise `MissingTableError` if any tables don't exist, listing all that are missing."""
        missing = [table.name for table in tables if not self.exists(table)]
        if missing:
            raise MissingTableError(
                f"Database {self.database} lacks: {', '.join(missing)}"
            )

    def create(self, *tables: Table) -> None:
        """Create the database, tables and columns if missing, leaving existing rows unchanged."""
        for table in tables:
            if self.exists(table):
                self._add_missing_columns(table)
            else:
                self._create_database()
                self._create_table(table)

    def read(self, table: Table) -> DataFrame:
        """Scan all stored columns of a table, including those that other jobs added."""
        self.require(table)
        return self.spark.table(self._name(table))

    def read_in_splits(self, table: Table) -> DataFrame:
        """Scan a table in splits small enough to sort or aggregate in memory."""
        self.require(table)
        return scan_with_small_splits(
            self.spark, lambda session: session.table(self._name(table))
        )

    def read_partitions(self, table: Table, values: Iterable) -> DataFrame:
        """Scan the given partitions of a table; see `read_in_splits`."""
        return filter_partitions(self.read_in_splits(table), table.partition, values)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append by column name, creating the table if needed. Existing files are unchanged."""
        self.create(table)
        self._fit(table, df).write.insertInto(self._name(table))
        self._refresh(table)

    def append_each(self, *appends: tuple[Table, DataFrame]) -> None:
        """Append to different tables concurrently; some appends may succeed even if others fail."""
        self.create(*(table for table, _ in appends))
        inheritable = inheritable_thread_target(self.spark)
        with ThreadPoolExecutor(len(appends)) as pool:
            futures = [pool.submit(inheritable(self.append), *args) for args in appends]
        for future in futures:
            future.result()

    def append_missing(self, table: Table, df: DataFrame) -> None:
        """Append only the rows that aren't already in the table, so reruns are idempotent."""
        if self.exists(table):
            self.settle(table)
            existing_df = self.read(table).alias("stored").hint("merge")
            join_conditions = [
                F.expr(f"new.{name} <=> stored.{name}") for name in table.columns
            ]
            df = df.alias("new").join(existing_df, join_conditions, "left_anti")
        self.append(table, df)

    def settle(self, *tables: Table) -> None:
        """Recover rows left by an interrupted append. Call this before checking for missing rows.

        Otherwise they would only appear after the next append: Hadoop commits the finished tasks of
        earlier jobs along with its own, and Spark reads a partition only once it is registered.
        """
        for table in tables:
            self.append(table, self.read(table).limit(0))
            if table.partition:
                self.spark.catalog.recoverPartitions(self._name(table))

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        folder = self._write_version(table, df)
        if table.partition:
            self._switch_partitions(table, folder, self.partitions(table))
        else:
            self._alter(table, "SET LOCATION :folder", folder=folder)
        self._refresh(table)

    def replace_partitions(
        self, table: Table, df: DataFrame, clear: Iterable[date | str | None] = ()
    ) -> None:
        """Overwrite the partitions present in ``df``, and drop any others listed in ``clear``.

        Each partition is swapped atomically. Files of other partitions are not read or written.
        """
        folder = self._write_version(table, df)
        values_to_clear = {
            _NULL_PARTITION if value is None else str(value) for value in clear
        }
        self._switch_partitions(table, folder, values_to_clear)
        self._refresh(table)

    def partitions(self, table: Table) -> set[str]:
        """Return the table's partition values as strings, without scanning data."""
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self._name(table)}"
        ).collect()
        return _partition_values(table, (row.partition for row in partition_rows))

    def dates(self, table: Table) -> list[date]:
        """Return the table's sorted partition dates from the catalog, without scanning data."""
        return sorted(
            map(date.fromisoformat, self.partitions(table) - {_NULL_PARTITION})
        )

    def superseded_files(self) -> DataFrame:
        """List the files in the database's folder that contribute no rows to any table.

        Overwrites leave these orphan files. Their owner can delete them when no job is running.
        """
        path = F.col("_metadata.file_path").alias("file_path")
        files = self.spark.read.load(
            self.folder,
            "binaryFile",
            recursiveFileLookup=True,
            pathGlobFilter="*.parquet",
        ).select(path, F.col("length").alias("n_bytes"))
        for table in self.spark.catalog.listTables(self.database):
            if table.tableType in ("MANAGED", "EXTERNAL"):
                active_files = (
                    self.spark.table(self._name(table)).select(path).distinct()
                )
                files = files.join(active_files, "file_path", "left_anti")
        return files

    def _name(self, table: Table) -> str:
        return f"`{self.database}`.`{table.name}`"

    def _alter(self, table: Table, clause: str, **sql_args: str) -> None:
        self.spark.sql(f"ALTER TABLE {self._name(table)} {clause}", args=sql_args)

    def _refresh(self, table: Table) -> None:
        self.spark.catalog.refreshTable(self._name(table))

    def _create_database(self) -> None:
        statement = f"CREATE DATABASE IF NOT EXISTS `{self.database}`"
        if self._location:
            self.spark.sql(
                f"{statement} LOCATION :folder", args={"folder": self._location}
            )
        else:
            self.spark.sql(statement)

    def _create_table(self, table: Table) -> None:
        partition_clause = (
            f"PARTITIONED BY ({table.partition})" if table.partition else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name(table)} ({table.ddl}) USING parquet {partition_clause}"
        )

    def _add_missing_columns(self, table: Table) -> None:
        existing = self.spark.table(self._name(table)).columns
        missing = [
            f"{name} {dtype}"
            for name, dtype in table.columns.items()
            if name not in existing
        ]
        if missing:
            self._alter(table, f"ADD COLUMNS ({', '.join(missing)})")

    def _fit(self, table: Table, df: DataFrame) -> DataFrame:
        """Align to the stored schema, null-fill other jobs' columns, and balance file sizes."""
        input_columns = {*table.columns, *df.columns}
        select_exprs = [
            f"CAST({name if name in input_columns else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in self.spark.table(self._name(table)).dtypes
        ]
        aligned_df = df.selectExpr(*select_exprs)
        if table.partition and table.n_writers:
            aligned_df = repartition_for_write(
                aligned_df, table.partition, table.n_writers
            )
        return with_small_shuffle_partitions(aligned_df)

    def _write_version(self, table: Table, df: DataFrame) -> str:
        self.create(table)
        folder = f"{self.folder}/{table.name}-{uuid.uuid4().hex}"
        self._fit(table, df).write.parquet(folder, partitionBy=table.partition)
        return folder

    def _switch_partitions(
        self, table: Table, folder: str, values_to_clear: set[str]
    ) -> None:
        existing_values = self.partitions(table)
        written_values = _partition_values(
            table, filesystem.list_child_names(self.spark, folder)
        )

        # Partitions created later must not reuse the location of one that is dropped here.
        self._alter(table, "SET LOCATION :folder", folder=folder)
        new_partitions = {}
        for index, value in enumerate(
            sorted(written_values | (values_to_clear & existing_values))
        ):
            partition_spec = f"PARTITION ({table.partition} = '{value}')"
            location = f"{folder}/{table.partition}={value}"
            if value not in existing_values:
                new_partitions[f"folder{index}"] = partition_spec, location
            elif value in written_values:
                self._alter(
                    table, f"{partition_spec} SET LOCATION :folder", folder=location
                )
            else:
                # Dropping a partition deletes its folder, so point it at a new, empty one first.
                filesystem.make_folder(self.spark, location)
                self._alter(
                    table, f"{partition_spec} SET LOCATION :folder", folder=location
                )
                self._alter(table, f"DROP {partition_spec}")
        if new_partitions:
            clauses = " ".join(
                f"{spec} LOCATION :{name}" for name, (spec, _) in new_partitions.items()
            )
            self._alter(
                table,
                f"ADD {clauses}",
                **{name: path for name, (_, path) in new_partitions.items()},
            )


def _partition_values(table: Table, folder_names: Iterable[str]) -> set[str]:
    prefix = f"{table.partition}="
    return {
        name.removeprefix(prefix) for name in folder_names if name.startswith(prefix)
    }
