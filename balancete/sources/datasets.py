"""Read and write ``NAME.parquet`` input tables in a data directory using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from balancete.schemas import Table
from balancete.sources import filesystem
from balancete.sources.scans import scan_parquet


class MissingTableError(LookupError):
    """Raised when a required table does not exist."""


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from the data directory, raising `MissingTableError` if it doesn't exist."""
    path = _table_path(data_dir, table)
    if not filesystem.exists(spark, path):
        raise MissingTableError(f"Table {table.name} was not found at {path}")
    return scan_parquet(spark, path, table.ddl)


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read multiple tables from the data directory, in the order given."""
    return [read_table(spark, data_dir, table) for table in tables]


def write_table(df: DataFrame, data_dir: str, table: Table) -> DataFrame:
    """Write a table to the data directory and return a scan of it. Fails if it already exists."""
    df.select(*table.columns).write.parquet(_table_path(data_dir, table))
    return read_table(df.sparkSession, data_dir, table)


def _table_path(data_dir: str, table: Table) -> str:
    return f"{str(data_dir).rstrip('/')}/{table.name}.parquet"
