"""Input helpers shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from balancete.operators.registry import get_accepted_keys
from balancete.schemas import (
    LEDGER,
    REGISTRY,
    REGISTRY_LINES,
    STATEMENT_LINES,
    STORED_LEDGER,
    STORED_REGISTRY,
    Table,
)
from balancete.sources.datasets import read_table, read_tables
from balancete.sources.warehouse import Warehouse

_STORED_TABLES_BY_NAME = {LEDGER.name: STORED_LEDGER, REGISTRY.name: STORED_REGISTRY}


def delivery(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the delivery's raw statement records and its accepted registry keys."""
    records, insurers = read_tables(spark, data_dir, STATEMENT_LINES, REGISTRY_LINES)
    return records, get_accepted_keys(insurers)


def read_stored_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Return the stored ledger and the stored registry."""
    return read_tables(spark, data_dir, STORED_LEDGER, STORED_REGISTRY)


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Create a scratch warehouse seeded with the stored ledger, the stored registry or both."""
    warehouse = Warehouse.scratch(spark)
    for table in tables:
        warehouse.append(
            table, read_table(spark, data_dir, _STORED_TABLES_BY_NAME[table.name])
        )
    return warehouse
