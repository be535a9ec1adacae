"""Queries that apply a single cleaning or validation rule to all raw records."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.operators import columns, filters, joins, registry, statements
from balancete.schemas import (
    BALANCE_COLUMNS,
    RECORD_ID,
    REGISTRY_LINES,
    STATEMENT_LINES,
)
from balancete.sources.datasets import read_table, read_tables


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove special characters from descriptions, with and without folding accents first."""
    records = read_table(spark, data_dir, STATEMENT_LINES)
    descriptions = records.select(
        *RECORD_ID, "descricao", F.col("descricao").alias("descricao_strict")
    )
    return columns.clean_text(
        columns.clean_text(descriptions), ["descricao_strict"], fold_accents=False
    )


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse balances written with a decimal comma into decimals with scale 2."""
    records = read_table(spark, data_dir, STATEMENT_LINES)
    return columns.parse_amounts(records).select(*RECORD_ID, *BALANCE_COLUMNS)


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse statement dates in day-first or ISO format."""
    records = read_table(spark, data_dir, STATEMENT_LINES)
    return columns.parse_dates(records).select(*RECORD_ID, "data_ref")


def conform_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every record to the ledger schema and list the columns that don't conform."""
    return statements.conform_schema(read_table(spark, data_dir, STATEMENT_LINES))


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the records where both balances are valid amounts."""
    return filters.drop_missing(parse_amounts(spark, data_dir))


def within_bounds(
    spark: SparkSession, data_dir: str, limit: Decimal = Decimal("100000000.00")
) -> DataFrame:
    """Keep the records where both balances are non-null and at most ``limit`` in absolute value."""
    return filters.filter_within_bounds(parse_amounts(spark, data_dir), limit)


def dedupe_first(
    spark: SparkSession, data_dir: str, chunk_size: int = statements.CHUNK_SIZE
) -> DataFrame:
    """Keep the first record per insurer in each file chunk, and count the dropped records."""
    output_cols = ("descricao", "vl_saldo_final")
    records = read_table(spark, data_dir, STATEMENT_LINES).select(
        *RECORD_ID, "reg_ans", *output_cols
    )
    return statements.dedupe_first(records, chunk_size).select(
        *RECORD_ID,
        "chunk_no",
        F.col("insurer").alias("reg_ans"),
        *output_cols,
        "n_dropped"
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null, invalid and duplicate registration numbers in the raw registry."""
    return registry.find_key_violations(read_table(spark, data_dir, REGISTRY_LINES))


def keep_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the statement records whose insurer is in the raw registry."""
    return joins.filter_registered(*_read_statement_and_registry_keys(spark, data_dir))


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the statement records whose key is valid but missing from the raw registry."""
    return joins.find_orphan_rows(*_read_statement_and_registry_keys(spark, data_dir))


def _read_statement_and_registry_keys(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    records, insurers = read_tables(spark, data_dir, STATEMENT_LINES, REGISTRY_LINES)
    statement_keys = columns.parse_keys(records).select(*RECORD_ID, "reg_ans")
    return statement_keys, registry.get_accepted_keys(insurers)
