"""Queries over an upload folder, represented as a table with one row per file."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.analytics import deliveries
from balancete.jobs import importing, landing, refreshing
from balancete.jobs.incidents import log_incidents, skipped_file_incidents
from balancete.operators import aggregates
from balancete.plans.periods import DELIVERY_AS_OF
from balancete.schemas import (
    LEDGER,
    LEDGER_VALUES,
    MEDICAL_CLAIMS,
    RECORD_ID,
    STAGED_FILES,
    STATEMENT_LINES,
)
from balancete.scratch import new_scratch_path
from balancete.sources import delimited, folders
from balancete.sources.blocks import is_utf8
from balancete.sources.datasets import read_table
from balancete.sources.warehouse import Warehouse


def discover_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List statement files recursively, excluding registry files and unrelated files."""
    return folders.discover_files(read_table(spark, data_dir, STAGED_FILES))


def check_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each statement file's encoding and header, and detect duplicate uploads."""
    return deliveries.check_staged_files(read_table(spark, data_dir, STAGED_FILES))


def read_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read statement files with different column orders into one DataFrame of raw records."""
    return _read_statement_records(read_table(spark, data_dir, STAGED_FILES))


def read_latin1_files(
    spark: SparkSession, data_dir: str, encoding: str = "ISO-8859-1"
) -> DataFrame:
    """Read the non-UTF-8 statement files that a normal load skips."""
    files = read_table(spark, data_dir, STAGED_FILES)
    return _read_statement_records(
        files.filter(~is_utf8(F.col("file_bytes"))), encoding
    )


def _read_statement_records(
    files: DataFrame, fallback_encoding: str | None = None
) -> DataFrame:
    statement_files = files.filter(folders.is_statement_file())
    parsed = delimited.read_delimited(
        statement_files, delimited.STATEMENT_LAYOUT, fallback_encoding
    )
    records, outcomes = parsed.read_once()
    log_incidents(skipped_file_incidents(outcomes, "source_file"))
    return records.drop("cd_conta")


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the uploaded and delivered records by column name."""
    uploaded = read_delimited(spark, data_dir)
    delivered = read_table(spark, data_dir, STATEMENT_LINES).drop(
        "received_at", "cd_conta"
    )
    return aggregates.union_batches([uploaded, delivered])


def import_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the registry and statement files into typed tables and return the ledger."""
    warehouse = Warehouse.scratch(spark)
    importing.import_files(warehouse, read_table(spark, data_dir, STAGED_FILES))
    return warehouse.read(LEDGER).select(*RECORD_ID, *LEDGER_VALUES)


def import_and_report(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DELIVERY_AS_OF,
    category: str = MEDICAL_CLAIMS,
) -> DataFrame:
    """Load the upload folder, count and preview both tables, and return both top-ten reports."""
    files = read_table(spark, data_dir, STAGED_FILES)
    return importing.import_and_report(Warehouse.scratch(spark), files, as_of, category)


def land_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the uploaded records as a delivery, including account codes and arrival timestamps."""
    files = read_table(spark, data_dir, STAGED_FILES)
    return landing.land_statements(files, new_scratch_path(spark, "delivery"))


def refresh_from_folder(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DELIVERY_AS_OF,
    category: str = MEDICAL_CLAIMS,
) -> DataFrame:
    """Rank insurers using the latest deduplicated records, with or without account codes."""
    files = read_table(spark, data_dir, STAGED_FILES)
    delivery_dir = new_scratch_path(spark, "delivery")
    records = landing.land_statements(files, delivery_dir)
    insurers = landing.land_registry(files, delivery_dir)
    return refreshing.run_yearly_refresh(
        Warehouse.scratch(spark), records, insurers, as_of, category
    )
