"""Populate a data folder with the query input tables, from an upload folder or a database."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.jobs.database import reporting_tables
from balancete.jobs.incidents import log_incidents, skipped_file_incidents
from balancete.schemas import (
    REGISTRY_LINES,
    STATEMENT_LINES,
    STORED_LEDGER,
    STORED_REGISTRY,
)
from balancete.sources.blocks import split_files_into_blocks
from balancete.sources.datasets import write_table
from balancete.sources.delimited import (
    REGISTRY_LAYOUT,
    STATEMENT_LAYOUT,
    DelimitedFiles,
)
from balancete.sources.folders import is_registry_file, is_statement_file
from balancete.sources.warehouse import Warehouse


def land_statements(
    files_df: DataFrame, data_dir: str, fallback_encoding: str | None = None
) -> DataFrame:
    """Write raw statement records, using each file's modification time as ``received_at``."""
    statement_files_df = files_df.filter(is_statement_file())
    blocks = split_files_into_blocks(
        statement_files_df, ["file_path", "modified_at"], fallback_encoding
    )
    records_df, outcomes_df = DelimitedFiles(blocks, STATEMENT_LAYOUT).read_once()
    log_incidents(skipped_file_incidents(outcomes_df, "file_path"))
    column_mapping = {"file_path": "source_file", "modified_at": "received_at"}
    return write_table(
        records_df.withColumnsRenamed(column_mapping), data_dir, STATEMENT_LINES
    )


def land_registry(
    files_df: DataFrame, data_dir: str, fallback_encoding: str | None = None
) -> DataFrame:
    """Write raw registry records as one batch, with ``record_no`` increasing by file and position."""
    blocks = split_files_into_blocks(
        files_df.filter(is_registry_file()), ["file_path"], fallback_encoding
    )
    records_df, outcomes_df = DelimitedFiles(blocks, REGISTRY_LAYOUT).read_once()
    log_incidents(skipped_file_incidents(outcomes_df, "file_path"))
    sorted_df = records_df.orderBy("file_path", "record_no")
    numbered_df = sorted_df.withColumn("record_no", F.monotonically_increasing_id())
    return write_table(numbered_df, data_dir, REGISTRY_LINES)


def snapshot(warehouse: Warehouse, data_dir: str) -> None:
    """Copy the ledger and active insurers to the data folder's stored ledger and registry tables."""
    ledger_df, registry_df = reporting_tables(warehouse)
    write_table(registry_df, data_dir, STORED_REGISTRY)
    write_table(ledger_df, data_dir, STORED_LEDGER)
