"""Queries that replay a table through a streaming job with restarts and return the final state."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.jobs.database import file_totals
from balancete.jobs.importing import import_registry_files
from balancete.jobs.loading import load_registry
from balancete.plans.inputs import delivery, read_stored_tables
from balancete.plans.periods import STORED_AS_OF
from balancete.schemas import (
    DAILY_INGESTION_STATS,
    DOWNLOADS,
    FILE_LOG,
    LEDGER,
    LEDGER_VALUES,
    RAW_STATEMENTS,
    RECORD_ID,
    REGISTRY_LINES,
    RESTATED_ACCOUNTS,
    STAGED_FILES,
    STATEMENT_LINES,
    TOP_SPENDERS,
)
from balancete.sources.datasets import read_table, read_tables
from balancete.sources.folders import is_registry_file
from balancete.sources.warehouse import Warehouse
from balancete.streaming import ingestion, monitors
from balancete.streaming.batches import replay


def stream_import_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest statement files as they arrive and return the load outcome of each file."""
    files = read_table(spark, data_dir, STAGED_FILES)
    warehouse = Warehouse.scratch(spark)
    import_registry_files(warehouse, files.filter(is_registry_file()))
    replay(files, ["file_path"], partial(ingestion.import_arriving_files, warehouse))
    return file_totals(warehouse, warehouse.read(FILE_LOG))


def stream_expand_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract archives as they are downloaded and count records and distinct keys per member."""
    downloads = read_table(spark, data_dir, DOWNLOADS)
    warehouse = Warehouse.scratch(spark)
    replay(
        downloads, ["file_url"], partial(ingestion.expand_arriving_archives, warehouse)
    )
    return (
        warehouse.read(RAW_STATEMENTS)
        .groupBy("file_url", "member_name", "fetched_at")
        .agg(
            F.count("*").alias("n_records"), F.count_distinct("reg_ans").alias("n_keys")
        )
    )


def stream_load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, validate and deduplicate a stream of statement records and return the ledger."""
    records, insurers = read_tables(spark, data_dir, STATEMENT_LINES, REGISTRY_LINES)
    warehouse = Warehouse.scratch(spark)
    load_registry(warehouse, insurers)
    replay(records, RECORD_ID, partial(ingestion.load_arriving_records, warehouse))
    return warehouse.read(LEDGER).select("source_file", *LEDGER_VALUES)


def stream_top_spenders(
    spark: SparkSession, data_dir: str, as_of: date = STORED_AS_OF
) -> DataFrame:
    """Update the quarterly and yearly top ten as rows are appended to the ledger."""
    ledger, registry = read_stored_tables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    streaming_job = partial(
        monitors.track_top_spenders, warehouse, registry=registry, as_of=as_of
    )
    replay(ledger, LEDGER_VALUES, streaming_job)
    return warehouse.read(TOP_SPENDERS)


def stream_restated_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track accounts whose closing balance differs from the first filing as corrections arrive."""
    records, registry = delivery(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    replay(
        records,
        RECORD_ID,
        partial(monitors.track_restatements, warehouse, registry=registry),
    )
    return warehouse.read(RESTATED_ACCOUNTS).select(*RESTATED_ACCOUNTS.columns)


def stream_intake_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming statement records and their validation errors per day."""
    records = read_table(spark, data_dir, STATEMENT_LINES)
    warehouse = Warehouse.scratch(spark)
    replay(records, RECORD_ID, partial(monitors.monitor_intake, warehouse))
    return warehouse.read(DAILY_INGESTION_STATS)
