"""Exactly-once streaming ingestion of files, archives and records."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from balancete.jobs.incidents import record_incidents, skipped_file_incidents
from balancete.jobs.loading import (
    finish_statements,
    index_loaded_rows,
    load_statements,
    top_up_statements,
)
from balancete.operators.partitioning import spread
from balancete.schemas import (
    FILE_LOG,
    QUARANTINE,
    RAW_STATEMENTS,
    REGISTRY,
    LEDGER_WITH_LINEAGE,
)
from balancete.sources import filesystem
from balancete.sources.archives import expand_archives
from balancete.sources.delimited import STATEMENT_LAYOUT, is_usable, read_delimited
from balancete.sources.folders import FolderWatcher, is_statement_file
from balancete.sources.warehouse import Warehouse
from balancete.streaming.batches import StreamConfig, start_stream


def import_arriving_files(
    warehouse: Warehouse,
    files: DataFrame,
    progress: StreamConfig,
    fallback_encoding: str | None = None,
) -> StreamingQuery:
    """Load each incoming statement file, validated against the registry, and log its outcome."""
    warehouse.require(REGISTRY)
    warehouse.create(LEDGER_WITH_LINEAGE, QUARANTINE, FILE_LOG)

    def write_batch(batch: DataFrame, is_replay: bool) -> None:
        load = finish_statements if is_replay else load_statements
        append = warehouse.append_missing if is_replay else warehouse.append
        outcome = F.when(is_usable(), "loaded").otherwise("skipped")
        batch = spread(batch, "file_path") if "location" in batch.columns else batch
        records, outcomes = read_delimited(
            batch, STATEMENT_LAYOUT, fallback_encoding
        ).read_once()
        load(warehouse, records)
        record_incidents(
            warehouse, skipped_file_incidents(outcomes, "source_file"), is_replay
        )
        append(FILE_LOG, outcomes.withColumn("outcome", outcome))

    return start_stream(files.filter(is_statement_file()), write_batch, progress)


def watch_folder(
    warehouse: Warehouse,
    folder: str,
    progress: StreamConfig,
    fallback_encoding: str | None = None,
) -> None:
    """Load files added to a folder since the last run, and keep polling if an interval is set."""
    spark = warehouse.spark
    watcher = FolderWatcher(spark, folder, f"{progress.folder}/listed")
    watcher.look()
    query = import_arriving_files(
        warehouse, watcher.arrivals(), progress, fallback_encoding
    )
    try:
        if progress.interval:
            while not query.awaitTermination(progress.interval):
                watcher.look()
        query.awaitTermination()
    finally:
        query.stop()


def expand_arriving_archives(
    warehouse: Warehouse, downloads: DataFrame, progress: StreamConfig
) -> StreamingQuery:
    """Append each fetched archive's records to the raw statements table as untyped strings."""
    warehouse.create(RAW_STATEMENTS)

    def write_batch(batch: DataFrame, is_replay: bool) -> None:
        append = warehouse.append_missing if is_replay else warehouse.append
        records, outcomes = expand_archives(
            batch, ["file_url", "fetched_at"]
        ).read_once()
        append(RAW_STATEMENTS, records)
        record_incidents(
            warehouse,
            skipped_file_incidents(outcomes, "file_url", "member_name"),
            is_replay,
        )

    return start_stream(downloads, write_batch, progress)


def load_arriving_records(
    warehouse: Warehouse, records: DataFrame, progress: StreamConfig
) -> StreamingQuery:
    """Load statement records whose source files may span any number of micro-batches.

    Records can be arbitrarily late, so deduplication state would grow without bound. Duplicates
    are looked up in an index table instead, and a batch reads only the part for its own files. The
    index is seeded from the ledger; other jobs must not add rows for those files while this runs.
    """
    warehouse.require(REGISTRY)
    warehouse.create(LEDGER_WITH_LINEAGE, QUARANTINE)
    if not filesystem.exists(warehouse.spark, f"{progress.folder}/offsets"):
        index_loaded_rows(warehouse)
    return start_stream(records, partial(top_up_statements, warehouse), progress)
