"""Load raw text records into the registry and the ledger, quarantining rejected records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.operators import statements
from balancete.operators.aggregates import union_batches
from balancete.operators.columns import repair_amounts
from balancete.operators.filters import filter_partitions, list_partition_values
from balancete.operators.joins import upsert
from balancete.operators.partitioning import is_partitioned_for_write
from balancete.operators.registry import (
    get_accepted_insurers,
    filter_active_insurers,
    get_rejected_insurers,
)
from balancete.schemas import (
    LOADED_KEYS,
    QUARANTINE,
    RECORD_ID,
    REGISTRY,
    REGISTRY_QUARANTINE,
    LEDGER_WITH_LINEAGE,
    REGISTRY_WITH_LINEAGE,
)
from balancete.scratch import materialize
from balancete.sources.warehouse import Warehouse

# Number of hash partitions in `LOADED_KEYS`. A batch reads only the partitions for its source files.
FILE_BUCKETS = 1024


def load_tables(
    warehouse: Warehouse, raw_statements_df: DataFrame, raw_registry_df: DataFrame
) -> None:
    """Load a batch, starting with the registry because statements are validated against it."""
    load_registry(warehouse, raw_registry_df)
    load_statements(warehouse, raw_statements_df)


def load_registry(warehouse: Warehouse, records: DataFrame) -> None:
    """Upsert insurers into the registry by ``registro_ans`` and quarantine rejected records."""
    warehouse.create(REGISTRY_WITH_LINEAGE)
    existing_df = warehouse.read(REGISTRY)
    accepted_df = get_accepted_insurers(records).select(*REGISTRY_WITH_LINEAGE.columns)
    if existing_df.inputFiles():
        accepted_df = materialize(accepted_df, "insurers")
        warehouse.replace(
            REGISTRY_WITH_LINEAGE, upsert(existing_df, accepted_df, ["registro_ans"])
        )
    else:
        warehouse.replace(REGISTRY_WITH_LINEAGE, accepted_df)
        accepted_df = warehouse.read(REGISTRY)
    warehouse.append_missing(
        REGISTRY_QUARANTINE, get_rejected_insurers(records, accepted_df)
    )


def load_statements(warehouse: Warehouse, records: DataFrame) -> None:
    """Append each record to the ledger or to the quarantine table.

    Not idempotent: the ledger has no key, so reloading a file duplicates its rows. After a failed
    attempt, use `finish_statements` instead.
    """
    _load_or_quarantine(warehouse, records, stored=None)


def finish_statements(warehouse: Warehouse, records: DataFrame) -> None:
    """Resume a load that was interrupted at any point, skipping records already written."""
    tables = (LEDGER_WITH_LINEAGE, QUARANTINE)
    warehouse.create(*tables)
    warehouse.settle(*tables)
    in_file_range = _file_range_filter(records)
    ledger_df, quarantine_df = (
        warehouse.read(table).filter(in_file_range) for table in tables
    )
    processed_ids_df = union_batches(
        df.select(*RECORD_ID) for df in (ledger_df, quarantine_df)
    )
    pending_df = materialize(
        statements.exclude_records(records, processed_ids_df), "unfinished"
    )
    _load_or_quarantine(warehouse, pending_df, ledger_df)


def index_loaded_rows(warehouse: Warehouse) -> None:
    """Rebuild `LOADED_KEYS` from the ledger, partitioned by a hash of the source file."""
    warehouse.create(LEDGER_WITH_LINEAGE)
    with_lineage_df = warehouse.read(LEDGER_WITH_LINEAGE).dropna(subset="source_file")
    warehouse.replace(LOADED_KEYS, _with_file_bucket(with_lineage_df))


def top_up_statements(
    warehouse: Warehouse, records: DataFrame, is_replay: bool = False
) -> None:
    """Incrementally load records from partially loaded files, deduplicating against existing rows.

    To avoid a ledger scan, rows are looked up in `LOADED_KEYS`, which `index_loaded_rows` builds
    and this function maintains. The ledger is read only when replaying an interrupted attempt.
    """
    if is_replay:
        finish_statements(warehouse, records)
        loaded_df = warehouse.read(LEDGER_WITH_LINEAGE).filter(
            _file_range_filter(records)
        )
        loaded_df = loaded_df.join(
            records.select(*RECORD_ID), list(RECORD_ID), "left_semi"
        )
        warehouse.append(LOADED_KEYS, _with_file_bucket(loaded_df))
        return
    bucketed_df = _with_file_bucket(records)
    buckets = list_partition_values(bucketed_df, "file_bucket")
    existing_keys_df = filter_partitions(
        warehouse.read(LOADED_KEYS), "file_bucket", buckets
    )
    accepted_df, rejected_df = statements.split_statements(
        records, _read_active_insurers(warehouse), existing_keys_df
    )
    new_keys_df = _with_file_bucket(accepted_df)
    index_table = (
        LOADED_KEYS.as_arranged()
        if is_partitioned_for_write(bucketed_df, "file_bucket")
        else LOADED_KEYS
    )
    warehouse.append_each(
        (LEDGER_WITH_LINEAGE, accepted_df),
        (QUARANTINE, rejected_df),
        (index_table, new_keys_df),
    )


def _load_or_quarantine(
    warehouse: Warehouse, records: DataFrame, stored: DataFrame | None
) -> None:
    accepted_df, rejected_df = statements.split_statements(
        records, _read_active_insurers(warehouse), stored
    )
    warehouse.append_each((LEDGER_WITH_LINEAGE, accepted_df), (QUARANTINE, rejected_df))


def _with_file_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "file_bucket", F.pmod(F.hash("source_file"), F.lit(FILE_BUCKETS))
    )


def _file_range_filter(records: DataFrame) -> Column:
    """Build a min/max filter so scans skip most rows from other batches, for any number of files."""
    min_file, max_file = records.agg(F.min("source_file"), F.max("source_file")).first()
    return F.col("source_file").between(min_file, max_file)


def load_statements_by_chunk(
    warehouse: Warehouse, records: DataFrame, chunk_size: int = statements.CHUNK_SIZE
) -> None:
    """Emulate a chunked loader, for reconciliation with tables populated by one.

    Only an insurer's first record in each chunk is considered, even if it is invalid, and accented
    letters are removed instead of folded. This drops most of the input records.
    """
    deduped_df = statements.dedupe_first(records, chunk_size)
    valid_df = statements.get_valid_statements(
        deduped_df, _read_active_insurers(warehouse), fold_accents=False
    )
    warehouse.append(LEDGER_WITH_LINEAGE, valid_df)


def recover_grouped_amounts(warehouse: Warehouse) -> DataFrame:
    """Move records rejected only for thousands separators from quarantine to the ledger.

    Repaired records that fail the usual validation stay quarantined. Returns the recovered rows.
    """
    quarantined_df = _read_quarantined(warehouse, "bad_amount")
    recovered_df, loaded_ids_df = _reprocess_quarantined(
        warehouse, repair_amounts(quarantined_df.drop("reason"))
    )
    remaining_df = statements.exclude_records(quarantined_df, loaded_ids_df)
    warehouse.replace_partitions(QUARANTINE, remaining_df, clear=["bad_amount"])
    return recovered_df


def admit_late_insurers(warehouse: Warehouse, raw_registry_df: DataFrame) -> DataFrame:
    """Insert late-arriving insurers into the registry and reprocess their quarantined records.

    Each record is loaded, reclassified as a duplicate, or left as is. Returns the recovered rows.
    """
    warehouse.create(REGISTRY_WITH_LINEAGE)
    accepted_df = materialize(get_accepted_insurers(raw_registry_df), "insurers")
    warehouse.append_missing(
        REGISTRY_QUARANTINE, get_rejected_insurers(raw_registry_df, accepted_df)
    )
    warehouse.settle(REGISTRY_WITH_LINEAGE)
    new_insurers_df = accepted_df.join(
        warehouse.read(REGISTRY), "registro_ans", "left_anti"
    )
    warehouse.append(REGISTRY_WITH_LINEAGE, new_insurers_df)

    quarantined_df = _read_quarantined(warehouse, "unknown_insurer").drop("reason")
    recovered_df, loaded_ids_df = _reprocess_quarantined(warehouse, quarantined_df)
    remaining_df = materialize(
        statements.exclude_records(quarantined_df, loaded_ids_df), "waiting"
    )
    unmatched_df = statements.get_invalid_statements(
        remaining_df, _read_active_insurers(warehouse)
    )
    duplicates_df = statements.exclude_records(remaining_df, unmatched_df)
    warehouse.append_missing(
        QUARANTINE, duplicates_df.withColumn("reason", F.lit("duplicate"))
    )
    warehouse.replace_partitions(QUARANTINE, unmatched_df, clear=["unknown_insurer"])
    return recovered_df


def _read_quarantined(warehouse: Warehouse, reason: str) -> DataFrame:
    warehouse.require(LEDGER_WITH_LINEAGE, QUARANTINE)
    return warehouse.read_partitions(QUARANTINE, [reason])


def _reprocess_quarantined(
    warehouse: Warehouse, records: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Append records that are now valid; return the new rows and the IDs to remove from quarantine.

    The IDs include records that an interrupted run already appended to the ledger.
    """
    warehouse.settle(LEDGER_WITH_LINEAGE)
    accepted_df = statements.get_accepted_statements(
        records, _read_active_insurers(warehouse)
    )
    accepted_df = materialize(accepted_df, "passing")
    existing_df = statements.find_duplicate_candidates(
        warehouse.read_in_splits(LEDGER_WITH_LINEAGE), accepted_df
    )
    new_rows_df = materialize(
        statements.exclude_existing_rows(accepted_df, existing_df), "added"
    )
    warehouse.append(LEDGER_WITH_LINEAGE, new_rows_df)
    return new_rows_df, union_batches(
        df.select(*RECORD_ID) for df in (existing_df, new_rows_df)
    )


def _read_active_insurers(warehouse: Warehouse) -> DataFrame:
    return filter_active_insurers(warehouse.read(REGISTRY))
