"""Queries that load the delivered records into empty tables and report the results."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.analytics import deliveries
from balancete.analytics.measures import compute_control_totals
from balancete.functions.numbers import null_to_zero
from balancete.jobs import loading
from balancete.jobs.resuming import load_pending_files
from balancete.operators import statements
from balancete.operators.aggregates import count_by, count_rows, sum_by
from balancete.operators.columns import parse_keys
from balancete.plans.inputs import delivery, create_scratch_warehouse
from balancete.schemas import (
    LEDGER,
    LEDGER_VALUES,
    QUARANTINE,
    RECORD_ID,
    REGISTRY,
    REGISTRY_LINES,
    REGISTRY_QUARANTINE,
    STATEMENT_LINES,
)
from balancete.scratch import materialize
from balancete.sources.datasets import read_table, read_tables
from balancete.sources.warehouse import Warehouse


def load_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered registry into a typed table with one row per registration number."""
    registry = _create_warehouse_with_registry(spark, data_dir).read(REGISTRY)
    return registry.select("registro_ans", "razao_social", "record_no")


def load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, validate and deduplicate the statements, and load those of active insurers."""
    return (
        _create_loaded_warehouse(spark, data_dir)
        .read(LEDGER)
        .select(*RECORD_ID, *LEDGER_VALUES)
    )


def load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the registry and the statements, and count the rows of both tables and quarantines."""
    warehouse = _create_loaded_warehouse(spark, data_dir)
    tables = (REGISTRY, REGISTRY_QUARANTINE, LEDGER, QUARANTINE)
    return count_rows({table.name: warehouse.read(table) for table in tables})


def load_ledger_literal(
    spark: SparkSession, data_dir: str, chunk_size: int = statements.CHUNK_SIZE
) -> DataFrame:
    """Load one record per insurer and chunk, to compare against tables loaded that way."""
    warehouse = _create_warehouse_with_registry(spark, data_dir)
    records = read_table(spark, data_dir, STATEMENT_LINES)
    loading.load_statements_by_chunk(warehouse, records, chunk_size)
    return warehouse.read(LEDGER).select(*RECORD_ID, *LEDGER_VALUES)


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each rejected record with its rejection reason and raw values."""
    _, rejected = statements.split_statements(*delivery(spark, data_dir))
    warehouse = Warehouse.scratch(spark)
    warehouse.append(QUARANTINE, rejected)
    return warehouse.read(QUARANTINE).select(*QUARANTINE.columns)


def repair_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a load, then recover the records rejected only because of thousands separators."""
    return loading.recover_grouped_amounts(_create_loaded_warehouse(spark, data_dir))


def admit_late_insurers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess quarantined records of late-arriving insurers and report the outcome per insurer.

    Statements are loaded against the stored registry before the delivered registry is added.
    """
    records, insurers = read_tables(spark, data_dir, STATEMENT_LINES, REGISTRY_LINES)
    warehouse = create_scratch_warehouse(spark, data_dir, REGISTRY)
    loading.load_statements(warehouse, records)
    quarantined = (
        warehouse.read(QUARANTINE)
        .filter("reason = 'unknown_insurer'")
        .select("reg_ans")
    )
    quarantined = materialize(
        count_by(parse_keys(quarantined), ["reg_ans"], "n_held"), "held"
    )
    loading.admit_late_insurers(warehouse, insurers)

    rejected = parse_keys(warehouse.read(QUARANTINE).select("reg_ans", "reason"))
    reject_counts = (
        rejected.groupBy("reg_ans")
        .pivot("reason", ["duplicate", "unknown_insurer"])
        .count()
    )
    ledger_totals = sum_by(
        warehouse.read(LEDGER), ["reg_ans"], n_rows=F.lit(1), total="vl_saldo_final"
    )
    # An initially unknown insurer had no ledger rows or duplicates before reprocessing.
    count_cols = {
        "n_admitted": "n_rows",
        "n_duplicate": "duplicate",
        "n_waiting": "unknown_insurer",
    }
    return (
        quarantined.join(reject_counts, "reg_ans", "left")
        .join(ledger_totals, "reg_ans", "full")
        .select(
            "reg_ans",
            "n_held",
            *(
                F.expr(f"if(n_held > 0, {column}, 0) AS {alias}")
                for alias, column in count_cols.items()
            ),
            "n_rows",
            null_to_zero(F.col("total")).alias("total"),
        )
        .fillna(0)
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each delivered file's record counts: read, loaded, and rejected by reason."""
    return materialize(
        deliveries.reconcile_load(*delivery(spark, data_dir)), "reconciled"
    )


def resume_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an interrupted load, rerun it twice, and return ledger control totals per file.

    The failure is injected at the worst-case point: after a file's rows are written but before
    the file is logged as loaded.
    """
    warehouse = _create_warehouse_with_registry(spark, data_dir)
    records = read_table(spark, data_dir, STATEMENT_LINES)

    def fail_on_second_batch(batch_no: int) -> None:
        if batch_no == 2:
            raise InterruptedError

    with suppress(InterruptedError):
        load_pending_files(warehouse, records, 1, fail_on_second_batch)
    load_pending_files(warehouse, records)
    load_pending_files(warehouse, records)
    return compute_control_totals(warehouse.read(LEDGER), "source_file")


def _create_warehouse_with_registry(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    loading.load_registry(warehouse, read_table(spark, data_dir, REGISTRY_LINES))
    return warehouse


def _create_loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    loading.load_tables(
        warehouse, *read_tables(spark, data_dir, STATEMENT_LINES, REGISTRY_LINES)
    )
    return warehouse
