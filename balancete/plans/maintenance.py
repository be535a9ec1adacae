"""Queries that modify a scratch copy of the stored tables and return the resulting state."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.analytics.measures import compute_control_totals, statement_quarter
from balancete.functions.numbers import null_to_zero
from balancete.jobs import database, maintenance, refreshing
from balancete.operators.aggregates import count_by, sum_by, union_batches
from balancete.operators.registry import get_accepted_keys
from balancete.operators.statements import get_accepted_statements
from balancete.plans.inputs import (
    delivery,
    read_stored_tables,
    create_scratch_warehouse,
)
from balancete.plans.periods import DELIVERY_AS_OF
from balancete.schemas import (
    BALANCES,
    COMPACTED_LEDGER,
    HISTORY,
    LEDGER,
    MEDICAL_CLAIMS,
    REGISTRY,
    REGISTRY_LINES,
    STATEMENT_LINES,
)
from balancete.scratch import materialize
from balancete.sources.datasets import read_table, read_tables
from balancete.sources.warehouse import Warehouse


def setup_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate a database, rerun the setup, and describe the columns of both tables."""
    ledger, registry = read_stored_tables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    database.setup_database(warehouse)
    warehouse.append(REGISTRY, registry)
    warehouse.append(LEDGER, ledger)
    database.setup_database(warehouse)
    return database.describe_columns(warehouse)


def append_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the new delivery to the stored ledger and return control totals per statement date."""
    warehouse = create_scratch_warehouse(spark, data_dir, LEDGER)
    warehouse.append(LEDGER, get_accepted_statements(*delivery(spark, data_dir)))
    return materialize(
        compute_control_totals(warehouse.read_in_splits(LEDGER), "data_ref"), "totals"
    )


def replace_quarters(
    spark: SparkSession, data_dir: str, as_of: date = DELIVERY_AS_OF
) -> DataFrame:
    """Overwrite republished quarters in the stored ledger and return control totals per quarter."""
    warehouse = create_scratch_warehouse(spark, data_dir, LEDGER)
    maintenance.replace_quarters(
        warehouse, get_accepted_statements(*delivery(spark, data_dir)), as_of
    )
    with_quarter = warehouse.read(LEDGER).withColumn(
        "quarter_start", statement_quarter()
    )
    return compute_control_totals(with_quarter, "quarter_start")


def upsert_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered registry into the stored one, recording each insurer's change type."""
    warehouse = create_scratch_warehouse(spark, data_dir, REGISTRY)
    refreshing.upsert_registry(warehouse, read_table(spark, data_dir, REGISTRY_LINES))
    return warehouse.read(REGISTRY).select(
        "registro_ans", "razao_social", "previous_name", "is_active", "change_kind"
    )


def merge_restatements(
    spark: SparkSession, data_dir: str, n_merges: int = 3
) -> DataFrame:
    """Merge all filings and restatements into the current balances in `n_merges` file batches."""
    records, registry_keys = delivery(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    file_bucket = F.pmod(F.xxhash64("source_file"), F.lit(n_merges))
    for batch_no in range(n_merges):
        refreshing.merge_restatements(
            warehouse, records.filter(file_bucket == batch_no), registry_keys
        )
    return warehouse.read(BALANCES).drop("shard")


def yearly_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DELIVERY_AS_OF,
    category: str = MEDICAL_CLAIMS,
) -> DataFrame:
    """Refresh the stored tables from the delivery and return the quarterly and yearly top ten."""
    warehouse = create_scratch_warehouse(spark, data_dir, REGISTRY, LEDGER)
    records, insurers = read_tables(spark, data_dir, STATEMENT_LINES, REGISTRY_LINES)
    return refreshing.run_yearly_refresh(
        warehouse, records, insurers, as_of, category, require_code=True
    )


def compact_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the ledger to remove duplicate rows left by repeated loads."""
    warehouse = create_scratch_warehouse(spark, data_dir, LEDGER)
    maintenance.compact_ledger(warehouse)
    return warehouse.read(LEDGER).select(*COMPACTED_LEDGER.columns)


def purge_inactive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete rows of insurers absent from the new registry; count deleted and remaining rows."""
    warehouse = create_scratch_warehouse(spark, data_dir, LEDGER)
    registry_keys = get_accepted_keys(read_table(spark, data_dir, REGISTRY_LINES))
    deleted = maintenance.purge_inactive(warehouse, registry_keys)
    remaining = count_by(warehouse.read(LEDGER), ["reg_ans"], "n_left")
    summary = deleted.join(remaining, "reg_ans", "full").fillna(
        {"n_deleted": 0, "n_left": 0}
    )
    return summary.withColumn("deleted_total", null_to_zero(F.col("deleted_total")))


def expire_old_years(
    spark: SparkSession, data_dir: str, as_of: date = DELIVERY_AS_OF
) -> DataFrame:
    """Archive rows dated before the two previous years; return yearly ledger and history totals."""
    warehouse = create_scratch_warehouse(spark, data_dir, LEDGER)
    maintenance.expire_old_years(warehouse, as_of)
    return union_batches(
        sum_by(
            warehouse.read(table),
            [
                F.lit(table.name).alias("table_name"),
                F.year("data_ref").alias("ref_year"),
            ],
            n_rows=F.lit(1),
            total="vl_saldo_final",
        )
        for table in (LEDGER, HISTORY)
    )
