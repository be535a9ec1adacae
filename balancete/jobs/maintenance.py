"""Ledger maintenance jobs. Each rewrites only the affected date partitions and is safe to rerun."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.functions.dates import filter_to_same_quarters, years_before
from balancete.operators.aggregates import count_by, first_per_group, sum_by
from balancete.operators.balances import dating_fault
from balancete.operators.filters import filter_partitions, list_partition_values
from balancete.operators.joins import filter_registered, lookup_join, find_orphan_rows
from balancete.schemas import (
    COMPACTED_LEDGER,
    HISTORY,
    LEDGER,
    LEDGER_VALUES,
    RECORD_ID,
    REJECTED_RECORDS,
    LEDGER_WITH_LINEAGE,
)
from balancete.scratch import materialize
from balancete.sources.warehouse import Warehouse


def replace_quarters(warehouse: Warehouse, accepted_df: DataFrame, as_of: date) -> None:
    """Overwrite each quarter of the two previous years that has incoming ledger rows.

    Rows with a null or out-of-range date go to the rejected records table, so that a few misdated
    rows cannot overwrite an older quarter.
    """
    reason = dating_fault(F.col("data_ref"), years_before(as_of))
    incoming_df = materialize(accepted_df.withColumn("reason", reason), "delivered")
    warehouse.append_missing(REJECTED_RECORDS, incoming_df.filter("reason IS NOT NULL"))
    warehouse.create(LEDGER_WITH_LINEAGE)
    valid_df = incoming_df.filter("reason IS NULL")
    dates_to_replace = filter_to_same_quarters(
        warehouse.dates(LEDGER), list_partition_values(valid_df, "data_ref")
    )
    warehouse.replace_partitions(LEDGER_WITH_LINEAGE, valid_df, clear=dates_to_replace)


def compact_ledger(warehouse: Warehouse) -> None:
    """Deduplicate the ledger after repeated loads, recording each row's count in ``n_copies``.

    Duplicates match on all five value columns. The row from the first file and record is kept.
    """
    ledger_df = warehouse.read(LEDGER)
    if "source_file" in ledger_df.columns:
        lineage_df = ledger_df.select(*LEDGER_VALUES, *RECORD_ID)
        deduped_df = first_per_group(
            lineage_df, LEDGER_VALUES, RECORD_ID, F.count("*").alias("n_copies")
        )
    else:
        deduped_df = count_by(ledger_df, LEDGER_VALUES, "n_copies")
    warehouse.replace(COMPACTED_LEDGER, deduped_df)


def purge_inactive(warehouse: Warehouse, registry: DataFrame) -> DataFrame:
    """Delete rows of insurers not in ``registry``; return each one's deleted count and total."""
    ledger_df = warehouse.read(LEDGER)
    orphans_df = find_orphan_rows(ledger_df, registry)
    group_keys = ["reg_ans", "data_ref"]
    purge_stats_df = sum_by(
        orphans_df, group_keys, n_deleted=F.lit(1), deleted_total="vl_saldo_final"
    )
    purge_stats_df = materialize(purge_stats_df, "purged")
    if affected_dates := list_partition_values(purge_stats_df, "data_ref"):
        active_df = filter_registered(
            filter_partitions(ledger_df, "data_ref", affected_dates), registry
        )
        warehouse.replace_partitions(LEDGER, active_df, clear=affected_dates)
    return sum_by(
        purge_stats_df,
        ["reg_ans"],
        n_deleted="n_deleted",
        deleted_total="deleted_total",
    )


def expire_old_years(warehouse: Warehouse, as_of: date, n_years: int = 2) -> list[date]:
    """Archive partitions older than the ``n_years`` previous years and return their dates.

    The history table is written before the ledger partitions are deleted. Its rows record their
    source ledger file, so a retry after a failure between the two steps overwrites the rows
    already archived instead of duplicating them.
    """
    ledger_df = warehouse.read(LEDGER)
    warehouse.create(HISTORY)
    cutoff_year = years_before(as_of, n_years)[0]
    expired_dates = [day for day in warehouse.dates(LEDGER) if day.year < cutoff_year]
    if not expired_dates:
        return []

    file_path = F.col("_metadata.file_path")
    expired_df = filter_partitions(ledger_df, "data_ref", expired_dates).withColumn(
        "ledger_file", file_path
    )
    history_df = lookup_join(
        filter_partitions(warehouse.read(HISTORY), "data_ref", expired_dates),
        expired_df.select("ledger_file").distinct(),
        ["ledger_file"],
        "left_anti",
    )
    warehouse.replace_partitions(
        HISTORY, history_df.unionByName(expired_df, allowMissingColumns=True)
    )
    warehouse.replace_partitions(LEDGER, ledger_df.limit(0), clear=expired_dates)
    return expired_dates
