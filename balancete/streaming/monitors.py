"""Streaming aggregations that publish their results after each micro-batch.

They set no watermark, because late records must still be counted. Totals per day or insurer use
Spark's state store; account cardinality is too high for it, so account records go in a table.
Writes overwrite rows instead of appending, so replaying a batch is idempotent.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from balancete.analytics.deliveries import daily_intake
from balancete.analytics.rankings import BOTH_PERIODS, rank_periods, explode_by_period
from balancete.operators.aggregates import sum_by
from balancete.operators.balances import FILING_ORDER, account_records
from balancete.operators.filters import filter_partitions
from balancete.operators.joins import (
    DuplicateKeyBloomFilter,
    filter_registered,
    filter_possible_matches,
    upsert,
)
from balancete.schemas import (
    ACCOUNT_ID,
    DAILY_INGESTION_STATS,
    FILED_CLOSINGS,
    FILING_ID,
    MEDICAL_CLAIMS,
    RESTATED_ACCOUNTS,
    TOP_SPENDERS,
)
from balancete.scratch import cached
from balancete.sources.warehouse import Warehouse
from balancete.streaming.batches import (
    StreamConfig,
    start_stream_with_batch_id,
    start_stream,
)


def monitor_intake(
    warehouse: Warehouse, records: DataFrame, progress: StreamConfig
) -> StreamingQuery:
    """Maintain daily counts of incoming records and their errors, to detect a broken feed early."""
    warehouse.create(DAILY_INGESTION_STATS)

    def write_batch(counts: DataFrame, _is_replay: bool) -> None:
        warehouse.replace(
            DAILY_INGESTION_STATS, counts.hint("rebalance", "received_on")
        )

    return start_stream(daily_intake(records), write_batch, progress, "complete")


def track_top_spenders(
    warehouse: Warehouse,
    ledger_rows: DataFrame,
    progress: StreamConfig,
    registry: DataFrame,
    as_of: date,
    category: str = MEDICAL_CLAIMS,
) -> StreamingQuery:
    """Maintain the top ten spending totals for the quarter and the year before ``as_of``."""
    warehouse.create(TOP_SPENDERS)
    period_rows = explode_by_period(ledger_rows, as_of, BOTH_PERIODS, category)
    insurer_totals = sum_by(
        period_rows, ["n_months", "reg_ans"], vl_saldo_final="vl_saldo_final"
    )

    def write_batch(totals: DataFrame, _is_replay: bool) -> None:
        with cached(totals):
            # State is committed only for evaluated partitions; an empty registry join skips them all.
            totals.count()
            warehouse.replace(TOP_SPENDERS, rank_periods(totals, registry))

    return start_stream(insurer_totals, write_batch, progress, "complete")


def track_restatements(
    warehouse: Warehouse,
    records: DataFrame,
    progress: StreamConfig,
    registry: DataFrame,
) -> StreamingQuery:
    """Maintain a table of accounts whose latest closing balance differs from the first one filed.

    An account corrected back to its original value is removed. Each batch reads history only for
    its own quarters, and aggregates only accounts that may have multiple records.
    """
    warehouse.create(RESTATED_ACCOUNTS, FILED_CLOSINGS)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        quarters, incoming, history = _store_closings(warehouse, batch, batch_id)
        possible_matches = filter_possible_matches(history, incoming, FILING_ID)
        _, candidates = DuplicateKeyBloomFilter(
            incoming.union(possible_matches), ACCOUNT_ID
        ).split(incoming.union(history))
        existing = filter_partitions(
            warehouse.read(RESTATED_ACCOUNTS), "quarter_start", quarters
        )
        merged = upsert(
            existing, _get_first_and_latest_closings(candidates), ACCOUNT_ID
        )
        restated = merged.filter(F.col("first_closing") != F.col("latest_closing"))
        registered_rows = filter_registered(restated, registry)
        warehouse.replace_partitions(RESTATED_ACCOUNTS, registered_rows, clear=quarters)

    account_rows = account_records(records, registry=None)
    closings = account_rows.select(*ACCOUNT_ID, *FILING_ORDER, "vl_saldo_final")
    return start_stream_with_batch_id(closings, write_batch, progress)


def _store_closings(
    warehouse: Warehouse, batch: DataFrame, batch_id: int
) -> tuple[list[date], DataFrame, DataFrame]:
    """Write a batch and return its quarters, its rows, and the earlier rows for those quarters.

    The first batch overwrites the whole table to clear data left by a previous stream.
    """
    partition_value = F.concat_ws("_", "quarter_start", F.lit(batch_id))
    overwrite = warehouse.replace_partitions if batch_id else warehouse.replace
    overwrite(
        FILED_CLOSINGS, batch.withColumn(FILED_CLOSINGS.partition, partition_value)
    )

    quarter_by_partition = {
        name: name.partition("_")[0] for name in warehouse.partitions(FILED_CLOSINGS)
    }
    batch_partitions = {
        name for name in quarter_by_partition if name.endswith(f"_{batch_id}")
    }
    quarters = {quarter_by_partition[name] for name in batch_partitions}
    prior_partitions = {
        name for name, quarter in quarter_by_partition.items() if quarter in quarters
    } - batch_partitions
    incoming, history = (
        warehouse.read_partitions(FILED_CLOSINGS, names)
        for names in (batch_partitions, prior_partitions)
    )
    return list(map(date.fromisoformat, quarters)), incoming, history


def _get_first_and_latest_closings(closings: DataFrame) -> DataFrame:
    filing = F.struct(*FILING_ORDER, "vl_saldo_final")
    return closings.groupBy(*ACCOUNT_ID).agg(
        F.min(filing)["vl_saldo_final"].alias("first_closing"),
        F.max(filing)["vl_saldo_final"].alias("latest_closing"),
        F.max(filing)["received_at"].alias("latest_at"),
        F.count("*").alias("n_records"),
    )
