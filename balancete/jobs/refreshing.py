"""Incrementally merge new data and corrections into existing tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.analytics.rankings import top_spender_totals
from balancete.functions.dates import (
    filter_to_same_quarters,
    quarter_start,
    years_before,
)
from balancete.jobs.database import reporting_tables
from balancete.operators.balances import (
    BALANCE_VALUES,
    account_records,
    current_balances,
    current_lines,
    latest_per_account,
    left_out_records,
)
from balancete.operators.filters import list_partition_values
from balancete.operators.joins import (
    DuplicateKeyBloomFilter,
    lookup_join,
    filter_possible_matches,
)
from balancete.operators.partitioning import repartition_for_write
from balancete.operators.registry import (
    get_accepted_insurers,
    merge_registries,
    get_rejected_insurers,
)
from balancete.operators.statements import get_invalid_statements
from balancete.schemas import (
    ACCOUNT_ID,
    BALANCES,
    FILING_ID,
    MEDICAL_CLAIMS,
    MERGED_REGISTRY,
    QUARANTINE,
    REGISTRY_QUARANTINE,
    REJECTED_RECORDS,
    LEDGER_WITH_LINEAGE,
)
from balancete.scratch import materialize
from balancete.sources.warehouse import Warehouse

# Each quarter of `BALANCES` is hash-partitioned by insurer into this many shards.
SHARDS_PER_QUARTER = 8


def upsert_registry(warehouse: Warehouse, records_df: DataFrame) -> None:
    """Upsert a full registry snapshot, flagging added, removed and renamed insurers."""
    warehouse.create(MERGED_REGISTRY)
    accepted_df = get_accepted_insurers(records_df)
    warehouse.append_missing(
        REGISTRY_QUARANTINE, get_rejected_insurers(records_df, accepted_df)
    )
    warehouse.replace(
        MERGED_REGISTRY, merge_registries(warehouse.read(MERGED_REGISTRY), accepted_df)
    )


def merge_restatements(
    warehouse: Warehouse, records_df: DataFrame, registry: DataFrame
) -> None:
    """Upsert filings and corrections into the current balances table.

    The latest record per account is kept, whether existing or incoming, so the merge is idempotent
    and independent of arrival order. Only the shards of the incoming filings are read and
    rewritten. Only accounts that may have several records are deduplicated; the other existing
    rows are copied without a shuffle.
    """
    warehouse.create(BALANCES)
    shard = F.concat_ws(
        "_", "quarter_start", F.pmod(F.hash("reg_ans"), F.lit(SHARDS_PER_QUARTER))
    )
    incoming_df = account_records(records_df, registry).withColumn("shard", shard)
    incoming_df = materialize(incoming_df.select(*BALANCES.columns), "delivered")

    existing_df = warehouse.read_partitions(
        BALANCES, list_partition_values(incoming_df, "shard")
    )
    candidates_df = filter_possible_matches(existing_df, incoming_df, FILING_ID)
    bloom_filter = DuplicateKeyBloomFilter(
        incoming_df.unionByName(candidates_df), ACCOUNT_ID
    )
    (inserts_df, new_candidates_df), (unchanged_df, old_candidates_df) = map(
        bloom_filter.split, (incoming_df, existing_df)
    )
    latest_df = latest_per_account(new_candidates_df.unionByName(old_candidates_df))
    upserts_df = repartition_for_write(
        inserts_df.unionByName(latest_df), "shard", BALANCES.n_writers
    )
    warehouse.replace_partitions(
        BALANCES.as_arranged(), upserts_df.unionByName(unchanged_df)
    )


def replace_filings(warehouse: Warehouse, incoming_df: DataFrame) -> None:
    """Overwrite the ledger rows of each insurer and ``quarter_start`` in ``incoming_df``."""
    warehouse.create(LEDGER_WITH_LINEAGE)
    incoming_df = materialize(incoming_df, "filings")
    affected_dates = filter_to_same_quarters(
        warehouse.dates(LEDGER_WITH_LINEAGE),
        list_partition_values(incoming_df, "quarter_start"),
    )
    existing_df = warehouse.read_partitions(LEDGER_WITH_LINEAGE, affected_dates)
    existing_df = existing_df.withColumn(
        "quarter_start", quarter_start(F.col("data_ref"))
    )
    filing_keys_df = materialize(incoming_df.select(*FILING_ID).distinct(), "filings")
    unchanged_df = lookup_join(existing_df, filing_keys_df, FILING_ID, "left_anti")
    merged_df = unchanged_df.unionByName(incoming_df, allowMissingColumns=True)
    warehouse.replace_partitions(LEDGER_WITH_LINEAGE, merged_df, clear=affected_dates)


def run_yearly_refresh(
    warehouse: Warehouse,
    statements_df: DataFrame,
    raw_registry_df: DataFrame,
    as_of: date,
    category: str = MEDICAL_CLAIMS,
    require_code: bool = False,
) -> DataFrame:
    """Refresh the registry and ledger with data for the two previous years and recompute rankings.

    Corrections are applied before loading, and each incoming filing replaces the existing one, so
    the refresh is idempotent. Returns the top ten totals among active insurers.

    Each record is loaded, superseded by a later one, quarantined, or rejected with a reason: an
    invalid date or, with ``require_code``, a missing account code.
    """
    upsert_registry(warehouse, raw_registry_df)
    warehouse.create(LEDGER_WITH_LINEAGE)
    _, registry = reporting_tables(warehouse)

    warehouse.append_missing(
        QUARANTINE, get_invalid_statements(statements_df, registry)
    )
    years = years_before(as_of)
    rejected_df = left_out_records(statements_df, registry, years, require_code)
    warehouse.append_missing(REJECTED_RECORDS, rejected_df)
    if require_code:
        current_df = current_balances(
            statements_df, registry, [*BALANCE_VALUES, "data_ref"], years
        )
    else:
        current_df = current_lines(statements_df, registry, years)
    replace_filings(warehouse, current_df)
    return top_spender_totals(*reporting_tables(warehouse), as_of, category=category)
