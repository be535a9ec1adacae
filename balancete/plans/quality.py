"""Data quality checks for the delivered records and the stored ledger."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.analytics import audits, deliveries
from balancete.functions.dates import in_years, years_before
from balancete.operators.balances import current_balances
from balancete.plans.inputs import delivery, read_stored_tables
from balancete.plans.periods import DELIVERY_AS_OF, STORED_YEARS
from balancete.schemas import BALANCE_COLUMNS, STATEMENT_LINES, STORED_LEDGER
from balancete.sources.datasets import read_table


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each text column of each delivered file to detect a changed or broken export."""
    return deliveries.profile_columns(read_table(spark, data_dir, STATEMENT_LINES))


def misdated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records dated outside their file's quarter, which would appear in the wrong reports."""
    return deliveries.find_misdated_records(
        read_table(spark, data_dir, STATEMENT_LINES)
    )


def filing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure filing delays after each quarter ends to determine when its ranking is reliable."""
    return deliveries.compute_filing_delays(
        read_table(spark, data_dir, STATEMENT_LINES)
    )


def balance_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose opening balance differs from the previous quarter's closing balance."""
    return audits.find_balance_discontinuities(
        current_balances(*delivery(spark, data_dir), BALANCE_COLUMNS)
    )


def account_rollup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find summary accounts whose closing balance isn't the sum of their sub-accounts."""
    balances = current_balances(*delivery(spark, data_dir), ["vl_saldo_final"])
    return audits.find_rollup_mismatches(balances)


def restatement_diff(
    spark: SparkSession, data_dir: str, as_of: date = DELIVERY_AS_OF
) -> DataFrame:
    """Show which stored totals the new delivery would change, before any quarter is replaced."""
    years = years_before(as_of)
    ledger = read_table(spark, data_dir, STORED_LEDGER).filter(
        in_years(F.col("data_ref"), years)
    )
    balances = current_balances(
        *delivery(spark, data_dir), ["descricao", "vl_saldo_final"], years
    )
    return audits.diff_restatements(ledger, balances)


def missing_filings(
    spark: SparkSession, data_dir: str, years: Sequence[int] = STORED_YEARS
) -> DataFrame:
    """Find ranges of consecutive quarters in which a registered insurer has no statement."""
    return audits.find_missing_filings(*read_stored_tables(spark, data_dir), years)


def movement_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag quarterly movements that are outliers for their insurer and category."""
    return audits.flag_movement_outliers(read_table(spark, data_dir, STORED_LEDGER))


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Draw a reproducible sample of ledger rows, weighted toward larger balances."""
    return audits.sample_for_audit(read_table(spark, data_dir, STORED_LEDGER), seed)
