"""Queries on the distribution and growth of medical spending."""

from pyspark.sql import DataFrame, SparkSession

from balancete.analytics import spending
from balancete.operators.registry import get_accepted_insurers
from balancete.plans.inputs import delivery
from balancete.plans.periods import LATEST_STORED_YEAR
from balancete.schemas import REGISTRY_LINES, STORED_LEDGER
from balancete.sources.datasets import read_table, read_tables


def spend_by_segment(
    spark: SparkSession, data_dir: str, year: int = LATEST_STORED_YEAR
) -> DataFrame:
    """Aggregate a year's medical spending by insurer type and state, with subtotals."""
    ledger, insurers = read_tables(spark, data_dir, STORED_LEDGER, REGISTRY_LINES)
    return spending.spend_by_segment(ledger, get_accepted_insurers(insurers), year)


def balances_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot closing balances by quarter for each insurer, category and year."""
    return spending.pivot_balances_by_quarter(
        read_table(spark, data_dir, STORED_LEDGER)
    )


def spend_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each insurer's quarterly medical spending with earlier quarters."""
    return spending.compute_spend_growth(read_table(spark, data_dir, STORED_LEDGER))


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the largest insurers' share of total medical spending for each quarter."""
    return spending.compute_market_concentration(
        read_table(spark, data_dir, STORED_LEDGER)
    )


def claims_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each insurer's yearly ratio of medical spending to premium income, and the median."""
    return spending.compute_claims_ratio(read_table(spark, data_dir, STORED_LEDGER))


def inactive_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quarterly share of medical expenses from insurers not in the loaded registry."""
    return spending.compute_inactive_share(*delivery(spark, data_dir))
