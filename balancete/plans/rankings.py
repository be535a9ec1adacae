"""Top-ten spender reports over the stored ledger and registry."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from balancete.analytics import rankings
from balancete.analytics.rankings import QUARTER_MONTHS, YEAR_MONTHS
from balancete.functions.dates import month_ends
from balancete.plans.inputs import read_stored_tables
from balancete.plans.periods import (
    LATEST_STORED_YEAR,
    MID_YEAR_AS_OF,
    STORED_AS_OF,
    STORED_YEARS,
)
from balancete.schemas import MEDICAL_CLAIMS


def top_spenders_quarter(
    spark: SparkSession,
    data_dir: str,
    as_of: date = STORED_AS_OF,
    category: str = MEDICAL_CLAIMS,
) -> DataFrame:
    """Return the top ten totals by insurer name and statement date for the last three months."""
    tables = read_stored_tables(spark, data_dir)
    return rankings.top_spenders(*tables, as_of, [QUARTER_MONTHS], category).drop(
        "n_months"
    )


def top_spenders_year(
    spark: SparkSession,
    data_dir: str,
    as_of: date = STORED_AS_OF,
    category: str = MEDICAL_CLAIMS,
) -> DataFrame:
    """Return the top ten totals by insurer name and statement date for the last twelve months."""
    tables = read_stored_tables(spark, data_dir)
    return rankings.top_spenders(*tables, as_of, [YEAR_MONTHS], category).drop(
        "n_months"
    )


def top_spenders_quarter_total(
    spark: SparkSession,
    data_dir: str,
    as_of: date = STORED_AS_OF,
    category: str = MEDICAL_CLAIMS,
) -> DataFrame:
    """Return the top ten distinct insurer names by total over the last three months."""
    tables = read_stored_tables(spark, data_dir)
    return rankings.top_spender_totals(*tables, as_of, [QUARTER_MONTHS], category).drop(
        "n_months"
    )


def top_spenders_year_total(
    spark: SparkSession,
    data_dir: str,
    as_of: date = STORED_AS_OF,
    category: str = MEDICAL_CLAIMS,
) -> DataFrame:
    """Return the top ten distinct insurer names by total over the last twelve months."""
    tables = read_stored_tables(spark, data_dir)
    return rankings.top_spender_totals(*tables, as_of, [YEAR_MONTHS], category).drop(
        "n_months"
    )


def top_spenders_every_category(
    spark: SparkSession, data_dir: str, as_of: date = STORED_AS_OF
) -> DataFrame:
    """Return the top ten insurer names per account category over the last twelve months."""
    return rankings.top_spenders_by_category(
        *read_stored_tables(spark, data_dir), as_of
    )


def top_spenders_latest_quarter(
    spark: SparkSession,
    data_dir: str,
    as_of: date = MID_YEAR_AS_OF,
    category: str = MEDICAL_CLAIMS,
) -> DataFrame:
    """Return the top ten for the latest loaded quarter, even if it is over three months old."""
    return rankings.top_spenders_latest_quarter(
        *read_stored_tables(spark, data_dir), as_of, category
    )


def top_spenders_by_movement(
    spark: SparkSession, data_dir: str, year: int = LATEST_STORED_YEAR
) -> DataFrame:
    """Return a year's top ten by closing minus opening balance, including their rank by total."""
    return rankings.top_spenders_by_movement(*read_stored_tables(spark, data_dir), year)


def top_spenders_backfill(
    spark: SparkSession, data_dir: str, years: Sequence[int] = STORED_YEARS
) -> DataFrame:
    """Backfill the quarterly and yearly top ten for each month end, including previous ranks."""
    return rankings.backfill_top_spenders(
        *read_stored_tables(spark, data_dir), month_ends(years)
    )


def top_spender_lines(
    spark: SparkSession,
    data_dir: str,
    as_of: date = STORED_AS_OF,
    category: str = MEDICAL_CLAIMS,
) -> DataFrame:
    """Return the ledger rows that contribute to each entry in the yearly top ten."""
    return rankings.top_spender_lines(
        *read_stored_tables(spark, data_dir), as_of, category=category
    )
