"""Queries that find insurers with identical or similar names."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from balancete.analytics import names
from balancete.operators.registry import get_accepted_insurers
from balancete.plans.periods import LATEST_STORED_YEAR, STORED_AS_OF
from balancete.schemas import (
    MEDICAL_CLAIMS,
    REGISTRY_LINES,
    STORED_LEDGER,
    STORED_REGISTRY,
)
from balancete.sources.datasets import read_table, read_tables


def name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the insurers that the reports merge because they share a legal name."""
    return names.find_name_collisions(read_table(spark, data_dir, STORED_REGISTRY))


def similar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match names to find insurers that are ranked separately but may be the same company."""
    return names.find_similar_names(read_table(spark, data_dir, STORED_REGISTRY))


def insurer_groups(
    spark: SparkSession, data_dir: str, year: int = LATEST_STORED_YEAR
) -> DataFrame:
    """Cluster insurers into company groups by shared names and sum each group's spending."""
    insurers, ledger = read_tables(spark, data_dir, REGISTRY_LINES, STORED_LEDGER)
    return names.summarize_insurer_groups(get_accepted_insurers(insurers), ledger, year)


def top_spenders_by_group(
    spark: SparkSession,
    data_dir: str,
    as_of: date = STORED_AS_OF,
    category: str = MEDICAL_CLAIMS,
) -> DataFrame:
    """Rank the quarterly and yearly top ten spenders by company group instead of legal name."""
    insurers, ledger = read_tables(spark, data_dir, REGISTRY_LINES, STORED_LEDGER)
    return names.top_spenders_by_group(
        get_accepted_insurers(insurers), ledger, as_of, category=category
    )
