"""Queries on account descriptions: frequencies, misspellings and benchmarks."""

from pyspark.sql import DataFrame, SparkSession

from balancete.analytics import categories
from balancete.schemas import (
    INSURER_SKETCHES,
    MEDICAL_CLAIMS,
    STATEMENT_LINES,
    STORED_LEDGER,
)
from balancete.sources.datasets import read_table
from balancete.sources.warehouse import Warehouse


def frequent_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent descriptions in a delivery, as candidates for further reports."""
    return categories.count_frequent_descriptions(
        read_table(spark, data_dir, STATEMENT_LINES)
    )


def category_near_misses(
    spark: SparkSession, data_dir: str, category: str = MEDICAL_CLAIMS
) -> DataFrame:
    """Find near matches of the report category and the amounts that an exact match omits."""
    return categories.find_category_near_matches(
        read_table(spark, data_dir, STORED_LEDGER), category
    )


def description_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster descriptions transitively by typos and map each to its most frequent spelling."""
    return categories.cluster_descriptions(read_table(spark, data_dir, STORED_LEDGER))


def approx_distinct_insurers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per category and quarter, and estimate distinct insurer counts from them."""
    warehouse = Warehouse.scratch(spark)
    sketches = categories.insurer_sketches(read_table(spark, data_dir, STORED_LEDGER))
    warehouse.append(INSURER_SKETCHES, sketches)
    return categories.estimate_distinct_insurers(warehouse.read(INSURER_SKETCHES))


def approx_balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate closing balance quantiles for each category and quarter."""
    return categories.estimate_balance_quantiles(
        read_table(spark, data_dir, STORED_LEDGER)
    )
