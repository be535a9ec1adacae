"""Basic queries on the stored tables, including each intermediate step of a top-ten report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from balancete.analytics.rankings import QUARTER_MONTHS
from balancete.operators import aggregates, columns, filters, joins, ranking
from balancete.plans.inputs import read_stored_tables
from balancete.plans.periods import STORED_AS_OF
from balancete.schemas import MEDICAL_CLAIMS, STORED_LEDGER, STORED_REGISTRY
from balancete.sources.datasets import read_table


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the stored ledger and registry, or report which table is missing."""
    ledger, registry = read_stored_tables(spark, data_dir)
    return aggregates.count_rows(
        {STORED_LEDGER.name: ledger, STORED_REGISTRY.name: registry}
    )


def preview_ledger(spark: SparkSession, data_dir: str, n_rows: int = 5) -> DataFrame:
    """Return a few rows of the stored ledger to spot-check a load."""
    return ranking.preview(read_table(spark, data_dir, STORED_LEDGER), n_rows)


def match_category(
    spark: SparkSession, data_dir: str, category: str = MEDICAL_CLAIMS
) -> DataFrame:
    """Filter the ledger by category, ignoring case and accents."""
    return filters.filter_by_category(
        read_table(spark, data_dir, STORED_LEDGER), category
    )


def trailing_period(
    spark: SparkSession,
    data_dir: str,
    as_of: date = STORED_AS_OF,
    n_months: int = QUARTER_MONTHS,
) -> DataFrame:
    """Filter the ledger to the trailing `n_months` months, plus any rows dated after `as_of`."""
    return filters.filter_trailing_period(
        read_table(spark, data_dir, STORED_LEDGER), n_months, as_of
    )


def attach_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join legal names onto the ledger, keeping only the rows of registered insurers."""
    return joins.attach_names(*read_stored_tables(spark, data_dir))


def sum_by(
    spark: SparkSession, data_dir: str, category: str = MEDICAL_CLAIMS
) -> DataFrame:
    """Sum one category's closing balances by registration number and statement date."""
    category_rows = match_category(spark, data_dir, category)
    return aggregates.sum_by(
        category_rows, ["reg_ans", "data_ref"], total="vl_saldo_final"
    )


def top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` claims totals across all dates, by registration number instead of name."""
    top_totals = ranking.top_k(
        sum_by(spark, data_dir), "total", k, ["reg_ans", "data_ref"]
    )
    return top_totals.select("place", "reg_ans", "data_ref", "total")


def format_amounts(
    spark: SparkSession, data_dir: str, grouping: bool = True
) -> DataFrame:
    """Return the ledger with both balances in Brazilian number format, e.g. 1.234.567,80."""
    return columns.format_amounts(
        read_table(spark, data_dir, STORED_LEDGER), grouping=grouping
    )
