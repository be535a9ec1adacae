"""Ledger measures and grouping keys shared across reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.functions.dates import quarter_start
from balancete.functions.text import comparison_key
from balancete.operators.aggregates import sum_by
from balancete.operators.filters import filter_by_category
from balancete.schemas import MEDICAL_CLAIMS


def movement() -> Column:
    """Return closing minus opening balance: the spend, since expense accounts are year-to-date."""
    return F.col("vl_saldo_final") - F.col("vl_saldo_inicial")


def statement_quarter() -> Column:
    """Return the first day of the quarter of ``data_ref``, as ``quarter_start``."""
    return quarter_start(F.col("data_ref")).alias("quarter_start")


def account_category() -> Column:
    """Return the description normalized for case and accents, as ``category``."""
    return comparison_key(F.col("descricao")).alias("category")


def filter_with_description_and_date(ledger: DataFrame) -> DataFrame:
    """Keep rows with a non-null description and date."""
    return ledger.filter(F.col("descricao").isNotNull() & F.col("data_ref").isNotNull())


def quarterly_spend(ledger: DataFrame, category: str = MEDICAL_CLAIMS) -> DataFrame:
    """Sum the category's ``spend`` per insurer and quarter, omitting quarters with no rows."""
    filtered = filter_by_category(ledger, category).filter(
        F.col("data_ref").isNotNull()
    )
    return sum_by(filtered, ["reg_ans", statement_quarter()], spend=movement())


def compute_control_totals(ledger: DataFrame, key: str | Column) -> DataFrame:
    """Count rows and distinct insurers and sum closing balances per key, for reconciliation."""
    return ledger.groupBy(key).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("reg_ans").alias("n_insurers"),
        F.sum("vl_saldo_final").alias("total"),
    )
