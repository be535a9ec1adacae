"""Row filters shared by load jobs and reports."""

from collections.abc import Iterable, Sequence
from datetime import date
from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.functions.text import equals_ignore_case_and_accents
from balancete.schemas import BALANCE_COLUMNS


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter without predicate pushdown, so parsed columns aren't evaluated twice.

    Spark pushes a regular filter below the projection that defines its columns, and then evaluates
    their expressions in both places. Filtering by exploding a single-element array prevents this.
    """
    return rows.withColumn("kept", F.explode(F.when(condition, F.lit([True])))).drop(
        "kept"
    )


def drop_missing(
    rows: DataFrame, columns: Sequence[str] = BALANCE_COLUMNS
) -> DataFrame:
    """Drop rows with a null in any of the parsed columns."""
    return filter_without_pushdown(
        rows, reduce(and_, (F.col(name).isNotNull() for name in columns))
    )


def filter_within_bounds(
    rows: DataFrame, limit: Decimal, columns: Sequence[str] = BALANCE_COLUMNS
) -> DataFrame:
    """Keep rows whose parsed amounts are all non-null and at most ``limit`` in absolute value."""
    return filter_without_pushdown(
        rows, reduce(and_, (F.abs(name) <= limit for name in columns))
    )


def filter_by_category(ledger: DataFrame, category: str) -> DataFrame:
    """Keep rows whose description equals ``category``, ignoring only case and accents."""
    return ledger.filter(equals_ignore_case_and_accents(F.col("descricao"), category))


def filter_trailing_period(ledger: DataFrame, n_months: int, as_of: date) -> DataFrame:
    """Keep rows dated on or after ``as_of`` minus ``n_months``, with no upper bound.

    On a database's date-partitioned ledger, partition pruning avoids listing earlier files.
    """
    return ledger.filter(F.col("data_ref") >= F.add_months(F.lit(as_of), -n_months))


def list_partition_values(rows: DataFrame, column: Column | str) -> list:
    """Collect the distinct values of a partition column or expression."""
    return [row[0] for row in rows.select(column).distinct().collect()]


def filter_partitions(rows: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Filter to the given partitions and prune the rest. None selects the null partition."""
    values = set(values)
    condition = F.col(column).isin(sorted(values - {None}))
    return rows.filter(
        condition | F.col(column).isNull() if None in values else condition
    )
