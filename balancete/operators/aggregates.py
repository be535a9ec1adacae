"""Sums, counts and per-group row selection, all using partial aggregation before the shuffle."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sum_by(
    rows: DataFrame, keys: Sequence[str | Column], **amounts: str | Column
) -> DataFrame:
    """Return the exact sum of each amount per group, using its keyword as the column name."""
    return rows.groupBy(*keys).agg(
        *(F.sum(value).alias(name) for name, value in amounts.items())
    )


def count_by(
    rows: DataFrame, keys: Sequence[str | Column], name: str = "n_rows"
) -> DataFrame:
    """Count the rows in each group."""
    return rows.groupBy(*keys).agg(F.count("*").alias(name))


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, batch: acc.unionByName(batch), batches)


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its row count, including empty tables."""
    return union_batches(
        rows.agg(F.lit(name).alias("table_name"), F.count("*").alias("n_rows"))
        for name, rows in tables.items()
    )


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each group's first row in ascending order, plus any additional aggregates.

    Unlike a ``row_number`` window, this never shuffles a whole large group into a single task.
    """
    return _select_row_per_group(rows, keys, order_by, F.min, aggregates)


def last_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each group's last row in ascending order; see `first_per_group`."""
    return _select_row_per_group(rows, keys, order_by, F.max, aggregates)


def _select_row_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
    aggregates: Sequence[Column],
) -> DataFrame:
    other_columns = [name for name in rows.columns if name not in (*keys, *order_by)]
    selected = agg_func(F.struct(*order_by, *other_columns)).alias("chosen")
    return (
        rows.groupBy(*keys)
        .agg(selected, *aggregates)
        .select("*", "chosen.*")
        .drop("chosen")
    )
