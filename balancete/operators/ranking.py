"""Top-k, running totals and exact quantiles without sorting an entire group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Values within about 0.025% of each other share a bucket, so even the widest decimals span fewer
# than a million buckets.
_BUCKETS_PER_LOG_UNIT = 4096


def top_k(
    df: DataFrame,
    measure: str,
    k: int = 10,
    tie_break: Sequence[str] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` rows by ``measure``, overall or per group, with their rank in ``place``.

    Ties are broken by ``tie_break`` ascending, nulls last. In both modes Spark pushes down the
    limit so each task emits only its local top ``k`` per group, by default for ``k`` up to 1000.
    """
    order = [F.desc(measure), *map(F.asc_nulls_last, tie_break)]
    rank = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    if within:
        return df.withColumn("place", rank).filter(F.col("place") <= k)
    return df.orderBy(*order).limit(k).withColumn("place", rank)


def preview(df: DataFrame, n_rows: int = 5) -> DataFrame:
    """Return up to ``n_rows`` arbitrary rows, scanning only as much data as needed."""
    return df.limit(n_rows)


def compute_running_totals(
    df: DataFrame, keys: Sequence[str], value_col: str, **weights: Column
) -> DataFrame:
    """Compute running totals of weights over each group's distinct non-null values, ascending.

    Returns one row per group and value. Each weight ``w`` is summed at the value (``w``), over
    smaller values (``w_below``) and over the group (``w_total``). Grouping keys must not be null.

    Values are assigned to narrow logarithmic buckets. One window runs over a group's bucket totals
    and another within each bucket, so a group can use as many tasks as it has buckets.
    """
    value = F.col(value_col).cast("double")
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    value_totals = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(*(F.sum(weight).alias(name) for name, weight in weights.items()))
        .withColumn("band", bucket)
    )

    group_window = Window.partitionBy(*keys)
    bucket_window = Window.partitionBy(*keys, "band").orderBy(value_col)
    bucket_totals = value_totals.groupBy(*keys, "band").agg(
        *(F.sum(name).alias(name) for name in weights)
    )
    offsets = bucket_totals.select(
        *keys,
        "band",
        *(
            _exclusive_running_sum(name, group_window.orderBy("band")).alias(
                f"{name}_below"
            )
            for name in weights
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in weights),
    )
    prefix_sums = {
        f"{name}_below": F.col(f"{name}_below")
        + _exclusive_running_sum(name, bucket_window)
        for name in weights
    }
    return (
        value_totals.join(offsets, [*keys, "band"])
        .withColumns(prefix_sums)
        .drop("band")
    )


def _exclusive_running_sum(weight_col: str, window: WindowSpec) -> Column:
    return F.sum(weight_col).over(window) - F.col(weight_col)


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Aggregate `compute_running_totals` output with count ``n`` to the value at a 1-based rank."""
    return F.min(F.when(F.col("n_below") + F.col("n") >= rank, F.col(value_col)))


def value_at_percentile(value_col: str, percent: int) -> Column:
    """Aggregate `compute_running_totals` output with count ``n`` to a nearest-rank percentile."""
    return value_at_rank(value_col, F.expr(f"(n_total * {percent} + 99) div 100"))


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's ``median``: the middle value, or the mean of the middle two."""
    lower = value_at_rank(value_col, F.expr("(n_total + 1) div 2"))
    upper = value_at_rank(value_col, F.expr("n_total div 2 + 1"))
    counts = compute_running_totals(df, keys, value_col, n=F.lit(1))
    return counts.groupBy(*keys).agg(((lower + upper) / 2).alias("median"))
