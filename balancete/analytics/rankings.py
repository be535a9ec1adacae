"""Top-k rankings of insurers by spend in an account category.

Insurers are grouped by legal name, ignoring case and accents; null names form a single group.
``operadora`` is the lexicographically smallest spelling among the aggregated rows. Ledger rows are
pre-aggregated per insurer before joining names, so a dominant insurer can't skew the join.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancete.analytics.measures import account_category, movement, statement_quarter
from balancete.functions.dates import in_years
from balancete.functions.numbers import format_amount
from balancete.functions.text import comparison_key
from balancete.operators.aggregates import sum_by
from balancete.operators.filters import filter_by_category, filter_trailing_period
from balancete.operators.joins import attach_names, select_insurer_names, lookup_join
from balancete.operators.partitioning import spread
from balancete.operators.ranking import top_k
from balancete.schemas import MEDICAL_CLAIMS
from balancete.scratch import materialize

QUARTER_MONTHS = 3
YEAR_MONTHS = 12
BOTH_PERIODS = (QUARTER_MONTHS, YEAR_MONTHS)


def sum_by_name(
    df: DataFrame,
    registry: DataFrame,
    keys: Sequence[str] = (),
    **amounts: str | Column,
) -> DataFrame:
    """Sum amounts by normalized name (``name_key``, ``operadora``) and any additional keys."""
    joined = sum_by(df, ["reg_ans", *keys], **amounts).join(
        select_insurer_names(registry), "reg_ans"
    )
    return _aggregate_by_name(
        joined, keys, *(F.sum(name).alias(name) for name in amounts)
    )


def _aggregate_by_name(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    return df.groupBy(_name_key(), *keys).agg(
        F.min("razao_social").alias("operadora"), *aggregates
    )


def _name_key() -> Column:
    return comparison_key(F.col("razao_social")).alias("name_key")


def explode_by_period(
    ledger: DataFrame, as_of: date, periods: Sequence[int], category: str
) -> DataFrame:
    """Return a category's rows once for each trailing period (``n_months``) they fall in."""
    filtered = filter_by_category(
        filter_trailing_period(ledger, max(periods), as_of), category
    )
    period_start = F.add_months(F.lit(as_of), -F.col("n_months"))
    exploded = filtered.withColumn("n_months", F.explode(F.lit(sorted(set(periods)))))
    return exploded.filter(F.col("data_ref") >= period_start)


def top_spenders(
    ledger: DataFrame,
    registry: DataFrame,
    as_of: date,
    periods: Sequence[int] = BOTH_PERIODS,
    category: str = MEDICAL_CLAIMS,
    k: int = 10,
) -> DataFrame:
    """Return the top k closing balances by name and statement date for each trailing period.

    A period starts a number of months before ``as_of`` and has no upper bound. A name can rank
    more than once with different dates. ``despesas`` is the total formatted for display.
    """
    exploded = explode_by_period(ledger, as_of, periods, category)
    keys = ["n_months", "data_ref"]
    per_insurer = sum_by(
        exploded, ["reg_ans", "descricao", *keys], total="vl_saldo_final"
    )
    totals = _aggregate_by_name(
        per_insurer.join(select_insurer_names(registry), "reg_ans"),
        keys,
        F.sum("total").alias("total"),
        F.min("descricao").alias("descricao"),
    )
    formatted_total = format_amount(F.col("total")).alias("despesas")
    ranked = top_k(totals, "total", k, ["operadora", "data_ref"], within=["n_months"])
    return ranked.select(
        "n_months", "place", "operadora", formatted_total, "descricao", "data_ref"
    )


def top_spender_totals(
    ledger: DataFrame,
    registry: DataFrame,
    as_of: date,
    periods: Sequence[int] = BOTH_PERIODS,
    category: str = MEDICAL_CLAIMS,
    k: int = 10,
) -> DataFrame:
    """Like `top_spenders`, but rank each name once, by its numeric ``total`` across all dates."""
    return rank_periods(
        explode_by_period(ledger, as_of, periods, category), registry, k
    )


def rank_periods(df: DataFrame, registry: DataFrame, k: int = 10) -> DataFrame:
    """Rank names by ``vl_saldo_final`` within each ``n_months``; input may be pre-aggregated."""
    totals = sum_by_name(df, registry, ["n_months"], total="vl_saldo_final")
    ranked = top_k(totals, "total", k, ["operadora"], within=["n_months"])
    return ranked.select("n_months", "place", "operadora", "total")


def top_spenders_by_category(
    ledger: DataFrame,
    registry: DataFrame,
    as_of: date,
    n_months: int = YEAR_MONTHS,
    k: int = 10,
) -> DataFrame:
    """Return the top k names in each account category over a trailing period."""
    filtered = filter_trailing_period(ledger, n_months, as_of).filter(
        F.col("descricao").isNotNull()
    )
    per_insurer = sum_by(
        filtered, ["reg_ans", account_category()], total="vl_saldo_final"
    )
    # One insurer can have most of the categories, so even the aggregates need a skew-safe join.
    with_names = attach_names(per_insurer, registry)
    totals = _aggregate_by_name(with_names, ["category"], F.sum("total").alias("total"))
    ranked = top_k(totals, "total", k, ["operadora"], within=["category"])
    return ranked.select("category", "place", "operadora", "total")


def top_spenders_latest_quarter(
    ledger: DataFrame,
    registry: DataFrame,
    as_of: date,
    category: str = MEDICAL_CLAIMS,
    k: int = 10,
) -> DataFrame:
    """Rank names in the latest quarter with data up to ``as_of``, with no lookback limit."""
    filtered = filter_by_category(ledger.filter(F.col("data_ref") <= as_of), category)
    filtered = filtered.withColumn("quarter_start", statement_quarter())
    totals = sum_by_name(filtered, registry, ["quarter_start"], total="vl_saldo_final")

    # Sorting by quarter first finds the latest one without a second scan of the ledger.
    with_sort_key = totals.withColumn("standing", F.struct("quarter_start", "total"))
    return (
        top_k(with_sort_key, "standing", k, ["operadora"])
        .withColumn("latest", F.first("quarter_start").over(Window.orderBy("place")))
        .filter(F.col("quarter_start") == F.col("latest"))
        .select("place", "quarter_start", "operadora", "total")
    )


def top_spenders_by_movement(
    ledger: DataFrame,
    registry: DataFrame,
    year: int,
    category: str = MEDICAL_CLAIMS,
    k: int = 10,
) -> DataFrame:
    """Rank names by ``spend`` for a year, and include their rank by summed closing balance.

    Closing balances are year-to-date, so summing them double-counts earlier spend.
    """
    filtered = filter_by_category(
        ledger.filter(in_years(F.col("data_ref"), [year])), category
    )
    totals = materialize(
        sum_by_name(filtered, registry, spend=movement(), total="vl_saldo_final"),
        "name-totals",
    )
    ranked = top_k(totals, "spend", k, ["operadora"])
    top_rows = ranked.agg(
        F.collect_list(F.struct("place", "operadora", "spend", "total"))
    ).scalar()

    # Compute the rank by total by counting names at or ahead of each top row, avoiding a sort.
    def sort_key(prefix: str) -> Column:
        name = F.col(f"{prefix}operadora")
        return F.struct(
            -F.col(f"{prefix}total"), name.isNull(), F.coalesce(name, F.lit(""))
        )

    return (
        totals.withColumn("leaders", top_rows)
        .withColumn("leader", F.explode("leaders"))
        .filter(sort_key("") <= sort_key("leader."))
        .groupBy("leader.place", "leader.operadora", "leader.spend", "leader.total")
        .agg(F.count("*").alias("place_by_total"))
    )


def backfill_top_spenders(
    ledger: DataFrame,
    registry: DataFrame,
    report_dates: Sequence[date],
    periods: Sequence[int] = BOTH_PERIODS,
    category: str = MEDICAL_CLAIMS,
    k: int = 10,
) -> DataFrame:
    """Recompute the rankings as of each report date, with each name's rank in the previous report.

    Unlike a current report, a backfilled one excludes rows after its report date. The ledger is
    scanned once for all dates.
    """
    dates = sorted(set(report_dates))
    filtered = filter_trailing_period(ledger, max(periods), dates[0]).filter(
        F.col("data_ref") <= dates[-1]
    )
    daily_totals = sum_by_name(
        filter_by_category(filtered, category),
        registry,
        ["data_ref"],
        total="vl_saldo_final",
    )
    report_keys = ["report_no", "as_of", "n_months"]
    period_start = F.add_months("as_of", -F.col("n_months"))
    # A name has at most one row per day. Partition by name to aggregate without another shuffle.
    totals = (
        spread(daily_totals, "name_key")
        .select("*", F.posexplode(F.lit(dates)).alias("report_no", "as_of"))
        .withColumn("n_months", F.explode(F.lit(sorted(set(periods)))))
        .filter(F.col("data_ref").between(period_start, F.col("as_of")))
        .groupBy("name_key", *report_keys)
        .agg(F.min("operadora").alias("operadora"), F.sum("total").alias("total"))
    )
    window = Window.partitionBy("n_months", "name_key").orderBy("report_no")
    previous_rank = (
        F.max("place").over(window.rangeBetween(-1, -1)).alias("previous_place")
    )
    ranked = top_k(totals, "total", k, ["operadora"], within=report_keys)
    return ranked.select(
        "as_of", "n_months", "place", "operadora", "total", previous_rank
    )


def top_spender_lines(
    ledger: DataFrame,
    registry: DataFrame,
    as_of: date,
    n_months: int = YEAR_MONTHS,
    category: str = MEDICAL_CLAIMS,
    k: int = 10,
) -> DataFrame:
    """Return the ledger rows that contribute to the `top_spender_totals` ranking, for auditing."""
    filtered = filter_by_category(
        filter_trailing_period(ledger, n_months, as_of), category
    )
    ranked = top_k(
        sum_by_name(filtered, registry, total="vl_saldo_final"),
        "total",
        k,
        ["operadora"],
    )
    # Broadcast only the top k names, since the number of insurers sharing a name is unbounded.
    top_insurers = (
        select_insurer_names(registry)
        .join(F.broadcast(ranked), _name_key().eqNullSafe(F.col("name_key")))
        .select("place", "operadora", "reg_ans", "razao_social")
    )
    lines = lookup_join(
        filtered, materialize(top_insurers, "ranked-insurers"), ["reg_ans"]
    )
    return lines.select(
        *top_insurers.columns, "descricao", "data_ref", "vl_saldo_final"
    )


def category_totals(
    ledger: DataFrame, registry: DataFrame, category: str = MEDICAL_CLAIMS
) -> DataFrame:
    """Return the row count and closing balance ``total`` per name and statement date."""
    filtered = filter_by_category(ledger, category).filter(
        F.col("data_ref").isNotNull()
    )
    totals = sum_by_name(
        filtered, registry, ["data_ref"], n_rows=F.lit(1), total="vl_saldo_final"
    )
    return totals.select("operadora", "data_ref", "n_rows", "total")
