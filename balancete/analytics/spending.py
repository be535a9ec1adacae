"""Distribution of category spend across insurers, segments and quarters."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancete.analytics.measures import (
    account_category,
    filter_with_description_and_date,
    movement,
    quarterly_spend,
    statement_quarter,
)
from balancete.functions.dates import in_years, quarter_number
from balancete.functions.numbers import null_to_zero, ratio
from balancete.functions.text import (
    blank_to_null,
    comparison_key,
    equals_ignore_case_and_accents,
)
from balancete.operators.aggregates import sum_by
from balancete.operators.filters import filter_by_category, filter_without_pushdown
from balancete.operators.joins import select_insurer_keys
from balancete.operators.ranking import exact_median, compute_running_totals
from balancete.operators.statements import get_accepted_statements
from balancete.schemas import MEDICAL_CLAIMS, PREMIUM_INCOME
from balancete.scratch import materialize


def spend_by_segment(
    ledger: DataFrame, insurers: DataFrame, year: int, category: str = MEDICAL_CLAIMS
) -> DataFrame:
    """Aggregate a year's spend by insurer type and state, with subtotals and a grand total.

    ``insurers`` has one row per ``registro_ans`` with its ``modalidade`` and ``uf``. ``breakdown``
    identifies each row's grouping set; rolled-up dimensions are null.
    """
    filtered = filter_by_category(
        ledger.filter(in_years(F.col("data_ref"), [year])), category
    )
    segments = insurers.select(
        F.col("registro_ans").alias("reg_ans"), _segment("modalidade"), _segment("uf")
    )
    breakdown = F.lit(["both", "modalidade", "uf", "all"])[F.grouping_id().cast("int")]
    return (
        sum_by(filtered, ["reg_ans"], spend=movement())
        .join(segments, "reg_ans")
        .cube("modalidade", "uf")
        .agg(
            breakdown.alias("breakdown"),
            F.count("*").alias("n_insurers"),
            F.sum("spend").alias("spend"),
        )
        .select("breakdown", "modalidade", "uf", "n_insurers", "spend")
    )


def _segment(col_name: str) -> Column:
    return F.coalesce(F.upper(blank_to_null(F.col(col_name))), F.lit("unknown")).alias(
        col_name
    )


def pivot_balances_by_quarter(ledger: DataFrame) -> DataFrame:
    """Pivot closing balances into columns ``q1`` to ``q4`` per insurer, category and year."""
    quarter_cols = {
        f"q{quarter}": F.when(F.quarter("data_ref") == quarter, F.col("vl_saldo_final"))
        for quarter in (1, 2, 3, 4)
    }
    keys = ["reg_ans", account_category(), F.year("data_ref").alias("ref_year")]
    return sum_by(filter_with_description_and_date(ledger), keys, **quarter_cols)


def compute_spend_growth(
    ledger: DataFrame, category: str = MEDICAL_CLAIMS
) -> DataFrame:
    """Compute each insurer's lagged spend, year-over-year growth and rolling four-quarter total.

    Lags use range frames over calendar quarters, so a missing quarter yields null.
    """
    window = Window.partitionBy("reg_ans").orderBy(
        quarter_number(F.col("quarter_start"))
    )
    year_ago = F.col("year_ago_spend")
    return (
        quarterly_spend(ledger, category)
        .select(
            "*",
            F.max("spend").over(window.rangeBetween(-1, -1)).alias("previous_spend"),
            F.max("spend").over(window.rangeBetween(-4, -4)).alias("year_ago_spend"),
        )
        .select(
            "*",
            F.when(year_ago > 0, ratio(F.col("spend") - year_ago, year_ago)).alias(
                "yearly_growth"
            ),
            F.sum("spend").over(window.rangeBetween(-3, 0)).alias("rolling_spend"),
            F.count("*")
            .over(window.rangeBetween(-3, 0))
            .cast("int")
            .alias("n_quarters"),
        )
    )


def compute_market_concentration(
    ledger: DataFrame, category: str = MEDICAL_CLAIMS
) -> DataFrame:
    """Compute quarterly market concentration among insurers with positive spend.

    ``top_ten_share`` sums the ten largest shares, ``hhi`` is the Herfindahl-Hirschman index (sum of
    squared shares), and ``n_for_80`` is the minimum number of insurers covering 80% of spend.
    """
    positive_spend = quarterly_spend(ledger, category).filter(F.col("spend") > 0)
    with_sort_key = positive_spend.withColumn("negated", -F.col("spend"))
    running_totals = compute_running_totals(
        with_sort_key, ["quarter_start"], "negated", n=F.lit(1), spend=F.col("spend")
    )

    # Each row represents n insurers tied on spend, so a cutoff may include only some of them.
    insurer_spend = -F.col("negated")
    n = F.col("n")
    n_ahead = F.col("n_below")
    share = ratio(insurer_spend, F.col("spend_total"))
    n_in_top_ten = F.greatest(F.lit(0), F.least(n, 10 - n_ahead))
    scaled_shortfall = F.col("spend_total") * 4 - F.col("spend_below") * 5
    n_needed = (
        F.call_function("div", scaled_shortfall - F.expr("0.01"), insurer_spend * 5) + 1
    )
    reaches_80 = (scaled_shortfall > 0) & (scaled_shortfall <= F.col("spend") * 5)
    return running_totals.groupBy("quarter_start").agg(
        F.sum(n).alias("n_insurers"),
        F.sum("spend").alias("total_spend"),
        F.least(F.sum(share * n_in_top_ten), F.lit(1.0)).alias("top_ten_share"),
        F.least(F.sum(share * share * n), F.lit(1.0)).alias("hhi"),
        F.min(F.when(reaches_80, n_ahead + n_needed)).alias("n_for_80"),
    )


def compute_claims_ratio(
    ledger: DataFrame,
    category: str = MEDICAL_CLAIMS,
    income_category: str = PREMIUM_INCOME,
) -> DataFrame:
    """Compute each insurer's yearly spend-to-income ratio, with that year's exact median ratio."""
    is_spend = equals_ignore_case_and_accents(F.col("descricao"), category)
    is_income = equals_ignore_case_and_accents(F.col("descricao"), income_category)
    yearly_totals = sum_by(
        ledger.filter(F.col("data_ref").isNotNull() & (is_spend | is_income)),
        ["reg_ans", F.year("data_ref").alias("ref_year")],
        spend=F.when(is_spend, movement()),
        income=F.when(is_income, movement()),
    )
    claims_ratio = F.when(F.col("income") > 0, ratio(F.col("spend"), F.col("income")))
    ratios = materialize(
        yearly_totals.withColumn("ratio", claims_ratio), "claims-ratios"
    )
    # There is one median per calendar year, so broadcasting them is safe.
    medians = exact_median(ratios, ["ref_year"], "ratio")
    return ratios.join(F.broadcast(medians), "ref_year", "left").select(
        *ratios.columns, F.col("median").alias("median_ratio")
    )


def compute_inactive_share(
    records: DataFrame, registry: DataFrame, category: str = MEDICAL_CLAIMS
) -> DataFrame:
    """Compute unregistered insurers' share of a delivery's category balance, per quarter."""
    # Cleaning never lengthens text, so shorter descriptions can be filtered out before parsing.
    has_min_length = F.octet_length("descricao") >= F.length(
        comparison_key(F.lit(category))
    )
    filtered = filter_without_pushdown(
        get_accepted_statements(records.filter(has_min_length), registry=None),
        equals_ignore_case_and_accents(F.col("descricao"), category)
        & F.col("data_ref").isNotNull(),
    )
    registered = select_insurer_keys(registry).withColumn("is_registered", F.lit(True))
    is_inactive = F.col("is_registered").isNull()
    return (
        sum_by(filtered, ["reg_ans", statement_quarter()], total="vl_saldo_final")
        .join(registered, "reg_ans", "left")
        .groupBy("quarter_start")
        .agg(
            F.count("*").alias("n_insurers"),
            F.count_if(is_inactive).alias("n_inactive"),
            F.sum("total").alias("total"),
            null_to_zero(F.sum(F.when(is_inactive, F.col("total")))).alias(
                "inactive_total"
            ),
        )
        .withColumn("share", ratio(F.col("inactive_total"), F.col("total")))
    )
