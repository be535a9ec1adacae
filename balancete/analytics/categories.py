"""Account description analysis: frequencies, misspellings and per-category statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.analytics.measures import (
    account_category,
    compute_control_totals,
    filter_with_description_and_date,
    statement_quarter,
)
from balancete.functions.numbers import AMOUNT_TYPE
from balancete.functions.text import clean_text, comparison_key
from balancete.operators.aggregates import count_by, sum_by
from balancete.operators.components import label_components
from balancete.operators.filters import filter_without_pushdown
from balancete.operators.joins import lookup_join
from balancete.operators.ranking import compute_running_totals, value_at_percentile
from balancete.operators.similarity import find_one_edit_links
from balancete.schemas import MEDICAL_CLAIMS
from balancete.scratch import materialize

# Below this magnitude an amount has at most 15 digits, so it round-trips through a double.
_EXACT_AS_DOUBLE = 1e13


def count_frequent_descriptions(
    records: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Count cleaned, upper-cased descriptions with a relative frequency of at least ``min_share``.

    Records are pre-aggregated by raw description, so each distinct value is cleaned only once.
    """
    non_null = records.filter(F.col("descricao").isNotNull())
    category = F.upper(clean_text(F.col("descricao"))).alias("category")
    counts = sum_by(count_by(non_null, ["descricao"]), [category], n_records="n_rows")
    n_non_null = records.agg(F.count("descricao")).scalar()
    return counts.filter(F.col("n_records") / n_non_null >= min_share)


def find_category_near_matches(
    ledger: DataFrame, category: str = MEDICAL_CLAIMS, max_edits: int = 3
) -> DataFrame:
    """Find inexact matches within ``max_edits`` of the category, which the reports exclude."""
    target = comparison_key(F.lit(category))
    has_min_length = F.octet_length("descricao") >= F.length(target) - max_edits
    candidates = filter_without_pushdown(
        ledger.filter(has_min_length).withColumn("category", account_category()),
        (F.col("category") != target)
        & (F.length("category") <= F.length(target) + max_edits),
    )
    # Compute the edit distance after aggregating, once per description instead of once per row.
    n_edits = F.levenshtein("category", target, max_edits).alias("n_edits")
    totals = compute_control_totals(candidates, "category")
    with_distance = totals.select("category", n_edits, "n_rows", "n_insurers", "total")
    return filter_without_pushdown(with_distance, F.col("n_edits") > 0)


def cluster_descriptions(ledger: DataFrame) -> DataFrame:
    """Cluster categories connected by single edits, labelled by the most frequent spelling."""
    counts = count_by(ledger.filter(F.col("descricao").isNotNull()), ["descricao"])
    categories = sum_by(counts, [account_category()], n_rows="n_rows")
    # Materialize so the non-deterministic IDs stay stable downstream.
    categories = materialize(
        categories.withColumn("node", F.monotonically_increasing_id()), "categories"
    )
    edges = find_one_edit_links(
        categories.select("node", F.col("category").alias("text"))
    )
    members = label_components(categories, edges)

    most_frequent = F.min(F.struct(-F.col("n_rows"), "category"))["category"]
    clusters = members.groupBy("component").agg(
        most_frequent.alias("family_name"), F.count("*").alias("family_size")
    )
    labelled = lookup_join(members, materialize(clusters, "families"), ["component"])
    return labelled.select("category", "n_rows", "family_name", "family_size")


def insurer_sketches(ledger: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch (``insurers``) of distinct insurers per category and quarter.

    At the default precision a sketch takes at most 16 KiB, with a typical error under 1%.
    """
    return (
        filter_with_description_and_date(ledger)
        .groupBy(account_category(), statement_quarter())
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("reg_ans", precision).alias("insurers"),
        )
    )


def estimate_distinct_insurers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct insurers per category, both by quarter and across all input quarters.

    The overall row has a null ``quarter_start``. Filter ``sketches`` first to change the period.
    """
    overall = sketches.groupBy("category").agg(
        F.sum("n_rows").alias("n_rows"), F.hll_union_agg("insurers").alias("insurers")
    )
    return sketches.unionByName(overall, allowMissingColumns=True).select(
        "category",
        "quarter_start",
        "n_rows",
        F.hll_sketch_estimate("insurers").alias("n_insurers"),
    )


def estimate_balance_quantiles(
    ledger: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 2000
) -> DataFrame:
    """Estimate closing balance quantiles (``p50``, ``p90``, etc.) per category and quarter.

    Each estimate is an actual balance from the group, with a relative rank error of at most about
    ``1 / accuracy``. The sketch stores doubles, so the rare groups whose quantiles would lose
    precision fall back to an exact computation.
    """
    keys = ["category", "quarter_start"]
    aliases = [f"p{pct}" for pct in percentiles]
    balances = filter_with_description_and_date(ledger).select(
        account_category(),
        statement_quarter(),
        F.col("vl_saldo_final").alias("balance"),
    )
    fractions = [pct / 100 for pct in percentiles]
    approx = balances.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.percentile_approx(F.col("balance").cast("double"), fractions, accuracy).alias(
            "quantiles"
        ),
    )
    approx = materialize(approx, "quantiles")

    fits_in_double = F.forall(
        "quantiles", lambda quantile: F.abs(quantile) < _EXACT_AS_DOUBLE
    )
    approx_cols = [
        F.col("quantiles")[i].cast(AMOUNT_TYPE).alias(name)
        for i, name in enumerate(aliases)
    ]
    estimates = approx.filter(fits_in_double).select(*keys, "n_rows", *approx_cols)
    fallback_groups = approx.filter(~fits_in_double).select(*keys)
    if fallback_groups.isEmpty():
        return estimates

    exact_cols = [
        value_at_percentile("balance", pct).alias(f"p{pct}") for pct in percentiles
    ]
    ranked = compute_running_totals(
        lookup_join(balances, fallback_groups, keys, "left_semi"),
        keys,
        "balance",
        n=F.lit(1),
    )
    return estimates.unionByName(
        ranked.groupBy(*keys).agg(F.sum("n").alias("n_rows"), *exact_cols)
    )
