"""Entity resolution for insurers, using exact and fuzzy name matching."""

from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.analytics.measures import movement
from balancete.analytics.rankings import BOTH_PERIODS, explode_by_period
from balancete.functions.dates import in_years
from balancete.functions.numbers import null_to_zero
from balancete.functions.text import blank_to_null, comparison_key, trigrams
from balancete.operators.aggregates import count_by, sum_by
from balancete.operators.components import label_components
from balancete.operators.filters import filter_by_category
from balancete.operators.joins import lookup_join
from balancete.operators.partitioning import spread
from balancete.operators.ranking import top_k
from balancete.operators.similarity import find_similar_sets
from balancete.schemas import MEDICAL_CLAIMS
from balancete.scratch import materialize


def find_name_collisions(registry: DataFrame) -> DataFrame:
    """List the insurers that the rankings merge because they share a legal name or have none."""
    # Keys are upper case, so the lower-case null sentinel can't collide with a real name.
    name_key = F.coalesce(comparison_key(F.col("razao_social")), F.lit("no name"))
    insurers = registry.select(
        "registro_ans", "razao_social", name_key.alias("name_key")
    )
    shared_names = (
        insurers.groupBy("name_key")
        .agg(
            F.min("registro_ans").alias("group_id"),
            F.count("*").alias("n_insurers"),
            F.count_distinct("razao_social").alias("n_spellings"),
        )
        .filter(F.col("n_insurers") > 1)
    )
    return lookup_join(insurers, materialize(shared_names, "names"), ["name_key"]).drop(
        "name_key"
    )


def find_similar_names(
    registry: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find all pairs of insurers whose names differ but meet the trigram similarity threshold.

    Matching ignores case and accents. Names are deduplicated first, so each is compared only once.
    """
    insurers = registry.select(
        "registro_ans", comparison_key(F.col("razao_social")).alias("name")
    )
    names = insurers.groupBy("name").agg(F.min("registro_ans").alias("node"))
    names = materialize(names.filter(F.length("name") >= 3), "names")
    trigram_sets = spread(names, "node").select(
        "node", trigrams(F.col("name")).alias("tokens")
    )
    pairs = find_similar_sets(trigram_sets, threshold)

    insurer_nodes = lookup_join(insurers, names, ["name"])
    left = insurer_nodes.select("node", F.col("registro_ans").alias("one_id"))
    right = left.toDF("other", "other_id")
    return (
        pairs.join(left, "node")
        .join(right, "other")
        .select(
            F.least("one_id", "other_id").alias("left_id"),
            F.greatest("one_id", "other_id").alias("right_id"),
            "similarity",
        )
    )


def build_company_groups(insurers: DataFrame) -> DataFrame:
    """Group insurers (``node``) into connected components linked by shared names.

    ``component`` is the smallest key in the group. ``insurers`` has one row per ``registro_ans``
    with ``razao_social`` and ``nome_fantasia``. Legal names and trade names are matched separately,
    and blank names are ignored.
    """
    insurers = insurers.select(
        F.col("registro_ans").alias("node"),
        F.array(_name_key("razao_social"), _name_key("nome_fantasia")).alias("names"),
    )
    insurers = materialize(insurers, "insurers")
    names = insurers.select(
        "node", F.posexplode("names").alias("kind", "name")
    ).dropna()
    shared_names = (
        names.groupBy("kind", "name")
        .agg(F.min("node").alias("other"), F.count("*").alias("n_insurers"))
        .filter(F.col("n_insurers") > 1)
    )
    edges = lookup_join(names, materialize(shared_names, "names"), ["kind", "name"])
    return label_components(insurers.select("node"), edges)


def summarize_insurer_groups(
    insurers: DataFrame, ledger: DataFrame, year: int, category: str = MEDICAL_CLAIMS
) -> DataFrame:
    """Return each insurer's group from `build_company_groups`, with the group's size and spend."""
    filtered = filter_by_category(
        ledger.filter(in_years(F.col("data_ref"), [year])), category
    )
    insurer_spend = sum_by(filtered, [F.col("reg_ans").alias("node")], spend=movement())
    members = build_company_groups(insurers)
    groups = (
        members.join(insurer_spend, "node", "left")
        .groupBy("component")
        .agg(
            F.count("*").alias("group_size"),
            null_to_zero(F.sum("spend")).alias("group_spend"),
        )
    )
    return lookup_join(members, materialize(groups, "groups"), ["component"]).select(
        F.col("node").alias("registro_ans"),
        F.col("component").alias("group_id"),
        "group_size",
        "group_spend",
    )


def top_spenders_by_group(
    insurers: DataFrame,
    ledger: DataFrame,
    as_of: date,
    periods: Sequence[int] = BOTH_PERIODS,
    category: str = MEDICAL_CLAIMS,
    k: int = 10,
) -> DataFrame:
    """Rank `build_company_groups` groups by closing balance, named after the lowest-key member."""
    insurers = materialize(insurers, "insurers")
    members = build_company_groups(insurers).toDF("reg_ans", "group_id")
    exploded = explode_by_period(ledger, as_of, periods, category)
    per_insurer = sum_by(exploded, ["n_months", "reg_ans"], total="vl_saldo_final")
    totals = sum_by(
        per_insurer.join(members, "reg_ans"), ["n_months", "group_id"], total="total"
    )

    # Safe to broadcast: there are at most k groups per period.
    ranked = F.broadcast(top_k(totals, "total", k, ["group_id"], within=["n_months"]))
    sizes = F.broadcast(
        count_by(members.join(ranked, "group_id"), ranked.columns, "group_size")
    )
    names = insurers.select("registro_ans", "razao_social").toDF(
        "group_id", "operadora"
    )
    return names.join(sizes, "group_id").select(
        "n_months", "place", "group_id", "operadora", "group_size", "total"
    )


def _name_key(col_name: str) -> Column:
    return blank_to_null(comparison_key(F.col(col_name)))
