"""Impute an insurer's unreported quarters from its size and the market trend.

Log spend is fitted by least squares with two-way fixed effects for insurer and quarter. Given the
quarter effects, an insurer's effect is its mean residual, so it drops out of the normal equations.
These then depend only on sums per pattern of observed quarters, which Spark aggregates into a small
square matrix with one row per quarter.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.analytics.measures import quarterly_spend
from balancete.functions.dates import in_years, quarter_from_number, quarter_number
from balancete.schemas import MEDICAL_CLAIMS
from balancete.scratch import materialize


def fill_missing_quarters(
    ledger: DataFrame, years: Sequence[int], category: str = MEDICAL_CLAIMS
) -> DataFrame:
    """Return an ``estimate`` for each insurer and quarter in ``years`` with no positive spend.

    Quarters that are not transitively connected to the insurer's observed quarters are omitted,
    since the model cannot identify their spend.
    """
    first_quarter = years[0] * 4
    n_quarters = (years[-1] - years[0] + 1) * 4
    spends = quarterly_spend(
        ledger.filter(in_years(F.col("data_ref"), years)), category
    )
    observation = F.struct(
        (quarter_number(F.col("quarter_start")) - first_quarter).alias("quarter"),
        F.log("spend").alias("log_spend"),
    )
    insurers = materialize(
        spends.filter(F.col("spend") > 0)
        .groupBy("reg_ans")
        .agg(
            F.sort_array(F.collect_list(observation)).alias("cells"),
            F.avg(F.log("spend")).alias("mean"),
        )
        .withColumn("observed", F.col("cells.quarter")),
        "observed-spend",
    )
    effects, components = _estimate_quarter_effects(insurers, n_quarters)

    effect = F.lit(effects)
    component = F.lit(components)
    quarter = F.col("quarter")
    mean_observed_effect = _array_mean(F.transform("observed", lambda q: effect[q]))
    return (
        insurers.withColumn("size_effect", F.col("mean") - mean_observed_effect)
        .withColumn(
            "quarter",
            F.explode(F.array_except(F.lit([*range(n_quarters)]), "observed")),
        )
        .filter(component[quarter] == component[F.col("observed")[0]])
        .select(
            "reg_ans",
            quarter_from_number(quarter + first_quarter).alias("quarter_start"),
            F.exp(F.col("size_effect") + effect[quarter]).alias("estimate"),
            F.size("observed").alias("n_observed"),
        )
    )


def _array_mean(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x) / F.size(values)


def _estimate_quarter_effects(
    insurers: DataFrame, n_quarters: int
) -> tuple[list[float], list[int]]:
    """Return each quarter's fixed effect and connected component label."""
    terms = (
        insurers.select("observed", "mean", F.inline("cells"))
        .groupBy("observed", "quarter")
        .agg(
            F.count("*").alias("n"),
            F.sum(F.col("log_spend") - F.col("mean")).alias("deviation"),
        )
        .withColumn("other", F.explode("observed"))
        .groupBy("quarter", "other")
        .agg(
            F.sum(F.col("n") / F.size("observed")).alias("weight"),
            F.sum("deviation").alias("deviation"),
        )
        .collect()
    )
    weights = np.zeros((n_quarters, n_quarters))
    deviations = np.zeros(n_quarters)
    for term in terms:
        weights[term.quarter, term.other] = term.weight
        if term.quarter == term.other:
            deviations[term.quarter] = term.deviation

    adjacency = (weights > 0) | np.eye(n_quarters, dtype=bool)
    reachability = np.linalg.matrix_power(adjacency, n_quarters)
    # Effects are only identified up to a constant per component; the last term fixes it at zero.
    normal_matrix = np.diag(weights.sum(axis=1)) - weights + reachability
    return (
        np.linalg.solve(normal_matrix, deviations).tolist(),
        reachability.argmax(axis=1).tolist(),
    )
