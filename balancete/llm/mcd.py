"""Per-group minimum covariance determinant (MCD) estimation using DataFrame operations.

The MCD estimate is the mean and covariance of the fixed-size subset of a group's vectors with the
smallest covariance determinant. It is found by concentration steps (Rousseeuw and Van Driessen,
Technometrics 1999): refitting to the vectors nearest an estimate never increases the determinant.

Each step is one aggregation over all vectors. It sums their moments in narrow bins of Mahalanobis
distance, producing a few hundred rows per group regardless of group size, then accumulates bins in
order of distance until the support fraction is reached. No group is sorted, sampled or collected
into a single task.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancete.llm.tables import materialize
from balancete.operators.joins import lookup_join

_RANDOM_STARTS = 7
_TRIAL_STEPS = 2
_BINS_PER_DOUBLING = 16
_REWEIGHTING_LEVEL = 0.975


def fit_mcd(
    vectors: DataFrame,
    noise_std: Sequence[float],
    *,
    support: float = 0.5,
    tolerance: float = 0.01,
    max_steps: int = 20,
) -> DataFrame:
    """Estimate the robust location and scatter of ``vector`` for each non-null ``cohort``.

    Returns ``cohort``, its vector count ``n``, its ``centre`` and its ``precision`` (the inverse
    covariance in row-major order). ``noise_std`` holds per-coordinate standard deviations that
    regularize the covariance diagonal, so mostly constant coordinates still have a nonzero scale.

    Trial steps are initialized from the medians and from several small subsets. Only each cohort's
    best candidate is refined, until no log-determinant decreases by more than ``tolerance``. It is
    then refitted to all inliers, as the nearest ``support`` fraction underestimates the scatter.
    """
    p = len(noise_std)
    estimates = materialize(_initialize_estimates(vectors, noise_std), "mcd")
    rank = F.row_number().over(Window.partitionBy("cohort").orderBy("log_det", "start"))
    for step in range(1, _TRIAL_STEPS + max_steps + 1):
        estimates = _run_concentration_step(vectors, estimates, noise_std, support)
        if step == _TRIAL_STEPS:
            estimates = (
                estimates.withColumn("place", rank).filter("place = 1").drop("place")
            )
        estimates = materialize(estimates, "mcd")
        if (
            step >= _TRIAL_STEPS
            and estimates.filter(F.col("gain") > tolerance).isEmpty()
        ):
            break

    consistency_factor = F.greatest(
        F.col("reach") / chi_square_quantile(support, p), F.lit(1.0)
    )
    threshold = consistency_factor * chi_square_quantile(_REWEIGHTING_LEVEL, p)
    inliers = join_estimates(vectors, estimates).filter(
        squared_distance(p) <= threshold
    )
    moment_sums = inliers.groupBy("cohort", "n").agg(*_sum_terms(_moment_terms(p)))
    return materialize(
        _estimate_from_moments(moment_sums, noise_std).select(
            "cohort", "n", "centre", "precision"
        ),
        "mcd",
    )


def join_estimates(
    vectors: DataFrame, estimates: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join vectors to estimates on ``cohort``, broadcasting the estimates if they are small enough."""
    return lookup_join(vectors, estimates, ["cohort"], how)


def squared_distance(p: int) -> Column:
    """Return the squared Mahalanobis distance of a ``vector`` from a ``centre``."""
    deviations = [f"(vector[{i}] - centre[{i}])" for i in range(p)]
    terms = [
        f"{1 + (i != j)} * precision[{i * p + j}] * {deviations[i]} * {deviations[j]}"
        for i, j in _upper_triangle_indices(p)
    ]
    return F.expr(" + ".join(terms))


def chi_square_quantile(level: float, p: int) -> float:
    """Approximate the chi-square quantile with ``p`` degrees of freedom (Wilson-Hilferty)."""
    variance = 2 / (9 * p)
    return p * (1 - variance + NormalDist().inv_cdf(level) * variance**0.5) ** 3


def _initialize_estimates(vectors: DataFrame, noise_std: Sequence[float]) -> DataFrame:
    """Initialize estimates from each cohort's medians and hash-based samples of ``p + 1`` vectors."""
    p = len(noise_std)
    medians = F.array(
        *(F.expr(f"percentile_approx(vector[{i}], 0.5, 200)") for i in range(p))
    )
    precision = F.lit(
        [(i == j) / noise_std[i] ** 2 for i in range(p) for j in range(p)]
    )
    median_estimates = (
        vectors.groupBy("cohort")
        .agg(medians.alias("centre"))
        .withColumns(
            {"start": F.lit(0), "precision": precision, "log_det": F.lit(float("inf"))}
        )
    )
    sampled_vectors = (
        vectors.withColumn(
            "start", F.explode(F.sequence(F.lit(1), F.lit(_RANDOM_STARTS)))
        )
        .withColumn("lot", F.xxhash64("start", "vector"))
        .groupBy("cohort", "start", F.pmod("lot", F.lit(p + 1)))
        .agg(
            F.array(*(F.expr(f"min_by(vector[{i}], lot)") for i in range(p))).alias(
                "vector"
            )
        )
    )
    moment_sums = sampled_vectors.groupBy("cohort", "start").agg(
        *_sum_terms(_moment_terms(p))
    )
    return median_estimates.unionByName(_estimate_from_moments(moment_sums, noise_std))


def _run_concentration_step(
    vectors: DataFrame, estimates: DataFrame, noise_std: Sequence[float], support: float
) -> DataFrame:
    moments = _moment_terms(len(noise_std))
    distance = F.col("distance")
    group_keys = ["cohort", "start", "before"]
    distance_bins = (
        join_estimates(vectors, estimates.withColumnRenamed("log_det", "before"))
        .withColumn("distance", squared_distance(len(noise_std)))
        .groupBy(
            *group_keys,
            F.floor(F.log2(distance + 0.01) * _BINS_PER_DOUBLING).alias("shell"),
        )
        .agg(F.max(distance).alias("reach"), *_sum_terms(moments))
    )
    group_window = Window.partitionBy(group_keys)
    preceding_count = F.sum("mass").over(group_window.orderBy("shell")) - F.col("mass")
    # The bin that crosses the support threshold gets a fractional weight.
    bin_weight = F.least(
        (F.col("n") * support - preceding_count) / F.col("mass"), F.lit(1.0)
    )
    moment_sums = (
        distance_bins.withColumn("n", F.sum("mass").over(group_window))
        .withColumn("share", bin_weight)
        .filter("share > 0")
        .groupBy(*group_keys, "n")
        .agg(
            F.max("reach").alias("reach"),
            *_sum_terms({name: f"share * {name}" for name in moments}),
        )
    )
    return (
        _estimate_from_moments(moment_sums, noise_std)
        .withColumn("gain", F.expr("before - log_det"))
        .drop("before")
    )


def _estimate_from_moments(
    moment_sums: DataFrame, noise_std: Sequence[float]
) -> DataFrame:
    """Compute ``centre``, ``precision`` and ``log_det`` from moment sums using the sweep operator."""
    p = len(noise_std)

    def build_covariance_sql(i: int, j: int) -> str:
        covariance = f"x{min(i, j)}_{max(i, j)} / mass - (x{i} / mass) * (x{j} / mass)"
        return f"{covariance} + {noise_std[i] ** 2!r}D" if i == j else covariance

    matrix = ", ".join(build_covariance_sql(i, j) for i in range(p) for j in range(p))
    pivot = f"s.m[k * {p + 1}]"
    cell_update_sql = f"""
        CASE WHEN at = k * {p + 1} THEN -1 / x
             WHEN at DIV {p} = k OR at % {p} = k THEN x / {pivot}
             ELSE x - s.m[at - at % {p} + k] * s.m[k * {p} + at % {p}] / {pivot} END"""
    sweep_sql = f"""
        aggregate(
            sequence(0, {p - 1}),
            named_struct('m', array({matrix}), 'log_det', 0D),
            (s, k) -> named_struct(
                'm', transform(s.m, (x, at) -> {cell_update_sql}),
                'log_det', s.log_det + ln({pivot})))"""
    estimate_columns = {
        "centre": F.array(*(F.expr(f"x{i} / mass") for i in range(p))),
        "precision": F.expr("transform(swept.m, x -> -x)"),
        "log_det": F.col("swept.log_det"),
    }
    return (
        moment_sums.withColumn("swept", F.expr(sweep_sql))
        .withColumns(estimate_columns)
        .drop("swept", *_moment_terms(p))
    )


def _moment_terms(p: int) -> dict[str, str]:
    first_moments = {f"x{i}": f"vector[{i}]" for i in range(p)}
    second_moments = {
        f"x{i}_{j}": f"vector[{i}] * vector[{j}]" for i, j in _upper_triangle_indices(p)
    }
    return {"mass": "1"} | first_moments | second_moments


def _sum_terms(terms: dict[str, str]) -> list[Column]:
    return [F.expr(f"sum({term}) AS {name}") for name, term in terms.items()]


def _upper_triangle_indices(p: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(p) for j in range(i, p)]
