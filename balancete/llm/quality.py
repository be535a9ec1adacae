"""Filter out documents whose text statistics are outliers for their language and source."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.llm.mcd import (
    join_estimates,
    chi_square_quantile,
    fit_mcd,
    squared_distance,
)
from balancete.llm.tables import ROW_KEY, drop_rows_by_key, row_key, materialize
from balancete.llm.text_statistics import text_statistics
from balancete.operators.joins import lookup_join


class Feature(NamedTuple):
    """A transformed statistic and its noise floor: variation that never indicates low quality."""

    expression: str
    noise: float


# Log and square-root transforms stabilize the variance of lengths and small proportions.
FEATURES = (
    Feature("ln(word_chars / n_words)", 0.10),
    Feature("sqrt(n_symbols / word_chars)", 0.03),
    Feature("sqrt(n_capitals / word_chars)", 0.06),
    Feature("sqrt(n_nonletters / word_chars)", 0.06),
    Feature("sqrt(n_dup_lines / n_lines)", 0.15),
    Feature("sqrt(n_repeat_words / n_words)", 0.15),
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SIGNIFICANCE = 1e-6
MIN_COHORT_SIZE = 50

_CONTENT_COLUMNS = ("text", "lang", "source")
_CORPUS_COHORT_ID = 0


def evaluate_quality(
    docs: DataFrame,
    significance: float = SIGNIFICANCE,
    min_cohort_size: int = MIN_COHORT_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, `text_statistics`, ``base_failed``, ``kept`` and ``distance``.

    A text fails the base checks if it is null, empty, too short or too repetitive. All other texts
    are used to fit robust estimates per ``lang`` and ``source``, with null treated as its own group.
    A text is rejected if its Mahalanobis ``distance`` is above the threshold that normally
    distributed features would exceed with probability ``significance``.

    Feature vectors are deduplicated before fitting, so heavy duplication cannot skew an estimate.
    Duplicate rows are preserved in the output and get the same result. A source with fewer than
    ``min_cohort_size`` distinct vectors falls back to its language, then to the whole corpus. If
    that is also too small, its texts have a null distance and are not rejected as outliers.
    """
    return _compute_quality_results(docs, significance, min_cohort_size).drop(*ROW_KEY)


def filter_by_quality(
    docs: DataFrame,
    significance: float = SIGNIFICANCE,
    min_cohort_size: int = MIN_COHORT_SIZE,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their columns."""
    rejected_keys = (
        _compute_quality_results(docs, significance, min_cohort_size)
        .filter("NOT kept")
        .select(ROW_KEY)
    )
    return drop_rows_by_key(
        docs, materialize(rejected_keys.distinct(), "rejected"), _CONTENT_COLUMNS
    )


def _compute_quality_results(
    docs: DataFrame, significance: float, min_cohort_size: int
) -> DataFrame:
    counts = text_statistics(docs["text"]).alias("counts")
    doc_stats = materialize(
        docs.select("doc_id", *row_key(docs, _CONTENT_COLUMNS), _cohort_ids(), counts),
        "counts",
    )
    stat_names = doc_stats.schema["counts"].dataType.names
    failure_condition = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    feature_vector = F.array(*(F.expr(feature.expression) for feature in FEATURES))
    doc_features = (
        doc_stats.select("doc_id", *ROW_KEY, "cohorts", "counts.*")
        .withColumn("base_failed", F.expr(failure_condition))
        .withColumn("vector", F.when(~F.col("base_failed"), feature_vector))
    )
    valid_docs = doc_features.filter("NOT base_failed")
    cohort_vectors = valid_docs.select(F.explode("cohorts").alias("cohort"), "vector")
    cohort_vectors = materialize(cohort_vectors.distinct(), "vectors")
    cohort_mapping = materialize(
        _select_narrowest_cohorts(valid_docs, cohort_vectors, min_cohort_size),
        "cohorts",
    )
    training_vectors = lookup_join(
        cohort_vectors, cohort_mapping.select("cohort"), ["cohort"], "left_semi"
    )
    estimates = fit_mcd(
        materialize(training_vectors, "vectors"),
        [feature.noise for feature in FEATURES],
    )

    with_cohort = lookup_join(
        doc_features.withColumn("own", F.col("cohorts")[0]),
        cohort_mapping,
        ["own"],
        "left",
    )
    distance_sq = squared_distance(len(FEATURES))
    is_outlier = F.coalesce(distance_sq, F.lit(0)) > chi_square_quantile(
        1 - significance, len(FEATURES)
    )
    return join_estimates(with_cohort, estimates, "left").select(
        "doc_id",
        *ROW_KEY,
        *stat_names,
        "base_failed",
        (~F.col("base_failed") & ~is_outlier).alias("kept"),
        F.round(F.sqrt(F.abs(distance_sq)), 2).alias("distance"),
    )


def _cohort_ids() -> Column:
    """Return a row's cohort ids at three levels: language and source, language, and corpus."""
    language_id = F.xxhash64("lang", F.isnull("lang"))
    source_id = F.xxhash64(language_id, "source", F.isnull("source"))
    return F.array(source_id, language_id, F.lit(_CORPUS_COHORT_ID)).alias("cohorts")


def _select_narrowest_cohorts(
    docs: DataFrame, cohort_vectors: DataFrame, min_cohort_size: int
) -> DataFrame:
    """Map each source's ``own`` cohort to its most specific cohort with enough distinct vectors."""
    sources = docs.select("cohorts").distinct()
    candidates = sources.select(
        F.col("cohorts")[0].alias("own"),
        F.posexplode("cohorts").alias("level", "cohort"),
    )
    eligible_cohorts = (
        cohort_vectors.groupBy("cohort")
        .count()
        .filter(F.col("count") >= min_cohort_size)
    )
    narrowest = F.min_by("cohort", "level").alias("cohort")
    return (
        candidates.join(eligible_cohorts, "cohort", "left_semi")
        .groupBy("own")
        .agg(narrowest)
    )
