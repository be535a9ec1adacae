"""Predict an account's group (the first two characters of its code) from its description.

Descriptions seen in training get their most frequent group. Unseen descriptions are classified by
weighted voting: each word votes for its most frequent group, weighted by how reliably it predicts
that group. If no word is known, the majority class is used. Training and prediction both run on
distinct descriptions, and the predictions are then joined back to the records.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.functions.numbers import ratio
from balancete.functions.text import blank_to_null, clean_text
from balancete.operators.aggregates import count_by, sum_by
from balancete.operators.joins import lookup_join
from balancete.schemas import RECORD_ID
from balancete.scratch import materialize

# Reliability is raised to this power so that one predictive word outweighs several ambiguous ones.
_VOTE_EXPONENT = 4


@dataclass(frozen=True)
class Classification:
    """Classifier output: ``predictions`` (one row per held-out record), ``accuracy`` (one row)."""

    predictions: DataFrame
    accuracy: DataFrame


def classify_accounts(records: DataFrame, train_filter: Column) -> Classification:
    """Train on labelled records matching ``train_filter``, and predict the group of all others."""
    group = F.left(blank_to_null(F.col("cd_conta")), F.lit(2))
    labelled = records.select(
        *RECORD_ID,
        # Null-safe join key: the prefix distinguishes every real description from a null one.
        F.coalesce(F.concat(F.lit(":"), "descricao"), F.lit("")).alias("text"),
        group.alias("account_group"),
        (group.isNotNull() & train_filter.eqNullSafe(True)).alias("is_training"),
    )
    counts = materialize(
        count_by(labelled, ["text", "account_group", "is_training"]), "labels"
    )
    held_out = counts.filter(~F.col("is_training"))
    text_predictions = _predict(
        counts.filter("is_training"), held_out.select("text").distinct()
    )
    text_predictions = materialize(text_predictions, "answers")

    predictions = lookup_join(
        labelled.filter(~F.col("is_training")), text_predictions, ["text"]
    )
    is_correct = F.col("predicted_group") == F.col("account_group")
    n_correct = F.sum(F.when(is_correct, F.col("n_rows")).otherwise(0))
    accuracy = (
        held_out.filter(F.col("account_group").isNotNull())
        .join(text_predictions, "text")
        .agg(
            F.sum("n_rows").alias("n_records"),
            ratio(n_correct, F.sum("n_rows")).alias("accuracy"),
        )
    )
    return Classification(
        predictions.select(*RECORD_ID, "account_group", "predicted_group"), accuracy
    )


def _predict(training: DataFrame, texts: DataFrame) -> DataFrame:
    group_by_text = training.groupBy("text").agg(
        _top_weighted_group("n_rows").alias("remembered")
    )
    joined = texts.join(group_by_text, "text", "left")

    unmatched_text_words = joined.filter(F.col("remembered").isNull()).select(
        "text", _words()
    )
    votes = lookup_join(
        unmatched_text_words,
        materialize(_compute_word_votes(training), "word-votes"),
        ["word"],
    )
    vote_results = (
        sum_by(votes, ["text", "account_group"], vote="vote")
        .groupBy("text")
        .agg(_top_weighted_group("vote").alias("voted"))
    )
    majority_class = sum_by(training, ["account_group"], n_rows="n_rows").agg(
        _top_weighted_group("n_rows")
    )
    prediction = F.coalesce("remembered", "voted", majority_class.scalar())
    return joined.join(vote_results, "text", "left").select(
        "text", prediction.alias("predicted_group")
    )


def _compute_word_votes(training: DataFrame) -> DataFrame:
    """Return each word's most frequent group and ``vote``, a decimal so sums are deterministic."""
    words = training.select(_words(), "account_group", "n_rows")
    reliability = F.max("n_rows") / (F.sum("n_rows") + 1)
    return (
        sum_by(words, ["word", "account_group"], n_rows="n_rows")
        .groupBy("word")
        .agg(
            _top_weighted_group("n_rows").alias("account_group"),
            (reliability**_VOTE_EXPONENT).cast("decimal(8,7)").alias("vote"),
        )
    )


def _words() -> Column:
    words = F.regexp_extract_all(F.upper(clean_text(F.col("text"))), F.lit(r"\w+"), 0)
    return F.explode(F.array_distinct(words)).alias("word")


def _top_weighted_group(weight_column: str) -> Column:
    """Aggregate to the group with the highest weight, breaking ties by the smallest group code."""
    return F.min(F.struct(-F.col(weight_column), "account_group"))["account_group"]
