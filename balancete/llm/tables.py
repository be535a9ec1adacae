"""Helpers for materializing intermediate tables, building row keys and salting skewed joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.llm.tasks import get_shuffle_partitions
from balancete.operators.joins import mark_possible_matches
from balancete.scratch import new_scratch_path

ROW_KEY = ["id_hash", "content_hash"]

_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Keys with at least this many rows are salted. Any key outside the top 1,000 has under 0.1% of
# the rows, and is left to Spark's adaptive skew join handling.
_HOT_KEY_THRESHOLD = 500
_MAX_HOT_KEYS = 1000


def materialize(
    df: DataFrame, label: str, options: dict[str, str] | None = None
) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, so it survives executor loss.

    Upstream shuffle files are no longer needed, so Spark is configured to delete them immediately
    instead of waiting for garbage collection. ``options`` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    previous_setting = spark.conf.get(_DROP_SHUFFLE_FILES)
    spark.conf.set(_DROP_SHUFFLE_FILES, "true")
    try:
        df.write.options(compression="zstd", **(options or {})).parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLE_FILES, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def row_key(docs: DataFrame, content_cols: Sequence[str] = ("text",)) -> list[Column]:
    """Return two non-null hashes that identify a document, even if its id is null or duplicated."""
    hash_inputs = [
        expr for name in content_cols for expr in (docs[name], docs[name].isNull())
    ]
    return [
        F.xxhash64(docs["doc_id"]).alias("id_hash"),
        F.xxhash64(*hash_inputs).alias("content_hash"),
    ]


def join_by_row_key(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left join annotations to documents on `row_key`. Duplicates stay spread across partitions."""
    conditions = [
        key_col == annotations[name] for name, key_col in zip(ROW_KEY, row_key(docs))
    ]
    return docs.join(annotations, conditions, "left").drop(
        *(annotations[name] for name in ROW_KEY)
    )


def drop_rows_by_key(
    docs: DataFrame, keys: DataFrame, content_cols: Sequence[str] = ("text",)
) -> DataFrame:
    """Drop documents whose `row_key` is in the materialized ``keys`` table.

    A fixed-size Bloom filter lets most other rows skip the anti join, so only possible matches
    are shuffled.
    """
    keyed = docs.select(F.struct("*").alias("row"), *row_key(docs, content_cols))
    marked = mark_possible_matches(keyed, keys, ROW_KEY)
    false_positives = marked.filter("may_match").join(keys, ROW_KEY, "left_anti")
    return marked.filter("NOT may_match").unionByName(false_positives).select("row.*")


def find_hot_keys(counts: DataFrame, key: str, count_col: str) -> list[int]:
    """Return the hashes of up to 1,000 hot keys to salt, given a table of row counts per key."""
    top_keys = (
        counts.filter(F.col(count_col) >= _HOT_KEY_THRESHOLD)
        .orderBy(F.desc(count_col))
        .limit(_MAX_HOT_KEYS)
    )
    return [row[0] for row in top_keys.select(F.xxhash64(key)).collect()]


def join_salted(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    hot_key_hashes: Sequence[int],
    how: str = "inner",
) -> DataFrame:
    """Join narrow fact rows to a dimension, salting `find_hot_keys` keys across all partitions.

    The salt is derived from each row's values, so a retried task partitions its rows identically.
    """
    if not hot_key_hashes:
        return facts.join(dimension, key, how)
    n_salts = F.when(
        F.xxhash64(key).isin(hot_key_hashes), get_shuffle_partitions(facts)
    ).otherwise(1)
    salted = facts.withColumn("salt", F.pmod(F.hash(*facts.columns), n_salts))
    replicated = dimension.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated, [key, "salt"], how).drop("salt")
