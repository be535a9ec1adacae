"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.scratch import materialize

MAX_BROADCAST_BYTES = 64 << 20

# Keys with at least this fraction of the rows are salted, so there are at most 1,000 salted keys.
# Milder skew is left to Spark's adaptive skew join handling.
_HOT_SHARE = 0.001
_SALTS_PER_CORE = 4

_FILTER_WORDS = 1 << 20
_WORD_NO = f"key_hash & {_FILTER_WORDS - 1}"
_BITS = " | ".join(
    f"shiftleft(1L, int(shiftright(key_hash, {n}) & 63))" for n in (40, 46, 52)
)

# Per-field overhead in a broadcast hash table, excluding variable-length data.
_FIELD_BYTES = 24

# A nested number takes 8 bytes in the hash table and at least a digit and a comma in JSON.
_NESTED_BYTES_PER_CHARACTER = 4


def lookup_join(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts to a dimension, using a broadcast join if it fits and a salted join otherwise.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Fact columns come first in the
    result. The dimension is scanned eagerly to estimate its size and again by the join, so
    materialize it if it is expensive to compute.
    """
    if fits_broadcast(dimension):
        joined = facts.join(F.broadcast(dimension), list(on), how)
    else:
        joined = salted_join(facts, dimension, on, how)
    return joined.select(*dict.fromkeys(facts.columns + joined.columns))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether broadcasts are enabled and the estimated size fits `MAX_BROADCAST_BYTES`."""
    if rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return False
    row_bytes = F.lit(_FIELD_BYTES * len(rows.columns)).cast("bigint")
    for name, dtype in rows.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += F.coalesce(F.octet_length(name), F.lit(0))
        elif dtype.startswith(("array", "map", "struct")):
            row_bytes += _NESTED_BYTES_PER_CHARACTER * F.coalesce(
                F.length(F.to_json(name)), F.lit(0)
            )
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def salted_join(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting hot keys to distribute their fact rows across all cores.

    Hot keys are detected in one pass, and only their dimension rows are replicated. The salt is
    derived from a row's bigint and decimal columns and its input partition ID, so it can separate
    identical rows and, unlike a random salt, is deterministic across task retries.
    """
    n_salts = _SALTS_PER_CORE * facts.sparkSession.sparkContext.defaultParallelism
    key_hash = F.xxhash64(
        *(F.col(name).cast(facts.schema[name].dataType) for name in on)
    )
    hot_hashes = (
        facts.select(key_hash.alias("key")).freqItems(["key"], _HOT_SHARE).first()[0]
    )
    is_hot = key_hash.isin(hot_hashes)

    numeric_cols = [
        name for name, dtype in facts.dtypes if dtype.startswith(("bigint", "decimal"))
    ]
    row_hash = F.hash(F.spark_partition_id(), *numeric_cols)
    fact_salt = F.when(is_hot, F.pmod(row_hash, F.lit(n_salts))).otherwise(0)
    dimension_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))
    )
    # Force a sort-merge join: Spark uses compressed sizes and could broadcast a large dimension.
    replicated = dimension.withColumn("salt", dimension_salts).hint("merge")
    return (
        facts.withColumn("salt", fact_salt)
        .join(replicated, [*on, "salt"], how)
        .drop("salt")
    )


def mark_possible_matches(
    rows: DataFrame, build_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Add a ``may_match`` flag for rows whose key is in ``build_df``, allowing false positives.

    ``rows`` is not shuffled. ``build_df`` is broadcast as a Bloom filter of at most `_FILTER_WORDS`
    words, regardless of its size. The false positive rate is about 5% at ten million keys.
    """
    return _probe_bloom_filter(rows, _build_bloom_filter(_hash_keys(build_df, on)), on)


def _hash_keys(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    return rows.select(F.xxhash64(*on).alias("key_hash"))


def _build_bloom_filter(hashes: DataFrame) -> DataFrame:
    indexed = hashes.withColumn("word_no", F.expr(_WORD_NO))
    return indexed.groupBy("word_no").agg(F.expr(f"bit_or({_BITS}) AS word"))


def _probe_bloom_filter(
    rows: DataFrame, bloom_filter: DataFrame, on: Sequence[str]
) -> DataFrame:
    return (
        rows.withColumn("key_hash", F.xxhash64(*on))
        .join(F.broadcast(bloom_filter), F.expr(_WORD_NO) == F.col("word_no"), "left")
        .select(
            *rows.columns, F.expr(f"(({_BITS}) & ~ifnull(word, 0)) = 0 AS may_match")
        )
    )


def filter_possible_matches(
    rows: DataFrame, build_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Keep the rows flagged by `mark_possible_matches`."""
    return (
        mark_possible_matches(rows, build_df, on).filter("may_match").drop("may_match")
    )


class DuplicateKeyBloomFilter:
    """A materialized Bloom filter of the duplicate keys in a DataFrame.

    Building it shuffles only the key hashes. When most keys are unique, their rows can skip the
    shuffle, and only the duplicate candidates need to be grouped by their actual values.
    """

    def __init__(self, rows: DataFrame, on: Sequence[str]):
        duplicate_hashes = (
            _hash_keys(rows, on).groupBy("key_hash").count().filter("count > 1")
        )
        self._words = materialize(
            _build_bloom_filter(duplicate_hashes), "repeated-keys"
        )
        self._on = on

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split into rows with known-unique keys and duplicate candidates; no key is in both."""
        marked = _probe_bloom_filter(rows, self._words, self._on)
        unique = marked.filter("NOT may_match")
        candidates = marked.filter("may_match")
        return unique.drop("may_match"), candidates.drop("may_match")


def upsert(stored: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``stored`` on a unique key.

    Stored columns missing from ``updates`` are set to null in the upserted rows.
    """
    value_cols = [name for name in stored.columns if name not in key]
    packed_updates = updates.select(*key, F.struct("*").alias("change"))
    merged_cols = [
        F.when(F.col("change").isNull(), F.col(name))
        .otherwise(F.col("change")[name] if name in updates.columns else None)
        .alias(name)
        for name in value_cols
    ]
    return stored.join(packed_updates, list(key), "full").select(*key, *merged_cols)


def select_insurer_keys(registry: DataFrame) -> DataFrame:
    """Return the registry keys, aliased to the ledger's join key ``reg_ans``."""
    return registry.select(F.col("registro_ans").alias("reg_ans"))


def select_insurer_names(registry: DataFrame) -> DataFrame:
    """Return each ``reg_ans`` in the registry with its ``razao_social``."""
    return registry.select(F.col("registro_ans").alias("reg_ans"), "razao_social")


def filter_registered(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Keep the rows whose ``reg_ans`` is in the registry."""
    return lookup_join(rows, select_insurer_keys(registry), ["reg_ans"], "left_semi")


def find_orphan_rows(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the rows that violate the foreign key to the registry; null keys are allowed."""
    keyed = rows.filter(F.col("reg_ans").isNotNull())
    return lookup_join(keyed, select_insurer_keys(registry), ["reg_ans"], "left_anti")


def attach_names(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``razao_social`` from the registry, dropping rows of unregistered insurers."""
    return lookup_join(rows, select_insurer_names(registry), ["reg_ans"])
