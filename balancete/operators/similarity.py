"""Exact similarity joins that find near-duplicate texts by joining on shared signatures."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancete.operators.aggregates import count_by
from balancete.operators.filters import filter_without_pushdown
from balancete.operators.joins import lookup_join
from balancete.operators.partitioning import spread
from balancete.scratch import materialize


def find_one_edit_links(texts: DataFrame) -> DataFrame:
    """Return edges between texts at edit distance 1 (one insertion, deletion or substitution).

    ``texts`` has a bigint ``node`` and a distinct ``text``. Each text is split into a prefix and a
    suffix at every gap and around every character; texts that share a split are one edit apart.
    Each is linked only to the smallest ``node`` with that split, which yields the same connected
    components as linking all pairs. At most (alphabet size + 1) texts can share a split.
    """
    # The leading space represents the gap before the first character.
    characters = F.posexplode(F.split(F.concat(F.lit(" "), "text"), "")).alias(
        "position", "char"
    )
    with_length = spread(texts, "node").withColumn("length", F.length("text") + 1)
    hashed = with_length.select("node", "length", characters).select(
        "node", _split_hashes(seed=1).alias("high"), _split_hashes(seed=2).alias("low")
    )
    # Two hashes provide 128 bits, making the chance of a collision between splits negligible.
    splits = hashed.select("node", F.inline(F.arrays_zip("high", "low")))
    min_node = F.min("node").over(Window.partitionBy("high", "low"))
    return splits.select("node", min_node.alias("other")).filter(
        F.col("node") != F.col("other")
    )


def _split_hashes(seed: int) -> Column:
    """Hash the splits after and around each character, in time linear in the text length.

    A split's hash is the XOR of its character hashes. Prefix characters are hashed with their
    offset from the start of the text, and suffix characters with their offset from the end.
    """
    prefix_hash = F.xxhash64(F.lit(seed), "char", "position")
    suffix_hash = F.xxhash64(F.lit(seed), "char", F.col("position") - F.col("length"))
    text_window = Window.partitionBy("node").orderBy("position")
    running_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_delta = F.bit_xor(prefix_hash.bitwiseXOR(suffix_hash)).over(running_window)
    split_hash = F.bit_xor(suffix_hash).over(full_window).bitwiseXOR(prefix_delta)
    return F.array(split_hash, split_hash.bitwiseXOR(prefix_hash))


def find_similar_sets(token_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Find all pairs of token sets whose Jaccard ``similarity`` is at least ``threshold``.

    ``token_sets`` has a bigint ``node`` and a non-empty array of distinct ``tokens``. Each pair
    appears once, as ``node`` and ``other``.

    With tokens sorted by ascending frequency, similar sets share two tokens in a short prefix (the
    extended prefix filter of Wang, Li and Feng, SIGMOD 2012). Candidates are therefore generated by
    joining on pairs of rare tokens rather than frequent ones, and each candidate is then verified.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    sorted_sets = materialize(_sort_tokens_by_frequency(token_sets), "token-sets")
    other_sets = sorted_sets.select(
        F.col("node").alias("other"), F.col("tokens").alias("other_tokens")
    )
    overlap = F.col("shared")
    union_size = F.size("tokens") + F.size("other_tokens") - F.col("shared")
    pairs = (
        _candidates(sorted_sets, threshold)
        .join(sorted_sets, "node")
        .join(other_sets, "other")
        .withColumn("shared", F.size(F.array_intersect("tokens", "other_tokens")))
    )
    similar = filter_without_pushdown(
        pairs, overlap >= _ceil_fraction(union_size, threshold)
    )
    return similar.select("node", "other", (overlap / union_size).alias("similarity"))


def _sort_tokens_by_frequency(token_sets: DataFrame) -> DataFrame:
    """Encode each set as token IDs, rarest first, and add a 64-bit XOR bitmap ``fingerprint``."""
    tokens = token_sets.select("node", F.explode_outer("tokens").alias("token"))
    counts = count_by(tokens, ["token"], "n_sets")
    # Materialize so that the generated IDs stay stable downstream.
    counts = materialize(
        counts.withColumn("token_no", F.monotonically_increasing_id()), "tokens"
    )
    sorted_tokens = F.sort_array(F.collect_list(F.struct("n_sets", "token_no")))
    fingerprint = F.expr("bit_xor(shiftleft(1L, pmod(hash(token_no), 64)))").alias(
        "fingerprint"
    )
    with_counts = lookup_join(tokens, counts, ["token"])
    return with_counts.groupBy("node").agg(
        sorted_tokens["token_no"].alias("tokens"), fingerprint
    )


def _candidates(sorted_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each set with smaller sets that share a signature and can reach the minimum overlap."""
    overlap_ratio = threshold / (1 + threshold)
    larger = _build_prefix_signatures(sorted_sets, threshold)
    smaller = _build_prefix_signatures(sorted_sets, 2 * overlap_ratio)
    min_overlap = _ceil_fraction(
        F.col("larger.size") + F.col("smaller.size"), overlap_ratio
    )
    # The fingerprints' Hamming distance is a lower bound on the size of the symmetric difference.
    hamming_distance = F.bit_count(F.expr("larger.fingerprint ^ smaller.fingerprint"))
    return (
        larger.alias("larger")
        .join(smaller.alias("smaller").hint("merge"), "signature")
        .filter(
            hamming_distance
            <= F.col("larger.size") + F.col("smaller.size") - 2 * min_overlap
        )
        .filter(F.least("larger.n_later", "smaller.n_later") + 2 >= min_overlap)
        .filter("array(smaller.size, smaller.node) < array(larger.size, larger.node)")
        .select("larger.node", F.col("smaller.node").alias("other"))
        .distinct()
    )


def _build_prefix_signatures(
    sorted_sets: DataFrame, overlap_ratio: Fraction
) -> DataFrame:
    """Hash each token pair that could start an overlap covering ``overlap_ratio`` of a set.

    A single-token set pairs its token with null, so it only matches sets that do the same.
    """
    size = F.size("tokens")
    prefix_end = (size - _ceil_fraction(size, overlap_ratio) + 1).cast("int")
    first, second = F.col("first"), F.col("second")
    return (
        sorted_sets.withColumn("second", F.explode(F.sequence(F.lit(1), prefix_end)))
        .withColumn("first", F.explode(F.sequence(F.lit(0), second - 1)))
        .select(
            "node",
            "fingerprint",
            size.cast("bigint").alias("size"),
            (size - second - 1).alias("n_later"),
            F.xxhash64(F.get("tokens", first), F.get("tokens", second)).alias(
                "signature"
            ),
        )
    )


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    """Return ``ceil(count * fraction)``, using integer arithmetic to avoid rounding error."""
    scaled = count.cast("bigint") * fraction.numerator + (fraction.denominator - 1)
    return F.call_function("div", scaled, F.lit(fraction.denominator))
