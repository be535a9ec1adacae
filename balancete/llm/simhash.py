"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

import re
from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancete.llm.components import connected_components
from balancete.llm.tables import (
    ROW_KEY,
    find_hot_keys,
    join_salted,
    row_key,
    materialize,
)
from balancete.llm.tasks import Columns, add_columns
from balancete.llm.trie_join import link_fingerprints

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_HASH_SEED = 42
_WHITESPACE_PATTERN = re.compile(rb"\s|\Z")

# Small enough that a block's shingle count cannot overflow a 16-bit counter.
_BLOCK_BYTES = 1 << 16


def add_fingerprints(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    *,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Append the 64-bit SimHash ``fingerprint`` of ``text`` to the ``keep`` columns (default: all).

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    hashes of more than half the shingles. Text shorter than a shingle counts as one shingle, and
    null or blank text has a fingerprint of zero. Long texts are processed in blocks.
    """

    def compute_fingerprints(texts: pa.Array) -> Columns:
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        bits = np.array([_majority_bits(text, shingle_words) for text in encoded])
        return [np.packbits(bits).view(np.int64)]

    return add_columns(docs, ["text"], compute_fingerprints, "fingerprint long", keep)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each row.

    Fingerprints are linked if they differ in at most ``max_distance`` bits. ``component_id`` is the
    smallest id in the connected component, and is null only if all its ids are null. Duplicate rows
    are retained and count towards the size. All null or blank texts belong to the same component.
    """
    fingerprints = _materialize_fingerprints(docs, shingle_words)
    clusters = _cluster_fingerprints(fingerprints, max_distance)
    aggs = [
        F.min("first.doc_id").alias("component_id"),
        F.sum("n_rows").alias("component_size"),
    ]
    components = materialize(clusters.groupBy("component").agg(*aggs), "components")
    hot_components = find_hot_keys(components, "component", "component_size")
    labels = join_salted(
        clusters.select("fingerprint", "component"),
        components,
        "component",
        hot_components,
    )
    hot_fingerprints = find_hot_keys(clusters, "fingerprint", "n_rows")
    labelled = join_salted(fingerprints, labels, "fingerprint", hot_fingerprints)
    return labelled.select("doc_id", "fingerprint", "component_id", "component_size")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per `group_near_duplicates` component.

    The row with the smallest ``doc_id`` is kept, with nulls last. Ties are broken by the hash of
    the text, then by the hash of the other columns.
    """
    clusters = _cluster_fingerprints(
        _materialize_fingerprints(docs, shingle_words), max_distance
    )
    canonical_keys = (
        clusters.groupBy("component")
        .agg(F.min("first").alias("first"))
        .select("first.*")
    )
    # Ranking before the join prunes heavily duplicated rows ahead of the only shuffle of the text.
    keyed = docs.select(F.struct("*").alias("row"), *row_key(docs))
    metadata = F.col("row").dropFields("text").cast("string")
    row_number = F.row_number().over(
        Window.partitionBy(ROW_KEY).orderBy(F.xxhash64(metadata))
    )
    deduplicated = keyed.withColumn("place", row_number).filter("place = 1")
    return deduplicated.join(canonical_keys, ROW_KEY).select("row.*")


def _materialize_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    texts = docs.select("doc_id", *row_key(docs), "text")
    return materialize(
        add_fingerprints(texts, shingle_words, keep=["doc_id", *ROW_KEY]),
        "fingerprints",
    )


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct fingerprint with its row count, first row and connected component."""
    first_row = F.min(
        F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", *ROW_KEY)
    ).alias("first")
    counts = fingerprints.groupBy("fingerprint").agg(
        F.count("*").alias("n_rows"), first_row
    )
    distinct = materialize(counts, "fingerprints")
    edges = link_fingerprints(distinct.select("fingerprint"), max_distance)
    labels = connected_components(edges).withColumnRenamed("node", "fingerprint")
    clusters = distinct.join(labels, "fingerprint", "left")
    return materialize(
        clusters.withColumn("component", F.coalesce("component", "fingerprint")),
        "classes",
    )


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingle_blocks(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hashes)
    return 2 * bit_counts > n_shingles


def _iter_shingle_blocks(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    words, start, too_short = [], 0, True
    while start < len(text):
        stop = _WHITESPACE_PATTERN.search(text, start + _BLOCK_BYTES).start()
        words += text[start:stop].lower().split()
        start = stop
        if (n_shingles := len(words) - shingle_words + 1) > 0:
            yield map(
                b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
            )
            words, too_short = words[n_shingles:], False
    if too_short and words:
        yield iter([b" ".join(words)])
