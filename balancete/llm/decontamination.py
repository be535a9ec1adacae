"""Detect benchmark contamination in training documents using an inverted index."""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.llm.arrays import lengths_to_offsets, slice_by_weight, concat_ranges
from balancete.llm.inverted_index import Segment, build_index, split_words
from balancete.llm.tables import ROW_KEY, drop_rows_by_key, materialize
from balancete.llm.tasks import Columns, map_slices

WINDOW_WORDS = 10
SLOP_WORDS = 2
BLOCK_BYTES = 4 << 20

_ITEM_OVERHEAD_BYTES = 16
_SPANS_PER_STEP = 1 << 19
_PASSAGES_SCHEMA = (
    "id_hash long, content_hash long, item_id string, exact boolean, start int, end int"
)


class _Phrases(NamedTuple):
    """Distinct windows of equal length, with ``bounds`` as offsets into their source ``items``."""

    words: np.ndarray
    items: np.ndarray
    bounds: np.ndarray


def find_passages(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = SLOP_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the spans of indexed documents that match windows of a benchmark's ``text``.

    A window is ``window`` consecutive words of an item. A shorter item forms a single window, and
    items with null text or no words are skipped. Each row contains the document's `row_key`, the
    ``item_id`` as a string (empty if null), and the word range [``start``, ``end``) covered by the
    matches. Within a span, matches are either all ``exact`` or all contain 1 to ``slop`` extra words.

    To support any benchmark size, items are sent to tasks in blocks of about ``block_bytes``. The
    index is scanned once per block.
    """
    passage_dfs = []
    for item_ids, texts in _iter_benchmark_blocks(benchmark, block_bytes):
        terms, phrases = _extract_windows(texts, window)
        search = partial(
            _search_segments, item_ids=item_ids, terms=terms, phrases=phrases, slop=slop
        )
        passage_dfs.append(
            materialize(
                map_slices(index, search, _PASSAGES_SCHEMA, sized_by="postings"),
                "passages",
            )
        )
    return reduce(DataFrame.union, passage_dfs)


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = SLOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``near_item_ids`` for each row.

    ``n_hit`` counts the words covered by exact matches from `find_passages`, and ``item_ids`` lists
    the distinct items matched exactly, sorted as strings. ``near_item_ids`` lists items with only
    inexact matches. Null or empty text has zero words. Duplicate rows are preserved.
    """
    index = build_index(docs)
    passages = find_passages(index, benchmark, window, slop)
    is_exact = F.col("exact")
    matches_by_doc = passages.groupBy(ROW_KEY).agg(
        F.collect_set(F.when(is_exact, F.struct("start", "end"))).alias("spans"),
        F.collect_set(F.when(is_exact, F.col("item_id"))).alias("items"),
        F.collect_set("item_id").alias("all_items"),
    )
    documents = index.select(F.inline("documents")).join(
        matches_by_doc, ROW_KEY, "left"
    )
    return documents.select(
        "doc_id",
        "n_words",
        F.coalesce(_count_covered_words(F.col("spans")), F.lit(0))
        .cast("long")
        .alias("n_hit"),
        _sort_item_ids(F.col("items")).alias("item_ids"),
        _sort_item_ids(F.array_except("all_items", "items")).alias("near_item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop rows for which `find_passages` finds a match, preserving all columns."""
    passages = find_passages(build_index(docs), benchmark, window, slop)
    return drop_rows_by_key(
        docs, materialize(passages.select(ROW_KEY).distinct(), "contaminated")
    )


def _count_covered_words(spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end"])
        total = acc["total"] + end - F.greatest(acc["end"], span["start"])
        return F.struct(end.alias("end"), total.alias("total"))

    initial_value = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
    return F.aggregate(F.sort_array(spans), initial_value, merge_span)["total"]


def _sort_item_ids(item_ids: Column) -> Column:
    return F.sort_array(F.coalesce(item_ids, F.array()))


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[tuple[pa.Array, pa.Array]]:
    items = benchmark.selectExpr(
        "ifnull(string(item_id), '')", "binary(ifnull(text, ''))"
    )
    item_ids, texts, buffered_bytes = [], [], 0
    for item_id, text in items.toLocalIterator():
        if buffered_bytes >= block_bytes:
            yield pa.array(item_ids, pa.string()), pa.array(texts, pa.binary())
            item_ids, texts, buffered_bytes = [], [], 0
        item_ids.append(item_id)
        texts.append(text)
        buffered_bytes += len(item_id) + len(text) + _ITEM_OVERHEAD_BYTES
    yield pa.array(item_ids, pa.string()), pa.array(texts, pa.binary())


def _extract_windows(texts: pa.Array, window: int) -> tuple[pa.Array, list[_Phrases]]:
    terms, term_ids, offsets = split_words(texts)
    word_counts, phrase_groups = np.diff(offsets), []
    for length in np.unique(np.minimum(word_counts[word_counts > 0], window)):
        item_idx = np.flatnonzero(np.minimum(word_counts, window) == length)
        window_counts = word_counts[item_idx] - length + 1
        windows = sliding_window_view(term_ids, length)[
            concat_ranges(offsets[item_idx], window_counts)
        ]
        unique_windows, phrase_idx = np.unique(windows, axis=0, return_inverse=True)
        phrase_idx, item_idx = np.divmod(
            np.unique(phrase_idx << 32 | np.repeat(item_idx, window_counts)), 1 << 32
        )
        phrase_groups.append(
            _Phrases(
                unique_windows, item_idx, lengths_to_offsets(np.bincount(phrase_idx))
            )
        )
    return terms, phrase_groups


def _search_segments(
    segments: pa.RecordBatch,
    item_ids: pa.Array,
    terms: pa.Array,
    phrases: list,
    slop: int,
) -> Iterator[Columns]:
    for row_idx in range(len(segments)):
        segment = Segment(segments[row_idx : row_idx + 1])
        term_ids = segment.number_terms(terms)
        for group in phrases:
            for doc_idx, item_idx, is_exact, start, end in _find_item_spans(
                segment, term_ids, group, slop
            ):
                key_columns = (
                    segment.documents.field(name).take(doc_idx) for name in ROW_KEY
                )
                yield *key_columns, item_ids.take(item_idx), is_exact, start, end


def _find_item_spans(
    segment: Segment, term_ids: np.ndarray, phrases: _Phrases, slop: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Map window matches to their benchmark items and merge overlapping spans within each batch."""
    for phrase_idx, doc_idx, start, end in segment.search(
        term_ids[phrases.words], slop
    ):
        n_items = phrases.bounds[phrase_idx + 1] - phrases.bounds[phrase_idx]
        is_exact = end - start == phrases.words.shape[1]
        for chunk in slice_by_weight(n_items, _SPANS_PER_STEP):
            match_idx = np.repeat(np.arange(chunk.start, chunk.stop), n_items[chunk])
            item_idx = phrases.items[
                concat_ranges(phrases.bounds[phrase_idx[chunk]], n_items[chunk])
            ]
            group_keys = doc_idx[match_idx] << 32 | item_idx << 1 | is_exact[match_idx]
            # Offset each group into a disjoint range so one cumulative maximum handles all groups.
            group_offsets = np.unique(group_keys, return_inverse=True)[1] << 32
            order = np.argsort(group_offsets + start[match_idx])
            match_idx = match_idx[order]
            item_idx = item_idx[order]
            group_offsets = group_offsets[order]
            max_end = np.maximum.accumulate(group_offsets + end[match_idx])
            span_offsets = np.flatnonzero(
                np.append(True, (group_offsets + start[match_idx])[1:] > max_end[:-1])
            )
            first_match = match_idx[span_offsets]
            span_ends = np.maximum.reduceat(end[match_idx], span_offsets)
            yield doc_idx[first_match], item_idx[span_offsets], is_exact[
                first_match
            ], start[first_match], span_ends
