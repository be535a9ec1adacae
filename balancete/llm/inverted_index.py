"""A positional inverted index of a corpus, stored as a table, with batched phrase search.

As in a search engine, the index is partitioned by document. Each row is a *segment*, a
self-contained index of a few megabytes of text. This bounds posting list size even for very
frequent terms, and avoids shuffling postings during indexing or search.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from balancete.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    slice_by_weight,
    flatten_bytes,
    find_segment_indices,
    concat_ranges,
)
from balancete.llm.tables import ROW_KEY, row_key, materialize
from balancete.llm.tasks import Columns, map_slices

SEGMENT_BYTES = 4 << 20

# By default Parquet checks row group size only every 100 rows, too rarely for rows this large.
SEGMENT_FILE_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}

# Maps A-Z to a-z and non-alphanumeric ASCII characters to zero.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 0 for b in range(256)).lower()

_CANDIDATES_PER_STEP = 1 << 19
_POSITION_MASK = (1 << 32) - 1


class Words(NamedTuple):
    """Tokenized texts: ``numbers`` indexes into ``terms``, and ``bounds`` holds per-text offsets."""

    terms: pa.Array
    numbers: np.ndarray
    bounds: np.ndarray


class Matches(NamedTuple):
    """Occurrences of a ``phrase`` in a ``document``, each over the word range [``start``, ``end``)."""

    phrase: np.ndarray
    document: np.ndarray
    start: np.ndarray
    end: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Lowercase A-Z and split on non-alphanumeric ASCII characters."""
    data, byte_offsets = flatten_bytes(texts)
    data = np.frombuffer(data.tobytes().translate(_WORD_BYTES), np.uint8)
    is_word_byte = data != 0
    is_word_start = np.append(True, ~is_word_byte)
    is_word_start[byte_offsets] = True
    is_word_start = is_word_start[:-1] & is_word_byte
    word_bytes = data[is_word_byte]
    word_offsets = np.append(
        np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)
    )
    words = to_binary_array(word_bytes, word_offsets).dictionary_encode()
    text_offsets = np.searchsorted(np.flatnonzero(is_word_start), byte_offsets)
    return Words(words.dictionary, words.indices.to_numpy(), text_offsets)


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Index every word of ``text`` and materialize the segments in the shared directory.

    Each segment lists its ``documents`` with their ``n_words``. Word positions run consecutively
    across the segment. For each of its ``terms``, it stores the count in ``frequencies`` and the
    delta-encoded 32-bit positions in ``postings``. Null or empty text is indexed as a document with
    no words, text larger than a segment gets its own segment, and duplicate rows are preserved.
    """
    id_type = docs.select("doc_id").dtypes[0][1]
    schema = (
        f"documents array<struct<doc_id: {id_type}, id_hash: long, content_hash: long,"
        " n_words: long>>, terms array<binary>, frequencies binary, postings binary"
    )
    texts = docs.select("doc_id", *row_key(docs), "text")
    segments = map_slices(
        texts, _build_segment, schema, sized_by="text", slice_bytes=segment_bytes
    )
    return materialize(segments, "index", SEGMENT_FILE_OPTIONS)


def _build_segment(batch: pa.RecordBatch) -> Iterator[Columns]:
    terms, term_ids, offsets = split_words(batch["text"])
    postings = (
        np.sort(term_ids.astype(np.int64) << 32 | np.arange(len(term_ids)))
        & _POSITION_MASK
    )
    documents = batch.select(["doc_id", *ROW_KEY]).append_column(
        "n_words", np.diff(offsets)
    )
    yield (
        pa.ListArray.from_arrays([0, len(batch)], documents.to_struct_array()),
        pa.ListArray.from_arrays([0, len(terms)], terms),
        [np.bincount(term_ids).astype("<i4").tobytes()],
        [np.diff(postings, prepend=0).astype("<i4").tobytes()],
    )


class Segment:
    """One row of the index, decoded for searching."""

    def __init__(self, row: pa.RecordBatch):
        self.documents = row["documents"].flatten()
        self.terms = row["terms"].flatten()
        self._document_bounds = lengths_to_offsets(
            self.documents.field("n_words").to_numpy()
        )
        self._frequencies = np.frombuffer(row["frequencies"][0].as_buffer(), "<i4")
        self._list_starts = lengths_to_offsets(self._frequencies)
        # Pack the term ID into the high 32 bits so all posting lists form one sorted array.
        positions = np.cumsum(np.frombuffer(row["postings"][0].as_buffer(), "<i4"))
        postings = (
            np.repeat(np.arange(len(self.terms)) << 32, self._frequencies) + positions
        )
        self._postings = np.append(postings, np.iinfo(np.int64).max // 2)

    def number_terms(self, terms: pa.Array) -> np.ndarray:
        """Return the segment-local ID of each term, or -1 if it is not in this segment."""
        return pc.index_in(terms, self.terms.cast(terms.type)).fill_null(-1).to_numpy()

    def search(self, phrases: np.ndarray, slop: int = 0) -> Iterator[Matches]:
        """Search for phrases of equal length, given as rows of term IDs.

        Terms must appear in order within one document, with at most ``slop`` intervening words in
        total. Each occurrence of a phrase's rarest term yields its shortest match, if any.
        """
        searchable_idx = np.flatnonzero((phrases >= 0).all(axis=1))
        n_candidates = self._frequencies[phrases[searchable_idx]].min(axis=1)
        for chunk in slice_by_weight(n_candidates, _CANDIDATES_PER_STEP):
            phrase_idx, start, end = self._intersect(
                phrases[searchable_idx[chunk]].astype(np.int64), slop
            )
            doc_idx = find_segment_indices(self._document_bounds, start)
            is_within_doc = end <= self._document_bounds[doc_idx + 1]
            doc_start = self._document_bounds[doc_idx]
            columns = (
                searchable_idx[chunk][phrase_idx],
                doc_idx,
                start - doc_start,
                end - doc_start,
            )
            yield Matches(*(column[is_within_doc] for column in columns))

    def _intersect(self, phrases: np.ndarray, slop: int) -> tuple[np.ndarray, ...]:
        """Intersect each phrase's positional posting lists in order of increasing term frequency."""
        pivot, *other_offsets = np.argsort(
            self._frequencies[phrases], axis=1, kind="stable"
        ).T
        terms = phrases[np.arange(len(phrases)), pivot]
        phrase_idx = np.repeat(np.arange(len(phrases)), self._frequencies[terms])
        pivot_pos = (
            self._postings[
                concat_ranges(self._list_starts[terms], self._frequencies[terms])
            ]
            & _POSITION_MASK
        )
        for offsets in other_offsets:
            offset = offsets[phrase_idx]
            shift = offset - pivot[phrase_idx]
            lower_bound = (
                (phrases[phrase_idx, offset] << 32)
                + pivot_pos
                + shift
                - slop * (shift < 0)
            )
            has_match = (
                self._postings[np.searchsorted(self._postings, lower_bound)]
                <= lower_bound + slop
            )
            phrase_idx = phrase_idx[has_match]
            pivot_pos = pivot_pos[has_match]
        return self._tighten(phrases, phrase_idx, pivot[phrase_idx], pivot_pos, slop)

    def _tighten(
        self,
        phrases: np.ndarray,
        phrase_idx: np.ndarray,
        pivot: np.ndarray,
        pivot_pos: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, ...]:
        """Find the shortest spans by greedily matching terms outward from the pivot (rarest) term."""
        length = phrases.shape[1]
        start = pivot_pos.copy()
        last = pivot_pos.copy()
        max_span = length + slop
        for step in range(1, length):
            right_idx = np.flatnonzero(pivot + step < length)
            left_idx = np.flatnonzero(pivot >= step)
            term_key = phrases[phrase_idx[right_idx], pivot[right_idx] + step] << 32
            nearest = self._postings[
                np.searchsorted(self._postings, term_key + last[right_idx] + 1)
            ]
            last[right_idx] = np.minimum(
                nearest - term_key, pivot_pos[right_idx] + max_span
            )
            term_key = phrases[phrase_idx[left_idx], pivot[left_idx] - step] << 32
            posting_idx = np.searchsorted(self._postings, term_key + start[left_idx])
            nearest = np.where(
                posting_idx > 0, self._postings[posting_idx - 1] - term_key, -max_span
            )
            start[left_idx] = np.maximum(nearest, pivot_pos[left_idx] - max_span)
        is_within_slop = last - start < max_span
        return (
            phrase_idx[is_within_slop],
            start[is_within_slop],
            last[is_within_slop] + 1,
        )
