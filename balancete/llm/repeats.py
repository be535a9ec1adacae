"""Remove every long substring that occurs more than once in a corpus, using sparse suffix arrays.

A full suffix array would be many times the size of the corpus. Only the suffixes at anchors (see
`anchors`) are sorted, once forwards and once backwards: two windows are equal if and only if the
bytes around their anchors match far enough in both directions.

1. If an anchor's seed occurs once, its windows are marked unique without shuffling any text.
2. The text around each remaining anchor is a fragment. Fragments are deduplicated and counted.
3. Fragments are bucketed by seed. Oversized buckets are split using longer seeds.
4. Each bucket's suffixes are sorted by `suffix_sort` to identify the unique windows.

Only unique windows are joined back to the documents; all others are removed. A unique window has
exactly one position, so a substring with a billion copies is counted but never joined or collected.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.llm.anchors import MAX_WINDOW, iter_anchored_runs, seed_length
from balancete.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    find_segment_indices,
    find_run_offsets,
)
from balancete.llm.suffix_sort import sort_suffixes
from balancete.llm.tables import ROW_KEY, join_by_row_key, row_key, materialize
from balancete.llm.tasks import Columns, add_columns, map_groups, map_slices
from balancete.operators.joins import lookup_join

WINDOW_BYTES = 400
MAX_BUCKET_SIZE = 512

_SPLIT_FANOUT = 7
_SORT_BYTES = 2 << 20

_WINDOW_RUNS_SCHEMA = "id_hash long, content_hash long, first int, count int"
_FRAGMENTS_SCHEMA = "id_hash long, content_hash long, first int, bucket long, anchor int, bytes binary, copies long"
_RESULT_SCHEMA = (
    "n_bytes long, n_removed long, removed_spans array<struct<start: int, end: int>>,"
    " kept_bytes binary"
)


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    *,
    keep: Sequence[str] | None = None,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Remove every byte of ``text`` covered by a duplicated substring of ``window`` bytes.

    Matches may overlap or occur within one document, but never cross document boundaries.
    All occurrences are removed, including the first. Returns the ``keep`` columns (default: all),
    ``n_bytes``, ``n_removed``, the maximal ``removed_spans`` as byte offsets, ``kept_bytes``, and
    ``kept_text``, in which partial UTF-8 sequences are replaced with U+FFFD.

    Null text is treated as empty, and text shorter than the window is unchanged. Long texts are
    hashed in blocks. Duplicate rows match each other, so all have their text removed; rows that
    only share a ``doc_id``, or have none, are separate documents. ``max_bucket`` limits the number
    of suffixes sorted together and does not affect the result.
    """
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"The window must have 1 to {MAX_WINDOW} bytes")
    texts = docs.select(*row_key(docs), "text").filter(F.octet_length("text") >= window)
    unique_seed_runs = materialize(
        _find_unique_seed_windows(texts, window), "unique-windows"
    )
    fragments = map_slices(
        texts.join(unique_seed_runs, ROW_KEY, "left"),
        partial(_extract_fragments, window=window),
        _FRAGMENTS_SCHEMA,
        sized_by="text",
    )
    unique_fragment_runs = map_groups(
        _split_oversized_buckets(fragments, window, max_bucket),
        ["bucket"],
        partial(_find_unique_windows, window=window),
        _WINDOW_RUNS_SCHEMA,
        batch_rows=_SORT_BYTES // window,
    )
    unique = unique_seed_runs.union(
        materialize(_group_runs_by_document(unique_fragment_runs), "unique-windows")
    )
    result = _remove_duplicate_windows(docs, unique, window, keep)
    return result.withColumn(
        "kept_text", F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )


def _find_unique_seed_windows(texts: DataFrame, window: int) -> DataFrame:
    extract_seeds = partial(_extract_seeds, window=window)
    seeds = map_slices(
        texts, extract_seeds, f"{_WINDOW_RUNS_SCHEMA}, seed_hash long", sized_by="text"
    )
    position_aggs = [F.min(name).alias(name) for name in (*ROW_KEY, "first", "count")]
    seed_counts = seeds.groupBy("seed_hash").agg(
        F.count("*").alias("copies"), *position_aggs
    )
    return _group_runs_by_document(seed_counts.filter("copies = 1"))


def _group_runs_by_document(runs: DataFrame) -> DataFrame:
    return runs.groupBy(ROW_KEY).agg(
        F.collect_list(F.struct("first", "count")).alias("unique")
    )


def _split_oversized_buckets(
    fragments: DataFrame, window: int, max_bucket: int
) -> DataFrame:
    """Deduplicate fragments and split buckets until none has more than ``max_bucket`` rows."""
    completed_dfs = []
    band_width = window - seed_length(window) + 1
    while True:
        fragments = materialize(_deduplicate_fragments(fragments), "fragments")
        # With one window per fragment, the bucket key already hashes all of its bytes.
        if band_width == 1:
            break
        bucket_sizes = fragments.groupBy("bucket").count()
        oversized = materialize(
            bucket_sizes.filter(F.col("count") > max_bucket).select("bucket"), "crowded"
        )
        if oversized.isEmpty():
            break
        completed_dfs.append(lookup_join(fragments, oversized, ["bucket"], "left_anti"))
        band_width = -(-band_width // _SPLIT_FANOUT)
        fragments = _split_fragments(
            lookup_join(fragments, oversized, ["bucket"], "left_semi"),
            window,
            band_width,
        )
    return reduce(DataFrame.unionByName, completed_dfs, fragments)


def _deduplicate_fragments(fragments: DataFrame) -> DataFrame:
    """Deduplicate and count fragments. The position is only valid when ``copies`` is 1."""
    position_aggs = [F.min(name).alias(name) for name in (*ROW_KEY, "first")]
    copies = F.sum("copies").alias("copies")
    return fragments.groupBy("bucket", "anchor", "bytes").agg(copies, *position_aggs)


def _split_fragments(fragments: DataFrame, window: int, band_width: int) -> DataFrame:
    """Split fragments by anchor offset and rebucket each part on the bytes its windows share.

    A window's anchor offset is the number of its bytes before the anchor. Equal windows have equal
    offsets, so they fall in the same offset band and match on the bytes common to that band.
    """
    anchor = F.col("anchor")
    band_start = F.col("band_start")
    min_offset = anchor + window - F.length("bytes")
    band_starts = F.sequence(
        min_offset - min_offset % band_width, anchor, F.lit(band_width)
    )
    band_max = F.least(anchor, band_start + band_width - 1)
    band_min = F.greatest(min_offset, band_start)
    shared_bytes = F.substring(
        "bytes", anchor - band_start + 1, window - band_width + 1
    )
    return fragments.withColumn("band_start", F.explode(band_starts)).select(
        *ROW_KEY,
        (F.col("first") + anchor - band_max).alias("first"),
        F.xxhash64("bucket", band_start, shared_bytes).alias("bucket"),
        band_max.alias("anchor"),
        F.substring("bytes", anchor - band_max + 1, band_max - band_min + window).alias(
            "bytes"
        ),
        "copies",
    )


def _remove_duplicate_windows(
    docs: DataFrame, unique: DataFrame, window: int, keep: Sequence[str] | None
) -> DataFrame:
    # Alias the runs as a result column so they cannot collide with a passthrough column.
    runs = unique.groupBy(ROW_KEY).agg(
        F.flatten(F.collect_list("unique")).alias("kept_bytes")
    )
    joined = join_by_row_key(docs, runs)
    inputs = [docs["text"], runs["kept_bytes"]]
    return add_columns(
        joined,
        inputs,
        partial(_remove_repeated_spans, window=window),
        _RESULT_SCHEMA,
        keep,
    )


def _extract_seeds(batch: pa.RecordBatch, window: int) -> Iterator[Columns]:
    data, bounds = flatten_bytes(batch["text"])
    blocks = iter_anchored_runs(data, bounds[:-1], np.diff(bounds) - window + 1, window)
    first, count, _, seed_hash = map(np.concatenate, zip(*blocks))
    row_idx = find_segment_indices(bounds, first)
    yield [
        *(batch[name].take(row_idx) for name in ROW_KEY),
        first - bounds[row_idx],
        count,
        seed_hash,
    ]


def _extract_fragments(batch: pa.RecordBatch, window: int) -> Iterator[Columns]:
    """Yield fragments for the windows not yet known to be unique."""
    data, bounds = flatten_bytes(batch["text"])
    starts, stops = _complement_window_runs(batch["unique"], bounds, window)
    for runs in iter_anchored_runs(data, starts, stops - starts, window):
        ends = runs.first + runs.count + window - 1
        fragments = [data[start:end].tobytes() for start, end in zip(runs.first, ends)]
        # Deduplicate locally, since periodic text produces the same fragment once per period.
        encoded = pa.array(fragments, pa.binary()).dictionary_encode()
        _, first_idx, copies = np.unique(
            encoded.indices, return_index=True, return_counts=True
        )
        first = runs.first[first_idx]
        row_idx = find_segment_indices(bounds, first)
        position_cols = [
            *(batch[name].take(row_idx) for name in ROW_KEY),
            first - bounds[row_idx],
        ]
        yield [
            *position_cols,
            runs.seed_hash[first_idx],
            runs.anchor[first_idx] - first,
            encoded.dictionary,
            copies,
        ]


def _find_unique_windows(fragments: pa.RecordBatch, window: int) -> Iterator[Columns]:
    """Yield the runs of windows that occur exactly once in their bucket."""
    data, bounds = flatten_bytes(fragments["bytes"])
    bucket_bounds = find_run_offsets(fragments["bucket"].to_numpy())
    prefix_lengths = fragments["anchor"].to_numpy().astype(np.int64)
    suffix_lengths = np.diff(bounds) - prefix_lengths
    anchors = bounds[:-1] + prefix_lengths
    forward_sort = sort_suffixes(data, anchors, suffix_lengths, bucket_bounds)
    backward_sort = sort_suffixes(
        data[::-1], len(data) - anchors, prefix_lengths, bucket_bounds
    )

    n_offsets = int(prefix_lengths.max()) + 1
    is_unique = np.zeros((n_offsets, len(fragments)), bool)
    for offset in range(n_offsets):
        candidate_idx = np.flatnonzero(
            (prefix_lengths >= offset) & (suffix_lengths >= window - offset)
        )
        window_keys = (
            backward_sort.classes(offset) << 32 | forward_sort.classes(window - offset)
        )[candidate_idx]
        order = np.argsort(window_keys)
        runs = find_run_offsets(window_keys[order])
        is_unique[offset, candidate_idx[order[runs[:-1][np.diff(runs) == 1]]]] = True
    is_unique &= fragments["copies"].to_numpy() == 1

    edge_rows, edge_offsets = np.nonzero(
        np.diff(is_unique.T, axis=1, prepend=False, append=False)
    )
    row_idx = edge_rows[::2]
    min_offset = edge_offsets[::2]
    max_offset = edge_offsets[1::2] - 1
    first = (
        fragments["first"].to_numpy()[row_idx] + prefix_lengths[row_idx] - max_offset
    )
    yield [
        *(fragments[name].take(row_idx) for name in ROW_KEY),
        first,
        max_offset - min_offset + 1,
    ]


def _complement_window_runs(
    unique: pa.Array, bounds: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the start and stop offsets of the window runs outside each text's unique runs."""
    first, count = (field.to_numpy() for field in unique.flatten().flatten())
    first = first + np.repeat(bounds[:-1], pc.list_value_length(unique).fill_null(0))
    last_stops = np.maximum(bounds[:-1], bounds[1:] - window + 1)
    starts = np.sort(np.concatenate([bounds[:-1], first + count]))
    stops = np.sort(np.concatenate([first, last_stops]))
    return starts[starts < stops], stops[starts < stops]


def _remove_repeated_spans(texts: pa.Array, unique: pa.Array, window: int) -> Columns:
    data, bounds = flatten_bytes(texts)
    starts, stops = _complement_window_runs(unique, bounds, window)
    ends, row_idx = stops + window - 1, find_segment_indices(bounds, starts)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (row_idx[1:] != row_idx[:-1])
    starts, ends, row_idx = (
        starts[is_boundary[:-1]],
        ends[is_boundary[1:]],
        row_idx[is_boundary[:-1]],
    )

    span_bounds = np.searchsorted(row_idx, np.arange(len(bounds)))
    cumulative_removed = lengths_to_offsets(ends - starts)[span_bounds]
    offsets = [(edge - bounds[row_idx]).astype(np.int32) for edge in (starts, ends)]
    spans = pa.StructArray.from_arrays(offsets, ["start", "end"])
    kept_bytes = np.concatenate(
        [data[start:stop] for start, stop in zip([0, *ends], [*starts, len(data)])]
    )
    return (
        np.diff(bounds),
        np.diff(cumulative_removed),
        pa.ListArray.from_arrays(span_bounds, spans),
        to_binary_array(kept_bytes, bounds - cumulative_removed),
    )
