"""Select a content-defined anchor position in every sliding window of a text.

The anchor is the start of the window's minimizer: the seed with the smallest hash, where a seed is
a substring a quarter of the window long (Schleimer et al., "Winnowing", SIGMOD 2003). Identical
windows thus select the same seed at the same offset, and runs of adjacent windows share an anchor.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from balancete.llm.arrays import (
    lengths_to_offsets,
    slice_by_weight,
    find_segment_indices,
    split_ranges,
)
from balancete.llm.suffix_sort import HASH_BASE, powers, prefix_hashes

MAX_WINDOW = 1 << 16

# A block's hashes fit in one core's cache. Their low bits are replaced by the offset in the block.
_BLOCK_BYTES = 1 << 15
_POSITION_MASK = np.uint64((1 << 20) - 1)


class AnchoredRuns(NamedTuple):
    """Runs of ``count`` windows starting at ``first`` that share an anchor and its seed."""

    first: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    seed_hash: np.ndarray


def seed_length(window: int) -> int:
    """Return the seed size in bytes: long enough to be rare, short enough for windows to share."""
    return max(1, window // 4)


def iter_anchored_runs(
    data: np.ndarray, starts: np.ndarray, counts: np.ndarray, window: int
) -> Iterator[AnchoredRuns]:
    """Split ranges of ``counts`` windows at ``starts`` into runs by anchor, one block at a time."""
    seed_len = seed_length(window)
    weights = powers(HASH_BASE, _BLOCK_BYTES + window)
    inverse_weights = powers(
        pow(HASH_BASE, -1, 1 << 64), _BLOCK_BYTES + window
    ) * np.uint64(HASH_BASE)
    positions = np.arange(_BLOCK_BYTES + window, dtype=np.uint64)
    starts, counts = split_ranges(starts, counts, _BLOCK_BYTES)
    sizes = counts + window - 1

    for batch in slice_by_weight(sizes, _BLOCK_BYTES):
        block = np.concatenate(
            [data[pos : pos + n] for pos, n in zip(starts[batch], sizes[batch])]
        )
        segment_starts = lengths_to_offsets(sizes[batch])[:-1]
        segment_ends = segment_starts + counts[batch]

        prefixes = prefix_hashes(block, weights)
        hashes = (prefixes[seed_len:] - prefixes[:-seed_len]) * inverse_weights[
            : len(prefixes) - seed_len
        ]
        packed_hashes = (hashes & ~_POSITION_MASK) | positions[: len(hashes)]
        minimizers = _sliding_minimum(packed_hashes, window - seed_len + 1)

        is_boundary = np.ones(len(minimizers) + 1, bool)
        is_boundary[1:-1] = minimizers[1:] != minimizers[:-1]
        is_boundary[segment_starts] = is_boundary[segment_ends] = True
        run_offsets = np.flatnonzero(is_boundary)
        segment_ids = find_segment_indices(segment_starts, run_offsets[:-1])
        in_segment = run_offsets[:-1] < segment_ends[segment_ids]

        run_starts = run_offsets[:-1][in_segment]
        shift = (starts[batch] - segment_starts)[segment_ids[in_segment]]
        anchor = (minimizers[run_starts] & _POSITION_MASK).astype(np.int64)
        seed_hash = hashes[anchor].view(np.int64)
        yield AnchoredRuns(
            run_starts + shift,
            np.diff(run_offsets)[in_segment],
            anchor + shift,
            seed_hash,
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
