"""Sort selected suffixes of a byte string by comparing hashes instead of bytes.

Polynomial prefix hashes test substring equality in constant time, so a binary search finds the
longest common prefix (LCP) of two suffixes, and the next byte determines their order.
A merge sort uses this comparator. Hashes can collide, so the final order is verified byte by
byte, which takes one comparison per suffix instead of repeating every comparison in the sort.
"""

from itertools import pairwise
from os.path import commonprefix
from typing import NamedTuple

import numpy as np

from balancete.llm.arrays import concat_ranges

# Hashes are computed modulo 2**64, where any odd base is invertible.
HASH_BASE = 0x9E3779B97F4A7C15


class SuffixArray(NamedTuple):
    """Suffix indices in sorted order, and the LCP length of each suffix with its predecessor.

    ``common`` is -1 for the first suffix of a bucket.
    """

    order: np.ndarray
    common: np.ndarray

    def classes(self, length: int) -> np.ndarray:
        """Assign the same class id to suffixes in a bucket that share a ``length``-byte prefix."""
        class_ids = np.empty_like(self.order)
        class_ids[self.order] = np.cumsum(self.common < length)
        return class_ids


def powers(base: int, count: int) -> np.ndarray:
    """Return ``base**1`` through ``base**count``, modulo 2**64."""
    return np.cumprod(np.full(count, base, np.uint64))


def prefix_hashes(data: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the polynomial hash of every prefix of ``data``, starting with the empty prefix."""
    hashes = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * weights[: len(data)], out=hashes[1:])
    return hashes


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    buckets: np.ndarray,
    base: int = HASH_BASE,
) -> SuffixArray:
    """Sort the strings ``data[start : start + length]`` per bucket, given ``buckets`` offsets."""
    comparator = _SuffixComparator(data, starts, lengths, base)
    order = _mergesort(comparator, buckets)
    non_first = np.setdiff1d(np.arange(len(order)), buckets, assume_unique=True)
    lcp = np.full(len(order), -1)
    lcp[non_first] = comparator.common_extension(order[non_first - 1], order[non_first])
    if comparator.verify(order[non_first - 1], order[non_first], lcp[non_first]):
        return SuffixArray(order, lcp)
    return _sort_by_bytes(data, starts, lengths, buckets)


class _SuffixComparator:
    """Vectorized comparator for suffix pairs; ``a`` and ``b`` are arrays of suffix indices."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, base: int
    ):
        weights = powers(base, len(data) + 1)
        self.data = np.append(data, np.uint8(0))
        self.starts, self.lengths = starts, lengths
        self.hashes = prefix_hashes(data, weights)
        self.weights = weights[starts]

    def common_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        start_a, start_b = self.starts[a], self.starts[b]
        prefix_hash_a = self.hashes[start_a]
        prefix_hash_b = self.hashes[start_b]
        weight_a = self.weights[a]
        weight_b = self.weights[b]
        max_lcp = np.minimum(self.lengths[a], self.lengths[b])
        lcp = np.zeros_like(max_lcp)
        for bit in reversed(range(int(max_lcp.max(initial=0)).bit_length())):
            candidate = np.minimum(lcp + (1 << bit), max_lcp)
            hash_a = (self.hashes[start_a + candidate] - prefix_hash_a) * weight_b
            hash_b = (self.hashes[start_b + candidate] - prefix_hash_b) * weight_a
            lcp = np.where(hash_a == hash_b, candidate, lcp)
        return lcp

    def precedes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return whether ``a`` sorts before ``b``, breaking ties by suffix index."""
        lcp = self.common_extension(a, b)
        byte_a = self._byte_at(a, lcp)
        byte_b = self._byte_at(b, lcp)
        return np.where(byte_a == byte_b, a < b, byte_a < byte_b)

    def verify(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> bool:
        """Check bytewise that each ``a`` shares ``lcp`` bytes with ``b`` and sorts before it."""
        byte_a = self._byte_at(a, lcp)
        byte_b = self._byte_at(b, lcp)
        in_order = (byte_a < byte_b) | ((byte_a < 0) & (a < b))
        prefix_a, prefix_b = (
            self.data[concat_ranges(self.starts[side], lcp)] for side in (a, b)
        )
        return bool(in_order.all()) and np.array_equal(prefix_a, prefix_b)

    def _byte_at(self, suffix: np.ndarray, offset: np.ndarray) -> np.ndarray:
        values = self.data[self.starts[suffix] + offset].astype(np.int16)
        return np.where(offset < self.lengths[suffix], values, -1)


def _mergesort(comparator: _SuffixComparator, buckets: np.ndarray) -> np.ndarray:
    """Run a bottom-up merge sort, ranking each suffix in its sibling run by binary search."""
    sizes = np.diff(buckets)
    bucket_start = np.repeat(buckets[:-1], sizes)
    bucket_end = np.repeat(buckets[1:], sizes)
    positions = np.arange(buckets[-1])
    order = positions.copy()
    for level in range(int(sizes.max(initial=1) - 1).bit_length()):
        run = (positions - bucket_start) >> level
        sibling_start = bucket_start + ((run ^ 1) << level)
        low = sibling_start.copy()
        high = np.minimum(sibling_start + (1 << level), bucket_end)
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_after = comparator.precedes(order[middle], order[active])
            low[active[is_after]] = middle[is_after] + 1
            high[active[~is_after]] = middle[~is_after]
            active = active[low[active] < high[active]]
        merged_positions = positions - ((run & 1) << level) + (low - sibling_start)
        # A hash collision can map two suffixes to the same position; argsort preserves both.
        order = order[np.argsort(merged_positions, kind="stable")]
    return order


def _sort_by_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, buckets: np.ndarray
) -> SuffixArray:
    """Sort by direct byte comparison, as a fallback after a hash collision."""
    suffixes = [
        data[start : start + length].tobytes() for start, length in zip(starts, lengths)
    ]
    order, lcp = [], []
    for bucket_start, bucket_end in pairwise(buckets):
        bucket = sorted(range(bucket_start, bucket_end), key=suffixes.__getitem__)
        order += bucket
        lcp += [
            -1,
            *(
                len(commonprefix([suffixes[a], suffixes[b]]))
                for a, b in pairwise(bucket)
            ),
        ]
    return SuffixArray(np.array(order), np.array(lcp))
