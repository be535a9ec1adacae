"""Link 64-bit fingerprints within a small Hamming distance using a binary trie self-join.

The join traverses pairs of trie nodes and prunes a pair once the Hamming distance between their
paths exceeds ``budget``. The top levels run as Spark operations, and the rest inside Python tasks.

A pair of nodes is a *cell*: the fingerprints whose bits under ``mask`` equal ``low`` or ``high``.
Traversal doesn't start at the root. If the bits are split into ``budget + n`` blocks, two matching
fingerprints agree on ``n`` whole blocks, so it starts from the cells of every ``n``-block subset.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.llm.arrays import find_run_offsets
from balancete.llm.tables import materialize
from balancete.llm.tasks import Columns, map_groups
from balancete.operators.joins import lookup_join

MAX_CELL_SIZE = 20_000

_CELL_KEY = ["low", "high", "mask"]
_MIN_MATCHING_BLOCKS = 2
_BITS_PER_SPLIT = 2
_BATCH_ROWS = 50_000
_PAIRS_PER_STEP = 1 << 16


def link_fingerprints(
    fingerprints: DataFrame, budget: int, max_cell_size: int = MAX_CELL_SIZE
) -> DataFrame:
    """Return edges connecting distinct ``fingerprint`` values within Hamming distance ``budget``.

    The (``node``, ``other``) edges form the same connected components as all matching pairs, but a
    task emits at most one per fingerprint. No task holds a cell larger than ``max_cell_size`` rows.
    """
    if not 0 <= budget <= 64 - _MIN_MATCHING_BLOCKS or max_cell_size < 2:
        raise ValueError(
            "The budget must be 0 to 62 bits, and a cell must hold two fingerprints"
        )
    members = _assign_initial_cells(fingerprints, budget)
    finished = []
    while not (
        oversized := materialize(
            _find_oversized_cells(members, max_cell_size), "crowded"
        )
    ).isEmpty():
        finished.append(lookup_join(members, oversized, _CELL_KEY, "left_anti"))
        members = materialize(
            _split_cells(lookup_join(members, oversized, _CELL_KEY), budget), "cells"
        )
    members = reduce(DataFrame.unionByName, finished, members)
    link_batch = partial(_link_cells, budget=budget)
    return map_groups(
        members, _CELL_KEY, link_batch, "node long, other long", batch_rows=_BATCH_ROWS
    )


def _assign_initial_cells(fingerprints: DataFrame, budget: int) -> DataFrame:
    bits = np.uint64(1) << np.arange(64, dtype=np.uint64)
    blocks = [
        block.sum() for block in np.array_split(bits, budget + _MIN_MATCHING_BLOCKS)
    ]
    masks = np.sum(list(combinations(blocks, _MIN_MATCHING_BLOCKS)), axis=1).view(
        np.int64
    )
    masked = fingerprints.select("fingerprint", F.explode(F.lit(masks)).alias("mask"))
    return masked.selectExpr(
        "*", "fingerprint & mask AS low", "fingerprint & mask AS high"
    )


def _find_oversized_cells(members: DataFrame, max_cell_size: int) -> DataFrame:
    """Return the oversized cells, each with the bits on which its trie still branches."""
    cells = members.groupBy(_CELL_KEY).agg(
        F.count("*").alias("size"),
        F.expr("(bit_or(fingerprint) ^ bit_and(fingerprint)) & ~mask").alias(
            "branching"
        ),
        F.expr(
            "min(fingerprint & mask) = low AND max(fingerprint & mask) = high"
        ).alias("paired"),
    )
    return cells.filter(F.col("size") > max_cell_size).drop("size")


def _split_cells(members: DataFrame, budget: int) -> DataFrame:
    """Assign each fingerprint to the child node pairs that contain it and are within ``budget``."""
    branching_bits = "filter(sequence(0, 63), i -> getbit(branching, i) = 1)"
    next_bits = f"slice({branching_bits}, 1, {_BITS_PER_SPLIT})"
    extend_paths = (
        "(paths, i) -> concat(paths, transform(paths, path -> path | shiftleft(1L, i)))"
    )
    return (
        members.filter("paired")
        .withColumn(
            "paths", F.expr(f"aggregate({next_bits}, array(0L), {extend_paths})")
        )
        .withColumn("path", F.explode("paths"))
        .withColumn("partner", F.expr("(low ^ high ^ (fingerprint & mask)) | path"))
        .withColumn("mask", F.expr("mask | element_at(paths, -1)"))
        .withColumn("own", F.expr("fingerprint & mask"))
        .filter(f"bit_count(own ^ partner) <= {budget}")
        .withColumns(
            {"low": F.least("own", "partner"), "high": F.greatest("own", "partner")}
        )
        .select("fingerprint", *_CELL_KEY)
    )


class _Tries(NamedTuple):
    """Path-compressed tries over sorted fingerprints, with the roots stored first.

    A node covers the fingerprints from ``first`` to ``last``, and its path fixes all bits except
    those in ``undecided``. Its children are the nodes ``child`` and ``child + 1``.
    """

    first: np.ndarray
    last: np.ndarray
    undecided: np.ndarray
    child: np.ndarray


def _link_cells(members: pa.RecordBatch, budget: int) -> Iterator[Columns]:
    low, high, mask, fingerprints = (
        members[name].to_numpy().view(np.uint64) for name in (*_CELL_KEY, "fingerprint")
    )
    cell_sizes = np.diff(find_run_offsets(low, high, mask))
    trie_ids = 2 * np.repeat(np.arange(len(cell_sizes)), cell_sizes) + (
        fingerprints & mask != low
    )
    rows = np.flatnonzero(np.repeat(cell_sizes > 1, cell_sizes))
    if not len(rows):
        return
    rows = rows[np.lexsort((fingerprints[rows], trie_ids[rows]))]
    root_offsets = find_run_offsets(trie_ids[rows])
    root_rows = rows[root_offsets[:-1]]
    self_paired = np.flatnonzero(low[root_rows] == high[root_rows])
    cross_paired = np.flatnonzero(np.diff(trie_ids[root_rows] // 2) == 0)
    root_pairs = np.concatenate(
        [[self_paired, self_paired], [cross_paired, cross_paired + 1]], axis=1
    )

    tries = _build_tries(fingerprints[rows], mask[rows], root_offsets)
    nodes, labels = _traverse_tries(tries, fingerprints[rows], root_pairs, budget)
    yield nodes[nodes != labels].view(np.int64), labels[nodes != labels].view(np.int64)


def _build_tries(
    fingerprints: np.ndarray, masks: np.ndarray, root_offsets: np.ndarray
) -> _Tries:
    first = root_offsets[:-1]
    last = root_offsets[1:] - 1
    levels, n_nodes = [], 0
    while len(first):
        suffix_mask = fingerprints[first] ^ fingerprints[last]
        for shift in (1, 2, 4, 8, 16, 32):
            suffix_mask |= suffix_mask >> shift
        is_internal = suffix_mask != 0
        n_nodes += len(first)
        levels.append(
            (
                first,
                last,
                suffix_mask & ~masks[first],
                n_nodes + 2 * (np.cumsum(is_internal) - 1),
            )
        )

        first = first[is_internal]
        last = last[is_internal]
        split_value = fingerprints[last] & ~(suffix_mask[is_internal] >> 1)
        left, right = first, last
        while (right - left > 1).any():
            middle = (left + right) // 2
            is_right = fingerprints[middle] >= split_value
            left = np.where(is_right, left, middle)
            right = np.where(is_right, middle, right)
        first = np.stack([first, right], 1).ravel()
        last = np.stack([left, last], 1).ravel()
    return _Tries(*map(np.concatenate, zip(*levels)))


def _traverse_tries(
    tries: _Tries, fingerprints: np.ndarray, root_pairs: np.ndarray, budget: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct fingerprints and the smallest fingerprint in each one's component.

    Traversal is depth-first, with a bounded number of pairs per step. Pairs whose fingerprints
    are all connected already are skipped, which avoids comparing every pair in a dense cluster.
    """
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    labels = np.arange(len(nodes))
    paths = fingerprints[tries.first]
    component = _get_common_component(tries, labels[node_indices])
    stack = [root_pairs]
    while stack:
        pairs = stack.pop()
        if pairs.shape[1] > _PAIRS_PER_STEP:
            stack += np.array_split(pairs, 2, axis=1)
            continue
        a, b = pairs
        undecided = tries.undecided[a] | tries.undecided[b]
        distances = np.bitwise_count((paths[a] ^ paths[b]) & ~undecided)
        is_candidate = (distances <= budget) & (
            (component[a] != component[b]) | (component[a] < 0)
        )
        if (is_leaf := is_candidate & (undecided == 0)).any():
            labels = _union_components(
                labels, node_indices[tries.first[pairs[:, is_leaf]]]
            )
            component = _get_common_component(tries, labels[node_indices])
        if (is_internal := is_candidate & ~is_leaf).any():
            stack.append(_expand_child_pairs(tries, a[is_internal], b[is_internal]))
    return nodes, nodes[labels]


def _expand_child_pairs(tries: _Tries, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Expand the shallower node of each pair; a node paired with itself yields three pairs."""
    left, a, b = tries.child[a[a == b]], a[a != b], b[a != b]
    swap = tries.undecided[a] < tries.undecided[b]
    child = tries.child[np.where(swap, b, a)]
    other = np.where(swap, a, b)
    pairs = [
        [child, other],
        [child + 1, other],
        [left, left + 1],
        [left, left],
        [left + 1, left + 1],
    ]
    return np.concatenate(pairs, axis=1)


def _get_common_component(tries: _Tries, labels: np.ndarray) -> np.ndarray:
    """Return the component label shared by each trie node's fingerprints, or -1 if they differ."""
    run_ids = np.cumsum(np.diff(labels, prepend=labels[0]) != 0)
    return np.where(
        run_ids[tries.first] == run_ids[tries.last], labels[tries.first], -1
    )


def _union_components(parents: np.ndarray, edges: np.ndarray) -> np.ndarray:
    while (edges := parents[edges][:, parents[edges[0]] != parents[edges[1]]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
    return parents
