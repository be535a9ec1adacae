"""Connected components of a graph with integer node IDs.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond" (SoCC 2014). The number of iterations is logarithmic in the longest path
length, and no step collects all of a node's neighbours in a single task.
"""

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.operators.joins import lookup_join
from balancete.scratch import materialize

# At Spark's default Arrow batch size, a task buffers one million edges at a time.
_BATCHES_PER_CONTRACTION = 100


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node ID in its connected component.

    ``input_edges`` has the bigint columns ``node`` and ``other``. The result has ``node`` and
    ``component``, and omits each component's smallest node, which is its own label.
    """
    # After contraction, every edge points from a larger node ID to a smaller one.
    edges = (
        input_edges.select("node", "other")
        .hint("rebalance", "node")
        .mapInArrow(_contract_partition, "node bigint, other bigint")
    )
    while True:
        edges = materialize(edges, "components")
        if _is_star_forest(edges):
            return edges.withColumnRenamed("other", "component")
        edges = _small_star(materialize(_large_star(edges), "components"))


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column to ``nodes``; isolated nodes are labelled with their own ID."""
    labelled = nodes.join(connected_components(edges), "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), _min_neighbour())
    )
    return degrees.filter(
        (F.col("lowest") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "other")
    joined = lookup_join(edges, min_neighbours, ["other"], "left")
    return joined.select("node", F.coalesce("lowest", "other").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = _find_min_neighbours(edges)
    source = F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(
        F.col("other")
    )
    joined = lookup_join(edges, min_neighbours, ["node"])
    return joined.select(
        source.alias("node"), F.col("lowest").alias("other")
    ).distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("node").agg(_min_neighbour()), "components")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _min_neighbour() -> Column:
    return F.min("other").alias("lowest")


def _contract_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges locally within a partition to reduce the number of global iterations."""
    edge_arrays = (
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    )
    while chunk := list(islice(edge_arrays, _BATCHES_PER_CONTRACTION)):
        yield _contract_edges(np.hstack(chunk))


def _contract_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    is_non_root = nodes != nodes[root]
    return pa.record_batch(
        {"node": nodes[is_non_root], "other": nodes[root][is_non_root]}
    )
