"""Connected components using only DataFrame operations, for nodes of any orderable type.

This is randomised contraction (Bögeholz et al., "In-database connected component analysis", ICDE
2020). Each round relabels every node with the lowest-hash node among itself and its neighbours,
then drops the resulting self-loops. Regardless of topology, the graph is expected to shrink by a
constant factor per round, so the total cost is a small multiple of the first round's.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.llm.tables import find_hot_keys, join_salted, materialize


def connected_components(raw_edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge with a representative node of its ``component``.

    ``raw_edges_df`` has two columns of the same type and is treated as undirected. Duplicate edges,
    self-loops and edges with a null endpoint are ignored. Every round is materialized, and joins
    are salted to spread the edges of high-degree nodes across all tasks.
    """
    edges_df = materialize(_to_undirected_edges(raw_edges_df), "links")
    labels_df = edges_df.limit(0).toDF("node", "component")
    rounds = []
    while not edges_df.isEmpty():
        nodes_df = materialize(_choose_leaders(edges_df, seed=len(rounds)), "leaders")
        leaders_df = nodes_df.select("node", "leader")
        hot_keys = find_hot_keys(nodes_df, "node", "degree")
        rounds.append((leaders_df, hot_keys))
        for _ in ("one end", "the other"):
            edges_df = join_salted(edges_df, leaders_df, "node", hot_keys).select(
                "other", "leader"
            )
            edges_df = edges_df.toDF("node", "other")
        edges_df = materialize(_to_undirected_edges(edges_df), "links")

    for leaders_df, hot_keys in reversed(rounds):
        joined_df = join_salted(
            leaders_df,
            labels_df.toDF("leader", "component"),
            "leader",
            hot_keys,
            "left",
        )
        labels_df = joined_df.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels_df


def _to_undirected_edges(edges_df: DataFrame) -> DataFrame:
    valid_df = edges_df.toDF("a", "b").filter("a != b")
    return valid_df.selectExpr(
        "least(a, b) AS node", "greatest(a, b) AS other"
    ).distinct()


def _choose_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    node_hash, neighbour_hash = (
        F.xxhash64(F.lit(seed), name) for name in ("node", "other")
    )
    leader = F.when(node_hash <= F.min(neighbour_hash), F.col("node")).otherwise(
        F.min_by("other", neighbour_hash)
    )
    bidirectional_df = edges_df.union(edges_df.select("other", "node"))
    return bidirectional_df.groupBy("node").agg(
        leader.alias("leader"), F.count("*").alias("degree")
    )
