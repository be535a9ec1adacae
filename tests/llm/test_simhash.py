import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from balancete.llm import simhash
from balancete.llm.components import connected_components
from balancete.llm.queries import near_duplicate_groups, read_table
from balancete.llm.trie_join import link_fingerprints
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    generate_text,
    make_documents_df,
    with_clashing_columns,
)


def fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[pos : pos + 4])
        for pos in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def partition(edges):
    """Return the connected components of an edge list as sets of nodes."""
    components = {}
    for a, b in edges:
        if b not in components.setdefault(a, {a}):
            components[a] |= components.get(b, {b})
            components.update(dict.fromkeys(components[a], components[a]))
    return {frozenset(members) for members in components.values()}


def find_near_duplicate_pairs(fingerprints, budget):
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    pairs = np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= budget)
    return [(fingerprints[a], fingerprints[b]) for a, b in pairs if a < b]


def test_fingerprints_match_reference_on_short_edge_case_and_long_texts(spark):
    rows = [
        *EDGE_CASE_TEXTS,
        *((n, generate_text(n, n)) for n in (1, 3, 4, 5, 40_000)),
        (7, "a " * 200_000),
    ]
    actual = simhash.add_fingerprints(make_documents_df(spark, rows)).collect()
    assert [row.fingerprint % 2**64 for row in actual] == [
        fingerprint(text) for _, text in rows
    ]


@pytest.mark.parametrize("budget, max_cell", [(0, 1000), (4, 1000), (4, 25)])
def test_trie_join_components_match_brute_force(spark, budget, max_cell):
    rng = random.Random(budget)
    fingerprints = {0, -1, -(2**63), 2**63 - 1}
    for cluster_size, n_bits in [(2, 64)] * 150 + [(30, 64)] * 5 + [(250, 16)]:
        centre, variable_bits = rng.getrandbits(64), rng.sample(range(64), n_bits)
        for _ in range(cluster_size):
            flip_mask = sum(
                1 << bit for bit in rng.sample(variable_bits, rng.randint(0, 6))
            )
            fingerprints.add((centre ^ flip_mask) - 2**63)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = link_fingerprints(fingerprints_df, budget, max_cell).collect()
    assert partition(edges) == partition(
        find_near_duplicate_pairs(list(fingerprints), budget)
    )


def test_dense_cluster_has_bounded_edge_count(spark):
    fingerprints_df = spark.range(1 << 13).toDF("fingerprint")
    edges_df = link_fingerprints(fingerprints_df, 4)
    assert edges_df.count() < 15 << 13
    assert edges_df.select("node").distinct().count() == (1 << 13) - 1


def test_connected_components_handles_chain_star_and_edge_cases(spark, no_broadcast):
    edges = (
        [(i, i + 1) for i in range(12)]
        + [(100, i) for i in range(101, 900)]
        + [(900, 899)]
    )
    degenerate_edges = [(None, 1), (5000, 5000), (3, 2), (3, 2)]
    labels = connected_components(
        spark.createDataFrame(edges + degenerate_edges, "x long, y long")
    ).collect()
    assert partition(labels) == partition(edges)
    assert len(labels) == 13 + 801 and len({row.component for row in labels}) == 2


def test_sample_document_groups_match_brute_force(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").collect()
    fingerprints = {row.doc_id: fingerprint(row.text) for row in docs}
    distinct_values = list(set(fingerprints.values()))
    groups = partition(
        [
            *find_near_duplicate_pairs(distinct_values, 4),
            *zip(distinct_values, distinct_values),
        ]
    )
    group_by_fingerprint = {value: group for group in groups for value in group}
    min_doc_ids = {
        group_by_fingerprint[fingerprints[doc_id]]: doc_id
        for doc_id in sorted(fingerprints, reverse=True)
    }
    expected = [
        (i, f"{value:016x}", min_doc_ids[group_by_fingerprint[value]])
        for i, value in fingerprints.items()
    ]
    result_df = near_duplicate_groups(spark, sample_dir).drop("component_size")
    assert to_multiset(result_df.collect()) == to_multiset(expected)


def test_deduplication_handles_edge_cases_and_many_duplicates(spark, no_broadcast):
    duplicates_df = spark.range(1000, 3000).select("id", F.lit(generate_text(1, 50)))
    docs_df = with_clashing_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS).union(duplicates_df),
        "fingerprint",
        "component",
    )
    groups_df = (
        simhash.group_near_duplicates(docs_df)
        .groupBy("component_id", "component_size")
        .count()
    )
    edge_case_groups = [
        (901, 4, 4),
        (None, 1, 1),
        (904, 1, 2),
        (905, 2, 2),
        (906, 1, 1),
    ]
    assert to_multiset(groups_df.collect()) == to_multiset(
        [*edge_case_groups, (1000, 2000, 2000)]
    )

    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id").collect()) == to_multiset(
        zip([901, None, 904, 904, 905, 906, 1000])
    )


def test_handles_empty_input(spark):
    assert simhash.group_near_duplicates(make_documents_df(spark, [])).collect() == []
