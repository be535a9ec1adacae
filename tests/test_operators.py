"""Tests for join, ranking, graph and similarity operators against brute force and under skew."""

import random
import statistics
from collections import Counter
from datetime import date
from decimal import Decimal
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from balancete.operators import aggregates, columns, filters, joins, ranking, statements
from balancete.operators.components import label_components
from balancete.operators.similarity import find_one_edit_links, find_similar_sets
from tests import brute_force, builders
from tests.builders import entry, make_df, ledger, line
from tests.helpers import assert_same_rows, physical_plan, rows


@pytest.fixture
def skewed_facts(spark):
    """Return a fact table where a third of the rows have key 7 and a third have a null key."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END")
    return spark.range(0, 24_000, numPartitions=8).select("id", key.alias("key"))


@pytest.fixture
def dimension(spark):
    return spark.range(1, 9000, 2).select(
        F.col("id").cast("int").alias("key"), F.hex("id")
    )


@pytest.fixture
def many_partitions(set_conf):
    """Disable AQE partition coalescing so small shuffles are distributed like large ones."""
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed_facts, dimension, no_broadcast, how):
    expected = skewed_facts.join(dimension, "key", how)
    assert_same_rows(joins.salted_join(skewed_facts, dimension, ["key"], how), expected)


def test_salted_join_spreads_hot_and_null_keys(
    skewed_facts, dimension, no_broadcast, many_partitions
):
    joined = joins.salted_join(skewed_facts, dimension, ["key"], "left")
    key_partition_counts = Counter(rows(joined.select("key", F.spark_partition_id())))
    assert max(key_partition_counts.values()) <= 4000


def test_lookup_join_broadcasts_only_below_size_limit(
    spark, skewed_facts, set_conf, monkeypatch
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "1")
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    small_df, large_df = (
        make_df(spark, [(7, "x" * n)], "key bigint, name string") for n in (10, 1000)
    )
    assert "Broadcast" in physical_plan(
        joins.lookup_join(skewed_facts, small_df, ["key"])
    )
    assert "Broadcast" not in physical_plan(
        joins.lookup_join(skewed_facts, large_df, ["key"])
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_shuffles_large_dimension_regardless_of_size_estimate(
    skewed_facts, dimension, monkeypatch, how
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    joined = joins.lookup_join(skewed_facts, dimension, ["key"], how)
    assert_same_rows(
        joined, skewed_facts.join(dimension, "key", how).select(joined.columns)
    )
    assert "Broadcast" not in physical_plan(joined)


def test_upsert_replaces_whole_rows(spark):
    target_df = make_df(
        spark, [(1, "a", "x"), (2, "b", "y")], "id int, name string, note string"
    )
    updates_df = make_df(spark, [(2, None), (3, "c")], "id int, name string")
    expected = [(1, "a", "x"), (2, None, None), (3, "c", None)]
    assert rows(joins.upsert(target_df, updates_df, ["id"])) == expected


def test_conversions_skip_missing_columns_and_accept_extra_date_formats(spark):
    df = make_df(spark, [("1/4/2024",), (" 2.4.24",), ("soon",)], "data_ref string")
    assert rows(columns.parse_amounts(columns.clean_text(df))) == rows(df)
    parsed = columns.parse_dates(df, other_formats=["d.M.yy"])
    assert rows(parsed) == [(None,), (date(2024, 4, 1),), (date(2024, 4, 2),)]


def test_filter_within_bounds_is_inclusive(spark):
    amounts = make_df(
        spark, [(n,) for n in (-101, -100, 0, 100, 101, None)], "amount int"
    )
    assert rows(filters.filter_within_bounds(amounts, Decimal(100), ["amount"])) == [
        (-100,),
        (0,),
        (100,),
    ]


def test_trailing_period_clamps_start_to_month_end_and_has_no_upper_bound(spark):
    days = ["2024-02-28", "2024-02-29", "2030-01-01", None]
    ledger_df = ledger(spark, *(entry(dated=day) for day in days))
    recent = filters.filter_trailing_period(ledger_df, 3, date(2024, 5, 31))
    assert rows(recent.select("data_ref")) == [
        (date(2024, 2, 29),),
        (date(2030, 1, 1),),
    ]


def test_union_batches_matches_columns_by_name_and_keeps_duplicates(spark):
    left_df = make_df(spark, [(1, 2)], "a int, b int")
    right_df = make_df(spark, [(2, 1)], "b int, a int")
    assert rows(aggregates.union_batches([left_df, right_df])) == [(1, 2), (1, 2)]


@pytest.mark.parametrize(("chunk_size", "kept"), [(50_000, [0, 2]), (3, [0, 2, 3, 4])])
def test_dedupe_first_deduplicates_within_each_chunk(spark, chunk_size, kept):
    records = builders.statements(spark, *map(line, ["1", "01", "2", "1", "2"]))
    deduplicated = statements.dedupe_first(records, chunk_size).collect()
    assert sorted(row.record_no for row in deduplicated) == kept
    assert len(deduplicated) + sum(row.n_dropped for row in deduplicated) == 5


@pytest.mark.parametrize("within", [[], ["list"]])
def test_top_k_breaks_ties_with_nulls_last(spark, within):
    totals = [(0, None, 5), (0, "b", 5), (0, "B", 5), (0, "z", 6), (0, "a", -1)]
    candidates = make_df(spark, totals, "list int, name string, total int")
    ranked = ranking.top_k(candidates, "total", 4, ["name"], within)
    assert rows(ranked.select("place", "name")) == [
        (1, "z"),
        (2, "B"),
        (3, "b"),
        (4, None),
    ]


def _generate_values_by_group() -> dict[int, list[float]]:
    rng = random.Random(3)
    return {
        1: [rng.choice([-1, 0, 1]) * 10 ** rng.uniform(-9, 20) for _ in range(500)],
        2: [1000 + rng.randrange(40) / 1000 for _ in range(301)],
        3: [2.5],
        4: [-3.0, 8.0],
    }


@pytest.fixture
def numbers(spark):
    data = [
        (group, value)
        for group, values in _generate_values_by_group().items()
        for value in values
    ]
    return make_df(spark, [*data, (3, None), (5, None)], "list int, value double")


def test_running_totals_count_smaller_values(numbers):
    expected = {
        (
            group,
            value,
            values.count(value),
            sum(other < value for other in values),
            len(values),
        )
        for group, values in _generate_values_by_group().items()
        for value in values
    }
    assert rows(
        ranking.compute_running_totals(numbers, ["list"], "value", n=F.lit(1))
    ) == sorted(expected)


def test_exact_median(numbers):
    expected = [
        (group, statistics.median(values))
        for group, values in _generate_values_by_group().items()
    ]
    assert rows(ranking.exact_median(numbers, ["list"], "value")) == expected


def test_connected_components_handle_long_chains_hubs_and_cycles(
    spark, many_partitions
):
    rng = random.Random(5)
    nodes = rng.sample(range(-1000, 1000), 700)
    chain_edges = list(pairwise(nodes[:200]))
    hub_edges = [(nodes[200], node) for node in nodes[200:450]]
    random_edges = [tuple(rng.choices(nodes[450:], k=2)) for _ in range(150)]
    edges = chain_edges + hub_edges + random_edges * 2

    components = label_components(
        make_df(spark, [(node,) for node in nodes], "node bigint"),
        make_df(spark, edges, "node bigint, other bigint"),
    )
    assert dict(components.collect()) == brute_force.components(nodes, edges)


def test_connected_components_merge_across_arrow_batches(spark, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    components = label_components(
        spark.range(251).toDF("node"),
        spark.range(250).selectExpr("id AS node", "id + 1 AS other"),
    )
    assert dict(components.collect()) == dict.fromkeys(range(251), 0)


def _is_one_edit_apart(left: str, right: str) -> bool:
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    shorter, longer = sorted((left, right), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_one_edit_links_match_brute_force_components(spark):
    rng = random.Random(11)
    random_texts = {
        "".join(rng.choices("ab é𝔸", k=rng.randrange(3, 7))) for _ in range(300)
    }
    texts = dict(enumerate(sorted(random_texts | {"", "x", "yz", "zy"})))
    one_edit_pairs = [
        pair
        for pair in combinations(texts, 2)
        if _is_one_edit_apart(*map(texts.get, pair))
    ]

    links = rows(
        find_one_edit_links(make_df(spark, texts.items(), "node bigint, text string"))
    )
    assert {(other, node) for node, other in links} <= set(one_edit_pairs)
    assert brute_force.components(texts, links) == brute_force.components(
        texts, one_edit_pairs
    )


def test_one_edit_links_do_not_truncate_long_texts(spark):
    prefix = "abc" * 40_000
    texts = enumerate(
        [
            prefix + "x",
            prefix + "y",
            prefix + "zzz",
            prefix[:60_000] + prefix[60_001:] + "zzz",
        ]
    )
    links = find_one_edit_links(make_df(spark, texts, "node bigint, text string"))
    assert set(rows(links)) == {(1, 0), (3, 2)}


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_find_similar_sets_returns_all_pairs_meeting_jaccard_threshold(
    spark, threshold
):
    rng = random.Random(13)
    token_sets = [
        set(rng.sample("abcdefghijklmnop", rng.randrange(1, 14))) for _ in range(250)
    ]
    expected = [
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(token_sets), 2)
        if Fraction(len(a & b), len(a | b)) >= threshold
    ]
    tokens_df = make_df(
        spark, enumerate(map(sorted, token_sets)), "node bigint, tokens array<string>"
    )
    actual = find_similar_sets(tokens_df, threshold).collect()
    assert_same_rows([(*sorted(row[:2]), row.similarity) for row in actual], expected)


def test_bloom_filter_flags_only_rows_with_duplicate_keys(spark):
    key = F.expr("CASE WHEN id < 10 THEN id % 5 WHEN id >= 12 THEN id END")
    df = spark.range(5000, numPartitions=4).withColumn("key", key)
    unique_df, candidates_df = joins.DuplicateKeyBloomFilter(df, ["key"]).split(df)
    assert rows(candidates_df.select("id")) == [(i,) for i in range(12)]
    assert unique_df.count() == 4988
