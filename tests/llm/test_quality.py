import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from balancete.llm import mcd, quality
from balancete.llm.queries import quality_results, read_table
from balancete.llm.text_statistics import text_statistics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    generate_text,
    make_documents_df,
    with_clashing_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    frequencies = Counter(trigrams)
    repeated_positions = {
        pos + k
        for pos, trigram in enumerate(trigrams)
        if frequencies[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_reference_on_random_edge_case_and_long_texts(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "é", "#", " ", " ", "\n", "\t", "\r\n"]
    rows = [
        (i, "".join(rng.choices(fragments, k=i))) for i in range(200)
    ] + EDGE_CASE_TEXTS
    rows += [(1, generate_text(1, 100_000)), (2, "same\n" * 100_000), (3, "a a a a")]
    actual = (
        make_documents_df(spark, rows).select(text_statistics(F.col("text"))).collect()
    )
    assert [row[0][:5] for row in actual] == [counts(text or "") for _, text in rows]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_mcd_estimates_are_robust_to_one_third_outliers(
    spark, set_conf, broadcast_limit
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rng = np.random.default_rng(1)
    covariance = np.array([[4.0, 1.8], [1.8, 1.0]])
    rows = []
    for cohort, centre in enumerate([(0, 0), (50, -20)]):
        inliers = rng.multivariate_normal(centre, covariance, 2000)
        # Multivariate outliers: neither coordinate is anomalous on its own.
        outliers = rng.normal(centre, 0.3, (1000, 2)) + (3, -2)
        rows += [(cohort, vector) for vector in np.vstack([inliers, outliers]).tolist()]
    vectors_df = spark.createDataFrame(
        rows, "cohort long, vector array<double>"
    ).coalesce(2)
    estimates = sorted(mcd.fit_mcd(vectors_df, [0.01, 0.01], support=0.6).collect())
    assert np.allclose(
        [row.centre for row in estimates], [(0, 0), (50, -20)], atol=0.15
    )
    for row in estimates:
        assert row.n == 3000
        assert np.allclose(
            np.linalg.inv(np.reshape(row.precision, (2, 2))), covariance, rtol=0.15
        )


def test_filter_uses_per_source_baselines_and_handles_edge_cases(spark):
    rows = [(i, generate_text(i, 150), "pt", "news") for i in range(100)]
    rows += [
        (i, generate_text(i, 150).upper(), "pt", "telegrams") for i in range(100, 160)
    ]
    accepted = [
        *rows,
        (200, generate_text(200, 150), "pt", None),
        (None, generate_text(201, 150), None, None),
        (202, generate_text(202, 30_000), "xx", "news"),
        (203, generate_text(203, 150).upper(), "pt", "telegrams"),
        rows[0],
    ]
    rejected = [
        (203, generate_text(203, 150).upper(), "pt", "news"),
        (204, generate_text(204, 150).replace(" ", " | "), None, "tiny"),
        (205, "buy it now " * 50, "pt", "news"),
        *((doc_id, text, "pt", "news") for doc_id, text in EDGE_CASE_TEXTS),
    ]
    docs_df = spark.createDataFrame(accepted + rejected, DOCUMENT_SCHEMA).coalesce(2)
    docs_df = with_clashing_columns(docs_df, "kept", "counts", "cohort", "n_words", "x")
    result_df = quality.filter_by_quality(docs_df)
    assert result_df.columns == docs_df.columns
    assert to_multiset(row[:4] for row in result_df.collect()) == to_multiset(accepted)


def test_low_quality_duplicates_do_not_skew_baseline(spark):
    clean = [(i, generate_text(i, 150), "pt", "news") for i in range(100)]
    low_quality_text = generate_text(100, 150).replace(" ", " | ")
    duplicates = [(i, low_quality_text, "pt", "news") for i in range(1000, 1200)]
    near_duplicates = [
        (i, f"{low_quality_text} {i}", "pt", "news") for i in range(2000, 2200)
    ]
    mirror_rows = [(i, low_quality_text, "pt", "mirror") for i in range(3000, 3200)]
    docs_df = spark.createDataFrame(
        clean + duplicates + near_duplicates + mirror_rows, DOCUMENT_SCHEMA
    )
    accepted = quality.evaluate_quality(docs_df.coalesce(2)).filter("kept").collect()
    assert sorted(row.doc_id for row in accepted) == list(range(100))


def test_small_or_empty_corpus_falls_back_to_base_rules(spark):
    rows = [(1, generate_text(1, 50), "pt", "a"), (2, generate_text(2, 49), "pt", "a")]
    docs_df = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    result_df = quality.evaluate_quality(docs_df).select(
        "doc_id", "base_failed", "kept", "distance"
    )
    assert to_multiset(result_df.collect()) == [
        (1, False, True, None),
        (2, True, False, None),
    ]
    assert quality.evaluate_quality(docs_df.limit(0)).collect() == []


def test_quality_results_agree_with_held_out_labels(spark, sample_dir):
    evaluated_df = quality_results(spark, sample_dir).filter("NOT base_failed")
    labelled_df = evaluated_df.join(read_table(spark, sample_dir, "labels"), "doc_id")
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05
