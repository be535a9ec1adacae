"""Tests that sketches, samples and previews stay within error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from math import sqrt

import pytest

from balancete.analytics import audits
from balancete.plans import categories, quality
from balancete.plans.inputs_sql import CATEGORY, QUARTER
from balancete.plans.ledger import preview_ledger
from balancete.schemas import STORED_LEDGER
from balancete.sources.datasets import read_table
from tests.builders import entry, ledger
from tests.helpers import rows, sql_rows

CATEGORIZED_LEDGER_SQL = f"""(
    SELECT *, {CATEGORY} AS category, {QUARTER} AS quarter FROM stored_ledger
    WHERE descricao IS NOT NULL AND data_ref IS NOT NULL)"""


def test_distinct_insurers_are_estimated_within_five_percent(spark, data_dir):
    exact_rows = sql_rows(
        data_dir,
        f"""SELECT category, quarter, count(*), count(DISTINCT reg_ans) FROM {CATEGORIZED_LEDGER_SQL}
        GROUP BY category, ROLLUP (quarter)""",
    )
    approx_df = categories.approx_distinct_insurers(spark, data_dir)
    for (*group, approx_count), (*expected_group, exact_count) in zip(
        rows(approx_df), rows(exact_rows), strict=True
    ):
        assert group == expected_group
        assert approx_count >= 1 and approx_count == pytest.approx(
            exact_count, rel=0.05, abs=2
        )


def test_approx_quantiles_are_stored_balances_within_rank_tolerance(spark, data_dir):
    exact_rows = sql_rows(
        data_dir,
        f"SELECT category, quarter, list_sort(list(vl_saldo_final)) FROM {CATEGORIZED_LEDGER_SQL} GROUP BY ALL",
    )
    approx_rows = rows(categories.approx_balance_quantiles(spark, data_dir))
    for approx_row, (category, quarter, balances) in zip(
        approx_rows, rows(exact_rows), strict=True
    ):
        assert approx_row[:3] == (category, quarter, len(balances))
        for quantile, probability in zip(approx_row[3:], (0.5, 0.9, 0.99), strict=True):
            assert quantile in balances
            assert (
                bisect_left(balances, quantile) / len(balances) <= probability + 0.005
            )
            assert (
                bisect_right(balances, quantile) / len(balances) >= probability - 0.005
            )


def test_preview_returns_five_stored_rows(spark, data_dir):
    preview_counts = Counter(rows(preview_ledger(spark, data_dir)))
    assert preview_counts.total() == 5
    assert preview_counts <= Counter(sql_rows(data_dir, "FROM stored_ledger"))


def test_audit_sample_has_expected_size_per_date(spark, data_dir):
    stored_counts = Counter(sql_rows(data_dir, "FROM stored_ledger"))
    probabilities = {row: min(1, abs(float(row[2])) / 1e8) for row in stored_counts}
    sample = rows(quality.audit_sample(spark, data_dir))
    sampled_counts = Counter(row[:5] for row in sample)

    assert sampled_counts <= stored_counts
    assert all(row[5] == pytest.approx(probabilities[row[:5]]) for row in sample)
    deterministic_rows = [
        row for row, probability in probabilities.items() if probability in (0, 1)
    ]
    assert all(
        sampled_counts[row] == stored_counts[row] * probabilities[row]
        for row in deterministic_rows
    )
    expected_by_date = defaultdict(float)
    for row, n_copies in stored_counts.items():
        expected_by_date[row[4]] += n_copies * probabilities[row]
    actual_by_date = Counter(row[4] for row in sample)
    assert all(
        abs(actual_by_date[day] - mean) <= 5 + 5 * sqrt(mean)
        for day, mean in expected_by_date.items()
    )


def test_audit_sample_depends_on_seed_but_not_row_order(spark, sample_dir):
    ledger_df = read_table(spark, sample_dir, STORED_LEDGER)
    sample = rows(audits.sample_for_audit(ledger_df, seed=3))
    assert rows(audits.sample_for_audit(ledger_df.repartition(5), seed=3)) == sample
    assert rows(audits.sample_for_audit(ledger_df, seed=4)) != sample


def test_duplicate_rows_are_sampled_independently_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(audits, "_COPIES_PER_PORTION", 300)
    duplicates_df = ledger(
        spark, *[entry(1, 25_000_000), entry(2, -100_000_000), entry(3, 0)] * 4000
    )
    sampled_counts = dict(
        audits.sample_for_audit(duplicates_df, seed=1)
        .groupBy("reg_ans")
        .count()
        .collect()
    )
    assert sampled_counts == {1: pytest.approx(1000, abs=5 * sqrt(1000)), 2: 4000}
