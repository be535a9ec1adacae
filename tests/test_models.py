"""Tests for models using reference solutions, holdout data and injected anomalies."""

import random
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from balancete.models import account_groups, forecast, gap_filling, peer_groups
from balancete.plans.inputs_sql import CLAIMS_CTE
from balancete.schemas import (
    STORED_LEDGER,
)
from balancete.sources.datasets import read_table
from tests.builders import entry, make_df, ledger, line, statements
from tests.helpers import assert_same_rows, rows, sql_rows

QUARTERS = [date(year, month, 1) for year in (2023, 2024) for month in (1, 4, 7, 10)]
BALANCES_SCHEMA = (
    "reg_ans bigint, quarter_start date, cd_conta string, vl_saldo_final decimal(30,2)"
)


def _get_quarterly_spend(data_dir) -> dict[int, dict[date, Decimal]]:
    spend_by_insurer = defaultdict(dict)
    for insurer, quarter, spend in sql_rows(
        data_dir, f"WITH {CLAIMS_CTE} FROM quarterly_spend"
    ):
        if quarter in QUARTERS:
            spend_by_insurer[insurer][quarter] = spend
    return spend_by_insurer


def test_gap_filling_does_not_impute_across_disconnected_quarters(spark):
    observed = [
        (1, 0, 10),
        (1, 1, 20),
        (2, 1, 60),
        (2, 0, -5),
        (3, 6, 7),
        (3, 7, 21),
        (4, 6, 2),
    ]
    entries = [
        entry(insurer, spend, dated=str(QUARTERS[i])) for insurer, i, spend in observed
    ]
    imputed = gap_filling.fill_missing_quarters(ledger(spark, *entries), [2023, 2024])
    assert_same_rows(imputed, [(2, QUARTERS[0], 30.0, 1), (4, QUARTERS[7], 6.0, 1)])


def test_forecast_beats_naive_baseline_without_target_leakage(spark, sample_dir):
    ledger_df = read_table(spark, sample_dir, STORED_LEDGER)
    target_quarter = QUARTERS[-1]
    forecasts = forecast.forecast_spend(ledger_df, target_quarter)
    holdout_forecasts = forecast.forecast_spend(
        ledger_df.filter(F.col("data_ref") < target_quarter).repartition(3),
        target_quarter,
    )
    assert rows(holdout_forecasts) == rows(forecasts)

    actual = {
        insurer: float(series.get(target_quarter, 0))
        for insurer, series in _get_quarterly_spend(sample_dir).items()
    }
    eval_rows = [row for row in forecasts.collect() if actual[row.reg_ans] > 0]
    model_error, naive_error = (
        median(abs(float(row[column]) / actual[row.reg_ans] - 1) for row in eval_rows)
        for column in ("forecast", "last_spend")
    )
    assert len(eval_rows) >= 100 and model_error <= 0.9 * naive_error
    metrics = forecast.forecast_errors(forecasts, ledger_df, target_quarter).first()
    assert tuple(metrics) == pytest.approx(
        (len(eval_rows), model_error, naive_error), abs=0.01
    )


def _best_kmeans_cost(points: np.ndarray, k: int) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(60):
        centroids = rng.choice(points, k, replace=False)
        for _ in range(30):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == cluster].mean(axis=0) for cluster in set(labels)]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("n_profiles", [0, 1, 3, 5])
def test_identical_profiles_share_peer_group_under_skew(spark, n_profiles):
    profile_by_insurer = [*range(n_profiles), *[0] * 300] if n_profiles else []
    balances = [
        (insurer, QUARTERS[0], code, Decimal("0.07") * (insurer + 1) * weight)
        for insurer, profile in enumerate(profile_by_insurer)
        for code, weight in (("41", 1), ("43", 2 + 10**profile))
    ]
    members = rows(
        peer_groups.find_peer_groups(make_df(spark, balances, BALANCES_SCHEMA)).members
    )
    pairs = {(profile_by_insurer[insurer], group) for insurer, group, _ in members}
    assert len(members) == len(profile_by_insurer)
    assert len(pairs) == len({group for _, group in pairs}) == n_profiles


def _most_frequent_group(group_counts: Counter) -> str:
    return min(group_counts, key=lambda group: (-group_counts[group], group))


def test_classifier_predicts_from_description_and_ignores_account_code(spark):
    training = [
        ("Sales costs", "421"),
        ("Bank costs", "441"),
        *[("Medical costs", "411")] * 2,
    ]
    unseen = ["BÁNK COSTS (old)", "sales!", "zzz", None]
    records = statements(
        spark,
        *(line(text=text, account=account) for text, account in training * 3),
        *(line(text=text, account="99", file="new") for text in unseen),
    )
    result = account_groups.classify_accounts(records, F.col("source_file") != "new")
    assert [row[3] for row in rows(result.predictions)] == ["44", "42", "41", "41"]
    assert rows(result.accuracy) == [(4, 0.0)]

    untrained_predictions = account_groups.classify_accounts(
        records, F.lit(False)
    ).predictions
    assert [row.predicted_group for row in untrained_predictions.collect()] == [
        None
    ] * 16
