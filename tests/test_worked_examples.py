"""Tests for reports on small synthetic datasets, with expected values calculated by hand."""

from datetime import date, datetime
from decimal import Decimal

from balancete.analytics import audits, deliveries, names, rankings, spending
from balancete.operators.registry import find_key_violations
from balancete.operators.statements import conform_schema
from balancete.schemas import PREMIUM_INCOME
from tests.builders import (
    entry,
    make_df,
    ledger,
    line,
    registry,
    make_registry_df,
    statements,
)
from tests.helpers import assert_same_rows

# Quarter start dates for 2023 and 2024.
QUARTERS = [date(year, month, 1) for year in (2023, 2024) for month in (1, 4, 7, 10)]

BALANCES_SCHEMA = (
    "reg_ans bigint, quarter_start date, cd_conta string, descricao string,"
    " vl_saldo_final decimal(30,2)"
)


def balances(spark, *rows):
    return make_df(
        spark, [(*row[:-1], Decimal(row[-1])) for row in rows], BALANCES_SCHEMA
    )


def test_market_concentration(spark):
    entries = [
        # Market shares are 50%, 30%, 10% and 10%, so the top two insurers total exactly 80%.
        *(entry(1, 125, 100), entry(1, 125, 100, dated="2024-12-31")),
        *(entry(2, 30), entry(3, 10), entry(4, 10)),
        *(
            entry(5, 7, 7),
            entry(6, -1),
            entry(7, 9, dated=None),
            entry(8, 9, text="RENT"),
        ),
        *(entry(reg_ans, 5, dated="2024-01-01") for reg_ans in range(12)),
    ]
    expected = [
        (QUARTERS[4], 12, 60, 10 / 12, 1 / 12, 10),
        (QUARTERS[7], 4, 100, 1.0, 0.36, 2),
    ]
    assert_same_rows(
        spending.compute_market_concentration(ledger(spark, *entries)), expected
    )


def test_claims_ratio(spark):
    claims = [
        entry(reg_ans, spend)
        for reg_ans, spend in {1: 10, 2: 20, 3: 60, 4: 90, 5: 5}.items()
    ]
    premiums = {1: 100, 2: 100, 3: 100, 4: 100, 5: 0, 6: 50}
    income = [
        entry(reg_ans, amount, text=PREMIUM_INCOME)
        for reg_ans, amount in premiums.items()
    ]
    prior_year_claim = entry(1, 8, 1, dated="2023-01-01")
    result_df = spending.compute_claims_ratio(
        ledger(spark, *claims, *income, prior_year_claim)
    )
    expected = [
        (1, 2023, 7, None, None, None),
        (1, 2024, 10, 100, 0.1, 0.4),
        (2, 2024, 20, 100, 0.2, 0.4),
        (3, 2024, 60, 100, 0.6, 0.4),
        (4, 2024, 90, 100, 0.9, 0.4),
        (5, 2024, 5, 0, None, 0.4),
        (6, 2024, None, 50, None, 0.4),
    ]
    assert_same_rows(result_df, expected)


def test_spend_growth_does_not_forward_fill_missing_quarters(spark):
    spends = {0: 10, 1: 0, 4: 15, 5: 7, 7: 1}
    entries = [
        entry(1, 100 + spend, 100, dated=str(QUARTERS[n]))
        for n, spend in spends.items()
    ]
    expected = [
        (1, QUARTERS[0], 10, None, None, None, 10, 1),
        (1, QUARTERS[1], 0, 10, None, None, 10, 2),
        (1, QUARTERS[4], 15, None, 10, 0.5, 15, 2),
        (1, QUARTERS[5], 7, 15, 0, None, 22, 2),
        (1, QUARTERS[7], 1, None, None, None, 23, 3),
    ]
    assert_same_rows(spending.compute_spend_growth(ledger(spark, *entries)), expected)


def test_account_rollup_check(spark):
    accounts = {
        "4": "100",
        "41": "60",
        "4101": "59.99",
        "4201": "40",
        "420101": "40",
        "3": "7",
    }
    rows = [(1, QUARTERS[0], code, None, closing) for code, closing in accounts.items()]
    rows += [
        (1, QUARTERS[1], "4", None, "5"),
        (2, QUARTERS[0], "4", None, "5"),
        (2, QUARTERS[0], "4999", None, "8"),
    ]
    expected = [
        (1, QUARTERS[0], "41", 60, 1, Decimal("59.99"), Decimal("0.01")),
        (2, QUARTERS[0], "4", 5, 1, 8, -3),
    ]
    assert_same_rows(audits.find_rollup_mismatches(balances(spark, *rows)), expected)


def test_restatement_diff(spark):
    rows = [
        (1, 5, "Saúde"),
        (1, 5, "SAUDE"),
        (1, 3, "RENT"),
        (1, 2, "GONE"),
        (2, 9, "RENT"),
    ]
    old_df = ledger(
        spark, *(entry(reg_ans, closing, text=text) for reg_ans, closing, text in rows)
    )
    new_df = balances(
        spark,
        (1, QUARTERS[7], "1", "saude", 10),
        (1, QUARTERS[7], "2", "RENT", 4),
        (1, QUARTERS[7], "3", "NEW", 0),
        (1, QUARTERS[6], "2", "RENT", 1),
        (2, QUARTERS[7], "2", None, 1),
    )
    expected = [
        (1, QUARTERS[7], "GONE", 2, None, "removed"),
        (1, QUARTERS[7], "NEW", None, 0, "added"),
        (1, QUARTERS[7], "RENT", 3, 4, "changed"),
    ]
    assert_same_rows(audits.diff_restatements(old_df, new_df), expected)


def test_movement_outliers(spark):
    movements_by_insurer = {
        # Median 12.5, median absolute deviation 1.5: 27.5 is at the threshold and is not flagged.
        1: [10, 11, 12, 13, 14, "27.51"],
        2: [10, 11, 12, 13, 14, "27.5"],
        3: [10, 10, 10, 10, 10, 999],
        4: [10, 11, 12, 13, 999],
    }
    entries = [
        entry(reg_ans, movement, text="Rent", dated=str(quarter))
        for reg_ans, movements in movements_by_insurer.items()
        for quarter, movement in zip(QUARTERS[:3] + QUARTERS[5:], movements)
    ]
    expected = [(1, "RENT", QUARTERS[7], Decimal("27.51"), 12.5, 1.5)]
    assert_same_rows(audits.flag_movement_outliers(ledger(spark, *entries)), expected)


def test_missing_filings(spark):
    filing_dates = {
        1: ["2023-06-30", "2023-04-01", "2024-01-01"],
        2: [None, "2022-12-31"],
    }
    filing_dates |= {3: list(map(str, QUARTERS)), 9: ["2024-01-01"]}
    entries = [
        entry(reg_ans, dated=day)
        for reg_ans, days in filing_dates.items()
        for day in days
    ]
    insurers_df = registry(spark, {1: "A", 2: None, 3: "C"})
    expected = [
        (1, QUARTERS[0], QUARTERS[0], 1),
        (1, QUARTERS[2], QUARTERS[3], 2),
        (1, QUARTERS[5], QUARTERS[7], 3),
        (2, QUARTERS[0], QUARTERS[7], 8),
    ]
    result_df = audits.find_missing_filings(
        ledger(spark, *entries), insurers_df, [2023, 2024]
    )
    assert_same_rows(result_df, expected)


def test_filing_delays(spark):
    arrivals = [
        ("1", datetime(2024, 12, 30, 23, 59)),
        ("2", datetime(2025, 1, 10)),
        ("002", datetime(2025, 6, 1)),
        ("3", datetime(2025, 1, 20)),
        ("3", datetime(2025, 1, 20)),
        ("4", datetime(2025, 2, 9)),
        ("x", datetime(2030, 1, 1)),
    ]
    statements_df = statements(
        spark, *(line(reg_ans, "bad", received=ts) for reg_ans, ts in arrivals)
    )
    assert_same_rows(
        deliveries.compute_filing_delays(statements_df),
        [(QUARTERS[7], 4, 1, 10, 40, 40)],
    )


def test_top_spenders_backfill(spark):
    rows = [(1, 5, "2023-10-31"), (2, 5, "2023-11-29")]
    rows += [(3, 10, "2024-01-31"), (4, 20, "2024-02-01")]
    ledger_df = ledger(
        spark, *(entry(reg_ans, closing, dated=day) for reg_ans, closing, day in rows)
    )
    insurers_df = registry(spark, {1: "ALFA", 2: "álfa", 3: None, 4: "BETA"})
    january = date(2024, 1, 31)
    february = date(2024, 2, 29)
    march = date(2024, 3, 31)
    expected = [
        (january, 3, 1, "ALFA", 10, None),
        (january, 3, 2, None, 10, None),
        (february, 3, 1, "BETA", 20, None),
        (february, 3, 2, None, 10, 2),
        (february, 3, 3, "álfa", 5, 1),
        (march, 3, 1, "BETA", 20, 1),
        (march, 3, 2, None, 10, 2),
    ]
    result_df = rankings.backfill_top_spenders(
        ledger_df, insurers_df, [january, february, march], [3]
    )
    assert_same_rows(result_df, expected)


def test_top_spenders_by_movement(spark):
    entries = [
        entry(1, 10),
        entry(2, 4),
        entry(3, 6),
        entry(4, 901, 900),
        entry(5, 25, 10),
    ]
    entries += [entry(9, 99), entry(4, 99, dated="2023-12-31")]
    insurers_df = registry(spark, {1: "ZETA", 2: None, 3: None, 4: "ALFA", 5: "BETA"})
    result_df = rankings.top_spenders_by_movement(
        ledger(spark, *entries), insurers_df, 2024, k=3
    )
    assert_same_rows(
        result_df,
        [(1, "BETA", 15, 25, 2), (2, "ZETA", 10, 10, 3), (3, None, 10, 10, 4)],
    )


def test_top_spenders_by_group(spark):
    insurer_rows = [
        (1, None, "Sol"),
        (2, "Beta", "SOL"),
        (3, "BETA", " "),
        (4, "SOL", " "),
    ]
    schema = "registro_ans bigint, razao_social string, nome_fantasia string"
    insurers_df = make_df(spark, [*insurer_rows, (5, "E", None)], schema)
    ledger_df = ledger(spark, entry(2, 3), entry(3, 4), entry(4, 7), entry(9, 99))
    result_df = names.top_spenders_by_group(
        insurers_df, ledger_df, date(2024, 12, 31), [3]
    )
    assert_same_rows(result_df, [(3, 1, 1, None, 3, 7), (3, 2, 4, "SOL", 1, 7)])


def test_conform_statements(spark):
    statements_df = statements(
        spark,
        line(" 007 ", "2,675", "-0,125", "Saúde, S/A", "1/4/2024", file="f"),
        line("2147483648", "1.234,56", "", "x" * 256, "31/02/2024", file="f"),
        line(None, None, None, "x" * 255 + "!", None, file="f"),
    )
    expected = [
        (
            "f",
            0,
            7,
            "Saude SA",
            Decimal("2.68"),
            Decimal("-0.12"),
            date(2024, 4, 1),
            "",
        ),
        (
            "f",
            1,
            *[None] * 5,
            "reg_ans,descricao,vl_saldo_final,vl_saldo_inicial,data_ref",
        ),
        ("f", 2, None, "x" * 255, None, None, None, ""),
    ]
    assert_same_rows(conform_schema(statements_df), expected)


def test_key_violations(spark):
    registry_rows = [
        ("2", "B"),
        ("1", "A"),
        (" +01", "a"),
        ("1", None),
        ("1", "A"),
        ("x", None),
    ]
    result_df = find_key_violations(make_registry_df(spark, *registry_rows))
    assert_same_rows(result_df, [(None, 1, 0, 5), (1, 4, 2, 1)])
