"""Tests for column functions: explicit cases and property-based checks against pure Python."""

import sys
import unicodedata
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from balancete.functions import dates, numbers, paths, text
from tests import brute_force
from tests.builders import make_df

DECOMPOSED = "SAU\N{COMBINING ACUTE ACCENT}DE"

# Each example is a whole column, because Spark job startup far outweighs the per-value cost.
few_large_examples = settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def column_strategy(pattern: str):
    return st.lists(st.from_regex(pattern, fullmatch=True), min_size=80, max_size=120)


def apply(spark, column_fn, values, data_type="string") -> list:
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def assert_cases(spark, column_fn, cases: dict, data_type="string") -> None:
    cases = cases | {None: None}
    assert dict(zip(cases, apply(spark, column_fn, cases, data_type))) == cases


def test_clean_text_folds_accents_and_preserves_whitespace(spark):
    cases = {
        "SAÚDE/ MÉDICO": "SAUDE MEDICO",
        DECOMPOSED: "SAUDE",
        " a - b_c ": " a  bc ",
        "a\xa0b\n\x1c": "a\xa0b\n\x1c",
        "1º ß": "1 ",
        "?!": "",
    }
    assert_cases(spark, text.clean_text, cases)


def test_clean_text_without_accent_folding_removes_precomposed_letters(spark):
    cases = {"SAÚDE/ MÉDICO": "SADE MDICO", DECOMPOSED: "SAUDE"}
    assert_cases(spark, lambda value: text.clean_text(value, fold_accents=False), cases)


@pytest.mark.parametrize("fold_accents", [True, False])
def test_clean_text_matches_reference_and_is_idempotent_for_all_characters(
    spark, fold_accents
):
    characters = map(chr, range(sys.maxunicode + 1))
    non_surrogate_chars = "".join(
        char for char in characters if unicodedata.category(char) != "Cs"
    )
    expected = [brute_force.clean_text(non_surrogate_chars, fold_accents)] * 2
    values = [non_surrogate_chars, expected[0]]
    assert (
        apply(spark, lambda value: text.clean_text(value, fold_accents), values)
        == expected
    )


def test_text_equality_ignores_only_case_and_accents(spark):
    matches = dict.fromkeys(["SAUDE A", "saúde à", f"{DECOMPOSED} A"], True)
    mismatches = dict.fromkeys(
        ["SAUDE A ", "SAUDE  A", "SAUDE\xa0A", "SAUDE-A", "SADE A", ""], False
    )
    assert_cases(
        spark,
        lambda value: text.equals_ignore_case_and_accents(value, "Saúde a"),
        matches | mismatches,
    )


def test_comparison_key_matches_reference_for_latin_greek_and_cyrillic(spark):
    # Spark has uppercase mappings for these two letters that Python lacks before Unicode 16.
    excluded_code_points = {0x019B, 0x0264}
    values = [
        chr(code_point)
        for code_point in {*range(0x0530), *range(0x1E00, 0x2150)}
        - excluded_code_points
    ]
    assert apply(spark, text.comparison_key, values) == list(
        map(brute_force.fold, values)
    )


def test_parse_key(spark):
    valid = {"000105": 105, " +7 ": 7, "-2147483648": -(2**31), "0" * 30 + "1": 1}
    invalid = dict.fromkeys(
        ["", "abc", "2147483648", "1.0", "1e3", "1\n", "\t1", "1 2", "٣", "-"]
    )
    assert_cases(spark, numbers.parse_key, valid | invalid)


def test_parse_amount(spark):
    max_amount = "9" * 28 + ".99"
    valid = {
        "1234,56": "1234.56",
        " -7.5 ": "-7.50",
        "+,5": "0.50",
        "5,": "5.00",
        "1e3": "1000.00",
        "0,125": "0.12",
        "-2,675": "-2.68",
        "125E-3": "0.12",
        "0,125" + "0" * 60 + "1": "0.13",
        "0,134" + "9" * 60: "0.13",
        "0" * 50 + "1": "1.00",
        "0," + "0" * 2000 + "1e2001": "1.00",
        "0e" + "9" * 400: "0.00",
        "1e-" + "9" * 400: "0.00",
        max_amount: max_amount,
        max_amount + "49": max_amount,
    }
    invalid = [
        "1.234,56",
        "R$ 5",
        "inf",
        "NaN",
        "",
        ",",
        "e5",
        "1e",
        "1d",
        "5\n",
        "- 5",
        "٣",
    ]
    out_of_range = ["1e28", "-1e28", max_amount + "5", "1e" + "9" * 400]
    cases = {value: Decimal(amount) for value, amount in valid.items()}
    assert_cases(
        spark, numbers.parse_amount, cases | dict.fromkeys(invalid + out_of_range)
    )


@few_large_examples
@given(column_strategy(r" ?[+-]?[0159]{0,4}[.,]?[02459]{0,6}([eE][+-]?[0-2]?[0-9])? ?"))
def test_parse_amount_matches_decimal_arithmetic(spark, values):
    assert apply(spark, numbers.parse_amount, values) == list(
        map(brute_force.amount, values)
    )


def test_remove_grouping_only_changes_amounts_with_thousands_separators(spark):
    unchanged = {
        value: value for value in ["1.234", "1234.567,8", "1.23,4", "1,234.56", "x"]
    }
    normalized = {" -1.234,56 ": " -1234,56 ", "1.234.567,8": "1234567,8"}
    assert_cases(spark, numbers.remove_grouping, normalized | unchanged)


def test_format_amount(spark):
    cases = {"1234567.5": "1.234.567,50", "-0.5": "-0,50", "0": "0,00"}
    cases["9" * 28 + ".99"] = "9" + ".999" * 9 + ",99"
    grouped = {Decimal(value): formatted for value, formatted in cases.items()}
    ungrouped = {
        value: formatted.replace(".", "") for value, formatted in grouped.items()
    }
    assert_cases(spark, numbers.format_amount, grouped, numbers.AMOUNT_TYPE)
    assert_cases(
        spark,
        lambda value: numbers.format_amount(value, False),
        ungrouped,
        numbers.AMOUNT_TYPE,
    )


def test_parse_date(spark):
    first_of_april = dict.fromkeys(
        ["01/04/2024", " 1/4/2024 ", "2024-04-01"], date(2024, 4, 1)
    )
    pre_gregorian = {"10/10/1582": date(1582, 10, 10), "1000-01-01": date(1000, 1, 1)}
    invalid = [
        "31/02/2024",
        "04/13/2024",
        "29/02/1900",
        "1/4/24",
        "2024-4-1",
        "01/01/0999",
        "",
    ]
    invalid += [
        "2024-04-01 00:00:00",
        "2024-04",
        "2024/04/01",
        "0/1/2024",
        "2024-04-01\n",
    ]
    assert_cases(
        spark, dates.parse_date, first_of_april | pre_gregorian | dict.fromkeys(invalid)
    )


@few_large_examples
@given(
    column_strategy(
        r"[0-3]?[0-9]/[01]?[0-9]/[0-2][0-9]{3}|[0-2][0-9]{3}-[01][0-9]-[0-3][0-9]"
    )
)
def test_parse_date_matches_reference(spark, values):
    assert apply(spark, dates.parse_date, values) == list(map(brute_force.day, values))


def test_quarters(spark):
    starts = {date(2024, 3, 31): date(2024, 1, 1), date(2023, 10, 1): date(2023, 10, 1)}
    ends = {date(2024, 1, 31): date(2024, 3, 31), date(2024, 6, 30): date(2024, 6, 30)}
    assert_cases(spark, dates.quarter_start, starts, "date")
    assert_cases(spark, dates.quarter_end, ends, "date")
    assert_cases(
        spark,
        lambda day: dates.quarter_from_number(dates.quarter_number(day)),
        starts,
        "date",
    )


def test_years_before():
    assert list(dates.years_before(date(2025, 6, 1))) == [2023, 2024]
    with pytest.raises(ValueError, match="at least 1"):
        dates.years_before(date(2025, 6, 1), 0)


def test_file_year_parses_only_the_basename(spark):
    valid = {"https://data.example/FTP/2023/1T2024.zip": 2024, "4T2025.r7.csv": 2025}
    invalid = [
        "/in/notes.zip",
        "1T2024.d/x.zip",
        "5T2024.zip",
        "1t2024.zip",
        "1T2024 (1).csv",
    ]
    assert_cases(spark, paths.file_year, valid | dict.fromkeys(invalid))
