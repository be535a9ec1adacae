"""Transform DataFrame columns by name, replacing their values. Missing columns are skipped."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.functions import dates, numbers, text
from balancete.schemas import BALANCE_COLUMNS


def clean_text(
    rows: DataFrame, columns: Sequence[str] = ("descricao",), fold_accents: bool = True
) -> DataFrame:
    """Normalize text to ASCII letters, digits and whitespace."""
    return _transform_columns(
        rows, columns, lambda value: text.clean_text(value, fold_accents)
    )


def parse_keys(
    rows: DataFrame, columns: Sequence[str] = ("reg_ans", "registro_ans")
) -> DataFrame:
    """Parse registration number strings into numbers; invalid values become null."""
    return _transform_columns(rows, columns, numbers.parse_key)


def parse_amounts(
    rows: DataFrame, columns: Sequence[str] = BALANCE_COLUMNS
) -> DataFrame:
    """Parse balance strings into exact amounts; invalid values become null."""
    return _transform_columns(rows, columns, numbers.parse_amount)


def parse_dates(
    rows: DataFrame,
    columns: Sequence[str] = ("data_ref",),
    other_formats: Sequence[str] = (),
) -> DataFrame:
    """Parse day-first and ISO dates, falling back to the given Spark patterns, e.g. ``d.M.yy``."""

    def parse(value: Column) -> Column:
        fallbacks = (F.try_to_date(F.trim(value), pattern) for pattern in other_formats)
        return F.coalesce(dates.parse_date(value), *fallbacks)

    return _transform_columns(rows, columns, parse)


def repair_amounts(
    rows: DataFrame, columns: Sequence[str] = BALANCE_COLUMNS
) -> DataFrame:
    """Remove thousands separators from balance strings."""
    return _transform_columns(rows, columns, numbers.remove_grouping)


def format_amounts(
    rows: DataFrame, columns: Sequence[str] = BALANCE_COLUMNS, grouping: bool = True
) -> DataFrame:
    """Format amounts as strings like ``1.234.567,80``."""
    return _transform_columns(
        rows, columns, lambda value: numbers.format_amount(value, grouping)
    )


def _transform_columns(
    rows: DataFrame, columns: Sequence[str], transform: Callable[[Column], Column]
) -> DataFrame:
    existing_columns = [name for name in columns if name in rows.columns]
    return rows.withColumns({name: transform(F.col(name)) for name in existing_columns})
