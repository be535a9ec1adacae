"""Extract the base name and reporting period (as in 1T2024.zip) from a path or URL."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_PERIOD_PATTERN = r"\A([1-4])T([0-9]{4})\."


def base_name(path: Column) -> Column:
    """Return the text after the last slash."""
    return F.substring_index(path, "/", -1)


def file_quarter(path: Column) -> Column:
    """Extract the quarter (1 to 4) from the start of the base name; null if it doesn't match."""
    return _extract_period_part(path, 1)


def file_year(path: Column) -> Column:
    """Extract the year from the base name, ignoring folder names; null if it doesn't match."""
    return _extract_period_part(path, 2)


def file_quarter_start(path: Column) -> Column:
    """Return the first day of the quarter in the file name; null for years before 1000."""
    year = file_year(path)
    return F.when(year >= 1000, F.make_date(year, file_quarter(path) * 3 - 2, F.lit(1)))


def _extract_period_part(path: Column, group_index: int) -> Column:
    return F.nullif(
        F.regexp_extract(base_name(path), _PERIOD_PATTERN, group_index), F.lit("")
    ).cast("int")
