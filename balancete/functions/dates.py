"""Statement date and calendar quarter helpers, all independent of the session time zone."""

from calendar import monthrange
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_FIRST_DATE_PATTERN = r"\A *[0-9]{1,2}/[0-9]{1,2}/[1-9][0-9]{3} *\z"
_ISO_DATE_PATTERN = r"\A *[1-9][0-9]{3}-[0-9]{2}-[0-9]{2} *\z"


def parse_date(text: Column) -> Column:
    """Parse dates like ``31/12/2024``, ``1/4/2024`` or ``2024-12-31``; otherwise return null.

    Each value is parsed independently, and day and month are never swapped to get a valid date.
    """
    trimmed = F.trim(text)
    day = F.substring_index(trimmed, "/", 1)
    month = F.substring_index(F.substring_index(trimmed, "/", 2), "/", -1)
    year = F.substring_index(trimmed, "/", -1)
    year_first = F.concat_ws("-", year, month, day)
    return (
        F.when(text.rlike(_DAY_FIRST_DATE_PATTERN), year_first)
        .when(text.rlike(_ISO_DATE_PATTERN), text)
        .try_cast("date")
    )


def quarter_start(day: Column) -> Column:
    """Return the first day of the date's calendar quarter."""
    return F.trunc(day, "quarter")


def quarter_end(day: Column) -> Column:
    """Return the last day of the date's calendar quarter."""
    return F.last_day(F.add_months(quarter_start(day), 2))


def quarter_number(day: Column) -> Column:
    """Return a sequential quarter index, for computing date differences in quarters."""
    return F.year(day) * 4 + F.quarter(day) - 1


def quarter_from_number(quarter_index: Column) -> Column:
    """Convert a `quarter_number` index to the first day of that quarter."""
    return F.make_date(
        F.floor(quarter_index / 4).cast("int"),
        F.pmod(quarter_index, 4) * 3 + 1,
        F.lit(1),
    )


def in_years(day: Column, years: Sequence[int]) -> Column:
    """Build a date range filter for consecutive years that supports predicate pushdown."""
    return day.between(date(years[0], 1, 1), date(years[-1], 12, 31))


def years_before(as_of: date, n_years: int = 2) -> range:
    """Return the ``n_years`` calendar years immediately before the year of ``as_of``."""
    if n_years < 1:
        raise ValueError(f"n_years must be at least 1, not {n_years}")
    return range(as_of.year - n_years, as_of.year)


def filter_to_same_quarters(
    dates: Iterable[date], reference_dates: Iterable[date]
) -> list[date]:
    """Return the dates in the same calendar quarter as any of ``reference_dates``."""
    quarters = {(day.year, (day.month - 1) // 3) for day in reference_dates}
    return [day for day in dates if (day.year, (day.month - 1) // 3) in quarters]


def month_ends(years: Sequence[int]) -> list[date]:
    """Return the last day of every month in the given years."""
    months = [(year, month) for year in years for month in range(1, 13)]
    return [date(year, month, monthrange(year, month)[1]) for year, month in months]
