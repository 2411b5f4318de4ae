"""Date expressions, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyweir.functions.columns import ColumnLike, case_when


def year_month(date: ColumnLike) -> Column:
    """Format a date as ``yyyy-MM``, which sorts chronologically."""
    return F.date_format(date, "yyyy-MM")


def month_start(month: ColumnLike) -> Column:
    """Return the first day of a ``yyyy-MM`` month."""
    return F.concat(month, F.lit("-01")).cast("date")


def add_to_year_month(month: ColumnLike, num_months: Column | int) -> Column:
    """Add ``num_months`` calendar months to a ``yyyy-MM`` month."""
    return year_month(F.add_months(month_start(month), num_months))


def utc_year(timestamp: ColumnLike) -> Column:
    """Return the UTC calendar year of a timestamp."""
    return F.year(
        F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86_400).cast("int"))
    )


def in_utc_year(timestamp_col: str, year: int) -> Column:
    """Check whether a timestamp falls in a UTC calendar year, using a range filter to allow predicate pushdown."""
    start, end = (
        F.make_timestamp(*map(F.lit, (bound_year, 1, 1, 0, 0, 0, "UTC")))
        for bound_year in (year, year + 1)
    )
    return (F.col(timestamp_col) >= start) & (F.col(timestamp_col) < end)


def parse_day_month(day_and_month: Column, year: Column) -> Column:
    """Parse ``dd/MM`` as a date in the given year, returning null for invalid dates."""
    parts = (
        F.lpad(year.cast("string"), 4, "0"),
        day_and_month.substr(4, 2),
        day_and_month.substr(1, 2),
    )
    return F.when(year > 0, F.concat_ws("-", *parts).try_cast("date"))


def calendar_features(date: ColumnLike) -> dict[str, Column]:
    """Return the calendar features used by the models; weeks start on Monday (0) and use ISO numbering."""
    day = F.dayofmonth(date)
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": day,
        "day_of_week": F.weekday(date),
        "week_of_year": F.weekofyear(date),
        "is_weekend": (F.weekday(date) >= 5).cast("int"),
        "quarter": F.quarter(date),
        "month_part_encoded": case_when([(day <= 10, 0), (day <= 20, 1)], 2),
    }
