"""Date expressions that are independent of the session time zone."""

from bisect import bisect_left
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import datediff, expr, get, lit, month, trunc, when, year

from claimtide.functions import ColumnOrName, as_column

Day = ColumnOrName | date


def as_date(day: Day) -> Column:
    """Convert a Python date, or a date or timestamp column, to a date column."""
    return lit(day) if isinstance(day, date) else as_column(day).cast("date")


def end_of_day(day: date) -> Column:
    """Return the start of the next day. Comparing timestamps to it is much cheaper than casting each to a date."""
    return lit(day + timedelta(days=1)).cast("timestamp_ntz")


def start_of_month(day: Day) -> Column:
    """Return the first day of the month."""
    return trunc(as_date(day), "month")


def start_of_week(day: Day) -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(as_date(day), "week")


def month_number(day: Day) -> Column:
    """Return the number of months since year zero, so consecutive months differ by one."""
    return year(as_date(day)) * 12 + month(as_date(day))


def days_between(start: Day, end: Day) -> Column:
    """Return the number of days from ``start`` to ``end``, negative if ``end`` is earlier."""
    return datediff(as_date(end), as_date(start))


def days_inclusive(start: Day, end: Day) -> Column:
    """Return the number of days from ``start`` through ``end``, inclusive."""
    return days_between(start, end) + 1


def elapsed_days(start: Day, end: Day) -> Column:
    """Return the number of days from ``start`` to ``end``, or null if ``end`` is earlier."""
    days = days_between(start, end)
    return when(days >= 0, days)


def search_sorted_days(day: Day, sorted_days: Sequence[date]) -> Column:
    """Return the index of the first date in ``sorted_days`` on or after ``day``, or null if there is none.

    Uses a precomputed lookup array, so the per-row cost does not depend on the length of ``sorted_days``.
    """
    date_range = (
        sorted_days[0] + timedelta(days=offset)
        for offset in range((sorted_days[-1] - sorted_days[0]).days + 1)
    )
    index_lookup = expr(
        f"array({', '.join(str(bisect_left(sorted_days, d)) for d in date_range)})"
    )
    offset = days_between(sorted_days[0], day)
    return get(index_lookup, when(offset < 0, 0).otherwise(offset))
