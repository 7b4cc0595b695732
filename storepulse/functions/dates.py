"""Calendar helpers for report periods.

Periods are two calendar dates compared with event timestamps at
midnight, so the end day counts only up to 00:00:00: an order issued at
10:00 on the last day falls outside.  Month predicates are written as
half-open ranges so they reach the parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c) -> Column:
    """First day of the value's month, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def month_key(c) -> Column:
    """Month and year as text, such as ``032024``."""
    return F.date_format(_col(c), "MMyyyy")


def first_of_month(day: dt.date) -> dt.date:
    return day.replace(day=1)


def next_month_start(day: dt.date) -> dt.date:
    first = day.replace(day=1)
    return (first + dt.timedelta(days=32)).replace(day=1)


def day_end_bound(day: dt.date) -> dt.datetime:
    """The instant a period ending on ``day`` stops: that day at 00:00:00."""
    return dt.datetime(day.year, day.month, day.day)


def period_bounds(start: dt.date, end: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """Inclusive timestamp bounds of a period of two calendar dates."""
    return day_end_bound(start), day_end_bound(end)


def ntz_literal(value) -> Column:
    """A timestamp_ntz literal built from text, so no time zone shifts it."""
    return F.lit(as_timestamp(value).isoformat(sep=" ")).cast("timestamp_ntz")


def in_period(c, start: dt.date, end: dt.date) -> Column:
    """``start 00:00 <= c <= end 00:00`` on a timestamp_ntz column."""
    lo, hi = period_bounds(start, end)
    col = _col(c)
    return (col >= ntz_literal(lo)) & (col <= ntz_literal(hi))


def in_month(c, day: dt.date) -> Column:
    """True when date column ``c`` lies in ``day``'s calendar month."""
    col = _col(c)
    return (col >= F.lit(first_of_month(day))) & (col < F.lit(next_month_start(day)))


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_timestamp(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))
