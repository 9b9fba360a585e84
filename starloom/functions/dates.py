"""Calendar arithmetic for the date dimension.

The calendar covers 2000-01-01 through 2099-01-01 inclusive (36,161 days).
A date's surrogate key is its day number counted from the first day, so the
dimension is a pure function of the key and joins to it can be replaced by
arithmetic.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# First and last day of the date dimension, and its size in days.
CALENDAR_START = _dt.date(2000, 1, 1)
CALENDAR_END = _dt.date(2099, 1, 1)
CALENDAR_DAYS = (CALENDAR_END - CALENDAR_START).days + 1


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def date_id_of(date_col, start: _dt.date = CALENDAR_START) -> Column:
    """Surrogate key of a date: days since the calendar start, plus one."""
    return (F.datediff(_c(date_col), F.lit(start)) + 1).cast("bigint")


def in_calendar(date_col, start: _dt.date = CALENDAR_START, end: _dt.date = CALENDAR_END) -> Column:
    """True when the date lies inside the calendar (NULL stays NULL)."""
    d = _c(date_col)
    return (d >= F.lit(start)) & (d <= F.lit(end))


def date_id_in_calendar(id_col, days: int = CALENDAR_DAYS) -> Column:
    return _c(id_col).between(1, days)


def full_date_of(id_col, start: _dt.date = CALENDAR_START, days: int = CALENDAR_DAYS) -> Column:
    """Calendar date of a surrogate key; NULL for keys outside the calendar."""
    k = _c(id_col)
    return F.when(k.between(1, days), F.date_add(F.lit(start), (k - 1).cast("int")))


def date_parts(date_col) -> dict[str, Column]:
    d = _c(date_col)
    return {"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d)}


def weekday_sunday0(date_col) -> Column:
    """Day of week with Sunday = 0 .. Saturday = 6."""
    return (F.dayofweek(_c(date_col)) - 1).cast("int")


def is_weekend(date_col) -> Column:
    return weekday_sunday0(date_col).isin(0, 6)


def shift_days(date_col, n: int) -> Column:
    return F.date_add(_c(date_col), n)


def month_key(date_col) -> Column:
    """yyyymm of a date, used to partition the fact table."""
    d = _c(date_col)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a datetime or 'YYYY-MM-DD HH:MM:SS' text.

    Built from text, so the wall time does not shift with any time zone.
    """
    if isinstance(value, Column):
        return value
    text = value.isoformat(sep=" ") if isinstance(value, _dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")
