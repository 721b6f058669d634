"""Date helpers for timestamps without a time zone.

``date_format`` and ``date_trunc`` are avoided on purpose: on a
``TIMESTAMP_NTZ`` value they go through the session time zone (a
daylight-saving gap shifts an hour) or return a zoned type.  Plain field
extraction keeps the wall-clock value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(ts: str | Column) -> Column:
    """yyyymmdd as an integer (20120319); null for a null input."""
    d = _col(ts).cast("date")
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month of a date or timestamp."""
    return F.trunc(_col(ts).cast("date"), "month")


def month_boundaries(start: str | Column, end: str | Column) -> Column:
    """Number of month boundaries crossed from start to end, whatever the day."""
    a, b = _col(start), _col(end)
    return ((F.year(b) - F.year(a)) * 12 + F.month(b) - F.month(a)).cast("int")


def weekday_number(d: str | Column) -> Column:
    """1 for Monday through 7 for Sunday."""
    return (F.weekday(_col(d)) + 1).cast("int")


def is_weekend(d: str | Column) -> Column:
    return F.weekday(_col(d)) >= 5


def day_name(d: str | Column) -> Column:
    """Three-letter English weekday (Mon ... Sun)."""
    return F.dayname(_col(d))


def month_name(d: str | Column) -> Column:
    """Three-letter English month (Jan ... Dec)."""
    return F.monthname(_col(d))


def seconds_between(start: str, end: str) -> Column:
    """Whole seconds from an earlier to a later time without zone, by the clock on the wall."""
    span = F.col(end) - F.col(start)
    units = {"DAY": 86_400, "HOUR": 3_600, "MINUTE": 60}
    seconds = F.floor(F.extract(F.lit("SECOND"), span))
    for unit, size in units.items():
        seconds = seconds + F.extract(F.lit(unit), span) * size
    return seconds.cast("bigint")


def second_number(ts: str | Column) -> Column:
    """Seconds since 1970 by the clock on the wall; it grows with the time and is null for null."""
    t = _col(ts)
    days = F.unix_date(t.cast("date")).cast("bigint")
    return days * 86_400 + F.hour(t) * 3_600 + F.minute(t) * 60 + F.second(t)
