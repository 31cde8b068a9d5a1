"""Zone-free time expressions.

Order times are local wall-clock times without a zone, so every day has
86,400 seconds. All arithmetic here subtracts ``timestamp_ntz`` values
directly; nothing consults the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.schemas import TIMESTAMP_TEXT_FORMAT

# Exactly 'YYYY-MM-DD HH:MM:SS': anything else (day-first dates, missing
# seconds, fractions, blanks) is rejected before the calendar check.
_TIMESTAMP_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp_text(c: str | Column) -> Column:
    """Text 'YYYY-MM-DD HH:MM:SS' to ``timestamp_ntz``; any other text is NULL.

    The pattern check fixes the layout; ``try_cast`` then turns impossible
    calendar dates such as 30 February into NULL instead of failing.
    """
    c = _col(c)
    return F.when(c.rlike(_TIMESTAMP_TEXT_PATTERN), c.try_cast("timestamp_ntz"))


def ntz_literal(value) -> Column:
    """A zone-free timestamp literal from a date or naive datetime, unaffected by any time zone.

    Passing a Python datetime to ``lit`` would route it through the local and
    session zones; its text form cast to ``timestamp_ntz`` does not.
    """
    text = value.isoformat(sep=" ") if hasattr(value, "hour") else f"{value.isoformat()} 00:00:00"
    return F.lit(text).cast("timestamp_ntz")


def month_start(c: str | Column) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(_col(c).cast("date"), "month")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Signed whole seconds from ``start`` to ``end``; NULL if either is NULL."""
    return (_col(end) - _col(start)).cast("long")


def days_between(start: str | Column, end: str | Column) -> Column:
    """Signed fractional days from ``start`` to ``end`` (seconds / 86,400) as a double."""
    return seconds_between(start, end).cast("double") / F.lit(SECONDS_PER_DAY)


def late_flag(actual: str | Column, promised: str | Column) -> Column:
    """1 when ``actual`` is strictly after ``promised``, otherwise 0, also on NULL."""
    return F.when(_col(actual) > _col(promised), F.lit(1)).otherwise(F.lit(0))


def is_late(actual: str | Column, promised: str | Column) -> Column:
    """Boolean form of :func:`late_flag`; never NULL."""
    return F.coalesce(_col(actual) > _col(promised), F.lit(False))


def utc_date(c: str | Column) -> Column:
    """UTC calendar date of a zoned timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_clock(c: str | Column) -> Column:
    """What a clock in UTC showed at a zoned timestamp, independent of the session zone."""
    seconds = F.unix_micros(_col(c)).cast("decimal(24,6)") / F.lit(1_000_000).cast("decimal(7,0)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def iso_weekday(c: str | Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return F.weekday(_col(c)) + F.lit(1)


__all__ = [
    "SECONDS_PER_DAY",
    "SECONDS_PER_HOUR",
    "TIMESTAMP_TEXT_FORMAT",
    "parse_timestamp_text",
    "month_start",
    "ntz_literal",
    "seconds_between",
    "days_between",
    "late_flag",
    "is_late",
    "utc_clock",
    "utc_date",
    "iso_weekday",
]
