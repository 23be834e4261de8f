"""Date and time expressions, all independent of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Local dates of activity are taken in this zone.
DEFAULT_TZ = "Asia/Tokyo"

_MICROS_PER_MINUTE = 60_000_000


def to_instant(text: Column) -> Column:
    """ISO-8601 UTC text (``Z``, 0 to 9 fractional digits) to a timestamp.

    Digits beyond microseconds are dropped; text that is not a timestamp gives NULL.
    """
    return text.try_cast("timestamp")


def local_date(ts: Column, tz: str = DEFAULT_TZ) -> Column:
    """Calendar date of the instant ``ts`` on the wall clock of ``tz``.

    The instant is first rendered on the session clock and then moved from the
    session zone to ``tz``, so the result does not depend on the session zone.
    """
    return F.to_date(F.convert_timezone(None, F.lit(tz), ts.cast("timestamp_ntz")))


def whole_minutes(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero (90 s is 1, -60 s is -1)."""
    diff = F.unix_micros(end) - F.unix_micros(start)
    return ((diff - diff % _MICROS_PER_MINUTE) / _MICROS_PER_MINUTE).cast("bigint")


def week_start_sunday(d: Column) -> Column:
    """The Sunday on or before ``d``."""
    return F.date_sub(d, F.dayofweek(d) - 1)


def week_start_monday(d: Column) -> Column:
    """The Monday on or before ``d``."""
    return F.trunc(d, "week")


def month_start(d: Column) -> Column:
    """First day of the month of ``d``."""
    return F.trunc(d, "month")


def civil_date(year: Column, month: Column, day: Column) -> Column:
    """Date from year, month and day text or numbers; NULL when a part is missing or the date does not exist."""
    ts = F.try_make_timestamp_ntz(
        year.try_cast("int"), month.try_cast("int"), day.try_cast("int"),
        F.lit(0), F.lit(0), F.lit(0),
    )
    return ts.cast("date")


def as_date(value) -> date:
    """Accept a ``date`` or ISO text and return a ``date``."""
    if isinstance(value, date):
        return value
    return date.fromisoformat(str(value))


def previous_sunday_week(as_of) -> date:
    """Start of the newest complete-or-current Sunday week for a report run on ``as_of``.

    On a Sunday the newest week offered is the previous one, since the new week
    holds a single day at most.
    """
    d = as_date(as_of)
    # Python: Monday=0 .. Sunday=6; the shift back to the last Sunday, 7 on a Sunday.
    shift = (d.weekday() + 1) % 7 or 7
    return d - timedelta(days=shift)


def trailing_start(as_of, days: int) -> date:
    """First date of a trailing window of ``days`` days before ``as_of`` (``date >= as_of - days``)."""
    return as_date(as_of) - timedelta(days=days)
