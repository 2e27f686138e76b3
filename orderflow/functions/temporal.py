"""Timestamp helpers: literals, rounding, windows and calendar-day differences.

All timestamps are ``TIMESTAMP_NTZ`` values meant as UTC.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-times, with separators throughout or none in date and time:
# seconds, their fraction and the offset (Z, +hh, +hhmm or +hh:mm) are optional.
ISO_DATETIME_PATTERN = (r"^(?:\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(?::\d{2}(?:[.,]\d{1,9})?)?|\d{8}T\d{4}(?:\d{2}(?:[.,]\d{1,9})?)?)"
                        r"(?:Z|[+-]\d{2}(?::?\d{2})?)?$")
_PARTS = r"^(\d{4})-?(\d{2})-?(\d{2})T(\d{2}):?(\d{2}):?(\d{2})?(?:[.,](\d+))?(Z|[+-].*)?$"


def utc_now() -> datetime:
    """Current UTC time as a naive datetime in whole seconds, halves up; captured once by the caller."""
    return (datetime.now(timezone.utc) + timedelta(milliseconds=500)).replace(tzinfo=None, microsecond=0)


def ntz(ts: datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal (kept as a literal so it folds and is pushed to the scan)."""
    if isinstance(ts, str):
        ts = datetime.fromisoformat(ts)
    return F.expr(f"TIMESTAMP_NTZ '{ts.isoformat(sep=' ')}'")


def as_datetime(ts: datetime | str | None, default: datetime | None = None) -> datetime:
    if ts is None:
        return default if default is not None else utc_now()
    return datetime.fromisoformat(ts) if isinstance(ts, str) else ts


def round_to_second(c: Column) -> Column:
    """Round to the nearest whole second, halves up (as a whole-second column stores it)."""
    return F.date_trunc("second", c + F.expr("INTERVAL '0.5' SECOND")).cast("timestamp_ntz")


def calendar_days(start: Column, end: Column) -> Column:
    """Number of calendar dates from ``start``'s date to ``end``'s date (23:59 → 00:01 is 1)."""
    return F.datediff(F.to_date(end), F.to_date(start)).cast("int")


def trailing_window(c: Column, as_of: datetime, days: int) -> Column:
    """``as_of - days <= c <= as_of``, both ends inclusive, exact to the microsecond."""
    return c.between(ntz(as_of - timedelta(days=days)), ntz(as_of))


def parse_utc(text: Column) -> Column:
    """Parse ISO-8601 text to a UTC TIMESTAMP_NTZ; no offset means UTC; NULL when invalid.

    The pattern guard rejects partial forms (``2025``, a date alone) that the
    lenient cast would accept.  Requires the session time zone to be UTC.
    """
    seconds = F.regexp_replace(F.regexp_replace(text, _PARTS, "$1-$2-$3T$4:$5:$6.$7$8"), r"(T\d{2}:\d{2}:)\.", "$100.")
    full = F.regexp_replace(seconds, r"\.(?=\D|$)", "")
    return F.when(text.rlike(ISO_DATETIME_PATTERN), F.try_to_timestamp(full))
