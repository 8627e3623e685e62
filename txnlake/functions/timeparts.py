"""UTC calendar parts of timestamps, independent of the session time zone.

Dates are derived from epoch microseconds, so a month or a day is always the UTC one.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """The first day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_hour_start(ts: Column | str) -> Column:
    """The start of the UTC hour holding a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def utc_midnight(d: Column | str) -> Column:
    """00:00:00 UTC of a date, as a timestamp."""
    return F.timestamp_seconds(F.unix_date(_col(d)).cast("long") * 86_400)


def micros_between(later: Column | str, earlier: Column | str) -> Column:
    """Exact difference ``later - earlier`` in microseconds."""
    return F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))


def floor_div(value: Column, divisor: int) -> Column:
    """Integer division rounded down (also for negative values)."""
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("long")


_EPOCH = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)


def utc_timestamp(value) -> Column:
    """A timestamp literal from a datetime or ISO text, read as UTC when it has no offset.

    Built from epoch microseconds, so the session time zone does not change its meaning."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    delta = value - _EPOCH
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def date_literal(value) -> Column:
    """A date literal from a date, datetime or ISO text."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value[:10])
    if isinstance(value, _dt.datetime):
        value = value.date()
    return F.make_date(F.lit(value.year), F.lit(value.month), F.lit(value.day))
