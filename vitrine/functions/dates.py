"""Date helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(ts)
    days = ((micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / _MICROS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def utc_day_start(day: dt.date) -> dt.datetime:
    """Midnight UTC at the start of ``day`` as an aware datetime."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def before_day_end(ts, day: dt.date) -> Column:
    """``ts`` falls on or before the UTC date ``day``; a plain comparison that parquet can push down."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ts < F.lit(utc_day_start(day + dt.timedelta(days=1)))


def to_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.astimezone(dt.timezone.utc).date() if value.tzinfo else value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
