"""Event time of posts, from their ``timestamp_ms`` string; no result depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The last millisecond of the year 9999, the latest time that Spark's timestamps hold.
LAST_EVENT_MILLIS = 253_402_300_799_999
HOUR_MILLIS = 3_600_000
DAY_MILLIS = 86_400_000


def event_millis(text: Column) -> Column:
    """Epoch milliseconds when ``text`` is ASCII digits only and not after the year 9999, else null."""
    millis = F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))
    return F.when(millis <= LAST_EVENT_MILLIS, millis)


def event_day(text: Column) -> Column:
    """UTC date of :func:`event_millis`."""
    return F.date_from_unix_date(F.floor(event_millis(text) / F.lit(DAY_MILLIS)).cast("int"))


def event_hour(text: Column) -> Column:
    """Start of the UTC hour of :func:`event_millis`."""
    millis = event_millis(text)
    return F.timestamp_millis(millis - F.pmod(millis, F.lit(HOUR_MILLIS)))
