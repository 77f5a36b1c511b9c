"""UTC calendar buckets computed arithmetically, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000


def utc_day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of the UTC date of ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(_DAY_US)).cast("int")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of ``ts``."""
    return F.date_from_unix_date(utc_day_number(ts))


def utc_hour(ts: Column) -> Column:
    """``ts`` truncated to the whole UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(_HOUR_US)).cast("bigint") * F.lit(_HOUR_US))


def utc_bucket(ts: Column, seconds: int) -> Column:
    """Index of the ``seconds``-long bucket holding ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("bigint")
