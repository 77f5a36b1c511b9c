"""ISO-8601 instant parsing and time arithmetic on Spark columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted payload timestamp text: date and time with seconds, an optional
# fraction of 1 to 6 digits, and a required offset (Z, +HH:MM or +HHMM).
ISO_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
    r"(Z|[+-]([01][0-9]|2[0-3]):?[0-5][0-9])\z"
)


def _offset_parts(text: Column) -> tuple[Column, Column]:
    """Offset of text known to match the pattern (not ending in Z): seconds east
    of UTC and the length of the offset text."""
    tail = F.when(F.substring(text, -3, 1) == ":", F.substring(text, -6, 6)).otherwise(F.substring(text, -5, 5))
    sign = F.when(F.substring(tail, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.substring(tail, 2, 2).cast("int")
    minutes = F.substring(tail, -2, 2).cast("int")
    return sign * (hours * 3600 + minutes * 60), F.length(tail)



def parse_iso_instant(text: Column) -> Column:
    """The UTC instant that ISO-8601 ``text`` denotes, to the microsecond.

    NULL unless the text matches ``ISO_INSTANT_PATTERN`` exactly (no trimming)
    on a real calendar date.  Spark's own string-to-timestamp cast reads the
    text (fast, and independent of the session time zone since an offset is
    always present); offsets beyond the +-18:00 that the cast accepts are
    applied arithmetically to the local time read as UTC.
    """
    ok = text.rlike(ISO_INSTANT_PATTERN)
    direct = text.try_cast("timestamp")
    offset, offset_len = _offset_parts(text)
    local_as_utc = F.concat(F.substring(text, F.lit(1), F.length(text) - offset_len), F.lit("Z")).try_cast("timestamp")
    shifted = F.timestamp_micros(F.unix_micros(local_as_utc) - offset.cast("bigint") * F.lit(1_000_000))
    wide = F.abs(offset) > F.lit(18 * 3600)
    return F.when(ok & ~text.endswith("Z") & wide, shifted).when(ok, direct)


def to_micros(ts: Column) -> Column:
    """Microseconds since the epoch."""
    return F.unix_micros(ts)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, with microsecond fraction, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
