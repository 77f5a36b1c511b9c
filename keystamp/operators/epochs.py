"""Epochs of key state: a key's state lives from its first message until it
stays idle for the time to live.

Messages are first aggregated per key and time bucket no longer than the time
to live (any two messages in one bucket are closer than that, so no epoch can
end inside a bucket); the gaps are then found over the small per-key bucket
table.  A hot key's rows never meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keystamp.config import KIND_CORE, KIND_LOOKUP
from keystamp.functions.calendar import utc_bucket

_MICROS = 1_000_000


def _bucket_seconds(ttl_seconds: int) -> int:
    return 3600 if ttl_seconds >= 3600 else 1


def key_epochs(keyed: DataFrame, ttl_seconds: int) -> DataFrame:
    """One row per key and epoch: ``id, epoch, first_ts, last_ts, expires_at,
    cores, lookups``.  Epochs are numbered from 1 per key."""
    b = _bucket_seconds(ttl_seconds)
    ttl_us = ttl_seconds * _MICROS
    buckets = (
        keyed.withColumn("_b", utc_bucket(F.col("arrival_ts"), b))
        .groupBy("id", "_b")
        .agg(
            F.min("arrival_ts").alias("first_ts"),
            F.max("arrival_ts").alias("last_ts"),
            F.count_if(F.col("kind") == KIND_CORE).alias("cores"),
            F.count_if(F.col("kind") == KIND_LOOKUP).alias("lookups"),
        )
    )
    w = Window.partitionBy("id").orderBy("_b")
    gap = F.unix_micros("first_ts") - F.unix_micros(F.lag("last_ts").over(w))
    new_epoch = F.coalesce(gap >= F.lit(ttl_us), F.lit(True)).cast("int")
    numbered = buckets.withColumn("_new", new_epoch).withColumn(
        "epoch", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    )
    return (
        numbered.groupBy("id", "epoch")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("cores").cast("bigint").alias("cores"),
            F.sum("lookups").cast("bigint").alias("lookups"),
        )
        .withColumn("expires_at", F.timestamp_micros(F.unix_micros("last_ts") + F.lit(ttl_us)))
        .select("id", "epoch", "first_ts", "last_ts", "expires_at", "cores", "lookups")
    )


def first_lookups(keyed: DataFrame, ttl_seconds: int) -> DataFrame:
    """The first lookup of each key and epoch that has one: ``id, epoch,
    lookup_ts, lookup_seq``."""
    bucket = utc_bucket(F.col("arrival_ts"), _bucket_seconds(ttl_seconds))
    first = F.min(F.struct("arrival_ts", "seq")).alias("first")
    lookups = keyed.where(F.col("kind") == KIND_LOOKUP).groupBy("id", bucket.alias("_b")).agg(first)
    spans = key_epochs(keyed, ttl_seconds).select("id", "epoch", "first_ts", "last_ts")
    return (
        lookups.join(spans, "id")
        .where(F.col("first.arrival_ts").between(F.col("first_ts"), F.col("last_ts")))
        .groupBy("id", "epoch")
        .agg(F.min("first").alias("first"))
        .select("id", "epoch", F.col("first.arrival_ts").alias("lookup_ts"), F.col("first.seq").alias("lookup_seq"))
    )


def live_keys_by_day(keyed: DataFrame, epochs: DataFrame) -> DataFrame:
    """Keys holding live state at the end of each UTC day of the feed.

    An epoch is live at instant E when ``first_ts < E < expires_at``.  Each
    epoch adds +1 on its first live day and -1 after its last; a running sum
    over the (small) table of days gives the count, so no epoch is expanded
    into days.
    """
    from keystamp.functions.calendar import utc_day_number

    day_us = 86_400 * _MICROS
    first_day = utc_day_number(F.col("first_ts"))
    # Last day D with D+1 00:00 strictly before expires_at.
    last_day = F.floor((F.unix_micros("expires_at") - F.lit(1)) / F.lit(day_us)).cast("int") - F.lit(1)
    deltas = epochs.select(first_day.alias("d_from"), last_day.alias("d_to"), (F.col("epoch") == 1).alias("is_first"))
    plus = deltas.where(F.col("d_to") >= F.col("d_from")).select(F.col("d_from").alias("day"), F.lit(1).alias("delta"))
    minus = deltas.where(F.col("d_to") >= F.col("d_from")).select(
        (F.col("d_to") + 1).alias("day"), F.lit(-1).alias("delta")
    )
    changes = plus.unionByName(minus).groupBy("day").agg(F.sum("delta").alias("delta"))
    new_keys = deltas.where("is_first").groupBy(F.col("d_from").alias("day")).agg(F.count(F.lit(1)).alias("new_keys"))
    span = keyed.agg(
        utc_day_number(F.min("arrival_ts")).alias("lo"), utc_day_number(F.max("arrival_ts")).alias("hi")
    )
    # Every epoch starts inside the range, so the running sum over the range's
    # days (one row per day, a tiny table) needs no carry from before it.
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        days.join(changes, "day", "left")
        .join(new_keys, "day", "left")
        .select(
            F.date_from_unix_date("day").alias("day"),
            F.sum(F.coalesce("delta", F.lit(0))).over(w).cast("bigint").alias("live_keys"),
            F.coalesce("new_keys", F.lit(0)).cast("bigint").alias("new_keys"),
        )
    )
