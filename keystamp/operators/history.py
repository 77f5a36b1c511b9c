"""Warm start from the warehouse history of lookup updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keystamp.functions.instants import parse_iso_instant

SOURCE_HISTORY = "history"
SOURCE_FEED = "feed"


def warm_start_seed(history: DataFrame) -> DataFrame:
    """Each key's latest historical lookup, keeping its original payload text
    and publish time.

    Rows with a NULL key or serial or an unparsable timestamp are ignored.
    The winner has the greatest payload instant, then the later publish time,
    then the greater record id; rows loaded twice are equal in content and
    cannot change the result.
    """
    usable = history.select(
        "record_id", "id", "serial_number", "timestamp", "published_at",
        parse_iso_instant(F.col("timestamp")).alias("payload_ts"),
    ).where("id IS NOT NULL AND serial_number IS NOT NULL AND payload_ts IS NOT NULL")
    best = F.max(F.struct("payload_ts", "published_at", "record_id", "serial_number", "timestamp"))
    return usable.groupBy("id").agg(best.alias("w")).select(
        "id",
        F.col("w.record_id").alias("record_id"),
        F.col("w.serial_number").alias("serial_number"),
        F.col("w.timestamp").alias("timestamp"),
        F.col("w.payload_ts").alias("payload_ts"),
        F.col("w.published_at").alias("published_at"),
    )


def seeds_as_lookups(seed: DataFrame) -> DataFrame:
    """Seed rows as lookup messages arriving at their original publish time."""
    return seed.select(
        "id",
        F.col("record_id").alias("seq"),
        F.col("published_at").alias("arrival_ts"),
        "serial_number",
        "payload_ts",
        "timestamp",
    )


def prewarm_messages(seed: DataFrame) -> DataFrame:
    """Replayable lookup messages, one per key, stamped with their original time."""
    value = F.to_json(F.struct("id", "serial_number", "timestamp"))
    return seed.select("id", F.col("published_at").alias("arrival_ts"), value.alias("value"))


def merge_latest(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert by key: keep, per id, the candidate with the greatest payload
    instant, then the later arrival, then feed over history, then the greater
    sequence number.  Both inputs have ``id, serial_number, timestamp,
    payload_ts, arrival_ts, source, seq``; an older update never replaces a
    newer stored row, and merging the same updates again changes nothing.
    """
    cols = ["id", "serial_number", "timestamp", "payload_ts", "arrival_ts", "source", "seq"]
    both = current.select(*cols).unionByName(updates.select(*cols))
    rank = F.struct(
        "payload_ts",
        "arrival_ts",
        (F.col("source") == SOURCE_FEED).alias("from_feed"),
        "seq",
        "serial_number",
        "timestamp",
        "source",
    )
    return both.groupBy("id").agg(F.max(rank).alias("w")).select(
        "id",
        F.col("w.serial_number").alias("serial_number"),
        F.col("w.timestamp").alias("timestamp"),
        F.col("w.payload_ts").alias("payload_ts"),
        F.col("w.arrival_ts").alias("arrival_ts"),
        F.col("w.source").alias("source"),
        F.col("w.seq").alias("seq"),
    )


def snapshot_from_history(seed: DataFrame) -> DataFrame:
    return seed.select(
        "id", "serial_number", "timestamp", "payload_ts",
        F.col("published_at").alias("arrival_ts"),
        F.lit(SOURCE_HISTORY).alias("source"),
        F.col("record_id").alias("seq"),
    )


def snapshot_updates(lookups: DataFrame) -> DataFrame:
    return lookups.select(
        "id", "serial_number", "timestamp", "payload_ts", "arrival_ts",
        F.lit(SOURCE_FEED).alias("source"), "seq",
    )
