"""Separate core and lookup topics of raw message bytes.

Delivery is at-least-once: one ``message_id`` may appear several times with
identical content.  Each message counts once; its bytes are decoded as UTF-8
exactly, and bytes that are not valid UTF-8 are flagged instead of being
repaired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keystamp.operators.decode import ACCEPT_CORE, ACCEPT_LOOKUP, decode_messages

TOPIC_CORE = "core"
TOPIC_LOOKUP = "lookup"


def distinct_messages(topic: DataFrame) -> DataFrame:
    """One row per ``message_id`` with its copy count.  Copies are identical, so
    any copy's metadata stands for the message (the least is taken, for
    determinism)."""
    return topic.groupBy("message_id").agg(
        F.min("publish_time").alias("publish_time"),
        F.min("ordering_key").alias("ordering_key"),
        F.min("data").alias("data"),
        F.count(F.lit(1)).alias("copies"),
    )


def decode_bytes(messages: DataFrame) -> DataFrame:
    """Add ``text`` (the bytes as UTF-8, or NULL when not valid) and ``utf8_ok``."""
    raw = F.col("data").cast("string")
    ok = F.is_valid_utf8(raw)
    return messages.withColumn("utf8_ok", ok).withColumn("text", F.when(ok, raw))


def topic_messages(topic: DataFrame, name: str) -> DataFrame:
    """Distinct messages of one topic with their decoded text."""
    return decode_bytes(distinct_messages(topic)).select(
        F.lit(name).alias("topic"), "message_id", "publish_time", "ordering_key", "text", "utf8_ok", "copies"
    )


def decode_topic(topic: DataFrame, name: str) -> DataFrame:
    """Distinct messages of one topic, decoded and validated for its own kind.

    On the core topic only the core checks apply and a ``serial_number`` key is
    ignored; on the lookup topic only the lookup checks apply and a ``color``
    key is ignored.  Bytes that are not UTF-8 get reason ``bad_utf8``.
    """
    return decode_topic_batch(distinct_messages(topic), name)


def decode_topic_batch(messages: DataFrame, name: str) -> DataFrame:
    """Decode and validate already-distinct messages (``message_id,
    publish_time, ordering_key, data``) of one topic; see :func:`decode_topic`."""
    accept = ACCEPT_CORE if name == TOPIC_CORE else ACCEPT_LOOKUP
    decoded = decode_messages(decode_bytes(messages), "text", accept)
    return decoded.withColumn(
        "reason", F.when(~F.col("utf8_ok"), F.lit("bad_utf8")).otherwise(F.col("reason"))
    ).withColumn("kind", F.when(~F.col("utf8_ok"), F.lit("invalid")).otherwise(F.col("kind")))


def topic_quarantine(decoded: DataFrame, name: str) -> DataFrame:
    return decoded.where(F.col("reason").isNotNull()).select(
        F.lit(name).alias("topic"), "message_id", "publish_time", F.col("text").alias("value"), "reason"
    )


def topic_keyed(core_decoded: DataFrame, lookup_decoded: DataFrame) -> DataFrame:
    """Valid records of both topics as one keyed stream in the join's columns
    (``message_id`` plays ``seq`` and ``publish_time`` plays ``arrival_ts``)."""
    cores = core_decoded.where("is_core").select(
        F.col("message_id").alias("seq"),
        F.lit("core").alias("kind"),
        "id",
        F.col("publish_time").alias("arrival_ts"),
        "color",
        "can_dance",
        F.lit(0).cast("bigint").alias("current_serial"),
        F.lit(None).cast("bigint").alias("serial_number"),
        F.col("core_timestamp").alias("timestamp"),
        F.lit(None).cast("timestamp").alias("payload_ts"),
    )
    lookups = lookup_decoded.where("is_lookup").select(
        F.col("message_id").alias("seq"),
        F.lit("lookup").alias("kind"),
        "id",
        F.col("publish_time").alias("arrival_ts"),
        F.lit(None).cast("string").alias("color"),
        F.lit(None).cast("boolean").alias("can_dance"),
        F.lit(None).cast("bigint").alias("current_serial"),
        "serial_number",
        F.col("lookup_timestamp").alias("timestamp"),
        "payload_ts",
    )
    return cores.unionByName(lookups)
