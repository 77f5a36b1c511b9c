"""Jobs that decode, validate, route and project the mixed feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystamp.functions.jsonfields import object_keys
from keystamp.operators import records
from keystamp.plans.common import decoded, keyed
from keystamp.sources import read_feed


def feed_message_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Kind (core, lookup, both, neither, invalid), reason and key of every feed message."""
    return records.decode_summary(decoded(spark, folder))


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every invalid feed message, unchanged, with the first check it fails."""
    return records.quarantine(decoded(spark, folder))


def feed_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Valid feed messages split by field presence into core and lookup branches."""
    return records.route_messages(decoded(spark, folder))


def feed_cores(spark: SparkSession, folder: str) -> DataFrame:
    """Typed core records with the serial slot reset to zero."""
    return records.project_cores(decoded(spark, folder))


def feed_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Typed lookup records with an integer serial and the parsed payload instant."""
    return records.project_lookups(decoded(spark, folder))


def feed_payload_instants(spark: SparkSession, folder: str) -> DataFrame:
    """Payload timestamp text of feed messages with its instant, NULL when it does not parse."""
    return records.payload_timestamps(decoded(spark, folder))


def feed_keyed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Core and lookup records unioned into one keyed stream, duplicates kept."""
    return keyed(spark, folder)


def feed_field_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """How many feed messages use each top-level JSON field name."""
    objs = decoded(spark, folder).where(F.col("obj").isNotNull())
    return (
        objs.select(F.explode(object_keys(F.col("obj"))).alias("field"))
        .groupBy("field")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def feed_repeated_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of feed rows with equal text and arrival time (redeliveries).

    The long message text is shuffled only for candidate groups: rows are
    first grouped by a 64-bit hash of the text and the arrival time, and only
    rows of groups with two or more members are grouped again on the exact text.
    """
    feed = read_feed(spark, folder).where(F.col("value").isNotNull())
    hashed = feed.select("seq", "arrival_ts", "value", F.xxhash64("value").alias("h"))
    candidates = (
        hashed.groupBy("h", "arrival_ts")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
        .select("h", "arrival_ts")
    )
    exact = hashed.join(candidates, ["h", "arrival_ts"], "left_semi")
    return (
        exact.groupBy("value", "arrival_ts")
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.count(F.lit(1)).alias("copies"),
        )
        .where(F.col("copies") >= 2)
        .select("first_seq", "last_seq", "arrival_ts", "copies")
    )
