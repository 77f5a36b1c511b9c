"""Batch replays of the hold, enrich and expire join over the mixed feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystamp.config import KIND_CORE, KIND_LOOKUP, JoinFields, JoinSettings
from keystamp.operators import buffered
from keystamp.plans.common import keyed
from keystamp.sources import read_events

ENRICHED_COLUMNS = ["seq", "id", "color", "can_dance", "current_serial", "timestamp", "release_ts"]
LONG_HOLD = JoinSettings(hold_seconds=6 * 3600, ttl_seconds=36 * 3600)
PURCHASE_FIELDS = JoinFields(
    key="user_id", seq="event_id", arrival="ts", payload="ts", value="value", carried=("event_type",), stamped="last_purchase"
)


def buffered_enrichment(spark: SparkSession, folder: str, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Matched cores with the newest lookup known when their buffer is released."""
    return buffered.enrich_buffered(keyed(spark, folder), settings, "inner").select(*ENRICHED_COLUMNS)


def buffered_enrichment_all(spark: SparkSession, folder: str, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Every core with its release time, and its serial or NULL when unmatched."""
    return buffered.enrich_buffered(keyed(spark, folder), settings, "left").select(
        "seq", "id", "arrival_ts", "color", "can_dance", "current_serial", "timestamp", "release_ts", "matched"
    )


def buffered_enrichment_long_hold(spark: SparkSession, folder: str) -> DataFrame:
    """The buffered join with a 6 hour hold and a 36 hour time to live."""
    return buffered_enrichment(spark, folder, LONG_HOLD)


def buffers(spark: SparkSession, folder: str, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Each buffer with its opening core, release time, size and deadline move."""
    return buffered.hold_buffers(keyed(spark, folder), settings)


def unmatched_buffered_cores(spark: SparkSession, folder: str, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Cores that found no lookup when their buffer was released."""
    return (
        buffered_enrichment_all(spark, folder, settings)
        .where(~F.col("matched"))
        .select("seq", "id", "arrival_ts", "release_ts")
    )


def purchases_on_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks and views with the value of their user's latest purchase.

    Events of other types, without a user or a time, and purchases without a
    finite value take no part."""
    events = read_events(spark, folder)
    finite = F.abs("value") < F.lit(float("inf"))
    kind = F.when(F.col("event_type").isin("click", "view"), F.lit(KIND_CORE)).when(
        (F.col("event_type") == "purchase") & finite, F.lit(KIND_LOOKUP)
    )
    known = events.withColumn("kind", kind).where("kind IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL")
    return buffered.enrich_buffered(known, LONG_HOLD, fields=PURCHASE_FIELDS).select(
        "event_id", "user_id", "event_type", "ts", "last_purchase", "release_ts"
    )
