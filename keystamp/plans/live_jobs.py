"""Live (Structured Streaming) jobs over the feed and topic tables.

Each job replays its tables as file streams through the live job's stages,
runs to the end of the available input, and returns what its sinks hold.
Every run works in a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystamp.config import DEFAULT_HOLD_SECONDS, DEFAULT_TTL_SECONDS
from keystamp.operators import history as hist
from keystamp.session import new_work_dir
from keystamp.sources import CORE_TOPIC, LOOKUP_TOPIC, MIXED_FEED, read_history, stream_feed, stream_topic, table_path
from keystamp.streaming.archive import TopicArchive, both_topics, read_archive
from keystamp.streaming.ingest import join_input
from keystamp.streaming.jobs import ALERT_COLUMNS, ENRICHED_COLUMNS, LiveJob
from keystamp.streaming.state_reader import key_state_snapshot
from keystamp.streaming.upsert import LookupUpsert, read_snapshot


def run_feed(spark: SparkSession, feed_path: str, root: str, initial_state: DataFrame | None = None, **kw) -> LiveJob:
    """Ingest and join everything available at ``feed_path``; no drain."""
    job = LiveJob(spark, root, **kw)
    job.ingest_feed(stream_feed(spark, feed_path))
    job.join(initial_state)
    return job


def seed_state(spark: SparkSession, folder: str) -> DataFrame:
    """Initial state of the live join: each key's latest historical lookup,
    as a lookup arriving at its original publish time."""
    seeds = hist.seeds_as_lookups(hist.warm_start_seed(read_history(spark, folder)))
    return join_input(seeds.withColumn("kind", F.lit("lookup")).withColumn("color", F.lit(None).cast("string"))
                      .withColumn("can_dance", F.lit(None).cast("boolean")), src=0)


def enrich_feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The live job over the mixed feed: enriched rows once all input is read
    and every buffer is flushed."""
    job = run_feed(spark, table_path(folder, MIXED_FEED), new_work_dir(spark, "live"))
    job.drain()
    return job.enriched().select(*ENRICHED_COLUMNS)


def hourly_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched records and active keys by hour of release, counted behind the
    live join once the whole feed is read."""
    job = LiveJob(spark, new_work_dir(spark, "live-hourly"))
    job.ingest_feed(stream_feed(spark, table_path(folder, MIXED_FEED)))
    job.count_by_hour()
    job.end_input()
    job.count_by_hour()
    return job.hourly_counts()


def silent_keys_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Live notice of keys that fell silent, once the whole feed is read and all state has expired."""
    job = LiveJob(spark, new_work_dir(spark, "live-silent"))
    job.ingest_feed(stream_feed(spark, table_path(folder, MIXED_FEED)))
    job.note_silent_keys()
    job.end_input()
    job.note_silent_keys()
    return job.expiries()


def retry_unmatched_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Live second chance: every core released without a lookup, stamped by its key's next
    lookup or given up after 30 days, once the whole feed is read and all waits are over."""
    job = LiveJob(spark, new_work_dir(spark, "live-retry"))
    job.ingest_feed(stream_feed(spark, table_path(folder, MIXED_FEED)))
    job.retry_unmatched()
    job.end_input()
    job.retry_unmatched()
    return job.retried()


def quarantine_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Live validation: the quarantine sink after the whole feed is read."""
    job = LiveJob(spark, new_work_dir(spark, "live-quarantine"))
    job.ingest_feed(stream_feed(spark, table_path(folder, MIXED_FEED)))
    return job.quarantine()


def unmatched_alerts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Live alerting: the alert sink after the whole feed is read and flushed."""
    job = run_feed(spark, table_path(folder, MIXED_FEED), new_work_dir(spark, "live-alerts"))
    job.drain()
    return job.alerts().select(*ALERT_COLUMNS)


def state_snapshot_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The live join's per-key state after the whole feed is read, before the
    end-of-input flush, read from the job's checkpoint."""
    return key_state(run_feed(spark, table_path(folder, MIXED_FEED), new_work_dir(spark, "live-state")))


def key_state(job: LiveJob) -> DataFrame:
    """The live join's per-key state just after the latest arrival it has read."""
    cutoff = (job.progress_us() or 0) + 1
    snap = key_state_snapshot(job.spark, f"{job.root}/_checkpoints/join", job.hold_seconds, job.ttl_seconds, cutoff)
    return snap.select(
        "id", "pending_cores", "has_lookup", "best_serial", F.timestamp_micros("expires_us").alias("expires_at")
    )


def warm_start_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The live job started from each key's latest historical lookup."""
    init = seed_state(spark, folder)
    job = run_feed(spark, table_path(folder, MIXED_FEED), new_work_dir(spark, "live-warm"), initial_state=init)
    job.drain(init)
    return job.enriched().select(*ENRICHED_COLUMNS)


def latest_lookup_upsert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Live upsert of the current-lookup table from the feed's lookups."""
    root = new_work_dir(spark, "live-upsert")
    q = (
        stream_feed(spark, table_path(folder, MIXED_FEED))
        .writeStream.foreachBatch(LookupUpsert(root))
        .option("checkpointLocation", f"{root}/_checkpoints/upsert")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    snap = read_snapshot(spark, root)
    cols = ["id", "seq", "serial_number", "timestamp", "payload_ts", "arrival_ts"]
    if snap is None:
        return spark.createDataFrame([], "id bigint, seq bigint, serial_number bigint, timestamp string, "
                                     "payload_ts timestamp, arrival_ts timestamp")
    return snap.select(*cols)


def run_topics(spark: SparkSession, core_path: str, lookup_path: str, root: str, **kw) -> LiveJob:
    """Ingest and join everything available on both topics; no drain."""
    job = LiveJob(spark, root, lateness_seconds=None, keyed_tables=("keyed_core", "keyed_lookup"), **kw)
    job.ingest_topics(stream_topic(spark, core_path), stream_topic(spark, lookup_path))
    job.join()
    return job


def two_topics_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The live job over separate core and lookup topics."""
    job = run_topics(
        spark, table_path(folder, CORE_TOPIC), table_path(folder, LOOKUP_TOPIC), new_work_dir(spark, "live-topics")
    )
    job.drain()
    return job.enriched().select(F.col("seq").alias("message_id"), *ENRICHED_COLUMNS[1:])


def topic_archive_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Every message of both topics once, as delivered, from a table split by publish date."""
    root = new_work_dir(spark, "live-archive")
    core, lookup = (stream_topic(spark, table_path(folder, name)) for name in (CORE_TOPIC, LOOKUP_TOPIC))
    writer = both_topics(core, lookup).writeStream.foreachBatch(TopicArchive(root))
    writer.option("checkpointLocation", f"{root}/_checkpoints/archive").trigger(availableNow=True).start().awaitTermination()
    return read_archive(spark, root).select("topic", "message_id", "publish_date", "publish_time", "ordering_key", "data")


def wall_clock_stream(
    spark: SparkSession,
    folder: str,
    hold_seconds: int = DEFAULT_HOLD_SECONDS,
    settle_seconds: int = 5,
) -> DataFrame:
    """The live job with the original clocks: buffers are held for ``hold``
    seconds of wall clock and released by processing-time timers; late
    messages are handled like any other.  Runs until one hold (plus a margin)
    has passed since the last batch with input, so all input is read and every
    buffer it opened has been released, then stops the query."""
    root = new_work_dir(spark, "live-wallclock")
    job = LiveJob(spark, root, hold_seconds=hold_seconds, ttl_seconds=DEFAULT_TTL_SECONDS,
                  lateness_seconds=None, clock="processing")
    job.ingest_feed(stream_feed(spark, table_path(folder, MIXED_FEED)))
    q = job.join(continuous=True)
    try:
        last_batch, quiet_since = None, None
        while q.isActive:
            progress = q.lastProgress
            if progress is not None and (quiet_since is None or progress["batchId"] != last_batch and progress["numInputRows"] > 0):
                last_batch, quiet_since = progress["batchId"], time.time()
            if quiet_since is not None and time.time() - quiet_since > hold_seconds + settle_seconds:
                if not q.status["isTriggerActive"]:
                    break
            time.sleep(0.2)
        if q.exception() is not None:
            raise q.exception()
    finally:
        # Stop between triggers, so no batch is cut off mid-commit.
        quiet_until = time.time() + 30
        while q.isActive and q.status.get("isTriggerActive") and time.time() < quiet_until:
            time.sleep(0.05)
        q.stop()
    return job.enriched().select(*ENRICHED_COLUMNS)
