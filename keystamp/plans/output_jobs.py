"""Batch jobs that write their results: quarantine, alerts, backfill, routing
into folders and the JSON-lines export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystamp.config import JoinSettings
from keystamp.functions.calendar import utc_date, utc_hour
from keystamp.operators import buffered, records
from keystamp.plans.common import decoded
from keystamp.plans.replay_jobs import ENRICHED_COLUMNS
from keystamp.session import checkpoint_root, new_work_dir
from keystamp.sources import read_feed
from keystamp.sources.days import publish_days
from keystamp.sources.sinks import write_json_lines, write_table

ALERT_COLUMNS = ["seq", "id", "arrival_ts", "release_ts"]


def quarantine_feed(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write invalid feed messages, unchanged, with their reason to ``out``."""
    return write_table(records.quarantine(decoded(spark, folder)), out)


def feed_quarantine_table(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid feed messages written to a fresh quarantine table."""
    return quarantine_feed(spark, folder, new_work_dir(spark, "quarantine") + "/quarantine")


def alert_unmatched(spark: SparkSession, folder: str, out: str, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Write cores that found no lookup at release to the alert table ``out``."""
    km = records.keyed_messages(decoded(spark, folder))
    left = buffered.enrich_buffered(km, settings, "left")
    return write_table(left.where(~F.col("matched")).select(*ALERT_COLUMNS), out)


def unmatched_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Unmatched buffered cores written to a fresh alert table."""
    return alert_unmatched(spark, folder, new_work_dir(spark, "alerts") + "/alerts")


def backfill(spark: SparkSession, folder: str, out: str, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Batch backfill of the buffered join into tables under ``out``.

    Reads the feed by its declared envelope schema, writes invalid messages
    to ``quarantine``, materialises the valid keyed records once
    (``keyed``, so the JSON is parsed once and later stages restart from a
    durable table), runs the join and writes ``enriched`` (matched cores,
    keyed by ``seq``) and ``alerts`` (unmatched cores).  A rerun adds a new
    version of every table, which then holds the same rows, none twice.
    """
    dec = records.decoded_feed(read_feed(spark, folder))
    write_table(records.quarantine(dec), f"{out}/quarantine")
    km = write_table(records.keyed_messages(dec), f"{out}/keyed")
    released = write_table(buffered.enrich_buffered(km, settings, "left", spread_keys=True), f"{out}/released")
    write_table(released.where(~F.col("matched")).select(*ALERT_COLUMNS), f"{out}/alerts")
    return write_table(released.where("matched").select(*ENRICHED_COLUMNS), f"{out}/enriched")


def backfill_job(spark: SparkSession, folder: str) -> DataFrame:
    """The backfill into a fresh output folder."""
    return backfill(spark, folder, new_work_dir(spark, "backfill"))


def split_by_kind(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Route the feed into ``core``, ``lookup`` and ``quarantine`` folders under
    ``out``; returns one row per written core or lookup record."""
    dec = records.decoded_feed(read_feed(spark, folder))
    cores = write_table(records.project_cores(dec), f"{out}/core")
    lookups = write_table(records.project_lookups(dec), f"{out}/lookup")
    write_table(records.quarantine(dec), f"{out}/quarantine")
    return cores.select(F.lit("core").alias("kind"), "seq", "id", "arrival_ts").unionByName(
        lookups.select(F.lit("lookup").alias("kind"), "seq", "id", "arrival_ts")
    )


def split_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The feed routed into fresh core, lookup and quarantine folders."""
    return split_by_kind(spark, folder, new_work_dir(spark, "split"))


def publish_enriched(keyed: DataFrame, table: str, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Publish the buffered join's rows to ``table``, split by UTC day of release.
    Only days that differ from what the table holds are written; returns the changes by day."""
    rows = buffered.enrich_buffered(keyed, settings).select(*ENRICHED_COLUMNS, utc_date(F.col("release_ts")).alias("day"))
    return publish_days(rows, table, ["seq", "current_serial", "release_ts"])


def enriched_json(enriched: DataFrame) -> DataFrame:
    """Enriched records as JSON object text with nulls written as JSON null."""
    body = F.to_json(
        F.struct("id", "color", "can_dance", "current_serial", "timestamp"), {"ignoreNullFields": "false"}
    )
    return enriched.select("seq", body.alias("json"))


def export_json(spark: SparkSession, folder: str, out: str, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Write the buffered join's rows as JSON lines to ``out/export``."""
    km = records.keyed_messages(decoded(spark, folder))
    rows = write_table(enriched_json(buffered.enrich_buffered(km, settings, "inner")), f"{out}/rows")
    write_json_lines(rows, "json", f"{out}/export")
    return rows


def export_job(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON-lines export into a fresh folder."""
    return export_json(spark, folder, new_work_dir(spark, "export"))


def load_by_hour(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Load the feed's typed records into ``out/records``, hour by hour of
    arrival; an hour with an invalid message loads nothing.

    Returns the table ``out/hours``: what each hour held, and the first fault
    of those that failed."""
    checkpoint_root(spark)
    dec = decoded(spark, folder).drop("obj", "value").withColumn("hour", utc_hour(F.col("arrival_ts"))).checkpoint()
    fault = F.min(F.when(F.col("reason").isNotNull(), F.struct("seq", "reason")))
    found = F.sum(F.col("is_core").cast("int") + F.col("is_lookup").cast("int"))
    hours = dec.groupBy("hour").agg(F.count(F.lit(1)).alias("messages"), found.alias("found"), fault.alias("fault"))
    loaded = F.col("fault").isNull()
    hours = write_table(
        hours.select(
            "hour",
            "messages",
            loaded.alias("loaded"),
            F.when(loaded, F.col("found")).otherwise(0).alias("records"),
            F.col("fault.seq").alias("failed_seq"),
            F.col("fault.reason").alias("reason"),
        ),
        f"{out}/hours",
    )
    sound = dec.join(hours.where("loaded").select("hour"), "hour")
    write_table(records.keyed_messages(records.fail_on_invalid(sound)), f"{out}/records")
    return hours


def strict_load(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly load into a fresh folder."""
    return load_by_hour(spark, folder, new_work_dir(spark, "hourly-load"))
