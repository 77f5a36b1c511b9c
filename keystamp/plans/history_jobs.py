"""Warm start from the lookup history, and the current-lookup snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystamp.config import JoinSettings
from keystamp.functions.instants import parse_iso_instant
from keystamp.operators import buffered
from keystamp.operators import history as hist
from keystamp.operators.lookups import lookup_in_force
from keystamp.plans.common import keyed, keyed_once, lookups
from keystamp.plans.replay_jobs import ENRICHED_COLUMNS
from keystamp.session import new_work_dir
from keystamp.sources import read_history
from keystamp.sources.sinks import latest_version_path, read_table, write_sorted_table, write_table


def seed(spark: SparkSession, folder: str) -> DataFrame:
    """Each key's latest historical lookup with its original text and publish time."""
    return hist.warm_start_seed(read_history(spark, folder))


def _warm(spark, folder, settings=JoinSettings(), how="inner", km=None):
    seeds = hist.seeds_as_lookups(seed(spark, folder))
    return buffered.enrich_buffered(km if km is not None else keyed(spark, folder), settings, how, seeds=seeds)


def warm_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """The buffered join with each key's latest historical lookup preloaded."""
    return _warm(spark, folder).select(*ENRICHED_COLUMNS)


def rescued_cores(spark: SparkSession, folder: str) -> DataFrame:
    """Cores that the warm start turns from unmatched into matched."""
    km = keyed_once(spark, folder)
    warm = _warm(spark, folder, km=km)
    cold = buffered.enrich_buffered(km, JoinSettings(), "inner").select("seq")
    return warm.join(cold, "seq", "left_anti").select("seq", "id", "current_serial", "from_history")


def publish_prewarm(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write one replayable lookup message per key to ``out`` in ascending
    (arrival, key) order, stamped with the original publish time."""
    messages = hist.prewarm_messages(seed(spark, folder))
    return write_sorted_table(messages, out, ["arrival_ts", "id"])


def prewarm_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Replayable lookup messages built from the history, written in time order."""
    return publish_prewarm(spark, folder, new_work_dir(spark, "prewarm") + "/messages")


def upsert_snapshot(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Merge the feed's lookups by key into the current-lookup table at
    ``table``, which starts from history when there is none yet.

    The merged table is a new version, so the merge never overwrites what it
    reads; merging the same lookups again gives the same rows, and lookups
    merged from earlier feeds stay.
    """
    if latest_version_path(spark, table) is None:
        base = hist.snapshot_from_history(seed(spark, folder))
    else:
        base = read_table(spark, table)
    merged = hist.merge_latest(base, hist.snapshot_updates(lookups(spark, folder)))
    return write_table(merged, table).select(
        "id", "serial_number", "timestamp", "payload_ts", "arrival_ts", "source"
    )


def snapshot_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The current-lookup table seeded from history and updated from the feed."""
    return upsert_snapshot(spark, folder, new_work_dir(spark, "lookup-snapshot"))


def extend_history(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Write the lookup history together with the feed's lookups to ``table``,
    each update once, so that later warm starts can be built from it."""
    update = ["id", "serial_number", "timestamp", "published_at"]
    told = read_history(spark, folder).select(*update, F.lit(True).alias("told"))
    fed = lookups(spark, folder).withColumnRenamed("arrival_ts", "published_at").select(*update, F.lit(False).alias("told"))
    source = F.when(F.bool_or("told"), "history").otherwise("feed")
    return write_table(
        told.unionByName(fed).groupBy(*update).agg(source.alias("source"), F.count(F.lit(1)).alias("copies")), table
    )


def history_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The extended history in a fresh table."""
    return extend_history(spark, folder, new_work_dir(spark, "history-archive"))


def point_in_time(spark: SparkSession, folder: str) -> DataFrame:
    """Every core with the serial in force at its own payload time, from history
    and feed lookups together; arrival times only settle ties."""
    km = keyed_once(spark, folder)
    instant = parse_iso_instant(F.col("timestamp"))
    cores = km.where(F.col("kind") == "core").select("seq", "id", "color", "can_dance", "timestamp", instant.alias("payload_ts"))

    def lookup(arrival: str, fed: int, number: str):
        order = [F.col(arrival).alias("arrival_ts"), F.lit(fed).alias("fed"), F.col(number).alias("number")]
        return F.struct(*order, "serial_number").alias("lookup")

    fed = km.where(F.col("kind") == "lookup").select("id", "payload_ts", lookup("arrival_ts", 1, "seq"))
    told = (
        read_history(spark, folder)
        .where("id is not null and serial_number is not null")
        .select("id", instant.alias("payload_ts"), lookup("published_at", 0, "record_id"))
        .where("payload_ts is not null")
    )
    return lookup_in_force(cores, fed.unionByName(told)).select(
        *[f"core.{c}" for c in ("seq", "id", "color", "can_dance")],
        F.col("found.lookup.serial_number").alias("current_serial"),
        "core.timestamp",
        "core.payload_ts",
        F.col("found.payload_ts").alias("lookup_ts"),
    )
