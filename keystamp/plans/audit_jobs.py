"""Checks and repairs of the live job's output against the feed it read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystamp.config import DEFAULT_LATENESS_SECONDS, JoinSettings
from keystamp.operators import buffered, scan
from keystamp.operators.scalars import with_scalars
from keystamp.plans.common import decoded, keyed_once
from keystamp.plans.live_jobs import run_feed
from keystamp.plans.replay_jobs import ENRICHED_COLUMNS, buffered_enrichment
from keystamp.session import new_work_dir
from keystamp.sources import MIXED_FEED, read_feed, table_path
from keystamp.sources.sinks import write_table

_MICROS = 1_000_000


def message_fates(messages: DataFrame, sinks: dict[str, DataFrame]) -> DataFrame:
    """Where each decoded message ended up: ``seq, fate, release_ts``.

    ``sinks`` holds what a live run wrote: ``invalid``, ``late``, ``enriched``
    and ``unmatched``.  Reading the result fails when a core that is valid and
    not late left the run never or twice, or when a sink holds a row that the
    feed does not."""
    rows = messages.select(
        "seq", F.lit("feed").alias("place"), F.lit(None).cast("timestamp").alias("release_ts"), "kind", "is_core"
    )
    for place, sink in sinks.items():
        release = F.col("release_ts") if place in ("enriched", "unmatched") else F.lit(None).cast("timestamp")
        found = sink.select("seq", F.lit(place).alias("place"), release.alias("release_ts"))
        rows = rows.unionByName(found, allowMissingColumns=True)
    places = {p: F.count_if(F.col("place") == p).alias(p) for p in ("feed", *sinks)}
    by_seq = rows.groupBy("seq").agg(
        *places.values(),
        F.max("release_ts").alias("release_ts"),
        F.count_if(F.col("kind") == "neither").alias("ignored"),
        F.count_if("is_core").alias("core"),
    )
    due = F.when((F.col("core") > 0) & (F.col("late") == 0), 1).otherwise(0)
    wrong = (F.col("feed") != 1) | (F.col("enriched") + F.col("unmatched") != due)
    fate = F.when(wrong, F.raise_error(F.concat(F.lit("message lost or repeated, seq "), F.col("seq").cast("string"))).cast("string"))
    for name in ("invalid", "ignored", "late", "enriched", "unmatched"):
        fate = fate.when(F.col(name) > 0, F.lit(name))
    return by_seq.select("seq", fate.otherwise(F.lit("lookup")).alias("fate"), "release_ts")


def feed_fates(spark: SparkSession, folder: str) -> DataFrame:
    """The fate of every feed message in a run of the live job."""
    job = run_feed(spark, table_path(folder, MIXED_FEED), new_work_dir(spark, "live-audit"))
    job.drain()
    sinks = {"invalid": job.quarantine(), "late": job.late(), "enriched": job.enriched(), "unmatched": job.alerts()}
    return message_fates(decoded(spark, folder), sinks)


def corrections(old: DataFrame, new: DataFrame) -> DataFrame:
    """The inserts, updates and deletes that turn enriched rows ``old`` into ``new``."""
    own = ["id", "color", "can_dance", "timestamp"]
    packed = F.struct(*own, "current_serial", "release_ts")
    pairs = old.select("seq", packed.alias("old")).join(new.select("seq", packed.alias("new")), "seq", "full")
    same = F.col("old.current_serial").eqNullSafe(F.col("new.current_serial")) & (F.col("old.release_ts") == F.col("new.release_ts"))
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").when(~same, "update")
    return pairs.withColumn("change", change).where("change IS NOT NULL").select(
        "seq",
        "change",
        *[F.coalesce("new", "old")[c].alias(c) for c in own],
        F.col("old.current_serial").alias("old_serial"),
        F.col("new.current_serial").alias("new_serial"),
        F.col("old.release_ts").alias("old_release_ts"),
        F.col("new.release_ts").alias("new_release_ts"),
    )


def corrected(old: DataFrame, changes: DataFrame) -> DataFrame:
    """``old`` with every change applied."""
    written = changes.where("change != 'delete'").withColumnsRenamed(
        {"new_serial": "current_serial", "new_release_ts": "release_ts"}
    )
    kept = old.join(changes.select("seq"), "seq", "left_anti")
    return kept.select(*ENRICHED_COLUMNS).unionByName(written.select(*ENRICHED_COLUMNS))


def repair_live_output(spark: SparkSession, folder: str, live: DataFrame, out: str) -> DataFrame:
    """Bring the live job's enriched rows to what a replay of the whole feed
    gives: writes the changes to ``out/corrections`` and the repaired rows to
    ``out/enriched``, and returns the changes."""
    changes = write_table(corrections(live, buffered_enrichment(spark, folder)), f"{out}/corrections")
    write_table(corrected(live, changes), f"{out}/enriched")
    return changes


def live_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Run the live job over the feed and repair its output in a fresh folder."""
    job = run_feed(spark, table_path(folder, MIXED_FEED), new_work_dir(spark, "live-repair"))
    job.drain()
    return repair_live_output(spark, folder, job.enriched(), new_work_dir(spark, "repaired"))


def release_lags(
    feed: DataFrame, records: DataFrame, settings: JoinSettings = JoinSettings(), lateness_seconds: int = DEFAULT_LATENESS_SECONDS
) -> DataFrame:
    """By key, how long after a buffer's deadline the live job's watermark passes it.

    The watermark trails the greatest arrival so far by the lateness allowance.
    Its steps are the feed rows that arrive later than all before them, so the
    row that passes a buffer is the earliest such arrival from its deadline plus
    the allowance on.  That search runs by minute, not by key."""
    allowance = lateness_seconds * _MICROS
    a = F.unix_micros("arrival_ts")
    seen = scan.global_prior_max(feed.select("seq", "arrival_ts"), "seq", "arrival_ts", "progress")
    late = seen.where(F.unix_micros("progress") - a > allowance).select("seq")
    timely = records.join(late, "seq", "left_anti")
    steps = seen.where("progress IS NULL OR arrival_ts > progress").select((-a).alias("back"), (-a).alias("step"))
    buffers = buffered.buffered_walk(timely, settings).where("row_type = 'buffer'")
    due = buffers.select("id", "cores", "open_sec", "core_offset", "release_sec", (-F.col("release_sec") * _MICROS - allowance).alias("back"))
    # Ordered from the latest to the earliest, steps before the buffers of the same instant.
    rows = due.unionByName(steps, allowMissingColumns=True).select("*", F.lit(0).alias("all"), F.col("step").isNull().alias("is_buffer"))
    minute = F.floor(F.col("back") / F.lit(60 * _MICROS))
    found = scan.keyed_prior_max(rows, ["all"], ["back", "is_buffer"], minute, "step", "passed").where("is_buffer")
    passed = -F.col("passed")
    lag = passed - F.col("release_sec") * _MICROS
    held = (F.col("cores") * (passed - F.col("open_sec") * _MICROS) - F.col("core_offset")).cast("decimal(38,0)")
    by_key = found.groupBy("id").agg(
        F.count(F.lit(1)).alias("buffers"),
        F.count_if(F.col("passed").isNull()).alias("open_buffers"),
        (F.avg(lag) / 1e6).alias("avg_lag_s"),
        (F.max(lag) / 1e6).alias("max_lag_s"),
        (F.sum(held).cast("double") / 1e6).alias("held_core_s"),
    )
    counts = timely.groupBy("id").agg(F.count(F.lit(1)).alias("records"))
    shares = with_scalars(counts, counts.agg(F.sum("records").alias("total")))
    share = F.col("records") / F.col("total")
    return by_key.join(shares.select("id", share.alias("share")), "id").select(
        "id", "share", (F.col("share") >= 0.01).alias("hot"), "buffers", "open_buffers", "avg_lag_s", "max_lag_s", "held_core_s"
    )


def feed_release_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Release lags of the feed's keys."""
    return release_lags(read_feed(spark, folder), keyed_once(spark, folder))
