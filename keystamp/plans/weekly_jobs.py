"""The buffered join as a weekly batch.

A run reads its own week of the feed and what the run before left: each key's
state and the cores still held.  All runs together give the rows of one replay
over the whole feed.  A week that is committed is not run again.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystamp.config import JoinSettings
from keystamp.operators import buffered, records
from keystamp.plans.replay_jobs import ENRICHED_COLUMNS
from keystamp.session import new_work_dir
from keystamp.sources import read_feed
from keystamp.streaming.commits import BatchCommits

_FIRST_MONDAY = datetime(1970, 1, 5, tzinfo=timezone.utc)
_WEEK = timedelta(days=7)
_CORE_COLUMNS = ["seq", "id", "color", "can_dance", "timestamp", "sec"]


def week_number(at: datetime) -> int:
    """Weeks from 5 January 1970 to the Monday (UTC) on or before ``at``."""
    return (at - _FIRST_MONDAY) // _WEEK


def enrich_week(feed: DataFrame, out: str, week: int, final: bool = False, settings: JoinSettings = JoinSettings()) -> None:
    """Run the join over week ``week`` of ``feed``, from the state that the week before left under ``out``.

    Adds the matched cores of all buffers released by the week's end to the table
    ``enriched``; a ``final`` run releases every buffer."""
    spark = feed.sparkSession
    commits = BatchCommits(spark, out)
    if commits.is_committed(week):
        return
    begin = _FIRST_MONDAY + week * _WEEK
    end_s = int((begin + _WEEK).timestamp())
    own = feed.where((F.col("arrival_ts") >= F.lit(begin)) & (F.col("arrival_ts") < F.lit(begin + _WEEK)))
    commits.write(week, "keyed", records.keyed_messages(records.decoded_feed(own)))
    keyed = spark.read.parquet(commits.table_path("keyed", week))
    sec = F.floor(F.unix_micros("arrival_ts") / 1_000_000).alias("sec")
    cores = keyed.where("kind = 'core'").select("*", sec).select(_CORE_COLUMNS)
    slots = buffered.slots(buffered.join_messages(keyed))
    if commits.is_committed(week - 1):
        cores = cores.unionByName(spark.read.parquet(commits.table_path("held", week - 1)))
        slots = buffered.resume_slots(slots, spark.read.parquet(commits.table_path("state", week - 1)))
    commits.write(week, "walked", buffered.walk(slots, settings))
    walked = spark.read.parquet(commits.table_path("walked", week))
    due = F.lit(True) if final else F.col("release_sec") <= end_s
    outcomes = walked.where("row_type = 'slot'")
    matched = outcomes.where(due & F.col("best_a").isNotNull()).select(
        "id", "sec", F.col("best_serial").alias("current_serial"), F.timestamp_seconds("release_sec").alias("release_ts")
    )
    monday = F.lit(begin.date()).alias("run_week")
    commits.write(week, "enriched", cores.join(matched, ["id", "sec"]).select(*ENRICHED_COLUMNS, monday))
    commits.write(week, "held", cores.join(outcomes.where(~due).select("id", "sec"), ["id", "sec"]).select(_CORE_COLUMNS))
    commits.write(week, "state", buffered.state_after(walked, end_s, settings))
    commits.commit(week, {})


def enrich_weeks(feed: DataFrame, out: str, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Run every week of the feed in turn, weeks without messages included."""
    spark = feed.sparkSession
    micros = feed.agg(F.min(F.unix_micros("arrival_ts")), F.max(F.unix_micros("arrival_ts"))).first()
    if micros[0] is not None:
        first, last = (week_number(datetime.fromtimestamp(us // 1_000_000, timezone.utc)) for us in micros)
        for week in range(first, last + 1):
            enrich_week(feed, out, week, week == last, settings)
        return spark.read.parquet(BatchCommits(spark, out).glob("enriched"))
    schema = "seq bigint, id bigint, color string, can_dance boolean, current_serial bigint, timestamp string, release_ts timestamp, run_week date"
    return spark.createDataFrame([], schema)


def weekly_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly runs into a fresh folder: enriched records with the Monday of their run."""
    return enrich_weeks(read_feed(spark, folder), new_work_dir(spark, "weekly"))
