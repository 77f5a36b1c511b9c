"""First stage of the live job: validate, cut late rows and hand valid keyed
records to the join stage.

It runs as ``foreachBatch`` because lateness is defined over the whole stream
in delivery order: a row is late when it arrives more than the allowance
before the greatest arrival among all earlier rows.  Each micro-batch computes
that running maximum with the two-level scan of
:func:`keystamp.operators.scan.global_prior_max`, seeded with the progress
committed by the previous batch, so no single task sees the whole batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keystamp.operators import records, scan, topics
from keystamp.sources.tables import spread
from keystamp.streaming.archive import KEY, unseen
from keystamp.streaming.commits import BatchCommits

# Columns that the join stage reads.
KEYED_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("src", T.IntegerType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("a_us", T.LongType()),
        T.StructField("p_us", T.LongType()),
        T.StructField("serial_number", T.LongType()),
        T.StructField("color", T.StringType()),
        T.StructField("can_dance", T.BooleanType()),
        T.StructField("timestamp", T.StringType()),
        # Every record that arrived before it lies in this batch or an earlier one.
        T.StructField("complete_us", T.LongType()),
    ]
)
CONTROL_DRAIN = "drain"
# Rows of a batch that one task sorts; a larger batch gets more tasks.
TASK_ROWS = 1 << 18
# Rows of a block.  A task gets many, so that its share stays near the average.
BLOCK_ROWS = 1 << 14


def join_input(keyed: DataFrame, src: int = 1) -> DataFrame:
    """Keyed records in the join stage's columns."""
    return keyed.select(
        "id",
        "kind",
        "seq",
        F.lit(src).cast("int").alias("src"),
        "arrival_ts",
        F.unix_micros("arrival_ts").alias("a_us"),
        F.unix_micros("payload_ts").alias("p_us"),
        "serial_number",
        "color",
        "can_dance",
        "timestamp",
    )


def complete_before(keyed: DataFrame, limit_us: int | None) -> DataFrame:
    """Mark a batch's records with the instant up to which no later batch can add any,
    so that the join stage applies a backlog as it reads it, not one batch later."""
    return keyed.withColumn("complete_us", F.lit(limit_us).cast("bigint"))


class FeedIngest:
    """``foreachBatch`` function for the mixed feed.

    Writes, per batch: ``quarantine`` (every invalid message with its reason;
    no lateness cut), ``late`` (rows left out as late), ``keyed`` (valid
    records of the rows that are not late).  ``lateness_seconds=None``
    disables the lateness cut.
    """

    def __init__(self, root: str, lateness_seconds: int | None, block_rows: int | None = None):
        self.root = root
        self.lateness_us = None if lateness_seconds is None else int(lateness_seconds) * 1_000_000
        self.block_rows = block_rows

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        commits = BatchCommits(batch.sparkSession, self.root)
        if commits.is_committed(batch_id):
            return
        previous = (commits.last_state(batch_id) or {}).get("progress_us")
        session = batch.sparkSession
        partitions = session.conf.get("spark.sql.shuffle.partitions")
        # Parse once per batch: the decoded rows feed three outputs.
        decoded = records.decoded_feed(spread(batch)).drop("obj").persist()
        try:
            top, rows = decoded.agg(F.max(F.unix_micros("arrival_ts")), F.count(F.lit(1))).first()
            # The stream's own count does not grow with its batches.
            session.conf.set("spark.sql.shuffle.partitions", str(max(int(partitions), -(-rows // TASK_ROWS))))
            known = [x for x in (previous, top) if x is not None]
            progress_us = max(known) if known else None
            commits.write(batch_id, "quarantine", records.quarantine(decoded))
            if self.lateness_us is None:
                kept = decoded
            else:
                block_rows = self.block_rows or scan.block_size(decoded, "seq", largest=BLOCK_ROWS)
                marked = scan.global_prior_max(decoded, "seq", "arrival_ts", "prior", block_rows)
                prior_us = F.unix_micros("prior")
                if previous is not None:
                    prior_us = F.greatest(prior_us, F.lit(previous))
                marked = marked.withColumn("progress_us", prior_us)
                late_flag = F.unix_micros("arrival_ts") < F.col("progress_us") - F.lit(self.lateness_us)
                marked = marked.withColumn("late", F.coalesce(late_flag, F.lit(False)))
                commits.write(
                    batch_id,
                    "late",
                    marked.where("late").select(
                        "seq",
                        "arrival_ts",
                        F.timestamp_micros("progress_us").alias("progress_ts"),
                        ((F.col("progress_us") - F.unix_micros("arrival_ts")) / F.lit(1e6)).alias("lateness_s"),
                    ),
                )
                kept = marked.where(~F.col("late"))
            complete_us = None if None in (progress_us, self.lateness_us) else progress_us - self.lateness_us
            commits.write(batch_id, "keyed", complete_before(join_input(records.keyed_messages(kept)), complete_us))
            commits.commit(batch_id, {"progress_us": progress_us})
        finally:
            session.conf.set("spark.sql.shuffle.partitions", partitions)
            decoded.unpersist()


class TopicIngest:
    """``foreachBatch`` function for the two topics.  Counts each message once and
    notes its id in ``seen``.  Writes ``quarantine``, ``keyed_core`` and
    ``keyed_lookup`` per batch; ``publish_time`` plays the arrival and
    ``message_id`` the sequence.

    Records further than ``allowance_seconds`` behind the slower topic would be
    dropped by the join stage's watermark; they go to the table ``late``
    instead, so that none is lost unseen."""

    def __init__(self, root: str, allowance_seconds: int):
        self.root = root
        self.allowance_us = allowance_seconds * 1_000_000

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        commits = BatchCommits(batch.sparkSession, self.root)
        if commits.is_committed(batch_id):
            return
        batch = unseen(spread(batch), commits, batch_id, "seen").persist()
        try:
            commits.write(batch_id, "seen", batch.select(*KEY, "publish_date"), split_by="publish_date")
            batch = batch.drop("publish_date")
            parts = []
            for name in (topics.TOPIC_CORE, topics.TOPIC_LOOKUP):
                raw = batch.where(F.col("topic") == name).drop("topic").withColumn("copies", F.lit(1))
                parts.append(topics.decode_topic_batch(raw, name))
            core, lookup = parts
            quarantine = topics.topic_quarantine(core, topics.TOPIC_CORE).unionByName(
                topics.topic_quarantine(lookup, topics.TOPIC_LOOKUP)
            )
            commits.write(batch_id, "quarantine", quarantine)
            # One table per topic, so the join stage can track event time per
            # topic and wait for the slower one.
            keyed = join_input(topics.topic_keyed(core, lookup))
            seen = commits.last_state(batch_id) or {}
            newest = {r["kind"]: r["a"] for r in keyed.groupBy("kind").agg(F.max("a_us").alias("a")).collect()}
            if {"core", "lookup"} <= seen.keys():
                progress_us = min(seen["core"], seen["lookup"])
                late = F.col("a_us") < progress_us - self.allowance_us
                lateness = (F.lit(progress_us) - F.col("a_us")) / F.lit(1e6)
                commits.write(
                    batch_id,
                    "late",
                    keyed.where(late).select(
                        "seq", "arrival_ts", F.timestamp_micros(F.lit(progress_us)).alias("progress_ts"), lateness.alias("lateness_s")
                    ),
                )
                keyed = keyed.where(~late)
            seen = seen | {k: max(a, seen.get(k, a)) for k, a in newest.items()}
            complete_us = min(seen["core"], seen["lookup"]) - self.allowance_us if {"core", "lookup"} <= seen.keys() else None
            # Whoever sees a batch's cores can read its lookups too.
            commits.write(batch_id, "keyed_lookup", complete_before(keyed.where(F.col("kind") == "lookup"), None))
            commits.write(batch_id, "keyed_core", complete_before(keyed.where(F.col("kind") == "core"), complete_us))
            commits.commit(batch_id, seen)
        finally:
            batch.unpersist()
