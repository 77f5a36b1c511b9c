"""The live enrichment job: two streaming queries joined by committed tables.

* **ingest** (``foreachBatch``): validates every message, quarantines invalid
  ones, leaves out late rows and commits the valid keyed records per batch.
* **join** (``transformWithStateInPandas`` in event time, watermark on
  arrival): holds, enriches and expires per key and commits, per batch, the
  released cores to ``enriched`` (matched) and ``alerts`` (unmatched).

Both queries keep their progress in checkpoints under the job's folder, so a
stopped job restarts where it left off without losing or repeating rows.  At
the end of a finite input, :meth:`LiveJob.drain` moves event time past every
deadline and expiry so that all open buffers are released.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystamp.config import DEFAULT_HOLD_SECONDS, DEFAULT_LATENESS_SECONDS, DEFAULT_TTL_SECONDS
from keystamp.streaming.archive import both_topics
from keystamp.streaming.commits import BatchCommits
from keystamp.streaming.ingest import CONTROL_DRAIN, KEYED_SCHEMA, FeedIngest, TopicIngest
from keystamp.streaming.packs import BUFFERS_DDL, buffers_frame, pack_records, released_cores
from keystamp.streaming.processor import OUTPUT_SCHEMA, EventTimeJoin, WallClockJoin
from keystamp.streaming.second_chance import RETRIED_SCHEMA, SecondChance, retry_input
from keystamp.streaming.state_reader import whole_state

ENRICHED_COLUMNS = ["seq", "id", "color", "can_dance", "current_serial", "timestamp", "release_ts"]
ALERT_COLUMNS = ["seq", "id", "arrival_ts", "release_ts"]
# Event time of the end-of-input marker: beyond any real arrival, deadline or
# expiry, and inside the range of nanosecond timestamps.
_DRAIN_TS = "2200-01-01 00:00:00"
_DRAIN_BATCH = 10**11
# Holds what a job takes over from another, before its own first batch.
_ORIGIN_BATCH = -1
# Committed records (compressed) for each partition of the join's state, at its first run.
PARTITION_BYTES = 32 << 20
# Bytes of files that one task of a job's queries reads, where the session does not set fewer.
SPLIT_BYTES = 32 << 20
# The same for shuffled bytes (compressed), where small partitions are read together.
SHUFFLE_BYTES = 8 << 20
# transformWithState keeps several state variables per operator, which only
# the RocksDB state store supports.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class JoinOutput:
    """``foreachBatch`` function of the join stage: commits released cores.
    ``first`` numbers its first batch, where another job has written batches before."""

    def __init__(self, root: str, first: int = 0):
        self.root, self.first = root, first

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        commits = BatchCommits(batch.sparkSession, self.root)
        batch_id += self.first
        if commits.is_committed(batch_id):
            return
        batch = batch.persist()
        try:
            commits.write(batch_id, "enriched", batch.where("matched").select(*ENRICHED_COLUMNS, "from_history"))
            commits.write(batch_id, "alerts", batch.where(~F.col("matched")).select(*ALERT_COLUMNS))
            commits.commit(batch_id, {})
        finally:
            batch.unpersist()


class TableOutput:
    """``foreachBatch`` function that commits each batch's rows to one table."""

    def __init__(self, root: str, table: str):
        self.root, self.table = root, table

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        commits = BatchCommits(batch.sparkSession, self.root)
        if not commits.is_committed(batch_id):
            commits.write(batch_id, self.table, batch)
            commits.commit(batch_id, {})


def enriched_by_hour(released: DataFrame) -> DataFrame:
    """Matched cores and their distinct keys by UTC hour of release: ``hour,
    records, ids``.  Counting by key first keeps one number for each key and
    hour in state, and spreads an hour over all tasks."""
    per_key = released.where("matched").groupBy(F.window("release_ts", "1 hour"), "id").agg(F.count(F.lit(1)).alias("n"))
    per_hour = per_key.groupBy(F.window(F.window_time("window"), "1 hour").alias("hours"))
    return per_hour.agg(F.sum("n").alias("records"), F.count("id").alias("ids")).select(
        F.col("hours.start").alias("hour"), "records", "ids"
    )


EXPIRY_SCHEMA = "id bigint, first_ts timestamp, last_ts timestamp, expires_at timestamp, cores bigint, lookups bigint"


def silent_keys(keyed: DataFrame, ttl_seconds: int) -> DataFrame:
    """A row for every epoch of a key once it can no longer grow.

    Spark joins a row to a session that ends at the row's own time, while an epoch
    ends for a message that comes exactly ``ttl_seconds`` after the last, so
    the gap is a microsecond shorter.  State holds one row for each live epoch."""
    gap = F.session_window("arrival_ts", f"{ttl_seconds * 1_000_000 - 1} microseconds")
    epochs = keyed.groupBy(gap.alias("epoch"), "id").agg(
        F.max("a_us").alias("last_us"), F.count_if(F.col("kind") == "core").alias("cores"), F.count_if(F.col("kind") == "lookup").alias("lookups")
    )
    return epochs.select(
        "id",
        F.col("epoch.start").alias("first_ts"),
        F.timestamp_micros("last_us").alias("last_ts"),
        F.timestamp_micros(F.col("last_us") + ttl_seconds * 1_000_000).alias("expires_at"),
        "cores",
        "lookups",
    )


@dataclass
class LiveJob:
    spark: SparkSession
    root: str
    hold_seconds: int = DEFAULT_HOLD_SECONDS
    ttl_seconds: int = DEFAULT_TTL_SECONDS
    lateness_seconds: int | None = DEFAULT_LATENESS_SECONDS
    # Watermark delay of the join stage; must cover the lateness let through.
    watermark_seconds: int | None = None
    clock: str = "event"
    # Committed tables of keyed records that the join stage reads; each gets
    # its own watermark and the join follows the slowest.
    keyed_tables: tuple = ("keyed",)
    # Shuffle and state-store partitions of the job's queries; fixed in the
    # checkpoint by the first run.  Defaults to the cluster's task slots, or to
    # more where the first run meets a large backlog.
    partitions: int | None = None

    def __post_init__(self):
        from keystamp.session import ship_package

        ship_package(self.spark)
        key = "spark.sql.streaming.stateStore.providerClass"
        if self.spark.conf.get(key, None) != ROCKSDB_PROVIDER:
            self.spark.conf.set(key, ROCKSDB_PROVIDER)
        self.root = self.root.rstrip("/")
        if self.watermark_seconds is None:
            base = self.lateness_seconds if self.lateness_seconds is not None else 3 * 86400
            # One extra second keeps rows exactly at the allowance clear of
            # Spark's own late-row filter (millisecond watermark, inclusive).
            self.watermark_seconds = base + 1

    # -- stages ---------------------------------------------------------------
    def _run(self, df_writer, name: str, trigger_once: bool = True):
        writer = df_writer.option("checkpointLocation", f"{self.root}/_checkpoints/{name}")
        writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="2 seconds")
        # A streaming query copies the session's settings when it starts, so
        # the job's own apply to it alone.
        commits = BatchCommits(self.spark, self.root)
        backlog = sum(commits.size(table) for table in self.keyed_tables)
        partitions = self.partitions or max(self.spark.sparkContext.defaultParallelism, -(-backlog // PARTITION_BYTES))
        most = {"spark.sql.files.maxPartitionBytes": SPLIT_BYTES, "spark.sql.adaptive.advisoryPartitionSizeInBytes": SHUFFLE_BYTES}
        as_bytes = self.spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
        own = {key: min(value, as_bytes(self.spark.conf.get(key))) for key, value in most.items()}
        own["spark.sql.shuffle.partitions"] = partitions
        previous = {key: self.spark.conf.get(key) for key in own}
        try:
            for key, value in own.items():
                self.spark.conf.set(key, str(value))
            return writer.start()
        finally:
            for key, value in previous.items():
                self.spark.conf.set(key, value)

    def ingest_feed(self, feed_stream: DataFrame, wait: bool = True):
        """Run the ingest stage over a stream of ``seq, arrival_ts, value``."""
        q = self._run(feed_stream.writeStream.foreachBatch(FeedIngest(self.root, self.lateness_seconds)), "ingest")
        if wait:
            q.awaitTermination()
        return q

    def ingest_topics(self, core_stream: DataFrame, lookup_stream: DataFrame, wait: bool = True):
        """Run the ingest stage over two topic streams, counting each
        ``(topic, message_id)`` once, however late a copy comes.  The join
        stage then reads one table per topic."""
        self.keyed_tables = ("keyed_core", "keyed_lookup")
        both = both_topics(core_stream, lookup_stream)
        q = self._run(both.writeStream.foreachBatch(TopicIngest(self.root, self.watermark_seconds - 1)), "ingest")
        if wait:
            q.awaitTermination()
        return q

    def _keyed_stream(self) -> DataFrame:
        commits = BatchCommits(self.spark, self.root)
        streams = [
            self.spark.readStream.schema(KEYED_SCHEMA)
            # However far this stage falls behind, it reads every committed file.
            .option("maxFileAge", "36500d")
            .parquet(commits.glob(table))
            # A pandas column with gaps would round large numbers.
            .fillna(0, ["seq", "p_us", "serial_number", "complete_us"])
            .withWatermark("arrival_ts", f"{self.watermark_seconds} seconds")
            for table in self.keyed_tables
        ]
        keyed = streams[0]
        for other in streams[1:]:
            keyed = keyed.unionByName(other)
        return keyed

    def take_over(self, old: LiveJob) -> None:
        """Start this new job where a stopped one ended, with all its state: known
        lookups, held cores, messages not yet applied, and the stream's progress.

        This job has a folder and a checkpoint of its own and may have another number of
        partitions.  It adds its output to the old job's tables, and has to be given the input
        that the old one has not read.  The old job must not run again."""
        if len(old.keyed_tables) > 1:
            raise ValueError("only a job over the mixed feed can be taken over")
        commits = BatchCommits(self.spark, self.root)
        if commits.is_committed(_ORIGIN_BATCH):
            return
        old.join()  # so that nothing is left between its two stages
        out, _ = old.output()
        last = BatchCommits(self.spark, out).last_batch(_DRAIN_BATCH)
        commits.write(_ORIGIN_BATCH, "state", whole_state(self.spark, f"{old.root}/_checkpoints/join"))
        first = 0 if last is None else last + 1
        commits.commit(_ORIGIN_BATCH, {"progress_us": old.progress_us(), "out": out, "first": first})

    def output(self) -> tuple[str, int]:
        """Folder of the join stage's tables, and the number of its first batch there."""
        origin = BatchCommits(self.spark, self.root).last_state(_ORIGIN_BATCH + 1)
        return (origin["out"], origin["first"]) if origin else (f"{self.root}/out", 0)

    def released(self, initial_state: DataFrame | None = None, keyed: DataFrame | None = None) -> DataFrame:
        """The released cores as a stream.  In event time ``release_ts`` is the
        event time of its rows, for stateful operators that follow.  ``keyed`` is
        the stream of keyed records, where the caller uses it too."""
        if len(self.keyed_tables) > 1:
            policy = self.spark.conf.get("spark.sql.streaming.multipleWatermarkPolicy", "min")
            if policy.lower() != "min":
                raise ValueError("the join stage needs spark.sql.streaming.multipleWatermarkPolicy=min")
        grouped = pack_records(self._keyed_stream() if keyed is None else keyed).groupBy("id")
        if self.clock == "event":
            processor, mode, event_time = EventTimeJoin(self.hold_seconds, self.ttl_seconds, buffers_frame), "EventTime", "release_ts"
        else:
            processor, mode, event_time = WallClockJoin(self.hold_seconds, self.ttl_seconds, buffers_frame), "ProcessingTime", ""
        commits = BatchCommits(self.spark, self.root)
        if initial_state is None and commits.is_committed(_ORIGIN_BATCH):
            initial_state = self.spark.read.parquet(commits.table_path("state", _ORIGIN_BATCH))
        init = initial_state.groupBy("id") if initial_state is not None else None
        return released_cores(grouped.transformWithStateInPandas(processor, BUFFERS_DDL, "append", mode, init, event_time))

    def join(self, initial_state: DataFrame | None = None, wait: bool = True, continuous: bool = False):
        """Run the join stage over everything the ingest stage has committed."""
        writer = self.released(initial_state).writeStream.foreachBatch(JoinOutput(*self.output()))
        q = self._run(writer, "join", trigger_once=not continuous)
        if wait and not continuous:
            q.awaitTermination()
        return q

    def count_by_hour(self) -> None:
        """Count enriched records by hour of release, over everything the ingest
        stage has committed; an hour is written once, when it is complete."""
        writer = enriched_by_hour(self.released()).writeStream.foreachBatch(TableOutput(f"{self.root}/hourly", "hours"))
        self._run(writer, "hourly").awaitTermination()

    def retry_unmatched(self, wait_seconds: int | None = None) -> None:
        """Stamp each core that was released unmatched with its key's next lookup, or give it
        up after ``wait_seconds`` (the time to live by default), over everything the ingest
        stage has committed; each core is written once."""
        keyed = self._keyed_stream()
        rows = retry_input(self.released(keyed=keyed), keyed).groupBy("id")
        processor = SecondChance(self.ttl_seconds if wait_seconds is None else wait_seconds)
        retried = rows.transformWithStateInPandas(processor, RETRIED_SCHEMA, "append", "EventTime")
        self._run(retried.writeStream.foreachBatch(TableOutput(f"{self.root}/retried", "cores")), "retried").awaitTermination()

    def note_silent_keys(self) -> None:
        """Append a row for every key that has been idle for the time to live, over
        everything the ingest stage has committed; each epoch is written once."""
        rows = silent_keys(self._keyed_stream(), self.ttl_seconds)
        writer = rows.writeStream.outputMode("append").foreachBatch(TableOutput(f"{self.root}/silent", "epochs"))
        self._run(writer, "silent").awaitTermination()

    def drain(self, initial_state: DataFrame | None = None) -> None:
        """End of input: let the join stage release every buffer and expire every key."""
        self.end_input()
        # One run reads the marker and moves the watermark; timers fire in the
        # run's following no-data batch.
        self.join(initial_state)
        self.join(initial_state)

    def end_input(self) -> None:
        """Commit a control record that lies beyond every deadline and expiry."""
        commits = BatchCommits(self.spark, self.root)
        marker = self.spark.createDataFrame(
            [(None, CONTROL_DRAIN, 0, 1, None, None, None, None, None, None, None, None)], KEYED_SCHEMA
        ).withColumn("arrival_ts", F.to_timestamp(F.lit(_DRAIN_TS)))
        marker = marker.withColumn("a_us", F.unix_micros("arrival_ts"))
        for table in self.keyed_tables:
            commits.write(_DRAIN_BATCH, table, marker)
        commits.commit(_DRAIN_BATCH, {})

    def progress_us(self) -> int | None:
        """Greatest arrival (microseconds) the ingest stage has committed."""
        state = BatchCommits(self.spark, self.root).last_state(_DRAIN_BATCH)
        return (state or {}).get("progress_us")

    # -- outputs --------------------------------------------------------------
    def _table(self, path: str, schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path)

    def _committed(self, root: str, table: str, schema) -> DataFrame:
        commits = BatchCommits(self.spark, root)
        if not commits.has_table(table):
            return self.spark.createDataFrame([], schema)
        return self._table(commits.glob(table), schema)

    def enriched(self) -> DataFrame:
        schema = OUTPUT_SCHEMA
        from pyspark.sql import types as T

        cols = T.StructType([schema[c] for c in ENRICHED_COLUMNS] + [schema["from_history"]])
        return self._committed(self.output()[0], "enriched", cols)

    def alerts(self) -> DataFrame:
        from pyspark.sql import types as T

        cols = T.StructType([OUTPUT_SCHEMA[c] for c in ALERT_COLUMNS])
        return self._committed(self.output()[0], "alerts", cols)

    def hourly_counts(self) -> DataFrame:
        return self._committed(f"{self.root}/hourly", "hours", "hour timestamp, records bigint, ids bigint")

    def retried(self) -> DataFrame:
        return self._committed(f"{self.root}/retried", "cores", RETRIED_SCHEMA)

    def expiries(self) -> DataFrame:
        return self._committed(f"{self.root}/silent", "epochs", EXPIRY_SCHEMA).where("id is not null")

    def quarantine(self) -> DataFrame:
        from keystamp.sources.tables import FEED_SCHEMA
        from pyspark.sql import types as T

        schema = T.StructType([*FEED_SCHEMA.fields, T.StructField("reason", T.StringType())])
        return self._committed(self.root, "quarantine", schema)

    def late(self) -> DataFrame:
        from pyspark.sql import types as T

        schema = T.StructType(
            [
                T.StructField("seq", T.LongType()),
                T.StructField("arrival_ts", T.TimestampType()),
                T.StructField("progress_ts", T.TimestampType()),
                T.StructField("lateness_s", T.DoubleType()),
            ]
        )
        return self._committed(self.root, "late", schema)
