"""Messages of the two topics, each counted once however late a copy comes.

A message's copies have one publish time.  So a batch is compared only with the
messages of its own publish dates that earlier batches have committed.  These lie in a
table split by date; nothing is kept in streaming state, and no watermark
cuts off late messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystamp.functions.calendar import utc_date
from keystamp.streaming.commits import BatchCommits

KEY = ["topic", "message_id"]
ARCHIVE = "archive"
SCHEMA = "topic string, message_id bigint, publish_time timestamp, ordering_key string, data binary"


def both_topics(core: DataFrame, lookup: DataFrame) -> DataFrame:
    return core.withColumn("topic", F.lit("core")).unionByName(lookup.withColumn("topic", F.lit("lookup")))


def unseen(batch: DataFrame, commits: BatchCommits, batch_id: int, table: str) -> DataFrame:
    """One row for each message of ``batch`` that no earlier batch has in ``table``,
    with its ``publish_date``."""
    one = batch.dropDuplicates(KEY).withColumn("publish_date", utc_date(F.col("publish_time")))
    dates = [str(r[0]) for r in one.select("publish_date").distinct().collect()]
    paths = commits.parts(table, [f"publish_date={d}" for d in dates], batch_id)
    if not paths:
        return one
    return one.join(batch.sparkSession.read.parquet(*paths).select(*KEY), KEY, "left_anti")


class TopicArchive:
    """``foreachBatch`` function: land every message once, bytes unchanged, by publish date."""

    def __init__(self, root: str):
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        commits = BatchCommits(batch.sparkSession, self.root)
        if not commits.is_committed(batch_id):
            rows = unseen(batch, commits, batch_id, ARCHIVE)
            commits.write(batch_id, ARCHIVE, rows, split_by="publish_date")
            commits.commit(batch_id, {})


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """All archived messages, with their ``publish_date``."""
    commits = BatchCommits(spark, root)
    if commits.has_table(ARCHIVE):
        # Every batch has folders by date of its own; the date follows from the rows.
        rows = spark.read.schema(SCHEMA).option("recursiveFileLookup", "true").parquet(commits.glob(ARCHIVE))
    else:
        rows = spark.createDataFrame([], SCHEMA)
    return rows.withColumn("publish_date", utc_date(F.col("publish_time")))
