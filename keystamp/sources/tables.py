"""Declared schemas and readers for the input tables.

Every reader states its schema instead of inferring it, so a batch backfill and
a live stream over the same folder see identical columns.  Parquet readers
push filters and column pruning down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MIXED_FEED = "mixed_feed"
CORE_TOPIC = "core_topic"
LOOKUP_TOPIC = "lookup_topic"
LOOKUP_HISTORY = "lookup_history"
EVENTS = "events"

# One transport carrying both record kinds as JSON text.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("arrival_ts", T.TimestampType(), False),
        T.StructField("value", T.StringType(), True),
    ]
)

# A topic of raw message bytes with its transport metadata.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType(), False),
        T.StructField("publish_time", T.TimestampType(), False),
        T.StructField("ordering_key", T.StringType(), True),
        T.StructField("data", T.BinaryType(), False),
    ]
)

# Warehouse export of earlier lookup updates.
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType(), False),
        T.StructField("id", T.LongType(), True),
        T.StructField("serial_number", T.LongType(), True),
        T.StructField("timestamp", T.StringType(), True),
        T.StructField("published_at", T.TimestampType(), False),
        T.StructField("loaded_at", T.TimestampType(), False),
    ]
)

# What users did, and the amount of each purchase; times are UTC.
EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType(), False),
        T.StructField("ts", T.TimestampType(), True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("value", T.DoubleType(), True),
    ]
)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder`` (one parquet file or folder per table)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all task slots when it has fewer splits than slots.

    A large table already arrives in many splits and is left alone; a small
    file stored as one row group would otherwise be decoded by one task.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_feed(spark: SparkSession, folder: str, name: str = MIXED_FEED) -> DataFrame:
    return spread(spark.read.schema(FEED_SCHEMA).parquet(table_path(folder, name)))


def read_topic(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spread(spark.read.schema(TOPIC_SCHEMA).parquet(table_path(folder, name)))


def read_history(spark: SparkSession, folder: str, name: str = LOOKUP_HISTORY) -> DataFrame:
    return spread(spark.read.schema(HISTORY_SCHEMA).parquet(table_path(folder, name)))


def read_events(spark: SparkSession, folder: str, name: str = EVENTS) -> DataFrame:
    return spread(spark.read.schema(EVENTS_SCHEMA).parquet(table_path(folder, name)))


def stream_path(spark: SparkSession, path: str) -> str:
    """A path that a file stream can watch: a folder as it is, and a table
    stored as one file as a glob matching exactly that file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/{{{name}}}"
    return path


def stream_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The mixed feed read as a stream of parquet files at ``path``."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, path))


def stream_topic(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic of raw bytes read as a stream of parquet files at ``path``."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, path))
