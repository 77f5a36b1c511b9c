"""Jobs over the separate core and lookup topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keystamp.operators import topics
from keystamp.session import new_work_dir
from keystamp.sources import CORE_TOPIC, LOOKUP_TOPIC, read_topic
from keystamp.sources.sinks import write_table


def topic_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct message of both topics with its decoded text and copy count."""
    core = topics.topic_messages(read_topic(spark, folder, CORE_TOPIC), topics.TOPIC_CORE)
    lookup = topics.topic_messages(read_topic(spark, folder, LOOKUP_TOPIC), topics.TOPIC_LOOKUP)
    return core.unionByName(lookup)


def topic_invalid(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid topic messages (each message once) with their reason."""
    core = topics.topic_quarantine(
        topics.decode_topic(read_topic(spark, folder, CORE_TOPIC), topics.TOPIC_CORE), topics.TOPIC_CORE
    )
    lookup = topics.topic_quarantine(
        topics.decode_topic(read_topic(spark, folder, LOOKUP_TOPIC), topics.TOPIC_LOOKUP), topics.TOPIC_LOOKUP
    )
    return core.unionByName(lookup)


def quarantine_topics(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write the invalid topic messages to the quarantine table at ``out``."""
    return write_table(topic_invalid(spark, folder), out)


def topic_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid topic messages written to a fresh quarantine table."""
    return quarantine_topics(spark, folder, new_work_dir(spark, "topic-quarantine") + "/quarantine")


def topic_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records of both topics as one keyed stream (each message once)."""
    core = topics.decode_topic(read_topic(spark, folder, CORE_TOPIC), topics.TOPIC_CORE)
    lookup = topics.decode_topic(read_topic(spark, folder, LOOKUP_TOPIC), topics.TOPIC_LOOKUP)
    return topics.topic_keyed(core, lookup)
