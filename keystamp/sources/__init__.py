"""Readers for the feed, topic and history tables, and the sinks jobs write to."""

from keystamp.sources.tables import (
    CORE_TOPIC,
    FEED_SCHEMA,
    HISTORY_SCHEMA,
    LOOKUP_TOPIC,
    MIXED_FEED,
    LOOKUP_HISTORY,
    TOPIC_SCHEMA,
    read_events,
    read_feed,
    read_history,
    read_topic,
    stream_feed,
    stream_topic,
    table_path,
)

__all__ = [
    "CORE_TOPIC",
    "FEED_SCHEMA",
    "HISTORY_SCHEMA",
    "LOOKUP_TOPIC",
    "MIXED_FEED",
    "LOOKUP_HISTORY",
    "TOPIC_SCHEMA",
    "read_events",
    "read_feed",
    "read_history",
    "read_topic",
    "stream_feed",
    "stream_topic",
    "table_path",
]
