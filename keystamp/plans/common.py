"""Shared building blocks of the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keystamp.operators import records
from keystamp.sources import read_feed


def decoded(spark: SparkSession, folder: str) -> DataFrame:
    """The mixed feed, parsed and validated once."""
    return records.decoded_feed(read_feed(spark, folder))


def keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Valid core and lookup records of the mixed feed as one keyed stream."""
    return records.keyed_messages(decoded(spark, folder))


def lookups(spark: SparkSession, folder: str) -> DataFrame:
    return records.project_lookups(decoded(spark, folder))


def cores(spark: SparkSession, folder: str) -> DataFrame:
    return records.project_cores(decoded(spark, folder))


def keyed_once(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed records written once to the session's checkpoint folder.

    For jobs that use the keyed records in several branches: each branch then
    reads this compact table instead of re-reading and re-parsing the feed,
    and a lost executor recomputes from the table rather than from the JSON.
    """
    from keystamp.session import checkpoint_root

    checkpoint_root(spark)
    return keyed(spark, folder).checkpoint(eager=True)
