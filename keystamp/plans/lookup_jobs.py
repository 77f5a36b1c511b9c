"""Jobs over the lookup records of the mixed feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystamp.operators import lookups as lk
from keystamp.plans.common import cores, keyed, lookups


def latest_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Each key's newest lookup over the whole feed."""
    return lk.latest_lookup(lookups(spark, folder))


def ranked_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Each key's lookups numbered by parsed payload instant, then arrival, then seq."""
    return lk.rank_lookups(lookups(spark, folder))


def latest_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid core stamped with its key's newest lookup, ignoring timing."""
    return lk.enrich_latest(cores(spark, folder), lk.latest_lookup(lookups(spark, folder)))


def cores_without_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Valid cores whose key never receives a valid lookup."""
    return lk.unmatched_latest(cores(spark, folder), lookups(spark, folder))


def serial_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each key's serial values as validity intervals on payload time."""
    return lk.serial_runs(lookups(spark, folder))


def serial_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Per key: number of lookups, distinct serials and serial changes."""
    lks = lookups(spark, folder)
    return lk.serial_changes(lks, lk.serial_runs(lks))


def stale_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Lookups that arrive after a lookup of the same key with a newer payload instant."""
    return lk.stale_lookups(lookups(spark, folder))


def tied_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Lookups of one key sharing a payload instant but disagreeing on the serial."""
    return lk.tied_instants(lookups(spark, folder))


def key_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per key: core and lookup counts and first and last arrival."""
    km = keyed(spark, folder)
    return km.groupBy("id").agg(
        F.count_if(F.col("kind") == "core").alias("cores"),
        F.count_if(F.col("kind") == "lookup").alias("lookups"),
        F.min("arrival_ts").alias("first_ts"),
        F.max("arrival_ts").alias("last_ts"),
    )
