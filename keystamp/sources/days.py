"""A table split by day of which each publication rewrites only the days that changed.

The rows of a publication lie in a folder of their own, and its commit names the
folder that holds each day.  So unchanged days are neither read back nor written again,
a day without rows leaves the table, and readers see whole publications only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystamp.session import checkpoint_root
from keystamp.streaming.commits import BatchCommits

_ANY = 10**12


def _read(spark: SparkSession, folders: dict[str, str]) -> DataFrame | None:
    return spark.read.parquet(*[f"{folder}/part={day}" for day, folder in folders.items()]) if folders else None


def read_days(spark: SparkSession, path: str) -> DataFrame | None:
    """The table as last published, or None where it has no rows."""
    return _read(spark, BatchCommits(spark, path).last_state(_ANY) or {})


def publish_days(rows: DataFrame, path: str, compared: list[str]) -> DataFrame:
    """Make the table at ``path`` hold exactly ``rows``, which have a date ``day``, never null.

    Rows of a day are the same if they are equal in ``compared``; repeated rows count.
    Returns, for each day of the old or the new rows: ``day, rows_before, removed,
    added, rows_after, rewritten``."""
    spark = rows.sparkSession
    checkpoint_root(spark)
    rows = rows.checkpoint()
    commits = BatchCommits(spark, path)
    folders = commits.last_state(_ANY) or {}
    sides = rows.select("day", *compared, F.lit(0).alias("old"), F.lit(1).alias("new"))
    if folders:
        before = _read(spark, folders)
        sides = sides.unionByName(before.select("day", *compared, F.lit(1).alias("old"), F.lit(0).alias("new")))
    counts = sides.groupBy("day", *compared).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    days = counts.groupBy("day").agg(
        F.sum("old").alias("rows_before"),
        F.sum(F.greatest(F.col("old") - F.col("new"), F.lit(0))).alias("removed"),
        F.sum(F.greatest(F.col("new") - F.col("old"), F.lit(0))).alias("added"),
        F.sum("new").alias("rows_after"),
    )
    days = days.withColumn("rewritten", F.col("removed") + F.col("added") > 0).checkpoint()
    changed = days.where("rewritten").select("day", "rows_after").collect()  # one row for each day
    filled = [r.day for r in changed if r.rows_after]
    kept = {day: folder for day, folder in folders.items() if day not in {str(r.day) for r in changed}}
    if filled:
        folder = f"{path}/_rows-{uuid.uuid4().hex[:12]}"
        # Few files for each day; days with many rows are spread over tasks.
        new = rows.where(F.col("day").isin(filled)).withColumn("part", F.col("day")).hint("rebalance", "part")
        new.write.partitionBy("part").parquet(folder)
        kept |= {str(day): folder for day in filled}
    last = commits.last_batch(_ANY)
    commits.commit(0 if last is None else last + 1, kept)
    return days
