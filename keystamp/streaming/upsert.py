"""Live upsert of the current-lookup table (one row per key, newest lookup).

Keys are spread over a fixed number of buckets.  A batch rewrites only the buckets of
its own keys, next to their earlier versions, and its commit marker names the
batch that wrote each bucket last.  So what a batch writes follows its keys, not
the table, and readers see whole batches only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystamp.operators import history, records
from keystamp.streaming.commits import BatchCommits

SNAPSHOT_TABLE = "snapshot"
BUCKETS = 256
SCHEMA = (
    "id bigint, serial_number bigint, timestamp string, payload_ts timestamp, arrival_ts timestamp, "
    "source string, seq bigint, bucket int"
)


def _read(commits: BatchCommits, versions: dict[str, int]) -> DataFrame:
    """Rows of the given buckets, each in the version of the batch named."""
    paths = [f"{commits.table_path(SNAPSHOT_TABLE, batch)}/bucket={bucket}" for bucket, batch in versions.items()]
    if not paths:
        return commits.spark.createDataFrame([], SCHEMA).drop("bucket")
    return commits.spark.read.parquet(*paths)


class LookupUpsert:
    """``foreachBatch`` function: merge each micro-batch's lookups into the
    table by key.  No batch writes over a version that it reads, so a replayed
    batch or a restart finds the table exactly as it was; an older lookup never
    replaces a newer one.  ``buckets`` is fixed by the first batch."""

    def __init__(self, root: str, buckets: int = BUCKETS):
        self.root, self.buckets = root, buckets

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        commits = BatchCommits(batch.sparkSession, self.root)
        if commits.is_committed(batch_id):
            return
        state = commits.last_state(batch_id) or {"buckets": self.buckets, "versions": {}}
        bucket = F.pmod(F.xxhash64("id"), F.lit(state["buckets"])).cast("int").alias("bucket")
        updates = history.snapshot_updates(records.project_lookups(records.decoded_feed(batch))).persist()
        try:
            touched = [str(r.bucket) for r in updates.select(bucket).distinct().collect()]
            current = _read(commits, {b: v for b, v in state["versions"].items() if b in touched})
            merged = history.merge_latest(current, updates).select("*", bucket)
            # One file for each bucket.
            commits.write(batch_id, SNAPSHOT_TABLE, merged.repartition("bucket"), split_by="bucket")
            commits.commit(batch_id, state | {"versions": state["versions"] | dict.fromkeys(touched, batch_id)})
        finally:
            updates.unpersist()


def read_snapshot(spark: SparkSession, root: str) -> DataFrame | None:
    """The table as of the last committed batch, or None before the first."""
    commits = BatchCommits(spark, root)
    state = commits.last_state(10**12)
    return _read(commits, state["versions"]) if state else None
