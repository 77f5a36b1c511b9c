"""Exactly-once hand-off of micro-batch outputs between streaming stages.

A ``foreachBatch`` function may run again for the same batch id after a
failure.  Each batch's tables are written to a private staging folder and
then renamed into ``<root>/<table>/b<batch id>``; a batch is committed by a
small marker file that also carries state for the next batch (for example the
stream's progress).  A replayed batch whose marker exists is skipped, and a
table folder that was already renamed into place is left alone, so readers of
``<root>/<table>/*`` (batch or stream) see each batch exactly once and whole.
Folders whose names start with ``_`` are ignored by Spark's file readers.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession


class BatchCommits:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(self._conf)
        self._fs.mkdirs(self._Path(f"{self.root}/_commits"))

    def _marker(self, batch_id: int) -> str:
        return f"{self.root}/_commits/{batch_id:012d}"

    def table_path(self, table: str, batch_id: int) -> str:
        return f"{self.root}/{table}/b{batch_id:012d}"

    def glob(self, table: str) -> str:
        """Path pattern that reads every committed batch of ``table``."""
        return f"{self.root}/{table}/*"

    def has_table(self, table: str) -> bool:
        """Whether any batch has written ``table``; fails when the store cannot be reached."""
        return self._fs.exists(self._Path(f"{self.root}/{table}"))

    def size(self, table: str) -> int:
        """Bytes of all batches of ``table``."""
        path = self._Path(f"{self.root}/{table}")
        return self._fs.getContentSummary(path).getLength() if self._fs.exists(path) else 0

    def is_committed(self, batch_id: int) -> bool:
        return self._fs.exists(self._Path(self._marker(batch_id)))

    def last_batch(self, before: int) -> int | None:
        """The latest committed batch before ``before``."""
        # Batches are numbered without gaps, so the markers are seldom listed.
        if self.is_committed(before - 1):
            return before - 1
        names = [s.getPath().getName() for s in self._fs.listStatus(self._Path(f"{self.root}/_commits"))]
        numbers = [int(n) for n in names if n.removeprefix("-").isdigit()]
        return max((n for n in numbers if n < before), default=None)

    def last_state(self, before: int) -> dict | None:
        """State stored with the latest committed batch before ``before``."""
        last = self.last_batch(before)
        if last is None:
            return None
        stream = self._fs.open(self._Path(self._marker(last)))
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            text = reader.readLine()
        finally:
            stream.close()
        return json.loads(text) if text else {}

    def parts(self, table: str, names: list[str], before: int) -> list[str]:
        """Folders with one of ``names`` in the batches of ``table`` before ``before``."""
        if not names:
            return []
        found = self._fs.globStatus(self._Path(f"{self.root}/{table}/b*/{{{','.join(names)}}}")) or []
        paths = [f.getPath() for f in found]
        return [p.toString() for p in paths if int(p.getParent().getName()[1:]) < before]

    def write(self, batch_id: int, table: str, df: DataFrame, split_by: str | None = None) -> None:
        """Write ``df`` as batch ``batch_id`` of ``table`` unless already in place."""
        target = self._Path(self.table_path(table, batch_id))
        if self._fs.exists(target):
            return
        staging = f"{self.root}/_staging/{batch_id:012d}-{table}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(staging, partitionBy=split_by)
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._Path(staging), target) and not self._fs.exists(target):
            raise RuntimeError(f"could not move {staging} to {target}")

    def commit(self, batch_id: int, state: dict | None = None) -> None:
        out = self._fs.create(self._Path(self._marker(batch_id)), True)
        try:
            out.write(bytearray(json.dumps(state or {}).encode("utf-8")))
        finally:
            out.close()
