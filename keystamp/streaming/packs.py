"""Packs of records, as the live join is given and returns them.

A busy key's records all meet in one task, which sorts what it is sent by key.  So
each task first packs its records by key: a pack is one short row instead of
many wide ones, and Python reads it as a whole.

Most keys release few cores, so the fixed cost of each column of a frame counts.
The cores of a buffer leave as one text, which Spark's own JSON reader takes apart.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keystamp.streaming.machine import CORE, LOOKUP, Message, Released

PACKED_DDL = "id bigint, complete_us bigint, records binary"
# Records that a task holds to pack them together, and the most in one pack.
MOST_HELD = 1 << 17
MOST_PACKED = 1 << 14
_KINDS = {"core": CORE, "lookup": LOOKUP}


def _packs(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(batches)
    # Control rows only move event time.
    known = pc.and_(pc.is_valid(table["id"]), pc.is_in(table["kind"], pa.array(list(_KINDS))))
    table = table.filter(known).sort_by([("id", "ascending"), ("a_us", "ascending")])
    rows = [
        (a, src, seq, CORE, None, None, color, can_dance, ts) if kind == "core" else (a, src, seq, LOOKUP, p, serial, None, None, ts)
        for kind, a, src, seq, p, serial, color, can_dance, ts in zip(
            *(table[c].to_pylist() for c in ("kind", "a_us", "src", "seq", "p_us", "serial_number", "color", "can_dance", "timestamp"))
        )
    ]
    ids, complete = table["id"].to_numpy(), pc.fill_null(table["complete_us"], 0).to_numpy()
    ends = [*(np.flatnonzero(np.diff(ids)) + 1).tolist(), len(ids)]
    starts = [at for start, end in zip([0, *ends], ends) for at in range(start, end, MOST_PACKED)]
    packs = [zlib.compress(json.dumps(rows[a:b], separators=(",", ":")).encode(), 1) for a, b in zip(starts, [*starts[1:], len(ids)])]
    latest = np.maximum.reduceat(complete, starts) if starts else complete
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[starts] if starts else ids, pa.int64()), pa.array(latest, pa.int64()), pa.array(packs, pa.binary())],
        names=["id", "complete_us", "records"],
    )


def pack_records(keyed: DataFrame) -> DataFrame:
    """The join stage's keyed records in packs: ``id, complete_us, records``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            held.append(batch)
            count += batch.num_rows
            if count >= MOST_HELD:
                yield _packs(held)
                held, count = [], 0
        if held:
            yield _packs(held)

    return keyed.mapInArrow(run, PACKED_DDL)


def unpacked(frame: pd.DataFrame) -> Iterator[list[Message]]:
    """The messages of each pack in a frame."""
    for pack in frame["records"]:
        yield [Message(*row) for row in json.loads(zlib.decompress(pack))]


BUFFERS_DDL = "id bigint, release_ts timestamp, cores string"
_CORE_FIELDS = ["seq", "a", "color", "can_dance", "serial", "ts", "matched", "from_history"]
_CORES_DDL = (
    "array<struct<seq: bigint, a: bigint, color: string, can_dance: boolean, serial: bigint, ts: string, "
    "matched: boolean, from_history: boolean>>"
)


def buffers_frame(key: int, released: list[Released]) -> pd.DataFrame:
    """Released cores of a key in one row for each buffer, or for each part of a large one."""
    seconds, texts = [], []
    for second, cores in groupby(released, key=lambda r: r.release_sec):
        rows = [{name: getattr(r, name) for name in _CORE_FIELDS} for r in cores]
        for at in range(0, len(rows), MOST_PACKED):
            seconds.append(second * 1_000_000)
            texts.append(json.dumps(rows[at : at + MOST_PACKED]))
    columns = {
        "id": pa.array([key] * len(texts), pa.int64()),
        "release_ts": pa.array(seconds, pa.timestamp("us", "UTC")),
        "cores": pa.array(texts, pa.string()),
    }
    return pd.DataFrame({name: pd.arrays.ArrowExtensionArray(column) for name, column in columns.items()}, copy=False)


def released_cores(buffers: DataFrame) -> DataFrame:
    """One row for each released core; ``release_ts`` stays the event time."""
    # A text that cannot be read fails the job, or its cores would be lost.
    rows = buffers.select("id", "release_ts", F.inline(F.from_json("cores", _CORES_DDL, {"mode": "FAILFAST"})))
    return rows.select(
        "seq",
        "id",
        F.timestamp_micros("a").alias("arrival_ts"),
        "color",
        "can_dance",
        F.col("serial").alias("current_serial"),
        F.col("ts").alias("timestamp"),
        "release_ts",
        "matched",
        "from_history",
    )
