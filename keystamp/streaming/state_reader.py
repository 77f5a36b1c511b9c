"""Read the live join's per-key state from its checkpoint as a table."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keystamp.streaming.machine import META_FIELDS, KeyMachine

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("pending_cores", T.LongType()),
        T.StructField("has_lookup", T.BooleanType()),
        T.StructField("best_serial", T.LongType()),
        T.StructField("expires_us", T.LongType()),
    ]
)
_ARROW = pa.schema(
    [
        ("id", pa.int64()),
        ("pending_cores", pa.int64()),
        ("has_lookup", pa.bool_()),
        ("best_serial", pa.int64()),
        ("expires_us", pa.int64()),
    ]
)


def _snapshot_partition(hold: int, ttl_us: int, cutoff_us: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {f.name: [] for f in _ARROW}
            for r in batch.to_pylist():
                v = r["state"]
                meta = tuple(v[f] for f in META_FIELDS)
                buffer = [tuple(m.values()) for m in (v["buffer"] or [])]
                pending = [tuple(m.values()) for m in (v["pending"] or [])]
                buffer += [tuple(m.values()) for m in (r["held"] or [])]
                pending += [tuple(m.values()) for part in (r["waiting"] or []) for m in part]
                snap = KeyMachine.restore(hold, ttl_us, meta, buffer, pending).snapshot(cutoff_us)
                if snap is not None:
                    out["id"].append(r["id"])
                    for name, value in zip(("pending_cores", "has_lookup", "best_serial", "expires_us"), snap):
                        out[name].append(value)
            if out["id"]:
                yield pa.RecordBatch.from_pydict(out, schema=_ARROW)

    return run


def whole_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """All that the live join knows, read from its checkpoint, to start another job from.

    Rows ``id, part, value``: a key's ``flags``, and one row for each ``held`` core and each
    message ``waiting`` for event time.  Values are JSON objects."""
    read = lambda name: spark.read.format("statestore").option("stateVarName", name).load(checkpoint)
    key, state = F.col("key.id").alias("id"), read("state")
    flags = state.select(key, F.lit("flags").alias("part"), F.struct(*[F.col(f"value.{f}").alias(f) for f in META_FIELDS]).alias("value"))
    rows = [
        flags,
        state.select(key, F.lit("held").alias("part"), F.explode("value.buffer").alias("value")),
        state.select(key, F.lit("waiting").alias("part"), F.explode("value.pending").alias("value")),
        read("held").select(key, F.lit("held").alias("part"), F.col("list_element").alias("value")),
        read("waiting").select(key, F.lit("waiting").alias("part"), F.explode("user_map_value.messages").alias("value")),
    ]
    texts = [r.withColumn("value", F.to_json("value")) for r in rows]
    return reduce(DataFrame.unionByName, texts)


STATE_COLUMNS = ["pending_cores", "has_lookup", "best_serial", "expires_at"]


def state_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """What to change in a copy of the per-key state so that it follows: one row for every
    ``id`` that was ``added``, ``updated`` or ``removed`` between two snapshots, with its old and new values.
    Keys are unique in each snapshot; null equals null."""
    old, new = F.struct(*STATE_COLUMNS).alias("old"), F.struct(*STATE_COLUMNS).alias("new")
    both = earlier.select("id", old).join(later.select("id", new), "id", "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("updated")
    values = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("old", "new") for c in STATE_COLUMNS]
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select("id", change.alias("change"), *values)


def key_state_snapshot(
    spark: SparkSession, checkpoint: str, hold_seconds: int, ttl_seconds: int, cutoff_us: int
) -> DataFrame:
    """Each live key's join state at ``cutoff_us``, read from the join stage's
    checkpoint (its latest committed batch) with the state data source.
    Messages that the state holds but event time has not yet passed are
    applied up to the cut-off first.  Columns: ``id, pending_cores,
    has_lookup, best_serial, expires_us``."""
    from keystamp.session import ship_package

    ship_package(spark)
    read = lambda name: spark.read.format("statestore").option("stateVarName", name).load(checkpoint)
    key = F.col("key.id").alias("id")
    held = read("held").groupBy(key).agg(F.collect_list("list_element").alias("held"))
    waiting = read("waiting").groupBy(key).agg(F.collect_list("user_map_value.messages").alias("waiting"))
    # Only busy keys have messages outside their own value.
    state = read("state").select(key, F.col("value").alias("state")).join(held, "id", "left").join(waiting, "id", "left")
    run = _snapshot_partition(int(hold_seconds), int(ttl_seconds) * 1_000_000, int(cutoff_us))
    return state.mapInArrow(run, SNAPSHOT_SCHEMA)
