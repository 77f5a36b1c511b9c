"""The buffered join's walk over keys that are active for a long time.

:func:`keystamp.operators.buffered.walk` reads a key's active seconds in one task.
Here a busy key is cut into spans of time that are walked in parallel.

A walk can start wherever no buffer is open, if it knows the epoch, its best
lookup and the last arrival.  These don't depend on buffers and come from
aggregates over the spans before.  Where buffers end is found by pointers: a core
that opens a buffer fixes its deadline (the epoch's first lookup, if it
falls into the buffer, moves it), and the next core at or after the
deadline opens the next one.  Following these pointers from every core of a span at once,
by doubling, gives the deadline that each possible start leads to at
the span's end.  Of these a key's spans keep a few numbers, at most one for each second of two holds, and following
them from span to span tells where each span's first own buffer begins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keystamp.config import JoinSettings
from keystamp.session import new_work_dir, ship_package

_MICROS = 1_000_000
_NEVER = -(2**62)
BEST = ("bl_p", "bl_a", "bl_src", "bl_seq", "bl_serial")
MOST_SECONDS = 1 << 20  # that a key's span covers, and so its most slots


def carried_state(slots: DataFrame, ttl_us: int) -> DataFrame:
    """What each ``(id, span)`` of ``slots`` starts with: ``last_a`` and ``epoch`` of
    the key's earlier slots, ``best`` of that epoch's lookups, and whether it is the key's ``final`` span."""
    in_span = Window.partitionBy("id", "span").orderBy("sec")
    later_epoch = (F.col("a_min") - F.lag("a_max").over(in_span) >= ttl_us).cast("int")
    best = F.when(F.col("n_lookup") > 0, F.struct(F.col("local"), *BEST))
    spans = (
        slots.withColumn("local", F.coalesce(later_epoch, F.lit(0)))
        .withColumn("local", F.sum("local").over(in_span))
        .groupBy("id", "span")
        .agg(F.min("a_min").alias("first_a"), F.max("a_max").alias("last_a"), F.max("local").alias("breaks"), F.max(best).alias("best"))
    )
    by_span = Window.partitionBy("id").orderBy("span")
    before = by_span.rowsBetween(Window.unboundedPreceding, -1)
    begins = F.coalesce(F.col("first_a") - F.lag("last_a").over(by_span) >= ttl_us, F.lit(True)).cast("int")
    # Epochs that have begun by each span's first slot, and by its last.
    spans = spans.withColumn("begins", begins).withColumn("ends", F.sum(F.col("begins") + F.col("breaks")).over(by_span))
    known = F.struct((F.col("ends") - F.col("breaks") + F.col("best.local")).alias("epoch"), *[F.col(f"best.{b}").alias(b) for b in BEST])
    spans = spans.select(
        "id",
        "span",
        F.lag("last_a").over(by_span).alias("last_a"),
        F.coalesce(F.lag("ends").over(by_span), F.lit(0)).cast("int").alias("epoch"),
        F.max(F.when(F.col("best").isNotNull(), known)).over(before).alias("best"),
        F.lead("span").over(by_span).isNull().alias("final"),
    )
    return spans.withColumn("best", F.when(F.col("best.epoch") == F.col("epoch"), F.col("best")))


def buffer_ends(cores: np.ndarray, lookups: np.ndarray, hold: int) -> np.ndarray:
    """The deadline that is open after the last core, for a buffer opening at each of
    ``cores`` (sorted seconds).  ``lookups`` holds for each core the second of its epoch's
    first lookup."""
    moved = (lookups > cores) & (lookups < cores + hold)
    deadline = np.where(moved, lookups, cores) + hold
    following = np.searchsorted(cores, deadline)
    jump = np.where(following < len(cores), following, np.arange(len(cores)))
    while True:
        further = jump[jump]
        if (further == jump).all():
            return deadline[jump]
        jump = further


def _span_ends(hold: int, ttl_us: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = batch.to_pandas() if held is None else pd.concat([held, batch.to_pandas()])
            # The last span of a batch may go on in the next one.
            last = (held["id"] == held["id"].iloc[-1]) & (held["span"] == held["span"].iloc[-1])
            yield from map(describe, (rows for _, rows in held[~last].groupby(["id", "span"])))
            held = held[last]
        if held is not None and len(held):
            yield describe(held)

    def describe(rows: pd.DataFrame) -> pa.RecordBatch:
        sec = rows["sec"].to_numpy()
        earlier = np.append(rows["last_a"].fillna(rows["a_min"]).iloc[0], rows["a_max"].to_numpy()[:-1])
        epoch = np.cumsum(rows["a_min"].to_numpy() - earlier >= ttl_us)
        first = np.full(epoch[-1] + 1, _NEVER)
        with_lookup = np.flatnonzero(rows["n_lookup"].to_numpy() > 0)
        found, at = np.unique(epoch[with_lookup], return_index=True)
        first[found] = sec[with_lookup[at]]
        if rows["known"].iloc[0]:
            first[0] = _NEVER
        is_core = rows["n_core"].to_numpy() > 0
        cores = sec[is_core]
        ends = buffer_ends(cores, first[epoch[is_core]], hold)
        # An earlier buffer reaches at most two holds into the span.  Starts with one end are told by the last.
        reached = np.arange(len(cores)) <= np.searchsorted(cores, sec[0] + 2 * hold)
        kept = reached & np.append(np.diff(ends) != 0, True) if len(cores) else reached
        if len(cores):
            kept[np.flatnonzero(reached)[-1]] = True
        columns = [pa.array([v]) for v in (rows["id"].iloc[0], rows["span"].iloc[0], int(first[0]), int(sec[-1]))]
        lists = [pa.array([v.tolist()], pa.list_(pa.int64())) for v in (cores[kept], ends[kept])]
        return pa.RecordBatch.from_arrays([*columns, *lists], names=["id", "span", "lookup", "last", "starts", "ends"])

    return run


def _first_buffers(hold: int):
    """Follow one key's buffers from span to span: where each span's own part begins,
    and which span the slots before it belong to."""

    def follow(spans: pd.DataFrame) -> pd.DataFrame:
        spans = spans.sort_values("span")
        deadline, owner, out = _NEVER, spans["span"].iloc[0], []
        for span, lookup, last, starts, ends in zip(*(spans[c] for c in ("span", "lookup", "last", "starts", "ends"))):
            if _NEVER < lookup < deadline:
                deadline = lookup + hold
            out.append((deadline, owner))
            if deadline <= last:
                owner = span
            at = np.searchsorted(starts, deadline)
            if at < len(starts):
                deadline = int(ends[at])
        return pd.DataFrame({"id": spans["id"], "span": spans["span"], "begin": [b for b, _ in out], "owner": [o for _, o in out]})

    return follow


def spread_walk(slot_rows: DataFrame, settings: JoinSettings, most_seconds: int = MOST_SECONDS) -> DataFrame:
    """The rows of :func:`~keystamp.operators.buffered.walk`, with keys of more than
    ``most_seconds`` active seconds walked in spans of that length."""
    from keystamp.operators.buffered import walk

    spark = slot_rows.sparkSession
    ship_package(spark)
    hold, ttl_us = int(settings.hold_seconds), int(settings.ttl_seconds) * _MICROS
    path = f"{new_work_dir(spark, 'slots')}/slots"
    slot_rows.write.parquet(path)
    slots = spark.read.parquet(path)
    # At most one key for each most_seconds rows.
    busy = slots.groupBy("id").count().where(F.col("count") > most_seconds).select("id")
    if busy.isEmpty():
        return walk(slots, settings)
    rest = slots.join(busy, "id", "left_anti")
    slots = slots.join(busy, "id").withColumn("span", F.floor(F.col("sec") / most_seconds))
    known = carried_state(slots, ttl_us).select("id", "span", "last_a", F.col("best").isNotNull().alias("known"))
    columns = ["id", "span", "sec", "a_min", "a_max", "n_core", "n_lookup", "last_a", "known"]
    kind = slots.schema["id"].dataType.simpleString()
    ends = (
        slots.join(known, ["id", "span"])
        .select(*columns)
        .repartition("id", "span")
        .sortWithinPartitions("id", "span", "sec")
        .mapInArrow(_span_ends(hold, ttl_us), f"id {kind}, span long, lookup long, last long, starts array<long>, ends array<long>")
    )
    begins = ends.groupBy("id").applyInPandas(_first_buffers(hold), f"id {kind}, span long, begin long, owner long")
    owned = slots.join(begins, ["id", "span"]).withColumn("span", F.when(F.col("sec") >= F.col("begin"), F.col("span")).otherwise(F.col("owner")))
    owned = owned.drop("begin", "owner")
    return walk(rest, settings).unionByName(walk(owned.join(carried_state(owned, ttl_us), ["id", "span"]), settings))
