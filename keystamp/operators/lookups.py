"""Operators over lookup records: newest lookup per key, plain enrichment,
ranking, serial history and stale or tied lookups.

Lookups are ordered by payload instant, then arrival, then ``seq``; the
newest lookup of a key is the greatest in that order.  Per-key aggregates use
partial aggregation before the shuffle, and ordered per-key scans use the
bucketed helpers of :mod:`keystamp.operators.scan`, so a hot key never sits in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keystamp.operators import scan

# Lookups are scanned in hourly buckets of the ordering instant.
_BUCKET = "1 hour"


def _hour(col: str):
    return F.date_trunc("hour", F.col(col))


def latest_lookup(lookups: DataFrame) -> DataFrame:
    """Each key's newest lookup: greatest ``payload_ts``, ties to the greatest
    ``(arrival_ts, seq)``."""
    best = F.max(F.struct("payload_ts", "arrival_ts", "seq", "serial_number", "timestamp"))
    return lookups.groupBy("id").agg(best.alias("w")).select(
        "id",
        F.col("w.seq").alias("seq"),
        F.col("w.serial_number").alias("serial_number"),
        F.col("w.timestamp").alias("timestamp"),
        F.col("w.payload_ts").alias("payload_ts"),
        F.col("w.arrival_ts").alias("arrival_ts"),
    )


def enrich_latest(cores: DataFrame, latest: DataFrame, how: str = "inner") -> DataFrame:
    """Stamp every core with its key's newest lookup (many-to-one equi-join).

    The lookup side is not broadcast by force: it grows with the number of
    keys.  Adaptive execution turns the join into a broadcast at run time when
    the measured side is small.
    """
    joined = cores.drop("current_serial").join(
        latest.select("id", F.col("serial_number").alias("current_serial")), "id", how
    )
    return joined.select("seq", "id", "color", "can_dance", "current_serial", "timestamp")


def unmatched_latest(cores: DataFrame, lookups: DataFrame) -> DataFrame:
    """Cores whose key has no valid lookup at all."""
    keys = lookups.select("id").distinct()
    return cores.join(keys, "id", "left_anti").select("seq", "id", "arrival_ts")


def rank_lookups(lookups: DataFrame) -> DataFrame:
    """Number each key's lookups from 1 in ``(payload_ts, arrival_ts, seq)`` order."""
    ranked = scan.keyed_row_number(
        lookups.select("seq", "id", "payload_ts", "arrival_ts"),
        ["id"],
        ["payload_ts", "arrival_ts", "seq"],
        _hour("payload_ts"),
        "rank",
    )
    return ranked.select("seq", "id", "payload_ts", "rank")


def serial_runs(lookups: DataFrame) -> DataFrame:
    """Each key's serial values as validity intervals on payload time.

    Lookups in ``(payload_ts, arrival_ts, seq)`` order are cut into runs of
    equal consecutive serials.  ``valid_to`` is the next run's ``valid_from``.
    """
    order = ["payload_ts", "arrival_ts", "seq"]
    base = lookups.select("id", "seq", "payload_ts", "arrival_ts", "serial_number")
    with_prev = scan.keyed_previous(base, ["id"], order, _hour("payload_ts"), "serial_number", "prev_serial")
    starts = with_prev.withColumn(
        "_start", (F.col("prev_serial").isNull() | (F.col("prev_serial") != F.col("serial_number"))).cast("int")
    )
    # Run number = number of run starts up to and including this lookup.
    b = "_b"
    starts = starts.withColumn(b, _hour("payload_ts"))
    pre = scan.bucket_prefix(starts, ["id"], b, {"_s": F.sum("_start")}, {"_before": ("sum", F.col("_s"))})
    from pyspark.sql import Window

    w = Window.partitionBy("id", b).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    numbered = starts.join(pre, ["id", b]).withColumn("run", (F.col("_before") + F.sum("_start").over(w)).cast("bigint"))
    runs = numbered.groupBy("id", "run").agg(
        F.min(F.struct(*order, "serial_number")).alias("first"),
        F.count(F.lit(1)).alias("lookups"),
    )
    runs = runs.select(
        "id",
        "run",
        F.col("first.serial_number").alias("serial_number"),
        F.col("first.payload_ts").alias("valid_from"),
        "lookups",
    )
    nxt = runs.select("id", (F.col("run") - 1).alias("run"), F.col("valid_from").alias("valid_to"))
    return runs.join(nxt, ["id", "run"], "left").select(
        "id", "run", "serial_number", "valid_from", "valid_to", "lookups"
    )


def serial_changes(lookups: DataFrame, runs: DataFrame) -> DataFrame:
    """Per key: lookups, distinct serials and the number of serial changes."""
    per_serial = lookups.groupBy("id", "serial_number").agg(F.count(F.lit(1)).alias("n"))
    counts = per_serial.groupBy("id").agg(
        F.sum("n").cast("bigint").alias("lookups"), F.count(F.lit(1)).alias("distinct_serials")
    )
    changes = runs.groupBy("id").agg((F.count(F.lit(1)) - 1).alias("changes"))
    return counts.join(changes, "id").select("id", "lookups", "distinct_serials", "changes")


def stale_lookups(lookups: DataFrame) -> DataFrame:
    """Lookups arriving after one of the same key with a newer payload instant."""
    base = lookups.select("seq", "id", "payload_ts", "arrival_ts")
    with_max = scan.keyed_prior_max(
        base, ["id"], ["arrival_ts", "seq"], _hour("arrival_ts"), "payload_ts", "newer_payload_ts"
    )
    return with_max.where(F.col("payload_ts") < F.col("newer_payload_ts")).select(
        "seq", "id", "payload_ts", "newer_payload_ts"
    )


def tied_instants(lookups: DataFrame) -> DataFrame:
    """Lookups of one key sharing a payload instant but not a serial."""
    per_serial = lookups.groupBy("id", "payload_ts", "serial_number").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("arrival_ts", "seq")).alias("last")
    )
    grouped = per_serial.groupBy("id", "payload_ts").agg(
        F.sum("n").cast("bigint").alias("lookups"),
        F.count(F.lit(1)).alias("distinct_serials"),
        F.max_by("serial_number", "last").alias("winning_serial"),
    )
    return grouped.where(F.col("distinct_serials") >= 2)


def lookup_in_force(cores: DataFrame, lookups: DataFrame) -> DataFrame:
    """Each row of ``cores`` with the newest lookup of its key that is not newer
    than the row itself, by payload time.

    ``cores`` (id, payload_ts, any others), ``lookups`` (id, payload_ts, lookup: a
    struct whose order settles ties) -> (core, found): ``core`` holds the row,
    ``found`` the lookup with its payload_ts, or null.  Both sides are merged by
    hour, with a prefix over earlier hours, so no task sees a whole key.
    """
    timed = cores.select("id", "payload_ts", F.struct("*").alias("core"))
    rows = (
        timed.where("payload_ts is not null")
        .unionByName(lookups.select("id", "payload_ts", "lookup"), allowMissingColumns=True)
        .withColumn("_hour", _hour("payload_ts"))
        .withColumn("_own", F.when(F.col("lookup").isNotNull(), F.struct("payload_ts", "lookup")))
    )
    earlier = scan.bucket_prefix(rows, ["id"], "_hour", {"_newest": F.max("_own")}, {"_before": ("last", F.col("_newest"))})
    # Rows of the same instant are peers in this frame.
    so_far = Window.partitionBy("id", "_hour").orderBy("payload_ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumn("_local", F.max("_own").over(so_far)).where("core is not null").join(earlier, ["id", "_hour"])
    found = placed.select("core", F.coalesce("_local", "_before").alias("found"))
    return found.unionByName(timed.where("payload_ts is null").select("core"), allowMissingColumns=True)
