"""Sketches and selection for monitoring reports.

* Heavy keys use a Misra-Gries summary (mergeable, one pass): each partition
  keeps its ``k`` largest counts after subtracting its ``(k+1)``-th largest;
  the summaries are merged by key and pruned once more with the merged
  ``(k+1)``-th largest.  Estimates undercount by at most ``N / (k + 1)``
  (Agarwal et al., "Mergeable Summaries", PODS 2012).
* Exact order statistics (a median, say) are found by histogram refinement:
  each pass counts values per bin within the current candidate range of every
  group and narrows the range to the bin holding the wanted rank.  Only bin
  counts reach the driver, never the values.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keystamp.operators.scalars import with_scalars


def _misra_gries_partition(key: str, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = [b.column(key) for b in batches]
        total = sum(len(c) for c in chunks)
        if total == 0:
            return
        counts = pc.value_counts(pa.chunked_array(chunks, type=pa.int64()))
        keys = counts.field("values")
        n = counts.field("counts")
        if len(n) > k:
            # Subtract the (k+1)-th largest count and keep what stays positive.
            order = pc.array_sort_indices(n, order="descending")
            threshold = n[order[k].as_py()].as_py()
            keep = pc.greater(n, threshold)
            keys = pc.filter(keys, keep)
            n = pc.subtract(pc.filter(n, keep), threshold)
        yield pa.RecordBatch.from_arrays(
            [pa.array([False] * len(keys) + [True]), pa.concat_arrays([keys, pa.array([None], pa.int64())]),
             pa.concat_arrays([n.cast(pa.int64()), pa.array([total], pa.int64())])],
            names=["is_total", "key", "n"],
        )

    return run


def heavy_keys(df: DataFrame, key: str = "id", share: float = 0.01, k: int = 2000) -> DataFrame:
    """Keys estimated to carry at least ``share`` of the rows of ``df``.

    Output ``key, records``: ``records`` undercounts by at most N/(k+1).  A key
    is reported when its estimate reaches ``share - 2.5/(k+1)`` of N (at least
    half the share plus the error bound), so every key with ``share`` N rows
    appears and no key with fewer than half of that does.
    """
    from keystamp.session import ship_package

    ship_package(df.sparkSession)
    schema = T.StructType(
        [T.StructField("is_total", T.BooleanType()), T.StructField("key", T.LongType()), T.StructField("n", T.LongType())]
    )
    summaries = df.select(F.col(key).cast("bigint").alias(key)).where(F.col(key).isNotNull())
    summaries = summaries.mapInArrow(_misra_gries_partition(key, k), schema)
    merged = summaries.groupBy("is_total", "key").agg(F.sum("n").alias("n"))
    total = merged.where("is_total").agg(F.sum("n").alias("total"))
    counters = merged.where("NOT is_total").select("key", "n")
    # The (k+1)-th largest merged counter: a distributed top-(k+1).
    top = counters.orderBy(F.col("n").desc()).limit(k + 1)
    kth = top.agg(F.when(F.count(F.lit(1)) > k, F.min("n")).otherwise(F.lit(0)).alias("kth"))
    margin = 1.0 / (k + 1)
    report_at = max(share - 2.5 * margin, share / 2 + margin)
    return (
        with_scalars(with_scalars(counters, kth), total)
        .select(F.col("key").alias(key), (F.col("n") - F.col("kth")).alias("records"), "total")
        .where(F.col("records") >= F.lit(report_at) * F.col("total"))
        .select(key, "records")
    )


def lower_rank_values(df: DataFrame, group: str, value: str, ranks: DataFrame, bins: int = 4096) -> DataFrame:
    """Exact value at a given 1-based rank (ascending) per group.

    ``df`` has ``group`` and an integral ``value``; ``ranks`` has ``group`` and
    ``k``.  Returns ``group, k, value``.  Each pass scans the rows still inside
    some group's candidate range once; ranges shrink by ``bins`` per pass.
    """
    spark = df.sparkSession
    stats = df.groupBy(group).agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
    state = {r[group]: [r["k"], r["lo"], r["hi"]] for r in ranks.join(stats, group).collect()}
    # state[g] = [rank still wanted within [lo, hi], lo, hi]
    while any(hi > lo for _, lo, hi in state.values()):
        open_groups = {g: s for g, s in state.items() if s[2] > s[1]}
        widths = {g: math.ceil((s[2] - s[1] + 1) / bins) for g, s in open_groups.items()}
        bounds = spark.createDataFrame(
            [(g, s[1], s[2], widths[g]) for g, s in open_groups.items()],
            T.StructType(
                [
                    df.schema[group],
                    T.StructField("lo", T.LongType()),
                    T.StructField("hi", T.LongType()),
                    T.StructField("w", T.LongType()),
                ]
            ),
        )
        # The bounds table has one row per open group; broadcasting it is safe.
        inside = df.join(F.broadcast(bounds), group).where(F.col(value).between(F.col("lo"), F.col("hi")))
        hist = (
            inside.groupBy(group, F.floor((F.col(value) - F.col("lo")) / F.col("w")).alias("bin"))
            .agg(F.count(F.lit(1)).alias("n"))
            .collect()
        )
        per_group: dict = {}
        for r in hist:
            per_group.setdefault(r[group], []).append((r["bin"], r["n"]))
        for g, s in open_groups.items():
            need = s[0]
            for b, n in sorted(per_group.get(g, [])):
                if need <= n:
                    lo = s[1] + b * widths[g]
                    state[g] = [need, lo, min(s[2], lo + widths[g] - 1)]
                    break
                need -= n
    rows = [(g, s[1]) for g, s in state.items()]
    schema = T.StructType([df.schema[group], T.StructField(value, T.LongType())])
    return ranks.join(spark.createDataFrame(rows, schema), group)
