"""Ordered per-key scans that do not put a whole key into one task.

A window ``PARTITION BY key ORDER BY ...`` sends all rows of a key to one task,
so one hot key carrying a third of the data would serialise the job.  These
helpers split each key's rows into *buckets* of the ordering (for example
hours of a timestamp), run the window within ``(key, bucket)`` and add a
prefix over earlier buckets that comes from a small per-``(key, bucket)``
aggregate.  The bucket must be a non-decreasing function of the ordering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucket_prefix(df: DataFrame, keys: list[str], bucket: str, per_bucket: dict[str, Column], prefix: dict) -> DataFrame:
    """Aggregate per (keys, bucket) and add exclusive prefixes over earlier buckets.

    ``prefix`` maps an output name to ``(kind, column)`` with kind ``sum``,
    ``max`` or ``last`` (the value of the latest earlier bucket).
    """
    agg = df.groupBy(*keys, bucket).agg(*[c.alias(n) for n, c in per_bucket.items()])
    w = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    cols = [*keys, bucket]
    for name, (kind, col) in prefix.items():
        if kind == "sum":
            cols.append(F.coalesce(F.sum(col).over(w), F.lit(0)).alias(name))
        elif kind == "max":
            cols.append(F.max(col).over(w).alias(name))
        elif kind == "last":
            cols.append(F.last(col, ignorenulls=True).over(w).alias(name))
        else:
            raise ValueError(kind)
    return agg.select(*cols)


def keyed_row_number(df: DataFrame, keys: list[str], order: list[str], bucket: Column, name: str = "rank") -> DataFrame:
    """Add ``name``: 1, 2, ... per key in ``order`` (which must be unique per key)."""
    b = "_bucket"
    df = df.withColumn(b, bucket)
    pre = bucket_prefix(df, keys, b, {"_n": F.count(F.lit(1))}, {"_before": ("sum", F.col("_n"))})
    local = F.row_number().over(Window.partitionBy(*keys, b).orderBy(*order))
    return (
        df.join(pre, [*keys, b], "inner")
        .withColumn(name, (F.col("_before") + local).cast("bigint"))
        .drop(b, "_before")
    )


def keyed_prior_max(df: DataFrame, keys: list[str], order: list[str], bucket: Column, value: str, name: str) -> DataFrame:
    """Add ``name``: the greatest ``value`` among the key's rows strictly before
    each row in ``order`` (NULL for the first)."""
    b = "_bucket"
    df = df.withColumn(b, bucket)
    pre = bucket_prefix(df, keys, b, {"_m": F.max(value)}, {"_before": ("max", F.col("_m"))})
    w = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = F.max(value).over(w)
    return (
        df.join(pre, [*keys, b], "inner")
        .withColumn(name, F.greatest(F.col("_before"), local))
        .drop(b, "_before")
    )


def keyed_previous(df: DataFrame, keys: list[str], order: list[str], bucket: Column, value: str, name: str) -> DataFrame:
    """Add ``name``: ``value`` of the key's previous row in ``order`` (NULL for the first)."""
    b = "_bucket"
    df = df.withColumn(b, bucket)
    # max_by over a bucket gives the value of its last row; the value is
    # wrapped in a struct so that a NULL value still counts as the last row.
    pre = bucket_prefix(
        df,
        keys,
        b,
        {"_last": F.max_by(F.struct(F.col(value).alias("v")), F.struct(*order))},
        {"_before": ("last", F.col("_last"))},
    )
    w = Window.partitionBy(*keys, b).orderBy(*order)
    local_prev = F.lag(F.struct(F.col(value).alias("v"))).over(w)
    return (
        df.join(pre, [*keys, b], "inner")
        .withColumn(name, F.coalesce(local_prev, F.col("_before")).getField("v"))
        .drop(b, "_before")
    )


def block_size(df: DataFrame, order: str, blocks_per_slot: int = 4, largest: int = 1 << 18) -> int:
    """A block width over integer column ``order`` that gives each task slot a
    few blocks, capped at ``largest`` order values per block."""
    span = df.agg((F.max(order) - F.min(order) + 1).alias("span")).first()["span"] or 1
    slots = df.sparkSession.sparkContext.defaultParallelism
    return int(max(1, min(largest, -(-span // (slots * blocks_per_slot)))))


def global_prior_max(df: DataFrame, order: str, value: str, name: str, block_rows: int | None = None) -> DataFrame:
    """Add ``name``: the greatest ``value`` over all rows with a smaller ``order``.

    ``order`` is a unique integer column.  Rows are cut into blocks of
    ``block_rows`` consecutive order values (by default sized from the data
    with :func:`block_size`); each block is scanned by its own window and the
    prefix over earlier blocks comes from one row per block.
    """
    if block_rows is None:
        block_rows = block_size(df, order)
    return keyed_prior_max(
        df.withColumn("_all", F.lit(0)),
        ["_all"],
        [order],
        F.floor(F.col(order) / F.lit(block_rows)),
        value,
        name,
    ).drop("_all")
