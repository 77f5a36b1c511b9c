"""Mix sources to target weights with hash thresholds.

Every row has a fixed pseudo-random place in its source: a 64-bit hash of its
id.  A source's budget is filled by whole passes over the source, and the rest
by the rows whose hash lies below a threshold.  The threshold comes from
histograms: words are summed by source and the first bits of the hash, the
bucket where the budget runs out is found, and only that bucket is split by
the next bits, down to single hash values.  Nothing is sorted, and no row is looked at again
unless it lies in a boundary bucket.

Rows at the boundary hash itself share what is left in proportion to their
size, so a source's total misses its target by less than one word for each of
them.  Larger budgets take supersets of what smaller ones take.

Null texts and texts without words have size 0 and are never taken.  Rows
without a source form a source of their own, placed last.  Rows that share an
id and a size share their hash and are treated alike.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keystamp.session import new_work_dir

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
BITS = 16  # of the hash, at each of LEVELS levels
LEVELS = 64 // BITS


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MOST_REPEATS) -> DataFrame:
    """Target of each source (source, source_size, target).

    ``sizes`` (source, size).  Sources in order of their name, null last, take
    the weights in turn and share the total of all sizes.  No target exceeds
    ``repeats`` times its source; what that cuts off is shared by the others,
    by weight.  Equivalently all uncapped sources get one common amount for
    each unit of weight: with sources in order of size for each unit of
    weight, the capped ones come first, and running sums give that amount.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    cycle = F.array(*[F.lit(w).cast("double") for w in weights])
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    return (
        totals.withColumn("weight", F.get(cycle, turn))
        .withColumn("cap", (repeats * F.col("source_size")).cast("double"))
        .withColumn("ratio", F.col("cap") / F.col("weight"))
        .withColumn("rest", F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("unit", F.col("rest") / F.col("open"))
        # The first source that its share does not overfill sets the amount.
        .withColumn("level", F.min(F.when(F.col("ratio") >= F.col("unit"), F.struct("ratio", "unit"))).over(whole)["unit"])
        .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
        .select("source", "source_size", "target")
    )


def _table(df: DataFrame, path: str) -> DataFrame:
    """Written and read back: the planner then knows the size of it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mix(rows: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MOST_REPEATS) -> DataFrame:
    """How much of each row the mix takes.

    ``rows`` (id, source, size, and any other columns but the new ones) gains
    (source_size, target, passes, part): the row is taken ``passes`` times in
    full, and ``part`` of its words once more.
    """
    work = new_work_dir(rows.sparkSession, "mixing")
    mixed = rows.withColumn("place", F.xxhash64("id", "size"))
    rows = _table(mixed.select("source", "size", "place"), f"{work}/rows")
    state = source_targets(rows, weights, repeats).withColumns(
        {
            "passes": F.when(F.col("source_size") > 0, F.floor(F.round(F.col("target")) / F.col("source_size"))).otherwise(0),
            "prefix": F.lit(0).cast("long"),
        }
    )
    state = state.withColumn("left", F.round("target").cast("long") - F.col("passes") * F.col("source_size"))
    state = _table(state.withColumn("bucket_size", F.col("source_size")), f"{work}/level-0")
    for level in range(1, LEVELS + 1):
        state = _table(_refine(rows, state, level), f"{work}/level-{level}")
    limit = state.select(F.col("source").alias("_source"), "source_size", "target", "passes", "prefix", "left", "bucket_size")
    # Places as unsigned numbers: flipping the sign bit keeps their order.
    order = lambda c: F.col(c).bitwiseXOR(F.lit(-(2**63)))
    share = F.when(F.col("bucket_size") > 0, F.floor(F.col("size") * (F.col("left") / F.col("bucket_size")))).otherwise(0)
    part = F.when(order("place") < order("prefix"), F.col("size")).when(F.col("place") == F.col("prefix"), share).otherwise(0)
    return (
        mixed.join(limit, F.col("source").eqNullSafe(F.col("_source")))
        .withColumns({"passes": F.col("passes").cast("long"), "part": part.cast("long")})
        .drop("place", "_source", "prefix", "left", "bucket_size")
    )


def mixed_rows(rows: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MOST_REPEATS) -> DataFrame:
    """The mix itself: ``rows`` as for :func:`mix`, each as often as it is taken.
    Texts stay whole, so a part counts as the full text from one half on."""
    taken = F.col("passes") + F.when(2 * F.col("part") > F.col("size"), 1).otherwise(0)
    every = F.sequence(F.lit(1).cast("long"), taken)
    return mix(rows, weights, repeats).where(taken > 0).withColumn("copy", F.explode(every)).select(*rows.columns)


def _refine(rows: DataFrame, state: DataFrame, level: int) -> DataFrame:
    """Split each source's boundary bucket by the next bits of the hash."""
    shift = 64 - BITS * level
    bucket = F.shiftrightunsigned("place", shift).bitwiseAND(F.lit(2**BITS - 1))
    known = state.select(F.col("source").alias("_source"), "prefix")
    inside = F.col("source").eqNullSafe(F.col("_source"))
    if level > 1:
        inside &= F.shiftrightunsigned("place", shift + BITS) == F.shiftrightunsigned("prefix", shift + BITS)
    histogram = rows.where("size > 0").join(known, inside).groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
    upto = Window.partitionBy("source").orderBy("bucket")
    buckets = (
        histogram.withColumn("below", F.sum("words").over(upto) - F.col("words"))
        .withColumnRenamed("source", "_source")
        .join(state, F.col("_source").eqNullSafe(F.col("source")))
    )
    # The bucket where the budget runs out: the last one that starts below it.
    # A budget of nothing runs out in the first bucket.
    reached = buckets.where((F.col("below") < F.col("left")) | (F.col("below") == 0))
    last = reached.groupBy("source").agg(
        F.max("bucket").alias("bucket"), F.max("below").alias("below"), F.max_by("words", "bucket").alias("words")
    )
    found = last.withColumnRenamed("source", "_source")
    return state.join(found, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source",
        "source_size",
        "target",
        "passes",
        F.col("prefix").bitwiseOR(F.shiftleft(F.coalesce("bucket", F.lit(0)).cast("long"), shift)).alias("prefix"),
        (F.col("left") - F.coalesce("below", F.lit(0))).alias("left"),
        F.coalesce("words", F.lit(0)).alias("bucket_size"),
    )
