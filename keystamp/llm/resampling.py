"""Documents drawn by how much they resemble a target corpus.

Features are runs of one to three words, hashed into ``BUCKETS`` buckets.  A
bucket's gain is the log of its share in the target corpus over its share in
the raw one, so the gains of a document's features add up to its importance
weight.  Gumbel noise fixed by the document's id turns the highest scores into
a draw without replacement in proportion to the weights.

Words are found without a pattern: UTF-8 keeps every ASCII byte to itself, so a
table of 256 bytes lower-cases letters and blanks separators, and ``split``
cuts the words.  A checksum continued with the next word is the checksum of the
longer run, so no run is ever put together.  Tasks count buckets in Counters,
and Spark adds these up.

Null texts, and texts without words, have no features and weigh 0.  Rows that
share an id share its noise; rows without an id have a common one.  Without a
target text every bucket counts as equally rare there.  Without documents the
result is empty.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keystamp.session import new_work_dir, ship_package

BUCKETS = 10_000
LONGEST_RUN = 3
SEED = 42
STRETCH = 1 << 20  # bytes of a text that are cut into words at a time
KEPT = bytes(range(0x30, 0x3A)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
BYTES = bytes(b if b in KEPT else 0x20 for b in bytes(range(256)).lower())


def run_hashes(text: bytes) -> Iterator[tuple[int, Iterator[int]]]:
    """For each stretch of the text its number of words, and the checksums of all
    runs that end in it."""
    text, at, before = text.translate(BYTES), 0, []
    while at < len(text):
        end = text.find(b" ", at + STRETCH)
        end = len(text) if end < 0 else end
        new = text[at:end].split()
        at = end
        words = before + new
        spaced = [b" " + w for w in words]
        ending = list(map(zlib.crc32, words))
        found = [ending[len(before) :]]
        for more in range(1, LONGEST_RUN):
            # ending[i] is the run of ``more`` words from word i on.
            ending = list(map(zlib.crc32, spaced[more:], ending))
            found.append(ending[max(0, len(before) - more) :])
        before = words[1 - LONGEST_RUN :]
        yield len(new), chain(*found)


def bucket_counts(texts: DataFrame) -> DataFrame:
    """``texts`` (text) -> (bucket, n): features of all texts by bucket."""
    ship_package(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        for batch in batches:
            for text in batch.column("text"):
                for _, hashes in run_hashes(text.as_py() or b""):
                    total.update((np.fromiter(hashes, np.uint32) % BUCKETS).tolist())
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(list(total), pa.int32()), "n": pa.array(list(total.values()), pa.int64())})

    counted = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket int, n long")
    return counted.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(raw: DataFrame, target: DataFrame) -> np.ndarray:
    """Thousand times the log of each bucket's share in ``target`` over that in
    ``raw``, both (text) and smoothed by one feature a bucket."""
    counts = []
    for texts in (raw, target):
        n = dict.fromkeys(range(BUCKETS), 0)
        n.update({row.bucket: row.n for row in bucket_counts(texts).collect()})  # at most BUCKETS rows
        counts.append(n)
    own, wanted = counts
    all_own, all_wanted = (sum(n.values()) + BUCKETS for n in counts)
    return np.array([math.floor(1000 * math.log((wanted[b] + 1) * all_own / ((own[b] + 1) * all_wanted))) for b in range(BUCKETS)])


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``docs`` (doc_id, text) -> (doc_id, n_words, n_features, weight)."""
    ship_package(docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                words = features = weight = 0
                for n, hashes in run_hashes(text.as_py() or b""):
                    buckets = np.fromiter(hashes, np.uint32) % BUCKETS
                    words, features, weight = words + n, features + len(buckets), weight + int(gains[buckets].sum())
                rows.append((words, features, weight))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns)], names=["doc_id", "n_words", "n_features", "weight"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        score, "doc_id long, n_words long, n_features long, weight long"
    )


def noise(doc_id: str) -> Column:
    """Thousand times a Gumbel value that the id fixes."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256), 1, 8)
    return F.floor(-1000 * F.log(-F.log((F.conv(digits, 16, 10).cast("double") + 0.5) / 2**32)))


def resample(docs: DataFrame, target: DataFrame, per_cent: int, least_words: int) -> DataFrame:
    """Draw ``per_cent`` of the documents that have ``least_words``.

    ``docs`` (doc_id, text) and ``target`` (text) -> (doc_id, n_words, n_features,
    weight, score, rank).  Ranks count from the highest score, ties from the
    smallest id; rows that are not drawn have none."""
    spark = docs.sparkSession
    work = new_work_dir(spark, "resampling")
    gains = bucket_gains(docs.select("text"), target.select("text"))
    weigh(docs, gains).withColumn("score", F.col("weight") + noise("doc_id")).write.parquet(f"{work}/scores")
    scores = spark.read.parquet(f"{work}/scores").withColumn("fit", F.col("n_words") >= least_words)
    # Ranks without sorting all rows in one task: each part of the order counts its own.
    order = [F.desc("fit"), F.desc("score"), F.asc_nulls_last("doc_id")]
    scores.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).write.parquet(f"{work}/parts")
    parts = spark.read.parquet(f"{work}/parts")
    sizes = parts.groupBy("part").agg(F.count("*").alias("n"))
    # One row for each part, which is a task of the job above.
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("part").orderBy(*order))
    drawn = per_cent * parts.where("fit").count() // 100
    ranked = parts.join(F.broadcast(before), "part").withColumn("place", place)
    return ranked.select(
        "doc_id", "n_words", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank")
    )
