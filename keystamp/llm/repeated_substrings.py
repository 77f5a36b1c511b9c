"""Remove every byte that belongs to a long string occurring elsewhere too.

A string of ``LENGTH`` bytes repeats if it starts at more than one place of the
corpus, the same document included.  Sorting all suffixes would find every
such string, but moves the corpus many times over.  Content-defined anchors
make the suffixes few:

1. Of the hashes of all ``GRAM``-byte strings inside a window of LENGTH bytes
   the smallest names the window's anchor.  Equal windows have equal anchors at
   equal places, and neighbouring windows mostly share theirs, so a document
   falls into regions of windows with one anchor, about one for 130 bytes.
2. A region whose anchor is unique holds no repeated window.  A region that
   occurs twice as a whole is repeated throughout.  Both are settled by counts.
3. What is left are anchors with different regions around them: the ends of
   repeated passages.  One copy of each such region goes to a task by anchor.
   There the suffixes that start at the anchors, and the prefixes that end
   there, read backwards, are put in order by deep-shallow sorting.  Two regions
   share the window that reaches d bytes back from the anchor when their
   prefixes agree on d bytes and their suffixes on LENGTH - d; in sorted order
   these are runs between shorter common prefixes.

An anchor with more than ``MOST`` different regions is too large for a task;
its windows are hashed one by one and counted instead, with the same result.

Texts are taken as UTF-8.  Null texts are empty; texts shorter than LENGTH lose
nothing.  Copies of a text of LENGTH bytes or more are removed as a whole, all
of them.  Rows with the same id are separate documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keystamp.llm.suffixes import neighbour_prefixes, sort_strings
from keystamp.llm.words import _table, mixed, powers, text_buffer
from keystamp.session import new_work_dir, ship_package

LENGTH = 400
GRAM = 64
MOST = 50_000
BATCH = 20_000
STRETCH = 1 << 19
_BASE = 0xD6E8FEB86659FD93


class Regions:
    """Finds the regions of a text: (key, whole, low, high, anchor) as arrays.
    Windows start at low..high; ``key`` hashes the anchor's bytes and ``whole``
    all bytes of the region's windows."""

    def __init__(self, length: int = LENGTH, gram: int = GRAM):
        self.length, self.gram, self.span = length, gram, length - gram + 1
        self.codes = _table(23)
        n = STRETCH + length + 1
        self.up, self.down = powers(_BASE, n), powers(pow(_BASE, -1, 2**64), n)

    def __call__(self, data: np.ndarray) -> list[np.ndarray]:
        parts = [self._stretch(data, at) for at in range(0, len(data) - self.length + 1, STRETCH)]
        return [np.concatenate(x) for x in zip(*parts)] if parts else [np.empty(0, np.int64)] * 5

    def _stretch(self, data: np.ndarray, at: int) -> tuple[np.ndarray, ...]:
        part = data[at : at + STRETCH + self.length - 1]
        n, windows = len(part), len(part) - self.length + 1
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(self.codes[part] * self.up[:n], out=total[1:])
        grams = mixed((total[self.gram :] - total[: -self.gram]) * self.down[: n - self.gram + 1])
        # Upper half: hash; lower half: place.  The minimum is the first of the smallest.
        low_half = np.uint64(0xFFFFFFFF)
        ranked = (grams & ~low_half) | np.arange(len(grams), dtype=np.uint64)
        # Sliding minimum: of the rest of one block and the start of the next.
        rows = -(-len(ranked) // self.span) + 1
        blocks = np.full(rows * self.span, np.iinfo(np.uint64).max, np.uint64)
        blocks[: len(ranked)] = ranked
        blocks = blocks.reshape(rows, self.span)
        ahead = np.minimum.accumulate(blocks, 1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
        least = np.minimum(behind[:windows], ahead[self.span - 1 : self.span - 1 + windows])
        low = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        high = np.append(low[1:], windows) - 1
        anchor = (least[low] & low_half).astype(np.int64)
        whole = mixed((total[high + self.length] - total[low]) * self.down[low] + (high - low).astype(np.uint64))
        return grams[anchor].view(np.int64), whole.view(np.int64), low + at, high + at, anchor + at


def repeated_windows(before: list[bytes], after: list[bytes], low: np.ndarray, high: np.ndarray, length: int) -> np.ndarray:
    """``out[i, d]``: does region i share its window that starts d bytes before
    the anchor?  Region i has the windows with low[i] <= d <= high[i]."""
    n = len(before)
    deepest = int(high.max())
    runs = []
    for strings, width in ((after, length), ([b[::-1] for b in before], deepest)):
        order = sort_strings(strings)
        runs.append((order, neighbour_prefixes(strings, order, max(1, width))))
    out = np.zeros((n, deepest + 1), bool)
    classes = np.empty((2, n), np.int64)
    for d in range(deepest + 1):
        for side, (order, shared), depth in zip(classes, runs, (length - d, d)):
            side[order] = np.cumsum(shared < depth)
        have = np.flatnonzero((low <= d) & (d <= high))
        both = classes[0, have] * (n + 1) + classes[1, have]
        _, which, count = np.unique(both, return_inverse=True, return_counts=True)
        out[have, d] = count[which] > 1
    return out


def _md5(text: str):
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def text_regions(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """``docs`` (text_key, text) -> (text_key, n_bytes, regions)."""
    ship_package(docs.sparkSession)
    names = ["key", "whole", "low", "high", "anchor"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        regions = Regions(length, gram)
        for whole_batch in batches:
            for at in range(0, whole_batch.num_rows, 500):
                batch = whole_batch.slice(at, 500)
                data, bounds = text_buffer(batch.column("text"))
                found = [regions(data[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
                ends = np.concatenate([[0], np.cumsum([len(f[0]) for f in found])]).astype(np.int32)
                columns = [np.concatenate(x) for x in zip(*found)]
                types = [np.int64, np.int64, np.int32, np.int32, np.int32]
                structs = pa.StructArray.from_arrays([pa.array(c.astype(t)) for c, t in zip(columns, types)], names=names)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("text_key"), pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(ends), structs)],
                    names=["text_key", "n_bytes", "regions"],
                )

    schema = "text_key binary, n_bytes long, regions array<struct<key:long,whole:long,low:int,high:int,anchor:int>>"
    return docs.select("text_key", "text").mapInArrow(find, schema)


def region_texts(rows: DataFrame, length: int) -> DataFrame:
    """``rows`` (text_key, text, regions) -> one row for each region with the
    bytes of its windows (key, text_key, low, high, anchor, large, bytes)."""
    schema = "key long, text_key binary, low int, high int, anchor int, large boolean, bytes binary"
    names = [c.split()[0] for c in schema.split(", ")]
    types = [pa.int64(), pa.binary(), pa.int32(), pa.int32(), pa.int32(), pa.bool_(), pa.binary()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                key, text = batch.column("text_key")[i].as_py(), batch.column("text")[i].as_py().encode()
                out = [
                    (r["key"], key, r["low"], r["high"], r["anchor"], r["large"], text[r["low"] : r["high"] + length])
                    for r in batch.column("regions")[i].as_py()
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    return rows.select("text_key", "text", "regions").mapInArrow(cut, schema)


SPANS = "text_key binary, start int, stop int"


def _spans(keys: list[bytes], starts: np.ndarray, stops: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(keys, pa.binary()), pa.array(starts, pa.int32()), pa.array(stops, pa.int32())], names=["text_key", "start", "stop"]
    )


def sorted_spans(regions: DataFrame, length: int) -> DataFrame:
    """Repeated stretches of regions with a common anchor, by sorting."""

    def compare(rows: list[tuple]) -> pa.RecordBatch:
        _, keys, low, high, anchor, _, texts = zip(*rows)
        low, high, anchor = (np.array(x, np.int64) for x in (low, high, anchor))
        cut = anchor - low
        before = [t[:c] for t, c in zip(texts, cut)]
        after = [t[c : c + length] for t, c in zip(texts, cut)]
        found = repeated_windows(before, after, anchor - high, cut, length)
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, first = np.nonzero(edges == 1)
        last = np.nonzero(edges == -1)[1] - 1
        return _spans([keys[i] for i in row], anchor[row] - last, anchor[row] - first + length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come in order of their anchor; a batch ends where an anchor does.
        rows: list[tuple] = []
        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                if len(rows) >= BATCH and row[0] != rows[-1][0]:
                    yield compare(rows)
                    rows = []
                rows.append(row)
        if rows:
            yield compare(rows)

    return regions.repartition("key").sortWithinPartitions("key").mapInArrow(run, SPANS)


def counted_spans(regions: DataFrame, length: int) -> DataFrame:
    """The same for anchors with very many regions, by counting every window."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, low, text in zip(*[batch.column(c).to_pylist() for c in ("text_key", "low", "bytes")]):
                n = len(text) - length + 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([hashlib.md5(text[i : i + length]).digest() for i in range(n)]),
                        pa.array([key] * n, pa.binary()),
                        pa.array(np.arange(low, low + n), pa.int32()),
                    ],
                    names=["window", "text_key", "start"],
                )

    every = regions.mapInArrow(windows, "window binary, text_key binary, start int")
    repeated = every.groupBy("window").count().where("count > 1").select("window")
    return every.join(repeated, "window").select("text_key", "start", (F.col("start") + length).alias("stop"))


def repeated_spans(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, most: int = MOST) -> DataFrame:
    """``docs`` (doc_id, text_key, text) -> (text_key, spans: array of (start,
    stop), not merged) of the texts with repeated bytes."""
    spark = docs.sparkSession
    work = new_work_dir(spark, "substrings")

    def table(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    texts = table(text_regions(docs, length, gram), "regions")
    # Copies of a whole text are settled here and count once from now on.
    once = texts.where(F.size("regions") > 0).groupBy("text_key").agg(
        F.count("*").alias("copies"), F.first("n_bytes").alias("n_bytes"), F.first("regions").alias("regions")
    )
    once = table(once, "texts")
    copied = once.where("copies > 1").select("text_key", F.lit(0).alias("start"), F.col("n_bytes").cast("int").alias("stop"))
    regions = once.select("text_key", F.inline("regions"))
    # Written tables join straight from shuffles, which Spark can split where a key is hot.
    shared = table(regions.groupBy("key").count().where("count > 1").select("key"), "keys")
    regions = table(regions.join(shared, "key"), "shared")
    one = F.struct("text_key", "low", "high", "anchor")
    distinct = table(regions.groupBy("key", "whole").agg(F.count("*").alias("n"), F.min(one).alias("one")), "distinct")
    whole = regions.join(distinct.where("n > 1").select("key", "whole"), ["key", "whole"]).select(
        "text_key", F.col("low").alias("start"), (F.col("high") + length).alias("stop")
    )
    kinds = distinct.groupBy("key").agg(F.count("*").alias("kinds")).where("kinds > 1")
    open_regions = (
        distinct.join(kinds, "key")
        .select("one.text_key", F.struct("key", "one.low", "one.high", "one.anchor", (F.col("kinds") > most).alias("large")).alias("r"))
        .groupBy("text_key")
        .agg(F.collect_list("r").alias("regions"))
    )
    # One row of each text: copies are no longer needed.
    holders = docs.select("text_key", "text").join(open_regions, "text_key").dropDuplicates(["text_key"])
    pieces = table(region_texts(holders, length), "pieces")
    parts = sorted_spans(pieces.where("not large"), length).union(counted_spans(pieces.where("large"), length))
    return copied.union(whole).union(parts).groupBy("text_key").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def without_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, most: int = MOST) -> DataFrame:
    """``docs`` (doc_id, text) -> (doc_id, n_bytes, removed: array of (start, stop),
    merged and in order, kept: the remaining bytes)."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), _md5("text").alias("text_key"))
    spans = repeated_spans(docs, length, gram, most)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                sizes, removed, kept = [], [], []
                for text, found in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                    text, merged = text.encode(), []
                    for s in sorted((s["start"], s["stop"]) for s in found or []):
                        if merged and s[0] <= merged[-1][1]:
                            merged[-1] = (merged[-1][0], max(merged[-1][1], s[1]))
                        else:
                            merged.append(s)
                    edges = [0, *[x for s in merged for x in s], len(text)]
                    sizes.append(len(text))
                    removed.append([{"start": a, "stop": b} for a, b in merged])
                    kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                span = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, span), pa.array(kept, pa.binary())],
                    names=["doc_id", "n_bytes", "removed", "kept"],
                )

    return (
        docs.join(spans, "text_key", "left")
        .select(F.col("doc_id").cast("long"), "text", "spans")
        .mapInArrow(remove, "doc_id long, n_bytes long, removed array<struct<start:int,stop:int>>, kept binary")
    )
