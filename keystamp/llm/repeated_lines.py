"""Remove lines and sentences that an earlier document already holds.

Every line is a unit, and so is every sentence of a line with several, so a
passage is found again whether it stands on its own lines or inside a paragraph.
Units are normalised (lower case, single spaces) and compared by a 128-bit digest.
Of equal units the one in the document with the smallest id, and there the
first, stays; the others go.  Units of fewer than ``least_words`` words always
stay: short phrases recur by chance.  A long line of short sentences goes as a
whole.  A line end goes with its line, unless a full stop, ``!`` or ``?`` stands before it.

Offsets are code points of the original text.  Null and empty texts have no
units.  Rows that share an id rank alike: a unit that is earliest in both stays
in both.  Rows without an id rank last.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keystamp.session import new_work_dir, ship_package

LEAST_WORDS = 8
LAST = 2**63 - 1
UNIT_END = re.compile(r"\n|[.!?]+(?=\s)")
UNITS = "doc_id long, text_key long, line int, whole boolean, start int, stop int, digest binary, again boolean"


def _digest(words: list[str]) -> bytes:
    return hashlib.blake2b(" ".join(words).encode("utf-8", "replace"), digest_size=16).digest()


def units_of(text: str, least_words: int) -> Iterator[tuple[int, bool, int, int, bytes]]:
    """(start of the line, whether it is the whole line, start, end, digest) of
    each unit with enough words: a line, then its sentences if it has several."""
    start, sentences = 0, []
    ends = [m.end() for m in UNIT_END.finditer(text)]
    if not ends or ends[-1] < len(text):
        ends.append(len(text))
    for end in ends:
        words = text[start:end].lower().split()
        if words:
            sentences.append((start, end, words))
        start = end
        if sentences and (end == len(text) or text[end - 1] == "\n"):
            line, stop = sentences[0][0], sentences[-1][1]
            whole = [w for _, _, words in sentences for w in words]
            if len(whole) >= least_words:
                yield line, True, line, stop, _digest(whole)
            if len(sentences) > 1:
                for a, b, words in sentences:
                    if len(words) >= least_words:
                        yield line, False, a, b, _digest(words)
            sentences = []


def text_units(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` (doc_id, text) -> one row for each unit; ``again`` marks units
    that the same document holds further up."""
    ship_package(docs.sparkSession)
    names = [x.split()[0] for x in UNITS.split(", ")]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.int32(), pa.int32(), pa.binary(), pa.bool_()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for i in range(batch.num_rows):
                doc_id, text_key, text = (batch.column(c)[i].as_py() for c in range(3))
                seen = set()
                for *place, digest in units_of(text or "", least_words):
                    rows.append((doc_id, text_key, *place, digest, digest in seen))
                    seen.add(digest)
                if len(rows) > 20_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                    rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text"), "text").mapInArrow(cut, UNITS)


def repeated_units(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The units to remove: (doc_id, text_key, line, whole, start, stop, kept_in),
    where ``kept_in`` is the first document with the unit."""
    spark = docs.sparkSession
    work = new_work_dir(spark, "units")
    text_units(docs, least_words).write.parquet(f"{work}/units")
    units = spark.read.parquet(f"{work}/units")
    rank = F.coalesce("doc_id", F.lit(LAST))
    # Counts and minima shrink in the map tasks, so a line that every document
    # holds costs one row from each of them.
    repeated = units.groupBy("digest").agg(F.count("*").alias("n"), F.min(rank).alias("first")).where("n > 1").drop("n")
    # As a table of its own it joins straight from a shuffle, which Spark can split where a line is hot.
    repeated.write.parquet(f"{work}/repeated")
    repeated = spark.read.parquet(f"{work}/repeated")
    return (
        units.join(repeated, "digest")
        .where(F.col("again") | (rank != F.col("first")))
        .select("doc_id", "text_key", "line", "whole", "start", "stop", F.when(F.col("first") < LAST, F.col("first")).alias("kept_in"))
    )


def removed_spans(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Documents that lose text: (doc_id, text_key, removed), the units in order.
    A line that goes as a whole stands for its sentences."""
    span = F.struct("start", "stop", "kept_in")
    lines = (
        repeated_units(docs, least_words)
        .groupBy("doc_id", "text_key", "line")
        .agg(F.max(F.when(F.col("whole"), span)).alias("whole"), F.collect_set(F.when(~F.col("whole"), span)).alias("sentences"))
    )
    spans = F.when(F.col("whole").isNotNull(), F.array("whole")).otherwise(F.col("sentences"))
    return (
        lines.select("doc_id", "text_key", spans.alias("spans"))
        .groupBy("doc_id", "text_key")
        .agg(F.sort_array(F.flatten(F.collect_list("spans"))).alias("removed"))
    )


def without_repeats(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` (doc_id, text) with the repeated units taken out of ``text``, and
    ``kept``: where each remaining stretch stood in the original."""
    ship_package(docs.sparkSession)
    spans = removed_spans(docs, least_words).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "removed")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key"))

    @F.udf("struct<text:string,kept:array<struct<start:int,stop:int>>>", useArrow=True)
    def rest(text, removed):
        kept, at = [], 0
        for span in removed or []:
            if span["start"] > at:
                kept.append((at, span["start"]))
            at = span["stop"]
        if text and at < len(text):
            kept.append((at, len(text)))
        return (None if text is None else "".join(text[a:b] for a, b in kept), kept)

    return docs.select("doc_id", "text").join(spans, same, "left").select("doc_id", rest("text", "removed").alias("r")).select("doc_id", "r.*")
