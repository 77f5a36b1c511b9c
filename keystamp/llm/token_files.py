"""Token ids of a corpus as ORC files.

Documents are range-partitioned by id before they are encoded, so each file
holds a run of ids in order, and readers can skip files and stripes by their
statistics, row groups by the row index, and single ids by a Bloom filter.  Ids
are stored as an integer column, which ORC keeps in run-length encoding.

The files hold (doc_id, shard, shard_start, n_tokens, ids): ``shard`` numbers
the files in order, and ``shard_start`` counts the ids before the document in
its file.  Reading adds the sizes of the earlier files, so no task needs to
see more than its own.

A null text counts as empty and yields the end id alone.  Rows without an id
come first; rows that share an id stand together, in an order fixed by their
text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keystamp.session import ship_package

STORED = "doc_id long, shard int, shard_start long, n_tokens long, ids array<int>"
ROW_INDEX_STRIDE = 1000
PIECES_KEPT = 800_000


class PieceEncoder:
    """Encodes texts with a byte-level vocabulary of the tokenizers library.

    Such a vocabulary cuts a text before every space that a visible character
    follows, and between letters and a closing mark.  The pieces in between are
    encoded once and looked up afterwards; new ones go to the library together,
    one on each line.  Texts with other white space after a space, or with a
    special token's string, are encoded as a whole.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = re.compile("|".join([r" (?:\s|$)", *map(re.escape, special)]))
        (self.line_end,) = self._ids("\n")
        self.marks = {m: self._ids(m).tobytes() for m in ".,;:!?"}
        self.known: dict[str, bytes] = {}  # by word, with the space before it

    def _ids(self, text: str) -> np.ndarray:
        (found,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found.ids, "<u4")

    def _learn(self, words: set[str]) -> None:
        marked = {w for w in words if w[-1] in self.marks and w[:-1].isalpha()}
        plain = ((words - marked) | {w[:-1] for w in marked}).difference(self.known)
        # Single line ends inside a word are tokens of their own.
        broken = {w for w in plain if not w.isprintable() and not all(p and p.isprintable() for p in w.split("\n"))}
        lines = list(plain - broken)
        ids = self._ids("".join([f" {w}\n" for w in lines]))
        last = np.cumsum([1 + w.count("\n") for w in lines], dtype=np.int64) - 1
        data, start = ids.tobytes(), 0
        for w, end in zip(lines, (4 * np.flatnonzero(ids == self.line_end)[last]).tolist()):
            self.known[w] = data[start:end]
            start = end + 4
        for w in broken:
            self.known[w] = self._ids(" " + w).tobytes()
        for w in marked:
            self.known[w] = self.known[w[:-1]] + self.marks[w[-1]]

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > PIECES_KEPT:
            self.known.clear()
        # The first word has no space before it.
        split = [None if self.whole.search(t) else t.split(" ") for t in texts]
        self._learn(set().union(*[s[1:] for s in split if s]).difference(self.known))
        return [
            self._ids(t).tobytes() if s is None else b"".join([self._ids(s[0]).tobytes(), *map(self.known.__getitem__, s[1:])])
            for t, s in zip(texts, split)
        ]


def encoder_of(vocabulary: Broadcast) -> PieceEncoder:
    """The encoder of a broadcast vocabulary.  A worker process keeps the broadcast
    from task to task, and with it the encoder and the words it knows."""
    if not hasattr(vocabulary, "encoder"):
        vocabulary.encoder = PieceEncoder(vocabulary.value)
    return vocabulary.encoder


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) and write them to ``path``.

    ``vocabulary`` is the text of a tokenizer file: it travels with the tasks,
    so executors need no file of their own.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os

        from pyspark import TaskContext

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, end = encoder_of(shared), np.array([end_id], "<u4").tobytes()
        shard, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            # A few rows at a time bounds memory when texts are long.
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                ids = [x + end for x in encoder([t or "" for t in rows.column("text").to_pylist()])]
                counts = np.array([len(x) // 4 for x in ids], np.int64)
                ends = np.cumsum(counts)
                values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
                offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"),
                        pa.array(np.full(len(ids), shard, np.int32)),
                        pa.array(start + ends - counts),
                        pa.array(counts),
                        pa.ListArray.from_arrays(offsets, values),
                    ],
                    names=["doc_id", "shard", "shard_start", "n_tokens", "ids"],
                )
                start += int(ends[-1])

    tie = F.xxhash64("text")
    (
        docs.select(F.col("doc_id").cast("long"), "text")
        # The second key also spreads rows that share an id.
        .repartitionByRange(F.col("doc_id").asc_nulls_first(), tie)
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), tie)
        .mapInArrow(encode, STORED)
        .write.option("orc.compress", "ZSTD")
        .option("orc.row.index.stride", ROW_INDEX_STRIDE)
        .option("orc.bloom.filter.columns", "doc_id")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids): ``start`` counts the ids of all earlier documents."""
    stored = spark.read.schema(STORED).orc(path)
    # One row for each file; the running total needs them in one place.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (
        stored.groupBy("shard")
        .agg(F.sum("n_tokens").alias("total"))
        .select("shard", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    )
    # The table of files is as long as the list of tasks that wrote them, which
    # the driver holds anyway; ids then stay where they are read.
    return stored.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "ids"
    )


def with_checksum(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` with their CRC-32 as little-endian 32-bit integers."""
    ship_package(tokens.sparkSession)

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            values = np.asarray(lists.values).astype("<u4")
            offsets = np.asarray(lists.offsets)
            crc = [zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            kept = [batch.column(c) for c in ("doc_id", "start", "n_tokens")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(crc, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        checksum, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
