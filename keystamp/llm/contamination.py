"""Find benchmark passages in training documents, word substitutions included.

Seeds are hashes of a few words at fixed offsets (a mask); the words between
them may differ, so a passage with some words replaced still shares seeds with
its original.  Seeds of documents are joined with those of the benchmark, and
around each hit the two word sequences are laid side by side: an overlap counts
when its best stretch, where a match earns 1 and a substitution costs 4, has
``LEAST_WORDS`` matching words, or four fifths of a shorter item.  Such a
stretch agrees in at least four of five words.  An overlap also counts when four
fifths of the whole item match, wherever the replaced words stand.

Words are runs of letters and digits in lower case.  Items shorter than the
shortest mask count only where all their words match.  Those of fewer than
``SHORTEST_ITEM`` words can't be told from ordinary text and are left out.
Null and empty texts match nothing; equal items are reported for each item id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keystamp.llm.words import WordHasher, mixed, slices
from keystamp.session import new_work_dir, ship_package

MASKS = ("110110101", "111001011", "10110111")
SHORTEST_ITEM = 5
LEAST_WORDS = 13
SIMILARITY = 0.8
CONTEXT = 64  # words kept on either side of a seed, more where an item is longer
FILTER_BITS = 22  # of places in the seed filter that every task gets: 4 MB whatever the benchmark's size
FILTER_SHIFTS = (0, 21, 42)  # a seed's three places in the filter


def item_masks(size: int) -> tuple[str, ...]:
    """Masks for an item of ``size`` words; a short one is a seed as a whole."""
    if size >= min(map(len, MASKS)):
        return MASKS
    return ("1" * size,) if size >= SHORTEST_ITEM else ()


def seeds(words: np.ndarray, first: np.ndarray, masks: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
    """(seed, word number) for every mask at every place that fits in its text."""
    stop = np.repeat(first[1:], np.diff(first))
    found, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for mask in masks:
        at = np.flatnonzero(np.arange(len(words)) + len(mask) <= stop)
        total = np.full(len(at), int(mask, 2), np.uint64)
        for offset, on in enumerate(mask):
            if on == "1":
                total = total * np.uint64(0x9E3779B97F4A7C15) + words[at + offset]
        found.append(mixed(total))
        places.append(at)
    return np.concatenate(found), np.concatenate(places)


def _longs(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def benchmark_items(items: DataFrame) -> DataFrame:
    """``items`` (text) -> (item_key, words, seeds: array of (seed, place))."""
    ship_package(items.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(keep_punctuation=False)
        for batch in batches:
            for i in range(batch.num_rows):
                words = hasher(batch.column("text").slice(i, 1)).hashes
                found, places = seeds(words, np.array([0, len(words)]), item_masks(len(words)))
                pairs = pa.StructArray.from_arrays([_longs(found), pa.array(places.astype(np.int32))], names=["seed", "place"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("item_key").slice(i, 1), _one_list(_longs(words)), _one_list(pairs)],
                    names=["item_key", "words", "seeds"],
                )

    distinct = items.select(F.xxhash64("text").alias("item_key"), F.lower("text").alias("text")).dropDuplicates(["item_key"])
    return distinct.mapInArrow(read, "item_key long, words array<long>, seeds array<struct<seed:long,place:int>>")


def _one_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def seed_regions(docs: DataFrame, wanted: np.ndarray, context: int = CONTEXT, masks: tuple[str, ...] = MASKS) -> DataFrame:
    """Stretches of documents, ``context`` words around seeds that pass the filter
    ``wanted``: (doc_id, text_key, origin: number of the first word, words, seeds)."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(wanted)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, keep = WordHasher(keep_punctuation=False), shared.value
        for whole in batches:
            for low, high in slices(whole.column("text")):
                batch = whole.slice(low, high - low)
                w = hasher(batch.column("text"))
                found, places = seeds(w.hashes, w.first, masks)
                for shift in FILTER_SHIFTS:
                    hit = keep[(found >> np.uint64(shift) & np.uint64(len(keep) - 1)).astype(np.int64)]
                    found, places = found[hit], places[hit]
                order = np.argsort(places, kind="stable")
                found, places = found[order], places[order]
                if not len(places):
                    continue
                rows = np.searchsorted(w.first, places, "right") - 1
                new = np.flatnonzero((np.diff(places) > context) | (np.diff(rows) > 0)) + 1
                for a, b in zip(np.append(0, new), np.append(new, len(places))):
                    row = rows[a]
                    start = max(w.first[row], places[a] - context)
                    stop = min(w.first[row + 1], places[b - 1] + context)
                    pairs = pa.StructArray.from_arrays(
                        [_longs(found[a:b]), pa.array((places[a:b] - start).astype(np.int32))], names=["seed", "place"]
                    )
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column("doc_id").slice(row, 1),
                            batch.column("text_key").slice(row, 1),
                            pa.array([int(start - w.first[row])]),
                            _one_list(_longs(w.hashes[start:stop])),
                            _one_list(pairs),
                        ],
                        names=["doc_id", "text_key", "origin", "words", "seeds"],
                    )

    lowered = F.lower("text").alias("text")
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), lowered).mapInArrow(
        scan, "doc_id long, text_key long, origin long, words array<long>, seeds array<struct<seed:long,place:int>>"
    )


def least_matches(size: int) -> int:
    """Matching words that a stretch needs for an item of ``size`` words."""
    if item_masks(size) != MASKS:
        return size
    return min(LEAST_WORDS, int(np.ceil(SIMILARITY * size)))


def best_overlap(words: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Best stretch when the item starts at word ``shift``: (matches, start, end) in
    ``words``.  Where it is too short, but enough of the whole item matches, the
    stretch from the first match to the last."""
    low, high = max(0, shift), min(len(words), shift + len(item))
    same = words[low:high] == item[low - shift : high - shift]
    total = np.concatenate([[0], np.cumsum(np.where(same, 1, -4))])
    lowest = np.minimum.accumulate(total)
    stop = int(np.argmax(total - lowest))
    start = int(np.argmin(total[: stop + 1]))
    if same[start:stop].sum() < least_matches(len(item)) and same.sum() >= SIMILARITY * len(item):
        at = np.flatnonzero(same)
        start, stop = int(at[0]), int(at[-1]) + 1
    return int(same[start:stop].sum()), low + start, low + stop


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text), ``benchmark`` (item_id, text) -> one row for each
    document and item: (doc_id, text_key, item_id, n_words: matching words,
    item_share, first_word, last_word: where it stands in the document)."""
    spark = docs.sparkSession
    work = new_work_dir(spark, "leaks")
    benchmark_items(benchmark).write.parquet(f"{work}/items")
    items = spark.read.parquet(f"{work}/items")
    item_seeds = items.select("item_key", F.inline("seeds").alias("seed", "item_place"))
    size = 1 << FILTER_BITS
    places = F.explode(F.array(*[F.shiftrightunsigned("seed", s).bitwiseAND(F.lit(size - 1)) for s in FILTER_SHIFTS]))
    # Distinct places: at most 2 ** FILTER_BITS, however large the benchmark is.
    taken = item_seeds.select(places.alias("place")).distinct().toPandas()["place"]
    wanted = np.zeros(size, bool)
    wanted[taken.to_numpy(np.int64)] = True
    # A region must hold all of an item around any of its seeds.
    longest = items.agg(F.max(F.size("words"))).first()[0] or 0
    short = items.select(F.size("words").alias("n")).where(F.col("n") < min(map(len, MASKS))).distinct().collect()
    masks = MASKS + tuple(mask for n in sorted(r.n for r in short) for mask in item_masks(n))
    seed_regions(docs, wanted, max(CONTEXT, longest), masks).write.parquet(f"{work}/regions")
    regions = spark.read.parquet(f"{work}/regions")
    region = ["doc_id", "text_key", "origin"]
    pairs = (
        regions.select(*region, F.inline("seeds").alias("seed", "place"))
        .join(item_seeds, "seed")
        .select(*region, "item_key", (F.col("place") - F.col("item_place")).alias("shift"))
        .distinct()
    )

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [best_overlap(w, i, s) for w, i, s in zip(rows["words"], rows["item"], rows["shift"])]
            rows = rows.assign(size=rows["item"].map(len))
            rows[["n_words", "start", "stop"]] = np.array(found, np.int64).reshape(-1, 3)
            rows = rows[rows["n_words"] >= rows["size"].map(least_matches)]
            yield pd.DataFrame(
                {
                    "doc_id": rows["doc_id"].astype("Int64"),
                    "text_key": rows["text_key"],
                    "item_key": rows["item_key"],
                    "n_words": rows["n_words"],
                    "item_share": rows["n_words"] / rows["size"],
                    "first_word": rows["origin"] + rows["start"],
                    "last_word": rows["origin"] + rows["stop"] - 1,
                }
            )

    null_safe = F.col("r.doc_id").eqNullSafe(F.col("p.doc_id"))
    same = null_safe & (F.col("r.text_key") == F.col("p.text_key")) & (F.col("r.origin") == F.col("p.origin"))
    verified = (
        pairs.alias("p")
        .join(regions.select(*region, "words").dropDuplicates(region).alias("r"), same)
        .join(items.select("item_key", F.col("words").alias("item")), "item_key")
        .select("p.doc_id", "p.text_key", "p.origin", "item_key", "shift", "r.words", "item")
        .mapInPandas(
            verify,
            "doc_id long, text_key long, item_key long, n_words long, item_share double, first_word long, last_word long",
        )
    )
    best = verified.groupBy("doc_id", "text_key", "item_key").agg(
        F.max(F.struct("n_words", "item_share", "first_word", "last_word")).alias("best")
    )
    ids = benchmark.select("item_id", F.xxhash64("text").alias("item_key"))
    return best.join(ids, "item_key").select("doc_id", "text_key", "item_id", "best.*")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) without the documents that
    hold benchmark passages."""
    leaks = find_leaks(docs.select("doc_id", "text"), benchmark)
    leaks = leaks.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    rows = docs.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("row.text") == F.col("_key"))
    return rows.join(leaks, same, "left_anti").select("row.*")
