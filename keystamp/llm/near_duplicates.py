"""Near-duplicate documents by a chosen-path similarity join.

A document is the set of its five-word shingles.  Its minhash row holds, for
each of ``COORDINATES`` hash functions, the smallest hash in the set; two sets
agree in a coordinate with a probability equal to their Jaccard similarity.

Each tree starts with all documents at its root and branches: a node picks one
of the coordinates, sometimes two (so that a pair at the threshold keeps one
common child on average), and a document goes to the child of its minhash
there.  Nodes with one document end.  Small nodes, and larger ones whose
documents mostly stay together and so are alike throughout, are compared
exhaustively on the full sets.  Independent trees repeat this.

Nodes that stay large, in documents or in bytes, are too much for one task.
Their members are first linked through a few of them, and then every pair that
is not linked yet is found by an exact join: two sets as similar as the
threshold share one of their rarest shingles.

Equal sets are one class from the start, and a node's comparison returns links
to the smallest member of each linked group instead of all pairs.

Null texts and texts without words have an empty set and stay alone.  Texts of
fewer than five words have one shingle, their whole sequence.  Rows that share
an id are one vertex.  Rows without an id are compared like others; a
component of such rows alone has no id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keystamp.llm.components import components
from keystamp.llm.words import WordHasher, mixed, slices
from keystamp.session import new_work_dir, ship_package

SHINGLE = 5
SIMILAR = 85  # per cent
COORDINATES = 64
TREES = 8
SECOND_CHILD = 100 / SIMILAR - 1
SMALL = 200
LARGE = 4000
HEAVY = 32 << 20  # bytes of text that one comparison may hold, however few the documents
DEPTH = 24
NO_ID = 2**62
COUNT_BITS = 22  # of places in which shingles are counted, to tell rare ones: 16 MB however many there are


def shingle_sets(hasher: WordHasher, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and where each text's begin."""
    w = hasher(texts)
    n = np.diff(w.first)
    sizes = np.where(n >= SHINGLE, n - SHINGLE + 1, np.minimum(n, 1))
    out, at = [], np.zeros(len(n) + 1, np.int64)
    step = np.uint64(0x9E3779B97F4A7C15)
    total = np.zeros(max(0, len(w.hashes) - SHINGLE + 1), np.uint64)
    for k in range(SHINGLE):
        total = total * step + w.hashes[k : k + len(total)]
    total = mixed(total)
    for i in range(len(n)):
        if n[i] >= SHINGLE:
            found = np.unique(total[w.first[i] : w.first[i] + sizes[i]])
        else:
            whole = np.uint64(n[i])
            for x in w.hashes[w.first[i] : w.first[i + 1]]:
                whole = np.uint64((int(whole) * int(step) + int(x)) % 2**64)
            found = mixed(np.array([whole], np.uint64)) if n[i] else np.empty(0, np.uint64)
        out.append(found)
        at[i + 1] = at[i] + len(found)
    return (np.concatenate(out) if out else np.empty(0, np.uint64)), at


def minhashes(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of COORDINATES minhashes for each non-empty set."""
    starts = first[:-1][np.diff(first) > 0]
    low, high = sets.astype(np.uint32), (sets >> np.uint64(32)).astype(np.uint32)
    factors = np.random.default_rng(11).integers(0, 2**31, COORDINATES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    return np.stack([np.minimum.reduceat(low * f + high, starts) for f in factors], 1) if len(starts) else np.empty((0, COORDINATES), np.uint32)


def vertex_of(doc_id: str, text: str) -> Column:
    """The id, or for rows without one a number above all ids that is fixed by the text."""
    return F.coalesce(F.col(doc_id).cast("long"), NO_ID + F.shiftrightunsigned(F.xxhash64(text), 3))


def signatures(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) -> (doc_id, text_key, n_bytes, n_shingles, set_key, mins);
    the last two are null for empty sets."""
    ship_package(docs.sparkSession)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for whole in batches:
            for low, high in slices(whole.column("text")):
                batch = whole.slice(low, high - low)
                sets, first = shingle_sets(hasher, batch.column("text"))
                sizes = np.diff(first)
                keys = [hashlib.md5(sets[a:b].tobytes()).digest() if b > a else None for a, b in zip(first[:-1], first[1:])]
                mins = minhashes(sets, first)
                offsets = np.concatenate([[0], np.cumsum(np.where(sizes > 0, COORDINATES, 0))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"),
                        batch.column("text_key"),
                        pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64()),
                        pa.array(sizes),
                        pa.array(keys, pa.binary()),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(mins.ravel().view(np.int32))),
                    ],
                    names=["doc_id", "text_key", "n_bytes", "n_shingles", "set_key", "mins"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        sign, "doc_id long, text_key long, n_bytes long, n_shingles long, set_key binary, mins array<int>"
    )


def _child(node: Column, coordinate: Column) -> Column:
    return F.xxhash64(node, coordinate, F.get("mins", coordinate))


def _branches() -> Column:
    """The node's children that hold the row: of one coordinate or of two."""
    node = F.col("node")
    pick = lambda k: F.pmod(F.xxhash64(node, F.lit(k)), F.lit(COORDINATES)).cast("int")
    second = F.pmod(F.xxhash64(node, F.lit(2)), F.lit(1000)) < int(1000 * SECOND_CHILD)
    one = _child(node, pick(0))
    return F.when(second & (pick(0) != pick(1)), F.array(one, _child(node, pick(1)))).otherwise(F.array(one))


def candidate_nodes(classes: DataFrame, work: str) -> DataFrame:
    """Branch ``classes`` (vertex, n_bytes, mins) until every node can be compared:
    (node, vertex, crowded), each distinct group of documents once.  Nodes that
    stay large are ``crowded``: their comparison does not meet all pairs."""
    spark = classes.sparkSession
    roots = F.explode(F.array(*[_child(F.lit(-1 - t).cast("long"), F.lit(t)) for t in range(TREES)]))
    rows = classes.select("vertex", "n_bytes", roots.alias("node"), F.lit(None).cast("long").alias("above"))
    done = []
    for depth in range(DEPTH):
        rows.write.parquet(f"{work}/rows-{depth}")
        rows = spark.read.parquet(f"{work}/rows-{depth}")
        sizes = rows.groupBy("node").agg(
            F.count("*").alias("n"),
            F.sum("n_bytes").alias("n_bytes"),
            F.max("above").alias("above"),
            F.sum(F.xxhash64("vertex").cast("decimal(38,0)")).alias("members"),
        )
        alike = (F.col("n") <= LARGE) & (2 * F.col("n") >= F.col("above"))
        last = F.lit(depth == DEPTH - 1)
        ready = (F.col("n") <= SMALL) | F.coalesce(alike, F.lit(False)) | last
        sizes = sizes.where("n > 1").withColumn("ready", ready)
        sizes.write.parquet(f"{work}/sizes-{depth}")
        sizes = spark.read.parquet(f"{work}/sizes-{depth}")
        blocks = F.ceil(F.greatest(F.col("n") / LARGE, F.col("n_bytes") / HEAVY)).alias("blocks")
        ended = sizes.where("ready").select("node", "n", "members", blocks)
        done.append(rows.select("node", "vertex").join(ended, "node"))
        large = sizes.where("not ready").select("node", "n")
        if large.isEmpty():
            break
        rows = (
            rows.select("node", "vertex")
            .join(large, "node")
            .join(classes, "vertex")
            .select("vertex", "n_bytes", F.explode(_branches()).alias("node"), F.col("n").alias("above"))
        )
    found = done[0]
    for more in done[1:]:
        found = found.union(more)
    # Trees often end in the same group; its members tell it apart.
    found = found.select(F.xxhash64("members", "n").alias("node"), "vertex", "blocks").distinct()
    # Nodes that are too large to the end are compared in blocks, each with the node's
    # smallest member, which links near copies; crowded_links finds what is left.
    blocks = F.col("blocks")
    pivot = F.col("vertex") == F.col("pivot")
    pivots = found.where("blocks > 1").groupBy("node").agg(F.min("vertex").alias("pivot"))
    split = found.join(pivots, "node", "left").withColumn(
        "block",
        F.explode(
            F.when(pivot, F.sequence(F.lit(0).cast("long"), blocks - 1)).otherwise(F.array(F.pmod(F.xxhash64("vertex"), blocks)))
        ),
    )
    return split.select(F.xxhash64("node", "block").alias("node"), "vertex", (blocks > 1).alias("crowded"))


def linked_groups(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the number of the first set that it is linked with, directly
    or through others.  Every set meets all that no link has reached yet."""
    sizes = np.array([len(s) for s in sets])
    _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    mark = np.zeros(int(tokens.max()) + 1, bool)
    group, left = np.arange(len(sets)), np.arange(len(sets))
    rest = tokens
    while len(left):
        first, queue = left[0], [left[0]]
        rest, left = rest[sizes[first] :], left[1:]
        while queue and len(left):
            at = queue.pop()
            own = tokens[bounds[at] : bounds[at + 1]]
            mark[own] = True
            starts = np.concatenate([[0], np.cumsum(sizes[left])[:-1]])
            common = np.add.reduceat(mark[rest], starts, dtype=np.int64)
            mark[own] = False
            near = 100 * common >= SIMILAR * (sizes[left] + sizes[at] - common)
            if near.any():
                group[left[near]] = first
                queue.extend(left[near])
                rest = rest[np.repeat(~near, sizes[left])]
                left = left[~near]
    return group


def confirmed_links(texts: DataFrame) -> DataFrame:
    """Compare each node's documents on their full sets: (a, b) with b the
    smallest member of a's group.  ``texts`` (node, vertex, text)."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vertex")
        sets, first = shingle_sets(WordHasher(), pa.array(rows["text"], pa.large_string()))
        group = linked_groups([sets[a:b] for a, b in zip(first[:-1], first[1:])])
        linked = group != np.arange(len(group))
        ids = rows["vertex"].to_numpy()
        return pd.DataFrame({"a": ids[linked], "b": ids[group[linked]]})

    return texts.groupBy("node").applyInPandas(compare, "a long, b long")


def _size_class(size: int) -> tuple[int, int]:
    """The smallest size in the class of ``size``, and in the next class."""
    width = 1 << max(0, size.bit_length() - 6)
    return size // width * width, size // width * width + width


def _prefix(size: int, other: int) -> int:
    """How many of its rarest shingles a set must show to share one with any
    similar set of at least ``other`` shingles."""
    return size + -SIMILAR * (size + other) // (100 + SIMILAR) + 1


def rare_shingles(sets: DataFrame, counts: np.ndarray) -> DataFrame:
    """``sets`` (vertex, team, shingles) -> (vertex, team, size, shingle, place,
    mine, other): each set's rarest shingles by ``counts``.

    A shingle of many sets is listed once for each class of sizes (``other``) that
    a similar set can have, and only where sets of these sizes need it."""
    ship_package(sets.sparkSession)
    shared = sets.sparkSession.sparkContext.broadcast(counts)
    names = ["vertex", "team", "size", "shingle", "place", "mine", "other"]

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        for batch in batches:
            for vertex, team, shingles in zip(batch.column("vertex").to_pylist(), batch.column("team").to_pylist(), batch.column("shingles")):
                own = np.asarray(shingles.values)
                often = counts[own & (len(counts) - 1)]
                size, least = len(own), -(-SIMILAR * len(own) // 100)
                order = np.lexsort((own, often))[: _prefix(size, least)]
                own, often = own[order], often[order]
                at = np.flatnonzero(often <= SMALL)
                places, classes = [at], [np.full(len(at), -1)]
                other = _size_class(least)[0]
                while len(at) < len(own) and other <= 100 * size // SIMILAR:
                    at_other = np.arange(len(at), min(len(own), _prefix(size, max(other, least))))
                    places.append(at_other)
                    classes.append(np.full(len(at_other), other))
                    other = _size_class(other)[1]
                place, other = np.concatenate(places), np.concatenate(classes)
                mine = np.where(other < 0, -1, _size_class(size)[0])
                same = [np.full(len(place), x, np.int64) for x in (vertex, team, size)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*same, own[place], place, mine, other)], names=names)

    return sets.mapInArrow(pick, ", ".join(f"{n} long" for n in names))


def crowded_links(texts: DataFrame, work: str) -> DataFrame:
    """All pairs of similar documents in different teams: (a, b) with b < a.
    ``texts`` (vertex, team, text); documents of a team are linked already."""
    spark = texts.sparkSession
    ship_package(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for whole in batches:
            for low, high in slices(whole.column("text")):
                batch = whole.slice(low, high - low)
                sets, first = shingle_sets(hasher, batch.column("text"))
                lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(sets.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("vertex"), batch.column("team"), lists], names=["vertex", "team", "shingles"])

    texts.select("vertex", "team", "text").mapInArrow(read, "vertex long, team long, shingles array<long>").write.parquet(f"{work}/sets")
    sets = spark.read.parquet(f"{work}/sets")
    # At most 2 ** COUNT_BITS rows.  Shingles that share a place only change the order, which may be any.
    place = F.col("shingle").bitwiseAND(F.lit((1 << COUNT_BITS) - 1))
    counted = sets.select(F.explode("shingles").alias("shingle")).groupBy(place.alias("place")).count().toPandas()
    counts = np.zeros(1 << COUNT_BITS, np.int32)
    counts[counted["place"]] = np.minimum(counted["count"], 2**31 - 1)
    rare_shingles(sets, counts).write.parquet(f"{work}/rare")
    rare = spark.read.parquet(f"{work}/rare").withColumns({"low": F.least("mine", "other"), "high": F.greatest("mine", "other")})
    key = ["shingle", "low", "high"]
    # One side leaves out each shingle's largest team, so near copies do not meet each other.
    teams = rare.groupBy(*key, "team").count().groupBy(*key).agg(F.max_by("team", "count").alias("largest"), F.count("*").alias("n"))
    teams.where("n > 1").drop("n").write.parquet(f"{work}/teams")
    left = rare.join(spark.read.parquet(f"{work}/teams"), key).where("team != largest")
    pairs = (
        left.alias("l")
        .join(rare.alias("r"), F.expr("l.shingle = r.shingle and l.mine = r.other and l.other = r.mine"))
        .where("l.team != r.team")
        # What can still be shared from here on.
        .where(f"{100 + SIMILAR} * least(l.size - l.place, r.size - r.place) >= {SIMILAR} * (l.size + r.size)")
        .select(F.greatest("l.vertex", "r.vertex").alias("a"), F.least("l.vertex", "r.vertex").alias("b"))
        .distinct()
    )
    of = lambda name: sets.select(F.col("vertex").alias(name), F.col("shingles").alias(f"of_{name}"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    similar = (100 + SIMILAR) * common >= SIMILAR * (F.size("of_a") + F.size("of_b"))
    return pairs.join(of("a"), "a").join(of("b"), "b").where(similar).select("a", "b").distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) -> (doc_id, vertex, text_key, n_shingles, component_id,
    kept); ``vertex`` is the id, or a stand-in for rows without one."""
    spark = docs.sparkSession
    work = new_work_dir(spark, "near-duplicates")
    signatures(docs).write.parquet(f"{work}/signatures")
    signed = spark.read.parquet(f"{work}/signatures")
    vertex = F.coalesce("doc_id", NO_ID + F.shiftrightunsigned("text_key", 3))
    signed = signed.withColumn("vertex", vertex)
    signed.where("set_key is not null").groupBy("set_key").agg(
        F.min("vertex").alias("vertex"), F.min_by("text_key", "vertex").alias("text_key"), F.max("n_bytes").alias("n_bytes"), F.first("mins").alias("mins")
    ).write.parquet(f"{work}/classes")
    classes = spark.read.parquet(f"{work}/classes")
    candidate_nodes(classes.select("vertex", "n_bytes", "mins"), work).write.parquet(f"{work}/nodes")
    nodes = spark.read.parquet(f"{work}/nodes")

    def with_texts(vertices: DataFrame) -> DataFrame:
        wanted = vertices.join(classes.select("vertex", "text_key"), "vertex")
        return (
            docs.select(vertex_of("doc_id", "text").alias("vertex"), F.xxhash64("text").alias("text_key"), "text")
            # The wanted rows grow with the corpus and must not be broadcast.
            .join(wanted.hint("merge"), ["vertex", "text_key"])
            .dropDuplicates(["vertex", "text_key"])
        )

    texts = with_texts(nodes.groupBy("vertex").agg(F.collect_list("node").alias("nodes")))
    links = confirmed_links(texts.select(F.explode("nodes").alias("node"), "vertex", "text"))
    # Rows that share an id, or a set, are linked without comparison.
    same = signed.where("set_key is not null").join(classes.select("set_key", F.col("vertex").alias("of")), "set_key")
    groups = components(links.union(same.where("vertex != of").select("vertex", "of").distinct()))
    component = F.coalesce("component", "vertex")
    crowd = nodes.where("crowded").select("vertex").distinct()
    if not crowd.isEmpty():
        teams = crowd.join(groups.withColumnRenamed("node", "vertex"), "vertex", "left").select("vertex", component.alias("team"))
        groups = components(crowded_links(with_texts(teams), work).union(groups))
    return (
        signed.select("doc_id", "text_key", "n_shingles", "vertex")
        .join(groups.withColumnRenamed("node", "vertex"), "vertex", "left")
        .select(
            "doc_id",
            "vertex",
            "text_key",
            "n_shingles",
            F.when(component < NO_ID, component).alias("component_id"),
            (F.col("vertex") == component).alias("kept"),
        )
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with one row of each group."""
    kept = near_duplicates(docs.select("doc_id", "text")).where("kept").select("vertex", "text_key").distinct()
    rows = docs.select(F.struct("*").alias("row"), vertex_of("doc_id", "text").alias("vertex"), F.xxhash64("text").alias("text_key"))
    return rows.join(kept, ["vertex", "text_key"]).dropDuplicates(["vertex", "text_key"]).select("row.*")
