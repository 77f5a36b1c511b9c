"""The draw by resemblance against plain Python.  All texts are made up."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

from keystamp.llm import resampling

DOCS = "doc_id long, text string, score int, part string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def buckets(text: str | None) -> list[int]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [zlib.crc32(" ".join(words[i : i + k]).encode()) % 10000 for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def test_draw_equals_plain_python(spark):
    texts = [f"Été {i % 7} über-word_{i % 5}, NUL\0and tab\t{i} " * (i % 9) for i in range(200)] + [None, "", "-- ?!", "one", "one two"]
    texts += ["same text for all of these here"] * 30
    target = ["über word 3 and some more", None, "one two three"]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    own, wanted = Counter(), Counter()
    for t in texts:
        own.update(buckets(t))
    for t in target:
        wanted.update(buckets(t))
    all_own, all_wanted = own.total() + 10000, wanted.total() + 10000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * all_own / ((own[b] + 1) * all_wanted)))
    expected = {}
    for i, t in enumerate(texts):
        weight = sum(map(gain, buckets(t)))
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = [len(buckets(t)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    fit = sorted((i for i, t in enumerate(texts) if len(WORD.findall(t or "")) >= 7), key=lambda i: (-expected[i][2], i))
    for rank, i in enumerate(fit[: 20 * len(fit) // 100], 1):
        expected[i][3] = rank
    targets = spark.createDataFrame([(t,) for t in target], "text string")
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    for stretch in (resampling.STRETCH, 10):  # also cut texts into short stretches
        got = resampling_with(stretch, docs, targets)
        assert got == expected


def resampling_with(stretch: int, docs, targets) -> dict[int, list]:
    before, resampling.STRETCH = resampling.STRETCH, stretch
    try:
        found = resampling.resample(docs, targets, 20, 7).collect()
    finally:
        resampling.STRETCH = before
    return {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found}


def test_empty_tables_and_repeated_rows(spark):
    none = spark.createDataFrame([], DOCS)
    some = spark.createDataFrame([(None, "a b c", 1, "x"), (1, "a b c", 1, "x"), (1, "a b c", 1, "x")], DOCS)
    assert resampling.resample(none, some.select("text"), 50, 1).collect() == []
    got = resampling.resample(some, none.select("text"), 100, 1).collect()
    assert sorted(r["rank"] for r in got) == [1, 2, 3] and len({r.weight for r in got}) == 1
