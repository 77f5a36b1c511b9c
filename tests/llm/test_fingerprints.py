"""Fingerprints against the similarity of full shingle sets.  Texts are made up."""

from __future__ import annotations

import random

import numpy as np

from keystamp.llm import fingerprints

PAIRS = "id int, a string, b string, bins string"


def shingles(text: str) -> set[tuple]:
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def test_likeness_estimates_the_similarity_of_shingle_sets(spark):
    r = random.Random(5)
    pairs = []
    for i in range(300):
        words = [str(r.randrange(10**6)) for _ in range(r.choice([8, 40, 400, 4000]))]
        start = r.randrange(len(words))
        pairs.append((i, " ".join(words), " ".join(words[start:] + [str(r.random()) for _ in range(r.randrange(len(words)))]), "x"))
    got = signed(spark, pairs)
    true = np.array([len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b)) for _, a, b, _ in pairs])
    error = np.array([row.near for row in got]) - true
    long = np.array([len(shingles(a)) > 100 for _, a, _, _ in pairs])
    assert abs(error[long].mean()) < 0.01 and error[long].std() < 0.04
    assert abs(error.mean()) < 0.02


def signed(spark, pairs: list[tuple]) -> list:
    rows = fingerprints.with_fingerprint(spark.createDataFrame(pairs, PAIRS), "a", "of_a")
    rows = fingerprints.with_fingerprint(rows, "b", "of_b")
    return fingerprints.with_likeness(rows, "of_a", "of_b", "near").orderBy("id").collect()


def test_odd_texts(spark):
    long = "word " * 300_000 + "end"
    pairs = [(0, None, "", "x"), (1, "", " \n", "x"), (2, "", "one", "x"), (3, "one two", "ONE  two\n", "x"), (4, long, long, "x"), (5, "one", "two", "x")]
    got = signed(spark, pairs)
    assert all(len(r.of_a) == fingerprints.BINS * fingerprints.BITS // 8 for r in got)
    assert [r.near for r in got[:2]] == [1, 1] and got[2].near < 0.2 and got[5].near < 0.2
    assert got[3].near == got[4].near == 1 and got[3].of_a == got[3].of_b
    assert fingerprints.with_fingerprint(spark.createDataFrame([], PAIRS), "a", "of_a").collect() == []
    rows = fingerprints.with_fingerprint(spark.createDataFrame(pairs, PAIRS), "a", "of_a").selectExpr("of_a", "cast(null as binary) none")
    assert {r.near for r in fingerprints.with_likeness(rows, "of_a", "none", "near").collect()} == {None}
