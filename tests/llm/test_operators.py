"""Each operator on small rows with the odd cases in them, against plain Python.

All texts, secrets and licence lines are made up for these tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from keystamp.llm import contamination, licenses, mixing, near_duplicates, queries, repeated_lines, repeated_substrings
from keystamp.llm import secrets, suffixes, token_files, top_products, toxicity
from keystamp.llm.components import components

DOCS = "doc_id long, text string, lang string, source string, size string, row int"


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghij", k=r.randint(2, 9))) for _ in range(n))


LONG = prose(1, 300)
TEXTS = [
    (1, LONG, "en", "a"),
    (2, LONG, "en", "a"),
    (3, LONG.replace(LONG.split()[100], "other", 1), "en", "b"),
    (4, None, None, None),
    (5, "", "en", "b"),
    (6, " \t\n", "de", None),
    (7, "é Ünï ☃ \U0001f600 words. " + prose(2, 30), "fr", "a"),
    (8, prose(3, 120) + "\n" + LONG[200:900] + "\n" + prose(4, 50), "en", "c"),
    (None, prose(5, 60), None, "a"),
    (None, None, None, None),
    (9, "one two three", "en", "c"),
    (9, "one two three", "en", "c"),
    (10, prose(6, 30_000), "en", "b"),
]


@pytest.fixture(scope="module")
def docs(spark):
    # The last two columns clash with names that operators use themselves.
    return spark.createDataFrame([(*r, "x", 1) for r in TEXTS], DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_secrets_scan_each_text_once_and_join_back(spark, workdir):
    key = "AKIA" + "Z9" * 9  # made up
    texts = ["Token = 'abc'", f"é secret: {key} x", f"é secret: {key} x", None, "", "api_key==" + "0a" * 12, "PassWd:'hunter22'"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("blob", secrets.blob_of(F.col("text")))
    first = rows.where("doc_id < 2")
    for part in (first, rows, rows):
        secrets.update_ledger(part.select("blob", "text"), workdir)
    assert spark.read.parquet(f"{workdir}/scanned").count() == 5
    assert spark.read.parquet(f"{workdir}/findings").distinct().count() == spark.read.parquet(f"{workdir}/findings").count()
    found = {r.doc_id: r.s for r in secrets.findings_by_path(rows, workdir).select("doc_id", secrets.spans_text(F.col("found")).alias("s")).collect()}
    assert found[1] == found[2] == "assign:2:32,access:10:32"
    assert [found[i] for i in (0, 3, 4)] == ["", "", ""]
    assert found[5] == "assign:0:33,hex:9:33" and found[6] == "assign:0:16"


def test_licenses(spark, docs, none):
    texts = {
        1: "Released UNDER the MIT-License.",
        2: "cc by nc, cc-by-nc; Apache License, Version 2.0",
        3: "This work is licensed under the GNU General Public License, version 3.",
        4: "nothing of the kind, mit freundlichen Grüßen",
        5: None,
    }
    rows = spark.createDataFrame(list(texts.items()), "id long, text string")
    got = {r.id: r for r in licenses.detect_licenses(rows).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].labels) == (1, 1, 1, ["mit"])
    assert (got[2].n_words, got[2].n_base, got[2].first_word, got[2].last_word) == (11, 3, 0, 6)
    assert got[3].n_base == 0 and got[3].labels == ["gpl-3"] and got[3].first_word is None
    assert got[4].labels == [] == got[5].labels and got[5].n_words == 0 and got[5].score == 0
    assert licenses.detect_licenses(docs.withColumnRenamed("doc_id", "id")).count() == len(TEXTS)
    assert licenses.detect_licenses(none.withColumnRenamed("doc_id", "id")).count() == 0


def test_licenses_with_attached_versions(spark):
    texts = {
        "licensed under GPLv3": ["gpl-3"],
        "released under the GPLv2 license": ["gpl-2"],
        "Available under AGPLv3.": ["agpl-3"],
        "SPDX-License-Identifier: LGPL-2.1-or-later": ["lgpl-2.1"],
        "SPDX-License-Identifier: MPL-2.0": ["mpl-2"],
        "SPDX-License-Identifier: EPL-2.0": ["epl-2"],
        "SPDX-License-Identifier: CC0-1.0": ["cc0-1"],
        "under the Expat license": ["mit"],
        "under the mitigation license": [],
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = {r.id: r.labels for r in licenses.detect_licenses(rows).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())


def test_mix_meets_every_target(spark):
    r = random.Random(3)
    rows = [(i, r.choice(["a", "a", "a", "b", "c", None]), r.choice([0, 1, 5, 40, 9000])) for i in range(400)] + [(None, "a", 7)] * 50
    got = mixing.mix(spark.createDataFrame(rows, "id long, source string, size long")).collect()
    taken, targets = {}, {}
    for x in got:
        words = x.passes * x.size + x.part
        assert 0 <= words <= 3 * x.size
        taken[x.source] = taken.get(x.source, 0) + words
        targets[x.source] = x.target
    assert len(got) == len(rows)
    assert abs(sum(targets.values()) - sum(x[2] for x in rows)) < 1e-6 * sum(x[2] for x in rows)
    assert all(abs(taken[s] - targets[s]) <= 51 for s in targets)
    assert mixing.mix(spark.createDataFrame([], "id long, source string, size long")).count() == 0


def test_near_duplicates(docs, none):
    got = near_duplicates.near_duplicates(docs.select("doc_id", "text")).collect()
    groups = {r.doc_id: r.component_id for r in got if r.doc_id}
    assert len(got) == len(TEXTS)
    assert groups == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 9, 10: 10}
    assert {r.n_shingles for r in got if r.doc_id in (4, 5, 6)} == {0} and {r.n_shingles for r in got if r.doc_id == 9} == {1}
    assert near_duplicates.near_duplicates(none.select("doc_id", "text")).count() == 0
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 0, 1, 4, 5, 6, 7, 8, 9, 10]


def test_large_nodes_are_branched(docs, monkeypatch, spark):
    monkeypatch.setattr(near_duplicates, "SMALL", 4)
    monkeypatch.setattr(near_duplicates, "LARGE", 8)
    words = prose(9, 200).split()
    rows = [(i, " ".join(words[:i] + [f"new{i}"] + words[i + 1 :])) for i in range(1, 41)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in got.collect()} == {1}


def test_pairs_in_crowds_with_a_common_part(spark, monkeypatch):
    for name, value in (("SMALL", 4), ("LARGE", 8), ("DEPTH", 1)):
        monkeypatch.setattr(near_duplicates, name, value)
    common, texts = prose(40, 180), []
    for i in range(40):
        own = prose(100 + i, 36 + i % 13).split()
        texts.append(own)
        if i % 3 == 0:
            texts.append([*own[:15], "other", *own[16 : len(own) - i % 4]])
    texts += [prose(200 + i, 1 + i % 3).split() for i in range(14)]
    random.Random(12).shuffle(texts)
    texts = [f"{common} {' '.join(own)}" for own in texts]
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    want = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            want = [want[a] if x == want[b] else x for x in want] if want[a] < want[b] else [want[b] if x == want[a] else x for x in want]
    assert len(set(want)) == 41
    got = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(want))


def test_groups_of_few_long_texts_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "HEAVY", 20_000)
    sizes = []
    compare = near_duplicates.confirmed_links

    def watched(texts):
        sizes.extend(r.n for r in texts.groupBy("node").agg(F.sum(F.octet_length("text")).alias("n")).collect())
        return compare(texts)

    monkeypatch.setattr(near_duplicates, "confirmed_links", watched)
    words = prose(50, 900).split()
    # Neighbours are similar, the first and the last are not.
    rows = [(i, " ".join([f"new{k}" for k in range(12 * i)] + words[12 * i :])) for i in range(30)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0}
    assert max(sizes) < 60_000 < sum(len(t) for _, t in rows)


def test_components(spark):
    r = random.Random(4)
    links = [(r.randrange(300), r.randrange(300)) for _ in range(220)] + [(500 + i, 501 + i) for i in range(30)]
    root = {x: x for pair in links for x in pair}
    for _ in range(60):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = {x.node: x.component for x in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {x: c for x, c in root.items() if any(a != b and x in (a, b) for a, b in links)}


@pytest.mark.parametrize("most", [50_000, 1])
def test_repeated_substrings(docs, none, most):
    length = 60
    got = repeated_substrings.without_repeats(docs, length, 16, most).collect()
    texts = [(t or "").encode() for _, t, _, _ in TEXTS]
    count: dict[bytes, int] = {}
    for t in texts:
        for i in range(len(t) - length + 1):
            count[t[i : i + length]] = count.get(t[i : i + length], 0) + 1
    want = []
    for (doc_id, *_), t in zip(TEXTS, texts):
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - length + 1):
            if count[t[i : i + length]] > 1:
                gone[i : i + length] = True
        want.append((doc_id or 0, len(t), bytes(b for b, g in zip(t, gone) if not g)))
    assert sorted((r.doc_id or 0, r.n_bytes, bytes(r.kept)) for r in got) == sorted(want)
    assert repeated_substrings.without_repeats(none, length, 16).count() == 0


def test_suffix_sort():
    r = random.Random(5)
    base = bytes(r.choices(b"ab", k=300))
    strings = [base[: r.randrange(300)] + bytes(r.choices(b"ab\0", k=r.randrange(4))) for _ in range(400)] + [b"", b"", base, base]
    order = suffixes.sort_strings(strings)
    ordered = [strings[i] for i in order]
    assert sorted(order.tolist()) == list(range(len(strings))) and ordered == sorted(strings)
    shared = suffixes.neighbour_prefixes(strings, order, 400)
    assert shared[1:].tolist() == [len(os.path.commonprefix(p)) for p in itertools.pairwise(ordered)]


def test_repeated_lines(docs, none):
    removed = {r.doc_id: r for r in repeated_lines.removed_spans(docs).collect()}
    assert set(removed) == {2}
    assert {s.kept_in for s in removed[2].removed} == {1}
    line = "this line has eight words and stands twice."
    rows = docs.sparkSession.createDataFrame([(1, f"{line} Tail"), (2, f"Head.\n{line.upper()}\nrest {line}")], "doc_id long, text string")
    texts = {r.doc_id: r.text for r in repeated_lines.without_repeats(rows).collect()}
    assert texts == {1: f"{line} Tail", 2: f"Head.\n\nrest {line}"}
    assert repeated_lines.removed_spans(none).count() == 0


def test_repeated_lines_of_short_sentences(spark):
    line = "Read this first. Then go on. It is short. Good luck!"
    long = "This sentence alone has more than eight words in it."
    texts = {1: f"{line}\nOne.", 2: f"Two.\n{line}\n{line} \nEnd", 3: f"{long} {line}", 4: f"{long} {line}\nx", 5: f"Five. {long} So."}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.text, [tuple(k) for k in r.kept]) for r in repeated_lines.without_repeats(rows).collect()}
    assert {i: t for i, (t, _) in got.items()} == {1: texts[1], 2: "Two.\n\n \nEnd", 3: texts[3], 4: "\nx", 5: "Five. So."}
    assert all("".join(texts[i][a:b] for a, b in kept) == t for i, (t, kept) in got.items())


def test_benchmark_leaks(spark, docs, none):
    item = prose(20, 40).split()
    changed = " ".join("XX" if i % 9 == 8 else w for i, w in enumerate(item)).upper()
    rows = docs.select("doc_id", "text").union(spark.createDataFrame([(20, f"{prose(21, 80)} {changed}, {prose(22, 9)}"), (21, " ".join(item[:8]))], "doc_id long, text string"))
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(item)), (3, None), (4, "short one"), (None, "")], "item_id long, text string")
    got = contamination.find_leaks(rows, items).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(20, 1), (20, 2)]
    # The four words after the last substitution only make up for it.
    assert (got[0].n_words, got[0].first_word) == (32, 80)
    assert contamination.find_leaks(none, items).count() == 0
    clean = contamination.without_leaks(docs, items)
    assert clean.columns == docs.columns and clean.count() == len(TEXTS)


def test_leaks_of_items_with_replaced_words(spark):
    short, long = prose(30, 14).split(), prose(31, 150).split()
    replaced = lambda words, at: " ".join("other" if i in at else w for i, w in enumerate(words))
    around = lambda text: f"{prose(32, 90)} {text} {prose(33, 90)}"
    texts = [replaced(short, {3}), replaced(short, {3, 10}), replaced(short, {3, 7, 10}), replaced(long, set(range(4, 150, 5)))]
    # The last one shares a seed with its item at the start only.
    rows = spark.createDataFrame([(i, around(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(short)), (2, " ".join(long))], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.n_words, r.first_word, r.last_word) for r in contamination.find_leaks(rows, items).collect()}
    assert got == {(0, 1): (13, 90, 103), (1, 1): (12, 90, 103), (3, 2): (120, 90, 238)}


def test_token_files(spark, docs, none, workdir):
    from tokenizers import Tokenizer

    vocabulary = queries.vocabulary()
    tokenizer = Tokenizer.from_str(vocabulary)
    odd = ["a  b", "a \n b", "it's 12.5, ok!\n", "<|endoftext|> a b", " lead", "x. y.\nZ", "a b c d", "don't 'll"]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(odd, 100)), "doc_id long, text string"))
    token_files.write_token_files(rows, f"{workdir}/ids", vocabulary, 2)
    got = sorted(token_files.read_token_files(spark, f"{workdir}/ids").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in got), key=lambda i: (i is not None, i))
    assert [r.start for r in got] == [0, *itertools.accumulate(r.n_tokens for r in got[:-1])]
    texts = {i: t for i, t, *_ in TEXTS} | dict(enumerate(odd, 100))
    sums = {r.start: r.ids_crc32 for r in token_files.with_checksum(token_files.read_token_files(spark, f"{workdir}/ids")).collect()}
    for r in got:
        if r.doc_id is not None:
            assert r.ids == [*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2]
        assert sums[r.start] == zlib.crc32(np.array(r.ids, "<u4").tobytes())
    token_files.write_token_files(none, f"{workdir}/none", vocabulary, 2)
    assert token_files.read_token_files(spark, f"{workdir}/none").count() == 0


def test_top_products(spark):
    r = random.Random(8)
    rows = [(i, [r.choice([0.0, 0.5, -0.3, 1.0]) for _ in range(5)]) for i in range(120)]
    rows += [(200, None), (201, [1.0, None]), (202, [float("nan")]), (203, [float("inf")]), (204, []), (None, [1.0]), (0, rows[0][1]), (205, [1e12, 3e9])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = top_products.top_products(vectors.select("vec_id", top_products.scaled(F.col("embedding")).alias("weights")), F.col("vec_id") % 10 == 0, 7)
    whole = {i: [int(np.floor(64 * x)) for x in v] for i, v in rows if i is not None and i not in (200, 201, 202, 203)}
    want = set()
    for q in (i for i in whole if i % 10 == 0):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:7]
        want |= {(q, k, i, -s) for k, (s, i) in enumerate(best, 1)}
    assert {tuple(x) for x in got.collect()} == want


def test_toxicity_learns_marked_words(spark):
    r = random.Random(10)
    bad = ["grimlo", "vasker", "pulfen"]  # made-up insults
    rows, labels = [], []
    for i in range(900):
        words = prose(i % 40, 60).split() + [f"w{r.randrange(5000)}" for _ in range(40)]
        toxic = i % 5 == 0
        if toxic:
            words[r.randrange(100)] = r.choice(bad)
        rows.append((i, " ".join(words), "en"))
        labels.append((i, int(toxic)))
    texts = spark.createDataFrame([*rows, (1000, None, None), (1001, "", "en")], "doc_id long, text string, lang string")
    model = toxicity.fit(texts, spark.createDataFrame(labels[:700], "doc_id long, toxic int"))
    got = {x.doc_id: x.score for x in toxicity.score_texts(texts.select("doc_id", "text"), model).collect()}
    right = sum((got[i] >= 0.5) == bool(y) for i, y in labels[700:])
    assert right >= 195 and got[1000] == got[1001] < 0.5
    cuts, common = toxicity.language_thresholds(texts, spark.createDataFrame(labels[700:], "doc_id long, toxic int"), model)
    assert set(cuts) == {"en"} and 0 < common < 1
    assert hashlib.md5(model.tables.tobytes()).digest() == hashlib.md5(
        toxicity.fit(texts, spark.createDataFrame(labels[:700], "doc_id long, toxic int")).tables.tobytes()
    ).digest()


def test_thresholds_count_every_labelled_row(spark, monkeypatch):
    # Scores are given: 100 toxic rows, and 20,000 clean ones of which 200 score higher than half of the toxic.
    rows = [(i, 0.9 if i % 2 else 0.6, 1) for i in range(100)] + [(i, 0.7 if i % 100 == 0 else 0.1, 0) for i in range(100, 20_100)]
    texts = spark.createDataFrame([(i, str(s), "en" if i % 3 else None) for i, s, _ in rows], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    monkeypatch.setattr(toxicity, "score_texts", lambda docs, model: docs.select("doc_id", "lang", F.col("text").cast("double").alias("score")))
    cuts, common = toxicity.language_thresholds(texts, labels, None)
    assert cuts == {"en": pytest.approx(0.8)} and common == pytest.approx(0.8)


def test_thresholds_equal_those_of_sorted_scores():
    r = np.random.default_rng(3)
    toxic = r.random(3000) < 0.1
    scores = 1 / (1 + np.exp(-np.round(r.normal(np.where(toxic, 1, -2), 1), 1) - 0.005))
    bins = np.floor(toxicity.BINS * np.log(scores / (1 - scores)))
    cut = toxicity.best_cut(pd.DataFrame({"bin": bins, "n": 1, "n_toxic": toxic.astype(int), "low": scores, "high": scores}))
    f1 = lambda c: 2 * (toxic & (scores >= c)).sum() / ((scores >= c).sum() + toxic.sum())
    assert f1(cut) == max(f1(c) for c in scores)


def test_word_count_matches_its_pattern(docs):
    got = docs.select("text", mixing.word_count(F.col("text")).alias("n")).collect()
    assert all(r.n == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in got)


def test_short_benchmark_items_match_as_a_whole(spark):
    items = spark.createDataFrame([(1, "Where do otters sleep?"), (2, "Where do sea otters sleep?"), (3, "one two three four five six seven")], "item_id long, text string")
    texts = [
        (1, "They asked: where do sea otters sleep, and why"),
        (2, "where do sea lions sleep"),
        (3, "where do otters sleep"),  # too short to be told from ordinary text
        (4, "zero one two three four five six seven eight"),
        (5, "one two three four five six"),
        (6, None),
    ]
    leaks = contamination.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id, r.n_words, r.first_word) for r in leaks} == {(1, 2, 5, 2), (4, 3, 7, 1)}
