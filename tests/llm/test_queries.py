"""The queries over whole tables against plain Python statements of their results.

The tables are small and hold nulls, repeated texts, long and odd ones.  All
texts, credentials and licence lines are made up for these tests.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
import zlib

import pytest

from keystamp.llm import queries

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SECRETS = {
    "assign": (r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghij", k=r.randint(2, 9))) for _ in range(n))


def made_up_texts() -> list[str | None]:
    r = random.Random(17)
    pieces = [
        "token = 'abc123xyz'", "API_KEY:short", "apikey=" + "0f" * 15, "Secret\"  :  \"AKIA" + "Q7" * 10, "AKIA" + "B" * 15,
        "deadbeef" * 3, "deadbeef" * 3 + "g", "PASSWORD==" + "x" * 6, "password\n=longenough", "é☃\U0001f600", "Under the MIT-License",
        "APACHE License, Version 2.0", "cc by nc by nc", "CC BY-NC", "İ K", "under the mit license", "tokenToken:secret=abcdef",
        "\r\n\t", "\x0b\x0c", "　", "...", "0", "passwd='a-b_c/d+e'",
    ]
    texts = [r.choice(["", " ", "\n"]).join(r.choices(pieces, k=r.randint(1, 12))) for _ in range(150)]
    long = prose(1, 900)
    texts += [long, long, long.replace(long.split()[400], "other", 1), f"{prose(2, 50)} {long[700:2900]} {prose(3, 9)}"]
    # Strings of 399, 400 and 401 bytes that occur twice, between different bytes.
    for n, size in enumerate((399, 400, 401)):
        part = prose(10 + n, 200)[:size]
        texts += [f"<{part}>", f"({part})"]
    texts += ["ab" * 300, "é" * 401, None, "", " \t", prose(4, 20_000)]
    texts += [texts[0]] * 20
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", "aaabé"[i % 5] if i % 11 else None, 0) for i, t in texts.items()]
    spark.createDataFrame(rows, DOCS).repartition(5).write.parquet(f"{path}/documents.parquet")
    return path


def sha(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_secret_findings(spark, folder, texts):
    got = {r.doc_id: r for r in queries.secret_findings(spark, folder).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        found = [
            (m.start(), rank, f"{kind}:{m.start()}:{m.end()}")
            for rank, (kind, (pattern, group, least)) in enumerate(SECRETS.items())
            for m in re.finditer(pattern, text or "")
            if len(m[group]) >= least
        ]
        spans = [s for *_, s in sorted(found)]
        counts = [sum(s.startswith(kind) for s in spans) for kind in SECRETS]
        assert [got[i].n_assign, got[i].n_access, got[i].n_hex] == counts, text
        assert got[i].base_sha256 == sha(",".join(spans)) and set(spans) <= set(got[i].spans.split(","))


def test_repeated_bytes(spark, folder, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    starts: dict[bytes, int] = {}
    for t in data.values():
        for k in range(len(t) - 399):
            key = hashlib.blake2b(t[k : k + 400], digest_size=12).digest()
            starts[key] = starts.get(key, 0) + 1
    got = {r.doc_id: r for r in queries.repeated_bytes(spark, folder).collect()}
    assert got.keys() == data.keys()
    for i, t in data.items():
        gone = bytearray(len(t))
        for k in range(len(t) - 399):
            if starts[hashlib.blake2b(t[k : k + 400], digest_size=12).digest()] > 1:
                gone[k : k + 400] = b"\1" * 400
        runs = sum(value for value, _ in itertools.groupby(gone))
        kept = bytes(b for b, g in zip(t, gone) if not g)
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, got[i].kept_sha256) == (len(t), sum(gone), runs, sha(kept))
    at = {len(t) - 2: got[i].n_removed for i, t in data.items() if t[:1] == b"<"}
    assert at == {399: 0, 400: 400, 401: 401}


def test_license_labels(spark, folder, texts):
    got = {r.doc_id: r for r in queries.license_labels(spark, folder).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        r = got[i]
        assert (r.n_words, r.n_base) == (len(words), len(places)), text
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        labels = sorted({label for _, label in places})
        assert r.base_labels == ",".join(labels) and set(labels) <= set(r.labels.split(",")) | {""}
        assert r.labels == ",".join(sorted(set(r.labels.split(",")))) and 0 <= r.score <= 1


def test_source_mix(spark, folder, texts):
    rows = {r.doc_id: r.source for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts.items()}
    sources = sorted(set(rows.values()), key=lambda s: (s is None, s))
    total = {s: sum(size[i] for i in rows if rows[i] == s) for s in sources}
    weight = {s: k % 3 + 1 for k, s in enumerate(sources)}
    target, free, rest = {}, set(sources), sum(total.values())
    while free:
        share = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        above = {s for s in free if share[s] > 3 * total[s]}
        target |= {s: 3 * total[s] for s in above} if above else share
        rest -= sum(3 * total[s] for s in above)
        free = free - above if above else set()
    got = {r.doc_id: r for r in queries.source_mix(spark, folder).collect()}
    assert got.keys() == rows.keys()
    taken = dict.fromkeys(sources, 0)
    for i, r in got.items():
        assert (r["size"], r.source_size) == (size[i], total[rows[i]]) and math.isclose(r.target, target[rows[i]], rel_tol=1e-9)
        assert 0 <= r.taken <= 3 * r["size"]
        taken[rows[i]] += r.taken
    assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] + 1 for s in sources)
    again = {r.doc_id: r.taken for r in queries.source_mix(spark, folder).collect()}
    assert again == {i: r.taken for i, r in got.items()}


def test_near_duplicate_groups(spark, folder, texts):
    sets = {}
    for i, t in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in queries.near_duplicate_groups(spark, folder).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_token_index(spark, folder, texts):
    from tokenizers import Tokenizer

    tokenizer, start = Tokenizer.from_str(queries.vocabulary()), 0
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in queries.token_index(spark, folder).collect()}
    assert got.keys() == texts.keys()
    for i in sorted(texts):
        ids = [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        assert got[i] == (start, len(ids), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids))), texts[i]
        start += len(ids)


def test_nearest_vectors(spark, tmp_path):
    r = random.Random(6)
    vectors = {i: [r.choice([0.0, 0.25, -0.4, 0.9]) for _ in range(4)] for i in range(90)} | {100: None, 101: [None, 1.0], 120: [math.nan]}
    spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    single = {row.vec_id: row.embedding for row in spark.read.parquet(f"{tmp_path}/embeddings.parquet").collect()}
    whole = {i: [math.floor(64 * x) for x in v] for i, v in single.items() if i < 100}
    want = set()
    for q in range(0, 90, 20):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:20]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    found = queries.nearest_vectors(spark, str(tmp_path)).select("query_id", "rank", "vec_id", "score").collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want


def test_repeated_passages(spark, tmp_path):
    lines = [f"line {k} {prose(300 + k, 9)}" for k in range(12)]
    r = random.Random(8)
    texts = {i: "\n".join(r.choices([*lines, "short one", ""], k=r.randint(0, 6))) for i in range(60)} | {60: None}
    spark.createDataFrame([(i, t, None, None, 0) for i, t in texts.items()], DOCS).repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    seen: dict[str, int] = {}
    want = {}
    for i, text in texts.items():
        at = 0
        for line in (text or "").split("\n"):
            if line in seen:
                want.setdefault(i, []).append((at, at + len(line)))
            elif line in lines:
                seen[line] = i
            at += len(line) + 1
    got = {row.doc_id: row for row in queries.repeated_passages(spark, str(tmp_path)).collect()}
    # A line without a full stop takes its line end along.
    spans = {i: [(a, b - texts[i][a:b].endswith("\n")) for a, b in zip(row.starts, row.stops)] for i, row in got.items()}
    assert spans == want
    for i, row in got.items():
        assert row.n_removed == len(want[i]) and set(row.kept_in) == {seen[texts[i][a:b]] for a, b in want[i]}


def test_benchmark_leaks(spark, tmp_path):
    items = {k: prose(500 + k, 20 + 5 * k) for k in range(8)}
    docs, want = [], set()
    for i in range(64):
        words = items[i % 8].split()
        if i % 3 == 0:
            docs.append((i, prose(600 + i, 120), None, None, 0))
            continue
        for at in range(7, len(words), 11):  # fewer than a tenth of the words differ
            words[at] = f"new{i}"
        docs.append((i, f"{prose(600 + i, 50)} {' '.join(words)} {prose(700 + i, 50)}", None, None, 0))
        want.add((i, i % 8))
    spark.createDataFrame(docs, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(list(items.items()), "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = [(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, str(tmp_path)).collect()]
    assert sorted(got) == sorted(want)


def test_toxicity_scores(spark, tmp_path):
    r = random.Random(12)
    docs, labels = [], []
    for i in range(1500):
        toxic = r.random() < 0.25
        words = prose(i % 50, 40).split()
        if toxic:
            words[r.randrange(40)] = r.choice(["grimlo", "vasker"])  # made-up insults
        docs.append((i, " ".join(words), "en", "a", 0))
        labels.append((i, int(toxic)))
    docs += [(1500, None, None, None, None), (1501, "", "de", None, 0)]
    spark.createDataFrame(docs, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {row.doc_id: row for row in queries.toxicity_scores(spark, str(tmp_path)).collect()}
    assert sorted(got) == list(range(1502))
    for i, row in got.items():
        assert row.held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= 0.5)
    held = [(got[i].predicted, y) for i, y in labels if got[i].held_out]
    assert sum(a == b for a, b in held) >= 0.95 * len(held)
