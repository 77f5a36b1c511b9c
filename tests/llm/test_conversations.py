"""Repair of conversations against a plain search over all edits.

All chat turns are made up for these tests."""

from __future__ import annotations

import hashlib
import heapq
import random

from keystamp.llm import conversations

ROWS = "conv_id long, turn long, role string, text string, cost int"
FOLLOWS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}


def least_repair(rows: list[tuple]) -> tuple:
    """Faults, cost, edits and digest of one conversation's rows (turn, role, text)."""
    rows = [(t, r or "", x or "") for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).hexdigest()))
    kinds, seen = [], set()
    for _, role, text in rows:
        end = text.rstrip(" \t\n")[-1:]
        kinds.append("blank" if not end else "again" if (role, text) in seen else "cut" if end not in ".!?" else "")
        seen.add((role, text))
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    heap, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, audit, i, state, lines = heapq.heappop(heap)
        if i == len(rows) and state in (0, 3):
            digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
            return gaps, kinds.count("blank"), kinds.count("again"), kinds.count("cut"), illegal, cost, audit, digest
        if (i, state) in done:
            continue
        done.add((i, state))
        ways = [(5, "I", i, role, role + ":") for role in ("user", "assistant")]
        if i < len(rows):
            _, own, text = rows[i]
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, state, lines))
            if kinds[i] in ("", "cut"):
                extra = 5 * (kinds[i] == "cut")
                ways.append((extra, "K", i + 1, own, f"{own}:{text}"))
                ways += [(extra + 1, "R", i + 1, role, f"{role}:{text}") for role in ("user", "assistant")]
        for more, way, to, role, line in ways:
            if (state, role[:1]) in FOLLOWS:
                heapq.heappush(heap, (cost + more, audit + way, to, FOLLOWS[state, role[:1]], (*lines, line)))


def test_repairs_equal_a_search_over_all_edits(spark):
    r = random.Random(3)
    texts = ["Yes.", "No!", "Why?", "half a sen", "", None, " \n", "So be it. "]
    role = lambda: r.choices(["user", "assistant", "system", None, "tool"], [8, 8, 2, 1, 1])[0]
    rows = [(c, r.choice([None, *range(9)]), role(), r.choice(texts) if r.random() < 0.4 else f"{r.random()}.") for c in range(60) for _ in range(r.randint(1, 9))]
    # One conversation holds most rows; no text of its second half ends a sentence.
    rows += [(99, t, role(), f"{t}" + "." * (t < 900)) for t in range(1800)]
    rows += [(100, 1, "user", "Hello.")] * 500 + [(None, 2, "user", "Hello.")]
    r.shuffle(rows)
    got = conversations.repair(spark.createDataFrame([(*row, 1) for row in rows], ROWS)).collect()
    by_id = {}
    for c, *row in rows:
        by_id.setdefault(c, []).append(tuple(row))
    assert {g.conv_id: tuple(g)[1:] for g in got} == {c: least_repair(own) for c, own in by_id.items()}


def test_conversations_cut_by_many_partitions(spark):
    r = random.Random(4)
    rows = [(c, t, r.choice(["user", "assistant"]), f"{t}" + r.choice([".", ""])) for c in (1, 2) for t in range(300)]
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "40"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = conversations.repair(spark.createDataFrame([(*row, 1) for row in rows], ROWS)).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {g.conv_id: tuple(g)[1:] for g in got} == {c: least_repair([x[1:] for x in rows if x[0] == c]) for c in (1, 2)}


def test_no_rows(spark):
    assert conversations.repair(spark.createDataFrame([], ROWS)).collect() == []
