"""The batch replay of the buffered join against the fixture of the original
job, the timing cases and the per-key state machine on random input."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from keystamp.config import JoinSettings
from keystamp.operators import buffered
from keystamp.streaming.machine import CORE, LOOKUP, KeyMachine, Message
from test_machine import CASES

EPOCH = datetime(1970, 1, 1)
KEYED = (
    "seq bigint, kind string, id bigint, arrival_ts timestamp, color string, can_dance boolean, "
    "current_serial bigint, serial_number bigint, timestamp string, payload_ts timestamp"
)


def at(seconds):
    return EPOCH + timedelta(microseconds=int(round(seconds * 1_000_000)))


def keyed_rows(spark, rows):
    """rows: (seq, kind, id, arrival seconds, color, payload seconds, serial)."""
    data = []
    for seq, kind, key, t, color, p, serial in rows:
        if kind == "core":
            data.append((seq, kind, key, at(t), color, True, 0, None, f"ts{seq}", None))
        else:
            data.append((seq, kind, key, at(t), None, None, None, serial, f"ts{seq}", at(p)))
    return spark.createDataFrame(data, KEYED)


def test_golden_fixture(spark):
    # The original job's eight messages; payload :27 is second 27 of a minute.
    rows = [
        (0, "core", 123, 0, "gold", None, None),
        (1, "lookup", 123, 0, None, 27, 321),
        (2, "core", 124, 4, "blue", None, None),
        (3, "lookup", 124, 4, None, 28, 422),
        (4, "core", 125, 6, "grey", None, None),
        (5, "core", 123, 6, "yellow", None, None),
        (6, "lookup", 125, 6, None, 29, 521),
        (7, "lookup", 123, 6, None, 29, 322),
    ]
    got = buffered.enrich_buffered(keyed_rows(spark, rows), JoinSettings(30, 2_592_000)).collect()
    assert sorted((r.id, r.color, r.current_serial, int(r.release_ts.timestamp())) for r in got) == [
        (123, "gold", 322, 30),
        (123, "yellow", 322, 30),
        (124, "blue", 422, 34),
        (125, "grey", 521, 36),
    ]


def test_timing_cases(spark):
    rows = []
    for k, name in enumerate(sorted(CASES)):
        for seq, e in enumerate(CASES[name][0]):
            if e[0] == "C":
                rows.append((k * 100 + seq, "core", k, e[1], "c", None, None))
            else:
                rows.append((k * 100 + seq, "lookup", k, e[1], None, e[2], e[3]))
    got = buffered.enrich_buffered(keyed_rows(spark, rows), JoinSettings(30, 2_592_000), "left").collect()
    by_key = {}
    for r in sorted(got, key=lambda r: r.seq):
        by_key.setdefault(r.id, []).append((int(r.release_ts.timestamp()), r.current_serial))
    for k, name in enumerate(sorted(CASES)):
        assert by_key.get(k, []) == CASES[name][1], name


def random_messages(rng, keys=4, n=120, span=400):
    rows = []
    for seq in range(n):
        key = rng.randrange(keys)
        t = rng.choice([rng.uniform(0, span), float(rng.randrange(span))])
        if rng.random() < 0.5:
            rows.append((seq, "core", key, t, f"c{seq}", None, None))
        else:
            rows.append((seq, "lookup", key, t, None, rng.randrange(5), rng.randrange(3)))
    return rows


def machine_result(rows, hold, ttl):
    """Brute force: the state machine per key over all messages."""
    out = {}
    keys = {r[2] for r in rows}
    for key in keys:
        m = KeyMachine(hold, ttl * 1_000_000)
        for seq, kind, k, t, color, p, serial in rows:
            if k != key:
                continue
            a = int(round(t * 1_000_000))
            if kind == "core":
                m.pending.append(Message(a, 1, seq, CORE, color=color))
            else:
                m.pending.append(Message(a, 1, seq, LOOKUP, p * 1_000_000, serial))
        for r in m.advance(10**18):
            out[r.seq] = (r.release_sec, r.serial)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_input_matches_state_machine(spark, seed):
    rng = random.Random(seed)
    rows = random_messages(rng)
    hold, ttl = 20, 60
    got = buffered.enrich_buffered(keyed_rows(spark, rows), JoinSettings(hold, ttl), "left").collect()
    assert {r.seq: (int(r.release_ts.timestamp()), r.current_serial) for r in got} == machine_result(rows, hold, ttl)


def test_hold_sweep_equals_separate_runs(spark):
    rows = random_messages(random.Random(7))
    keyed = keyed_rows(spark, rows)
    sweep = {r.hold_s: r for r in buffered.hold_sweep(keyed, [5, 20, 45], 100).collect()}
    for hold in (5, 20, 45):
        left = buffered.enrich_buffered(keyed, JoinSettings(hold, 100), "left")
        stats = left.agg(
            F.count("*").alias("n"),
            F.count_if("matched").alias("m"),
            F.avg(F.unix_micros("release_ts") - F.unix_micros("arrival_ts")).alias("d"),
        ).first()
        nbuf = buffered.hold_buffers(keyed, JoinSettings(hold, 100)).count()
        s = sweep[hold]
        assert (s.cores, s.matched, s.buffers) == (stats.n, stats.m, nbuf)
        assert s.avg_delay == pytest.approx(stats.d / 1e6, rel=1e-12)


def test_hold_sweep_walks_keys_once(spark, capsys):
    keyed = keyed_rows(spark, random_messages(random.Random(5)))
    buffered.hold_sweep(keyed, [5, 20], 100).explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1


def test_hold_buffers_and_moves(spark):
    # E3: the first lookup moves the deadline once; E4: a lookup before the core does not.
    rows = [
        (0, "core", 1, 0, "c", None, None),
        (1, "lookup", 1, 20, None, 1, 7),
        (2, "lookup", 1, 45, None, 2, 8),
        (3, "lookup", 2, 0, None, 1, 7),
        (4, "core", 2, 100, "c", None, None),
        (5, "core", 2, 101, "c", None, None),
    ]
    got = {r.id: r for r in buffered.hold_buffers(keyed_rows(spark, rows), JoinSettings(30, 1000)).collect()}
    assert (got[1].opened_seq, got[1].cores, got[1].moved, int(got[1].release_ts.timestamp())) == (0, 1, True, 50)
    assert (got[2].opened_seq, got[2].cores, got[2].moved, int(got[2].release_ts.timestamp())) == (4, 2, False, 130)


def test_key_state_matches_machine_snapshot(spark):
    rows = random_messages(random.Random(11), keys=5, n=150, span=300)
    cut = 200
    got = buffered.key_state(keyed_rows(spark, rows), JoinSettings(20, 60), F.lit(at(cut))).collect()
    expected = {}
    for key in {r[2] for r in rows}:
        m = KeyMachine(20, 60 * 1_000_000)
        for seq, kind, k, t, color, p, serial in rows:
            if k == key and t < cut:
                a = int(round(t * 1_000_000))
                m.pending.append(
                    Message(a, 1, seq, CORE) if kind == "core" else Message(a, 1, seq, LOOKUP, p * 1_000_000, serial)
                )
        snap = m.snapshot(cut * 1_000_000)
        if snap:
            expected[key] = snap
    assert {
        r.id: (r.pending_cores, r.has_lookup, r.best_serial, int(r.expires_at.replace(tzinfo=timezone.utc).timestamp() * 1e6))
        for r in got
    } == expected


def test_seed_counts_as_first_lookup_and_expires(spark):
    rows = [(1, "core", 1, 1000, "c", None, None), (2, "core", 2, 5000, "c", None, None)]
    seeds = spark.createDataFrame(
        [(1, 10, at(990), 3, at(1)), (2, 11, at(100), 4, at(1))],
        "id bigint, seq bigint, arrival_ts timestamp, serial_number bigint, payload_ts timestamp",
    )
    got = {
        r.id: r
        for r in buffered.enrich_buffered(keyed_rows(spark, rows), JoinSettings(30, 1000), "left", seeds=seeds).collect()
    }
    assert got[1].matched and got[1].from_history and got[1].current_serial == 3
    assert not got[2].matched
