"""Lookup operators, bucketed scans, epochs and sketches against brute force."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from keystamp.operators import approx, epochs, lookups, scan

T0 = datetime(2026, 1, 5)
LOOKUPS = "seq bigint, id bigint, arrival_ts timestamp, payload_ts timestamp, serial_number bigint, timestamp string"


@pytest.fixture(scope="module")
def lookup_rows():
    rng = random.Random(5)
    rows = []
    for seq in range(300):
        key = rng.choice([1, 1, 1, 2, 3])  # key 1 is hot
        a = T0 + timedelta(minutes=rng.randrange(600))
        p = a - timedelta(minutes=rng.choice([0, 0, 5, 30, 200]))
        rows.append((seq, key, a, p, rng.randrange(4), "t"))
    return rows


@pytest.fixture(scope="module")
def lookup_df(spark, lookup_rows):
    return spark.createDataFrame(lookup_rows, LOOKUPS)


def order_key(r):
    return (r[3], r[2], r[0])


def test_latest_lookup(lookup_df, lookup_rows):
    got = {r.id: r.seq for r in lookups.latest_lookup(lookup_df).collect()}
    best = {}
    for r in lookup_rows:
        if r[1] not in best or order_key(r) > order_key(best[r[1]]):
            best[r[1]] = r
    assert got == {k: v[0] for k, v in best.items()}


def test_ranks(lookup_df, lookup_rows):
    got = {r.seq: r.rank for r in lookups.rank_lookups(lookup_df).collect()}
    expected = {}
    for key in {r[1] for r in lookup_rows}:
        for i, r in enumerate(sorted((r for r in lookup_rows if r[1] == key), key=order_key), 1):
            expected[r[0]] = i
    assert got == expected


def test_serial_runs(lookup_df, lookup_rows):
    got = sorted(
        (r.id, r.run, r.serial_number, r.valid_from, r.valid_to, r.lookups) for r in lookups.serial_runs(lookup_df).collect()
    )
    expected = []
    for key in sorted({r[1] for r in lookup_rows}):
        runs = []
        for r in sorted((r for r in lookup_rows if r[1] == key), key=order_key):
            if runs and runs[-1][0] == r[4]:
                runs[-1][2] += 1
            else:
                runs.append([r[4], r[3], 1])
        for i, (serial, start, n) in enumerate(runs):
            nxt = runs[i + 1][1] if i + 1 < len(runs) else None
            expected.append((key, i + 1, serial, start, nxt, n))
    assert got == sorted(expected)


def test_stale_and_tied_lookups(lookup_df, lookup_rows):
    got = {r.seq: r.newer_payload_ts for r in lookups.stale_lookups(lookup_df).collect()}
    expected = {}
    for key in {r[1] for r in lookup_rows}:
        top = None
        for r in sorted((r for r in lookup_rows if r[1] == key), key=lambda r: (r[2], r[0])):
            if top is not None and r[3] < top:
                expected[r[0]] = top
            top = r[3] if top is None else max(top, r[3])
    assert got == expected
    tied = {(r.id, r.payload_ts): (r.lookups, r.distinct_serials, r.winning_serial) for r in lookups.tied_instants(lookup_df).collect()}
    groups = defaultdict(list)
    for r in lookup_rows:
        groups[(r[1], r[3])].append(r)
    exp_tied = {
        k: (len(v), len({r[4] for r in v}), max(v, key=lambda r: (r[2], r[0]))[4])
        for k, v in groups.items()
        if len({r[4] for r in v}) >= 2
    }
    assert tied == exp_tied


def test_global_prior_max_small_blocks(spark):
    rng = random.Random(9)
    rows = [(i, rng.randrange(1000)) for i in range(500)]
    df = spark.createDataFrame(rows, "seq bigint, v bigint")
    got = {r.seq: r.m for r in scan.global_prior_max(df, "seq", "v", "m", block_rows=37).collect()}
    top = None
    for seq, v in rows:
        assert got[seq] == top
        top = v if top is None else max(top, v)


def test_blocks_do_not_grow_with_the_table(spark):
    # Sizes for every table beyond a few million rows.
    for last in (1 << 34, 1 << 40):
        assert scan.block_size(spark.createDataFrame([(0,), (last,)], "seq bigint"), "seq") == 262_144


def test_epochs_and_live_keys(spark):
    day = 86_400
    ttl = 3 * day
    msgs = [(1, 0), (1, 2 * day), (1, 6 * day), (2, day + 5), (2, 4 * day), (2, 7 * day), (3, 9 * day)]
    rows = [(i, "core", k, T0 + timedelta(seconds=s)) for i, (k, s) in enumerate(msgs)]
    keyed = spark.createDataFrame(rows, "seq bigint, kind string, id bigint, arrival_ts timestamp")
    ep = epochs.key_epochs(keyed, ttl)
    got = sorted((r.id, r.epoch, r.first_ts, r.last_ts, r.cores) for r in ep.collect())
    assert got == [
        (1, 1, T0, T0 + timedelta(days=2), 2),
        (1, 2, T0 + timedelta(days=6), T0 + timedelta(days=6), 1),
        (2, 1, T0 + timedelta(seconds=day + 5), T0 + timedelta(days=4), 2),
        (2, 2, T0 + timedelta(days=7), T0 + timedelta(days=7), 1),
        (3, 1, T0 + timedelta(days=9), T0 + timedelta(days=9), 1),
    ]
    live = {r.day: (r.live_keys, r.new_keys) for r in epochs.live_keys_by_day(keyed, ep).collect()}
    for d in range(10):
        end = T0 + timedelta(days=d + 1)
        alive = {r.id for r in ep.collect() if r.first_ts < end < r.expires_at}
        assert live[(T0 + timedelta(days=d)).date()][0] == len(alive)
    assert sum(v[1] for v in live.values()) == 3


def test_heavy_keys_bounds(spark):
    rng = random.Random(1)
    ids = [1] * 3000 + [2] * 400 + [3] * 90 + [rng.randrange(10, 5000) for _ in range(6510)]
    rng.shuffle(ids)
    df = spark.createDataFrame([(i,) for i in ids], "id bigint").repartition(8)
    counts = Counter(ids)
    n = len(ids)
    got = {r.id: r.records for r in approx.heavy_keys(df, "id", 0.01, k=50).collect()}
    for key, c in counts.items():
        if c >= 0.01 * n:
            assert key in got
        if c < 0.005 * n:
            assert key not in got
    for key, est in got.items():
        assert counts[key] - n / 51 <= est <= counts[key]


def test_exact_lower_median(spark):
    rng = random.Random(2)
    rows = [("a", rng.randrange(-10**9, 10**12)) for _ in range(1001)] + [("b", rng.randrange(50)) for _ in range(10)]
    df = spark.createDataFrame(rows, "g string, v bigint")
    ranks = spark.createDataFrame([("a", 501), ("b", 5)], "g string, k bigint")
    got = {r.g: r.v for r in approx.lower_rank_values(df, "g", "v", ranks, bins=16).collect()}
    for g, k in (("a", 501), ("b", 5)):
        vals = sorted(v for gg, v in rows if gg == g)
        assert got[g] == vals[k - 1]
    assert math.ceil(1001 / 2) == 501
