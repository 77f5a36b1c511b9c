"""Busy keys walked in spans, against the walk in one piece, on random messages."""

from __future__ import annotations

import random

import pytest

from keystamp.config import JoinSettings
from keystamp.operators import buffered
from keystamp.operators.busy_keys import spread_walk

MESSAGES = "id long, kind string, seq long, src int, a long, payload long, serial_number long, sec long"


@pytest.mark.parametrize("seed, hold, ttl, gap", [(1, 30, 400, 12), (2, 5, 40, 9), (3, 90, 100, 25), (4, 30, 3000, 2)])
def test_spans_equal_one_walk(spark, seed, hold, ttl, gap):
    r = random.Random(seed)
    rows, seq = [], 0
    for key in (1, 2, 3, 4):
        a = r.randrange(10**9)
        for _ in range(700 if key in (1, 2) else 20):
            a += r.choice([0, 1, r.randrange(gap * 2_000_000), r.randrange(gap * 2_000_000), *[ttl * 1_000_000] * (r.random() < 0.05)])
            lookup = r.random() < 0.15
            seq += 1
            rows.append((key, "lookup" if lookup else "core", seq, 1, a, r.randrange(10**9) if lookup else None, seq if lookup else None, a // 10**6))
    slots = buffered.slots(spark.createDataFrame(rows, MESSAGES))
    settings = JoinSettings(hold, ttl)
    want = buffered.walk(slots, settings).collect()
    got = spread_walk(slots, settings, most_seconds=64).collect()
    order = lambda row: tuple((v is None, v) for v in row)
    assert sorted(got, key=order) == sorted(want, key=order)
