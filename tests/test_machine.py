"""The per-key state machine on the original job's fixture and on timing cases."""

from __future__ import annotations

import pytest

from keystamp.streaming.machine import CORE, LOOKUP, KeyMachine, Message

HOLD = 30
TTL = 2_592_000
M = 1_000_000


def run(events, hold=HOLD, ttl=TTL, cut=None):
    """events: ('C', t) or ('L', t, payload, serial), with t in seconds."""
    m = KeyMachine(hold, ttl * M)
    for seq, e in enumerate(events):
        if e[0] == "C":
            m.pending.append(Message(int(round(e[1] * M)), 1, seq, CORE))
        else:
            m.pending.append(Message(int(round(e[1] * M)), 1, seq, LOOKUP, e[2] * M, e[3]))
    out = m.advance(cut if cut is not None else 10**18)
    return [(r.release_sec, r.serial) for r in sorted(out, key=lambda r: r.seq)]


CASES = {
    "E1": ([("C", 0), ("L", 10, 1, 7)], [(40, 7)]),
    "E2": ([("C", 0), ("L", 31, 1, 7), ("C", 40)], [(30, None), (70, 7)]),
    "E3": ([("C", 0), ("L", 20, 1, 7), ("L", 45, 2, 8), ("L", 55, 3, 9)], [(50, 8)]),
    "E4": ([("L", 0, 1, 7), ("C", 100), ("L", 120, 2, 8), ("L", 140, 3, 9)], [(130, 8)]),
    "E5": ([("L", 0, 1, 7), ("C", 10), ("C", 35), ("C", 45)], [(40, 7), (40, 7), (75, 7)]),
    "E6": ([("L", 0, 9, 7), ("L", 1, 5, 8), ("C", 2)], [(32, 7)]),
    "E7": ([("L", 0, 5, 7), ("L", 1, 5, 8), ("C", 2)], [(32, 8)]),
    "E8": ([("L", 0, 1, 7), ("C", 2592001)], [(2592031, None)]),
    "E9": ([("L", 0, 1, 7), ("C", 2591900), ("C", 5183800)], [(2591930, 7), (5183830, 7)]),
    "E10": ([("L", 0, 1, 7), ("C", 10.9), ("L", 40, 2, 8)], [(40, 7)]),
    "E11": ([("L", 0, 1, 0)], []),
    "E12": ([("L", 0, 1, 0), ("C", 1), ("C", 1)], [(31, 0), (31, 0)]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_timing_cases(name):
    events, expected = CASES[name]
    assert run(events) == expected


def test_golden_fixture():
    # The original job's eight messages over three keys (arrival in seconds).
    msgs = {
        123: [("C", 0, "gold"), ("L", 0, 27, 321), ("C", 6, "yellow"), ("L", 6, 29, 322)],
        124: [("C", 4, "blue"), ("L", 4, 28, 422)],
        125: [("C", 6, "grey"), ("L", 6, 29, 521)],
    }
    got = {}
    for key, events in msgs.items():
        m = KeyMachine(HOLD, TTL * M)
        for seq, e in enumerate(events):
            if e[0] == "C":
                m.pending.append(Message(e[1] * M, 1, seq, CORE, color=e[2]))
            else:
                m.pending.append(Message(e[1] * M, 1, seq, LOOKUP, e[2] * M, e[3]))
        for r in m.advance(10**18):
            got[(key, r.color)] = (r.serial, r.release_sec)
    assert got == {
        (123, "gold"): (322, 30),
        (123, "yellow"): (322, 30),
        (124, "blue"): (422, 34),
        (125, "grey"): (521, 36),
    }


def test_result_does_not_depend_on_cuts():
    events = [("L", 0, 1, 7), ("C", 10), ("C", 35), ("L", 36, 2, 9), ("C", 45), ("C", 200)]
    whole = run(events)
    m = KeyMachine(HOLD, TTL * M)
    out = []
    for seq, e in enumerate(events):
        kind = CORE if e[0] == "C" else LOOKUP
        extra = (e[2] * M, e[3]) if kind == LOOKUP else (None, None)
        m.pending.append(Message(e[1] * M, 1, seq, kind, *extra))
        out += m.advance(e[1] * M - 5 * M)
    out += m.advance(10**18)
    assert [(r.release_sec, r.serial) for r in sorted(out, key=lambda r: r.seq)] == whole


def test_snapshot_and_wakeup():
    m = KeyMachine(HOLD, TTL * M)
    m.pending.append(Message(100 * M, 1, 1, CORE))
    assert m.next_wakeup_ms() == 100 * 1000 + 1
    snap = m.snapshot(110 * M)
    assert snap == (1, False, None, 100 * M + TTL * M)
    assert m.next_wakeup_ms() == 130 * 1000
    m.pending.append(Message(120 * M, 1, 2, LOOKUP, 5, 42))
    assert m.snapshot(125 * M) == (1, True, 42, 120 * M + TTL * M)
    assert m.deadline == 150
