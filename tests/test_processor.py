"""The event-time join's use of its state, with stand-ins for Spark's state variables."""

from __future__ import annotations

import pandas as pd

from keystamp.streaming import processor
from keystamp.streaming.processor import EventTimeJoin, WallClockJoin

M = 1_000_000


class Variable:
    """Value, list and map state in one; counts the messages that pass through."""

    def __init__(self, counts: list[int]):
        self.counts, self.data = counts, None

    def _count(self, value):
        self.counts[-1] += sum(len(x) for x in value or () if isinstance(x, list))
        return value

    def exists(self):
        return self.data is not None

    def get(self):
        return iter(self._count([self.data])[0]) if isinstance(self.data, list) else self._count(self.data)

    def update(self, value):
        self.data = self._count(value)

    def clear(self):
        self.data = None

    def appendList(self, values):
        self.data = (self.data or []) + self._count([values])[0]

    def updateValue(self, key, value):
        self.data = (self.data or {}) | {key: self._count(value)}

    def getValue(self, key):
        return self._count(self.data[key])

    def removeKey(self, key):
        del self.data[key]


class Handle:
    def __init__(self):
        self.counts, self.timers = [0], set()

    def getValueState(self, name, schema, ttlDurationMs=None):
        return Variable(self.counts)

    getListState = getValueState

    def getMapState(self, name, key, value):
        return Variable(self.counts)

    def registerTimer(self, at):
        self.timers.add(at)

    def listTimers(self):
        return iter(self.timers)

    def deleteTimer(self, at):
        self.timers.remove(at)


class Clock:
    def __init__(self, ms):
        self.ms = ms

    def getCurrentWatermarkInMs(self):
        return self.ms

    getCurrentProcessingTimeInMs = getCurrentWatermarkInMs


def feed(first: int, seconds: int, per_second: int) -> pd.DataFrame:
    a = [(first + i // per_second) * M for i in range(seconds * per_second)]
    rows = {"a_us": a, "src": 1, "seq": range(first * per_second, first * per_second + len(a)), "kind": "core", "p_us": None}
    return pd.DataFrame(rows | {"serial_number": None, "color": "x", "can_dance": True, "timestamp": "x"})


def test_work_of_a_batch_does_not_grow_with_what_the_key_holds():
    join, handle, out = EventTimeJoin(1200, 86_400), Handle(), 0
    join.init(handle)
    lateness, per_second = 3000, 20
    for at in range(1000, 9000, 20):  # a batch for every 20 seconds
        handle.counts.append(0)
        clock = Clock((at - lateness) * 1000 if at - lateness > 1000 else -1)
        for timer in sorted(t for t in handle.timers if t <= clock.ms):
            handle.timers.discard(timer)
            out += sum(len(f) for f in join.handleExpiredTimer((1,), clock, type("Info", (), {"getExpiryTimeInMs": lambda self: timer})()))
        out += sum(len(f) for f in join.handleInputRows((1,), iter([feed(at, 20, per_second)]), clock))
    new = 20 * per_second
    # A key holds up to 84,000 messages here.  Each is written and read a few times; releases are seldom.
    assert sorted(handle.counts)[int(0.97 * len(handle.counts))] < 12 * new
    for frame in join.handleExpiredTimer((1,), Clock(10**8), type("Info", (), {"getExpiryTimeInMs": lambda self: -1})()):
        out += len(frame)
    assert out == 8000 * per_second
    assert processor.MOST_INLINE < new


def test_a_long_backlog_takes_few_parts_of_state():
    join, handle = EventTimeJoin(30, 30 * 86_400), Handle()
    join.init(handle)
    frame = feed(0, 6000, 1)
    frame["a_us"] *= 60  # one message in a minute, and a later batch between them
    later = frame.iloc[1000:2000].assign(a_us=lambda f: f["a_us"] + 20 * M, seq=lambda f: f["seq"] + 6000)
    for rows in (frame.sample(frac=1, random_state=1), later):
        assert not list(join.handleInputRows((1,), iter([rows]), Clock(-1)))
    assert len(join.waiting.data) <= 7000 / processor.MOST_INLINE + 2
    info = type("Info", (), {"getExpiryTimeInMs": lambda self: -1})()
    out = pd.concat(join.handleExpiredTimer((1,), Clock(10**9), info))
    assert len(out) == 7000 and not join.waiting.data
    # Each buffer holds the cores of its 30 seconds, and those only.
    waited = out["release_ts"] - out["arrival_ts"]
    assert waited.max() == pd.Timedelta(seconds=30) and waited.min() == pd.Timedelta(seconds=10)


def test_a_complete_backlog_leaves_in_its_own_batch():
    join, handle = EventTimeJoin(30, 86_400), Handle()
    join.init(handle)
    backlog = feed(0, 6000, 1).assign(complete_us=5000 * M)
    out = pd.concat(join.handleInputRows((1,), iter([backlog.iloc[3000:], backlog.iloc[:3000]]), Clock(0)))
    # What may still get earlier company waits, and the buffer open at that instant.
    assert sorted(out["seq"]) == list(range(4980))
    assert sum(len(part) for part, in join.waiting.data.values()) == 1000
    # The watermark, which trails, changes nothing.
    assert not list(join.handleInputRows((1,), iter([]), Clock(4_999_000)))


def test_a_busy_key_is_written_to_state_while_its_batch_is_read(monkeypatch):
    monkeypatch.setattr(processor, "MOST_READ", 1000)
    join, handle, written = EventTimeJoin(30, 30 * 86_400), Handle(), []
    join.init(handle)
    shuffled = feed(0, 5000, 1).sample(frac=1, random_state=1)

    def frames():
        for at in range(0, 5000, 500):
            written.append(sum(len(part) for part, in (join.waiting.data or {}).values()))
            yield shuffled.iloc[at : at + 500]

    assert not list(join.handleInputRows((1,), frames(), Clock(-1)))
    assert written == [at // 1000 * 1000 for at in range(0, 5000, 500)]
    info = type("Info", (), {"getExpiryTimeInMs": lambda self: -1})()
    out = pd.concat(join.handleExpiredTimer((1,), Clock(10**9), info))
    assert sorted(out["seq"]) == list(range(5000)) and not join.waiting.data
    assert set(out["release_ts"].astype("datetime64[ns, UTC]").dt.second) == {0, 30}


def test_spark_takes_the_columns_of_a_released_frame_as_they_are():
    core = processor.Message(5 * M, 1, 1, processor.CORE, color="x", ts="x")
    machine = processor.KeyMachine(30, 86_400 * M, pending=[core])
    frame = processor.released_frame(1, machine.advance(100 * M))
    assert all(isinstance(kind, pd.ArrowDtype) for kind in frame.dtypes)
    assert frame["release_ts"][0] == pd.Timestamp(35, unit="s", tz="UTC")
    assert frame["can_dance"].isna().all() and not frame["matched"][0]


def test_wall_clock_batches_do_not_read_the_cores_that_a_key_holds():
    join, handle = WallClockJoin(30, 30 * 86_400), Handle()
    join.init(handle)
    for at in range(20):
        handle.counts.append(0)
        assert not list(join.handleInputRows((1,), iter([feed(at * 100, 100, 10)]), Clock(1000 + at)))
    assert max(handle.counts) == 1000  # written once
    out = pd.concat(join.handleExpiredTimer((1,), Clock(31_000), None))
    assert sorted(out["seq"]) == list(range(20_000)) and not join.held.data
    assert set(out["release_ts"]) == {pd.Timestamp(31, unit="s", tz="UTC")}
