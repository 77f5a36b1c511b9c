"""Stateful processors for ``transformWithStateInPandas``.

:class:`EventTimeJoin` holds, enriches and expires per key in event time.
Each key's state is a :class:`~keystamp.streaming.machine.KeyMachine`: flags,
deadline, last arrival and best lookup, the held cores and the messages that
event time has not yet passed.  A key with few messages is one value.  Those of
a busy key lie outside it: held cores in a list that is only added to until their
release, and waiting messages in a map by time, of which a batch writes what
is new and reads what the watermark has passed.  So a batch's work follows its own
messages, not those that the key already holds.  One event-time timer per key
wakes it when the watermark passes its next pending message, its buffer's
deadline or its expiry.

The watermark trails by a batch.  Records that say up to when their batch is complete let
the machine go that far at once, so a backlog is applied as it is read and never written to state.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from keystamp.streaming.machine import CORE, LOOKUP, MESSAGE_DDL, META_DDL, META_FIELDS, PART_DDL, STATE_DDL, KeyMachine, Message
from keystamp.streaming.packs import unpacked

# Held cores, and waiting messages, that a key keeps in its own value.
MOST_INLINE = 256
# Span of time whose waiting messages lie together, in microseconds.
SLOT_US = 60_000_000
MOST_ROWS = 10_000  # of an output frame
# Messages of one key that a batch reads before it writes them to state.
MOST_READ = 1 << 18

OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("color", T.StringType()),
        T.StructField("can_dance", T.BooleanType()),
        T.StructField("current_serial", T.LongType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("release_ts", T.TimestampType()),
        T.StructField("matched", T.BooleanType()),
        T.StructField("from_history", T.BooleanType()),
    ]
)


def _plain(column: pd.Series) -> list:
    return [None if v is None or v is pd.NA or v != v else v for v in column.tolist()]


def messages_from_frame(pdf: pd.DataFrame) -> list[Message]:
    """Rows of the join input (``a_us, src, seq, kind, p_us, serial_number,
    color, can_dance, timestamp``) as machine messages; control rows are skipped."""
    out = []
    for a, src, seq, kind, p, serial, color, cd, ts in zip(
        pdf["a_us"], pdf["src"], pdf["seq"], pdf["kind"], pdf["p_us"], pdf["serial_number"],
        *(_plain(pdf[name]) for name in ("color", "can_dance", "timestamp")),
    ):
        if kind == "core":
            out.append(Message(int(a), int(src), int(seq), CORE, None, None, color, cd, ts))
        elif kind == "lookup":
            out.append(Message(int(a), int(src), int(seq), LOOKUP, int(p), int(serial), None, None, ts))
    return out


def messages_of(pdf: pd.DataFrame) -> Iterator[list[Message]]:
    """The messages of an input frame, which holds packs or plain records."""
    return unpacked(pdf) if "records" in pdf else iter([messages_from_frame(pdf)])


_INSTANT = pa.timestamp("us", "UTC")
RELEASED_TYPES = {
    "seq": pa.int64(),
    "id": pa.int64(),
    "arrival_ts": _INSTANT,
    "color": pa.string(),
    "can_dance": pa.bool_(),
    "current_serial": pa.int64(),
    "timestamp": pa.string(),
    "release_ts": _INSTANT,
    "matched": pa.bool_(),
    "from_history": pa.bool_(),
}


def arrow_frame(rows: list[tuple], types: dict[str, pa.DataType]) -> pd.DataFrame:
    """A frame of Arrow columns; instants are given in microseconds.

    Most keys have few rows, so a frame's fixed cost counts: Spark takes Arrow columns as they
    are, while it checks and converts others one by one."""
    columns = zip(types.items(), zip(*rows))
    return pd.DataFrame({name: pd.arrays.ArrowExtensionArray(pa.array(column, kind)) for (name, kind), column in columns}, copy=False)


def released_frame(key, released) -> pd.DataFrame:
    rows = [
        (r.seq, key, r.a, r.color, r.can_dance, r.serial, r.ts, r.release_sec * 1_000_000, r.matched, r.from_history)
        for r in released
    ]
    return arrow_frame(rows, RELEASED_TYPES)


def restore_parts(m: KeyMachine, parts: pd.DataFrame) -> None:
    """Add rows ``part, value`` of a key's saved state to its machine."""
    for part, text in zip(parts["part"], parts["value"]):
        value = json.loads(text)
        if part == "flags":
            flags = KeyMachine.restore(m.hold, m.ttl_us, [value.get(name) for name in META_FIELDS], [], [])
            m.started, m.first_seen, m.deadline, m.moved = flags.started, flags.first_seen, flags.deadline, flags.moved
            m.last_a, m.best = flags.last_a, flags.best
        elif part == "held":
            m.buffer.append(Message(**value))
        else:
            m.pending.append(Message(**value))


class HeldCores:
    """The cores of an open buffer: the latest, and those already in list state,
    which are read at the release only."""

    def __init__(self, latest: list[Message], stored: int, state):
        self.latest, self.stored, self.state = latest, stored, state

    def __len__(self) -> int:
        return self.stored + len(self.latest)

    def __iter__(self) -> Iterator[Message]:
        if self.stored:
            yield from (Message(*t) for t in self.state.get())
        yield from self.latest

    def append(self, core: Message) -> None:
        self.latest.append(core)

    def clear(self) -> None:
        if self.stored:
            self.state.clear()
        self.latest, self.stored = [], 0

    def store(self) -> None:
        if len(self.latest) > MOST_INLINE:
            self.state.appendList([c.as_tuple() for c in self.latest])
            self.latest, self.stored = [], len(self)


class WaitingMessages:
    """Messages that event time has not passed, in parts of map state by slot.

    A part with fewer than ``least`` messages goes on into later slots, so that a
    long backlog takes few reads and writes of state."""

    def __init__(self, slots: list, state, slot_us: int = SLOT_US, least: int = MOST_INLINE):
        self.slots = {slot: (parts, first) for slot, parts, first in slots}
        self.state, self.slot_us, self.least = state, slot_us, least

    def entries(self) -> list[tuple]:
        return [(slot, *entry) for slot, entry in self.slots.items()]

    def first(self) -> int | None:
        return min((first for _, first in self.slots.values()), default=None)

    def add(self, messages: list[Message]) -> None:
        """Write the messages in parts of their own; earlier parts are not read."""
        runs: list[list[Message]] = []
        for m in sorted(messages, key=lambda m: m.a):
            if not runs or len(runs[-1]) >= self.least and m.a // self.slot_us != runs[-1][-1].a // self.slot_us:
                runs.append([])
            runs[-1].append(m)
        for own in runs:
            first = own[0].a
            slot = first // self.slot_us
            parts, earlier = self.slots.get(slot, (0, first))
            self.state.updateValue((slot, parts), ([m.as_tuple() for m in own],))
            self.slots[slot] = parts + 1, min(first, earlier)

    def take_before(self, limit_us: int) -> Iterator[tuple[int, list[Message]]]:
        """Remove what begins before the limit, in order: (end, messages).  All messages
        before ``end`` have then been taken; those of a part may go beyond it."""
        order = sorted((first, slot) for slot, (_, first) in self.slots.items() if first < limit_us)
        for (_, slot), (end, _) in zip(order, [*order[1:], (limit_us, None)]):
            parts, _ = self.slots.pop(slot)
            messages = []
            for part in range(parts):
                messages.extend(Message(*t) for t in self.state.getValue((slot, part))[0])
                self.state.removeKey((slot, part))
            yield end, messages


class EventTimeJoin(StatefulProcessor):
    """Hold, enrich and expire in event time.

    Messages apply only once event time has passed them: the watermark, or the
    instant up to which the batch is complete.  So late rows that are still inside
    the allowance are placed in order; the watermark delay must cover the
    lateness the upstream stage lets through.
    """

    def __init__(self, hold_seconds: int, ttl_seconds: int, frame: Callable = released_frame):
        self.frame = frame  # makes an output frame of a key's released cores
        self.hold = int(hold_seconds)
        self.ttl_us = int(ttl_seconds) * 1_000_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("state", STATE_DDL)
        self.held = handle.getListState("held", MESSAGE_DDL)
        self.waiting = handle.getMapState("waiting", "slot BIGINT, part INT", PART_DDL)

    def _load(self, known: bool = False) -> tuple[KeyMachine, WaitingMessages, int | None]:
        """The key's state; ``known`` saves the question whether there is any."""
        v = self.state.get() if known or self.state.exists() else None
        if v is None:
            m = KeyMachine(self.hold, self.ttl_us)
            m.buffer = HeldCores([], 0, self.held)
            return m, WaitingMessages([], self.waiting), None
        m = KeyMachine.restore(self.hold, self.ttl_us, v[:10], v[11] or [], v[12] or [])
        m.buffer = HeldCores(m.buffer, v[13] or 0, self.held)
        return m, WaitingMessages(v[14] or [], self.waiting), v[10]

    def _save(self, m: KeyMachine, waiting: WaitingMessages, timer: int | None) -> None:
        wakes = [m.next_wakeup_ms(), None if waiting.first() is None else waiting.first() // 1000 + 1]
        wake = min((w for w in wakes if w is not None), default=None)
        if timer is not None and timer != wake:
            self.handle.deleteTimer(timer)
        if m.is_empty() and not waiting.slots:
            self.state.clear()
            return
        if wake is not None and wake != timer:
            self.handle.registerTimer(wake)
        m.buffer.store()
        if len(m.pending) > MOST_INLINE:
            waiting.add(m.pending)
            m.pending = []
        latest = [[x.as_tuple() for x in part] for part in (m.buffer.latest, m.pending)]
        self.state.update((*m.meta(), wake, *latest, m.buffer.stored, waiting.entries()))

    def _step(self, key, rows, timer_values, fired: int | None = None) -> Iterator[pd.DataFrame]:
        m, waiting, timer = self._load(known=fired is not None)
        read_whole, complete_us = True, -1
        for pdf in rows:
            if "complete_us" in pdf:
                complete_us = max(complete_us, int(pdf["complete_us"].to_numpy().max()))
            for messages in messages_of(pdf):
                m.pending.extend(messages)
                if len(m.pending) >= MOST_READ:
                    waiting.add(m.pending)
                    m.pending, read_whole = [], False
        if not read_whole:
            # The rest lies in order of time with the others, or each step below would sort it.
            waiting.add(m.pending)
            m.pending = []
        limit, released = max(timer_values.getCurrentWatermarkInMs() * 1000, complete_us), []
        if limit >= 0:
            for end, messages in waiting.take_before(limit):
                m.pending.extend(messages)
                released += m.advance(end)
                if len(released) >= MOST_ROWS:
                    yield self.frame(key[0], released)
                    released = []
            released += m.advance(limit)
            if released:
                yield self.frame(key[0], released)
        # A timer that has fired is gone and must not be deleted again.
        self._save(m, waiting, None if timer == fired else timer)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        if key[0] is None:
            for _ in rows:
                pass
            return iter([])
        return self._step(key, rows, timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        return self._step(key, [], timerValues, expiredTimerInfo.getExpiryTimeInMs())

    def handleInitialState(self, key, initialState, timerValues) -> None:
        """Start a key from lookups of the history, or from its rows of
        :func:`~keystamp.streaming.state_reader.whole_state`.  A key's rows may come in several frames."""
        m, waiting, timer = self._load()
        if "part" in initialState:
            restore_parts(m, initialState)
        else:
            m.pending.extend(messages_from_frame(initialState))
        self._save(m, waiting, timer)

    def close(self) -> None:
        pass


class WallClockJoin(StatefulProcessor):
    """The original job's clocks: a buffer is held for ``hold`` seconds of wall
    clock from the moment its first core (or the key's first lookup) is
    processed, while an epoch ends after ``ttl`` of event time without a
    message.  Messages apply in processing order, so late messages are
    handled like any other; results depend on the wall clock.

    When an epoch ends while cores are held, they leave with the lookup it
    knew.  Spark removes the state of a key that stays idle for the hold and
    the time to live of wall clock.
    """

    def __init__(self, hold_seconds: int, ttl_seconds: int, frame: Callable = released_frame):
        self.frame = frame  # makes an output frame of a key's released cores
        self.hold_ms = int(hold_seconds) * 1000
        self.ttl_us = int(ttl_seconds) * 1_000_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.meta = handle.getValueState("meta", f"{META_DDL}, parts INT", ttlDurationMs=self.hold_ms + self.ttl_us // 1000)
        self.held = handle.getMapState("held", "part INT", PART_DDL)

    def _load(self) -> tuple[KeyMachine, int]:
        meta = self.meta.get() if self.meta.exists() else None
        return KeyMachine.restore(0, self.ttl_us, meta, [], []), meta[10] if meta else 0

    def _save(self, m: KeyMachine, parts: int) -> None:
        """Add the latest cores to those held, which are not read before their release."""
        for at in range(0, len(m.buffer), MOST_ROWS):
            self.held.updateValue((parts,), ([c.as_tuple() for c in m.buffer[at : at + MOST_ROWS]],))
            parts += 1
        self.meta.update((*m.meta(), parts))

    def _release(self, key, m: KeyMachine, parts: int) -> Iterator[pd.DataFrame]:
        """Release all held cores, a part at a time."""
        deadline, latest = m.deadline, m.buffer
        for part in range(parts + 1):
            if part < parts:
                m.buffer = [Message(*t) for t in self.held.getValue((part,))[0]]
                self.held.removeKey((part,))
            else:
                m.buffer = latest
            out: list = []
            m.deadline = deadline
            m._release(out)
            if out:
                yield self.frame(key[0], out)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        msgs = []
        for pdf in rows:
            for messages in messages_of(pdf):
                msgs.extend(messages)
        return iter([]) if key[0] is None else self._step(key, msgs, timerValues)

    def _step(self, key, msgs: list[Message], timerValues) -> Iterator[pd.DataFrame]:
        msgs.sort(key=Message.order)
        m, parts = self._load()
        now = timerValues.getCurrentProcessingTimeInMs()
        had_timer = m.deadline is not None
        for msg in msgs:
            if m.started and msg.a - m.last_a >= self.ttl_us:
                if m.buffer or parts:
                    m.deadline = min(m.deadline, now // 1000)
                    yield from self._release(key, m, parts)
                    parts = 0
                m._expire()
            m.started = True
            if msg.kind == CORE:
                m.buffer.append(msg)
                if m.deadline is None:
                    m.deadline = (now + self.hold_ms) // 1000
            else:
                if not m.first_seen:
                    m.first_seen = True
                    if m.deadline is not None:
                        m.deadline = (now + self.hold_ms) // 1000
                        m.moved = True
                cand = (msg.payload, msg.a, msg.src, msg.seq, msg.serial)
                if m.best is None or cand[:4] > m.best[:4]:
                    m.best = cand
            m.last_a = msg.a if m.last_a is None else max(m.last_a, msg.a)
        if had_timer:
            for t in list(self.handle.listTimers()):
                self.handle.deleteTimer(t)
        if m.deadline is not None:
            self.handle.registerTimer(m.deadline * 1000)
        self._save(m, parts)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        m, parts = self._load()
        if parts:
            yield from self._release(key, m, parts)
        self._save(m, 0)

    def close(self) -> None:
        pass
