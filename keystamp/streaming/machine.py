"""The join rules for one key as a small state machine.

The live job keeps one machine per key in Spark's state store and feeds it the
messages of each micro-batch; the machine applies messages in
``(arrival, source, seq, kind)`` order only once event time has passed them,
so the result does not depend on how the input is cut into micro-batches.
It is plain Python over a handful of values per key and has no Spark
dependency, so the state reader can rebuild it from a checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass, field

_MICROS = 1_000_000
CORE = 0
LOOKUP = 1


@dataclass(slots=True)
class Message:
    a: int  # arrival, microseconds
    src: int  # 0 history seed, 1 feed
    seq: int
    kind: int  # CORE or LOOKUP
    payload: int | None = None  # lookup payload instant, microseconds
    serial: int | None = None
    color: str | None = None
    can_dance: bool | None = None
    ts: str | None = None

    def order(self):
        return (self.a, self.src, self.seq, self.kind)

    def as_tuple(self):
        return (self.a, self.src, self.seq, self.kind, self.payload, self.serial, self.color, self.can_dance, self.ts)


MESSAGE_DDL = (
    "a BIGINT, src INT, seq BIGINT, kind INT, payload BIGINT, serial BIGINT, "
    "color STRING, can_dance BOOLEAN, ts STRING"
)
META_DDL = (
    "started BOOLEAN, first_seen BOOLEAN, deadline BIGINT, moved BOOLEAN, last_a BIGINT, "
    "best_p BIGINT, best_a BIGINT, best_src INT, best_seq BIGINT, best_serial BIGINT"
)
META_FIELDS = [part.split()[0] for part in META_DDL.split(", ")]
# What every key has in one value: the flags above, the registered timer, the
# latest held cores and messages not yet applied.  Further ones lie outside:
# ``stored`` counts the cores, ``slots`` lists the spans of time with messages,
# each with its number of parts and its first arrival.
MESSAGE_STRUCT = (
    "STRUCT<a: BIGINT, src: INT, seq: BIGINT, kind: INT, payload: BIGINT, serial: BIGINT, "
    "color: STRING, can_dance: BOOLEAN, ts: STRING>"
)
SLOTS = "ARRAY<STRUCT<slot: BIGINT, parts: INT, first: BIGINT>>"
STATE_DDL = (
    f"{META_DDL}, timer BIGINT, buffer ARRAY<{MESSAGE_STRUCT}>, pending ARRAY<{MESSAGE_STRUCT}>, "
    f"stored BIGINT, slots {SLOTS}"
)
PART_DDL = f"messages ARRAY<{MESSAGE_STRUCT}>"


@dataclass(slots=True)
class Released:
    seq: int
    a: int
    color: str | None
    can_dance: bool | None
    ts: str | None
    serial: int | None
    release_sec: int
    matched: bool
    from_history: bool


@dataclass
class KeyMachine:
    hold: int
    ttl_us: int
    started: bool = False
    first_seen: bool = False
    deadline: int | None = None  # whole seconds
    moved: bool = False
    last_a: int | None = None
    best: tuple | None = None  # (payload, a, src, seq, serial)
    buffer: list = field(default_factory=list)  # held core Messages
    pending: list = field(default_factory=list)  # Messages not yet applied

    # -- persistence ------------------------------------------------------
    def meta(self):
        b = self.best or (None,) * 5
        return (self.started, self.first_seen, self.deadline, self.moved, self.last_a, *b)

    @classmethod
    def restore(cls, hold, ttl_us, meta, buffer, pending):
        m = cls(hold, ttl_us)
        if meta is not None:
            m.started, m.first_seen, m.deadline, m.moved, m.last_a = meta[:5]
            m.best = tuple(meta[5:10]) if meta[6] is not None else None
        m.buffer = [Message(*t) for t in buffer]
        m.pending = [Message(*t) for t in pending]
        return m

    def is_empty(self):
        return not self.started and not self.buffer and not self.pending

    # -- rules --------------------------------------------------------------
    def _release(self, out):
        best = self.best
        for c in self.buffer:
            out.append(
                Released(
                    c.seq,
                    c.a,
                    c.color,
                    c.can_dance,
                    c.ts,
                    best[4] if best else None,
                    self.deadline,
                    best is not None,
                    best is not None and best[2] == 0,
                )
            )
        self.buffer.clear()
        self.deadline = None
        self.moved = False

    def _expire(self):
        self.started = False
        self.first_seen = False
        self.best = None
        self.last_a = None

    def _apply(self, m: Message, out):
        if self.deadline is not None and m.a >= self.deadline * _MICROS:
            self._release(out)
        if self.started and m.a - self.last_a >= self.ttl_us:
            self._expire()
        self.started = True
        cut = m.a // _MICROS
        if m.kind == CORE:
            if self.deadline is None:
                self.deadline = cut + self.hold
                self.moved = False
            self.buffer.append(m)
        else:
            if not self.first_seen:
                self.first_seen = True
                if self.deadline is not None:
                    self.deadline = cut + self.hold
                    self.moved = True
            cand = (m.payload, m.a, m.src, m.seq, m.serial)
            if self.best is None or cand[:4] > self.best[:4]:
                self.best = cand
        self.last_a = m.a if self.last_a is None else max(self.last_a, m.a)

    def advance(self, limit_us: int) -> list:
        """Apply every pending message arriving before ``limit_us`` (the point
        up to which event time is complete), then release a due buffer and
        expire idle state.  Returns the released cores."""
        out: list = []
        self.pending.sort(key=Message.order)
        i = 0
        while i < len(self.pending) and self.pending[i].a < limit_us:
            self._apply(self.pending[i], out)
            i += 1
        self.pending = self.pending[i:]
        if self.deadline is not None and self.deadline * _MICROS <= limit_us:
            self._release(out)
        if self.started and self.last_a + self.ttl_us <= limit_us and self.deadline is None:
            self._expire()
        return out

    def next_wakeup_ms(self) -> int | None:
        """Earliest event time (ms) at which ``advance`` could change something."""
        times = []
        if self.pending:
            times.append(min(p.a for p in self.pending) // 1000 + 1)
        if self.deadline is not None:
            times.append(self.deadline * 1000)
        if self.started:
            times.append(-(-(self.last_a + self.ttl_us) // 1000))
        return min(times) if times else None

    def snapshot(self, cutoff_us: int):
        """State at ``cutoff_us`` after applying everything before it:
        ``(pending_cores, has_lookup, best_serial, expires_at_us)``, or None
        when no epoch is alive at the cut-off."""
        self.advance(cutoff_us)
        if not self.started or cutoff_us - self.last_a >= self.ttl_us:
            return None
        pending = len(self.buffer) if self.deadline is not None and self.deadline * _MICROS > cutoff_us else 0
        return (
            pending,
            self.best is not None,
            self.best[4] if self.best else None,
            self.last_a + self.ttl_us,
        )
