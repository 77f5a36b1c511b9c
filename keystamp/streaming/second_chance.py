"""A second chance for cores released without a lookup.

Each core that the live join releases unmatched is parked.  It leaves once:
stamped by its key's next lookup, or unstamped when the wait is over.  Cores and
lookups apply in event time, so the result does not depend on micro-batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from keystamp.streaming.machine import CORE, MESSAGE_STRUCT, PART_DDL, SLOTS, Message
from keystamp.streaming.processor import MOST_INLINE, MOST_ROWS, RELEASED_TYPES, WaitingMessages, arrow_frame, messages_from_frame

DAY_US = 86_400_000_000
RETRIED_SCHEMA = (
    "seq bigint, id bigint, color string, can_dance boolean, current_serial bigint, timestamp string, "
    "release_ts timestamp, lookup_seq bigint, lookup_ts timestamp"
)
RETRIED_TYPES = {name: RELEASED_TYPES[name] for name in ("seq", "id", "color", "can_dance", "current_serial", "timestamp", "release_ts")}
RETRIED_TYPES |= {"lookup_seq": RELEASED_TYPES["seq"], "lookup_ts": RELEASED_TYPES["release_ts"]}


def retry_input(released: DataFrame, keyed: DataFrame) -> DataFrame:
    """Unmatched cores at their release, and lookups at their arrival, as one stream."""
    own = ["id", "kind", "seq", "src", "a_us", "p_us", "serial_number", "color", "can_dance", "timestamp"]
    parked = released.where(~F.col("matched")).select(
        F.col("release_ts").alias("at"),
        "id",
        F.lit("core").alias("kind"),
        "seq",
        F.lit(1).alias("src"),
        F.unix_micros("release_ts").alias("a_us"),
        F.lit(0).cast("bigint").alias("p_us"),
        F.lit(0).cast("bigint").alias("serial_number"),
        "color",
        "can_dance",
        "timestamp",
    )
    # End-of-input markers pass too: they have no key, and only move event time.
    return parked.unionByName(keyed.where(F.col("kind") != "core").select(F.col("arrival_ts").alias("at"), *own))


def _frame(key: int, rows: list[tuple[Message, Message | None]]) -> pd.DataFrame:
    found = [(None, None, None) if m is None else (m.serial, m.seq, m.a) for _, m in rows]
    return arrow_frame(
        [(c.seq, key, c.color, c.can_dance, serial, c.ts, c.a, seq, at) for (c, _), (serial, seq, at) in zip(rows, found)],
        RETRIED_TYPES,
    )


class SecondChance(StatefulProcessor):
    """Parks cores for up to ``wait_seconds`` after their release.

    A lookup at the instant of a release counts, one exactly at the end of the wait does
    not.  Parked cores lie in map state by day: what a batch reads are
    those that leave, not all that wait."""

    def __init__(self, wait_seconds: int):
        self.wait_us = int(wait_seconds) * 1_000_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        ddl = f"timer BIGINT, pending ARRAY<{MESSAGE_STRUCT}>, slots {SLOTS}, parked {SLOTS}"
        self.state = handle.getValueState("state", ddl)
        self.waiting = handle.getMapState("waiting", "slot BIGINT, part INT", PART_DDL)
        self.parked = handle.getMapState("parked", "slot BIGINT, part INT", PART_DDL)

    def _resolve(self, parked: WaitingMessages, due: list[Message], limit: int) -> Iterator[tuple[Message, Message | None]]:
        """Apply ``due`` in time order, then give up cores whose wait ended by ``limit``."""
        fresh: list[Message] = []
        for m in sorted(due, key=lambda m: (m.a, m.kind, m.seq)):
            if m.kind == CORE:
                fresh.append(m)
                continue
            for _, cores in parked.take_before(m.a + 1):
                yield from ((c, m if m.a < c.a + self.wait_us else None) for c in cores)
            yield from ((c, m if m.a < c.a + self.wait_us else None) for c in fresh)
            fresh = []
        parked.add(fresh)
        over = limit - self.wait_us + 1
        for _, cores in list(parked.take_before(over)):
            yield from ((c, None) for c in cores if c.a < over)
            parked.add([c for c in cores if c.a >= over])

    def _step(self, key, new: list[Message], timer_values, fired: int | None = None) -> Iterator[pd.DataFrame]:
        known = fired is not None or self.state.exists()
        timer, pending, slots, at_rest = self.state.get() if known else (None, [], [], [])
        waiting = WaitingMessages(slots or [], self.waiting)
        parked = WaitingMessages(at_rest or [], self.parked, DAY_US, least=1)
        pending = [Message(*t) for t in pending or []] + new
        watermark_ms = timer_values.getCurrentWatermarkInMs()
        if watermark_ms >= 0:
            limit, rows = watermark_ms * 1000, []
            for end, messages in chain(waiting.take_before(limit), [(limit, [])]):
                pending += messages
                due, pending = [m for m in pending if m.a < end], [m for m in pending if m.a >= end]
                for row in self._resolve(parked, due, end):
                    rows.append(row)
                    if len(rows) == MOST_ROWS:
                        yield _frame(key[0], rows)
                        rows = []
            if rows:
                yield _frame(key[0], rows)
        if len(pending) > MOST_INLINE:
            waiting.add(pending)
            pending = []
        self._save(pending, waiting, parked, None if timer == fired else timer)

    def _save(self, pending: list[Message], waiting: WaitingMessages, parked: WaitingMessages, timer: int | None) -> None:
        wakes = [m.a // 1000 + 1 for m in pending]
        if waiting.slots:
            wakes.append(waiting.first() // 1000 + 1)
        if parked.slots:
            wakes.append(-(-(parked.first() + self.wait_us) // 1000))
        wake = min(wakes, default=None)
        if timer is not None and timer != wake:
            self.handle.deleteTimer(timer)
        if wake is None:
            self.state.clear()
            return
        if wake != timer:
            self.handle.registerTimer(wake)
        self.state.update((wake, [m.as_tuple() for m in pending], waiting.entries(), parked.entries()))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        messages = [m for frame in rows for m in messages_from_frame(frame)]
        return iter([]) if key[0] is None else self._step(key, messages, timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        return self._step(key, [], timerValues, expiredTimerInfo.getExpiryTimeInMs())

    def close(self) -> None:
        pass
