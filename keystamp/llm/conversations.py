"""Repair of conversations: the cheapest edits that restore the order of roles.

A repaired conversation is empty, or it has user and assistant in turns,
from a user's row to an assistant's, after at most one system row.  A row is
kept, given the role user or assistant, or deleted; empty rows can be inserted.
Blank rows, and rows whose role and text an earlier row has, are deleted.
Of equally cheap repairs the one whose edits spell the least text is taken.

This is a shortest path through four states (``START`` to ``ASSISTANT``), one
step for each row, found from the end: the cost vector before a row follows
from the vector after it.  A conversation may hold a large part of all rows, so
rows are sorted into partitions that can cut conversations anywhere.  Each
partition assumes cost vectors for what follows it, one for each state that it
can end in.  Fix-up passes then replace assumed vectors by those that the
next partition found, until they differ only by constants, to which no choice is
sensitive.  The vectors at the cuts come to a few numbers a partition.  Forward
tracing picks the edits in the same way: each partition first reports where it
ends from every state, then the states at the cuts are known.

Only rows that can stay take part; deleted ones change no state.  Rows are in
the order of their turn, nulls first, then by role and a digest of the text.
A null role or text counts as empty.  Rows without a conversation's id
are one conversation.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keystamp.session import checkpoint_root, ship_package

START, SYSTEM, USER, ASSISTANT = range(4)
ADDED = (USER, USER, ASSISTANT, USER)  # the state after a row whose role can be chosen
ROLES = {USER: "user", ASSISTANT: "assistant"}
REROLE, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5
END = (0, 2 * INSERT, INSERT, 0)  # what it costs to end in each state

ORDER = ["conv_id", "turn", "role", "digest"]


def _kept(state: int, initial: str) -> int | None:
    """The state after a row that keeps its role, if it can."""
    if initial == "s":
        return SYSTEM if state == START else None
    return ADDED[state] if initial == ROLES[ADDED[state]][0] else None


class Steps(dict):
    """By (costs after a row, its role's initial, whether its text is cut off): the
    costs before it, and for each state the edits (their initials, the row's new
    state, the state after it).  The same few recur."""

    def __missing__(self, key: tuple[tuple, str, bool]) -> tuple[tuple, tuple]:
        after, initial, cut = key
        edits = []
        for state in range(4):
            extra = UNFINISHED * cut
            kept, added = _kept(state, initial), ADDED[state]
            ways = [(DELETE + after[state], "D", None, state), (extra + REROLE + after[added], "R", added, added)]
            if kept is not None:
                ways.append((extra + after[kept], "K", kept, kept))
            edits.append(min(ways, key=lambda w: w[:2]))
        # At most two insertions pay, and the second pass sees what the first has found.
        for _ in range(2):
            for state in range(4):
                cost, way, *then = edits[ADDED[state]]
                edits[state] = min(edits[state], (INSERT + cost, "I" + way, *then), key=lambda w: w[:2])
        self[key] = tuple(e[0] for e in edits), tuple(e[1:] for e in edits)
        return self[key]


STEPS = Steps()


def _backward(rows: list[tuple], after: tuple) -> tuple[tuple, list[tuple]]:
    """Costs before all ``rows`` (initial, cut), and the edits at each, last row first.
    Vectors are kept small, so that the same few steps recur."""
    base, edits = 0, []
    for row in reversed(rows):
        after, choice = STEPS[after, *row]
        edits.append(choice)
        low = min(after)
        if 0 < low < inf:
            base, after = base + low, tuple(c - low for c in after)
    return tuple(base + c for c in after), edits


def _runs(table: pa.Table) -> list[tuple[int, int]]:
    """Where each conversation begins and ends in sorted rows."""
    ids = table["conv_id"].to_pylist()
    cuts = [i for i in range(len(ids)) if i == 0 or ids[i] != ids[i - 1]]
    return list(zip(cuts, [*cuts[1:], len(ids)]))


def _outer(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, int | None, list[tuple]]]:
    """A partition's first and last conversation, which others may share, with the
    partition's number and 0 or 1."""
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    runs = _runs(table)
    for number, (low, high) in enumerate(runs[:1] + runs[1:][-1:]):
        part = table.slice(low, high - low)
        yield part["part"][0].as_py(), number, part["conv_id"][0].as_py(), list(zip(part["initial"].to_pylist(), part["cut"].to_pylist()))


def _per_state(part: int, number: int, conv: int | None, values: list) -> pa.RecordBatch:
    kinds = {"part": pa.int32(), "number": pa.int32(), "conv_id": pa.int64(), "found": pa.list_(pa.float64())}
    columns = [pa.array([v], k) for v, k in zip((part, number, conv, values), kinds.values())]
    return pa.RecordBatch.from_arrays(columns, names=list(kinds))


def border_states(rows: DataFrame) -> dict[int, tuple[list[float], int]]:
    """For each partition of sorted ``rows`` (part, conv_id, initial, cut) the costs that
    follow its last row, and the state in which its first row is met."""

    def costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, number, conv, own in _outer(batches):
            assumed = [tuple(0 if s == end else inf for s in range(4)) for end in range(4)]
            yield _per_state(part, number, conv, [c for after in assumed for c in _backward(own, after)[0]])

    kind = "part int, number int, conv_id long, found array<double>"
    # At most two rows for each partition.
    found = sorted(rows.mapInArrow(costs, kind).collect(), key=lambda r: (r.part, r.number))
    if not found:
        return {}
    across = np.array([r.found for r in found]).reshape(-1, 4, 4)  # by end state, then by state before
    goes_on = np.array([a.conv_id == b.conv_id for a, b in zip(found, found[1:])] + [False])
    after = np.tile(np.array(END, float), (len(found), 1))
    while True:
        before = (across + after[:, :, None]).min(1)
        fixed = np.where(goes_on[:, None], np.roll(before, -1, 0), END)
        fixed -= fixed.min(1, keepdims=True)
        if (fixed == after).all():
            break
        after = fixed
    follows = {(r.part, r.number): a for r, a in zip(found, after.tolist())}

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, number, conv, own in _outer(batches):
            _, edits = _backward(own, tuple(follows[part, number]))
            states = range(4)
            for choice in reversed(edits):
                states = [choice[s][2] for s in states]
            yield _per_state(part, number, conv, list(states))

    found = sorted(rows.mapInArrow(ends, kind).collect(), key=lambda r: (r.part, r.number))
    borders, state = {}, START
    for r, more in zip(found, goes_on):
        first = borders.get(r.part, (None, state))[1]
        borders[r.part] = (follows[r.part, r.number], first)
        state = int(r.found[state]) if more else START
    return borders


def edits(rows: DataFrame) -> DataFrame:
    """The edit of every row that can stay: ``rows`` (conv_id, turn, role, digest,
    initial, cut) -> (conv_id, turn, role, digest, edits, state, closing).

    ``edits`` holds the initials of insertions before the row and of its own edit,
    ``state`` the row's new role (null if deleted), ``closing`` the number of
    insertions at the conversation's end."""
    ship_package(rows.sparkSession)
    checkpoint_root(rows.sparkSession)
    # A checkpoint keeps partitions, and the order in them.
    rows = rows.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER).withColumn("part", F.spark_partition_id()).checkpoint()
    borders = border_states(rows.select("part", "conv_id", "initial", "cut"))

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        follows, first = borders[table["part"][0].as_py()]
        steps = list(zip(table["initial"].to_pylist(), table["cut"].to_pylist()))
        spelled, states, closing = [], [], []
        runs = _runs(table)
        for low, high in runs:
            after = tuple(follows) if high == len(table) else END
            state = first if low == 0 else START
            for choice in reversed(_backward(steps[low:high], after)[1]):
                way, new, state = choice[state]
                spelled.append(way)
                states.append(new)
                closing.append(0)
            closing[-1] = END[state] // INSERT
        columns = [pa.array(spelled, pa.string()), pa.array(states, pa.int32()), pa.array(closing, pa.int32())]
        whole = pa.table([*(table[c] for c in ORDER), *columns], names=[*ORDER, "edits", "state", "closing"])
        yield from whole.combine_chunks().to_batches()

    return rows.mapInArrow(trace, "conv_id long, turn long, role string, digest string, edits string, state int, closing int")


def blank(text: Column) -> Column:
    return ~text.rlike(r"[^ \t-\r]")


def unfinished(text: Column) -> Column:
    """Whether the last visible character ends no sentence."""
    return ~text.rlike(r"[.!?][ \t-\r]*\z")


def repair(rows: DataFrame) -> DataFrame:
    """``rows`` (conv_id, turn, role, text) -> one row for each conversation.

    Counts of faults (each row's first), of neighbours whose roles don't follow
    each other and of missing turns, the cost, all edits in order, and the SHA-256
    of the repaired rows as lines ``role:text``."""
    spark = rows.sparkSession
    ship_package(spark)
    rows = rows.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    # The first of equal rows can stay; a hot text is counted before the shuffle.
    seen = F.struct(F.col("turn").isNotNull(), "turn")
    staying = (
        rows.where(~blank(F.col("text")))
        .groupBy("conv_id", "role", F.md5("text").alias("digest"))
        .agg(F.min(seen).alias("first"), F.first(unfinished(F.col("text"))).alias("cut"))
        .select("conv_id", F.col("first.turn").alias("turn"), "role", "digest", F.substring("role", 1, 1).alias("initial"), "cut")
    )
    copies = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    edited = edits(staying).withColumn("text", F.lit(None).cast("string")).withColumn("copies", F.lit(None).cast("long"))
    texts = copies.select("conv_id", "turn", "role", F.md5("text").alias("digest"), "text", "copies").withColumns(
        {"edits": F.lit(None).cast("string"), "state": F.lit(None).cast("int"), "closing": F.lit(None).cast("int")}
    )
    # Each row's edit comes just before its text, so the two need no join.
    ordered = texts.unionByName(edited).repartition("conv_id").sortWithinPartitions(*ORDER, F.col("text").asc_nulls_first())

    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, now, edit = [], None, None
        for batch in batches:
            for row in batch.to_pylist():
                if now is None or now.conv_id != row["conv_id"]:
                    if now is not None:
                        done.append(now.result())
                    now = Repaired(row["conv_id"])
                if row["edits"] is not None:
                    edit = row
                else:
                    now.add(row, edit)
                    edit = None
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=names)
                done = []
        if now is not None:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(now.result())], names=names)

    counts = ", ".join(f"{n} long" for n in names[:7])
    return ordered.mapInArrow(finish, f"{counts}, audit string, repaired_sha256 string")


class Repaired:
    """What is reported of a conversation, from its rows in order.  The texts go
    through the digest and are not kept."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.turns: list[int] = []  # the least and the greatest
        self.n_turns = self.blank = self.duplicate = self.truncated = self.illegal = self.cost = self.closing = 0
        self.audit: list[str] = []
        self.digest, self.lines, self.last_role = hashlib.sha256(), 0, None
        self.state = START

    def _line(self, role: str, text: str) -> None:
        self.digest.update(("\n" * (self.lines > 0) + f"{role}:{text}").encode())
        self.lines += 1

    def _insert(self) -> None:
        self.state = ADDED[self.state]
        self._line(ROLES[self.state], "")
        self.cost += INSERT
        self.audit.append("I")

    def add(self, row: dict, edit: dict | None) -> None:
        """One of the original rows, with its copies, and its edit if it can stay."""
        turn, role, text, copies = row["turn"], row["role"], row["text"], row["copies"]
        if turn is not None and self.turns[1:] != [turn]:
            self.turns = [*self.turns[:1], turn] if self.turns else [turn, turn]
            self.n_turns += 1
        self.illegal += copies - 1  # no role follows itself
        if self.last_role is not None:
            self.illegal += self.last_role + role[:1] not in ("su", "ua", "au")
        self.last_role = role[:1]
        if edit is None:
            if text.strip(" \t\n\v\f\r"):
                self.duplicate += copies
            else:
                self.blank += copies
            deleted = copies
        else:
            deleted = copies - 1
            self.duplicate += deleted
            cut = text.rstrip(" \t\n\v\f\r")[-1] not in ".!?"
            self.truncated += cut
            *inserted, own = edit["edits"]
            for _ in inserted:
                self._insert()
            self.audit.append(own)
            if own == "D":
                self.cost += DELETE
            else:
                self.state = edit["state"]
                self.cost += REROLE * (own == "R") + UNFINISHED * cut
                self._line(role if own == "K" else ROLES[self.state], text)
            self.closing = edit["closing"]
        self.cost += DELETE * deleted
        self.audit.append("D" * deleted)

    def result(self) -> tuple:
        for _ in range(self.closing):
            self._insert()
        gaps = self.turns[1] - self.turns[0] + 1 - self.n_turns if self.turns else 0
        counts = (gaps, self.blank, self.duplicate, self.truncated, self.illegal, self.cost)
        return self.conv_id, *counts, "".join(self.audit), self.digest.hexdigest()
