"""The hold, enrich and expire join, replayed over tables.

Rules, per key, with messages applied in ``(arrival_ts, seq)`` order:

* An *epoch* is the life of a key's state.  It ends when the key's next message
  arrives ``ttl`` or more after its previous one; the new epoch forgets all
  earlier lookups.
* A core arriving at or after the current deadline opens a *buffer* whose
  deadline is its arrival cut to the whole second plus ``hold``; other cores
  join the open buffer.
* The epoch's first lookup, if it arrives while a buffer is open, moves that
  buffer's deadline to its own cut arrival plus ``hold``.  No later lookup
  moves a deadline.
* A buffer is released at its deadline (``release_ts``).  Every core in it
  gets the serial of the epoch's lookup with the greatest payload instant
  among those arriving before the release, ties going to the greatest
  ``(arrival_ts, seq)``.  Cores with no such lookup are unmatched.

How it runs on Spark.  Deadlines are whole seconds, so all messages of one key
within one second share their fate: within a second only the first core can
open a buffer, and releases and expiries fall on second boundaries.  The job
therefore

1. pre-aggregates messages to one *slot* per ``(key, second)`` (partial
   aggregation before the shuffle; a hot key spreads over many slots),
2. walks each key's slots in time order in one pass (``mapInArrow`` over
   partitions sorted by key and second) to find buffers, deadline moves,
   epochs and the best lookup at each release -- the only genuinely sequential
   step, and its input is bounded by the key's active seconds, not its rows,
3. joins the raw core records back to their slot's outcome on
   ``(key, second)``, which spreads even the hottest key over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from keystamp.config import KIND_CORE, KIND_LOOKUP, JoinFields, JoinSettings

_MICROS = 1_000_000
SOURCE_SEED = 0
SOURCE_FEED = 1


def walk_schema(key_type: T.DataType, value_type: T.DataType) -> T.StructType:
    """Columns of the walk's rows, for keys and lookup values of the given types."""
    long, flag = T.LongType(), T.BooleanType()
    fields = {
        "row_type": T.StringType(),
        "hold": long,
        "id": key_type,
        "sec": long,
        "epoch": T.IntegerType(),
        "open_sec": long,
        "release_sec": long,
        "moved": flag,
        "cores": long,
        "core_offset": long,
        "opener_a": long,
        "opener_seq": long,
        "best_payload": long,
        "best_a": long,
        "best_src": T.IntegerType(),
        "best_seq": long,
        "best_serial": value_type,
        "last_a": long,
    }
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])


def _cut_second(micros):
    return F.floor(micros / F.lit(_MICROS)).cast("bigint")


def join_messages(keyed: DataFrame, seeds: DataFrame | None = None, fields: JoinFields = JoinFields()) -> DataFrame:
    """Normalise keyed messages (and optional seed lookups) for the join.

    Output: ``id, kind, seq, src, a`` (arrival in microseconds), ``sec``,
    ``payload`` (microseconds, lookups only) and ``serial_number``.  Seeds come
    from history (``src`` 0) and order before feed messages (``src`` 1) that
    arrive in the same microsecond.
    """
    feed = keyed.select(
        F.col(fields.key).alias("id"),
        F.col(fields.kind).alias("kind"),
        F.col(fields.seq).alias("seq"),
        F.lit(SOURCE_FEED).alias("src"),
        F.unix_micros(fields.arrival).alias("a"),
        F.unix_micros(fields.payload).alias("payload"),
        F.col(fields.value).alias("serial_number"),
    )
    if seeds is not None:
        feed = feed.unionByName(
            seeds.select(
                "id",
                F.lit(KIND_LOOKUP).alias("kind"),
                "seq",
                F.lit(SOURCE_SEED).alias("src"),
                F.unix_micros("arrival_ts").alias("a"),
                F.unix_micros("payload_ts").alias("payload"),
                "serial_number",
            )
        )
    return feed.withColumn("sec", _cut_second(F.col("a")))


def slots(messages: DataFrame) -> DataFrame:
    """One row per ``(id, second)`` with what the walk needs to know about it."""
    core = F.col("kind") == KIND_CORE
    lookup = F.col("kind") == KIND_LOOKUP
    pos = F.struct("a", "src", "seq")
    best = F.struct(F.col("payload").alias("p"), "a", "src", "seq", F.col("serial_number").alias("serial"))
    agg = messages.groupBy("id", "sec").agg(
        F.min("a").alias("a_min"),
        F.max("a").alias("a_max"),
        F.count_if(core).alias("n_core"),
        F.sum(F.when(core, F.col("a") - F.col("sec") * F.lit(_MICROS))).alias("core_offset"),
        F.min(F.when(core, pos)).alias("fc"),
        F.count_if(lookup).alias("n_lookup"),
        F.min(F.when(lookup, pos)).alias("fl"),
        F.max(F.when(lookup, best)).alias("bl"),
    )
    return agg.select(
        "id",
        "sec",
        "a_min",
        "a_max",
        "n_core",
        "core_offset",
        F.col("fc.a").alias("fc_a"),
        F.col("fc.src").alias("fc_src"),
        F.col("fc.seq").alias("fc_seq"),
        "n_lookup",
        F.col("fl.a").alias("fl_a"),
        F.col("fl.src").alias("fl_src"),
        F.col("fl.seq").alias("fl_seq"),
        F.col("bl.p").alias("bl_p"),
        F.col("bl.a").alias("bl_a"),
        F.col("bl.src").alias("bl_src"),
        F.col("bl.seq").alias("bl_seq"),
        F.col("bl.serial").alias("bl_serial"),
    )


def _walk_partition(hold: int, ttl_us: int, schema: pa.Schema, with_slots: bool = True):
    """The per-key state machine over time-ordered slots of one partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nonlocal hold
        out = {f.name: [] for f in schema}
        cur = None
        st = {}

        def emit(row_type, sec, **kw):
            out["row_type"].append(row_type)
            out["id"].append(cur if not isinstance(cur, tuple) else cur[1])
            out["hold"].append(hold)
            out["sec"].append(sec)
            for name in (
                "epoch",
                "open_sec",
                "release_sec",
                "moved",
                "cores",
                "core_offset",
                "opener_a",
                "opener_seq",
                "best_payload",
                "best_a",
                "best_src",
                "best_seq",
                "best_serial",
                "last_a",
            ):
                out[name].append(kw.get(name))

        def best_fields():
            b = st["best"]
            if b is None:
                return {}
            return {
                "best_payload": b[0],
                "best_a": b[1],
                "best_src": b[2],
                "best_seq": b[3],
                "best_serial": b[4],
            }

        def release():
            deadline = st["deadline"]
            bf = best_fields()
            common = dict(
                epoch=st["epoch"],
                open_sec=st["open_sec"],
                release_sec=deadline,
                moved=st["moved"],
                opener_a=st["opener"][0],
                opener_seq=st["opener"][2],
                **bf,
            )
            total = since_open = 0
            for sec, n, offset in st["buffer"]:
                total += n
                since_open += n * (sec - st["open_sec"]) * _MICROS + offset
                if with_slots:
                    emit("slot", sec, cores=n, core_offset=offset, **common)
            emit("buffer", st["open_sec"], cores=total, core_offset=since_open, **common)
            st["deadline"] = None
            st["buffer"] = []

        def finish():
            pending = sum(n for _, n, _ in st["buffer"])
            if st["final"]:
                emit(
                    "state",
                    None,
                    epoch=st["epoch"],
                    release_sec=st["deadline"],
                    cores=pending,
                    last_a=st["last_a"],
                    **best_fields(),
                )
            if st["deadline"] is not None:
                release()

        def flush():
            batch = pa.RecordBatch.from_pydict(out, schema=schema)
            for v in out.values():
                v.clear()
            return batch

        for batch in batches:
            cols = {name: batch.column(name).to_pylist() for name in batch.schema.names}
            holds, spans, carried = cols.get("hold"), cols.get("span"), cols.get("carried")
            apart = holds or spans
            for i in range(batch.num_rows):
                key = cols["id"][i] if apart is None else (apart[i], cols["id"][i])
                sec = cols["sec"][i]
                if key != cur:
                    if cur is not None:
                        finish()
                    if holds is not None:
                        hold = holds[i]
                    cur = key
                    st = {
                        "epoch": 0,
                        "last_a": None,
                        "deadline": None,
                        "open_sec": None,
                        "opener": None,
                        "moved": False,
                        "buffer": [],
                        "first_seen": False,
                        "best": None,
                        "final": True,
                    }
                    if spans is not None:
                        best = cols["best"][i]
                        st["epoch"], st["last_a"], st["final"] = cols["epoch"][i], cols["last_a"][i], cols["final"][i]
                        st["best"], st["first_seen"] = best and tuple(best.values())[1:], best is not None
                    if carried is not None and carried[i] is not None:
                        st.update(carried[i])
                        st["best"] = st["best"] and tuple(st["best"].values())
                        st["first_seen"] = st["best"] is not None
                        st["opener"] = st["opener"] and tuple(st["opener"].values())
                        st["buffer"] = [tuple(s.values()) for s in st["buffer"] or []]
                # A due buffer is released before any message at or after its deadline.
                if st["deadline"] is not None and sec >= st["deadline"]:
                    release()
                a_min = cols["a_min"][i]
                if st["last_a"] is None or a_min - st["last_a"] >= ttl_us:
                    st["epoch"] += 1
                    st["best"] = None
                    st["first_seen"] = False
                n_core = cols["n_core"][i]
                if n_core:
                    if st["deadline"] is None:
                        st["deadline"] = sec + hold
                        st["open_sec"] = sec
                        st["opener"] = (cols["fc_a"][i], cols["fc_src"][i], cols["fc_seq"][i])
                        st["moved"] = False
                    st["buffer"].append((sec, n_core, cols["core_offset"][i]))
                if cols["n_lookup"][i]:
                    if not st["first_seen"]:
                        st["first_seen"] = True
                        # In the opening core's own second the deadline stays the same.
                        if st["deadline"] is not None and st["open_sec"] < sec:
                            st["deadline"] = sec + hold
                            st["moved"] = True
                    cand = (
                        cols["bl_p"][i],
                        cols["bl_a"][i],
                        cols["bl_src"][i],
                        cols["bl_seq"][i],
                        cols["bl_serial"][i],
                    )
                    if st["best"] is None or cand[:4] > st["best"][:4]:
                        st["best"] = cand
                st["last_a"] = cols["a_max"][i]
            if out["row_type"]:
                yield flush()
        if cur is not None:
            finish()
        if out["row_type"]:
            yield flush()

    return run


def walk(slot_rows: DataFrame, settings: JoinSettings, with_slots: bool = True) -> DataFrame:
    """Run the per-key state machine over slots.

    Returns rows of three types: ``slot`` (a core slot with its buffer's
    outcome), ``buffer`` (one per buffer; ``core_offset`` sums the microseconds
    from the second it opened in to its cores' arrivals) and ``state`` (each key's state at
    the end of its input, before the final release).  When ``slot_rows`` has
    a ``hold`` column, each ``(hold, id)`` is walked separately with that hold
    (in seconds), which runs several holds over one slot aggregation.  When it has
    a ``span`` column, each ``(span, id)`` is walked separately from the state in
    ``epoch``, ``last_a`` and ``best``; see :mod:`keystamp.operators.busy_keys`.
    A ``carried`` column holds the state that a key goes on from; see :func:`resume_slots`.
    Without ``with_slots`` the rows of type ``slot`` are left out, for callers that need buffers only.
    """
    from keystamp.session import ship_package

    ship_package(slot_rows.sparkSession)
    hold = int(settings.hold_seconds)
    ttl_us = int(settings.ttl_seconds) * _MICROS
    if "hold" in slot_rows.columns:
        ordered = slot_rows.repartition("hold", "id").sortWithinPartitions("hold", "id", "sec")
    elif "span" in slot_rows.columns:
        ordered = slot_rows.repartition("span", "id").sortWithinPartitions("span", "id", "sec")
    else:
        ordered = slot_rows.repartition("id").sortWithinPartitions("id", "sec")
    schema = walk_schema(slot_rows.schema["id"].dataType, slot_rows.schema["bl_serial"].dataType)
    return ordered.mapInArrow(_walk_partition(hold, ttl_us, to_arrow_schema(schema), with_slots), schema)


def state_after(walked: DataFrame, end_s: int, settings: JoinSettings) -> DataFrame:
    """What a later walk needs to go on from ``walked``, whose input ends at second
    ``end_s``: ``id`` and ``carried``, the epoch, its last arrival and best lookup, and the
    buffer that is still open.  Keys that have expired by then are left out."""
    held = walked.where((F.col("row_type") == "slot") & (F.col("release_sec") > end_s))
    # One buffer for each key, of at most one slot for each second of two holds.
    held = held.groupBy("id").agg(
        F.any_value("release_sec").alias("deadline"),
        F.any_value("open_sec").alias("open_sec"),
        F.any_value("moved").alias("moved"),
        F.any_value(F.struct("opener_a", F.lit(SOURCE_FEED).alias("src"), "opener_seq")).alias("opener"),
        F.sort_array(F.collect_list(F.struct("sec", "cores", "core_offset"))).alias("buffer"),
    )
    best = F.struct("best_payload", "best_a", "best_src", "best_seq", "best_serial")
    state = walked.where(F.col("row_type") == "state").select(
        "id", "epoch", "last_a", F.when(F.col("best_a").isNotNull(), best).alias("best")
    )
    alive = F.col("last_a") + settings.ttl_seconds * _MICROS > end_s * _MICROS
    fields = ["epoch", "last_a", "best", "deadline", "open_sec", "moved", "opener", "buffer"]
    return state.join(held, "id", "left").where(alive | F.col("deadline").isNotNull()).select("id", F.struct(*fields).alias("carried"))


def resume_slots(slot_rows: DataFrame, state: DataFrame) -> DataFrame:
    """Slots for a walk that goes on from ``state`` (see :func:`state_after`).  Each key
    starts with an empty slot at its last arrival, so keys without new messages are walked too."""
    last = F.col("carried.last_a")
    first = state.select("id", _cut_second(last).alias("sec"), last.alias("a_min"), last.alias("a_max"),
                         F.lit(0).alias("n_core"), F.lit(0).alias("n_lookup"), "carried")
    return slot_rows.unionByName(first, allowMissingColumns=True)


def _seconds_ts(col):
    return F.timestamp_seconds(col)


def buffered_walk(
    keyed: DataFrame, settings: JoinSettings, seeds: DataFrame | None = None, fields: JoinFields = JoinFields()
) -> DataFrame:
    return walk(slots(join_messages(keyed, seeds, fields)), settings)


def _slot_outcomes(walked: DataFrame) -> DataFrame:
    return walked.where(F.col("row_type") == "slot").select(
        "id",
        "sec",
        "epoch",
        _seconds_ts(F.col("release_sec")).alias("release_ts"),
        F.col("best_serial").alias("current_serial"),
        F.col("best_a").isNotNull().alias("matched"),
        (F.col("best_src") == SOURCE_SEED).alias("from_history"),
    )


def enrich_buffered(
    keyed: DataFrame,
    settings: JoinSettings = JoinSettings(),
    how: str = "inner",
    seeds: DataFrame | None = None,
    fields: JoinFields = JoinFields(),
    spread_keys: bool = False,
) -> DataFrame:
    """Released core records with their serial and release time.

    ``fields`` names the columns, so that other records than the feed's can be
    enriched; seeds keep the default names.

    ``how='inner'`` keeps matched cores only; ``how='left'`` keeps every core
    with ``matched`` and a NULL serial when no lookup qualified.

    ``spread_keys`` walks keys with a very long activity in several tasks, for
    the price of writing the slots to the checkpoint folder.
    """
    from keystamp.operators.busy_keys import spread_walk

    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    base = slots(join_messages(keyed, seeds, fields))
    outcomes = _slot_outcomes(spread_walk(base, settings) if spread_keys else walk(base, settings)).withColumnsRenamed(
        {"id": fields.key, "current_serial": fields.stamped}
    )
    own = [fields.seq, fields.key, fields.arrival, *fields.carried]
    cores = keyed.where(F.col(fields.kind) == KIND_CORE).select(
        *own, _cut_second(F.unix_micros(fields.arrival)).alias("sec")
    )
    joined = cores.join(outcomes, [fields.key, "sec"], "inner")
    if how == "inner":
        joined = joined.where("matched")
    return joined.select(*own, fields.stamped, "release_ts", "matched", "epoch", "from_history")


def hold_buffers(keyed: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """One row per buffer: its opening core, release time, size and whether the
    epoch's first lookup moved its deadline."""
    walked = buffered_walk(keyed, settings)
    return walked.where(F.col("row_type") == "buffer").select(
        "id",
        F.col("opener_seq").alias("opened_seq"),
        "epoch",
        F.timestamp_micros("opener_a").alias("opened_ts"),
        _seconds_ts(F.col("release_sec")).alias("release_ts"),
        "cores",
        "moved",
    )


def key_state(keyed: DataFrame, settings: JoinSettings, cutoff) -> DataFrame:
    """Each live key's join state at ``cutoff`` (a timestamp Column or literal).

    Only messages arriving before the cut-off count.  A key is live when its
    last message arrived less than ``ttl`` before the cut-off.
    """
    cut = F.unix_micros(F.lit(cutoff).cast("timestamp")) if not hasattr(cutoff, "_jc") else F.unix_micros(cutoff)
    before = keyed.where(F.unix_micros("arrival_ts") < cut)
    walked = buffered_walk(before, settings)
    ttl_us = int(settings.ttl_seconds) * _MICROS
    state = walked.where(F.col("row_type") == "state")
    return state.where(cut - F.col("last_a") < F.lit(ttl_us)).select(
        "id",
        F.when(F.col("release_sec") * F.lit(_MICROS) > cut, F.col("cores")).otherwise(F.lit(0)).alias("pending_cores"),
        F.col("best_a").isNotNull().alias("has_lookup"),
        F.col("best_serial").alias("best_serial"),
        F.timestamp_micros(F.col("last_a") + F.lit(ttl_us)).alias("expires_at"),
    )


def hold_sweep(keyed: DataFrame, holds: list[int], ttl_seconds: int) -> DataFrame:
    """Run the buffered join at several holds over one slot aggregation.

    One row per hold: ``hold_s, cores, matched, buffers, avg_delay`` (mean
    seconds from core arrival to release).  Slots are copied once per hold
    with a generator and each ``(hold, key)`` is walked on its own; a buffer's
    cores share their fate, and it sums their delays from exact integer offsets,
    so one pass over the buffers gives all columns.
    """
    for h in holds:
        JoinSettings(h, ttl_seconds)
    base = slots(join_messages(keyed))
    copies = base.withColumn("hold", F.explode(F.array(*[F.lit(int(h)).cast("bigint") for h in holds])))
    walked = walk(copies, JoinSettings(int(min(holds)), ttl_seconds), with_slots=False)
    delay_us = F.col("cores") * (F.col("release_sec") - F.col("open_sec")) * F.lit(_MICROS) - F.col("core_offset")
    per_hold = walked.where(F.col("row_type") == "buffer").groupBy("hold").agg(
        F.sum("cores").alias("cores"),
        F.sum(F.when(F.col("best_a").isNotNull(), F.col("cores")).otherwise(0)).alias("matched"),
        F.count(F.lit(1)).alias("buffers"),
        F.sum(delay_us.cast("decimal(38,0)")).alias("delay_us"),
    )
    return per_hold.select(
        F.col("hold").cast("int").alias("hold_s"),
        "cores",
        "matched",
        "buffers",
        (F.col("delay_us").cast("double") / F.col("cores") / F.lit(1e6)).alias("avg_delay"),
    )
