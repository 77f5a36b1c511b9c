"""The live job on the original job's fixture, cut into micro-batches and
stopped and restarted, compared with the batch replay."""

from __future__ import annotations

import time
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from keystamp.config import JoinSettings
from keystamp.operators import buffered, records
from keystamp.operators.scan import block_size
from keystamp.sources import FEED_SCHEMA, TOPIC_SCHEMA, stream_feed, stream_topic
from keystamp.streaming import processor
from keystamp.streaming.archive import TopicArchive, both_topics, read_archive
from keystamp.streaming.ingest import BLOCK_ROWS, TASK_ROWS
from keystamp.streaming.jobs import LiveJob
from keystamp.streaming.state_reader import key_state_snapshot
from keystamp.streaming.upsert import LookupUpsert, read_snapshot

BASE = datetime(2023, 11, 14, 22, 13, 20, tzinfo=timezone.utc)  # 1,700,000,000 s

GOLDEN = [
    (0, '{"id":123,"color":"gold","can_dance":true,"timestamp":"2023-05-28T10:19:27+00:00"}'),
    (0, '{"id":123,"serial_number":321,"timestamp":"2023-05-28T10:19:27+00:00"}'),
    (4, '{"id":124,"color":"blue","can_dance":false,"timestamp":"2023-05-28T10:19:28+00:00"}'),
    (4, '{"id":124,"serial_number":422,"timestamp":"2023-05-28T10:19:28+00:00"}'),
    (6, '{"id":125,"color":"grey","can_dance":true,"timestamp":"2023-05-28T10:19:29+00:00"}'),
    (6, '{"id":123,"color":"yellow","can_dance":true,"timestamp":"2023-05-28T10:19:29+00:00"}'),
    (6, '{"id":125,"serial_number":521,"timestamp":"2023-05-28T10:19:29+00:00"}'),
    (6, '{"id":123,"serial_number":322,"timestamp":"2023-05-28T10:19:29+00:00"}'),
]
LATE = [
    (0, '{"id":124,"color":"violet","can_dance":false,"timestamp":"2023-05-28T10:19:27+00:00"}'),
    (0, '{"id":124,"serial_number":421,"timestamp":"2023-05-28T10:19:27+00:00"}'),
]
EXPECTED = {
    (123, "gold", True, 322, "2023-05-28T10:19:27+00:00", 30),
    (123, "yellow", True, 322, "2023-05-28T10:19:29+00:00", 30),
    (124, "blue", False, 422, "2023-05-28T10:19:28+00:00", 34),
    (125, "grey", True, 521, "2023-05-28T10:19:29+00:00", 36),
}


def feed_rows(messages, first_seq=0):
    return [(first_seq + i, BASE + timedelta(seconds=t), v) for i, (t, v) in enumerate(messages)]


def write_files(spark, folder, rows, per_file=1):
    for i in range(0, len(rows), per_file):
        spark.createDataFrame(rows[i : i + per_file], FEED_SCHEMA).coalesce(1).write.parquet(f"{folder}/f{i:05d}")


def result(job):
    return {
        (r.id, r.color, r.can_dance, r.current_serial, r.timestamp, int((r.release_ts.replace(tzinfo=timezone.utc) - BASE).total_seconds()))
        for r in job.enriched().collect()
    }


def run(spark, workdir, rows, per_file=1):
    write_files(spark, f"{workdir}/in", rows, per_file)
    job = LiveJob(spark, f"{workdir}/job")
    job.ingest_feed(stream_feed(spark, f"{workdir}/in/*", max_files_per_trigger=1))
    job.join()
    job.drain()
    return job


def test_golden_fixture_one_message_per_batch(spark, workdir):
    assert result(run(spark, workdir, feed_rows(GOLDEN))) == EXPECTED


def test_late_variant_keeps_late_core_and_stale_lookup_loses(spark, workdir):
    # In event time the late core (arrival 0) opens key 124's buffer, so blue
    # and violet are released together at 30; 421 loses to the newer 422.
    job = run(spark, workdir, feed_rows(GOLDEN + LATE), per_file=8)
    late_124 = {
        (124, "blue", False, 422, "2023-05-28T10:19:28+00:00", 30),
        (124, "violet", False, 422, "2023-05-28T10:19:27+00:00", 30),
    }
    assert result(job) == {e for e in EXPECTED if e[0] != 124} | late_124
    keyed = records.keyed_messages(records.decoded_feed(spark.createDataFrame(feed_rows(GOLDEN + LATE), FEED_SCHEMA)))
    batch = buffered.enrich_buffered(keyed, JoinSettings()).select("seq", "current_serial", "release_ts")
    live = job.enriched().select("seq", "current_serial", "release_ts")
    assert sorted(batch.collect()) == sorted(live.collect())


def test_rows_beyond_the_allowance_are_left_out(spark, workdir):
    # A core two hours behind the stream's progress is late and never enriched.
    rows = feed_rows(GOLDEN) + [
        (8, BASE + timedelta(hours=3), '{"id":9,"serial_number":1,"timestamp":"2023-05-28T10:19:27Z"}'),
        (9, BASE + timedelta(hours=1), '{"id":9,"color":"late","can_dance":true,"timestamp":"x"}'),
    ]
    job = run(spark, workdir, rows, per_file=3)
    assert [r.seq for r in job.late().collect()] == [9]
    assert result(job) == EXPECTED


def test_restart_with_open_buffers_loses_and_repeats_nothing(spark, workdir):
    rows = feed_rows(GOLDEN)
    write_files(spark, f"{workdir}/in", rows[:5], per_file=5)
    first = LiveJob(spark, f"{workdir}/job")
    first.ingest_feed(stream_feed(spark, f"{workdir}/in/*"))
    first.join()
    write_files(spark, f"{workdir}/in2", rows[5:], per_file=3)
    # The second half becomes available in the same watched folder.
    spark.read.parquet(f"{workdir}/in2/*").write.parquet(f"{workdir}/in/later")
    second = LiveJob(spark, f"{workdir}/job")
    second.ingest_feed(stream_feed(spark, f"{workdir}/in/*"))
    second.join()
    second.drain()
    got = second.enriched()
    assert got.count() == 4
    assert result(second) == EXPECTED


def test_state_snapshot_before_flush(spark, workdir):
    job = LiveJob(spark, f"{workdir}/job")
    write_files(spark, f"{workdir}/in", feed_rows(GOLDEN), per_file=8)
    job.ingest_feed(stream_feed(spark, f"{workdir}/in/*"))
    job.join()
    cut = int(BASE.timestamp()) * 1_000_000 + 6_000_001
    snap = {r.id: r for r in key_state_snapshot(spark, f"{workdir}/job/_checkpoints/join", 30, 2_592_000, cut).collect()}
    assert snap[123].pending_cores == 2 and snap[123].best_serial == 322 and snap[123].has_lookup
    assert snap[124].pending_cores == 1 and snap[124].best_serial == 422
    keyed = records.keyed_messages(records.decoded_feed(spark.createDataFrame(feed_rows(GOLDEN), FEED_SCHEMA)))
    cutoff = F.timestamp_micros(F.lit(cut))
    batch = {r.id: r for r in buffered.key_state(keyed, JoinSettings(), cutoff).collect()}
    assert {k: (r.pending_cores, r.has_lookup, r.best_serial) for k, r in batch.items()} == {
        k: (r.pending_cores, r.has_lookup, r.best_serial) for k, r in snap.items()
    }


def test_lookup_upsert_keeps_newest_whatever_the_cuts(spark, workdir):
    rows = feed_rows(GOLDEN + LATE)
    write_files(spark, f"{workdir}/in", rows, per_file=2)
    q = (
        stream_feed(spark, f"{workdir}/in/*", max_files_per_trigger=1)
        .writeStream.foreachBatch(LookupUpsert(f"{workdir}/up"))
        .option("checkpointLocation", f"{workdir}/up/_ck")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    got = {r.id: r.serial_number for r in read_snapshot(spark, f"{workdir}/up").collect()}
    assert got == {123: 322, 124: 422, 125: 521}


def test_an_upsert_writes_the_buckets_of_its_own_keys(spark, workdir):
    lookup = '{{"id":{},"serial_number":{},"timestamp":"2023-05-28T10:19:{:02}Z"}}'
    assert read_snapshot(spark, workdir) is None
    upsert = LookupUpsert(workdir, buckets=16)
    many = spark.createDataFrame(feed_rows([(i, lookup.format(i, i, 1)) for i in range(200)]), FEED_SCHEMA)
    one = spark.createDataFrame(feed_rows([(300, lookup.format(7, 1000, 2)), (301, lookup.format(8, 1, 0))], 500), FEED_SCHEMA)
    for batch_id, batch in enumerate((many, one, many, one.limit(0))):
        upsert(batch, batch_id)
    upsert(many, 1)  # a batch that runs again changes nothing
    got = {r.id: r.serial_number for r in read_snapshot(spark, workdir).collect()}
    assert got == {i: i for i in range(200)} | {7: 1000}
    written = spark.read.parquet(f"{workdir}/snapshot/b{1:012d}").select("bucket").distinct().count()
    assert written <= 2


@pytest.mark.parametrize("copies", [1, 2])
def test_topics_count_each_message_once(spark, workdir, copies):
    core = [(1, BASE, "123", b'{"id":123,"color":"gold","can_dance":true,"timestamp":"x"}')] * copies
    lookup = [(7, BASE, "123", b'{"id":123,"serial_number":5,"timestamp":"2023-05-28T10:19:27Z"}')] * copies
    lookup += [(8, BASE, "1", b"\xff\xfe not utf-8")]
    schema = "message_id bigint, publish_time timestamp, ordering_key string, data binary"
    spark.createDataFrame(core, schema).write.parquet(f"{workdir}/core/a")
    spark.createDataFrame(lookup, schema).write.parquet(f"{workdir}/lookup/a")
    job = LiveJob(spark, f"{workdir}/job", lateness_seconds=None, keyed_tables=("keyed_core", "keyed_lookup"))
    job.ingest_topics(stream_topic(spark, f"{workdir}/core/*"), stream_topic(spark, f"{workdir}/lookup/*"))
    job.join()
    job.drain()
    rows = job.enriched().collect()
    assert [(r.seq, r.current_serial) for r in rows] == [(1, 5)]
    assert [r.reason for r in job.quarantine().collect()] == ["bad_utf8"]


def wall_clock_job(spark, workdir, ttl_seconds):
    return LiveJob(spark, f"{workdir}/job", hold_seconds=0, ttl_seconds=ttl_seconds, lateness_seconds=None, clock="processing")


def run_some_batches(job, batches=3, limit=60):
    """Wall-clock timers keep a query going without input, so it is stopped here."""
    q = job.join(continuous=True)
    stop_by = time.monotonic() + limit
    while q.isActive and len(q.recentProgress) < batches and time.monotonic() < stop_by:
        time.sleep(0.1)
    seen = len(q.recentProgress)
    q.stop()
    assert q.exception() is None and seen >= batches


def test_wall_clock_epoch_ends_with_cores_held(spark, workdir):
    rows = feed_rows(
        [
            (0, '{"id":1,"serial_number":7,"timestamp":"2023-05-28T10:19:27Z"}'),
            (10, '{"id":1,"color":"held","can_dance":true,"timestamp":"x"}'),
            (509, '{"id":1,"color":"after","can_dance":true,"timestamp":"x"}'),
        ]
    )
    write_files(spark, f"{workdir}/in", rows, per_file=3)
    job = wall_clock_job(spark, workdir, ttl_seconds=100)
    job.ingest_feed(stream_feed(spark, f"{workdir}/in/*"))
    run_some_batches(job)
    assert [(r.seq, r.current_serial) for r in job.enriched().collect()] == [(1, 7)]
    assert [r.seq for r in job.alerts().collect()] == [2]


@pytest.mark.parametrize("ttl_seconds, known", [(1, []), (86_400, [1])])
def test_wall_clock_forgets_idle_keys(spark, workdir, ttl_seconds, known):
    write_files(spark, f"{workdir}/in", feed_rows([(0, '{"id":1,"serial_number":7,"timestamp":"2023-05-28T10:19:27Z"}')]))
    job = wall_clock_job(spark, workdir, ttl_seconds)
    job.ingest_feed(stream_feed(spark, f"{workdir}/in/*"))
    run_some_batches(job)
    state = spark.read.format("statestore").option("stateVarName", "meta").load(f"{workdir}/job/_checkpoints/join")
    assert [r.id for r in state.select("key.id").collect()] == known


def busy_key(n: int) -> list[tuple]:
    """Messages of one key, several a second, and now and then of another."""
    core = '{{"id":{},"color":"c{}","can_dance":true,"timestamp":"x"}}'
    lookup = '{{"id":{},"serial_number":{},"timestamp":"2023-05-28T10:{:02}:{:02}Z"}}'
    return [
        (i / 7, core.format(1 + (i % 50 == 0), i) if i % 9 else lookup.format(1 + (i % 4 == 0), i, i * 31 % 60, i % 60))
        for i in range(n)
    ]


def test_busy_keys_keep_messages_outside_their_value(spark, workdir, monkeypatch):
    monkeypatch.setattr(processor, "MOST_INLINE", 5)
    monkeypatch.setattr(processor, "SLOT_US", 10_000_000)
    monkeypatch.setattr(processor, "MOST_ROWS", 40)
    rows = feed_rows(busy_key(900))
    write_files(spark, f"{workdir}/in", rows, per_file=300)
    # A short allowance lets the watermark move between the batches.
    job = LiveJob(spark, f"{workdir}/job", lateness_seconds=4)
    job.ingest_feed(stream_feed(spark, f"{workdir}/in/*", max_files_per_trigger=1))
    job.join()
    keyed = records.keyed_messages(records.decoded_feed(spark.createDataFrame(rows, FEED_SCHEMA)))
    cut = int(BASE.timestamp()) * 1_000_000 + 129_000_000
    snap = key_state_snapshot(spark, f"{workdir}/job/_checkpoints/join", 30, 2_592_000, cut).select("id", "pending_cores", "best_serial")
    state = buffered.key_state(keyed, JoinSettings(), F.timestamp_micros(F.lit(cut))).select("id", "pending_cores", "best_serial")
    assert sorted(snap.collect()) == sorted(state.collect()) and min(r.pending_cores for r in snap.collect()) > 0
    parts = spark.read.format("statestore").option("stateVarName", "waiting").load(f"{workdir}/job/_checkpoints/join")
    assert parts.count() > 0
    job.drain()
    batch = buffered.enrich_buffered(keyed, JoinSettings()).select("seq", "current_serial", "release_ts")
    assert sorted(batch.collect()) == sorted(job.enriched().select("seq", "current_serial", "release_ts").collect())


def test_late_copies_of_topic_messages_count_once(spark, workdir):
    day = timedelta(days=1)
    odd = bytes([255, 0, 254])  # not UTF-8
    rows = [(1, BASE, None, b"a"), (2, BASE, "k", odd), (1, BASE, None, b"a"), (3, BASE + 20 * day, "k", b"a"), (2, BASE, "k", odd), (4, BASE, "", b"")]
    rows += [(4, BASE, "", b""), (5, BASE - 90 * day, None, b"late")]
    core = spark.createDataFrame(rows, TOPIC_SCHEMA)
    lookup = spark.createDataFrame(rows[:2], TOPIC_SCHEMA)
    both = both_topics(core, lookup)
    archive = TopicArchive(workdir)
    for batch_id, ids in enumerate(([1, 2], [2, 3], [1, 2, 3, 4], [5, 1], [])):
        archive(both.where(F.col("message_id").isin(ids)), batch_id)
    got = read_archive(spark, workdir).select("topic", "message_id", "ordering_key", "data", F.col("publish_date").cast("string")).collect()
    want = {("core", i, k, d, str(t.date())) for i, t, k, d in rows} | {("lookup", i, k, d, str(t.date())) for i, t, k, d in rows[:2]}
    assert len(got) == len(want) and {(r[0], r[1], r[2], bytes(r[3]), r[4]) for r in got} == want


def test_keys_that_fall_silent_are_noted_once(spark, workdir):
    ttl = 100
    core = '{"id":1,"color":"x","can_dance":true,"timestamp":"x"}'
    other = '{"id":2,"serial_number":5,"timestamp":"2023-05-28T10:19:27Z"}'
    # The third message comes a microsecond before the epoch would end, the fourth exactly at its end.
    times = [(0, core), (40, core), (140 - 1e-6, core), (240 - 1e-6, core), (300, other), (1000, other), (1001, core)]
    write_files(spark, f"{workdir}/in", feed_rows(times), per_file=2)
    job = LiveJob(spark, f"{workdir}/job", ttl_seconds=ttl, lateness_seconds=10)
    job.ingest_feed(stream_feed(spark, f"{workdir}/in/*", max_files_per_trigger=1))
    job.note_silent_keys()
    early = job.expiries().count()
    job.end_input()
    job.note_silent_keys()
    rows = job.expiries().collect()
    at = lambda t: round((t.replace(tzinfo=timezone.utc) - BASE).total_seconds(), 6)
    got = sorted((r.id, at(r.first_ts), at(r.last_ts), at(r.expires_at), r.cores, r.lookups) for r in rows)
    assert got == [
        (1, 0, 139.999999, 239.999999, 3, 0),
        (1, 239.999999, 239.999999, 339.999999, 1, 0),
        (1, 1001, 1001, 1101, 1, 0),
        (2, 300, 300, 400, 0, 1),
        (2, 1000, 1000, 1100, 0, 1),
    ]
    assert early == 3


@pytest.mark.parametrize("own, used", [("128m", 32 << 20), ("1m", 1 << 20)])
def test_a_live_job_reads_files_in_bounded_splits(spark, workdir, own, used):
    write_files(spark, f"{workdir}/feed", feed_rows(GOLDEN), per_file=8)
    key, seen = "spark.sql.files.maxPartitionBytes", []
    before = spark.conf.get(key)
    spark.conf.set(key, own)
    try:
        writer = stream_feed(spark, f"{workdir}/feed/*").writeStream
        job = LiveJob(spark, f"{workdir}/job")
        job._run(writer.foreachBatch(lambda batch, _: seen.append(batch.sparkSession.conf.get(key))), "splits").awaitTermination()
        assert seen == [str(used)] and spark.conf.get(key) == own
    finally:
        spark.conf.set(key, before)


def test_feed_records_say_up_to_when_they_are_complete(spark, workdir):
    write_files(spark, f"{workdir}/in", feed_rows([(at, GOLDEN[0][1]) for at in (0, 500, 300)]), per_file=3)
    job = LiveJob(spark, f"{workdir}/job", lateness_seconds=400)
    job.ingest_feed(stream_feed(spark, f"{workdir}/in/*"))
    start = int(BASE.timestamp()) * 1_000_000
    assert {r.complete_us for r in spark.read.parquet(f"{workdir}/job/keyed/*").collect()} == {start + 100_000_000}


def test_topic_records_are_complete_up_to_the_slower_topic(spark, workdir):
    core = b'{"id":1,"color":"x","can_dance":true,"timestamp":"x"}'
    lookup = b'{"id":1,"serial_number":5,"timestamp":"2023-05-28T10:19:27Z"}'
    for name, at, data in (("core", 900, core), ("lookup", 500, lookup)):
        spark.createDataFrame([(1, BASE + timedelta(seconds=at), "1", data)], TOPIC_SCHEMA).write.parquet(f"{workdir}/{name}")
    job = LiveJob(spark, f"{workdir}/job", lateness_seconds=400)
    job.ingest_topics(stream_topic(spark, f"{workdir}/core"), stream_topic(spark, f"{workdir}/lookup"))
    start = int(BASE.timestamp()) * 1_000_000
    found = [spark.read.parquet(f"{workdir}/job/{table}/*").first().complete_us for table in ("keyed_core", "keyed_lookup")]
    # A core may be seen before the lookups of a later batch, never before those of its own.
    assert found == [start + 100_000_000, None]


def test_tasks_of_a_large_batch_get_similar_shares(spark):
    rows = spark.range(16 * TASK_ROWS)
    block = F.floor(F.col("id") / block_size(rows, "id", largest=BLOCK_ROWS))
    shares = rows.repartition(16, F.lit(0), block).groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in shares) < 2 * TASK_ROWS
