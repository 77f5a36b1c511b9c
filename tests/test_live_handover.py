"""Handing a live job's state to a new job, what changed in it, and the second
chance for cores released without a lookup."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import functions as F

from keystamp.sources import stream_feed
from keystamp.streaming import processor
from keystamp.streaming.jobs import LiveJob
from keystamp.streaming.state_reader import state_changes
from test_streaming import BASE, feed_rows, write_files


def core(key, color="red"):
    return f'{{"id":{key},"color":"{color}","can_dance":true,"timestamp":"2023-05-28T10:19:27Z"}}'


def lookup(key, serial):
    return f'{{"id":{key},"serial_number":{serial},"timestamp":"2023-05-28T10:19:27Z"}}'


def ingested(spark, root, name, rows, **kw):
    write_files(spark, f"{root}/{name}-in", rows, per_file=len(rows))
    job = LiveJob(spark, f"{root}/{name}", **kw)
    return job, stream_feed(spark, f"{root}/{name}-in/*")


def test_new_job_takes_over_all_state(spark, workdir, monkeypatch):
    # Few messages fit into a key's own value, so all kinds of state are in use.
    monkeypatch.setattr(processor, "MOST_INLINE", 2)
    large = 2**60 + 1
    first = feed_rows(
        [(0, lookup(1, large)), (4, core(1)), (5, core(2)), *[(6, core(3))] * 5, (7200, core(4)), *[(7200, core(5))] * 5]
    )
    rest = feed_rows([(7205, lookup(4, 40)), (7206, lookup(5, 50)), (7210, core(1)), (10, core(6))], first_seq=len(first))
    old, stream = ingested(spark, workdir, "old", first, partitions=3)
    old.ingest_feed(stream)
    old.join()
    new, stream = ingested(spark, workdir, "new", rest, partitions=5)
    new.take_over(old)
    new.take_over(old)  # does nothing more
    new.ingest_feed(stream)
    new.join()
    new.drain()
    whole, stream = ingested(spark, workdir, "whole", first + rest)
    whole.ingest_feed(stream)
    whole.join()
    whole.drain()
    for table in (LiveJob.enriched, LiveJob.alerts):
        assert sorted(table(new).collect()) == sorted(table(whole).collect())
    assert {r.current_serial for r in new.enriched().where("id = 1").collect()} == {large}
    # Late only because of what the old job had read.
    assert [r.seq for r in new.late().collect()] == [rest[-1][0]]


def test_changes_bring_a_copy_of_the_state_up_to_date(spark):
    schema = "id bigint, pending_cores bigint, has_lookup boolean, best_serial bigint, expires_at timestamp"
    then, later = BASE, BASE + timedelta(days=1)
    same, gone = (1, 0, True, None, then), (2, 1, False, None, then)
    old = spark.createDataFrame([same, gone, (3, 1, False, None, then)], schema)
    new = spark.createDataFrame([same, (3, 0, True, 7, later), (4, 2, False, None, later)], schema)
    got = {r.id: r for r in state_changes(old, new).collect()}
    assert {key: r.change for key, r in got.items()} == {2: "removed", 3: "updated", 4: "added"}
    assert (got[3].old_best_serial, got[3].new_best_serial, got[3].new_pending_cores) == (None, 7, 0)
    assert got[2].new_has_lookup is None and got[4].old_has_lookup is None
    assert state_changes(old.limit(0), old.limit(0)).isEmpty()


def test_unmatched_cores_get_the_next_lookup_once(spark, workdir):
    messages = [
        *[(0, core(key)) for key in (1, 2, 3, 4, 4)],
        (30, lookup(1, 10)),  # at the release itself
        (31, lookup(1, 11)),
        (129, lookup(2, 20)),  # the last second of the wait
        (130, lookup(3, 30)),  # exactly at its end
    ]
    job, stream = ingested(spark, workdir, "job", feed_rows(messages))
    job.ingest_feed(stream)
    job.retry_unmatched(wait_seconds=100)
    job.end_input()
    job.retry_unmatched(wait_seconds=100)
    waited = F.col("lookup_ts").cast("long") - F.col("release_ts").cast("long")
    got = job.retried().select("seq", "id", "current_serial", "lookup_seq", waited.alias("waited")).orderBy("seq").collect()
    assert [tuple(r) for r in got] == [
        (0, 1, 10, 5, 0), (1, 2, 20, 7, 99), (2, 3, None, None, None), (3, 4, None, None, None), (4, 4, None, None, None),
    ]
