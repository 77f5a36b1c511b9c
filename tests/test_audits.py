"""Audits and repairs of the live output, counts behind the live join, and the
buffered join under other field names, on small rows made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from test_buffered import keyed_rows, machine_result
from test_streaming import GOLDEN, feed_rows, write_files

from keystamp.config import JoinSettings
from keystamp.plans import audit_jobs, replay_jobs, report_jobs
from keystamp.plans.common import keyed
from keystamp.sources import stream_feed
from keystamp.sources.tables import EVENTS_SCHEMA
from keystamp.streaming.jobs import LiveJob

DAY = datetime(2024, 3, 1, tzinfo=timezone.utc)
NO_ROWS = "seq long, release_ts timestamp"


def test_clicks_get_latest_purchase(spark, workdir):
    rng = random.Random(5)
    rows, same = [], []
    for n in range(150):
        user, t = rng.randrange(3), rng.randrange(20 * 86400)
        if rng.random() < 0.5:
            rows.append((n, DAY + timedelta(seconds=t), user, rng.choice(["click", "view"]), 1.0))
            same.append((n, "core", user, float(t), None, None, None))
        else:
            value = rng.randrange(1, 999) / 4
            rows.append((n, DAY + timedelta(seconds=t), user, "purchase", value))
            same.append((n, "lookup", user, float(t), None, t, value))
    inf = float("inf")
    odd = [(900, DAY, 0, "purchase", inf), (901, DAY, 0, "purchase", None), (902, None, 0, "click", 1.0), (903, DAY, None, "click", 1.0),
           (904, DAY, 0, "Click", 1.0), (905, DAY, 0, None, 1.0), (906, DAY, 0, "purchase", float("nan"))]
    spark.createDataFrame(rows + odd, EVENTS_SCHEMA).write.parquet(f"{workdir}/events.parquet")
    got = {r.event_id: r.last_purchase for r in replay_jobs.purchases_on_clicks(spark, workdir).collect()}
    brute = machine_result(same, 6 * 3600, 36 * 3600)
    assert got == {n: value for n, (_, value) in brute.items() if value is not None}
    assert got


def test_repeated_event_ids_are_separate_events(spark, workdir):
    rows = [(1, DAY, 5, "view", None), (1, DAY, 5, "view", None), (2, DAY, 5, "purchase", 2.5), (2, DAY, 5, "purchase", 3.5)]
    spark.createDataFrame(rows, EVENTS_SCHEMA).write.parquet(f"{workdir}/events.parquet")
    got = replay_jobs.purchases_on_clicks(spark, workdir).collect()
    assert [(r.event_id, r.last_purchase) for r in got] == [(1, 3.5), (1, 3.5)]


@pytest.mark.parametrize("per_file", [1, 20])
def test_hours_are_counted_once_and_whole(spark, workdir, per_file):
    later = [(7200, '{"id":123,"color":"red","can_dance":true,"timestamp":"2023-05-28T12:19:27+00:00"}')]
    write_files(spark, f"{workdir}/in", feed_rows(GOLDEN + later), per_file)
    job = LiveJob(spark, f"{workdir}/job")
    job.ingest_feed(stream_feed(spark, f"{workdir}/in/*", max_files_per_trigger=1))
    job.count_by_hour()
    job.end_input()
    job.count_by_hour()
    rows = job.hourly_counts().select(F.date_format("hour", "yyyy-MM-dd HH:mm"), "records", "ids").collect()
    assert sorted(map(tuple, rows)) == [("2023-11-14 22:00", 4, 3), ("2023-11-15 00:00", 1, 1)]


def fates(spark, enriched):
    messages = [(1, "invalid", False), (2, "neither", False), (3, "core", True), (4, "both", True), (5, "core", True), (6, "lookup", False)]
    at = [(s, DAY) for s in enriched]
    sinks = {
        "invalid": spark.createDataFrame([(1, None)], NO_ROWS),
        "late": spark.createDataFrame([(1, None), (2, None), (3, None)], NO_ROWS),
        "enriched": spark.createDataFrame(at, NO_ROWS),
        "unmatched": spark.createDataFrame([(5, DAY)], NO_ROWS),
    }
    frame = spark.createDataFrame(messages, "seq long, kind string, is_core boolean")
    return {r.seq: r.fate for r in audit_jobs.message_fates(frame, sinks).collect()}


def test_every_message_has_one_fate(spark):
    assert fates(spark, [4]) == {1: "invalid", 2: "ignored", 3: "late", 4: "enriched", 5: "unmatched", 6: "lookup"}


@pytest.mark.parametrize("enriched", [[], [4, 4], [4, 5], [4, 3], [4, 99]])
def test_lost_or_repeated_messages_fail_the_audit(spark, enriched):
    with pytest.raises(PySparkException, match="message lost or repeated"):
        fates(spark, enriched)


def test_corrections_turn_old_rows_into_new(spark):
    schema = "seq long, id long, color string, can_dance boolean, current_serial long, timestamp string, release_ts timestamp"
    row = lambda seq, serial, s: (seq, 7, None, True, serial, "t", DAY + timedelta(seconds=s))
    old = spark.createDataFrame([row(1, 10, 0), row(2, 10, 0), row(3, 10, 0), row(4, 10, 0)], schema)
    new = spark.createDataFrame([row(1, 10, 0), row(2, 11, 0), row(3, 10, 5), row(5, 12, 0)], schema)
    changes = audit_jobs.corrections(old, new)
    assert {(r.seq, r.change, r.old_serial, r.new_serial) for r in changes.collect()} == {
        (2, "update", 10, 11), (3, "update", 10, 10), (4, "delete", 10, None), (5, "insert", None, 12)
    }
    assert sorted(audit_jobs.corrected(old, changes).collect()) == sorted(new.collect())


def test_release_lag_waits_for_the_watermark(spark):
    rows = [
        (0, "core", 1, 0.0, "red", None, None),
        (1, "core", 9, 3620.0, None, None, None),  # ten seconds short of passing key 1's buffer
        (2, "core", 2, 3640.5, "red", None, None),
        (3, "core", 1, 10.0, "red", None, None),  # late
    ]
    everything = keyed_rows(spark, rows)
    got = audit_jobs.release_lags(everything, everything.where("id < 9"), JoinSettings(30, 1000)).collect()
    assert {tuple(r) for r in got} == {(1, 0.5, True, 1, 0, 3610.5, 3610.5, 3640.5), (2, 0.5, True, 1, 1, None, None, None)}


def test_estimates_stay_near_exact_figures(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    exact = {
        r.day: r.n for r in keyed(spark, folder).groupBy(F.to_date("arrival_ts").alias("day")).agg(F.countDistinct("id").alias("n")).collect()
    }
    found = {r["day"]: r["keys"] for r in report_jobs.approx_keys_by_day(spark, folder).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[d] - n) <= max(1, 0.05 * n) for d, n in exact.items())
    left = replay_jobs.buffered_enrichment_all(spark, folder)
    waits = sorted((r.release_ts - r.arrival_ts).total_seconds() for r in left.collect())
    for q, value in report_jobs.approx_delay_quantiles(spark, folder).collect():
        near = [waits[min(len(waits) - 1, max(0, int(q * len(waits)) + d))] for d in (-2, 2)]
        assert near[0] <= value <= near[1]
