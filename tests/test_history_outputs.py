"""Jobs over a small feed and history, written by hand for these tests."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from keystamp.operators import records
from keystamp.plans import history_jobs, output_jobs, report_jobs
from keystamp.sources.sinks import read_table

T0 = datetime(2026, 1, 5, 10)
FEED = [  # minutes after T0, message
    (0, '{"id":1,"color":"a","can_dance":true,"timestamp":"2026-01-05T10:00:00Z"}'),
    (1, '{"id":1,"serial_number":5,"timestamp":"2026-01-05T10:00:00Z"}'),
    (2, '{"id":1,"serial_number":6,"timestamp":"2026-01-05T12:00:00+00:00"}'),
    (3, '{"id":1,"color":"b","can_dance":true,"timestamp":"2026-01-05T11:59:59Z"}'),
    (4, '{"id":1,"color":"c","can_dance":true,"timestamp":"2026-01-04T00:00:00Z"}'),
    (5, '{"id":2,"color":"d","can_dance":true,"timestamp":"2026-01-05T10:00:00Z"}'),
    (6, '{"id":1,"color":"e","can_dance":null,"timestamp":"no instant"}'),
    (70, '{"id":1,"color":7,"timestamp":"x"}'),
    (71, "{bad"),
    (72, '{"id":1,"serial_number":5,"timestamp":"2026-01-05T10:00:00Z"}'),
    (130, '{"other":1}'),
]
HISTORY = [
    (1, 1, 3, "2026-01-03T00:00:00Z", T0, T0),
    (2, 1, 4, "2026-01-05T10:00:00Z", T0, T0),
    (3, 1, 5, "2026-01-05T10:00:00Z", T0 + timedelta(minutes=1), T0),
    (4, None, None, None, T0, T0),
    (5, None, None, None, T0, T0),
]


@pytest.fixture()
def folder(spark, workdir):
    feed = [(i, T0 + timedelta(minutes=m), v) for i, (m, v) in enumerate(FEED)]
    spark.createDataFrame(feed, "seq bigint, arrival_ts timestamp, value string").write.parquet(f"{workdir}/mixed_feed.parquet")
    columns = "record_id bigint, id bigint, serial_number bigint, timestamp string, published_at timestamp, loaded_at timestamp"
    spark.createDataFrame(HISTORY, columns).write.parquet(f"{workdir}/lookup_history.parquet")
    return workdir


def test_point_in_time(spark, folder):
    got = {r.color: r.current_serial for r in history_jobs.point_in_time(spark, folder).collect()}
    # The lookups of 10:00 tie; the feed's own arrived last.  The one of 12:00 is too new.
    assert got == {"a": 5, "b": 5, "c": 3, "d": None, "e": None}


def test_archive_holds_each_update_once(spark, folder):
    for _ in range(2):
        history_jobs.extend_history(spark, folder, f"{folder}/archive")
    rows = read_table(spark, f"{folder}/archive").collect()
    got = sorted((r.serial_number or 0, (r.published_at - T0).seconds // 60, r.source, r.copies) for r in rows)
    assert got == [(0, 0, "history", 2), (3, 0, "history", 1), (4, 0, "history", 1), (5, 1, "history", 2), (5, 72, "feed", 1), (6, 2, "feed", 1)]


def test_hours_with_invalid_messages_load_nothing(spark, folder):
    for _ in range(2):
        hours = output_jobs.load_by_hour(spark, folder, f"{folder}/load").orderBy("hour").collect()
    assert [tuple(r)[1:] for r in hours] == [(7, True, 7, None, None), (3, False, 0, 7, "bad_core"), (1, True, 0, None, None)]
    assert sorted(r.seq for r in read_table(spark, f"{folder}/load/records").collect()) == list(range(7))


def test_strict_decoding_stops_at_an_invalid_message(spark, folder):
    decoded = records.decoded_feed(spark.read.parquet(f"{folder}/mixed_feed.parquet"))
    assert records.fail_on_invalid(decoded.where("seq < 7")).count() == 7
    with pytest.raises(Exception, match="seq 7: bad_core"):
        records.fail_on_invalid(decoded.where(F.col("seq") <= 7)).collect()


def test_faulty_fields(spark, folder):
    got = {(r.reason, r.field): r.messages for r in report_jobs.invalid_fields(spark, folder).collect()}
    assert got == {("bad_json", "value"): 1, ("bad_core", "color"): 1, ("bad_core", "can_dance"): 1}
