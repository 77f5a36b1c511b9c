"""Jobs over the two topics and the history, on a few messages made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from keystamp.plans import history_jobs, topic_jobs
from keystamp.sources import HISTORY_SCHEMA, TOPIC_SCHEMA

T0 = datetime(2026, 1, 5, 10, tzinfo=timezone.utc)
CORE = b'{"id":7,"color":"red","can_dance":true,"timestamp":"2026-01-05T10:00:00Z","serial_number":"ignored here"}'
CORES = [(1, CORE), (1, CORE), (2, b"\xff\xfe"), (3, b'{"id":7,"color":"red"}'), (4, b"")]
LOOKUPS = [
    (1, b'{"id":7,"serial_number":5,"timestamp":"2026-01-05T10:00:00Z"}'),
    (2, b'{"id":7,"serial_number":"x","timestamp":"2026-01-05T10:00:00Z"}'),
    (3, b'{"id":7,"serial_number":5,"timestamp":"2026-02-30T10:00:00Z"}'),
]


def write_topics(spark, folder):
    for name, messages in (("core_topic", CORES), ("lookup_topic", LOOKUPS)):
        rows = [(n, T0, "7", bytearray(data)) for n, data in messages]
        spark.createDataFrame(rows, TOPIC_SCHEMA).write.parquet(f"{folder}/{name}.parquet")


def test_each_topic_message_is_decoded_once(spark, workdir):
    write_topics(spark, workdir)
    got = {(r.topic, r.message_id): (r.text, r.utf8_ok, r.copies) for r in topic_jobs.topic_messages(spark, workdir).collect()}
    assert len(got) == 7
    assert got["core", 1] == (CORE.decode(), True, 2)
    assert got["core", 2] == (None, False, 1)
    assert got["core", 4] == ("", True, 1)
    assert got["lookup", 1] == (LOOKUPS[0][1].decode(), True, 1)


def test_topic_quarantine_names_the_first_fault(spark, workdir):
    write_topics(spark, workdir)
    got = {(r.topic, r.message_id, r.reason) for r in topic_jobs.topic_quarantine(spark, workdir).collect()}
    assert got == {
        ("core", 2, "bad_utf8"), ("core", 3, "bad_core"), ("core", 4, "bad_json"), ("lookup", 2, "bad_serial"), ("lookup", 3, "bad_timestamp")
    }


def test_prewarm_messages_hold_each_keys_latest_lookup(spark, workdir):
    later = T0 + timedelta(hours=1)
    rows = [
        (1, 7, 70, "2026-01-05T09:00:00Z", later, later),
        (2, 7, 71, "2026-01-05T09:30:00+00:00", T0, T0),
        (3, 8, 80, "2026-01-05T09:00:00Z", later, later),
        (4, 9, 90, "no instant", T0, T0),
        (5, None, 1, "2026-01-05T09:00:00Z", T0, T0),
    ]
    spark.createDataFrame(rows, HISTORY_SCHEMA).write.parquet(f"{workdir}/lookup_history.parquet")
    got = history_jobs.prewarm_messages(spark, workdir).collect()
    assert {(r.id, r.arrival_ts.replace(tzinfo=timezone.utc), r.value) for r in got} == {
        (7, T0, '{"id":7,"serial_number":71,"timestamp":"2026-01-05T09:30:00+00:00"}'),
        (8, later, '{"id":8,"serial_number":80,"timestamp":"2026-01-05T09:00:00Z"}'),
    }
    assert all(json.loads(r.value)["id"] == r.id for r in got)
