"""Decoding and validation of JSON messages against a plain-Python statement
of the rules, on odd rows built here."""

from __future__ import annotations

from datetime import datetime, timezone

import pyref
import pytest
from pyspark.sql import functions as F

from keystamp.functions.instants import parse_iso_instant
from keystamp.operators import records
from keystamp.operators.decode import decode_messages

# Made-up messages covering the valid and invalid forms.
MESSAGES = [
    '{"id":1,"color":"gold","can_dance":true,"timestamp":"2023-05-28T10:19:27+00:00"}',
    '{"id":1,"serial_number":321,"timestamp":"2023-05-28T10:19:27+00:00"}',
    '  {"id": "12", "color": null, "can_dance": null, "timestamp": null}\n',
    '{"id":"-7","serial_number":"  42 ","timestamp":"2023-05-28T10:19:27Z"}',
    '{"id":2,"serial_number":3.9,"timestamp":"2023-05-28T12:19:27+0200"}',
    '{"id":2,"serial_number":-2.5,"timestamp":"2023-05-28T10:19:27.5+00:00"}',
    '{"id":2,"serial_number":true,"timestamp":"2023-05-28T10:19:27.123456-05:30"}',
    '{"id":2,"serial_number":"3.9","timestamp":"2023-05-28T10:19:27Z"}',
    '{"id":2,"serial_number":null,"timestamp":"2023-05-28T10:19:27Z"}',
    '{"id":2,"serial_number":"n/a","timestamp":"2023-05-28T10:19:27Z"}',
    '{"id":2,"serial_number":1e400,"timestamp":"2023-05-28T10:19:27Z"}',
    '{"id":2,"serial_number":12345678901234567890,"timestamp":"2023-05-28T10:19:27Z"}',
    '{"id":2,"serial_number":5,"timestamp":"2023-05-28T10:19:27"}',
    '{"id":2,"serial_number":5,"timestamp":"2023-02-30T10:19:27Z"}',
    '{"id":2,"serial_number":5,"timestamp":"2023-05-28T10:19:27+02"}',
    '{"id":2,"serial_number":5,"timestamp":"2023-05-28T10:19:27.1234567Z"}',
    '{"id":2,"serial_number":5,"timestamp":" 2023-05-28T10:19:27Z"}',
    '{"id":2,"serial_number":5}',
    '{"id":3,"color":"x","can_dance":"yes","timestamp":"t"}',
    '{"id":3,"color":"x","timestamp":"t"}',
    '{"id":3,"color":"x","can_dance":false}',
    '{"id":3,"color":5,"can_dance":false,"timestamp":"t"}',
    '{"id":3,"color":"x","can_dance":false,"timestamp":7}',
    '{"id":3,"color":"x","can_dance":true,"timestamp":"t","current_serial":9,"fw":"1"}',
    '{"id":4,"color":"GOLD","can_dance":true,"serial_number":"77","timestamp":"2023-05-28T10:19:27Z"}',
    '{"id":4,"color":"x","can_dance":true,"serial_number":"bad","timestamp":"2023-05-28T10:19:27Z"}',
    '{"id":null,"color":"x","can_dance":true,"timestamp":"t"}',
    '{"color":"x","can_dance":true,"timestamp":"t"}',
    '{"id":"abc","serial_number":1,"timestamp":"2023-05-28T10:19:27Z"}',
    '{"id":1.5,"serial_number":1,"timestamp":"2023-05-28T10:19:27Z"}',
    '{"id":99999999999999999999,"serial_number":1,"timestamp":"2023-05-28T10:19:27Z"}',
    '{"id":5,"heartbeat":true}',
    '{"heartbeat":true}',
    '{"Color":"x","id":1}',
    '{"id":6,"color":"caf\\u00e9","can_dance":true,"timestamp":"t"}',
    "{'id':1,'color':'x'}",
    '{"id":1,"color":"a","can_dance":true,"timestamp":"t"}{"id":2}',
    '{"id":1,"color":"a","can_dance":true,"timestamp":"t"} junk }',
    '{"id":1,"color":"a","can_dance":true,"timestamp":"t"},"end",{}',
    '{"id":1,"color":"a","can_dance":true,"timestamp":"t"},"end"] {}',
    '{"id":1,"color":"a","can_dance":true,"timestamp":"t"},1] {}',
    '{"id":1,"id":7,"color":"a","can_dance":true,"timestamp":"t"}',
    "[1,2]",
    "null",
    "{bad",
    "",
    '{"id":1,"color":"x","can_dance":tru',
    None,
]


@pytest.fixture(scope="module")
def decoded(spark):
    df = spark.createDataFrame([(i, datetime(2026, 1, 5, tzinfo=timezone.utc), m) for i, m in enumerate(MESSAGES)],
                               "seq bigint, arrival_ts timestamp, value string")
    return records.decoded_feed(df).drop("obj").collect()


def test_kinds_reasons_and_keys_match_the_rules(decoded):
    for row in decoded:
        assert (row.kind, row.reason, row.id) == pyref.classify(MESSAGES[row.seq]), MESSAGES[row.seq]


def test_projected_values(decoded):
    by_seq = {r.seq: r for r in decoded}
    assert by_seq[2].color is None and by_seq[2].can_dance is None and by_seq[2].id == 12
    assert by_seq[3].serial_number == 42 and by_seq[3].id == -7
    assert by_seq[4].serial_number == 3 and by_seq[5].serial_number == -2 and by_seq[6].serial_number == 1
    assert by_seq[34].color == "café"
    assert by_seq[24].kind == "both" and by_seq[24].serial_number == 77 and by_seq[24].color == "GOLD"
    assert by_seq[4].payload_ts == datetime(2023, 5, 28, 10, 19, 27)


def test_keyed_messages_split_both_and_keep_duplicates(spark):
    # Made-up rows: one message with both kinds, and one delivered twice.
    both = '{"id":4,"color":"c","can_dance":true,"serial_number":7,"timestamp":"2023-05-28T10:19:27Z"}'
    core = '{"id":4,"color":"c","can_dance":true,"timestamp":"x"}'
    df = spark.createDataFrame(
        [(1, datetime(2026, 1, 5), both), (2, datetime(2026, 1, 5), core), (3, datetime(2026, 1, 5), core)],
        "seq bigint, arrival_ts timestamp, value string",
    )
    rows = records.keyed_messages(records.decoded_feed(df)).orderBy("seq", "kind").collect()
    assert [(r.seq, r.kind) for r in rows] == [(1, "core"), (1, "lookup"), (2, "core"), (3, "core")]
    assert rows[0].current_serial == 0 and rows[1].current_serial is None and rows[1].serial_number == 7


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2023-05-28T10:19:27+00:00", datetime(2023, 5, 28, 10, 19, 27)),
        ("2023-05-28T10:19:27Z", datetime(2023, 5, 28, 10, 19, 27)),
        ("2023-05-28T12:19:27+0200", datetime(2023, 5, 28, 10, 19, 27)),
        ("2023-05-28T10:19:27.5+00:00", datetime(2023, 5, 28, 10, 19, 27, 500000)),
        ("2023-05-28T10:19:27.123456-05:30", datetime(2023, 5, 28, 15, 49, 27, 123456)),
        ("2023-05-28T10:19:27-00:00", datetime(2023, 5, 28, 10, 19, 27)),
        ("2024-02-29T23:59:59.999999+23:59", datetime(2024, 2, 29, 0, 0, 59, 999999)),
        ("2023-05-28T10:19:27", None),
        ("2023-05-28", None),
        ("2023-05-28T10:19:27+02", None),
        ("2023-05-28T10:19:27.1234567Z", None),
        ("2023-02-30T10:19:27Z", None),
        ("2023-05-28 10:19:27Z", None),
        ("2023-05-28T24:00:00Z", None),
        ("2023-05-28T10:19:60Z", None),
        (" 2023-05-28T10:19:27Z", None),
        ("2023-05-28T10:19:27Z\n", None),
        ("junk", None),
    ],
)
def test_instants(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_iso_instant(F.col("t")).alias("p")).first().p
    assert got == expected
    ref = pyref.parse_instant(text)
    assert (ref.replace(tzinfo=None) if ref else None) == expected


def test_topic_accepts_only_its_kind(spark):
    # Made-up topic message carrying both marker fields.
    text = '{"id":1,"color":"x","can_dance":true,"serial_number":"bad","timestamp":"t"}'
    df = spark.createDataFrame([(1, text)], "message_id bigint, text string")
    core = decode_messages(df, "text", "core").first()
    lookup = decode_messages(df, "text", "lookup").first()
    assert (core.kind, core.reason) == ("core", None)
    assert (lookup.kind, lookup.reason) == ("invalid", "bad_serial")
    assert pyref.classify(text, "core")[:2] == ("core", None)
    assert pyref.classify(text, "lookup")[:2] == ("invalid", "bad_serial")
