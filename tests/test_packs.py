"""Packs of records that the live join is given and returns."""

from __future__ import annotations

from pyspark.sql import functions as F

from keystamp.session import ship_package
from keystamp.streaming.ingest import KEYED_SCHEMA
from keystamp.streaming.machine import CORE, LOOKUP, Message, Released
from keystamp.streaming.packs import buffers_frame, pack_records, released_cores, unpacked


def test_packs_hold_every_field_and_leave_out_control_rows(spark):
    ship_package(spark)
    core = (7, "core", 1, 1, None, 5, None, None, 'r"é\n', True, "2026-01-05T00:00:00Z", 3)
    lookup = (8, "lookup", 2, 0, None, 6, -9, 2**53 + 1, None, None, "t", None)
    control = (None, "drain", 0, 1, None, 9, None, None, None, None, None, None)
    rows = spark.createDataFrame([core, lookup, control], KEYED_SCHEMA)
    packs = pack_records(rows.coalesce(1)).orderBy("id").toPandas()
    assert packs["id"].tolist() == [7, 8] and packs["complete_us"].tolist() == [3, 0]
    assert list(unpacked(packs)) == [
        [Message(5, 1, 1, CORE, None, None, 'r"é\n', True, "2026-01-05T00:00:00Z")],
        [Message(6, 0, 2, LOOKUP, -9, 2**53 + 1, None, None, "t")],
    ]


def test_a_busy_key_reaches_the_join_in_few_rows(spark):
    ship_package(spark)
    n = F.col("n")
    records = spark.range(20_000, numPartitions=1).withColumnRenamed("id", "n").select(
        F.lit(7).cast("bigint").alias("id"),
        F.lit("core").alias("kind"),
        n.alias("seq"),
        F.lit(1).alias("src"),
        (20_000 - n).alias("a_us"),
        *[F.lit(None).cast(KEYED_SCHEMA[c].dataType).alias(c) for c in ("p_us", "serial_number", "color", "can_dance", "timestamp")],
        n.alias("complete_us"),
    )
    packs = pack_records(records).toPandas()
    assert len(packs) == 2 and packs["complete_us"].max() == 19_999
    assert sorted(m.seq for messages in unpacked(packs) for m in messages) == list(range(20_000))


def test_released_cores_come_back_from_one_row_for_each_buffer(spark):
    cores = [
        Released(2**53 + 1, 1_500_000, 'r"é\n', True, "2026-01-05T00:00:00Z", -(2**53) - 1, 31, True, False),
        Released(2, 2_000_000, None, None, None, None, 31, False, False),
        Released(3, 70_000_000, "", False, "t", 5, 100, True, True),
    ]
    frame = buffers_frame(7, cores)
    assert len(frame) == 2
    texts = list(zip(frame["id"], [31, 100], frame["cores"]))
    buffers = spark.createDataFrame(texts, "id bigint, second bigint, cores string")
    rows = released_cores(buffers.select("id", F.timestamp_seconds("second").alias("release_ts"), "cores"))
    found = rows.select("*", F.unix_micros("arrival_ts").alias("a"), F.unix_seconds("release_ts").alias("release")).orderBy("a").collect()
    assert [
        Released(r.seq, r.a, r.color, r.can_dance, r.timestamp, r.current_serial, r.release, r.matched, r.from_history) for r in found
    ] == cores
    assert {r.id for r in found} == {7}
