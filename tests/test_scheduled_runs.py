"""Weekly runs of the buffered join, and publication of changed days."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone

from keystamp.config import JoinSettings
from keystamp.operators import buffered, records
from keystamp.plans.replay_jobs import ENRICHED_COLUMNS
from keystamp.plans.weekly_jobs import enrich_weeks
from keystamp.sources import FEED_SCHEMA
from keystamp.sources.days import publish_days, read_days

MONDAY = datetime(2024, 1, 1, tzinfo=timezone.utc)


def messages(spark):
    """Made-up cores and lookups of five keys over six weeks, the fourth of them empty."""
    rng, rows = random.Random(5), []
    for seq in range(400):
        at = rng.randrange(6 * 7 * 24) * 3600
        if at // (7 * 86400) == 3:
            continue
        what = '"serial_number":%d' % seq if rng.random() < 0.3 else '"color":"red","can_dance":true'
        text = '{"id":%d,%s,"timestamp":"2023-05-28T10:%02d:27Z"}' % (rng.randrange(5), what, rng.randrange(60))
        rows.append((seq, MONDAY + timedelta(seconds=at), text))
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_weekly_runs_equal_one_replay(spark, workdir):
    # A hold of two days carries buffers over most week ends, and some end on a Monday at 00:00.
    feed, settings = messages(spark), JoinSettings(2 * 86400, 5 * 86400)
    runs = enrich_weeks(feed, workdir, settings)
    whole = buffered.enrich_buffered(records.keyed_messages(records.decoded_feed(feed)), settings)
    assert sorted(runs.select(*ENRICHED_COLUMNS).collect()) == sorted(whole.select(*ENRICHED_COLUMNS).collect())
    weeks = {r.run_week for r in runs.collect()}
    assert min(weeks) == date(2024, 1, 1) and max(weeks) == date(2024, 2, 5)
    for r in runs.where("release_ts <= timestamp'2024-02-05'").collect():
        before = r.release_ts.replace(tzinfo=timezone.utc) - timedelta(microseconds=1)
        assert r.run_week == (before - timedelta(days=before.weekday())).date()
    assert enrich_weeks(feed, workdir, settings).count() == whole.count()


def test_weekly_runs_of_an_empty_feed(spark, workdir):
    assert enrich_weeks(spark.createDataFrame([], FEED_SCHEMA), workdir).isEmpty()


def test_only_changed_days_are_rewritten(spark, workdir):
    days = [date(2024, 1, d) for d in (1, 2, 3, 4)]
    schema = "day date, seq bigint, value bigint, note string"
    old = [(days[0], 1, 10, "a"), (days[1], 2, 20, None), (days[1], 2, 20, None), (days[2], 3, 30, "c")]
    new = [(days[0], 1, 10, "a"), (days[1], 2, 20, None), (days[1], 4, None, "d"), (days[3], 5, 50, "e")]
    publish_days(spark.createDataFrame(old, schema), workdir, ["seq", "value"])
    first = {r.day: r.file for r in read_days(spark, workdir).selectExpr("day", "_metadata.file_path file").collect()}
    changes = publish_days(spark.createDataFrame(new, schema), workdir, ["seq", "value"])
    assert [tuple(r) for r in changes.orderBy("day").collect()] == [
        (days[0], 1, 0, 0, 1, False), (days[1], 2, 1, 1, 2, True), (days[2], 1, 1, 0, 0, True), (days[3], 0, 0, 1, 1, True),
    ]
    table = read_days(spark, workdir)
    assert sorted(map(str, table.collect())) == sorted(map(str, spark.createDataFrame(new, schema).collect()))
    second = {r.day: r.file for r in table.selectExpr("day", "_metadata.file_path file").collect()}
    assert second[days[0]] == first[days[0]] and second[days[1]] != first[days[1]]
    publish_days(spark.createDataFrame([], schema), workdir, ["seq", "value"])
    assert read_days(spark, workdir) is None
