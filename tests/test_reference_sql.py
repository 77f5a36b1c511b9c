"""Named jobs compared with their reference statements in DuckDB SQL."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb
import pandas as pd
import pytest
from pyspark.sql.types import DateType

from keystamp.plans import history_jobs, ingest, live_jobs, lookup_jobs, output_jobs, replay_jobs, report_jobs
from keystamp.plans import reference_sql as ref

JOBS = {
    "decode": (ingest.feed_message_kinds, ref.DECODE_FEED_MESSAGES),
    "quarantine": (ingest.feed_quarantine, ref.QUARANTINE_INVALID_MESSAGES),
    "routes": (ingest.feed_routes, ref.ROUTE_MESSAGES),
    "cores": (ingest.feed_cores, ref.PROJECT_CORES),
    "lookups": (ingest.feed_lookups, ref.PROJECT_LOOKUPS),
    "instants": (ingest.feed_payload_instants, ref.PARSE_PAYLOAD_TIMESTAMPS),
    "keyed": (ingest.feed_keyed_messages, ref.KEYED_MESSAGES),
    "fields": (ingest.feed_field_inventory, ref.JSON_FIELD_INVENTORY),
    "repeated": (ingest.feed_repeated_messages, ref.REPEATED_FEED_MESSAGES),
    "latest": (lookup_jobs.latest_lookups, ref.LATEST_LOOKUP_PER_KEY),
    "ranks": (lookup_jobs.ranked_lookups, ref.ORDER_LOOKUPS_BY_INSTANT),
    "enrich_latest": (lookup_jobs.latest_enrichment, ref.ENRICH_LATEST),
    "no_lookups": (lookup_jobs.cores_without_lookups, ref.UNMATCHED_CORES_LATEST),
    "serial_history": (lookup_jobs.serial_history, ref.SERIAL_CHANGE_HISTORY),
    "serial_churn": (lookup_jobs.serial_churn, ref.SERIAL_CHANGES_PER_KEY),
    "stale_lookups": (lookup_jobs.stale_lookups, ref.OUT_OF_ORDER_LOOKUPS),
    "tied": (lookup_jobs.tied_lookups, ref.TIED_LOOKUP_INSTANTS),
    "key_activity": (lookup_jobs.key_activity, ref.KEY_MESSAGE_COUNTS),
    "buffered": (replay_jobs.buffered_enrichment, ref.ENRICH_BUFFERED),
    "buffered_all": (replay_jobs.buffered_enrichment_all, ref.ENRICH_BUFFERED_LEFT),
    "long_hold": (replay_jobs.buffered_enrichment_long_hold, ref.ENRICH_BUFFERED_LONG_HOLD),
    "buffers": (replay_jobs.buffers, ref.HOLD_BUFFERS),
    "unmatched": (replay_jobs.unmatched_buffered_cores, ref.UNMATCHED_CORES_BUFFERED),
    "epochs": (report_jobs.expiry_epochs, ref.IDLE_EXPIRY_EPOCHS),
    "late_misses": (report_jobs.late_lookup_misses, ref.LATE_LOOKUP_MISSES),
    "stale_enrichments": (report_jobs.stale_enrichments, ref.STALE_ENRICHMENTS),
    "match_rate": (report_jobs.match_rate, ref.MATCH_RATE_BY_DAY),
    "reasons": (report_jobs.invalid_reasons, ref.INVALID_REASON_COUNTS),
    "kinds_by_hour": (report_jobs.kinds_by_hour, ref.MESSAGE_KIND_COUNTS_BY_HOUR),
    "delays": (report_jobs.release_delays, ref.RELEASE_DELAY_HISTOGRAM),
    "buffer_sizes": (report_jobs.buffer_sizes, ref.BUFFER_SIZE_HISTOGRAM),
    "hot_keys": (report_jobs.hot_keys, ref.HOT_KEYS_TOP20),
    "late_messages": (report_jobs.late_messages, ref.LATE_MESSAGE_REPORT),
    "seed": (history_jobs.seed, ref.WARM_START_SEED),
    "warm": (history_jobs.warm_enrichment, ref.ENRICH_BUFFERED_WARM_START),
    "rescued": (history_jobs.rescued_cores, ref.WARM_START_RESCUED_CORES),
    "snapshot_upsert": (history_jobs.snapshot_upsert, ref.LOOKUP_SNAPSHOT_UPSERT),
    "split": (output_jobs.split_feed, ref.SPLIT_FEED_BY_KIND),
    "backfill": (output_jobs.backfill_job, ref.ENRICH_BUFFERED),
    "payload_lag": (report_jobs.payload_lag, ref.PAYLOAD_LAG_BY_KIND),
    "live_keys": (report_jobs.live_keys, ref.LIVE_KEYS_BY_DAY),
    "sweep": (report_jobs.hold_sweep, ref.HOLD_SENSITIVITY_SWEEP),
    "stream_feed": (live_jobs.enrich_feed_stream, ref.STREAM_ENRICH_FEED),
    "slot_profile": (report_jobs.key_slot_profile, ref.KEY_SLOT_PROFILE),
}

TABLES = ("mixed_feed", "core_topic", "lookup_topic", "lookup_history")


def normalise(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, date):
        return value.isoformat()
    if hasattr(value, "item"):
        return normalise(value.item())
    return value


def rows_of(frame: pd.DataFrame, columns, dates=()):
    frame = frame[columns].astype(object).where(frame[columns].notna(), None)
    for c in dates:
        frame[c] = [v if v is None or type(v) is date else pd.Timestamp(v).date() for v in frame[c]]
    return sorted((tuple(normalise(v) for v in row) for row in frame.itertuples(index=False)), key=repr)


def reference_rows(folder: str, sql: str, columns, dates=()):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return rows_of(con.sql(sql).df(), columns, dates)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_equals_reference(spark, folder, name):
    job, sql = JOBS[name]
    got = job(spark, folder)
    columns = got.columns
    dates = [f.name for f in got.schema.fields if isinstance(f.dataType, DateType)]
    expected = reference_rows(folder, sql, columns, dates)
    actual = rows_of(got.toPandas(), columns, dates)
    assert len(actual) == len(expected)
    assert actual == expected
