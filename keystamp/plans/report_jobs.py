"""Monitoring reports over the feed and the buffered join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keystamp.config import DEFAULT_LATENESS_SECONDS, DEFAULT_TTL_SECONDS, JoinSettings
from keystamp.functions.calendar import utc_date, utc_hour
from keystamp.functions.instants import parse_iso_instant
from keystamp.functions.jsonfields import field_type
from keystamp.operators import approx, buffered, epochs, scan
from keystamp.operators.lookups import latest_lookup
from keystamp.operators.scalars import with_scalars
from keystamp.plans.common import decoded, keyed, keyed_once
from keystamp.sources import read_feed

_QUANTILES = [0.5, 0.9, 0.99, 0.999]
SWEEP_HOLDS = [5, 30, 120, 600, 3600]


def _left(spark, folder, settings=JoinSettings()):
    return buffered.enrich_buffered(keyed(spark, folder), settings, "left")


def expiry_epochs(spark: SparkSession, folder: str) -> DataFrame:
    """Each key's epochs of state life and when each epoch's state expires."""
    return epochs.key_epochs(keyed(spark, folder), DEFAULT_TTL_SECONDS)


def live_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys holding live state at the end of each UTC day, and keys new that day."""
    km = keyed(spark, folder)
    return epochs.live_keys_by_day(km, epochs.key_epochs(km, DEFAULT_TTL_SECONDS))


def late_lookup_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Unmatched cores whose key got its first lookup later in the same epoch."""
    km = keyed_once(spark, folder)
    settings = JoinSettings()
    missed = buffered.enrich_buffered(km, settings, "left").where(~F.col("matched"))
    # An unmatched core had no lookup before its release, so the lookup that
    # came too late is its epoch's first.
    first = epochs.first_lookups(km, settings.ttl_seconds)
    return (
        missed.join(first, ["id", "epoch"])
        .where(F.col("lookup_ts") >= F.col("release_ts"))
        .select(
            "seq",
            "id",
            "release_ts",
            "lookup_seq",
            "lookup_ts",
            ((F.unix_micros("lookup_ts") - F.unix_micros("release_ts")) / F.lit(1e6)).alias("miss_seconds"),
        )
    )


CUTOFF = "2026-02-15 00:00:00"


def state_at_cutoff(spark: SparkSession, folder: str, cutoff: str = CUTOFF) -> DataFrame:
    """Each live key's join state at a cut-off instant (UTC)."""
    cut = F.to_timestamp(F.lit(cutoff + "Z"), "yyyy-MM-dd HH:mm:ssX")
    return buffered.key_state(keyed(spark, folder), JoinSettings(), cut)


def stale_enrichments(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched cores whose serial differs from their key's final newest serial."""
    km = keyed_once(spark, folder)
    enriched = buffered.enrich_buffered(km, JoinSettings(), "inner")
    latest = latest_lookup(km.where(F.col("kind") == "lookup")).select(
        "id", F.col("serial_number").alias("latest_serial")
    )
    return (
        enriched.join(latest, "id")
        .where(F.col("current_serial") != F.col("latest_serial"))
        .select("seq", "id", "current_serial", "latest_serial", "release_ts")
    )


def match_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Daily share of released cores that found a lookup."""
    left = _left(spark, folder)
    return (
        left.groupBy(utc_date(F.col("release_ts")).alias("day"))
        .agg(F.count(F.lit(1)).alias("cores"), F.count_if("matched").alias("matched"))
        .withColumn("match_rate", F.col("matched") / F.col("cores"))
    )


def invalid_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid feed messages counted by reason."""
    return (
        decoded(spark, folder)
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def invalid_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid feed messages counted by reason and by the field at fault.

    A ``bad_core`` message counts once under each of its faulty fields; for
    ``bad_json`` the field is ``value``, the whole message."""
    t = {f: field_type(F.col("obj"), f) for f in ("color", "can_dance", "timestamp")}
    core_faults = F.array_compact(
        F.array(
            F.when(~t["color"].isin("STRING", "VOID"), F.lit("color")),
            F.when(t["can_dance"].isNull() | ~t["can_dance"].isin("BOOLEAN", "VOID"), F.lit("can_dance")),
            F.when(t["timestamp"].isNull() | ~t["timestamp"].isin("STRING", "VOID"), F.lit("timestamp")),
        )
    )
    faults = F.when(F.col("reason") == "bad_core", core_faults)
    for reason, field in (("bad_json", "value"), ("bad_id", "id"), ("bad_serial", "serial_number"), ("bad_timestamp", "timestamp")):
        faults = faults.when(F.col("reason") == reason, F.array(F.lit(field)))
    return (
        decoded(spark, folder)
        .where(F.col("reason").isNotNull())
        .select("reason", F.explode(faults).alias("field"))
        .groupBy("reason", "field")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def kinds_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly counts of feed messages by kind."""
    return (
        decoded(spark, folder)
        .groupBy(utc_hour(F.col("arrival_ts")).alias("hour"), "kind")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def _lags(spark, folder) -> DataFrame:
    km = keyed(spark, folder)
    instant = F.coalesce(F.col("payload_ts"), parse_iso_instant(F.col("timestamp")))
    return km.select("kind", (F.unix_micros("arrival_ts") - F.unix_micros(instant)).alias("lag_us")).where(
        F.col("lag_us").isNotNull()
    )


def payload_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far payload timestamps trail arrival, per record kind, with the
    exact lower median.

    The lags are written once to the session's checkpoint folder: the exact
    median takes a few passes over them, and none of the passes re-reads or
    re-parses the feed."""
    from keystamp.session import checkpoint_root

    checkpoint_root(spark)
    lags = _lags(spark, folder).checkpoint(eager=True)
    stats = lags.groupBy("kind").agg(
        F.count(F.lit(1)).alias("records"),
        (F.min("lag_us") / F.lit(1e6)).alias("min_lag"),
        (F.max("lag_us") / F.lit(1e6)).alias("max_lag"),
        (F.avg("lag_us") / F.lit(1e6)).alias("avg_lag"),
    )
    ranks = stats.select("kind", F.ceil(F.col("records") / F.lit(2)).cast("bigint").alias("k"))
    medians = approx.lower_rank_values(lags, "kind", "lag_us", ranks)
    return stats.join(medians.select("kind", (F.col("lag_us") / F.lit(1e6)).alias("median_lag")), "kind").select(
        "kind", "records", "min_lag", "max_lag", "avg_lag", "median_lag"
    )


def release_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of whole seconds between core arrival and release."""
    left = _left(spark, folder)
    delay = F.floor((F.unix_micros("release_ts") - F.unix_micros("arrival_ts")) / F.lit(1_000_000)).cast("bigint")
    return left.groupBy(delay.alias("delay_s")).agg(
        F.count(F.lit(1)).alias("cores"), F.count_if("matched").alias("matched")
    )


def buffer_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of buffer sizes, with how many had their deadline moved."""
    b = buffered.hold_buffers(keyed(spark, folder), JoinSettings())
    return b.groupBy("cores").agg(F.count(F.lit(1)).alias("buffers"), F.count_if("moved").alias("moved"))


def hot_keys(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The busiest keys by record count, with their share of all records."""
    counts = keyed(spark, folder).groupBy("id").agg(F.count(F.lit(1)).alias("records"))
    total = counts.agg(F.sum("records").alias("total"))
    best = counts.orderBy(F.col("records").desc(), F.col("id").asc()).limit(top)
    w = Window.orderBy(F.col("records").desc(), F.col("id").asc())
    return with_scalars(best, total).select(
        F.row_number().over(w).alias("rank"), "id", "records", (F.col("records") / F.col("total")).alias("share")
    )


def hold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Matches, buffers and mean wait of the buffered join at several holds."""
    return buffered.hold_sweep(keyed(spark, folder), SWEEP_HOLDS, DEFAULT_TTL_SECONDS)


def late_messages(spark: SparkSession, folder: str, lateness_seconds: int = DEFAULT_LATENESS_SECONDS) -> DataFrame:
    """Feed rows arriving more than the lateness allowance behind the stream's
    progress (the greatest arrival among rows of smaller seq)."""
    feed = read_feed(spark, folder).select("seq", "arrival_ts")
    with_progress = scan.global_prior_max(feed, "seq", "arrival_ts", "progress_ts")
    lateness = F.unix_micros("progress_ts") - F.unix_micros("arrival_ts")
    return with_progress.where(lateness > F.lit(lateness_seconds * 1_000_000)).select(
        "seq", "arrival_ts", "progress_ts", (lateness / F.lit(1e6)).alias("lateness_s")
    )


def approx_keys_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct active keys per UTC day (HyperLogLog++, 1% standard error)."""
    return (
        keyed(spark, folder)
        .groupBy(utc_date(F.col("arrival_ts")).alias("day"))
        .agg(F.approx_count_distinct("id", 0.01).alias("keys"))
    )


def _quantile_rows(df: DataFrame, value: str, keys: list[str]) -> DataFrame:
    qs = F.percentile_approx(value, F.array(*[F.lit(q) for q in _QUANTILES]), 10000)
    agg = df.groupBy(*keys).agg(qs.alias("vals"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in _QUANTILES]).alias("q"), F.col("vals").alias("v"))
    return agg.select(*keys, F.inline(pairs))


def approx_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of seconds from core arrival to release."""
    left = _left(spark, folder)
    delay = (F.unix_micros("release_ts") - F.unix_micros("arrival_ts")) / F.lit(1e6)
    rows = _quantile_rows(left.select(delay.alias("delay_s")), "delay_s", [])
    return rows.select(F.col("q").cast("double").alias("q"), F.col("v").alias("delay_s"))


def approx_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of payload lag per record kind."""
    lags = _lags(spark, folder).select("kind", (F.col("lag_us") / F.lit(1e6)).alias("lag_s"))
    rows = _quantile_rows(lags, "lag_s", ["kind"])
    return rows.select("kind", F.col("q").cast("double").alias("q"), F.col("v").alias("lag_s"))


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys carrying at least one percent of records, from a mergeable one-pass summary."""
    return approx.heavy_keys(keyed(spark, folder), "id", 0.01)


def key_slot_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per key: records, active seconds (the slots the buffered join walks),
    the busiest second's record count and the share of all records.  Sizes the
    per-key step of the buffered join, whose cost grows with a key's active
    seconds rather than with its records."""
    km = keyed(spark, folder).select("id", F.floor(F.unix_micros("arrival_ts") / F.lit(1_000_000)).alias("sec"))
    per_second = km.groupBy("id", "sec").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_second.groupBy("id").agg(
        F.sum("n").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("active_seconds"),
        F.max("n").alias("busiest_second"),
    )
    total = per_key.agg(F.sum("records").alias("total"))
    return with_scalars(per_key, total).select(
        "id", "records", "active_seconds", "busiest_second", (F.col("records") / F.col("total")).alias("share")
    )
