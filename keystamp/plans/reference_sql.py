"""Reference statements of the named jobs in DuckDB SQL.

They state what a job returns over the input tables registered as views
under their names (``mixed_feed``, ``lookup_history``, ...), independently of
the Spark implementation, and serve as its test oracle.  Timestamps are
returned as UTC ``TIMESTAMP`` values.  The buffered join is stated as a
recursive walk over each key's messages in ``(arrival, seq)`` order.
"""

from __future__ import annotations

_ISO = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
    r"(Z|[+-]([01][0-9]|2[0-3]):?[0-5][0-9])"
)


def instant_of(col: str) -> str:
    """UTC instant of ISO-8601 text ``col``, or NULL when it does not parse."""
    return f"""CASE WHEN regexp_full_match({col}, '{_ISO}')
      THEN make_timestamp(
             epoch_us(TRY_CAST(substr({col}, 1, 19) AS TIMESTAMP))
             + CAST(rpad(coalesce(nullif(regexp_extract({col}, '\\.([0-9]{{1,6}})', 1), ''), '0'), 6, '0') AS BIGINT)
             - CASE WHEN {col} LIKE '%Z' THEN 0
                    ELSE (CASE WHEN regexp_extract({col}, '([+-])[0-9]{{2}}:?[0-9]{{2}}$', 1) = '-' THEN -1 ELSE 1 END)
                         * (CAST(regexp_extract({col}, '[+-]([0-9]{{2}}):?[0-9]{{2}}$', 1) AS BIGINT) * 3600
                            + CAST(regexp_extract({col}, '[+-][0-9]{{2}}:?([0-9]{{2}})$', 1) AS BIGINT) * 60)
               END * 1000000)
    END"""


def _decode(table: str, text: str, id_col: str, time_col: str, accept: str = "both", extra: str = "") -> str:
    color = "coalesce(json_exists(o, '$.color'), false)" if accept != "lookup" else "false"
    serial = "coalesce(json_exists(o, '$.serial_number'), false)" if accept != "core" else "false"
    return f"""
src AS (
  SELECT {id_col} AS seq, make_timestamp(epoch_us({time_col})) AS arrival_ts, {text} AS value {extra},
         CASE WHEN json_valid({text}) THEN {text} END AS jv
  FROM {table}
), obj AS (
  SELECT *, CASE WHEN json_type(jv) = 'OBJECT' THEN jv END AS o FROM src
), f AS (
  SELECT *,
    {color} AS has_color,
    {serial} AS has_serial,
    json_type(o, '$.id') AS t_id, json_extract_string(o, '$.id') AS s_id,
    coalesce(json_exists(o, '$.can_dance'), false) AS has_cd, json_type(o, '$.can_dance') AS t_cd,
    json_type(o, '$.color') AS t_color, json_extract_string(o, '$.color') AS s_color,
    json_extract_string(o, '$.can_dance') AS s_cd,
    coalesce(json_exists(o, '$.timestamp'), false) AS has_ts, json_type(o, '$.timestamp') AS t_ts,
    json_extract_string(o, '$.timestamp') AS s_ts,
    json_type(o, '$.serial_number') AS t_ser, json_extract_string(o, '$.serial_number') AS s_ser
  FROM obj
), v AS (
  SELECT *,
    CASE WHEN t_id IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s_id AS BIGINT)
         WHEN t_id = 'VARCHAR' AND regexp_full_match(s_id, '[+-]?[0-9]+') THEN TRY_CAST(s_id AS BIGINT) END AS id,
    CASE WHEN t_ser IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s_ser AS BIGINT)
         WHEN t_ser = 'DOUBLE' AND isfinite(TRY_CAST(s_ser AS DOUBLE))
              AND abs(TRY_CAST(s_ser AS DOUBLE)) < 9.223372036854775807e18
           THEN CAST(trunc(TRY_CAST(s_ser AS DOUBLE)) AS BIGINT)
         WHEN t_ser = 'BOOLEAN' THEN CASE WHEN s_ser = 'true' THEN 1 ELSE 0 END
         WHEN t_ser = 'VARCHAR' AND regexp_full_match(s_ser, '\\s*[+-]?[0-9]+\\s*')
           THEN TRY_CAST(trim(s_ser) AS BIGINT) END AS serial,
    CASE WHEN t_ts = 'VARCHAR' THEN s_ts END AS ts_text
  FROM f
), t AS (
  SELECT *, {instant_of('ts_text')} AS ts_instant FROM v
), r AS (
  SELECT *,
    CASE WHEN o IS NULL THEN 'bad_json'
         WHEN NOT has_color AND NOT has_serial THEN NULL
         WHEN id IS NULL THEN 'bad_id'
         WHEN has_color AND (NOT has_cd OR t_cd NOT IN ('BOOLEAN', 'NULL') OR NOT has_ts
                             OR t_color NOT IN ('VARCHAR', 'NULL') OR t_ts NOT IN ('VARCHAR', 'NULL')) THEN 'bad_core'
         WHEN has_serial AND serial IS NULL THEN 'bad_serial'
         WHEN has_serial AND ts_instant IS NULL THEN 'bad_timestamp'
    END AS reason
  FROM t
), messages AS (
  SELECT *,
    CASE WHEN reason IS NOT NULL THEN 'invalid'
         WHEN has_color AND has_serial THEN 'both'
         WHEN has_color THEN 'core'
         WHEN has_serial THEN 'lookup'
         ELSE 'neither' END AS kind,
    reason IS NULL AND has_color AS is_core,
    reason IS NULL AND has_serial AS is_lookup,
    CASE WHEN t_color = 'VARCHAR' THEN s_color END AS color,
    CASE WHEN t_cd = 'BOOLEAN' THEN s_cd = 'true' END AS can_dance,
    serial AS serial_number
  FROM r
)"""


def feed_ctes(source: str = "mixed_feed") -> str:
    """CTEs of the decoded feed (``messages``), its ``cores``, ``lookups``,
    ``keyed`` records and each key's ``latest`` lookup, over ``source``."""
    return "WITH RECURSIVE " + _decode(source, "value", "seq", "arrival_ts") + """,
cores AS (
  SELECT seq, arrival_ts, id, color, can_dance, 0::BIGINT AS current_serial, ts_text AS timestamp
  FROM messages WHERE is_core
), lookups AS (
  SELECT seq, arrival_ts, id, serial_number, ts_text AS timestamp, ts_instant AS payload_ts
  FROM messages WHERE is_lookup
), keyed AS (
  SELECT seq, 'core' AS kind, id, arrival_ts, color, can_dance, current_serial,
         NULL::BIGINT AS serial_number, timestamp, NULL::TIMESTAMP AS payload_ts FROM cores
  UNION ALL
  SELECT seq, 'lookup', id, arrival_ts, NULL, NULL, NULL, serial_number, timestamp, payload_ts FROM lookups
), latest AS (
  SELECT * FROM lookups
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY payload_ts DESC, arrival_ts DESC, seq DESC) = 1
)"""


FEED = feed_ctes()
# Feed rows that event-time processing keeps: not more than one hour behind
# the greatest arrival among rows of smaller seq.
NOT_LATE_FEED = """(SELECT seq, arrival_ts, value FROM (
  SELECT *, max(arrival_ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS progress
  FROM mixed_feed)
  WHERE progress IS NULL OR epoch_us(arrival_ts) >= epoch_us(progress) - 3600000000::BIGINT)"""


def buffered(hold_s: int, ttl_s: int, source: str = "keyed", name: str = "joined") -> str:
    """CTEs ending in ``name``: one row per core of ``source`` with its epoch,
    buffer (opening row number), release and winning lookup (NULL when
    unmatched).  ``source`` has ``id, seq, src, kind, arrival_ts, payload_ts,
    serial_number``; ``src`` orders seeds (0) before feed messages (1)."""
    h, t = hold_s * 1_000_000, ttl_s * 1_000_000
    return f""", {name}_m0 AS (
  SELECT id, seq, src, kind, epoch_us(arrival_ts) AS a, epoch_us(payload_ts) AS p, serial_number,
         row_number() OVER (PARTITION BY id ORDER BY epoch_us(arrival_ts), src, seq, kind) AS rn
  FROM {source}
), {name}_m1 AS (
  SELECT *, coalesce(a - lag(a) OVER (PARTITION BY id ORDER BY rn) >= {t}, true) AS new_epoch FROM {name}_m0
), {name}_m AS MATERIALIZED (
  SELECT *, sum(new_epoch::INT) OVER (PARTITION BY id ORDER BY rn) AS epoch,
         (a // 1000000) * 1000000 + {h} AS due
  FROM {name}_m1
), {name}_m2 AS MATERIALIZED (
  SELECT *, kind = 'lookup' AND row_number() OVER (PARTITION BY id, epoch, kind ORDER BY rn) = 1 AS first_lookup
  FROM {name}_m
), {name}_walk(id, rn, buf, deadline, moved) AS (
  SELECT DISTINCT id, 0::BIGINT, 0::BIGINT, -1::BIGINT, false FROM {name}_m2
  UNION ALL
  SELECT m.id, m.rn,
         CASE WHEN m.kind = 'core' AND m.a >= w.deadline THEN m.rn ELSE w.buf END,
         CASE WHEN m.kind = 'core' AND m.a >= w.deadline THEN m.due
              WHEN m.first_lookup AND m.a < w.deadline THEN m.due
              ELSE w.deadline END,
         CASE WHEN m.kind = 'core' AND m.a >= w.deadline THEN false
              WHEN m.first_lookup AND m.a < w.deadline THEN m.due > w.deadline
              ELSE w.moved END
  FROM {name}_walk w JOIN {name}_m2 m ON m.id = w.id AND m.rn = w.rn + 1
), {name}_held AS (
  SELECT m.*, w.buf,
         max(w.deadline) OVER (PARTITION BY w.id, w.buf) AS release_us,
         bool_or(w.moved) OVER (PARTITION BY w.id, w.buf) AS moved
  FROM {name}_walk w JOIN {name}_m2 m USING (id, rn)
), {name} AS (
  SELECT c.id, c.seq, c.a, c.epoch, c.buf, c.moved, c.release_us,
         l.serial_number AS current_serial, l.src AS winner_src, l.seq AS winner_seq
  FROM {name}_held c LEFT JOIN {name}_m2 l
    ON l.kind = 'lookup' AND l.id = c.id AND l.epoch = c.epoch AND l.a < c.release_us
  WHERE c.kind = 'core'
  QUALIFY row_number() OVER (PARTITION BY c.id, c.seq ORDER BY l.p DESC, l.a DESC, l.src DESC, l.seq DESC) = 1
)"""


_KEYED_SRC = ", keyed_src AS (SELECT *, 1 AS src FROM keyed)"
_ENRICHED_SELECT = """
SELECT j.seq, j.id, c.color, c.can_dance, j.current_serial, c.timestamp, make_timestamp(j.release_us) AS release_ts
FROM joined j JOIN cores c ON c.seq = j.seq
WHERE j.current_serial IS NOT NULL"""
_LEFT_SELECT = """
SELECT j.seq, j.id, c.arrival_ts, c.color, c.can_dance, j.current_serial, c.timestamp,
       make_timestamp(j.release_us) AS release_ts, j.current_serial IS NOT NULL AS matched
FROM joined j JOIN cores c ON c.seq = j.seq"""

DAY = 86_400
TTL = 30 * DAY

DECODE_FEED_MESSAGES = FEED + "\nSELECT seq, kind, reason, id FROM messages"
QUARANTINE_INVALID_MESSAGES = FEED + "\nSELECT seq, arrival_ts, value, reason FROM messages WHERE reason IS NOT NULL"
ROUTE_MESSAGES = FEED + "\nSELECT seq, kind AS branch, id, arrival_ts FROM keyed"
PROJECT_CORES = FEED + "\nSELECT * FROM cores"
PROJECT_LOOKUPS = FEED + "\nSELECT * FROM lookups"
PARSE_PAYLOAD_TIMESTAMPS = FEED + "\nSELECT seq, ts_text AS timestamp, ts_instant AS payload_ts FROM messages WHERE o IS NOT NULL AND ts_text IS NOT NULL"
KEYED_MESSAGES = FEED + "\nSELECT * FROM keyed"
JSON_FIELD_INVENTORY = FEED + """
SELECT field, count(*) AS messages FROM (SELECT unnest(json_keys(o)) AS field FROM messages WHERE o IS NOT NULL)
GROUP BY field"""
REPEATED_FEED_MESSAGES = """
SELECT min(seq) AS first_seq, max(seq) AS last_seq, make_timestamp(epoch_us(arrival_ts)) AS arrival_ts, count(*) AS copies
FROM mixed_feed WHERE value IS NOT NULL GROUP BY value, arrival_ts HAVING count(*) >= 2"""
LATEST_LOOKUP_PER_KEY = FEED + "\nSELECT id, seq, serial_number, timestamp, payload_ts, arrival_ts FROM latest"
ORDER_LOOKUPS_BY_INSTANT = FEED + """
SELECT seq, id, payload_ts, row_number() OVER (PARTITION BY id ORDER BY payload_ts, arrival_ts, seq) AS rank FROM lookups"""
ENRICH_LATEST = FEED + """
SELECT c.seq, c.id, c.color, c.can_dance, l.serial_number AS current_serial, c.timestamp
FROM cores c JOIN latest l ON l.id = c.id"""
UNMATCHED_CORES_LATEST = FEED + """
SELECT seq, id, arrival_ts FROM cores WHERE id NOT IN (SELECT id FROM lookups)"""
_RUNS = """, ordered AS (
  SELECT *, lag(serial_number) OVER (PARTITION BY id ORDER BY payload_ts, arrival_ts, seq) AS prev FROM lookups
), numbered AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR prev <> serial_number THEN 1 ELSE 0 END)
              OVER (PARTITION BY id ORDER BY payload_ts, arrival_ts, seq) AS run FROM ordered
), runs AS (
  SELECT id, run, arg_min(serial_number, (payload_ts, arrival_ts, seq)) AS serial_number,
         min(payload_ts) AS valid_from, count(*) AS lookups FROM numbered GROUP BY id, run
)"""
SERIAL_CHANGE_HISTORY = FEED + _RUNS + """
SELECT id, run, serial_number, valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY run) AS valid_to, lookups FROM runs"""
SERIAL_CHANGES_PER_KEY = FEED + _RUNS + """
SELECT l.id, l.lookups, l.distinct_serials, r.changes FROM
  (SELECT id, count(*) AS lookups, count(DISTINCT serial_number) AS distinct_serials FROM lookups GROUP BY id) l
  JOIN (SELECT id, count(*) - 1 AS changes FROM runs GROUP BY id) r USING (id)"""
OUT_OF_ORDER_LOOKUPS = FEED + """
SELECT seq, id, payload_ts, newer_payload_ts FROM (
  SELECT *, max(payload_ts) OVER (PARTITION BY id ORDER BY arrival_ts, seq
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newer_payload_ts
  FROM lookups) WHERE payload_ts < newer_payload_ts"""
TIED_LOOKUP_INSTANTS = FEED + """
SELECT id, payload_ts, count(*) AS lookups, count(DISTINCT serial_number) AS distinct_serials,
       arg_max(serial_number, (arrival_ts, seq)) AS winning_serial
FROM lookups GROUP BY id, payload_ts HAVING count(DISTINCT serial_number) >= 2"""
KEY_MESSAGE_COUNTS = FEED + """
SELECT id, count(*) FILTER (WHERE kind = 'core') AS cores, count(*) FILTER (WHERE kind = 'lookup') AS lookups,
       min(arrival_ts) AS first_ts, max(arrival_ts) AS last_ts FROM keyed GROUP BY id"""
ENRICH_BUFFERED = FEED + _KEYED_SRC + buffered(30, TTL, "keyed_src") + _ENRICHED_SELECT
ENRICH_BUFFERED_LEFT = FEED + _KEYED_SRC + buffered(30, TTL, "keyed_src") + _LEFT_SELECT
ENRICH_BUFFERED_LONG_HOLD = FEED + _KEYED_SRC + buffered(6 * 3600, 36 * 3600, "keyed_src") + _ENRICHED_SELECT
UNMATCHED_CORES_BUFFERED = FEED + _KEYED_SRC + buffered(30, TTL, "keyed_src") + """
SELECT j.seq, j.id, c.arrival_ts, make_timestamp(j.release_us) AS release_ts
FROM joined j JOIN cores c ON c.seq = j.seq WHERE j.current_serial IS NULL"""
HOLD_BUFFERS = FEED + _KEYED_SRC + buffered(30, TTL, "keyed_src") + """
SELECT j.id, arg_min(j.seq, (j.a, j.seq)) AS opened_seq, any_value(j.epoch)::INT AS epoch,
       make_timestamp(min(j.a)) AS opened_ts, make_timestamp(any_value(j.release_us)) AS release_ts,
       count(*) AS cores, bool_or(j.moved) AS moved
FROM joined j GROUP BY j.id, j.buf"""
BUFFER_SIZE_HISTOGRAM = FEED + _KEYED_SRC + buffered(30, TTL, "keyed_src") + """
SELECT cores, count(*) AS buffers, count(*) FILTER (WHERE moved) AS moved FROM (
  SELECT count(*) AS cores, bool_or(moved) AS moved FROM joined GROUP BY id, buf) GROUP BY cores"""
MATCH_RATE_BY_DAY = FEED + _KEYED_SRC + buffered(30, TTL, "keyed_src") + """
SELECT CAST(make_timestamp(release_us) AS DATE) AS day, count(*) AS cores,
       count(current_serial) AS matched, count(current_serial) / count(*) AS match_rate
FROM joined GROUP BY day"""
RELEASE_DELAY_HISTOGRAM = FEED + _KEYED_SRC + buffered(30, TTL, "keyed_src") + """
SELECT (release_us - a) // 1000000 AS delay_s, count(*) AS cores, count(current_serial) AS matched
FROM joined GROUP BY delay_s"""
STALE_ENRICHMENTS = FEED + _KEYED_SRC + buffered(30, TTL, "keyed_src") + """
SELECT j.seq, j.id, j.current_serial, l.serial_number AS latest_serial, make_timestamp(j.release_us) AS release_ts
FROM joined j JOIN latest l ON l.id = j.id
WHERE j.current_serial IS NOT NULL AND j.current_serial <> l.serial_number"""
LATE_LOOKUP_MISSES = FEED + _KEYED_SRC + buffered(30, TTL, "keyed_src") + """
SELECT j.seq, j.id, make_timestamp(j.release_us) AS release_ts,
       arg_min(l.seq, (l.a, l.seq)) AS lookup_seq, make_timestamp(min(l.a)) AS lookup_ts,
       (min(l.a) - j.release_us) / 1e6 AS miss_seconds
FROM joined j JOIN joined_m2 l ON l.kind = 'lookup' AND l.id = j.id AND l.epoch = j.epoch AND l.a >= j.release_us
WHERE j.current_serial IS NULL GROUP BY j.seq, j.id, j.release_us"""
IDLE_EXPIRY_EPOCHS = FEED + _KEYED_SRC + buffered(30, TTL, "keyed_src") + """
SELECT id, epoch::INT AS epoch, make_timestamp(min(a)) AS first_ts, make_timestamp(max(a)) AS last_ts,
       make_timestamp(max(a) + """ + str(TTL * 1_000_000) + """) AS expires_at,
       count(*) FILTER (WHERE kind = 'core') AS cores, count(*) FILTER (WHERE kind = 'lookup') AS lookups
FROM joined_m GROUP BY id, epoch"""
INVALID_REASON_COUNTS = FEED + "\nSELECT reason, count(*) AS messages FROM messages WHERE reason IS NOT NULL GROUP BY reason"
MESSAGE_KIND_COUNTS_BY_HOUR = FEED + """
SELECT date_trunc('hour', arrival_ts) AS hour, kind, count(*) AS messages FROM messages GROUP BY hour, kind"""
HOT_KEYS_TOP20 = FEED + """
SELECT (row_number() OVER (ORDER BY records DESC, id))::INT AS rank, id, records, records / sum(records) OVER () AS share
FROM (SELECT id, count(*) AS records FROM keyed GROUP BY id)
QUALIFY rank <= 20"""
LATE_MESSAGE_REPORT = """
WITH p AS (
  SELECT seq, make_timestamp(epoch_us(arrival_ts)) AS arrival_ts,
         max(make_timestamp(epoch_us(arrival_ts))) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS progress_ts
  FROM mixed_feed)
SELECT seq, arrival_ts, progress_ts, (epoch_us(progress_ts) - epoch_us(arrival_ts)) / 1e6 AS lateness_s
FROM p WHERE epoch_us(progress_ts) - epoch_us(arrival_ts) > 3600000000::BIGINT"""
WARM_START_SEED = f"""
SELECT id, record_id, serial_number, timestamp, payload_ts, make_timestamp(epoch_us(published_at)) AS published_at
FROM (SELECT *, {instant_of('timestamp')} AS payload_ts FROM lookup_history)
WHERE id IS NOT NULL AND serial_number IS NOT NULL AND payload_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY payload_ts DESC, published_at DESC, record_id DESC) = 1"""
_SEEDED = FEED + f""", seeds AS (
  SELECT id, record_id, serial_number, timestamp, payload_ts, make_timestamp(epoch_us(published_at)) AS published_at
  FROM (SELECT *, {instant_of('timestamp')} AS payload_ts FROM lookup_history)
  WHERE id IS NOT NULL AND serial_number IS NOT NULL AND payload_ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY payload_ts DESC, published_at DESC, record_id DESC) = 1
), seeded AS (
  SELECT seq, kind, id, arrival_ts, payload_ts, serial_number, 1 AS src FROM keyed
  UNION ALL
  SELECT record_id, 'lookup', id, published_at, payload_ts, serial_number, 0 FROM seeds
)"""
ENRICH_BUFFERED_WARM_START = _SEEDED + buffered(30, TTL, "seeded") + _ENRICHED_SELECT
WARM_START_RESCUED_CORES = _SEEDED + buffered(30, TTL, "seeded") + _KEYED_SRC + buffered(30, TTL, "keyed_src", "cold") + """
SELECT j.seq, j.id, j.current_serial, j.winner_src = 0 AS from_history
FROM joined j WHERE j.current_serial IS NOT NULL
  AND j.seq NOT IN (SELECT seq FROM cold WHERE current_serial IS NOT NULL)"""

STREAM_ENRICH_FEED = feed_ctes(NOT_LATE_FEED) + _KEYED_SRC + buffered(30, TTL, "keyed_src") + _ENRICHED_SELECT
STREAM_UNMATCHED_ALERTS = feed_ctes(NOT_LATE_FEED) + _KEYED_SRC + buffered(30, TTL, "keyed_src") + """
SELECT j.seq, j.id, c.arrival_ts, make_timestamp(j.release_us) AS release_ts
FROM joined j JOIN cores c ON c.seq = j.seq WHERE j.current_serial IS NULL"""
STREAM_ENRICH_WARM_START = _SEEDED.replace(FEED, feed_ctes(NOT_LATE_FEED), 1) + buffered(30, TTL, "seeded") + _ENRICHED_SELECT
SPLIT_FEED_BY_KIND = FEED + "\nSELECT kind, seq, id, arrival_ts FROM keyed"
LOOKUP_SNAPSHOT_UPSERT = _SEEDED + """, candidates AS (
  SELECT id, serial_number, timestamp, payload_ts, published_at AS arrival_ts, 'history' AS source, record_id AS seq
  FROM seeds
  UNION ALL
  SELECT id, serial_number, timestamp, payload_ts, arrival_ts, 'feed', seq FROM lookups
)
SELECT id, serial_number, timestamp, payload_ts, arrival_ts, source FROM candidates
QUALIFY row_number() OVER (PARTITION BY id ORDER BY payload_ts DESC, arrival_ts DESC,
                                               source = 'feed' DESC, seq DESC) = 1"""
PAYLOAD_LAG_BY_KIND = FEED + f""", lags AS (
  SELECT kind, (epoch_us(arrival_ts) - epoch_us(coalesce(payload_ts, {instant_of('timestamp')}))) AS lag_us
  FROM keyed
)
SELECT kind, count(*) AS records, min(lag_us) / 1e6 AS min_lag, max(lag_us) / 1e6 AS max_lag,
       avg(lag_us) / 1e6 AS avg_lag, quantile_disc(lag_us, 0.5) / 1e6 AS median_lag
FROM lags WHERE lag_us IS NOT NULL GROUP BY kind"""
LIVE_KEYS_BY_DAY = IDLE_EXPIRY_EPOCHS.replace("""
SELECT id, epoch::INT AS epoch""", """, ep AS (
SELECT id, epoch::INT AS epoch""", 1) + """
), days AS (
  SELECT CAST(d AS DATE) AS day FROM (
    SELECT unnest(generate_series(CAST(min(arrival_ts) AS DATE), CAST(max(arrival_ts) AS DATE), INTERVAL 1 DAY)) AS d
    FROM keyed)
)
SELECT day,
  (SELECT count(*) FROM ep WHERE ep.first_ts < day + INTERVAL 1 DAY AND ep.expires_at > day + INTERVAL 1 DAY) AS live_keys,
  (SELECT count(*) FROM ep WHERE ep.epoch = 1 AND CAST(ep.first_ts AS DATE) = day) AS new_keys
FROM days"""
_SWEEP = [5, 30, 120, 600, 3600]
HOLD_SENSITIVITY_SWEEP = (
    FEED
    + _KEYED_SRC
    + "".join(buffered(h, TTL, "keyed_src", f"h{h}") for h in _SWEEP)
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT {h} AS hold_s, count(*) AS cores, count(current_serial) AS matched, "
        f"count(DISTINCT (id, buf)) AS buffers, avg(release_us - a) / 1e6 AS avg_delay FROM h{h}"
        for h in _SWEEP
    )
)
KEY_SLOT_PROFILE = FEED + """
SELECT id, sum(n) AS records, count(*) AS active_seconds, max(n) AS busiest_second,
       sum(n) / sum(sum(n)) OVER () AS share
FROM (SELECT id, epoch_us(arrival_ts) // 1000000 AS sec, count(*) AS n FROM keyed GROUP BY id, sec)
GROUP BY id"""
