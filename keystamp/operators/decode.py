"""Decode and validate JSON messages.

Every message is parsed once.  The result keeps the envelope columns and adds
the message kind, the first failed check (``reason``) and the typed fields of
both record kinds, so routing, projection and quarantine are plain filters and
selects over one parsed DataFrame.

Checks, in order; the first that fails is the reason:

* ``bad_json``: the text is not exactly one JSON object.  A valid object
  with neither a ``color`` nor a ``serial_number`` key is of kind
  ``neither`` and is not invalid.
* ``bad_id``: ``id`` is absent, null or not a 64-bit integer (a string of
  decimal digits, optionally signed, counts as its number).
* ``bad_core`` (objects with ``color``): ``can_dance`` absent or not a boolean
  or null; ``timestamp`` absent; ``color`` or ``timestamp`` neither a string
  nor null.
* ``bad_serial`` (objects with ``serial_number``): the serial does not coerce
  to a 64-bit integer.
* ``bad_timestamp`` (objects with ``serial_number``): the payload timestamp is
  not ISO-8601 text with an offset on a real calendar date.

The work is staged in projections (parse, then field types, then values, then
checks) so each expensive expression is evaluated once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keystamp.config import KIND_BOTH, KIND_CORE, KIND_INVALID, KIND_LOOKUP, KIND_NEITHER
from keystamp.functions.instants import parse_iso_instant
from keystamp.functions.jsonfields import field_type, integer_key, json_object, serial_value

# Which record kinds a source can carry.  A topic carries one kind only, and
# the other kind's marker field is ignored there.
ACCEPT_BOTH = "both"
ACCEPT_CORE = "core"
ACCEPT_LOOKUP = "lookup"

_FIELDS = ("id", "color", "can_dance", "timestamp", "serial_number")


def decode_messages(df: DataFrame, text_col: str = "value", accept: str = ACCEPT_BOTH) -> DataFrame:
    """Add decoded columns to a DataFrame of JSON message text.

    Added columns: ``kind`` (core, lookup, both, neither or invalid),
    ``reason`` (NULL unless invalid), ``id``, ``is_core``, ``is_lookup`` (valid
    records of each kind), ``color``, ``can_dance``, ``core_timestamp``,
    ``serial_number``, ``lookup_timestamp``, ``payload_ts``, and ``obj`` (the
    parsed VARIANT, NULL when the text is not one JSON object).
    """
    if accept not in (ACCEPT_BOTH, ACCEPT_CORE, ACCEPT_LOOKUP):
        raise ValueError(f"unknown accept mode {accept!r}")
    base = df.columns
    # An object that repeats a key is still one object; the last value counts.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    obj = F.col("obj")
    parsed = df.withColumn("obj", json_object(F.col(text_col)))
    typed = parsed.select(*base, "obj", *[field_type(obj, f).alias(f"_t_{f}") for f in _FIELDS])
    t = {f: F.col(f"_t_{f}") for f in _FIELDS}
    has_color = t["color"].isNotNull() if accept != ACCEPT_LOOKUP else F.lit(False)
    has_serial = t["serial_number"].isNotNull() if accept != ACCEPT_CORE else F.lit(False)
    core_problem = (
        t["can_dance"].isNull()
        | ~t["can_dance"].isin("BOOLEAN", "VOID")
        | t["timestamp"].isNull()
        | ~t["color"].isin("STRING", "VOID")
        | ~t["timestamp"].isin("STRING", "VOID")
    )
    valued = typed.select(
        *base,
        "obj",
        has_color.alias("_hc"),
        has_serial.alias("_hs"),
        integer_key(obj, "id", t["id"]).alias("id"),
        serial_value(obj, "serial_number", t["serial_number"]).alias("_serial"),
        F.when(t["timestamp"] == "STRING", F.variant_get(obj, "$.timestamp", "string")).alias("_ts_text"),
        F.when(t["color"] == "STRING", F.variant_get(obj, "$.color", "string")).alias("_color"),
        F.when(t["can_dance"] == "BOOLEAN", F.variant_get(obj, "$.can_dance", "boolean")).alias("_can_dance"),
        F.coalesce(core_problem, F.lit(True)).alias("_core_problem"),
    )
    hc, hs = F.col("_hc"), F.col("_hs")
    instants = valued.withColumn("_payload", F.when(hs, parse_iso_instant(F.col("_ts_text"))))
    reason = (
        F.when(obj.isNull(), F.lit("bad_json"))
        .when(~hc & ~hs, F.lit(None).cast("string"))
        .when(F.col("id").isNull(), F.lit("bad_id"))
        .when(hc & F.col("_core_problem"), F.lit("bad_core"))
        .when(hs & F.col("_serial").isNull(), F.lit("bad_serial"))
        .when(hs & F.col("_payload").isNull(), F.lit("bad_timestamp"))
    )
    checked = instants.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    kind = (
        F.when(~valid, F.lit(KIND_INVALID))
        .when(hc & hs, F.lit(KIND_BOTH))
        .when(hc, F.lit(KIND_CORE))
        .when(hs, F.lit(KIND_LOOKUP))
        .otherwise(F.lit(KIND_NEITHER))
    )
    is_core = valid & hc
    is_lookup = valid & hs
    out = [
        F.col("id"),
        F.col("reason"),
        kind.alias("kind"),
        is_core.alias("is_core"),
        is_lookup.alias("is_lookup"),
        F.when(is_core, F.col("_color")).alias("color"),
        F.when(is_core, F.col("_can_dance")).alias("can_dance"),
        F.when(is_core, F.col("_ts_text")).alias("core_timestamp"),
        F.when(is_lookup, F.col("_serial")).alias("serial_number"),
        F.when(is_lookup, F.col("_ts_text")).alias("lookup_timestamp"),
        F.when(is_lookup, F.col("_payload")).alias("payload_ts"),
    ]
    # Filters that callers put on the result (kind, is_core, ...) would
    # otherwise be pushed below these projections with every alias inlined,
    # re-parsing the JSON once per reference.  The decoded columns leave
    # through a one-element generator, which such filters cannot cross; the
    # envelope columns and the parsed object pass beside it, so column pruning
    # still drops them when a caller does not need them.
    return checked.select(*base, "obj", F.inline(F.array(F.struct(*out))))
