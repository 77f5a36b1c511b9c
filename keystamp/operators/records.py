"""Typed core and lookup records, routing and the keyed message stream.

All functions take the output of :func:`keystamp.operators.decode.decode_messages`
(or of :func:`decoded_feed`) so a message is parsed once however many branches
use it.  A message holding both a ``color`` and a ``serial_number`` key feeds
both branches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keystamp.config import KIND_CORE, KIND_LOOKUP
from keystamp.operators.decode import decode_messages

CORE_COLUMNS = ["seq", "arrival_ts", "id", "color", "can_dance", "current_serial", "timestamp"]
LOOKUP_COLUMNS = ["seq", "arrival_ts", "id", "serial_number", "timestamp", "payload_ts"]
KEYED_COLUMNS = [
    "seq",
    "kind",
    "id",
    "arrival_ts",
    "color",
    "can_dance",
    "current_serial",
    "serial_number",
    "timestamp",
    "payload_ts",
]


def decoded_feed(feed: DataFrame) -> DataFrame:
    """Decode a mixed feed (``seq, arrival_ts, value``) carrying both kinds."""
    return decode_messages(feed, "value")


def project_cores(decoded: DataFrame) -> DataFrame:
    """Valid core records; ``current_serial`` is reset to 0 whatever the message holds."""
    return decoded.where("is_core").select(
        "seq",
        "arrival_ts",
        "id",
        "color",
        "can_dance",
        F.lit(0).cast("bigint").alias("current_serial"),
        F.col("core_timestamp").alias("timestamp"),
    )


def project_lookups(decoded: DataFrame) -> DataFrame:
    """Valid lookup records with an integer serial and the parsed payload instant."""
    return decoded.where("is_lookup").select(
        "seq",
        "arrival_ts",
        "id",
        "serial_number",
        F.col("lookup_timestamp").alias("timestamp"),
        "payload_ts",
    )


def keyed_messages(decoded: DataFrame) -> DataFrame:
    """UNION ALL of core and lookup records as one keyed stream.

    Built with a generator over the single parsed row instead of a union of two
    branches, so the source is scanned and parsed once.  Duplicates are kept.
    """
    kinds = F.array(
        F.when(F.col("is_core"), F.lit(KIND_CORE)),
        F.when(F.col("is_lookup"), F.lit(KIND_LOOKUP)),
    )
    exploded = decoded.where("is_core OR is_lookup").select(
        "seq",
        "id",
        "arrival_ts",
        "color",
        "can_dance",
        "core_timestamp",
        "serial_number",
        "lookup_timestamp",
        "payload_ts",
        F.explode(kinds).alias("kind"),
    ).where(F.col("kind").isNotNull())
    core = F.col("kind") == KIND_CORE
    return exploded.select(
        "seq",
        "kind",
        "id",
        "arrival_ts",
        F.when(core, F.col("color")).alias("color"),
        F.when(core, F.col("can_dance")).alias("can_dance"),
        F.when(core, F.lit(0).cast("bigint")).alias("current_serial"),
        F.when(~core, F.col("serial_number")).alias("serial_number"),
        F.when(core, F.col("core_timestamp")).otherwise(F.col("lookup_timestamp")).alias("timestamp"),
        F.when(~core, F.col("payload_ts")).alias("payload_ts"),
    )


def route_messages(decoded: DataFrame) -> DataFrame:
    """One row per valid message and branch (core, lookup)."""
    return keyed_messages(decoded).select("seq", F.col("kind").alias("branch"), "id", "arrival_ts")


def quarantine(decoded: DataFrame, text_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Invalid messages, unchanged, with the first reason they fail."""
    cols = keep if keep is not None else ["seq", "arrival_ts", text_col]
    return decoded.where(F.col("reason").isNotNull()).select(*cols, "reason")


def decode_summary(decoded: DataFrame) -> DataFrame:
    """Kind, reason and key of every message."""
    return decoded.select("seq", "kind", "reason", "id")


def payload_timestamps(decoded: DataFrame) -> DataFrame:
    """Payload timestamp text of every JSON object that has one as a string,
    with its instant or NULL when the text does not parse."""
    from keystamp.functions.instants import parse_iso_instant
    from keystamp.functions.jsonfields import string_or_null

    text = string_or_null(F.col("obj"), "timestamp")
    return (
        decoded.where(F.col("obj").isNotNull())
        .select("seq", text.alias("timestamp"))
        .where(F.col("timestamp").isNotNull())
        .select("seq", "timestamp", parse_iso_instant(F.col("timestamp")).alias("payload_ts"))
    )


def fail_on_invalid(decoded: DataFrame) -> DataFrame:
    """The same rows, for jobs that must not skip bad input: reading an invalid
    message stops the job with an error that names its seq and reason."""
    fault = F.concat(F.lit("invalid message, seq "), F.col("seq").cast("string"), F.lit(": "), F.col("reason"))
    # Behind a generator the check sees only rows that earlier joins and filters keep.
    rows = decoded.select(F.inline(F.array(F.struct("*"))))
    return rows.where(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(F.raise_error(fault).cast("boolean")))
