"""Column functions built from Spark's own expressions (no Python UDFs)."""

from keystamp.functions.jsonfields import (
    field_present,
    field_type,
    integer_key,
    json_object,
    object_keys,
    serial_value,
    string_or_null,
)
from keystamp.functions.instants import parse_iso_instant, seconds_between, to_micros

__all__ = [
    "field_present",
    "field_type",
    "integer_key",
    "json_object",
    "object_keys",
    "serial_value",
    "string_or_null",
    "parse_iso_instant",
    "seconds_between",
    "to_micros",
]
