"""Typed access to fields of JSON message text.

A message is parsed once into a VARIANT value; fields are then read with their
JSON type preserved, so ``"color": null`` (present, null), a missing key, the
string ``"123"`` and the number ``123`` can all be told apart without a Python
UDF.  Functions that need a field's type accept it precomputed (see
:func:`field_type`) so that a job computes each type once per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON insignificant white space.
_JSON_WS = " \t\n\r"
_INTEGRAL = ("BIGINT", "INT", "SMALLINT", "TINYINT")
# A JSON string of decimal digits, optionally signed, used as an integer key.
_DIGITS = r"^[+-]?[0-9]+\z"
# A serial given as text: decimal digits, optionally signed and padded.
_PADDED_DIGITS = r"^\s*[+-]?[0-9]+\s*\z"


def json_object(text: Column) -> Column:
    """VARIANT of ``text`` when it is exactly one JSON object, else NULL.

    Surrounding JSON white space is allowed; anything else around the object,
    a second object, an array, a scalar, ``null``, truncated or single-quoted
    text gives NULL.  The parser stops after the first value of a text, so the
    text is parsed as the first element of an array.  The second is a hash of the
    text, which no text can supply itself.
    """
    trimmed = F.trim(text, F.lit(_JSON_WS))
    looks_like_object = trimmed.startswith("{") & trimmed.endswith("}")
    mark = F.xxhash64(text)
    listed = F.when(looks_like_object, F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]"))))
    return F.when(F.try_variant_get(listed, "$[1]", "bigint") == mark, F.variant_get(listed, "$[0]", "variant"))


def _path(name: str) -> str:
    return f"$.{name}"


def field_present(obj: Column, name: str) -> Column:
    """True when the object has key ``name``, whatever its value (JSON null included)."""
    return F.variant_get(obj, _path(name), "variant").isNotNull()


def field_type(obj: Column, name: str) -> Column:
    """JSON type of a field as Spark names it: STRING, BIGINT, DECIMAL(p,s),
    DOUBLE, BOOLEAN, VOID (JSON null), OBJECT<...>, ARRAY<...>; NULL when absent."""
    return F.schema_of_variant(F.variant_get(obj, _path(name), "variant"))


def string_or_null(obj: Column, name: str, ftype: Column | None = None) -> Column:
    """The decoded string value of a field; NULL for JSON null or another type."""
    t = field_type(obj, name) if ftype is None else ftype
    return F.when(t == "STRING", F.variant_get(obj, _path(name), "string"))


def integer_key(obj: Column, name: str = "id", ftype: Column | None = None) -> Column:
    """A 64-bit key: a JSON integer, or a string of decimal digits (optionally
    signed) that fits in 64 bits.  Anything else gives NULL."""
    t = field_type(obj, name) if ftype is None else ftype
    text = F.variant_get(obj, _path(name), "string")
    return F.when(t.isin(*_INTEGRAL), F.try_variant_get(obj, _path(name), "bigint")).when(
        (t == "STRING") & text.rlike(_DIGITS), text.try_cast("bigint")
    )


def serial_value(obj: Column, name: str = "serial_number", ftype: Column | None = None) -> Column:
    """Coerce a field to a 64-bit integer the way Python's ``int()`` would.

    Integers stay; finite numbers are truncated toward zero; true/false give
    1/0; a string of decimal digits (signed, padded with white space) gives its
    number.  Non-finite numbers, other strings, JSON null, objects, arrays and
    values outside the 64-bit range give NULL.
    """
    t = field_type(obj, name) if ftype is None else ftype
    path = _path(name)
    text = F.variant_get(obj, path, "string")
    as_double = F.try_variant_get(obj, path, "double")
    numeric = t.isin(*_INTEGRAL) | t.startswith("DECIMAL")
    finite_double = t.isin("DOUBLE", "FLOAT") & ~F.isnan(as_double) & (F.abs(as_double) < F.lit(float("inf")))
    return (
        F.when(numeric | finite_double, F.try_variant_get(obj, path, "bigint"))
        .when(t == "BOOLEAN", F.try_variant_get(obj, path, "boolean").cast("bigint"))
        .when((t == "STRING") & text.rlike(_PADDED_DIGITS), F.trim(text).try_cast("bigint"))
    )


def object_keys(obj: Column) -> Column:
    """Top-level key names of a JSON object VARIANT, escapes decoded."""
    return F.map_keys(F.try_variant_get(obj, "$", "map<string,variant>"))
