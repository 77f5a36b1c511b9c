"""Plain-Python statements of the message rules, used as brute-force oracles.

They process rows one at a time with the standard library, which is fine for
the small inputs that tests build.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta, timezone

_DIGITS = re.compile(r"[+-]?[0-9]+")
_PADDED = re.compile(r"\s*[+-]?[0-9]+\s*")
_ISO = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,6}))?"
    r"(Z|[+-](?:[01][0-9]|2[0-3]):?[0-5][0-9])"
)
_I64 = (-(2**63), 2**63 - 1)


def parse_instant(text):
    if not isinstance(text, str):
        return None
    m = _ISO.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, off = m.groups()
    try:
        local = datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None
    if off == "Z":
        delta = timedelta(0)
    else:
        digits = off[1:].replace(":", "")
        delta = timedelta(hours=int(digits[:2]), minutes=int(digits[2:]))
        if off[0] == "-":
            delta = -delta
    return (local - delta).replace(tzinfo=timezone.utc)


def as_key(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if _I64[0] <= v <= _I64[1] else None
    if isinstance(v, str) and _DIGITS.fullmatch(v):
        n = int(v)
        return n if _I64[0] <= n <= _I64[1] else None
    return None


def as_serial(v):
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        n = v
    elif isinstance(v, float):
        if not math.isfinite(v):
            return None
        n = int(v)
    elif isinstance(v, str) and _PADDED.fullmatch(v):
        n = int(v)
    else:
        return None
    return n if _I64[0] <= n <= _I64[1] else None


def load_object(text):
    if text is None:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def classify(text, accept="both"):
    """(kind, reason, id) of one message text."""
    obj = load_object(text)
    if obj is None:
        return "invalid", "bad_json", None
    has_color = "color" in obj and accept != "lookup"
    has_serial = "serial_number" in obj and accept != "core"
    key = as_key(obj.get("id"))
    if not has_color and not has_serial:
        return "neither", None, key
    if key is None:
        return "invalid", "bad_id", None
    if has_color:
        cd = obj.get("can_dance", ...)
        bad = (
            cd is ...
            or not (cd is None or isinstance(cd, bool))
            or "timestamp" not in obj
            or not (obj["color"] is None or isinstance(obj["color"], str))
            or not (obj["timestamp"] is None or isinstance(obj["timestamp"], str))
        )
        if bad:
            return "invalid", "bad_core", key
    if has_serial:
        if as_serial(obj["serial_number"]) is None:
            return "invalid", "bad_serial", key
        if parse_instant(obj.get("timestamp")) is None:
            return "invalid", "bad_timestamp", key
    if has_color and has_serial:
        return "both", None, key
    return ("core" if has_color else "lookup"), None, key
