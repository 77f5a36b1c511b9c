"""Default parameters of the buffered join and of the live job."""

from __future__ import annotations

from dataclasses import dataclass

# Hold before a buffer of core events is released, and idle time after which a
# key's state is forgotten.  These are the original job's constants.
DEFAULT_HOLD_SECONDS = 30
DEFAULT_TTL_SECONDS = 30 * 24 * 3600
# How far a message may trail the stream's progress before event-time
# processing leaves it out.
DEFAULT_LATENESS_SECONDS = 3600

# Message kinds and quarantine reasons, in the order the checks apply.
KIND_CORE = "core"
KIND_LOOKUP = "lookup"
KIND_BOTH = "both"
KIND_NEITHER = "neither"
KIND_INVALID = "invalid"
REASONS = ("bad_json", "bad_id", "bad_core", "bad_serial", "bad_timestamp")


@dataclass(frozen=True)
class JoinSettings:
    """Timing rules of the buffered join, in whole seconds."""

    hold_seconds: int = DEFAULT_HOLD_SECONDS
    ttl_seconds: int = DEFAULT_TTL_SECONDS

    def __post_init__(self):
        if int(self.hold_seconds) != self.hold_seconds or self.hold_seconds < 1:
            raise ValueError("hold_seconds must be a positive whole number")
        if int(self.ttl_seconds) != self.ttl_seconds:
            raise ValueError("ttl_seconds must be a whole number")
        # A buffer is always released by its own deadline before its key can
        # expire; the replay relies on it.
        if self.ttl_seconds <= self.hold_seconds:
            raise ValueError("ttl_seconds must exceed hold_seconds")


@dataclass(frozen=True)
class JoinFields:
    """Names of the columns that the buffered join reads and adds.

    ``kind`` holds ``core`` or ``lookup``.  Keys and values may have any type
    that Spark can group and order.
    """

    key: str = "id"
    kind: str = "kind"
    seq: str = "seq"
    arrival: str = "arrival_ts"
    payload: str = "payload_ts"
    value: str = "serial_number"
    # The core record's own columns that the result keeps, and the value's name there.
    carried: tuple[str, ...] = ("color", "can_dance", "timestamp")
    stamped: str = "current_serial"
