"""Column functions that parse and test feed text with built-in Spark expressions."""

from ledgerlake.functions.parsing import (
    amount_value,
    event_day,
    has_text,
    is_amount_text,
    iso_wall_clock,
    iso_whole_seconds,
    strict_bigint,
    to_iso,
)

__all__ = [
    "amount_value", "event_day", "has_text", "is_amount_text", "iso_wall_clock",
    "iso_whole_seconds", "strict_bigint", "to_iso",
]
