"""Strict, session-time-zone-free parsing of feed text.

Every function returns a ``Column`` built from JVM-side expressions (regular
expressions and ``try_cast``), so the work stays inside whole-stage codegen and a
bad value turns into null instead of failing the job under ANSI mode.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time: date, space or T, hh:mm:ss, optional fraction, optional Z or
# +hh:mm / -hh:mm offset. Groups: 1 date, 2 time, 3 fraction, 4 offset.
ISO_DATETIME = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
# An optionally signed base-10 integer.
INTEGER_TEXT = r"^[+-]?\d+\z"
# A decimal number with optional sign, fraction and exponent; no thousands separators.
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
# The only non-numeric amount text that means "no amount".
NAN_TEXT = "NaN"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _iso_parts(c: Column, with_fraction: bool) -> Column:
    # Matching is most of the cost of reading a feed: one match tells that the text is right, and
    # then date and time are its first 19 characters.
    text = F.substring(c, 1, 19)
    if with_fraction:
        text = F.when(F.substring(c, 20, 1) == ".", F.concat(text, F.regexp_extract(c, ISO_DATETIME, 3))).otherwise(text)
    # The offset is dropped, never applied: the digits are local wall-clock time.
    # Casting to timestamp_ntz does not consult the session time zone, so a
    # daylight-saving gap cannot move the value; an impossible date gives null.
    return F.when(c.rlike(ISO_DATETIME), text.try_cast("timestamp_ntz"))


def iso_wall_clock(c: Column | str) -> Column:
    """ISO text to its wall-clock ``timestamp_ntz`` with the fraction kept; else null."""
    return _iso_parts(_col(c), with_fraction=True)


def iso_whole_seconds(c: Column | str) -> Column:
    """ISO text to its wall-clock ``timestamp_ntz`` cut (not rounded) to whole seconds."""
    return _iso_parts(_col(c), with_fraction=False)


def event_day(c: Column | str) -> Column:
    """Calendar date of the wall-clock time written in ISO text; null if unreadable."""
    return F.to_date(iso_whole_seconds(c))


def strict_bigint(c: Column | str) -> Column:
    """An optionally signed integer fitting 64 bits; '12.0', '#12', ' 12' give null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def has_text(c: Column | str) -> Column:
    """True for non-null, non-empty text. Spaces are text: nothing is trimmed."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))


def is_amount_text(c: Column | str) -> Column:
    """An amount is valid when missing (null, empty or NaN) or a plain decimal number."""
    c = _col(c)
    return c.isNull() | (c == F.lit("")) | (c == F.lit(NAN_TEXT)) | c.rlike(DECIMAL_TEXT)


def amount_value(c: Column | str) -> Column:
    """The amount as a double; null when missing, NaN or not a number."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def to_iso(c: Column | str, form: str) -> Column:
    """Text in a form such as 'DD/MM/YYYY hh:mm' as ISO date-time text; else null.

    Every letter of YYYY, MM, DD, hh, mm and ss stands for a digit that must be there, on a 24-hour
    clock; without ss the seconds are 00. An impossible date or time gives null.
    """
    c = _col(c)
    parts = re.findall("YYYY|MM|DD|hh|mm|ss", form)
    if not {"YYYY", "MM", "DD", "hh", "mm"} <= set(parts) or len(parts) != len(set(parts)):
        raise ValueError(f"a form needs YYYY, MM, DD, hh and mm once each: {form}")
    text = re.split("YYYY|MM|DD|hh|mm|ss", form)
    pattern = "^" + "".join(re.escape(t) + (f"([0-9]{{{len(p)}}})" if p else "")
                            for t, p in zip(text, [*parts, ""], strict=True)) + r"\z"
    part = lambda p: F.regexp_extract(c, pattern, parts.index(p) + 1) if p in parts else F.lit("00")
    iso = F.concat(part("YYYY"), F.lit("-"), part("MM"), F.lit("-"), part("DD"), F.lit(" "),
                   part("hh"), F.lit(":"), part("mm"), F.lit(":"), part("ss"))
    return F.when(c.rlike(pattern) & iso_whole_seconds(iso).isNotNull(), iso)
