"""Day selections: an inclusive range, an explicit set of days, or everything."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(d) -> dt.date:
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


def day_range(start, end) -> list[str]:
    """Every day from start to end inclusive, as ISO text."""
    a, b = as_date(start), as_date(end)
    return [(a + dt.timedelta(days=i)).isoformat() for i in range((b - a).days + 1)]


def day_condition(col: str | Column, start=None, end=None, days: Iterable | None = None) -> Column:
    """A filter for a range (either bound optional) or an explicit set of days."""
    c = F.col(col) if isinstance(col, str) else col
    cond = F.lit(True)
    if days is not None:
        cond = cond & c.isin(sorted({as_date(d).isoformat() for d in days}))
    if start is not None:
        cond = cond & (c >= F.lit(as_date(start).isoformat()).cast("date"))
    if end is not None:
        cond = cond & (c <= F.lit(as_date(end).isoformat()).cast("date"))
    return cond


def count_days(start=None, end=None, days: Iterable | None = None) -> int:
    if days is not None:
        return len({as_date(d) for d in days})
    return (as_date(end) - as_date(start)).days + 1
