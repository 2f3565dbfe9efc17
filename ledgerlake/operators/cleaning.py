"""Cleaning landing lines into trusted rows.

The order is fixed and matters: (1) keep the last landed line per day and key,
(2) drop lines with an empty key, (3) drop lines whose values do not have the
declared types, (4) cut timestamps to whole seconds. Because de-duplication comes
first, an invalid last line removes its key for that day even when an earlier line
was valid. Lines whose event time is not ISO-8601 text never get a day; they are set
aside before step 1.

Everything is built-in Spark expressions. The keep-last step is a ``row_number() = 1``
filter, which Spark plans as a partial top-1 before the shuffle, so a key (or a run
of exact copies) holding a large share of the lines still sends one row per map task.
Lines stored in a lake were compared once by ``mark_superseded`` and are not shuffled again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions import (
    amount_value,
    has_text,
    is_amount_text,
    iso_wall_clock,
    iso_whole_seconds,
    strict_bigint,
)
from ledgerlake.sources.feeds import LINE_ID
from ledgerlake.specs import TableSpec

FULL_TS = "_ts_full"
#: Mark of a stored line that a later one of its day and key replaces.
SUPERSEDED = "_superseded"
#: Lines of one day are dealt to further tasks, and files, beyond this number.
LINES_PER_TASK = 500_000

REASON_BAD_TIMESTAMP = "bad_timestamp"
REASON_SUPERSEDED = "superseded"
REASON_EMPTY_KEY = "empty_key"
REASON_BAD_TYPE = "bad_type"


def _all(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions, F.lit(True))


def with_event_day(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the parsed wall-clock time at full precision and its calendar day."""
    return (lines.withColumn(FULL_TS, iso_wall_clock(spec.time_col))
            .withColumn("batch_date", F.to_date(F.col(FULL_TS))))


def dedup_keys(spec: TableSpec) -> list[str]:
    """Key columns for keep-last; a timestamp key compares at full parsed precision."""
    return ["batch_date"] + [FULL_TS if k == spec.time_col else k for k in spec.keys]


def keep_last(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, keep the line with the greatest ``landed_at`` (later file position on ties).

    Null key values form one group, as text keys are compared exactly.
    """
    order = [F.col("landed_at").desc()]
    if LINE_ID in lines.columns:
        order.append(F.col(LINE_ID).desc())
    w = Window.partitionBy(*keys).orderBy(*order)
    return lines.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def deal_by_day(rows: DataFrame, day: str, share: Column, sizes: DataFrame | None = None) -> DataFrame:
    """Bring the rows of each day to one task, those of a large day to several by ``share``, a hash of their key.

    The column ``_part`` numbers the tasks of a day. ``sizes`` may name a table with at least as many rows of
    each day that is cheaper to count.
    """
    parts = (rows if sizes is None else sizes).groupBy(F.col(day).alias("_day")).agg(
        F.ceil(F.count(F.lit(1)) / F.lit(LINES_PER_TASK)).alias("_parts"))
    return (rows.join(F.broadcast(parts), F.col(day).eqNullSafe(F.col("_day")))  # a row for each day
            .withColumn("_part", F.pmod(share, F.col("_parts"))).drop("_day", "_parts")
            .repartition(day, "_part"))


def mark_superseded(lines: DataFrame, spec: TableSpec, sizes: DataFrame | None = None) -> DataFrame:
    """Dated lines with a mark on all but the last of each day and key, in one shuffle by day.

    The result can be stored by day as it is, and cleaned later without another shuffle. Lines of a large
    day are dealt by key to several tasks; ``sizes`` may name a table with at least as many lines of each
    day that is cheaper to count. All lines of one day and key meet in one task.
    """
    keys = dedup_keys(spec)[1:]
    if FULL_TS in keys:
        lines = lines.withColumn(FULL_TS, iso_wall_clock(spec.time_col))
    # Lines without a day are only stored, so any even share of them will do.
    share = F.when(F.col("batch_date").isNull(), F.xxhash64(LINE_ID)).otherwise(F.xxhash64(*keys))
    dealt = deal_by_day(lines, "batch_date", share, sizes)
    w = Window.partitionBy("batch_date", "_part", *keys).orderBy(F.col("landed_at").desc(), F.col(LINE_ID).desc())
    return dealt.withColumn(SUPERSEDED, F.row_number().over(w) > 1).drop("_part", FULL_TS)


def dedup_keep_last(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Lines with an ISO event time, reduced to the last landed one per day and key.

    Nothing is validated: the kept line's text is unchanged, plus ``batch_date``.
    """
    parsed = with_event_day(lines, spec).where(F.col("batch_date").isNotNull())
    kept = keep_last(parsed, dedup_keys(spec))
    return kept.select("batch_date", *spec.names, "landed_at")


def keys_present(spec: TableSpec) -> Column:
    """True when no key column is null or empty text (spaces count as text)."""
    return _all([has_text(k) for k in spec.keys])


def drop_empty_keys(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Drop lines where any key column is null or the empty string."""
    return lines.where(keys_present(spec))


def types_valid(spec: TableSpec) -> Column:
    """True when every declared column holds a value of its declared type."""
    checks = []
    for name, typ in spec.columns:
        if isinstance(typ, T.LongType):
            checks.append(strict_bigint(name).isNotNull())
        elif isinstance(typ, T.TimestampNTZType):
            checks.append(iso_wall_clock(name).isNotNull())
        elif isinstance(typ, T.DoubleType):
            checks.append(is_amount_text(name))
        else:
            checks.append(has_text(name))
    return _all(checks)


def typed_columns(spec: TableSpec, whole_seconds: bool = True) -> list[Column]:
    """Typed projections of the declared columns from their text."""
    out = []
    for name, typ in spec.columns:
        if isinstance(typ, T.LongType):
            c = strict_bigint(name)
        elif isinstance(typ, T.TimestampNTZType):
            c = iso_whole_seconds(name) if whole_seconds else iso_wall_clock(name)
        elif isinstance(typ, T.DoubleType):
            c = amount_value(name)
        else:
            c = F.col(name)
        out.append(c.alias(name))
    return out


def validate_schema(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Keep lines whose every declared column has its declared type, typed.

    Timestamps keep their fraction (the offset is dropped); missing amounts become null.
    """
    return (lines.where(types_valid(spec))
            .select(*typed_columns(spec, whole_seconds=False), "landed_at"))


def normalize_timestamps(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Replace the event time text with whole-second wall-clock time (null if unreadable)."""
    cols = [iso_whole_seconds(c).alias(c) if c == spec.time_col else F.col(c)
            for c in lines.columns if c != LINE_ID]
    return lines.select(*cols)


def winners(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """The kept line of every (day, key), still text, with its key and type verdicts.

    Lines that carry the mark of ``mark_superseded`` are not compared again."""
    if SUPERSEDED in lines.columns:
        kept = lines.where(~F.col(SUPERSEDED))
    else:
        kept = keep_last(with_event_day(lines, spec).where(F.col("batch_date").isNotNull()), dedup_keys(spec))
    return (kept
            .withColumn("_keys_ok", keys_present(spec))
            .withColumn("_types_ok", types_valid(spec)))


def to_trusted(kept: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed trusted rows from kept, valid lines."""
    return kept.select("batch_date", *typed_columns(spec, whole_seconds=True), "landed_at")


def clean_feed(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Trusted rows of a timestamped feed: keep-last, non-empty keys, valid types, seconds.

    Output: ``batch_date``, the declared columns typed, and ``landed_at`` of the kept line.
    """
    w = winners(lines, spec)
    return to_trusted(w.where(F.col("_keys_ok") & F.col("_types_ok")), spec)


def clean_user_list(users: DataFrame) -> DataFrame:
    """Distinct non-empty user ids, compared exactly (spaces and case kept)."""
    return users.select("user_id").where(has_text("user_id")).distinct()


def rejected_lines(lines: DataFrame, spec: TableSpec, feed: str) -> DataFrame:
    """Every line that does not reach the trusted layer, with the first rule that removed it.

    ``lines`` needs the unique ``_line`` identity from the scan: a line is superseded
    when it is not its key's kept line, which is found by an anti join on that
    identity (a uniform key, so a hot key or a run of copies causes no skew).
    """
    parsed = with_event_day(lines, spec)
    bad_ts = (parsed.where(F.col("batch_date").isNull())
              .select("landed_at", spec.time_col, F.lit(REASON_BAD_TIMESTAMP).alias("reason")))
    w = winners(lines, spec)
    ok = parsed.where(F.col("batch_date").isNotNull())
    superseded = (ok.join(w.select(LINE_ID), LINE_ID, "left_anti")
                  .select("landed_at", spec.time_col, F.lit(REASON_SUPERSEDED).alias("reason")))
    invalid = (w.where(~(F.col("_keys_ok") & F.col("_types_ok")))
               .select("landed_at", spec.time_col,
                       F.when(~F.col("_keys_ok"), F.lit(REASON_EMPTY_KEY))
                       .otherwise(F.lit(REASON_BAD_TYPE)).alias("reason")))
    out = bad_ts.unionByName(superseded).unionByName(invalid)
    return out.select(F.lit(feed).alias("feed"), "landed_at",
                      F.col(spec.time_col).alias("event_timestamp"), "reason")


def cleaning_report(lines: DataFrame, spec: TableSpec, feed: str) -> DataFrame:
    """Per day: lines, lines left by keep-last, with non-empty keys, and kept."""
    parsed = with_event_day(lines, spec).where(F.col("batch_date").isNotNull())
    raw = parsed.groupBy("batch_date").agg(F.count(F.lit(1)).alias("raw_lines"))
    w = winners(lines, spec)
    steps = w.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("after_dedup"),
        F.count_if(F.col("_keys_ok")).alias("after_keys"),
        F.count_if(F.col("_keys_ok") & F.col("_types_ok")).alias("kept"))
    return (raw.join(steps, "batch_date", "left")
            .select(F.lit(feed).alias("feed"), "batch_date", "raw_lines",
                    *[F.coalesce(F.col(c), F.lit(0)).alias(c)
                      for c in ("after_dedup", "after_keys", "kept")]))


def user_list_report(users: DataFrame, feed: str = "user_list") -> DataFrame:
    """The user list's single report row: lines, distinct values, non-empty, kept."""
    # One row per distinct value (null is one value) with its number of lines.
    per_value = users.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_value.agg(
        F.sum("_n").alias("raw_lines"),
        F.count(F.lit(1)).alias("after_dedup"),
        F.count_if(has_text("user_id")).alias("after_keys"),
    ).select(F.lit(feed).alias("feed"), F.lit(None).cast("date").alias("batch_date"),
             F.coalesce(F.col("raw_lines"), F.lit(0)).cast("bigint").alias("raw_lines"),
             "after_dedup", "after_keys", F.col("after_keys").alias("kept"))
