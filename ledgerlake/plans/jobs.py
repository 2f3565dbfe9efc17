"""Range jobs that move data through the lake: landing -> raw -> trusted -> curated.

Every job takes a day selection (an inclusive range or a set of days); a daily run is
a one-day range, and the number of Spark jobs does not grow with the number of days.
Each table write replaces whole partitions (or a whole small table) after the new
data is complete, so rerunning any job, or resuming after a stop, gives the same
tables as one uninterrupted run.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions import event_day, to_iso
from ledgerlake.operators import cleaning, merges, models
from ledgerlake.operators.days import as_date, day_condition, day_range
from ledgerlake.sources.csv_export import write_csv
from ledgerlake.sources.feeds import LINE_ID
from ledgerlake.sources.lake import CURATED, HISTORY, QUARANTINE, RAW, TRUSTED, Lake
from ledgerlake.specs import CURATED as CURATED_TABLES
from ledgerlake.specs import DEPOSITS, EVENTS, LEVELS, TIMESTAMPED_FEEDS, USERS, WITHDRAWALS

CURATED_ORDER = ("dim_user", "deposit", "withdrawal", "user_level", "dim_user_jurisdiction",
                 "user_daily_snapshot", "daily_stats")
#: Note of a lake whose earlier days were taken over, and the tables kept as they came.
FIRST_OPEN_DAY = "first_open_day"
WITH_HISTORY = ("dim_user", "deposit", "withdrawal")
#: Up to so many ids are sent to every task, rather than all rows to the tasks of their ids.
FEW_IDS = 1_000_000


def work_root(spark: SparkSession, name: str = "lake") -> str:
    """A fresh folder under the cluster's shared checkpoint folder for one job's lake."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job output")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _raw_schema(spec, marked: bool = False) -> T.StructType:
    marks = [T.StructField(cleaning.SUPERSEDED, T.BooleanType())] if marked else []
    return T.StructType([*spec.raw_schema.fields, T.StructField(LINE_ID, T.LongType()), *marks,
                         T.StructField("batch_date", T.DateType())])


def _selected_days(start, end, days) -> list[str] | None:
    if days is not None:
        return sorted({as_date(d).isoformat() for d in days})
    if start is not None and end is not None:
        return day_range(start, end)
    return None


def first_open_day(lake: Lake) -> str | None:
    """The day from which the lake is loaded from feeds; None if all its days are."""
    return next(iter(lake.note(FIRST_OPEN_DAY)), None)


def open_days(lake: Lake, days: Iterable[str]) -> list[str]:
    """The days that may be cleaned and loaded: not those taken over from an earlier system."""
    first = first_open_day(lake)
    return [d for d in days if first is None or d >= first]


# -- landing -> raw --------------------------------------------------------------
def ingest(lake: Lake, feeds: dict[str, DataFrame], specs=TIMESTAMPED_FEEDS,
           days: Iterable | None = None) -> DataFrame:
    """Split the timestamped landing feeds into raw day partitions by event day.

    Lines whose event time is not ISO-8601 text go to the quarantine instead. Each
    line keeps its text, ``landed_at`` and scan identity. The landing dump is taken as
    complete: a raw day it no longer has is removed. Returns lines per feed and day
    (null day for quarantined lines), counted from what was written.

    On an existing lake only days whose lines differ from the stored ones are rewritten.
    With ``days`` exactly those raw days are rewritten; others and the quarantine stay.
    """
    for spec in specs:
        lines = feeds[spec.landing]
        if LINE_ID not in lines.columns:
            lines = lines.withColumn(LINE_ID, F.monotonically_increasing_id())
        dated = at_event_days(lake, lines, spec)
        if days is not None:
            selected = _selected_days(None, None, days)
            lake.mark_days(spec.landing, selected)
            write_raw(lake, spec, dated, selected)
            continue
        if lake.exists(lake.path(RAW, spec.landing)):
            _refresh_raw(lake, spec, dated)
            continue
        lake.mark_days(spec.landing, None)
        # One pass: dated lines become raw day partitions, the rest the quarantine table.
        write_raw(lake, spec, dated, complete=True, nulls_to=(QUARANTINE, spec.landing))
    if USERS.landing in feeds:
        lake.replace_table(feeds[USERS.landing].select("user_id"), RAW, USERS.landing)
    return ingest_report(lake, specs)


def write_raw(lake: Lake, spec, dated: DataFrame, days: Iterable | None = None, sizes: DataFrame | None = None,
              **options) -> None:
    """Replace raw days by dated lines. They are stored with the mark that tells cleaning which are the last."""
    if not lake.exists(lake.path(RAW, spec.landing)):
        # Raw tables without this note hold days that were stored before lines carried marks.
        lake.set_note(f"marked/{spec.landing}", ["all"])
    if days is not None:
        dated = dated.where(day_condition("batch_date", days=days))
    lake.replace_days(cleaning.mark_superseded(dated, spec, sizes), RAW, spec.landing, "batch_date", days,
                      by_day=True, **options)


def at_event_days(lake: Lake, lines: DataFrame, spec) -> DataFrame:
    """Lines with their event day, null if unreadable.

    Event times in a further format that the lake accepts are rewritten as ISO text."""
    time = F.col(spec.time_col)
    forms = lake.note("formats")
    if forms:
        time = F.when(event_day(time).isNotNull(), time).otherwise(F.coalesce(*(to_iso(time, f) for f in forms), time))
    return lines.withColumn(spec.time_col, time).withColumn("batch_date", event_day(spec.time_col))


def _refresh_raw(lake: Lake, spec, dated: DataFrame) -> None:
    """Rewrite the raw days, and the quarantine, whose lines are not the stored ones."""
    stored = read_raw(lake, spec).unionByName(read_quarantine(lake, spec), allowMissingColumns=True)
    # Where no landing time orders the lines, their place in the file is part of them.
    line = F.xxhash64(*spec.names, "landed_at", F.when(F.col("landed_at").isNull(), F.col(LINE_ID)))
    side = lambda df, sign: df.select("batch_date", line.cast("decimal(20,0)").alias("line"), F.lit(sign).alias("sign"))
    changed = [r[0] for r in side(dated, 1).unionByName(side(stored, -1)).groupBy("batch_date")
               .agg(F.sum("sign").alias("lines"), F.sum(F.col("line") * F.col("sign")).alias("digest"))
               .where("lines <> 0 or digest <> 0").select("batch_date").collect()]
    if None in changed:
        lake.replace_table(dated.where("batch_date is null").drop("batch_date"), QUARANTINE, spec.landing)
    days = sorted(d.isoformat() for d in changed if d is not None)
    if days:
        lake.mark_days(spec.landing, days)
        write_raw(lake, spec, dated, days)


def read_quarantine(lake: Lake, spec) -> DataFrame:
    return lake.read(QUARANTINE, spec.landing, T.StructType(
        list(spec.raw_schema.fields) + [T.StructField(LINE_ID, T.LongType())]))


def ingest_report(lake: Lake, specs=TIMESTAMPED_FEEDS) -> DataFrame:
    parts = []
    for spec in specs:
        raw = read_raw(lake, spec)
        parts.append(raw.groupBy("batch_date").agg(F.count(F.lit(1)).alias("lines"))
                     .select(F.lit(spec.landing).alias("feed"), "batch_date", "lines"))
        parts.append(read_quarantine(lake, spec).groupBy().agg(F.count(F.lit(1)).alias("lines")).where(F.col("lines") > 0)
                     .select(F.lit(spec.landing).alias("feed"),
                             F.lit(None).cast("date").alias("batch_date"), "lines"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_raw(lake: Lake, spec, start=None, end=None, days: Iterable | None = None, marked: bool = False) -> DataFrame:
    df = lake.read(RAW, spec.landing, _raw_schema(spec, marked), "batch_date", start, end)
    return df.where(day_condition("batch_date", days=days)) if days is not None else df


# -- raw -> trusted --------------------------------------------------------------
def clean(lake: Lake, start=None, end=None, days: Iterable | None = None,
          authoritative: bool = False, specs=TIMESTAMPED_FEEDS, changed_only: bool = False) -> DataFrame:
    """Clean raw days into trusted tables and report what each rule removed.

    Only the selected days are rewritten. By default a selected day without raw lines
    keeps its trusted rows; with ``authoritative`` it is emptied, as a reload of a day
    whose feeds are now empty needs. With ``changed_only`` each feed's days are those whose
    raw lines changed since they were last cleaned, be it by a run that was interrupted.
    """
    wanted = _selected_days(start, end, days)
    reports = []
    for spec in specs:
        if changed_only:
            days = lake.marked_days(spec.landing)
            wanted = _selected_days(None, None, days)
        raw_days = lake.days(RAW, spec.landing, "batch_date")
        if wanted is not None:
            raw_days = sorted(set(raw_days) & set(wanted))
        target = open_days(lake, wanted if (authoritative and wanted is not None) else raw_days)
        marked = bool(lake.note(f"marked/{spec.landing}"))
        lines = read_raw(lake, spec, start, end, days, marked)
        lake.replace_days(cleaning.clean_feed(lines, spec), TRUSTED, spec.name, "batch_date", target, by_day=marked)
        lake.unmark_days(spec.landing, wanted)
        reports.append(cleaning.cleaning_report(lines, spec, spec.landing))
    if lake.exists(lake.path(RAW, USERS.landing)):
        users = lake.read(RAW, USERS.landing, USERS.raw_schema)
        lake.replace_table(cleaning.clean_user_list(users), TRUSTED, USERS.name)
        reports.insert(0, cleaning.user_list_report(users, USERS.landing))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def read_trusted(lake: Lake, spec, start=None, end=None, days: Iterable | None = None) -> DataFrame:
    if spec is USERS:
        return lake.read(TRUSTED, USERS.name, T.StructType([T.StructField("user_id", T.StringType())]))
    df = lake.read(TRUSTED, spec.name, spec.trusted_schema, "batch_date", start, end)
    return df.where(day_condition("batch_date", days=days)) if days is not None else df


def read_curated(lake: Lake, name: str) -> DataFrame:
    schema, day_col = CURATED_TABLES[name]
    return lake.read(CURATED, name, schema, day_col)


def read_history(lake: Lake, name: str) -> DataFrame:
    """A curated table as it was taken over from an earlier system; without one, no rows."""
    return lake.read(HISTORY, name, CURATED_TABLES[name][0])


def export_csv(lake: Lake, folder: str) -> dict[str, T.StructType]:
    """Write each curated table as headered CSV under its name; returns the columns of each."""
    out = {}
    for name in CURATED_ORDER:
        df = read_curated(lake, name).drop("batch_date")
        write_csv(df, f"{folder}/{name}")
        out[name] = df.schema
    return out


# -- trusted -> curated ----------------------------------------------------------
def load(lake: Lake, start=None, end=None, days: Iterable | None = None,
         tables: Iterable[str] = CURATED_ORDER) -> None:
    """Build each curated increment for the selected days and merge it into its table.

    Equal to loading the days one at a time in ascending order. ``user_level`` is
    written before ``dim_user_jurisdiction`` and ``daily_stats``, which read it.
    """
    sel = _selected_days(start, end, days)
    if sel is None:
        sel = sorted(set().union(*[lake.days(TRUSTED, s.name, "batch_date") for s in TIMESTAMPED_FEEDS]))
    sel = open_days(lake, sel)
    if not sel:
        return
    tables = set(tables)
    users = read_trusted(lake, USERS)
    events = read_trusted(lake, EVENTS, days=sel)
    deposits = read_trusted(lake, DEPOSITS, days=sel)
    withdrawals = read_trusted(lake, WITHDRAWALS, days=sel)
    levels = read_trusted(lake, LEVELS, days=sel)

    if "dim_user" in tables:
        store_logins(lake, users, events, len(sel), read_curated(lake, "dim_user"))
    for name, inc in (("deposit", models.fact_deposit(deposits, days=sel)),
                      ("withdrawal", models.fact_withdrawal(withdrawals, days=sel))):
        if name in tables:
            merge_fact_by_id(lake, name, inc, sel, keep_later=True)
    if "user_level" in tables:
        lake.replace_days(models.fact_user_level(levels, days=sel), CURATED, "user_level",
                          "batch_date", sel)
    if "dim_user_jurisdiction" in tables:
        lake.replace_table(models.dim_user_jurisdiction(read_curated(lake, "user_level")),
                           CURATED, "dim_user_jurisdiction")
    if "user_daily_snapshot" in tables:
        store_snapshot(lake, users, deposits, withdrawals, events, sel)
    if "daily_stats" in tables:
        rows = models.segment_rows(deposits, withdrawals, read_curated(lake, "user_level"), days=sel)
        lake.replace_days(models.daily_stats(rows), CURATED, "daily_stats", "date", sel)


def store_logins(lake: Lake, users: DataFrame, events: DataFrame, n_days: int, stored: DataFrame) -> None:
    """Merge each listed account's latest plain login in ``n_days`` days of events into the stored dimension.

    The rows are those of ``models.dim_user``. Only an account without a plain login, but with at least as
    many events as there are days, may have events on every day; so only the days of such accounts are counted.
    """
    accounts = models.accounts(users, events).where("listed")
    with lake.kept_aside(accounts) as accounts:
        busy = accounts.where(F.col("last_login").isNull() & (F.col("events") >= n_days)).select("user_id")
        with lake.kept_aside(busy) as busy:
            if not busy.isEmpty():
                every_day = (events.join(busy, "user_id", "left_semi").groupBy("user_id")
                             .agg(F.count_distinct("batch_date").alias("_days")).where(F.col("_days") >= n_days))
                accounts = accounts.join(every_day, "user_id", "left_anti")
            lake.replace_table(merges.merge_dim_user(stored, accounts), CURATED, "dim_user")


def store_snapshot(lake: Lake, users: DataFrame, deposits: DataFrame, withdrawals: DataFrame, events: DataFrame,
                   days: list[str]) -> None:
    """Make the given days of the daily snapshot what the trusted rows of these days give.

    Accounts that are not listed are mostly few. Then they are left out at once, and rows are shuffled only by day.
    """
    unlisted = models.accounts(users, events, deposits, withdrawals).where("not listed").select("user_id")
    with lake.kept_aside(unlisted) as unlisted:
        few = unlisted.count() <= FEW_IDS
        if few:
            moves = models.account_moves(deposits, withdrawals, events).where("user_id is not null")
            listed = moves.join(F.broadcast(unlisted), "user_id", "left_anti")
            dealt = cleaning.deal_by_day(listed, "date", F.xxhash64("user_id"), sizes=moves)
            rows = models.count_moves(dealt, "_part")
        else:
            rows = models.user_daily_snapshot(users, deposits, withdrawals, events)
        lake.replace_days(rows, CURATED, "user_daily_snapshot", "date", days, by_day=few)


def merge_fact_by_id(lake: Lake, name: str, increment: DataFrame, sel: list[str], keep_later: bool = False) -> None:
    """Merge a transaction increment: rewrite the load days and every day holding one of its ids.

    The increment wins each of its ids, whatever day the stored row has. With ``keep_later`` a stored
    row dated after the incoming one stays, so loading an old day again does not take a settled
    transaction back to pending.
    """
    if set(lake.days(CURATED, name, "batch_date")) <= set(sel):
        # All stored rows are replaced, so only the incoming ones compete.
        store_latest(lake, name, increment, sel)
        return
    target = read_curated(lake, name)
    if keep_later:
        later = (target.where(~day_condition("batch_date", days=sel))
                 .select("id", F.col("batch_date").alias("_later")))
        increment = increment.join(later, (increment["id"] == later["id"]) & (F.col("_later") > increment["batch_date"]),
                                   "left_anti")
    moved = [r[0].isoformat() for r in merges.days_touched_by_ids(target, increment).collect()]
    touched = sorted(set(sel) | set(moved))
    merged = merges.merge_fact_by_id(target.where(day_condition("batch_date", days=touched)),
                                     increment, days=sel)
    lake.replace_days(merged, CURATED, name, "batch_date", touched)


def store_latest(lake: Lake, name: str, rows: DataFrame, days: list[str]) -> None:
    """Make the given days of a fact hold, for each id, the row of its latest day.

    Most ids have one row, and most others one on each of two days. They are told apart by ids and days
    alone. Unless many ids have several rows, the rest was read day by day and is written without a shuffle.
    """
    last, n = F.max("batch_date").alias("_last"), F.count(F.lit(1))
    repeated = (rows.groupBy("id").agg(last, ((n == 2) & (F.min("batch_date") < F.max("batch_date"))).alias("_two_days"), n.alias("_n"))
                .where("_n > 1").drop("_n"))
    with lake.kept_aside(repeated) as ids:
        few = ids.count() <= FEW_IDS
        if few:
            ids = F.broadcast(ids)
            same = rows["id"].eqNullSafe(ids["id"])
            rest = merges.latest_per_id(rows.join(ids, same & ~ids["_two_days"], "left_semi"))
            rows = (rows.join(ids, same & (~ids["_two_days"] | (rows["batch_date"] < ids["_last"])), "left_anti")
                    .unionByName(rest.hint("rebalance", "batch_date")))
        else:
            rows = merges.latest_per_id(rows)
        lake.replace_days(rows, CURATED, name, "batch_date", days, by_day=few)


def run_etl_range(lake: Lake, feeds: dict[str, DataFrame], start=None, end=None) -> DataFrame:
    """Landing feeds to the curated star schema; days in [start, end] are loaded, or all days."""
    ingest(lake, feeds)
    clean(lake, changed_only=True)
    load(lake, start, end)
    return read_curated(lake, "daily_stats").where(day_condition("date", start, end))


def replay_daily_loads(lake: Lake, start, end) -> None:
    """Load each day alone, in ascending order, each on the state the previous day left."""
    for d in day_range(start, end):
        load(lake, days=[d])


def reload_days(lake: Lake, feeds: dict[str, DataFrame], days: Iterable) -> None:
    """Re-ingest the feeds, re-clean only the given days and merge them into every curated table."""
    days = sorted({as_date(d).isoformat() for d in days})
    if not days:
        return
    ingest(lake, feeds, days=days)
    clean(lake, days=days, authoritative=True)
    load(lake, days=days)


def late_days(feeds: dict[str, DataFrame], cutoff) -> DataFrame:
    """Per feed, the event days before the cutoff's date that received lines at or after it."""
    from ledgerlake.operators.diagnostics import late_days as _late

    out = None
    for spec in TIMESTAMPED_FEEDS:
        part = _late(feeds[spec.landing], spec, spec.landing, cutoff)
        out = part if out is None else out.unionByName(part)
    return out
