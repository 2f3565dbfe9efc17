"""Changes to a loaded lake: new lines, further timestamp formats, erased accounts.

Each job first puts right the raw layer, one feed at a time, and notes the days it touches. Then
``bring_up_to_date`` cleans these days again and revises the curated tables. Notes are removed only
when that is done, so a job that stopped halfway is finished by running it again.

A changed day reaches further than itself: a level stays in force on later days, and when a
transaction's last row goes, the row that it had replaced on an earlier day counts again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import has_text
from ledgerlake.operators import cleaning, merges, models
from ledgerlake.operators.days import day_condition
from ledgerlake.plans import jobs
from ledgerlake.sources.lake import CURATED, HISTORY, QUARANTINE, RAW, TRUSTED, Lake
from ledgerlake.specs import CURATED as CURATED_TABLES
from ledgerlake.specs import DEPOSITS, EVENTS, LEVELS, TIMESTAMPED_FEEDS, USERS, WITHDRAWALS, TableSpec

DAY_FIRST = "DD/MM/YYYY hh:mm"
#: Tables by day that name accounts.
CLOSED_WITH_ACCOUNTS = ("deposit", "withdrawal", "user_level", "user_daily_snapshot")


def _days(df: DataFrame) -> list[str]:
    """Distinct days of a table: no more than the calendar has."""
    return sorted(r[0].isoformat() for r in df.select("batch_date").where("batch_date is not null").distinct().collect())


# -- curated tables --------------------------------------------------------------
def bring_up_to_date(lake: Lake) -> dict[str, list[str]]:
    """Clean the raw days noted as changed and revise every curated table; returns the days by feed."""
    changed = {}
    for spec in TIMESTAMPED_FEEDS:
        # Cleaning removes its own notes, so the days are noted for the curated tables first.
        raw = lake.marked_days(spec.landing)
        lake.mark_days(spec.name, raw)
        days = lake.marked_days(spec.name)
        everything = {*lake.days(RAW, spec.landing, "batch_date"), *lake.days(TRUSTED, spec.name, "batch_date")}
        changed[spec.name] = jobs.open_days(lake, sorted(everything if days is None else days))
        if raw is None or raw:
            jobs.clean(lake, days=changed[spec.name], authoritative=True, specs=(spec,))
            lake.unmark_days(spec.landing, raw)
    revise_curated(lake, changed)
    for spec in TIMESTAMPED_FEEDS:
        lake.unmark_days(spec.name, None)
    return changed


def revise_curated(lake: Lake, changed: dict[str, list[str]]) -> None:
    """Make the curated tables what the trusted ones give, after the trusted days in ``changed`` did."""
    users = jobs.read_trusted(lake, USERS)
    deposits, withdrawals, levels = (set(changed[s.name]) for s in (DEPOSITS, WITHDRAWALS, LEVELS))
    for name, spec, days in (("deposit", DEPOSITS, deposits), ("withdrawal", WITHDRAWALS, withdrawals)):
        if days:
            revise_fact(lake, name, spec, sorted(days))
    if levels:
        rows = models.fact_user_level(jobs.read_trusted(lake, LEVELS, days=levels))
        lake.replace_days(rows, CURATED, "user_level", "batch_date", levels)
        lake.replace_table(models.dim_user_jurisdiction(jobs.read_curated(lake, "user_level")), CURATED, "dim_user_jurisdiction")
    if changed[EVENTS.name]:
        # A login that was taken back may leave an older one as the last.
        span = sorted(set().union(*(lake.days(TRUSTED, s.name, "batch_date") for s in TIMESTAMPED_FEEDS)))
        jobs.store_logins(lake, users, jobs.read_trusted(lake, EVENTS), len(span), jobs.read_history(lake, "dim_user"))

    moved = lambda days: (jobs.read_trusted(lake, s, days=days) for s in (DEPOSITS, WITHDRAWALS))
    active = sorted(deposits | withdrawals | set(changed[EVENTS.name]))
    if active:
        jobs.store_snapshot(lake, users, *moved(active), jobs.read_trusted(lake, EVENTS, days=active), active)
    later = {d for s in (DEPOSITS, WITHDRAWALS) for d in lake.days(TRUSTED, s.name, "batch_date") if levels and d >= min(levels)}
    counted = sorted(deposits | withdrawals | later)
    if counted:
        rows = models.segment_rows(*moved(counted), jobs.read_curated(lake, "user_level"))
        lake.replace_days(models.daily_stats(rows), CURATED, "daily_stats", "date", counted)


def revise_fact(lake: Lake, name: str, spec: TableSpec, days: list[str]) -> None:
    """Choose again the row of every transaction that has, or had, one on the changed days."""
    trusted, stored = jobs.read_trusted(lake, spec), jobs.read_curated(lake, name)
    if {*lake.days(TRUSTED, spec.name, "batch_date"), *lake.days(CURATED, name, "batch_date")} <= set(days):
        # Every transaction has a row on a changed day, so there are none to set apart.
        known = trusted.select(*stored.columns).unionByName(jobs.read_history(lake, name))
        lake.replace_days(merges.latest_per_id(known), CURATED, name, "batch_date", complete=True)
        return
    ids = (trusted.where(day_condition("batch_date", days=days)).select("id")
           .union(stored.where(day_condition("batch_date", days=days)).select("id")).distinct())
    known = trusted.select(*stored.columns).unionByName(jobs.read_history(lake, name))
    rows = merges.latest_per_id(known.join(ids, "id", "left_semi").select(*stored.columns))
    touched = sorted({*days, *_days(stored.join(ids, "id", "left_semi")), *_days(rows)})
    keep = stored.where(day_condition("batch_date", days=touched)).join(ids, "id", "left_anti")
    lake.replace_days(keep.select(*stored.columns).unionByName(rows), CURATED, name, "batch_date", touched)


# -- new lines -------------------------------------------------------------------
def first_load(lake: Lake, feeds: dict[str, DataFrame], landed_before: str) -> None:
    """Load all lines that landed before an instant, and note it as the lake's landing mark."""
    jobs.ingest(lake, {name: _landed(df, None, landed_before) for name, df in feeds.items()})
    jobs.clean(lake)
    jobs.load(lake)
    for spec in TIMESTAMPED_FEEDS:
        lake.set_note(f"landed/{spec.landing}", [landed_before])


def catch_up(lake: Lake, feeds: dict[str, DataFrame], landed_before: str) -> dict[str, list[str]]:
    """Take in the lines landed since the last run, and before an instant, whatever day they are about.

    Only they are read from the feeds; the filter on landing times reaches the scan. Returns the days
    that changed, by table.
    """
    for spec in TIMESTAMPED_FEEDS:
        mark = lake.note(f"landed/{spec.landing}")
        if not mark:
            raise ValueError(f"no landing mark for {spec.landing}: load the lake with first_load")
        if mark[0] < landed_before:
            lines = jobs.at_event_days(lake, _landed(feeds[spec.landing], mark[0], landed_before), spec)
            _add_lines(lake, spec, lines, mark[0])
            lake.set_note(f"landed/{spec.landing}", [landed_before])
    return bring_up_to_date(lake)


def _landed(lines: DataFrame, since: str | None, before: str) -> DataFrame:
    if "landed_at" not in lines.columns:
        return lines
    lines = lines.where(F.col("landed_at") < F.lit(before).cast("timestamp_ntz"))
    return lines if since is None else lines.where(F.col("landed_at") >= F.lit(since).cast("timestamp_ntz"))


def _add_lines(lake: Lake, spec: TableSpec, lines: DataFrame, since: str) -> None:
    """Add dated lines to the raw days and the others to the quarantine.

    Lines stored since the mark came from a run that stopped before it moved the mark: they give way."""
    days = _days(lines)
    if days:
        lake.mark_days(spec.landing, days)
        stored = _landed(jobs.read_raw(lake, spec, days=days), None, since)
        jobs.write_raw(lake, spec, stored.unionByName(lines), days)
    aside = lines.where("batch_date is null").drop("batch_date")
    lake.replace_table(_landed(jobs.read_quarantine(lake, spec), None, since).unionByName(aside), QUARANTINE, spec.landing)


# -- quarantined lines -----------------------------------------------------------
def accept_formats(lake: Lake, formats: Iterable[str] = (DAY_FIRST,)) -> dict[str, list[str]]:
    """Read event times in further formats too, and bring in the quarantined lines that they fit.

    Formats are written with YYYY, MM, DD, hh, mm and, if given, ss. The lake keeps them for later
    runs. Recovered lines compete with the stored ones of their day as if they had been read at once.
    """
    lake.set_note("formats", sorted({*lake.note("formats"), *formats}))
    for spec in TIMESTAMPED_FEEDS:
        aside = jobs.at_event_days(lake, jobs.read_quarantine(lake, spec), spec)
        days = _days(aside)
        if days:
            stopped = lake.note(f"recovery/{spec.landing}") == ["begun"]
            lake.set_note(f"recovery/{spec.landing}", ["begun"])
            lake.mark_days(spec.landing, days)
            stored, new = jobs.read_raw(lake, spec, days=days), aside.where("batch_date is not null")
            if stopped:
                # That run may have put these lines there already. Otherwise no stored line needs a comparison.
                same = F.lit(True)
                for c in (*spec.names, "landed_at", jobs.LINE_ID):
                    same &= F.col(f"s.{c}").eqNullSafe(F.col(f"a.{c}"))
                stored = stored.alias("s").join(new.alias("a"), same, "left_anti")
            jobs.write_raw(lake, spec, stored.unionByName(new), days)
            lake.replace_table(aside.where("batch_date is null").drop("batch_date"), QUARANTINE, spec.landing)
            lake.set_note(f"recovery/{spec.landing}", ["done"])
    return bring_up_to_date(lake)


# -- erased accounts -------------------------------------------------------------
def erase_unlisted(lake: Lake, user_list: DataFrame) -> dict[str, list[str]]:
    """Remove every account that is not on the list from all layers, as if its lines had never come.

    Accounts are compared exactly. Lines without a user id belong to no account and stay. An empty
    list raises ``ValueError``, since it would erase everything.
    """
    listed = cleaning.clean_user_list(user_list)
    if listed.isEmpty():
        raise ValueError("the user list is empty: nothing was erased")
    lake.replace_table(user_list.select("user_id"), RAW, USERS.landing)
    lake.replace_table(listed, TRUSTED, USERS.name)
    with lake.kept_aside(_unlisted(lake)) as unlisted:
        _erase_lines(lake, unlisted)
    return bring_up_to_date(lake)


def _unlisted(lake: Lake) -> DataFrame:
    """The accounts that any layer holds but the user list does not."""
    tables = [read(lake, spec) for spec in TIMESTAMPED_FEEDS for read in (jobs.read_raw, jobs.read_quarantine)]
    tables.append(jobs.read_curated(lake, "dim_user"))
    if jobs.first_open_day(lake):
        tables += [jobs.read_history(lake, name) for name in jobs.WITH_HISTORY]
        tables += [jobs.read_curated(lake, name) for name in CLOSED_WITH_ACCOUNTS]
    accounts = reduce(DataFrame.union, [t.select("user_id") for t in tables])
    return accounts.where(has_text("user_id")).distinct().join(jobs.read_trusted(lake, USERS), "user_id", "left_anti")


def _erase_lines(lake: Lake, unlisted: DataFrame) -> None:
    # They are far fewer than the listed accounts, and mostly few enough to leave the lines where they are.
    stays = lambda df: df.join(unlisted, "user_id", "left_anti").select(df.columns)
    gone = lambda df: df.join(unlisted, "user_id", "left_semi")
    if jobs.first_open_day(lake):
        _erase_from_closed_days(lake, stays, gone)
    lake.replace_table(stays(jobs.read_curated(lake, "dim_user")), CURATED, "dim_user")
    for spec in TIMESTAMPED_FEEDS:
        raw, aside = jobs.read_raw(lake, spec), jobs.read_quarantine(lake, spec)
        days = _days(gone(raw))
        if days:
            lake.mark_days(spec.landing, days)
            raw = jobs.read_raw(lake, spec, days=days)
            jobs.write_raw(lake, spec, stays(raw), days, sizes=raw)
        lake.replace_table(stays(aside), QUARANTINE, spec.landing)


def _erase_from_closed_days(lake: Lake, stays: Callable[[DataFrame], DataFrame], gone: Callable[[DataFrame], DataFrame]) -> None:
    """Remove accounts from days taken over from an earlier system.

    The daily statistics of these days stay as published: they name no account, and no lines are left
    to count them again."""
    for name in jobs.WITH_HISTORY:
        lake.replace_table(stays(jobs.read_history(lake, name)), HISTORY, name)
    for name in CLOSED_WITH_ACCOUNTS:
        day = CURATED_TABLES[name][1]
        closed = jobs.read_curated(lake, name).where(F.col(day) < F.lit(jobs.first_open_day(lake)).cast("date"))
        days = _days(gone(closed).select(F.col(day).alias("batch_date")))
        if days:
            lake.replace_days(stays(closed), CURATED, name, day, days)
    lake.replace_table(models.dim_user_jurisdiction(jobs.read_curated(lake, "user_level")), CURATED, "dim_user_jurisdiction")
