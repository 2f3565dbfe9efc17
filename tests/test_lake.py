"""Lake storage: partition replacement, emptied days, CSV round trip, reruns."""

import datetime as dt
import os
import uuid

import pyarrow.parquet as pq
import pytest

from ledgerlake.operators import cleaning, models
from ledgerlake.plans import jobs, reports
from ledgerlake.sources.csv_export import read_csv_text, write_csv
from ledgerlake.sources.lake import CURATED, Lake
from ledgerlake.specs import DEPOSITS, DIM_USER_SCHEMA, EVENTS, FACT_DEPOSIT_SCHEMA, SNAPSHOT_SCHEMA, WITHDRAWALS

D, TS = dt.date, dt.datetime


# Rows and feed lines in these tests are made up, including the broken timestamp.


def lake(spark):
    return Lake(spark, jobs.work_root(spark, "test-" + uuid.uuid4().hex[:6]))


def snap(spark, rows):
    return spark.createDataFrame([(u, D.fromisoformat(d), 1, 0, 0, True) for u, d in rows], SNAPSHOT_SCHEMA)


def test_replace_days_deletes_emptied_day_and_keeps_others(spark):
    lk = lake(spark)
    lk.replace_days(snap(spark, [("a", "2023-01-01"), ("b", "2023-01-02"), ("c", "2023-01-03")]),
                    CURATED, "s", "date")
    before = set(lk.days(CURATED, "s", "date"))
    lk.replace_days(snap(spark, [("d", "2023-01-03")]), CURATED, "s", "date", ["2023-01-02", "2023-01-03"])
    got = sorted((r.user_id, str(r.date)) for r in lk.read(CURATED, "s", SNAPSHOT_SCHEMA, "date").collect())
    assert got == [("a", "2023-01-01"), ("d", "2023-01-03")]
    assert before == {"2023-01-01", "2023-01-02", "2023-01-03"}
    assert lk.days(CURATED, "s", "date") == ["2023-01-01", "2023-01-03"]


def test_tables_are_stored_with_zstd(spark):
    lk = lake(spark)
    rows = snap(spark, [("a", "2023-01-01")]).coalesce(1)
    lk.replace_days(rows, CURATED, "days", "date")
    lk.replace_table(rows, CURATED, "whole")
    lk.append(rows, CURATED, "more")
    for table in "days", "whole", "more":
        files = [f.removeprefix("file://") for f in spark.read.parquet(lk.path(CURATED, table)).inputFiles()]
        assert {pq.read_metadata(f).row_group(0).column(0).compression for f in files} == {"ZSTD"}


def test_absent_table_reads_as_empty_typed(spark):
    df = lake(spark).read(CURATED, "missing", SNAPSHOT_SCHEMA, "date", "2023-01-01", "2023-01-02")
    assert df.count() == 0 and df.schema == SNAPSHOT_SCHEMA


def test_csv_round_trip_keeps_text(spark):
    df = spark.createDataFrame([(" 0007 ", TS(2023, 1, 1, 10, 0, 5)), ("A,b", None)], DIM_USER_SCHEMA)
    path = jobs.work_root(spark, "csv") + "/dim"
    write_csv(df, path)
    got = sorted(tuple(r) for r in read_csv_text(spark, path, ["user_id", "last_login"]).collect())
    assert got == [(" 0007 ", "2023-01-01 10:00:05"), ("A,b", None)]


def test_csv_feed_bound_by_header_name(spark):
    import os
    import tempfile

    from ledgerlake.operators import cleaning
    from ledgerlake.sources.feeds import read_feed
    from ledgerlake.specs import DEPOSITS

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "deposit_feed.csv")
    # columns in another order than declared, an extra column, and padded text
    with open(path, "w") as f:
        f.write("landed_at,currency,extra,amount,user_id,id,tx_status,event_timestamp\n")
        f.write("2023-01-01 10:00:01,usd,x,10.50, u1 ,0001,completed,2023-01-01T10:00:00Z\n")
        f.write("2023-01-01 10:00:02,usd,x,,u2,2,pending,2023-01-01 11:00:00\n")
    lines = read_feed(spark, path, DEPOSITS, fmt="csv")
    assert lines.columns == [*DEPOSITS.names, "landed_at"]
    rows = sorted(tuple(r) for r in cleaning.clean_feed(lines, DEPOSITS).drop("landed_at").collect())
    assert rows == [
        (D(2023, 1, 1), 1, TS(2023, 1, 1, 10), " u1 ", 10.5, "usd", "completed"),
        (D(2023, 1, 1), 2, TS(2023, 1, 1, 11), "u2", None, "usd", "pending"),
    ]


def test_missing_feed_raises(spark):
    from ledgerlake.sources.feeds import read_feed
    from ledgerlake.specs import USERS

    with pytest.raises(FileNotFoundError):
        read_feed(spark, "/tmp/no-such-folder-for-this-test/user_list.parquet", USERS)


def test_views_answer_sql(spark):
    from ledgerlake.plans import analytics

    df = snap(spark, [("a", "2023-01-01"), ("b", "2023-01-01"), ("a", "2023-01-02")])
    analytics.register_views(spark, {"user_daily_snapshot": df})
    got = spark.sql("SELECT date, count(*) AS n FROM user_daily_snapshots GROUP BY date ORDER BY date").collect()
    assert [(str(r.date), r.n) for r in got] == [("2023-01-01", 2), ("2023-01-02", 1)]


def test_ingest_splits_days_and_quarantine_in_one_pass(spark):
    from pyspark.sql import functions as F

    from ledgerlake.sources.lake import QUARANTINE
    from ledgerlake.specs import DEPOSITS

    def feed(rows):
        return spark.createDataFrame(rows, DEPOSITS.raw_schema).withColumn("_line", F.monotonically_increasing_id())

    lk = lake(spark)
    good = ("1", "2023-01-01 10:00:00", "u", "1", "usd", "completed", TS(2023, 1, 1))
    bad = ("2", "31/12/2023 10:00", "u", "1", "usd", "completed", TS(2023, 1, 1))
    report = jobs.ingest(lk, {"deposit_feed": feed([good, bad, good])}, specs=(DEPOSITS,))
    got = sorted((str(r.batch_date), r.lines) for r in report.collect())
    assert got == [("2023-01-01", 2), ("None", 1)]
    # a later complete dump without bad lines empties the quarantine
    report = jobs.ingest(lk, {"deposit_feed": feed([good])}, specs=(DEPOSITS,))
    assert sorted((str(r.batch_date), r.lines) for r in report.collect()) == [("2023-01-01", 1)]
    assert lk.exists(lk.path(QUARANTINE, "deposit_feed"))


class Stop(Exception):
    pass


def test_a_swap_stopped_at_any_move_loses_no_row(spark):
    stored = [("a", "2023-01-01"), ("b", "2023-01-02"), ("c", "2023-01-03")]
    new = [("d", "2023-01-02")]
    for stop_at in range(1, 4):
        lk = lake(spark)
        lk.replace_days(snap(spark, stored), CURATED, "s", "date")
        moves = []

        def stop(path, moves=moves, stop_at=stop_at):
            moves.append(path)
            if len(moves) == stop_at:
                raise Stop

        lk.after_move.append(stop)
        try:
            lk.replace_days(snap(spark, new), CURATED, "s", "date", ["2023-01-02", "2023-01-03"])
        except Stop:
            pass
        again = Lake(spark, lk.root)
        got = sorted((r.user_id, str(r.date)) for r in again.read(CURATED, "s", SNAPSHOT_SCHEMA, "date").collect())
        assert got == [("a", "2023-01-01"), ("d", "2023-01-02")]


def test_loading_an_old_day_again_keeps_the_later_status(spark):
    from ledgerlake.specs import FACT_DEPOSIT_SCHEMA

    lk = lake(spark)
    row = lambda d, status: spark.createDataFrame(
        [(D.fromisoformat(d), 7, TS.fromisoformat(d), "u", 3.0, "usd", status)], FACT_DEPOSIT_SCHEMA)
    jobs.merge_fact_by_id(lk, "deposit", row("2031-02-01", "pending"), ["2031-02-01"], keep_later=True)
    jobs.merge_fact_by_id(lk, "deposit", row("2031-02-02", "completed"), ["2031-02-02"], keep_later=True)
    jobs.merge_fact_by_id(lk, "deposit", row("2031-02-01", "pending"), ["2031-02-01"], keep_later=True)
    got = [(str(r.batch_date), r.tx_status) for r in jobs.read_curated(lk, "deposit").collect()]
    assert got == [("2031-02-02", "completed")]


@pytest.mark.parametrize("name", ["deposit", "withdrawal"])
def test_a_merged_day_wins_over_a_later_stored_status(spark, name):
    spec = {"deposit": DEPOSITS, "withdrawal": WITHDRAWALS}[name]
    folder = jobs.work_root(spark, "feeds")
    values = {"id": "7", "user_id": "u", "amount": "3", "interface": "web", "currency": "usd"}
    lines = [("2023-12-31 09:00:00", "completed", TS(2023, 12, 31, 9)),  # stored before the cutoff
             ("2023-12-30 09:00:00", "pending", TS(2024, 1, 2))]  # landed late
    rows = [tuple({**values, "event_timestamp": t, "tx_status": s}[c] for c in spec.names) + (at,) for t, s, at in lines]
    spark.createDataFrame(rows, spec.raw_schema).write.parquet(f"{folder}/{spec.landing}.parquet")
    got = getattr(reports, f"merge_fact_{name}")(spark, folder).collect()
    assert [(str(r.batch_date), r.tx_status) for r in got] == [("2023-12-30", "pending")]


def test_a_second_run_rewrites_only_days_with_other_lines(spark):
    from ledgerlake.sources.feeds import with_line_id
    from ledgerlake.sources.lake import RAW, TRUSTED
    from ledgerlake.specs import DEPOSITS

    def feed(*lines):  # made-up deposits
        return {"deposit_feed": with_line_id(spark.createDataFrame(
            [(str(i), f"{d} 08:00:00", "u", amount, "usd", "completed", TS(2031, 1, 9)) for i, d, amount in lines],
            DEPOSITS.raw_schema))}

    def files(lk, layer, table):
        folder = lk.path(layer, table)
        return {d: sorted(f for f in os.listdir(f"{folder}/batch_date={d}") if f.startswith("part"))
                for d in lk.days(layer, table, "batch_date")}

    def trusted(lk):
        return sorted((r.id, r.amount) for r in jobs.read_trusted(lk, DEPOSITS).collect())

    lk = lake(spark)
    specs = (DEPOSITS,)
    jobs.ingest(lk, feed((1, "2031-01-01", "5"), (2, "2031-01-02", "6"), (3, "2031-01-03", "7")), specs)
    jobs.clean(lk, specs=specs, changed_only=True)
    before = files(lk, RAW, "deposit_feed"), files(lk, TRUSTED, "deposits")
    changed = feed((1, "2031-01-01", "5"), (2, "2031-01-02", "8"), (3, "2031-01-03", "7"), (4, "2031-01-04", "9"))
    jobs.ingest(lk, changed, specs)
    # Stopped here, the next run sees no new lines and still cleans the days that changed.
    jobs.ingest(lk, changed, specs)
    jobs.clean(lk, specs=specs, changed_only=True)
    after = files(lk, RAW, "deposit_feed"), files(lk, TRUSTED, "deposits")
    for old, new in zip(before, after, strict=True):
        assert {d for d in new if new[d] != old.get(d)} == {"2031-01-02", "2031-01-04"}
    assert trusted(lk) == [(1, 5.0), (2, 8.0), (3, 7.0), (4, 9.0)]
    assert lk.marked_days("deposit_feed") == set()


@pytest.mark.parametrize("few", [True, False])
def test_first_load_of_a_fact_leaves_rows_of_their_days_in_place(spark, monkeypatch, few):
    lk, stored = lake(spark), []
    replace_days = lk.replace_days
    monkeypatch.setattr(lk, "replace_days", lambda *a, by_day=False, **k: (stored.append(by_day), replace_days(*a, by_day=by_day, **k)))
    if not few:
        monkeypatch.setattr(jobs, "FEW_IDS", 0)
    # Ids with one row, with rows on two and three days, and with two equal rows on the last day.
    days_of = {1: [1], 2: [1, 2], 3: [3, 1, 2], 4: [2, 2], 5: [1, 3, 3], 6: [3]}
    rows = [(D(2023, 1, d), i, TS(2023, 1, d), "a", float(d), "usd", "pending") for i, days in days_of.items() for d in days]
    sel = ["2023-01-01", "2023-01-02", "2023-01-03"]
    for _ in range(2):  # loading all days again changes nothing
        jobs.merge_fact_by_id(lk, "deposit", spark.createDataFrame(rows, FACT_DEPOSIT_SCHEMA), sel, keep_later=True)
        got = sorted((r.id, r.batch_date.day, r.amount) for r in jobs.read_curated(lk, "deposit").collect())
        assert got == [(i, max(days), float(max(days))) for i, days in days_of.items()]
    assert stored == [few, few]


@pytest.mark.parametrize("few", [True, False])
def test_snapshot_is_stored_by_day_unless_many_accounts_are_unlisted(spark, monkeypatch, few):
    lk, stored = lake(spark), []
    replace_days = lk.replace_days
    monkeypatch.setattr(lk, "replace_days", lambda *a, by_day=False, **k: (stored.append(by_day), replace_days(*a, by_day=by_day, **k)))
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", 2)
    if not few:
        monkeypatch.setattr(jobs, "FEW_IDS", 0)
    users = spark.createDataFrame([("a",), ("b",), ("c",)], "user_id string")
    at = lambda i: (D(2023, 1, 1 + i % 3), i, TS(2023, 1, 1 + i % 3), "abz"[i % 5 % 3])
    events = spark.createDataFrame([(*at(i), ("login", "logout")[i % 2], None) for i in range(20)], EVENTS.trusted_schema)
    deposits = spark.createDataFrame([(*at(i), 1.0, "usd", "pending", None) for i in range(9)], DEPOSITS.trusted_schema)
    withdrawals = spark.createDataFrame([(*at(i), 1.0, "web", "usd", "pending", None) for i in range(4)], WITHDRAWALS.trusted_schema)
    jobs.store_snapshot(lk, users, deposits, withdrawals, events, ["2023-01-01", "2023-01-02", "2023-01-03"])
    expected = models.user_daily_snapshot(users, deposits, withdrawals, events)
    got = sorted(map(tuple, jobs.read_curated(lk, "user_daily_snapshot").collect()))
    assert got == sorted(map(tuple, expected.collect())) and {r[0] for r in got} == {"a", "b"}
    assert stored == [few]


def test_stored_logins_leave_out_accounts_with_other_events_on_every_day(spark):
    lk = lake(spark)
    users = spark.createDataFrame([(u,) for u in "abcd"], "user_id string")
    # a: another event on both days; b: two on one day; c: a plain login; d: none; z is not listed.
    seen = [("a", 1, "logout"), ("a", 2, "logout"), ("b", 1, "logout"), ("b", 1, "logout"), ("c", 1, "login"), ("c", 2, "logout"), ("z", 1, "login")]
    events = spark.createDataFrame([(D(2023, 1, d), i, TS(2023, 1, d), u, e, None) for i, (u, d, e) in enumerate(seen)], EVENTS.trusted_schema)
    jobs.store_logins(lk, users, events, 2, jobs.read_curated(lk, "dim_user"))
    got = dict(map(tuple, jobs.read_curated(lk, "dim_user").collect()))
    assert got == {"b": None, "c": TS(2023, 1, 1), "d": None}
    assert got == dict(map(tuple, models.dim_user(users, events, "2023-01-01", "2023-01-02").collect()))
