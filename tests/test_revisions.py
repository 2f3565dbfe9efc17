"""Changed lakes against lakes loaded afresh from the feeds that the change stands for.

All lines are made up: few accounts and ids, so that lines supersede each other, and broken values.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions import to_iso
from ledgerlake.operators import cleaning
from ledgerlake.plans import jobs, revisions
from ledgerlake.sources.csv_export import write_csv
from ledgerlake.sources.feeds import read_feeds, with_line_id
from ledgerlake.sources.lake import CURATED, QUARANTINE, RAW, Lake
from ledgerlake.specs import ALL_FEEDS, DEPOSITS, TIMESTAMPED_FEEDS, USERS

FIRST = dt.datetime(2031, 3, 1)
LISTED = ["u1", "u2", "U3"]


def made_up_lines(seed):
    rng = random.Random(seed)
    pick = {"user_id": [*LISTED, "u3", " u1", "", None], "amount": ["1.5", "2", "", "oops"], "interface": ["web", None],
            "currency": ["usd", "mxn"], "tx_status": ["pending", "completed"], "event_name": ["login", "logout", "login_api"],
            "jurisdiction": ["MX", "BR"], "level": ["0", "1", "2", "gold"]}
    lines = {}
    for spec in TIMESTAMPED_FEEDS:
        rows = []
        for _ in range(45):
            at = FIRST + dt.timedelta(days=rng.randrange(3), seconds=rng.randrange(86400))
            form = rng.choice(["%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%SZ", "%d/%m/%Y %H:%M", "%d/%m/%y %H:%M"])
            values = {c: rng.choice(pick.get(c, [""])) for c in spec.names}
            values |= {"id": str(rng.randrange(18)), "event_timestamp": at.strftime(form)}
            landed = at + dt.timedelta(seconds=rng.choice([5, 90_000, 200_000]), microseconds=len(rows))
            rows.append((*(values[c] for c in spec.names if c in values), landed))
        lines[spec.landing] = sorted(rows, key=lambda r: r[-1])
    return lines


def feeds(spark, lines, keep=lambda row, spec: True):
    out = {s.landing: with_line_id(spark.createDataFrame([r for r in lines[s.landing] if keep(r, s)], s.raw_schema).coalesce(1))
           for s in TIMESTAMPED_FEEDS}
    return out | {USERS.landing: spark.createDataFrame([(u,) for u in LISTED], USERS.raw_schema)}


def new_lake(spark):
    return Lake(spark, jobs.work_root(spark, "test"))


def curated(lake):
    rounded = lambda v: round(v, 6) if isinstance(v, float) else v
    return {name: sorted((tuple(map(rounded, r)) for r in jobs.read_curated(lake, name).collect()), key=repr)
            for name in jobs.CURATED_ORDER}


def loaded(spark, given, formats=()):
    lake = new_lake(spark)
    if formats:
        lake.set_note("formats", list(formats))
    jobs.ingest(lake, given)
    jobs.clean(lake)
    jobs.load(lake)
    return lake


def aside(lake):
    return sum(jobs.read_quarantine(lake, spec).count() for spec in TIMESTAMPED_FEEDS)


def test_a_changed_lake_equals_a_fresh_one(spark):
    lines = made_up_lines(1)
    given = feeds(spark, lines)
    lake = new_lake(spark)
    revisions.first_load(lake, given, "2031-03-02 12:00:00")
    later = {name: df.where("landed_at >= '2031-03-02 12:00:00'") if name != USERS.landing else df for name, df in given.items()}

    def stop(layer, table):  # halfway: one feed's lines are in, but its mark has not moved
        if (layer, table) == (QUARANTINE, "deposit_feed"):
            raise InterruptedError
    lake.after_write.append(stop)
    with pytest.raises(InterruptedError):
        revisions.catch_up(lake, later, "2032-01-01 00:00:00")
    lake.after_write.clear()
    assert any(revisions.catch_up(lake, later, "2032-01-01 00:00:00").values())
    assert not any(revisions.catch_up(lake, later, "2033-01-01 00:00:00").values())

    unread = aside(lake)
    assert any(revisions.accept_formats(lake).values())
    whole = loaded(spark, given, [revisions.DAY_FIRST])
    assert curated(lake) == curated(whole)
    assert 0 < aside(lake) == aside(whole) < unread
    assert not any(revisions.accept_formats(lake).values())

    users = given[USERS.landing]
    with pytest.raises(ValueError):
        revisions.erase_unlisted(lake, users.limit(0))
    revisions.erase_unlisted(lake, users)
    owner = lambda row, spec: row[spec.names.index("user_id")]
    left = feeds(spark, lines, lambda row, spec: owner(row, spec) in (*LISTED, "", None))
    assert curated(lake) == curated(loaded(spark, left, [revisions.DAY_FIRST]))
    for layer, tables in ((RAW, [s.landing for s in ALL_FEEDS]), (QUARANTINE, [s.landing for s in TIMESTAMPED_FEEDS]),
                          (CURATED, ["deposit", "withdrawal", "user_level", "dim_user_jurisdiction"])):
        for table in tables:
            ids = {r[0] for r in spark.read.parquet(lake.path(layer, table)).select("user_id").distinct().collect()}
            assert ids <= {*LISTED, "", None}, (layer, table)
    assert not any(revisions.erase_unlisted(lake, users).values())


def test_recovered_lines_are_compared_with_stored_ones_only_after_a_stop(spark, monkeypatch, capsys):
    given = feeds(spark, made_up_lines(2))
    lake, whole = loaded(spark, given), loaded(spark, given, [revisions.DAY_FIRST])
    compared, replace_days = [], Lake.replace_days

    def watched(self, df, layer, table, *args, **kwargs):
        if layer == RAW:
            df.explain()
            compared.append((table, "LeftAnti" in capsys.readouterr().out))
        return replace_days(self, df, layer, table, *args, **kwargs)
    monkeypatch.setattr(Lake, "replace_days", watched)

    def stop(layer, table):  # the lines are in, but still in the quarantine too
        if (layer, table) == (RAW, "deposit_feed"):
            raise InterruptedError
    lake.after_write.append(stop)
    with pytest.raises(InterruptedError):
        revisions.accept_formats(lake)
    lake.after_write.clear()
    revisions.accept_formats(lake)
    assert compared == [("login_feed", False), ("deposit_feed", False), ("deposit_feed", True),
                        ("withdrawal_feed", False), ("level_feed", False)]
    assert curated(lake) == curated(whole)


def test_files_of_a_dump_are_read_in_order_of_name(spark):
    folder = jobs.work_root(spark, "dump")
    lines = made_up_lines(4)["deposit_feed"]
    # Later files are larger, so that an order by size would be wrong. Columns stand in another order.
    for i, (a, b) in enumerate([(0, 4), (4, 12), (12, len(lines))]):
        part = spark.createDataFrame(lines[a:b], DEPOSITS.raw_schema).coalesce(1)
        part = part.withColumn("tx_status", F.concat("tx_status", F.lit(' "a",\nb\\')))
        write_csv(part.select("user_id", *[c for c in DEPOSITS.names if c != "user_id"]), f"{folder}/deposit_feed.csv/part={i}")
    dump = read_feeds(spark, folder, "csv", line_breaks=True)["deposit_feed"]
    rows = lambda df: sorted((tuple(r) for r in cleaning.clean_feed(df, DEPOSITS).drop("landed_at").collect()), key=repr)
    whole = with_line_id(spark.createDataFrame(lines, DEPOSITS.raw_schema).coalesce(1))
    want = [(*r[:-1], r[-1] + ' "a",\nb\\') for r in rows(whole)]
    assert rows(dump) == sorted(want, key=repr) != []


def test_further_formats(spark):
    texts = ["31/12/2023 10:05", "31/02/2023 10:05", "1/12/2023 10:05", "31/12/2023 24:00", "31/12/2023 10:05 ", None, ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(to_iso("t", "DD/MM/YYYY hh:mm")).collect()] == ["2023-12-31 10:05:00", *6 * [None]]
    assert df.select(to_iso(F.lit("12.31.2023 1005:09"), "MM.DD.YYYY hhmm:ss")).first()[0] == "2023-12-31 10:05:09"
