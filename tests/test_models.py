"""Model rules on hand-built trusted rows: logins, as-of levels, segments and queries."""

import datetime as dt

from ledgerlake.operators import approx, models
from ledgerlake.plans import analytics
from ledgerlake.specs import DEPOSITS, EVENTS, LEVELS, WITHDRAWALS

D, TS = dt.date, dt.datetime


# Accounts, amounts and levels in these tests are made up.


def trusted(spark, spec, rows):
    return spark.createDataFrame(rows, spec.trusted_schema)


def dep(user, day, amount, currency="usd", i=None, hour=9):
    d = D.fromisoformat(day)
    return (d, i if i is not None else hash((user, day, amount, currency)) % 10**9,
            TS(d.year, d.month, d.day, hour), user, amount, currency, "pending", TS(d.year, d.month, d.day, hour))


def lvl(user, jur, level, day, hour=23):
    d = D.fromisoformat(day)
    return (d, user, jur, level, TS(d.year, d.month, d.day, hour), TS(d.year, d.month, d.day, hour))


def ev(user, day, name, i):
    d = D.fromisoformat(day)
    return (d, i, TS(d.year, d.month, d.day, 8), user, name, TS(d.year, d.month, d.day, 8))


def empty(spark, spec):
    return spark.createDataFrame([], spec.trusted_schema)


def test_dim_user_plain_login_only_and_single_day_rule(spark):
    users = spark.createDataFrame([("a",), ("b",), ("c",)], "user_id string")
    events = trusted(spark, EVENTS, [ev("a", "2023-01-01", "2falogin", 1), ev("b", "2023-01-01", "login", 2),
                                     ev("z", "2023-01-01", "login", 3)])
    got = dict(map(tuple, models.dim_user(users, events, "2023-01-01", "2023-01-01").collect()))
    # a: only a 2falogin that day -> left out; c: no events -> null; z unlisted
    assert got == {"b": TS(2023, 1, 1, 8), "c": None}
    got2 = dict(map(tuple, models.dim_user(users, events, "2023-01-01", "2023-01-02").collect()))
    assert "a" in got2 and got2["a"] is None


def test_snapshot_counts_login_names_and_activity(spark):
    users = spark.createDataFrame([("a",)], "user_id string")
    events = trusted(spark, EVENTS, [ev("a", "2023-01-01", "2falogin", 1), ev("a", "2023-01-01", "logout", 2),
                                     ev("a", "2023-01-02", "LOGIN", 3)])
    snap = models.user_daily_snapshot(users, empty(spark, DEPOSITS), empty(spark, WITHDRAWALS), events)
    assert [tuple(r) for r in snap.collect()] == [("a", D(2023, 1, 1), 0, 0, 1, False)]


def test_level_set_late_in_day_applies_and_two_jurisdictions_count_fully(spark):
    deposits = trusted(spark, DEPOSITS, [dep("a", "2023-01-05", 100.0, hour=9)])
    levels = trusted(spark, LEVELS, [lvl("a", "MX", 1, "2023-01-05", 23), lvl("a", "BR", 2, "2023-01-01")])
    rows = models.segment_rows(deposits, empty(spark, WITHDRAWALS), models.fact_user_level(levels))
    got = sorted((r.jurisdiction, r.level, r.total_deposit_amount) for r in models.daily_stats(rows).collect())
    assert got == [("BR", 2, 100.0), ("MX", 1, 100.0)]


def test_active_users_repeat_over_currencies_and_null_amounts_sum_to_zero(spark):
    deposits = trusted(spark, DEPOSITS, [dep("a", "2023-01-05", 1.0, "usd"), dep("b", "2023-01-05", None, "btc")])
    levels = trusted(spark, LEVELS, [lvl("a", "MX", 1, "2023-01-01"), lvl("b", "MX", 1, "2023-01-01")])
    rows = models.segment_rows(deposits, empty(spark, WITHDRAWALS), models.fact_user_level(levels))
    got = {r.currency: (r.total_active_users, r.total_deposit_amount, r.total_distinct_deposit_users)
           for r in models.daily_stats(rows).collect()}
    assert got == {"usd": (2, 1.0, 1), "btc": (2, 0.0, 1)}
    est = {r.currency: r.total_active_users for r in approx.approx_daily_stats(rows).collect()}
    assert est == {"usd": 2, "btc": 2}


def test_no_level_yet_means_left_out(spark):
    deposits = trusted(spark, DEPOSITS, [dep("a", "2023-01-01", 5.0)])
    levels = trusted(spark, LEVELS, [lvl("a", "MX", 1, "2023-01-02")])
    rows = models.segment_rows(deposits, empty(spark, WITHDRAWALS), models.fact_user_level(levels))
    assert rows.count() == 0


def test_level_intervals_and_as_of_agree(spark):
    levels = models.fact_user_level(trusted(spark, LEVELS, [
        lvl("a", "MX", 1, "2023-01-01"), lvl("a", "MX", 3, "2023-01-05"), lvl("a", "MX", 2, "2023-01-09")]))
    iv = sorted((str(r.valid_from), str(r.valid_to), r.level) for r in models.level_intervals(levels).collect())
    assert iv == [("2023-01-01", "2023-01-05", 1), ("2023-01-05", "2023-01-09", 3), ("2023-01-09", "None", 2)]
    assert [r.level for r in models.levels_as_of(levels, "2023-01-08").collect()] == [3]
    assert models.levels_as_of(levels, "2022-12-31").count() == 0


def test_midnight_and_whole_day_currency_queries(spark):
    fact = trusted(spark, DEPOSITS, [dep("a", "2023-01-01", 1.0, "usd", 1, hour=0),
                                     dep("a", "2023-01-01", 1.0, "btc", 2, hour=10)]).drop("landed_at")
    assert analytics.currencies_from_fact(fact, "2023-01-01").collect()[0][0] == 1
    assert analytics.currencies_from_fact(fact, "2023-01-01", whole_day=True).collect()[0][0] == 2
    assert analytics.currencies_from_fact(fact, "2023-01-02").collect()[0][0] == 0


def test_frequent_depositors_until_and_through_day(spark):
    rows = [dep("a", "2023-01-0%d" % d, 1.0, i=d, hour=0) for d in range(1, 7)]
    rows.append(dep("a", "2023-01-07", 1.0, i=7, hour=10))
    fact = trusted(spark, DEPOSITS, rows)
    assert analytics.frequent_depositors(fact, "2023-01-07", 5).count() == 1
    assert analytics.frequent_depositors(fact, "2023-01-05", 5).count() == 0
    got = analytics.frequent_depositors(fact, "2023-01-07", 5, whole_day=True).collect()
    assert [r.qty_deposits for r in got] == [7]


def test_level_changes_by_day_against_brute_force(spark):
    from ledgerlake.operators.diagnostics import level_changes_by_day

    rows = [lvl("a", "MX", 1, "2023-01-01"), lvl("a", "MX", 3, "2023-01-03"), lvl("a", "MX", 2, "2023-01-05"),
            lvl("a", "BR", 2, "2023-01-03"), lvl("b", "MX", 0, "2023-01-03"), lvl("b", "MX", 0, "2023-01-05")]
    fact = models.fact_user_level(trusted(spark, LEVELS, rows))
    got = {(str(r.date), r.jurisdiction): (r.first_levels, r.upgrades, r.downgrades, r.unchanged)
           for r in level_changes_by_day(fact).collect()}
    # brute force: walk each account's history in day order
    expected = {}
    hist = {}
    for r in sorted(rows, key=lambda r: r[0]):
        day, user, jur, level = str(r[0]), r[1], r[2], r[3]
        prev = hist.get((user, jur))
        cell = list(expected.get((day, jur), (0, 0, 0, 0)))
        idx = 0 if prev is None else 1 if level > prev else 2 if level < prev else 3
        cell[idx] += 1
        expected[(day, jur)] = tuple(cell)
        hist[(user, jur)] = level
    assert got == expected
