"""Dimension, fact and snapshot builders over trusted rows.

All builders take trusted DataFrames and a day selection and return an increment for
those days. Aggregations run before joins wherever the result allows it, so an
account that produces a large share of the lines is reduced to at most one row per
day (and currency) by map-side partial aggregation before any shuffle by account.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.days import count_days, day_condition
from ledgerlake.specs import (
    DEPOSITS,
    LEVELS,
    PLAIN_LOGIN_EVENT,
    SNAPSHOT_LOGIN_EVENTS,
    SNAPSHOT_SCHEMA,
    WITHDRAWALS,
)

DEPOSIT, WITHDRAWAL, LOGIN = "deposit", "withdrawal", "login"


def dim_user(users: DataFrame, events: DataFrame, start, end,
             days: Iterable | None = None) -> DataFrame:
    """User dimension increment: each listed account's latest plain login in the days.

    A listed account with no plain login is kept with a null ``last_login`` unless it
    has events on every one of the ``n`` days, which is what merging one-day
    increments in order yields. Unlisted accounts never appear.
    """
    n = count_days(start, end, days)
    ev = events.where(day_condition("batch_date", start, end, days))
    per_day = ev.groupBy("user_id", "batch_date").agg(
        F.max(F.when(F.col("event_name") == PLAIN_LOGIN_EVENT, F.col("event_timestamp")))
        .alias("last_login"))
    per_user = per_day.groupBy("user_id").agg(
        F.max("last_login").alias("last_login"), F.count(F.lit(1)).alias("_event_days"))
    return (users.join(per_user, "user_id", "left")
            .where(F.col("last_login").isNotNull() | F.col("_event_days").isNull()
                   | (F.col("_event_days") < F.lit(n)))
            .select("user_id", "last_login"))


def fact_deposit(deposits: DataFrame, start=None, end=None, days: Iterable | None = None) -> DataFrame:
    """Deposit fact increment: trusted rows of the days, every status and sign kept."""
    return (deposits.where(day_condition("batch_date", start, end, days))
            .select("batch_date", *DEPOSITS.names))


def fact_withdrawal(withdrawals: DataFrame, start=None, end=None,
                    days: Iterable | None = None) -> DataFrame:
    """Withdrawal fact increment: trusted rows of the days, interface included."""
    return (withdrawals.where(day_condition("batch_date", start, end, days))
            .select("batch_date", *WITHDRAWALS.names))


def fact_user_level(levels: DataFrame, start=None, end=None, days: Iterable | None = None) -> DataFrame:
    """Last level change per account, jurisdiction and day (later landing wins a tie)."""
    lv = levels.where(day_condition("batch_date", start, end, days))
    order = [F.col("event_timestamp").desc()]
    if "landed_at" in lv.columns:
        order.append(F.col("landed_at").desc())
    w = Window.partitionBy("user_id", "jurisdiction", "batch_date").orderBy(*order)
    return (lv.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select("batch_date", *LEVELS.names))


def user_daily_snapshot(users: DataFrame, deposits: DataFrame, withdrawals: DataFrame,
                        events: DataFrame, start=None, end=None,
                        days: Iterable | None = None) -> DataFrame:
    """Per listed account and day: deposit, withdrawal and login counts, and is_active.

    Only rows with a positive count exist. Every status counts; logins are the
    snapshot's login event names, compared exactly.
    """
    cond = day_condition("batch_date", start, end, days)
    moves = account_moves(*(df.where(cond) for df in (deposits, withdrawals, events)))
    return count_moves(moves).join(users, "user_id", "left_semi").select(*SNAPSHOT_SCHEMA.names)


def account_moves(deposits: DataFrame, withdrawals: DataFrame, events: DataFrame) -> DataFrame:
    """Account, day and kind of every deposit, withdrawal and login of the daily snapshot."""
    kind = lambda df, name: df.select("user_id", F.col("batch_date").alias("date"), F.lit(name).alias("kind"))
    return (kind(deposits, DEPOSIT).unionByName(kind(withdrawals, WITHDRAWAL))
            .unionByName(kind(events.where(F.col("event_name").isin(*SNAPSHOT_LOGIN_EVENTS)), LOGIN)))


def count_moves(moves: DataFrame, *dealt_by: str) -> DataFrame:
    """Daily snapshot rows from ``account_moves``; no shuffle if these are dealt by day and ``dealt_by``."""
    number = lambda name: F.count_if(F.col("kind") == name)
    return (moves.groupBy("date", *dealt_by, "user_id")
            .agg(number(DEPOSIT).alias("qty_deposits"), number(WITHDRAWAL).alias("qty_withdrawals"),
                 number(LOGIN).alias("qty_logins"))
            .withColumn("is_active", (F.col("qty_deposits") + F.col("qty_withdrawals")) > 0)
            .select(*SNAPSHOT_SCHEMA.names))


def accounts(users: DataFrame, events: DataFrame, *others: DataFrame) -> DataFrame:
    """Every account once: whether it is listed, its latest plain login and its number of events.

    ``others`` may name further accounts."""
    login = F.when(F.col("event_name") == PLAIN_LOGIN_EVENT, F.col("event_timestamp"))
    seen = events.select("user_id", login.alias("last_login"), F.lit(1).alias("_event"))
    for df in others:
        seen = seen.unionByName(df.select("user_id", F.lit(None).cast("timestamp_ntz").alias("last_login"), F.lit(0).alias("_event")))
    seen = seen.groupBy("user_id").agg(F.max("last_login").alias("last_login"), F.sum("_event").alias("events"))
    return (seen.join(users.select("user_id", F.lit(True).alias("listed")), "user_id", "full")
            .select("user_id", F.coalesce("listed", F.lit(False)).alias("listed"), "last_login",
                    F.coalesce("events", F.lit(0)).alias("events")))


def level_intervals(fact_levels: DataFrame) -> DataFrame:
    """Level history as half-open day intervals [valid_from, valid_to) per account and jurisdiction.

    The window partitions hold one row per day at most, so their size is bounded by
    the calendar, not by the data volume.
    """
    w = Window.partitionBy("user_id", "jurisdiction").orderBy("valid_from")
    return (fact_levels.select("user_id", "jurisdiction", "level",
                               F.to_date("event_timestamp").alias("valid_from"))
            .withColumn("valid_to", F.lead("valid_from").over(w)))


def levels_as_of(fact_levels: DataFrame, day) -> DataFrame:
    """Level in force at the end of ``day`` per account and jurisdiction (days compared, not times)."""
    return (fact_levels.where(F.to_date("event_timestamp") <= F.lit(str(day)).cast("date"))
            .groupBy("user_id", "jurisdiction")
            .agg(F.max_by("level", "event_timestamp").alias("level")))


def dim_user_jurisdiction(fact_levels: DataFrame) -> DataFrame:
    """Current level per account and jurisdiction: the level of its latest change."""
    return (fact_levels.groupBy("user_id", "jurisdiction")
            .agg(F.max_by("level", "event_timestamp").alias("current_level")))


def transactions(deposits: DataFrame, withdrawals: DataFrame, start=None, end=None,
                 days: Iterable | None = None) -> DataFrame:
    """Deposits and withdrawals in one frame: user_id, date, currency, kind, amount."""
    cond = day_condition("batch_date", start, end, days)
    cols = ["user_id", F.col("batch_date").alias("date"), "currency"]
    return (deposits.where(cond).select(*cols, F.lit(DEPOSIT).alias("kind"), "amount")
            .unionByName(withdrawals.where(cond)
                         .select(*cols, F.lit(WITHDRAWAL).alias("kind"), "amount")))


def flat_transactions(deposit: DataFrame, withdrawal: DataFrame, fact_levels: DataFrame,
                      dim_user: DataFrame) -> DataFrame:
    """Every curated transaction with the account's levels on its day and its last login.

    One row per transaction and jurisdiction with a level in force at the end of the day; one
    row with neither where there is none. So amounts do not add up across jurisdictions.
    """
    own = ["id", F.col("batch_date").alias("date"), "event_timestamp", "user_id", "amount", "currency", "tx_status"]
    rows = (deposit.select(F.lit(DEPOSIT).alias("kind"), *own, F.lit(None).cast("string").alias("interface"))
            .unionByName(withdrawal.select(F.lit(WITHDRAWAL).alias("kind"), *own, "interface")))
    iv = level_intervals(fact_levels).withColumnRenamed("user_id", "_uid")
    in_force = ((rows["user_id"] == iv["_uid"]) & (rows["date"] >= iv["valid_from"])
                & (iv["valid_to"].isNull() | (rows["date"] < iv["valid_to"])))
    return (rows.join(iv, in_force, "left").join(dim_user, "user_id", "left")
            .select("kind", "id", "jurisdiction", "level", "date", "event_timestamp", "user_id", "last_login",
                    "amount", "currency", "interface", "tx_status"))


def money_by_user(deposits: DataFrame, withdrawals: DataFrame, start=None, end=None,
                  days: Iterable | None = None) -> DataFrame:
    """Per account, day, currency and kind: the money moved and the number of transactions."""
    return (transactions(deposits, withdrawals, start, end, days)
            .groupBy("user_id", "date", "currency", "kind")
            .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n")))


def segment_rows(deposits: DataFrame, withdrawals: DataFrame, fact_levels: DataFrame,
                 start=None, end=None, days: Iterable | None = None) -> DataFrame:
    """Per account, day, currency and kind, the money moved, joined to every level in force.

    Transactions are first summed per account, day, currency and kind (partial
    aggregation absorbs hot accounts), then joined to the level intervals on the
    account with ``valid_from <= date < valid_to``. An account in two jurisdictions
    gets one row in each; an account without a level by that day gets none.
    """
    per_user = money_by_user(deposits, withdrawals, start, end, days)
    iv = level_intervals(fact_levels).withColumnRenamed("user_id", "_uid")
    cond = ((per_user["user_id"] == iv["_uid"]) & (per_user["date"] >= iv["valid_from"])
            & (iv["valid_to"].isNull() | (per_user["date"] < iv["valid_to"])))
    return per_user.join(iv, cond).select("user_id", "date", "currency", "kind", "amount", "n",
                                          "jurisdiction", "level")


SEGMENT = ["date", "currency", "level", "jurisdiction"]


def _kind_totals(rows: DataFrame, kind: str, amount_col: str, users_col: str) -> DataFrame:
    return (rows.where(F.col("kind") == kind).groupBy(*SEGMENT)
            .agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias(amount_col),
                 # one row per account after the pre-aggregation: a count is a distinct count
                 F.count(F.lit(1)).alias(users_col)))


def deposit_totals(rows: DataFrame) -> DataFrame:
    """Deposit sum and distinct depositors per day, currency, level and jurisdiction."""
    return _kind_totals(rows, DEPOSIT, "total_deposit_amount", "total_distinct_deposit_users")


def withdrawal_totals(rows: DataFrame) -> DataFrame:
    """Withdrawal sum and distinct withdrawing accounts per day, currency, level and jurisdiction."""
    return _kind_totals(rows, WITHDRAWAL, "total_withdrawal_amount", "total_distinct_withdrawal_users")


def active_users_by_segment(rows: DataFrame) -> DataFrame:
    """Distinct accounts that moved money per day, level and jurisdiction, over all currencies."""
    return (rows.groupBy("date", "level", "jurisdiction")
            .agg(F.count_distinct("user_id").alias("total_active_users")))


def daily_stats(rows: DataFrame) -> DataFrame:
    """Daily statistics per currency, level and jurisdiction from ``segment_rows``.

    ``total_active_users`` is the segment's count over all currencies, repeated on each
    currency row; it cannot be summed across currencies. It comes from the same single
    pass as the money totals: each account's first row in a (day, level, jurisdiction)
    is flagged (a window over at most currencies x kinds rows), the flags are summed
    per currency row, and a window over the small aggregated output adds them up per
    segment.
    """
    is_dep = F.col("kind") == DEPOSIT
    per_account = Window.partitionBy("user_id", "date", "level", "jurisdiction").orderBy("currency", "kind")
    flagged = rows.withColumn("_first", (F.row_number().over(per_account) == 1).cast("bigint"))
    money = flagged.groupBy(*SEGMENT).agg(
        F.sum("_first").alias("_first_here"),
        F.count_if(~is_dep).alias("total_distinct_withdrawal_users"),
        F.count_if(is_dep).alias("total_distinct_deposit_users"),
        F.coalesce(F.sum(F.when(~is_dep, F.col("amount"))), F.lit(0.0)).alias("total_withdrawal_amount"),
        F.coalesce(F.sum(F.when(is_dep, F.col("amount"))), F.lit(0.0)).alias("total_deposit_amount"))
    segment = Window.partitionBy("date", "level", "jurisdiction")
    return (money.withColumn("total_active_users", F.sum("_first_here").over(segment).cast("bigint"))
            .select("date", "currency", "level", "jurisdiction", "total_active_users",
                    "total_distinct_withdrawal_users", "total_distinct_deposit_users",
                    "total_withdrawal_amount", "total_deposit_amount"))
