"""Business questions answered from the curated star schema.

Each function takes curated DataFrames and parameters. Where the classic SQL of these
questions and its own comment disagree, the SQL's reading is the default and a flag
gives the other: ``transacting_only`` (count only accounts that moved money),
``whole_day`` (compare by date instead of against midnight) and ``strict`` (more than
``n`` instead of at least ``n``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _day(d) -> F.Column:
    return F.lit(str(d)).cast("date")


def _midnight(d) -> F.Column:
    return F.lit(f"{d} 00:00:00").cast("timestamp_ntz")


def active_users_on_day(snapshot: DataFrame, day, transacting_only: bool = False) -> DataFrame:
    """Accounts in the daily snapshot on ``day``; one row, 0 when none."""
    rows = snapshot.where(F.col("date") == _day(day))
    if transacting_only:
        rows = rows.where(F.col("is_active"))
    return rows.agg(F.count(F.lit(1)).alias("total_active_users"))


def active_users_by_day(snapshot: DataFrame, transacting_only: bool = False) -> DataFrame:
    """Accounts in the daily snapshot per day, ascending; days without rows are absent."""
    rows = snapshot.where(F.col("is_active")) if transacting_only else snapshot
    return (rows.groupBy("date").agg(F.count(F.lit(1)).alias("total_active_users"))
            .orderBy("date"))


def users_without_deposit(dim_user: DataFrame, deposit: DataFrame) -> DataFrame:
    """Accounts of the user dimension with no curated deposit, of any status."""
    # Distinct ids first: a hot account becomes one row per map task before the shuffle.
    depositors = deposit.select("user_id").distinct()
    return dim_user.join(depositors, "user_id", "left_anti").select("user_id", "last_login")


def latest_level_per_jurisdiction(dim_user_jurisdiction: DataFrame) -> DataFrame:
    """Current level of each account within each jurisdiction."""
    return dim_user_jurisdiction.select("user_id", "jurisdiction", "current_level")


def frequent_depositors(deposit: DataFrame, day, n: int = 5, whole_day: bool = False) -> DataFrame:
    """Accounts with more than ``n`` deposits up to ``day``.

    By default a deposit counts when stamped at or before midnight starting ``day``;
    with ``whole_day`` every deposit of ``day`` counts too.
    """
    if whole_day:
        cond = F.col("event_timestamp") < _midnight(dt.date.fromisoformat(str(day)) + dt.timedelta(days=1))
    else:
        cond = F.col("event_timestamp") <= _midnight(day)
    return (deposit.where(cond).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("qty_deposits"))
            .where(F.col("qty_deposits") > n))


def frequent_deposit_days(snapshot: DataFrame, n: int = 5, strict: bool = False) -> DataFrame:
    """Account-days with at least ``n`` deposits (more than ``n`` with ``strict``)."""
    q = F.col("qty_deposits")
    return snapshot.where(q > n if strict else q >= n).select("user_id", "date")


def last_login(dim_user: DataFrame, user_id: str | DataFrame | None = None) -> DataFrame:
    """Last plain login of every account, or of the given account(s) only."""
    out = dim_user.select("user_id", "last_login")
    if user_id is None:
        return out
    if isinstance(user_id, DataFrame):
        return out.join(user_id.select("user_id"), "user_id", "left_semi")
    return out.where(F.col("user_id") == F.lit(user_id))


def logins_between(snapshot: DataFrame, start, end) -> DataFrame:
    """Logins per account between two dates inclusive; accounts that only transacted get 0."""
    return (snapshot.where(F.col("date").between(_day(start), _day(end)))
            .groupBy("user_id").agg(F.sum("qty_logins").cast("bigint").alias("qty_logins")))


def currencies_from_stats(daily_stats: DataFrame, day, measure: str) -> DataFrame:
    """Distinct currencies with a positive ``measure`` total on ``day``; one row."""
    return (daily_stats.where((F.col("date") == _day(day)) & (F.col(measure) > 0))
            .agg(F.count_distinct("currency").alias("qty_currency")))


def currencies_from_fact(fact: DataFrame, day, whole_day: bool = False) -> DataFrame:
    """Distinct currencies of a transaction fact on ``day``; one row.

    By default only rows stamped exactly at midnight starting ``day`` match, as a
    timestamp compared with a bare date does; ``whole_day`` takes the whole day.
    """
    if whole_day:
        cond = F.to_date("event_timestamp") == _day(day)
    else:
        cond = F.col("event_timestamp") == _midnight(day)
    return fact.where(cond).agg(F.count_distinct("currency").alias("qty_currency"))


def most_active_login_user(login_lines: DataFrame) -> DataFrame:
    """The account id with the most login-feed lines (smallest id on a tie); one row."""
    return (login_lines.where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
            .orderBy(F.col("_n").desc(), F.col("user_id")).limit(1).select("user_id"))


def monthly_retention(snapshot: DataFrame) -> DataFrame:
    """Accounts of each starting month that are active in each month, and their share of the cohort.

    An account is active in a month with a snapshot row; its first such month is its cohort.
    """
    months = snapshot.select("user_id", F.trunc("date", "month").alias("month")).distinct()
    firsts = months.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    counts = (months.join(firsts, "user_id").groupBy("cohort_month", "month")
              .agg(F.count(F.lit(1)).alias("active_accounts")))
    # Every account is active in its first month, so that month's count is the cohort's size.
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active_accounts"))).over(
        Window.partitionBy("cohort_month"))
    return counts.withColumn("retention", F.col("active_accounts") / size)


def business_answers(tables: Mapping[str, DataFrame], day, until, start, end, n: int = 5) -> DataFrame:
    """All business questions from the curated tables, in one table with a row per answer row.

    ``day`` is the reported day, ``until`` the day for frequent depositors, and ``start`` to
    ``end`` the dates between which logins count.
    """
    dim, deposit, withdrawal = tables["dim_user"], tables["deposit"], tables["withdrawal"]
    snapshot, stats = tables["user_daily_snapshot"], tables["daily_stats"]
    answers = {
        "active_users_on_day": active_users_on_day(snapshot, day),
        "active_users_by_day": active_users_by_day(snapshot),
        "users_without_deposit": users_without_deposit(dim, deposit),
        "latest_level_per_jurisdiction": latest_level_per_jurisdiction(tables["dim_user_jurisdiction"]),
        "frequent_depositors_until": frequent_depositors(deposit, until, n),
        "frequent_deposit_days": frequent_deposit_days(snapshot, n),
        "last_login_per_user": last_login(dim),
        "logins_between": logins_between(snapshot, start, end),
        "deposit_currencies_from_stats": currencies_from_stats(stats, day, "total_deposit_amount"),
        "deposit_currencies_at_midnight": currencies_from_fact(deposit, day),
        "withdrawal_currencies_from_stats": currencies_from_stats(stats, day, "total_withdrawal_amount"),
        "withdrawal_currencies_at_midnight": currencies_from_fact(withdrawal, day),
    }
    shared = {"user_id": "string", "jurisdiction": "string", "date": "date", "last_login": "timestamp_ntz"}
    out = None
    for question, df in answers.items():
        value = next((c for c in df.columns if c not in shared), None)
        cols = [(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in shared.items()]
        part = df.select(F.lit(question).alias("question"), *cols,
                         (F.col(value) if value else F.lit(None)).cast("bigint").alias("value"))
        out = part if out is None else out.unionByName(part)
    return out


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Register curated tables for ``spark.sql``; the snapshot also under its plural name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
        if name == "user_daily_snapshot":
            df.createOrReplaceTempView("user_daily_snapshots")
