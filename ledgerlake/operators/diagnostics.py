"""Data-quality reports that explain where lines and rows go between layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import has_text, strict_bigint
from ledgerlake.operators.cleaning import FULL_TS, winners, with_event_day
from ledgerlake.operators.models import transactions
from ledgerlake.specs import LEVELS, TableSpec


def level_conflicts(level_lines: DataFrame) -> DataFrame:
    """Groups of level lines (account, jurisdiction, exact instant) naming two or more levels.

    ``kept_level`` is what cleaning keeps for the key: the last landed line's level,
    or null when that line is invalid.
    """
    parsed = with_event_day(level_lines, LEVELS)
    usable = parsed.where(F.col("batch_date").isNotNull() & has_text("user_id")
                          & has_text("jurisdiction") & strict_bigint("level").isNotNull())
    groups = (usable.groupBy("user_id", "jurisdiction", FULL_TS)
              .agg(F.array_sort(F.collect_set(strict_bigint("level"))).alias("levels"))
              .where(F.size("levels") >= 2))
    kept = (winners(level_lines, LEVELS)
            .select("user_id", "jurisdiction", FULL_TS,
                    F.when(F.col("_keys_ok") & F.col("_types_ok"), strict_bigint("level"))
                    .alias("kept_level")))
    return (groups.join(kept, ["user_id", "jurisdiction", FULL_TS], "left")
            .select("user_id", "jurisdiction", F.col(FULL_TS).alias("event_timestamp"),
                    "levels", "kept_level"))


def transactions_without_level(deposits: DataFrame, withdrawals: DataFrame,
                               fact_levels: DataFrame) -> DataFrame:
    """Per day and kind, transactions whose account had no level in any jurisdiction yet."""
    first = (fact_levels.groupBy("user_id")
             .agg(F.min(F.to_date("event_timestamp")).alias("_first_day")))
    per_user = (transactions(deposits, withdrawals)
                .groupBy("date", "kind", "user_id").agg(F.count(F.lit(1)).alias("_n")))
    return (per_user.join(first, "user_id", "left")
            .where(F.col("_first_day").isNull() | (F.col("date") < F.col("_first_day")))
            .groupBy("date", "kind")
            .agg(F.sum("_n").cast("bigint").alias("transactions"),
                 F.count(F.lit(1)).alias("users")))


def transactions_by_unlisted_users(users: DataFrame, deposits: DataFrame,
                                   withdrawals: DataFrame) -> DataFrame:
    """Per kind, trusted transactions whose account equals no listed id exactly."""
    per_user = (transactions(deposits, withdrawals)
                .groupBy("kind", "user_id").agg(F.count(F.lit(1)).alias("_n")))
    return (per_user.join(users, "user_id", "left_anti")
            .groupBy("kind")
            .agg(F.sum("_n").cast("bigint").alias("transactions"),
                 F.count(F.lit(1)).alias("users")))


def ids_on_two_days(trusted: DataFrame) -> DataFrame:
    """Transaction ids present on two or more event days, with the status on the last one."""
    return (trusted.groupBy("id")
            .agg(F.min("batch_date").alias("first_day"), F.max("batch_date").alias("last_day"),
                 F.count_distinct("batch_date").alias("days"),
                 F.max_by("tx_status", "batch_date").alias("last_status"))
            .where(F.col("days") >= 2))


def currency_flows_by_day(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Money in and out per day and currency over all accounts, with the net flow."""
    tx = transactions(deposits, withdrawals)
    is_dep = F.col("kind") == "deposit"
    out = tx.groupBy("date", "currency").agg(
        F.count_if(is_dep).alias("deposits"),
        F.count_if(~is_dep).alias("withdrawals"),
        F.coalesce(F.sum(F.when(is_dep, F.col("amount"))), F.lit(0.0)).alias("deposit_amount"),
        F.coalesce(F.sum(F.when(~is_dep, F.col("amount"))), F.lit(0.0)).alias("withdrawal_amount"))
    return out.withColumn("net_amount", F.col("deposit_amount") - F.col("withdrawal_amount"))


def late_days(lines: DataFrame, spec: TableSpec, feed: str, cutoff) -> DataFrame:
    """Event days before the cutoff's date that received lines at or after the cutoff."""
    t = F.lit(str(cutoff)).cast("timestamp_ntz")
    parsed = with_event_day(lines, spec)
    return (parsed.where((F.col("landed_at") >= t) & F.col("batch_date").isNotNull()
                         & (F.col("batch_date") < F.to_date(t)))
            .groupBy("batch_date").agg(F.count(F.lit(1)).alias("late_lines"))
            .select(F.lit(feed).alias("feed"), "batch_date", "late_lines"))


def level_changes_by_day(fact_levels: DataFrame) -> DataFrame:
    """Per day and jurisdiction: first levels granted, upgrades and downgrades.

    Each level-fact row is compared with the previous row of its account and
    jurisdiction (by day); the window holds at most one row per day, so its size is
    bounded by the calendar. A row with the same level as before counts as unchanged.
    """
    w = Window.partitionBy("user_id", "jurisdiction").orderBy("batch_date")
    prev = F.lag("level").over(w)
    steps = fact_levels.select("user_id", "jurisdiction", "batch_date", "level", prev.alias("_prev"))
    return (steps.groupBy(F.col("batch_date").alias("date"), "jurisdiction")
            .agg(F.count_if(F.col("_prev").isNull()).alias("first_levels"),
                 F.count_if(F.col("level") > F.col("_prev")).alias("upgrades"),
                 F.count_if(F.col("level") < F.col("_prev")).alias("downgrades"),
                 F.count_if(F.col("level") == F.col("_prev")).alias("unchanged")))


FINAL_STATUSES = ("completed", "failed", "cancelled")


def settlement_latency(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Per settlement day, currency and final status: how long transactions stayed pending.

    Every line that passes the type rules counts, since the trusted layer keeps only a
    day's last line per id. Per id, ``pending_at`` is its earliest pending event time
    and the settlement is its last landed line with a final status dated then or later; ids
    without both are left out. Exact copies count once, so an id never holds many rows.
    """
    from ledgerlake.operators.cleaning import validate_schema

    typed = validate_schema(lines, spec)
    pending = (typed.where("tx_status = 'pending'").groupBy("id")
               .agg(F.min("event_timestamp").alias("pending_at")))
    per_id = (typed.where(F.col("tx_status").isin(*FINAL_STATUSES))
              .select("id", "event_timestamp", "tx_status", "currency", "landed_at").distinct()
              .join(pending, "id").where(F.col("event_timestamp") >= F.col("pending_at"))
              .groupBy("id", "pending_at")
              .agg(F.max_by(F.struct("event_timestamp", "tx_status", "currency"),
                            F.struct("landed_at", "event_timestamp")).alias("_final")))
    settled = (per_id.where(F.col("pending_at").isNotNull() & F.col("_final").isNotNull())
               .select(F.to_date("_final.event_timestamp").alias("date"),
                       F.col("_final.currency").alias("currency"),
                       F.col("_final.tx_status").alias("final_status"),
                       F.timestamp_diff("SECOND", F.col("pending_at"), F.col("_final.event_timestamp"))
                       .alias("_latency")))
    return (settled.groupBy("date", "currency", "final_status")
            .agg(F.count(F.lit(1)).alias("settled"),
                 F.avg("_latency").alias("avg_latency_seconds"),
                 F.max("_latency").alias("max_latency_seconds")))
