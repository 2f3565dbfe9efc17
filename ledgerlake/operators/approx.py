"""Sketch-based statistics for cheap long-range dashboards.

Distinct counts are kept as HyperLogLog sketches per day and segment: a sketch is a
few kilobytes whatever the number of accounts, and sketches of several currencies
(or days) merge without going back to account-level rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.models import DEPOSIT, SEGMENT

# log2 of the number of sketch registers: 2^12 registers give about 1.6% standard error.
HLL_LG_K = 12


def daily_stats_sketches(rows: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per day and segment: exact money totals and HLL sketches of the accounts per kind."""
    is_dep = F.col("kind") == DEPOSIT
    return rows.groupBy(*SEGMENT).agg(
        F.hll_sketch_agg(F.when(is_dep, F.col("user_id")), lg_k).alias("deposit_users_sketch"),
        F.hll_sketch_agg(F.when(~is_dep, F.col("user_id")), lg_k).alias("withdrawal_users_sketch"),
        F.hll_sketch_agg("user_id", lg_k).alias("users_sketch"),
        F.coalesce(F.sum(F.when(~is_dep, F.col("amount"))), F.lit(0.0)).alias("total_withdrawal_amount"),
        F.coalesce(F.sum(F.when(is_dep, F.col("amount"))), F.lit(0.0)).alias("total_deposit_amount"))


def approx_daily_stats(rows: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Daily statistics with distinct-account counts estimated from the sketches.

    The active-account count of a (day, level, jurisdiction) merges its currency
    sketches, so no second pass over account-level rows is needed.
    """
    sk = daily_stats_sketches(rows, lg_k)
    segment = Window.partitionBy("date", "level", "jurisdiction")
    active = F.hll_sketch_estimate(F.hll_union_agg("users_sketch").over(segment))
    return (sk.withColumn("total_active_users", active)
            .select("date", "currency", "level", "jurisdiction",
                    F.col("total_active_users").cast("bigint").alias("total_active_users"),
                    F.hll_sketch_estimate("withdrawal_users_sketch").cast("bigint")
                    .alias("total_distinct_withdrawal_users"),
                    F.hll_sketch_estimate("deposit_users_sketch").cast("bigint")
                    .alias("total_distinct_deposit_users"),
                    "total_withdrawal_amount", "total_deposit_amount"))


def amount_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of non-null amounts per currency.

    Each percentile is an amount that occurs in the data; its rank error is at most
    about ``n / accuracy``.
    """
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (fact.where(F.col("amount").isNotNull()).groupBy("currency")
            .agg(F.count(F.lit(1)).alias("n_amounts"), q.alias("_q"))
            .select("currency", "n_amounts", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))
