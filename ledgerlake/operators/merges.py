"""Incremental merges: pure functions from (target, increment) to the new target.

The lake applies them partition by partition (see ``ledgerlake.plans.jobs``); here
they are plain DataFrame algebra so the same rules serve tests, batch and streaming.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.days import day_condition


def merge_dim_user(target: DataFrame, increment: DataFrame) -> DataFrame:
    """Type 1 upsert: every account of either side; last_login only moves forward."""
    return (target.select("user_id", "last_login")
            .unionByName(increment.select("user_id", "last_login"))
            .groupBy("user_id").agg(F.max("last_login").alias("last_login")))


def replace_days(target: DataFrame, increment: DataFrame, day_col: str, start=None, end=None,
                 days: Iterable | None = None) -> DataFrame:
    """Delete the load days from the target and append the increment, unchanged.

    The days come from the arguments, never from the increment, so an empty
    increment still removes its days. No key de-duplication happens.
    """
    keep = target.where(~day_condition(day_col, start, end, days))
    return keep.unionByName(increment.select(*target.columns))


def latest_per_id(fact: DataFrame) -> DataFrame:
    """Per id, the row of its latest batch_date: what loading days in order leaves."""
    w = Window.partitionBy("id").orderBy(F.col("batch_date").desc())
    return fact.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def merge_fact_by_id(target: DataFrame, increment: DataFrame, start=None, end=None,
                     days: Iterable | None = None) -> DataFrame:
    """Replace the load days and let the increment win every id it holds, on any day."""
    inc = latest_per_id(increment.select(*target.columns))
    keep = (target.where(~day_condition("batch_date", start, end, days))
            .join(inc.select("id"), "id", "left_anti"))
    return keep.select(*target.columns).unionByName(inc)


def days_touched_by_ids(target: DataFrame, increment: DataFrame) -> DataFrame:
    """Target days holding an id of the increment: partitions a by-id merge rewrites."""
    return (target.select("id", "batch_date")
            .join(increment.select("id").distinct(), "id", "left_semi")
            .select("batch_date").distinct())
