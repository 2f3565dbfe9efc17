"""What late lines changed in daily statistics after their nightly publication.

There are two times: the day a line is about, and when it landed. Each date's statistics were published
at the following midnight from the lines landed by then. A transaction counts on its own day alone, so
its published state follows from a filter on landing times. A level stays in force on later days, each
of which was published with what had landed by its own midnight. So each level line gets the span of
midnights that saw it as the last one of its key, and one join serves all dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators import cleaning, models
from ledgerlake.specs import DEPOSITS, LEVELS, WITHDRAWALS, TableSpec

#: Sums in another order may differ by this share of the larger one.
ROUNDING = 1e-9
COUNTS = ("total_active_users", "total_distinct_withdrawal_users", "total_distinct_deposit_users")
MONEY = ("total_withdrawal_amount", "total_deposit_amount")


def on_time(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Lines that landed before the midnight that ends their event day."""
    day = F.col("batch_date")
    return (cleaning.with_event_day(lines, spec)
            .where(F.col("landed_at") < F.date_add(day, 1).cast("timestamp_ntz")).select(lines.columns))


def levels_by_midnight(lines: DataFrame) -> DataFrame:
    """Valid level changes with the dates whose midnights saw them: seen_from, seen_until (exclusive or null).

    A line that landed later takes its key's earlier line away from that day's midnight on, valid or not.
    """
    parsed = (cleaning.with_event_day(lines, LEVELS).where("batch_date is not null")
              .withColumn("seen_from", F.to_date("landed_at")))
    keys = cleaning.dedup_keys(LEVELS)
    # Of the lines of one landing day only the last is ever seen, which also leaves few rows per key.
    nightly = cleaning.keep_last(parsed, [*keys, "seen_from"])
    by_landing = Window.partitionBy(*keys).orderBy("seen_from")
    seen = nightly.withColumn("seen_until", F.lead("seen_from").over(by_landing))
    return (seen.where(cleaning.keys_present(LEVELS) & cleaning.types_valid(LEVELS))
            .select("batch_date", *cleaning.typed_columns(LEVELS), "landed_at", "seen_from", "seen_until"))


def published_rows(deposits: DataFrame, withdrawals: DataFrame, levels: DataFrame) -> DataFrame:
    """Rows for ``models.daily_stats`` as each date's midnight saw them.

    deposits and withdrawals: trusted rows of on-time lines; levels: from ``levels_by_midnight``.
    """
    moved = models.money_by_user(deposits, withdrawals)
    days = moved.select("user_id", "date").distinct()
    seen = ((F.col("batch_date") <= F.col("date")) & (F.col("seen_from") <= F.col("date"))
            & (F.col("seen_until").isNull() | (F.col("date") < F.col("seen_until"))))
    in_force = (days.join(levels, "user_id").where(seen).groupBy("user_id", "date", "jurisdiction")
                .agg(F.max_by("level", F.struct("batch_date", "event_timestamp", "landed_at")).alias("level")))
    return moved.join(in_force, ["user_id", "date"])


def restatements(deposits: DataFrame, withdrawals: DataFrame, levels: DataFrame) -> DataFrame:
    """Daily statistics that differ between publication and now, from the three feeds' lines.

    ``change`` tells whether a row was added, removed or changed since. A late level can change many
    days. The columns before and after hold active users and money totals, null where there is no row.
    """
    clean = lambda lines, spec: cleaning.clean_feed(lines, spec)
    before = models.daily_stats(published_rows(clean(on_time(deposits, DEPOSITS), DEPOSITS),
                                               clean(on_time(withdrawals, WITHDRAWALS), WITHDRAWALS),
                                               levels_by_midnight(levels)))
    after = models.daily_stats(models.segment_rows(clean(deposits, DEPOSITS), clean(withdrawals, WITHDRAWALS),
                                                   models.fact_user_level(clean(levels, LEVELS))))
    old, new = (df.select(*models.SEGMENT, F.struct(*COUNTS, *MONEY).alias(name)) for df, name in ((before, "old"), (after, "new")))
    both = old.join(new, models.SEGMENT, "full")
    differs = F.lit(False)
    for c in COUNTS:
        differs |= F.col(f"old.{c}") != F.col(f"new.{c}")
    for c in MONEY:
        a, b = F.col(f"old.{c}"), F.col(f"new.{c}")
        differs |= F.abs(a - b) > ROUNDING * F.greatest(F.abs(a), F.abs(b))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(differs, "changed"))
    names = {"total_active_users": "active_users", "total_deposit_amount": "deposit_amount",
             "total_withdrawal_amount": "withdrawal_amount"}
    return (both.withColumn("change", change).where("change is not null")
            .select(*models.SEGMENT, "change", *(F.col(f"{side}.{c}").alias(f"{name}_{when}") for c, name in names.items()
                                                 for side, when in (("old", "before"), ("new", "after")))))
