"""Keep lake tables current from landing feeds read as streams.

Each micro-batch goes through ``foreachBatch``. Per feed, a state table holds the
last landed line of every (day, key) seen so far, partitioned by day. A batch is
merged into the state of only the days it touches (keep-last is a maximum, so the
result does not depend on how lines are split into batches or on their order),
those days are re-cleaned into the trusted table, and derived tables are rebuilt for
the affected days only. Every write replaces whole partitions, so replaying a batch
after a failure rewrites the same files: the stream's checkpoint gives progress and
the idempotent writes give exactly-once results.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators import cleaning, models
from ledgerlake.operators.days import day_condition
from ledgerlake.plans import jobs
from ledgerlake.sources.feeds import LINE_ID
from ledgerlake.sources.lake import CURATED, QUARANTINE, TRUSTED, Lake
from ledgerlake.specs import DEPOSITS, EVENTS, LEVELS, PLAIN_LOGIN_EVENT, WITHDRAWALS, TableSpec

STATE = "state"
ALL_TEXT = ["id", "event_timestamp", "user_id", "event_name", "amount", "interface", "currency",
            "tx_status", "jurisdiction", "level"]


def feed_stream(spark: SparkSession, folder: str, spec: TableSpec,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A landing feed's files in ``folder`` (files or folders ``<landing>*.parquet``) as a stream of text lines."""
    reader = spark.readStream.schema(spec.raw_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(f"{folder}/{spec.landing}*.parquet")
    cols = [F.lit(spec.landing).alias("feed")]
    cols += [F.col(c).cast("string").alias(c) if c in spec.names else F.lit(None).cast("string").alias(c)
             for c in ALL_TEXT]
    return df.select(*cols, F.col("landed_at").cast("timestamp_ntz").alias("landed_at"))


def _state_schema(spec: TableSpec) -> T.StructType:
    s = spec.raw_schema
    return T.StructType(list(s.fields) + [T.StructField(LINE_ID, T.LongType()),
                                          T.StructField("batch_date", T.DateType())])


class Upkeep:
    """Applies micro-batches of tagged feed lines to a lake."""

    def __init__(self, lake: Lake, specs: Iterable[TableSpec], users: DataFrame | None = None,
                 derive: Iterable[str] = (), late_limit_days: int | None = None):
        self.lake = lake
        self.specs = tuple(specs)
        self.users = users
        self.derive = set(derive)
        self.late_limit_days = late_limit_days

    # -- trusted layer ---------------------------------------------------------------
    def _apply_feed(self, batch: DataFrame, spec: TableSpec, epoch: int) -> tuple[list[str], DataFrame]:
        lines = (batch.where(F.col("feed") == spec.landing).select(*spec.names, "landed_at")
                 # A content hash breaks ties between different lines landed at the same
                 # instant the same way whatever the batching.
                 .withColumn(LINE_ID, F.xxhash64(*spec.names, "landed_at")))
        dated = cleaning.with_event_day(lines, spec).drop(cleaning.FULL_TS)
        if self.late_limit_days is not None:
            close = F.date_add(F.col("batch_date"), 1 + self.late_limit_days).cast("timestamp_ntz")
            dated = dated.where(F.col("batch_date").isNull() | (F.col("landed_at") < close))
        bad = dated.where(F.col("batch_date").isNull()).drop("batch_date")
        bad.write.mode("overwrite").parquet(f"{self.lake.path(QUARANTINE, spec.landing)}/epoch={epoch}")
        good = dated.where(F.col("batch_date").isNotNull())
        days = [r[0].isoformat() for r in good.select("batch_date").distinct().collect()]
        name = f"{spec.name}_latest"
        if not days:
            return [], good.limit(0)
        stored = self.lake.read(STATE, name, _state_schema(spec), "batch_date").where(
            day_condition("batch_date", days=days))
        # Accounts whose rows may change: those of the batch and of the stored lines of its
        # days. Written before the state files are swapped, since ``stored`` reads them.
        # A replayed batch finds them stored: by then the state may hold its lines already.
        touched_name = f"{spec.name}_touched_accounts/epoch={epoch}"
        if not self.lake.exists(self.lake.path(STATE, touched_name)):
            self.lake.replace_table(stored.select("user_id").unionByName(good.select("user_id")).distinct(),
                                    STATE, touched_name)
        both = stored.unionByName(good.select(*_state_schema(spec).fieldNames()))
        latest = cleaning.mark_superseded(both, spec).where(~F.col(cleaning.SUPERSEDED))
        self.lake.replace_days(latest.select(*_state_schema(spec).fieldNames()), STATE, name,
                               "batch_date", days, by_day=True)
        fresh = self.lake.read(STATE, name, _state_schema(spec), "batch_date").where(
            day_condition("batch_date", days=days)).withColumn(cleaning.SUPERSEDED, F.lit(False))
        self.lake.replace_days(cleaning.clean_feed(fresh, spec), TRUSTED, spec.name, "batch_date", days, by_day=True)
        accounts = T.StructType([T.StructField("user_id", T.StringType())])
        return days, self.lake.read(STATE, touched_name, accounts)

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        touched, users_touched = {}, []
        for spec in self.specs:
            days, who = self._apply_feed(batch, spec, epoch)
            touched[spec.name] = days
            users_touched.append(who)
        batch.unpersist()
        self._derive(touched, users_touched)

    # -- curated tables --------------------------------------------------------------
    def trusted(self, spec: TableSpec, days=None) -> DataFrame:
        return jobs.read_trusted(self.lake, spec, days=days)

    def _derive(self, touched: dict[str, list[str]], users_touched: list[DataFrame]) -> None:
        lk = self.lake
        tx_days = sorted(set(touched.get(DEPOSITS.name, [])) | set(touched.get(WITHDRAWALS.name, [])))
        if "user_daily_snapshot" in self.derive:
            days = sorted(set(tx_days) | set(touched.get(EVENTS.name, [])))
            if days:
                snap = models.user_daily_snapshot(self.users, self.trusted(DEPOSITS, days),
                                                  self.trusted(WITHDRAWALS, days),
                                                  self.trusted(EVENTS, days), days=days)
                lk.replace_days(snap, CURATED, "user_daily_snapshot", "date", days)
        if "daily_stats" in self.derive:
            level_days = touched.get(LEVELS.name, [])
            if level_days:
                lk.replace_days(models.fact_user_level(self.trusted(LEVELS, level_days), days=level_days),
                                CURATED, "user_level", "batch_date", level_days)
            days = set(tx_days)
            if level_days:
                # A level change can move the segment of its account on every later day
                # on which that account moved money: only those days are recomputed.
                accounts = users_touched[self.specs.index(LEVELS)].where(
                    F.col("user_id").isNotNull()).distinct()
                first = min(level_days)
                later = (self.trusted(DEPOSITS).select("user_id", "batch_date")
                         .unionByName(self.trusted(WITHDRAWALS).select("user_id", "batch_date"))
                         .where(F.col("batch_date") >= F.lit(first).cast("date"))
                         .join(accounts, "user_id", "left_semi")
                         .select("batch_date").distinct())
                days |= {r[0].isoformat() for r in later.collect()}
            days = sorted(days)
            if days:
                rows = models.segment_rows(self.trusted(DEPOSITS, days), self.trusted(WITHDRAWALS, days),
                                           jobs.read_curated(lk, "user_level"), days=days)
                lk.replace_days(models.daily_stats(rows), CURATED, "daily_stats", "date", days)
        if "last_login" in self.derive and touched.get(EVENTS.name):
            who = users_touched[0]
            for extra in users_touched[1:]:
                who = who.unionByName(extra)
            who = who.where(F.col("user_id").isNotNull()).distinct()
            fresh = (self.trusted(EVENTS).where(F.col("event_name") == PLAIN_LOGIN_EVENT)
                     .join(who, "user_id", "left_semi")
                     .groupBy("user_id").agg(F.max("event_timestamp").alias("last_login")))
            schema = T.StructType([T.StructField("user_id", T.StringType()),
                                   T.StructField("last_login", T.TimestampNTZType())])
            current = lk.read(CURATED, "last_login", schema)
            lk.replace_table(current.join(who, "user_id", "left_anti").unionByName(fresh),
                             CURATED, "last_login")


def run(spark: SparkSession, folder: str, lake: Lake, specs: Iterable[TableSpec],
        checkpoint: str, users: DataFrame | None = None, derive: Iterable[str] = (),
        max_files_per_trigger: int | None = None, late_limit_days: int | None = None) -> None:
    """Process every feed file available now, then stop; progress lives in ``checkpoint``."""
    specs = tuple(specs)
    stream = None
    for spec in specs:
        s = feed_stream(spark, folder, spec, max_files_per_trigger)
        stream = s if stream is None else stream.unionByName(s)
    q = (stream.writeStream.foreachBatch(Upkeep(lake, specs, users, derive, late_limit_days))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def checkpoint_path(lake: Lake, name: str) -> str:
    return os.path.join(lake.root, "_streams", name)
