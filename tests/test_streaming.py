"""Stream upkeep equals the batch cleaning whatever the batching, across a restart."""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq

from ledgerlake.operators import cleaning
from ledgerlake.plans import jobs
from ledgerlake.sources import feeds as feed_io
from ledgerlake.sources.lake import Lake
from ledgerlake.specs import DEPOSITS
from ledgerlake.streaming import upkeep


def _split(src: str, out_dir: str, parts: int) -> list[str]:
    table = pq.read_table(src)
    table = table.take(pc.sort_indices(table, sort_keys=[("landed_at", "ascending")]))
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(out_dir, f"deposit_feed_{i:02d}.parquet")
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    return paths


def test_stream_clean_deposits_matches_batch_across_restart(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001", "deposit_feed.parquet")
    staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = _split(src, staging, 3)
    live = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lake = Lake(spark, jobs.work_root(spark, "stream-test"))
    ckpt = upkeep.checkpoint_path(lake, "deposits")
    # first run sees two files, one per micro-batch; the restart picks up the third
    for p in paths[:2]:
        os.link(p, os.path.join(live, os.path.basename(p)))
    upkeep.run(spark, live, lake, (DEPOSITS,), ckpt, max_files_per_trigger=1)
    os.link(paths[2], os.path.join(live, os.path.basename(paths[2])))
    upkeep.run(spark, live, lake, (DEPOSITS,), ckpt, max_files_per_trigger=1)
    got = jobs.read_trusted(lake, DEPOSITS).drop("landed_at")
    expected = cleaning.clean_feed(feed_io.read_feed(spark, src, DEPOSITS), DEPOSITS).drop("landed_at")
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_finalized_stream_ignores_lines_after_the_delay(spark, data_dir):
    from pyspark.sql import functions as F

    from ledgerlake.functions import event_day
    from ledgerlake.operators import models
    from ledgerlake.plans import reports
    from ledgerlake.specs import LEVELS, WITHDRAWALS

    folder = os.path.join(data_dir, "sf0.001")
    got = reports.stream_daily_stats_finalized(spark, folder, delay_days=2)
    src = reports.Sources(spark, folder)

    def on_time(spec):
        lines = src.lines(spec)
        close = F.date_add(event_day(spec.time_col), 3).cast("timestamp_ntz")
        return cleaning.clean_feed(lines.where(F.col("landed_at") < close), spec)

    levels = models.fact_user_level(on_time(LEVELS))
    expected = models.daily_stats(models.segment_rows(on_time(DEPOSITS), on_time(WITHDRAWALS), levels))
    cols = ["date", "currency", "level", "jurisdiction", "total_active_users",
            "total_distinct_deposit_users", "total_distinct_withdrawal_users"]
    a, b = got.select(*cols), expected.select(*cols)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_last_login_and_stats_over_several_batches(spark, data_dir):
    from ledgerlake.operators import models
    from ledgerlake.plans import reports
    from ledgerlake.specs import EVENTS, LEVELS, WITHDRAWALS

    folder = os.path.join(data_dir, "sf0.001")
    live = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for spec in (EVENTS, DEPOSITS, WITHDRAWALS, LEVELS):
        table = pq.read_table(os.path.join(folder, f"{spec.landing}.parquet"))
        table = table.take(pc.sort_indices(table, sort_keys=[("landed_at", "ascending")]))
        half = table.num_rows // 2
        pq.write_table(table.slice(0, half), os.path.join(live, f"{spec.landing}_00.parquet"))
        pq.write_table(table.slice(half), os.path.join(live, f"{spec.landing}_01.parquet"))
    src = reports.Sources(spark, folder)

    lake = Lake(spark, jobs.work_root(spark, "stream-login"))
    upkeep.run(spark, live, lake, (EVENTS,), upkeep.checkpoint_path(lake, "login"),
               derive=("last_login",), max_files_per_trigger=1)
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("user_id", T.StringType()),
                           T.StructField("last_login", T.TimestampNTZType())])
    got = lake.read("curated", "last_login", schema)
    events = src.trusted(EVENTS)
    expected = (events.where(events.event_name == "login").groupBy("user_id")
                .agg({"event_timestamp": "max"}).withColumnRenamed("max(event_timestamp)", "last_login"))
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0

    lake = Lake(spark, jobs.work_root(spark, "stream-stats"))
    upkeep.run(spark, live, lake, (DEPOSITS, WITHDRAWALS, LEVELS), upkeep.checkpoint_path(lake, "stats"),
               derive=("daily_stats",), max_files_per_trigger=1)
    got = jobs.read_curated(lake, "daily_stats").drop("total_withdrawal_amount", "total_deposit_amount")
    expected = src.daily_stats().drop("total_withdrawal_amount", "total_deposit_amount")
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_a_replayed_batch_still_corrects_accounts_that_lost_their_login(spark):
    import datetime as dt

    import pytest
    from pyspark.sql import functions as F

    from ledgerlake.sources.lake import TRUSTED
    from ledgerlake.specs import EVENTS

    def batch(user, hour):  # a made-up login line
        line = {"feed": EVENTS.landing, "id": "1", "event_timestamp": "2031-03-01 09:00:00", "user_id": user,
                "event_name": "login"}
        return spark.range(1).select(
            F.lit(EVENTS.landing).alias("feed"), *(F.lit(line.get(c)).cast("string").alias(c) for c in upkeep.ALL_TEXT),
            F.lit(dt.datetime(2031, 3, 1, hour)).cast("timestamp_ntz").alias("landed_at"))

    class Stop(Exception):
        pass

    def stop(layer, table):
        if layer == TRUSTED:
            raise Stop

    lake = Lake(spark, jobs.work_root(spark, "stream-replay"))
    apply = upkeep.Upkeep(lake, (EVENTS,), derive=("last_login",))
    apply(batch("first", 10), 0)
    lake.after_write.append(stop)
    with pytest.raises(Stop):
        apply(batch("second", 11), 1)
    lake.after_write.clear()
    apply(batch("second", 11), 1)
    got = spark.read.parquet(lake.path("curated", "last_login")).collect()
    assert [r.user_id for r in got] == ["second"]
