"""A lake that goes on from earlier tables, against one loaded from all lines. All lines are made up."""

import pytest
from pyspark.sql import functions as F
from test_revisions import curated, feeds, loaded, made_up_lines, new_lake

from ledgerlake.functions import event_day
from ledgerlake.plans import adoption, jobs, revisions
from ledgerlake.sources.csv_export import write_csv
from ledgerlake.specs import USERS

FIRST_OPEN = "2031-03-02"


def until(given, keep):
    return {n: df if n == USERS.landing else df.where(keep(event_day("event_timestamp"))) for n, df in given.items()}


def test_earlier_tables_go_on(spark):
    given = feeds(spark, made_up_lines(6))
    earlier = loaded(spark, until(given, lambda day: day < FIRST_OPEN))
    folder = jobs.work_root(spark, "earlier")
    for name in jobs.CURATED_ORDER:
        rows = jobs.read_curated(earlier, name).drop("batch_date")
        if name != "dim_user_jurisdiction":
            write_csv(rows.select(*reversed(rows.columns)), f"{folder}/{name}.csv")

    lake = new_lake(spark)

    def stop(layer, table):
        if table == "withdrawal":
            raise InterruptedError
    lake.after_write.append(stop)
    with pytest.raises(InterruptedError):
        adoption.adopt(lake, folder, FIRST_OPEN)
    lake.after_write.clear()
    adoption.adopt(lake, folder, FIRST_OPEN)
    assert curated(lake) == curated(earlier)

    whole = loaded(spark, given)
    # Lines of closed days may still come; they change nothing.
    jobs.run_etl_range(lake, given)
    assert curated(lake) == curated(whole)
    adoption.adopt(lake, folder, FIRST_OPEN)
    jobs.reload_days(lake, given, ["2031-03-01", "2031-03-03"])
    assert curated(lake) == curated(whole)
    with pytest.raises(ValueError):
        adoption.adopt(whole, folder, FIRST_OPEN)

    # A correction takes all later lines back: what they had replaced counts again.
    jobs.ingest(lake, until(given, lambda day: day < FIRST_OPEN))
    revisions.bring_up_to_date(lake)
    assert curated(lake) == curated(earlier)

    users = given[USERS.landing].where("user_id <> 'u1'")
    revisions.erase_unlisted(lake, users)
    for name in set(jobs.CURATED_ORDER) - {"daily_stats"}:
        assert jobs.read_curated(lake, name).where("user_id = 'u1'").isEmpty(), name
        if name in jobs.WITH_HISTORY:
            assert jobs.read_history(lake, name).where("user_id = 'u1'").isEmpty(), name
    assert curated(lake)["daily_stats"] == curated(earlier)["daily_stats"]


def test_values_of_earlier_tables(spark):
    folder = jobs.work_root(spark, "earlier")
    rows = spark.createDataFrame([("007", "MX", "2.0", "2031-03-01 10:00:00"), ("8", None, None, "2031-03-01 11:00:00")],
                                 "user_id string, jurisdiction string, level string, event_timestamp string")
    write_csv(rows, f"{folder}/user_level.csv")
    got = adoption.read_earlier(new_lake(spark), folder, "user_level").orderBy("event_timestamp").collect()
    assert [(r.user_id, r.level, str(r.batch_date)) for r in got] == [("007", 2, "2031-03-01"), ("8", None, "2031-03-01")]
    write_csv(rows.withColumn("level", F.lit("gold")), f"{folder}/wrong/user_level.csv")
    with pytest.raises(Exception, match="not a value of level: gold"):
        adoption.read_earlier(new_lake(spark), f"{folder}/wrong", "user_level").collect()
