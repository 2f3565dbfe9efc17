"""What users do with a loaded lake: answers, exports, flat tables, and loads from CSV files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import models
from ledgerlake.plans import analytics, jobs, reports
from ledgerlake.sources.csv_export import read_csv, write_csv
from ledgerlake.sources.feeds import read_feeds
from ledgerlake.sources.lake import Lake

# All accounts and amounts are made up for these tests.
FEEDS = {
    "user_list": "user_id\nann\n\"b \"\"ob\"\", jr\"\n",
    "login_feed": "id,event_timestamp,user_id,event_name\n"
                  "1,2024-01-15 08:00:00,ann,login\n2,2024-02-03 09:30:00,ann,login\n3,2024-02-05 10:00:00,\"b \"\"ob\"\", jr\",login\n",
    "deposit_feed": "user_id,id,event_timestamp,amount,currency,tx_status\n"
                    "ann,7,2024-01-15 10:00:00,5.5,eur,pending\nann,7,2024-01-15 10:00:00,6.5,eur,complete\n"
                    "ann,8,not a time,1,eur,complete\n",
    "withdrawal_feed": "id,event_timestamp,user_id,amount,interface,currency,tx_status\n"
                       "7,2025-03-01 10:00:00,ann,2,web,btc,complete\n",
    "level_feed": "user_id,jurisdiction,level,event_timestamp\nann,north,2,2024-01-15 23:00:00\nann,south,1,2024-01-16 00:00:00\n",
}


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("csv")
    for name, text in FEEDS.items():
        (folder / f"{name}.csv").write_text(text)
    out = Lake(spark, str(folder / "lake"))
    jobs.run_etl_range(out, read_feeds(spark, str(folder), "csv"))
    return out


def test_the_last_line_of_a_csv_file_wins(lake):
    rows = jobs.read_curated(lake, "deposit").select("id", "amount", "tx_status").collect()
    assert [tuple(r) for r in rows] == [(7, 6.5, "complete")]


def test_answers_come_from_the_lake(lake):
    found = {}
    for r in reports.answers_from_lake(lake, day="2024-01-15", start="2024-02-01", end="2024-02-28").collect():
        found.setdefault(r.question, []).append((r.user_id, r.jurisdiction, r.date, r.value))
    assert found["active_users_on_day"] == [(None, None, None, 1)]
    assert found["users_without_deposit"] == [('b "ob", jr', None, None, None)]
    assert sorted(found["latest_level_per_jurisdiction"]) == [("ann", "north", None, 2), ("ann", "south", None, 1)]
    assert sorted(found["logins_between"]) == [("ann", None, None, 1), ('b "ob", jr', None, None, 1)]
    assert found["deposit_currencies_from_stats"] == [(None, None, None, 1)]
    assert "frequent_deposit_days" not in found


def test_exported_tables_read_back(spark, lake, tmp_path):
    for name, schema in jobs.export_csv(lake, str(tmp_path / "out")).items():
        stored = jobs.read_curated(lake, name).select(*schema.fieldNames())
        back = read_csv(spark, str(tmp_path / "out" / name), schema)
        assert sorted(map(repr, back.collect())) == sorted(map(repr, stored.collect()))
        assert stored.count()


def test_text_survives_csv(spark, tmp_path):
    texts = [" a ", "", None, 'x"y\\', "1,\n2", "007"]
    odd = spark.createDataFrame([(text, i) for i, text in enumerate(texts)], "user_id string, level long")
    write_csv(odd, str(tmp_path / "odd"))
    back = read_csv(spark, str(tmp_path / "odd"), odd.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, odd.collect()))


def test_flat_transactions(lake):
    tables = {name: jobs.read_curated(lake, name) for name in jobs.CURATED_ORDER}
    flat = models.flat_transactions(tables["deposit"], tables["withdrawal"], tables["user_level"], tables["dim_user"])
    rows = sorted(tuple(r) for r in flat.select("kind", "id", "jurisdiction", "level", "interface").collect())
    assert rows == [("deposit", 7, "north", 2, None), ("withdrawal", 7, "north", 2, "web"), ("withdrawal", 7, "south", 1, "web")]
    assert flat.where(F.col("last_login") != dt.datetime(2024, 2, 3, 9, 30)).count() == 0


def test_monthly_retention(spark):
    rows = [("a", "2024-01-05"), ("a", "2024-01-09"), ("a", "2024-03-01"), ("b", "2024-01-31"), ("c", "2024-03-02")]
    snapshot = spark.createDataFrame(rows, "user_id string, date string").withColumn("date", F.col("date").cast("date"))
    got = {(r[0].month, r[1].month): (r[2], r[3]) for r in analytics.monthly_retention(snapshot).collect()}
    assert got == {(1, 1): (2, 1.0), (1, 3): (1, 0.5), (3, 3): (1, 1.0)}


def test_only_feeds_in_use_are_opened(spark, tmp_path):
    (tmp_path / "level_feed.csv").write_text(FEEDS["level_feed"])
    feeds = read_feeds(spark, str(tmp_path), "csv")
    assert feeds["level_feed"].count() == 2
    with pytest.raises(FileNotFoundError):
        feeds["login_feed"]
