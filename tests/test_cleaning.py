"""Cleaning rules on hand-built feed lines, including odd ones (nulls, repeats, junk)."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlake.functions import event_day, iso_wall_clock, iso_whole_seconds
from ledgerlake.operators import cleaning
from ledgerlake.specs import DEPOSITS, EVENTS, LEVELS

TS = dt.datetime


# Feed lines in these tests are made up, including the deliberately broken values.


def deposit_lines(spark, rows):
    """rows: (id, event_timestamp, user_id, amount, currency, tx_status, landed_at)."""
    return spark.createDataFrame(rows, DEPOSITS.raw_schema)


def test_iso_forms_offsets_and_bad_timestamps(spark):
    texts = ["2023-01-01 23:30:00.987-06:00", "2023-01-01T23:30:00Z", "2023-01-01 23:30:00+05:30",
             "31/12/2023 10:00", "2023-02-30 10:00:00", "not-a-date", "", None, "2022-03-13 02:30:00"]
    lines = spark.createDataFrame([("1", t, "u", "login", TS(2024, 1, 1)) for t in texts], EVENTS.raw_schema)
    got = [r.event_timestamp for r in cleaning.normalize_timestamps(lines, EVENTS).collect()]
    assert got == [TS(2023, 1, 1, 23, 30)] * 3 + [None] * 5 + [TS(2022, 3, 13, 2, 30)]


def test_times_are_read_with_one_match(spark):
    texts = ["2023-01-01T23:30:00.9876543-06:00", "2023-01-01 23:30:00.", "2023-01-01 23:30:00.5\n", "2023-01-01 24:30:00", "2023-01-01 23:30:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [tuple(r) for r in df.select(iso_wall_clock("t"), iso_whole_seconds("t")).collect()]
    whole = TS(2023, 1, 1, 23, 30)
    assert got == [(TS(2023, 1, 1, 23, 30, 0, 987654), whole), (None, None), (None, None), (None, None), (whole, whole)]
    assert "regexp_extract" not in str(iso_whole_seconds("t"))


def test_invalid_last_line_removes_the_key(spark):
    # a valid line, then a later line with the same id and a bad amount
    lines = deposit_lines(spark, [
        ("1", "2023-01-01 09:00:00", "u", "10.00", "usd", "pending", TS(2023, 1, 1, 9)),
        ("1", "2023-01-01 10:00:00", "u", "oops", "usd", "completed", TS(2023, 1, 1, 10)),
        ("2", "2023-01-01 10:00:00", "u", "5.00", "usd", "completed", TS(2023, 1, 1, 10)),
    ])
    assert [r.id for r in cleaning.clean_feed(lines, DEPOSITS).collect()] == [2]


def test_later_landing_wins_even_with_earlier_time(spark):
    lines = deposit_lines(spark, [
        ("1", "2023-01-01 12:00:00", "u", "10.00", "usd", "pending", TS(2023, 1, 1, 12)),
        ("1", "2023-01-01 08:00:00", "u", "11.00", "usd", "completed", TS(2023, 1, 2, 1)),
    ])
    rows = cleaning.clean_feed(lines, DEPOSITS).collect()
    assert [(r.amount, r.tx_status) for r in rows] == [(11.0, "completed")]


def test_same_id_on_two_days_stays_on_both(spark):
    lines = deposit_lines(spark, [
        ("1", "2023-01-01 23:00:00", "u", "10.00", "usd", "pending", TS(2023, 1, 1, 23)),
        ("1", "2023-01-02 01:00:00", "u", "10.00", "usd", "completed", TS(2023, 1, 2, 1)),
    ])
    assert cleaning.clean_feed(lines, DEPOSITS).count() == 2


def test_missing_amount_kept_missing_currency_dropped_and_text_kept(spark):
    lines = deposit_lines(spark, [
        ("1", "2023-01-01 10:00:00", "u", None, "usd", "completed", TS(2023, 1, 1)),
        ("2", "2023-01-01 10:00:00", "u", "NaN", "usd", "failed", TS(2023, 1, 1)),
        ("3", "2023-01-01 10:00:00", "u", "1.5", None, "completed", TS(2023, 1, 1)),
        ("4", "2023-01-01 10:00:00", "u", "1,234.5", "usd", "completed", TS(2023, 1, 1)),
        ("5", "2023-01-01 10:00:00", " U ", "-3e2", "usd", "completed", TS(2023, 1, 1)),
        ("12.0", "2023-01-01 10:00:00", "u", "1", "usd", "completed", TS(2023, 1, 1)),
        ("#7", "2023-01-01 10:00:00", "u", "1", "usd", "completed", TS(2023, 1, 1)),
        ("", "2023-01-01 10:00:00", "u", "1", "usd", "completed", TS(2023, 1, 1)),
    ])
    got = {r.id: (r.user_id, r.amount) for r in cleaning.clean_feed(lines, DEPOSITS).collect()}
    assert got == {1: ("u", None), 2: ("u", None), 5: (" U ", -300.0)}


def test_exact_repeats_count_once_and_rejections_add_up(spark):
    line = ("9", "2023-01-03T10:00:00.123456", "u", "1.00", "btc", "completed", TS(2023, 1, 3, 10))
    lines = deposit_lines(spark, [line, line, line,
                                  ("8", "bad", "u", "1", "usd", "completed", TS(2023, 1, 3)),
                                  (None, "2023-01-03 10:00:00", "u", "1", "usd", "completed", TS(2023, 1, 3)),
                                  ("10", "2023-01-03 10:00:00", "u", "x", "usd", "completed", TS(2023, 1, 3))])
    lines = lines.withColumn("_line", F.monotonically_increasing_id())
    kept = cleaning.clean_feed(lines, DEPOSITS)
    assert [r.id for r in kept.collect()] == [9]
    reasons = sorted(r.reason for r in cleaning.rejected_lines(lines, DEPOSITS, "deposit_feed").collect())
    assert reasons == ["bad_timestamp", "bad_type", "empty_key", "superseded", "superseded"]
    report = cleaning.cleaning_report(lines, DEPOSITS, "deposit_feed").collect()
    assert [(r.raw_lines, r.after_dedup, r.after_keys, r.kept) for r in report] == [(5, 3, 2, 1)]


def test_level_conflict_later_landing_wins_and_bad_levels_dropped(spark):
    rows = [("a", "MX", "1", "2023-01-01 10:00:00", TS(2023, 1, 1, 10)),
            ("a", "MX", "2", "2023-01-01 10:00:00", TS(2023, 1, 1, 11)),
            ("a", "mx", "2.0", "2023-01-01 10:00:00", TS(2023, 1, 1, 11)),
            ("b", "BR", "gold", "2023-01-01 10:00:00", TS(2023, 1, 1, 11)),
            ("c", None, "1", "2023-01-01 10:00:00", TS(2023, 1, 1, 11))]
    lines = spark.createDataFrame(rows, LEVELS.raw_schema)
    got = [(r.user_id, r.jurisdiction, r.level) for r in cleaning.clean_feed(lines, LEVELS).collect()]
    assert got == [("a", "MX", 2)]
    assert cleaning.drop_empty_keys(lines, LEVELS).count() == 4


def test_user_list_keeps_exact_text(spark):
    users = spark.createDataFrame([("abc",), (" abc",), ("abc",), ("",), (None,), ("0000000657",)], "user_id string")
    got = sorted(r.user_id for r in cleaning.clean_user_list(users).collect())
    assert got == [" abc", "0000000657", "abc"]
    rep = cleaning.user_list_report(users).collect()[0]
    assert (rep.raw_lines, rep.after_dedup, rep.after_keys, rep.kept) == (6, 5, 3, 3)


def test_rejected_plus_kept_equals_lines_on_sample(spark, data_dir):
    import os

    from ledgerlake.sources import feeds as feed_io
    from ledgerlake.specs import TIMESTAMPED_FEEDS

    folder = os.path.join(data_dir, "sf0.001")
    for spec in TIMESTAMPED_FEEDS:
        lines = feed_io.with_line_id(feed_io.read_feed(spark, feed_io.feed_path(folder, spec.landing), spec))
        kept = cleaning.clean_feed(lines, spec).count()
        rejected = cleaning.rejected_lines(lines, spec, spec.landing).count()
        assert kept + rejected == lines.count(), spec.landing


def test_settlement_latency_against_brute_force(spark):
    from ledgerlake.operators.diagnostics import settlement_latency

    rows = [
        ("1", "2023-01-01 10:00:00", "u", "5.00", "usd", "pending", TS(2023, 1, 1, 10)),
        ("1", "2023-01-01 10:30:00", "u", "5.00", "usd", "completed", TS(2023, 1, 1, 10, 31)),
        ("2", "2023-01-01 23:00:00", "u", "1.0", "btc", "pending", TS(2023, 1, 1, 23)),
        ("2", "2023-01-02 01:00:00", "u", "1.0", "btc", "failed", TS(2023, 1, 2, 1)),
        ("3", "2023-01-02 09:00:00", "u", "1.0", "btc", "pending", TS(2023, 1, 2, 9)),
        ("3", "2023-01-02 09:10:00", "u", "1.0", "btc", "failed", TS(2023, 1, 2, 9, 10)),
        ("4", "2023-01-02 09:00:00", "u", "1.0", "btc", "completed", TS(2023, 1, 2, 9)),
        ("5", "2023-01-02 09:00:00", "u", "1.0", "btc", "pending", TS(2023, 1, 2, 9)),
        ("6", "2023-01-02 09:00:00", "u", "1.0", "btc", "pending", TS(2023, 1, 2, 9)),
        ("6", "2023-01-01 08:00:00", "u", "1.0", "btc", "completed", TS(2023, 1, 2, 10)),  # dated too early
        ("5", "not-a-date", "u", "1.0", "btc", "completed", TS(2023, 1, 2, 10)),
    ]
    lines = deposit_lines(spark, rows)
    got = {(str(r.date), r.currency, r.final_status): (r.settled, r.avg_latency_seconds, r.max_latency_seconds)
           for r in settlement_latency(lines, DEPOSITS).collect()}
    # brute force over the valid lines
    pend, fin = {}, {}
    for i, ts, _, _, cur, status, landed in rows:
        if ts == "not-a-date":
            continue
        t = dt.datetime.fromisoformat(ts)
        if status == "pending":
            pend[i] = min(pend.get(i, t), t)
        elif landed >= fin.get(i, (TS.min,))[0]:
            fin[i] = (landed, t, status, cur)
    expected = {}
    for i in pend.keys() & fin.keys():
        _, t, status, cur = fin[i]
        if t < pend[i]:
            continue
        key = (str(t.date()), cur, status)
        expected.setdefault(key, []).append((t - pend[i]).total_seconds())
    expected = {k: (len(v), sum(v) / len(v), max(v)) for k, v in expected.items()}
    assert got == expected


def test_stored_marks_name_the_lines_that_keep_last_drops(spark, monkeypatch):
    # Made-up lines: copies, equal landing times, missing keys, an unreadable time; days dealt to several tasks.
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", 3)
    rows = [(None if i % 11 == 0 else str(i % 7), "soon" if i == 5 else f"2031-01-0{1 + i % 2} 08:00:0{i % 3}", "u", str(i), "usd",
             "completed", TS(2031, 1, 9, 0, i % 4)) for i in range(40)]
    lines = spark.createDataFrame(rows, DEPOSITS.raw_schema).withColumn("_line", F.monotonically_increasing_id()).cache()
    marked = cleaning.mark_superseded(lines.withColumn("batch_date", event_day("event_timestamp")), DEPOSITS)
    assert marked.count() == 40
    kept = lambda df: sorted(map(tuple, cleaning.clean_feed(df, DEPOSITS).collect()))
    assert kept(marked.where("batch_date is not null")) == kept(lines)


def test_lines_are_shuffled_once_on_their_way_to_the_trusted_layer(spark, capsys):
    lines = deposit_lines(spark, [("1", "2031-01-01 08:00:00", "u", "1", "usd", "completed", None)]).withColumn("_line", F.lit(1))
    lines = lines.withColumn("batch_date", event_day("event_timestamp"))
    cleaning.mark_superseded(lines, DEPOSITS).explain()
    plan = capsys.readouterr().out
    # One exchange deals the lines; the other one counts those of each day.
    assert plan.count("REPARTITION_BY_COL") == 1 and plan.count("Exchange hashpartitioning") == 2
    cleaning.clean_feed(lines.withColumn(cleaning.SUPERSEDED, F.col("id") == "2"), DEPOSITS).explain()
    assert "Exchange" not in capsys.readouterr().out
