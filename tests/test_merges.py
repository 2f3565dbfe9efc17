"""Merges compared with the same rules written over Python dictionaries, on random rows."""

import datetime as dt
import random

import pytest

from ledgerlake.operators import merges
from ledgerlake.specs import (
    DAILY_STATS_SCHEMA,
    DIM_USER_SCHEMA,
    FACT_DEPOSIT_SCHEMA,
    FACT_USER_LEVEL_SCHEMA,
    FACT_WITHDRAWAL_SCHEMA,
    SNAPSHOT_SCHEMA,
)

FIRST = dt.date(2031, 5, 10)


def day(n):
    return FIRST + dt.timedelta(days=n)


def moment(n):
    return dt.datetime.combine(day(n), dt.time(7, 45))


@pytest.mark.parametrize("seed", range(3))
def test_merge_dim_user_keeps_the_newest_login(spark, seed):
    rng = random.Random(seed)
    draw = lambda: {f"acct-{i}": rng.choice([None, moment(rng.randrange(9))]) for i in rng.sample(range(12), 8)}
    stored, new = draw(), draw()
    got = merges.merge_dim_user(*(spark.createDataFrame(list(x.items()), DIM_USER_SCHEMA) for x in (stored, new)))
    newest = lambda a, b: max((x for x in (a, b) if x), default=None)
    assert dict(map(tuple, got.collect())) == {u: newest(stored.get(u), new.get(u)) for u in stored | new}


@pytest.mark.parametrize("schema", [FACT_DEPOSIT_SCHEMA, FACT_WITHDRAWAL_SCHEMA])
@pytest.mark.parametrize("seed", range(3))
def test_merge_fact_by_id_replaces_load_day_and_moved_ids(spark, schema, seed):
    rng = random.Random(seed)
    loaded = day(4)

    def table(rows):
        middle = ["mobile"] if schema is FACT_WITHDRAWAL_SCHEMA else []
        return spark.createDataFrame([(d, i, moment(0), "acct", amount, *middle, "eth", "failed")
                                      for i, (d, amount) in rows.items()], schema)
    stored = {i: (day(rng.randrange(8)), 1.5) for i in rng.sample(range(500, 520), 12)}
    new = {i: (loaded, 2.5) for i in rng.sample(range(500, 520), 6)}
    got = merges.merge_fact_by_id(table(stored), table(new), loaded, loaded).collect()
    expected = {i: v for i, v in stored.items() if v[0] != loaded and i not in new} | new
    assert sorted((r.id, r.batch_date, r.amount) for r in got) == sorted((i, *v) for i, v in expected.items())


def test_replace_days_swaps_whole_days(spark):
    rows = lambda pairs: spark.createDataFrame([(u, d, 0, 2, 1, False) for u, d in pairs], SNAPSHOT_SCHEMA)
    stored = [("k", day(0)), ("m", day(1)), ("n", day(1))]
    got = merges.replace_days(rows(stored), rows([("p", day(1))]), "date", day(1), day(1)).collect()
    assert sorted((r.user_id, r.date) for r in got) == [("k", day(0)), ("p", day(1))]
    emptied = merges.replace_days(rows(stored), rows([]), "date", day(1), day(1)).collect()
    assert [(r.user_id, r.date) for r in emptied] == [("k", day(0))]


def test_latest_per_id_keeps_the_latest_day(spark):
    rows = [(day(d), i, moment(d), "acct", float(d), "xrp", "completed") for i, d in [(71, 2), (71, 5), (72, 3), (71, 1)]]
    got = merges.latest_per_id(spark.createDataFrame(rows, FACT_DEPOSIT_SCHEMA)).collect()
    assert sorted((r.id, r.batch_date) for r in got) == [(71, day(5)), (72, day(3))]


def test_merged_levels_are_not_deduplicated(spark):
    rows = lambda found: spark.createDataFrame([(day(d), u, "PE", level, moment(d)) for d, u, level in found], FACT_USER_LEVEL_SCHEMA)
    stored, new = [(2, "k", 1), (3, "k", 2)], [(3, "k", 4), (3, "k", 4), (3, "m", 0)]
    got = merges.replace_days(rows(stored), rows(new), "batch_date", day(3), day(3)).collect()
    assert sorted((r.batch_date, r.user_id, r.level) for r in got) == [(day(d), u, n) for d, u, n in [(2, "k", 1), *new]]


def test_merged_daily_stats_replace_one_day(spark):
    rows = lambda found: spark.createDataFrame([(day(d), c, 3, "CL", n, 1, 2, 0.5, 9.25) for d, c, n in found], DAILY_STATS_SCHEMA)
    got = merges.replace_days(rows([(0, "brl", 4), (1, "brl", 5), (1, "btc", 6)]), rows([(1, "ars", 8)]), "date", day(1), day(1))
    assert sorted((r.date, r.currency, r.total_active_users) for r in got.collect()) == [(day(0), "brl", 4), (day(1), "ars", 8)]
