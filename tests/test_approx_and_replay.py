"""Sketch statistics against exact answers, and bulk loading against day-by-day loading."""

import math
import os
import uuid

from pyspark.sql import functions as F

from ledgerlake.plans import jobs, reports
from ledgerlake.sources.lake import Lake


def test_amount_quantiles_within_rank_tolerance(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = {r.currency: r for r in reports.approx_deposit_amount_quantiles(spark, folder).collect()}
    fact = reports.Sources(spark, folder).fact(reports.DEPOSITS).where(F.col("amount").isNotNull())
    amounts = {}
    for r in fact.select("currency", "amount").collect():
        amounts.setdefault(r.currency, []).append(r.amount)
    assert set(got) == set(amounts)
    for cur, values in amounts.items():
        values.sort()
        n = len(values)
        assert got[cur].n_amounts == n
        tol = max(1, math.ceil(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            v = getattr(got[cur], col)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_approx_distinct_counts_close_to_exact(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    key = ["date", "currency", "level", "jurisdiction"]
    exact = {tuple(r[k] for k in key): r for r in reports.daily_stats(spark, folder).collect()}
    approx = {tuple(r[k] for k in key): r for r in
              reports.approx_distinct_users_by_segment(spark, folder).collect()}
    assert set(exact) == set(approx)
    for k, e in exact.items():
        a = approx[k]
        assert math.isclose(a.total_deposit_amount, e.total_deposit_amount, rel_tol=1e-9, abs_tol=1e-6)
        for col in ("total_active_users", "total_distinct_deposit_users", "total_distinct_withdrawal_users"):
            ev, av = e[col], a[col]
            assert (ev == 0) == (av == 0)
            assert abs(av - ev) <= max(0.1 * ev, 2)


def test_bulk_load_equals_day_by_day(spark, data_dir):
    feeds = reports.Sources(spark, os.path.join(data_dir, "sf0.001")).feeds
    days = ("2023-12-29", "2023-12-31")
    lakes = []
    for mode in ("bulk", "daily"):
        lk = Lake(spark, jobs.work_root(spark, f"{mode}-{uuid.uuid4().hex[:6]}"))
        jobs.ingest(lk, feeds)
        jobs.clean(lk)
        if mode == "bulk":
            jobs.load(lk, *days)
        else:
            jobs.replay_daily_loads(lk, *days)
        lakes.append(lk)
    for name in jobs.CURATED_ORDER:
        a, b = (jobs.read_curated(lk, name) for lk in lakes)
        assert a.count() == b.count(), name
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    # a rerun changes nothing
    before = jobs.read_curated(lakes[0], "daily_stats").collect()
    jobs.load(lakes[0], *days)
    assert sorted(map(tuple, jobs.read_curated(lakes[0], "daily_stats").collect())) == sorted(map(tuple, before))
