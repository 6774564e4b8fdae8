"""Custom operators against brute-force Python on small made-up inputs,
including ties, repeats, nulls and gaps."""

import datetime as dt
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from pricescope.operators.asof import nearest_price, prior_price
from pricescope.operators.quantiles import pooled_median
from pricescope.operators.ranking import global_rank

BASE = dt.date(2024, 1, 1)


def test_pooled_median_matches_exact(spark):
    rng = random.Random(7)
    rows = []
    for g in range(12):
        n = rng.choice([1, 2, 3, 10, 101, 400])
        for _ in range(n):
            v = rng.choice([rng.random(), 0.5, 0.5, float(rng.randint(0, 3))])
            rows.append((g % 3, g, v if rng.random() > 0.1 else None))
    rows.append((0, 99, None))
    df = spark.createDataFrame(rows, "a int, b int, v double")
    got = {(r["a"], r["b"]): r["v_med"] for r in
           pooled_median(df, ["a", "b"], ["v"], suffix="_med").collect()}
    expect = {}
    for a, b, v in rows:
        expect.setdefault((a, b), [])
        if v is not None:
            expect[(a, b)].append(v)
    for key, vals in expect.items():
        if not vals:
            assert got.get(key) is None
        else:
            assert math.isclose(got[key], statistics.median(vals), rel_tol=1e-12)


def test_pooled_median_beyond_sketch_accuracy(spark):
    rng = random.Random(13)
    rows = []
    for g, n in enumerate([60000, 45001, 30000]):
        for _ in range(n):
            kind = rng.random()
            v = 1.0 if kind < 0.3 else (rng.random() if kind < 0.9 else float(rng.randint(0, 5)))
            rows.append((g, v))
    df = spark.createDataFrame(rows, "g int, v double").repartition(8)
    got = {r["g"]: (r["v"], r["v_n"]) for r in
           pooled_median(df, ["g"], ["v"], count_suffix="_n").collect()}
    for g in range(3):
        vals = [v for k, v in rows if k == g]
        assert got[g][1] == len(vals)
        assert math.isclose(got[g][0], statistics.median(vals), rel_tol=1e-12)


def test_global_rank_is_a_total_order(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["x", "y"]), rng.choice([None, 1.0, 2.0, rng.random()]))
            for i in range(500)]
    df = spark.createDataFrame(rows, "id int, grp string, v double").repartition(7)
    got = {r["id"]: r["rank"] for r in global_rank(
        df, [F.desc_nulls_last("v"), F.asc("id")], within=["grp"]).collect()}
    for grp in ("x", "y"):
        members = [r for r in rows if r[1] == grp]
        members.sort(key=lambda r: (r[2] is None, -(r[2] or 0), r[0]))
        assert [got[r[0]] for r in members] == list(range(1, len(members) + 1))


def _daily(spark, rows):
    return spark.createDataFrame(rows, "item_id bigint, obs_date date, price double")


def test_nearest_price_brute_force(spark):
    rng = random.Random(11)
    daily = [(i, BASE + dt.timedelta(days=d), rng.choice([None, float(d)]))
             for i in range(3) for d in range(40) if rng.random() < 0.4]
    points = [(i, k, BASE + dt.timedelta(days=rng.randint(-3, 43))) for i in range(4)
              for k in range(15)]
    pts = spark.createDataFrame(points, "item_id bigint, k int, target_date date")
    got = {(r["item_id"], r["k"]): (r["matched_date"], r["distance_days"]) for r in
           nearest_price(pts, _daily(spark, daily), ["item_id", "k"], 2).collect()}
    for item, k, t in points:
        cands = sorted(((abs((d - t).days), (d - t).days, d) for i, d, _ in daily
                        if i == item and abs((d - t).days) <= 2))
        want = (cands[0][2], cands[0][1]) if cands else (None, None)
        assert got[(item, k)] == want


def test_prior_price_brute_force(spark):
    rng = random.Random(5)
    daily = [(i, BASE + dt.timedelta(days=d), float(d)) for i in range(3) for d in range(30)
             if rng.random() < 0.3]
    probes = [(i, r, BASE + dt.timedelta(days=rng.randint(0, 33))) for i in range(4)
              for r in range(6)]
    pr = spark.createDataFrame(probes, "item_id bigint, run_id int, first_target date")
    got = {(r["item_id"], r["run_id"]): r["anchor_date"] for r in
           prior_price(pr, _daily(spark, daily), "first_target", ["run_id"]).collect()}
    for item, run, t in probes:
        before = [d for i, d, _ in daily if i == item and d < t]
        assert got[(item, run)] == (max(before) if before else None)


def _sampen(xs, m=2, rf=0.2):
    n = len(xs)
    if n < 2:
        return 0, 0, None
    r = rf * statistics.stdev(xs)
    t = n - m
    b = a = 0
    for i in range(t):
        for j in range(i + 1, t):
            if all(abs(xs[i + k] - xs[j + k]) <= r for k in range(m)):
                b += 1
                if abs(xs[i + m] - xs[j + m]) <= r:
                    a += 1
    return b, a, (-math.log(a / b) if a and b else None)
