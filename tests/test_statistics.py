"""Ranks, ROC, Kendall tau, histograms and densities against direct computations."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortmatch.operators import evaluate as ev
from cohortmatch.operators import kendall as kd
from cohortmatch.operators import ranks


def test_min_rank_ties_and_nulls(spark):
    df = spark.createDataFrame([(1, 1, .1), (1, 2, .4), (1, 3, .4), (1, 4, .8), (1, 5, None),
                                (2, 6, .3)], "g int, id int, v double")
    got = {r.id: r.rank for r in ranks.min_rank(df, ["g"], "v").collect()}
    assert got == {1: 1, 2: 2, 3: 2, 4: 4, 6: 1}


def test_prefix_sums_many_buckets(spark):
    rng = random.Random(3)
    vals = [(g, float(rng.randint(0, 300))) for g in range(3) for _ in range(400)]
    df = spark.createDataFrame(vals, "g int, v double")
    counts = df.groupBy("g", "v").count()
    got = {(r.g, r.v): r.before_count for r in
           ranks.prefix_sums(counts, ["g"], "v", ["count"], buckets=16).collect()}
    for (g, v), before in got.items():
        assert before == sum(1 for gg, vv in vals if gg == g and vv < v)


def test_roc_curve_and_auc(spark):
    rows = [(1, .1, 0), (1, .4, 0), (1, .4, 0), (1, .4, 1), (1, .45, 1), (1, .8, 1)]
    df = spark.createDataFrame(rows, "run_id int, pscore double, label int")
    pts = sorted((r.point_index, r.fpr, r.tpr) for r in ev.roc_curve(df).collect())
    assert [(round(f, 6), round(t, 6)) for _, f, t in pts] == [
        (0, 0), (0, round(1 / 3, 6)), (0, round(2 / 3, 6)), (round(2 / 3, 6), 1), (1, 1)]
    auc = ev.roc_auc(df).collect()[0].auc
    assert abs(auc - 8 / 9) < 1e-12
    hard = ev.roc_auc_hard(df).collect()[0].auc_hard
    assert abs(hard - 2 / 3) < 1e-12
    approx = ev.approx_roc_auc(df).collect()[0].auc
    assert abs(approx - 8 / 9) < 0.002


def brute_tau(x, y):
    c = d = n1 = n2 = 0
    for i, j in itertools.combinations(range(len(x)), 2):
        sx, sy = np.sign(x[i] - x[j]), np.sign(y[i] - y[j])
        c += sx * sy > 0
        d += sx * sy < 0
        n1 += sx == 0
        n2 += sy == 0
    return c, d, n1, n2


def test_kendall_small_case(spark):
    x, y = [1, 2, 2, 3, 4, 4], [1, 3, 2, 2, 5, 4]
    df = spark.createDataFrame([("a", 1, float(a), float(b)) for a, b in zip(x, y)],
                               "study string, yr int, x double, y double")
    r = kd.kendall_tau(df, ["study", "yr"], "x", "y").collect()[0]
    assert (r.concordant, r.discordant) == (11, 1)
    assert abs(r.tau_b - 0.741249) < 1e-6
    assert abs(r.p_value - 0.047525) < 1e-6


def test_kendall_matches_brute_force_with_heavy_ties(spark):
    rng = random.Random(11)
    rows = []
    for g in range(3):
        for _ in range(150):
            a = rng.randint(0, 20)
            rows.append(("s", g, float(a), float(a // 3 + rng.randint(0, 4))))
    df = spark.createDataFrame(rows, "study string, yr int, x double, y double")
    got = {r.yr: r for r in kd.kendall_tau(df, ["study", "yr"], "x", "y", buckets=8).collect()}
    for g in range(3):
        xs = [r[2] for r in rows if r[1] == g]
        ys = [r[3] for r in rows if r[1] == g]
        c, d, n1, n2 = brute_tau(xs, ys)
        n0 = len(xs) * (len(xs) - 1) / 2
        assert (got[g].concordant, got[g].discordant) == (c, d)
        assert abs(got[g].tau_b - (c - d) / math.sqrt((n0 - n1) * (n0 - n2))) < 1e-12


def test_kendall_cuts_large_buckets_again(spark):
    """Most points share their greatest x, so one round of cutting isn't enough."""
    rng = random.Random(8)
    x = [9.0 if rng.random() < 0.6 else rng.randint(0, 8) / 1.0 for _ in range(300)]
    y = [rng.random() for _ in x]
    df = spark.createDataFrame(list(zip(x, y)), "x double, y double").withColumn("g", F.lit(1))
    got = kd.kendall_tau(df, ["g"], "x", "y", buckets=4, task_points=50).first()
    assert (got.concordant, got.discordant) == brute_tau(x, y)[:2]


def test_kendall_constant_is_null(spark):
    df = spark.createDataFrame([("a", 1, 1.0, float(i)) for i in range(5)],
                               "study string, yr int, x double, y double")
    r = kd.kendall_tau(df, ["study", "yr"], "x", "y").collect()[0]
    assert r.tau_b is None and r.p_value is None


def test_weighted_inversions_brute_force():
    rng = np.random.default_rng(5)
    for _ in range(50):
        n = rng.integers(1, 40)
        a, b, w = rng.integers(0, 6, n), rng.integers(0, 6, n), rng.integers(1, 4, n)
        expect = sum(w[i] * w[j] for i in range(n) for j in range(n) if a[i] < a[j] and b[i] > b[j])
        assert kd.weighted_inversions(a, b, w) == expect


def test_histogram_bins(spark):
    df = spark.createDataFrame([(1, v) for v in (0.0, 1.0, 10.0, 19.0, 20.0)] + [(2, 5.0)],
                               "run_id int, pscore double")
    got = {(r.run_id, r.bin): r.n for r in ev.histogram(df).collect()}
    assert got[(1, 0)] == 1 and got[(1, 1)] == 1 and got[(1, 10)] == 1 and got[(1, 19)] == 2
    assert sum(v for (run, _), v in got.items() if run == 1) == 5
    assert len([k for k in got if k[0] == 2]) == 20 and sum(
        v for (run, _), v in got.items() if run == 2) == 1


def test_density_matches_direct_sum(spark):
    rng = random.Random(2)
    vals = [rng.random() for _ in range(300)]
    df = spark.createDataFrame([(1, v) for v in vals], "run_id int, pscore double")
    got = sorted((r.point_index, r.x, r.density) for r in ev.kernel_density(df).collect())
    n = len(vals)
    h = float(np.std(vals, ddof=1)) * n ** -0.2
    assert len(got) == 200
    for i, x, dens in got[::37]:
        direct = sum(math.exp(-0.5 * ((x - s) / h) ** 2) for s in vals) / (n * h * math.sqrt(2 * math.pi))
        assert dens == pytest.approx(direct, rel=1e-9)


def test_approximate_tau_uses_all_rows_within_its_error(spark):
    rng = np.random.default_rng(5)
    x = rng.random(4000).round(3)
    y = (x + rng.normal(0, 0.3, 4000)).round(2)
    df = spark.createDataFrame([("ZK", 2020, float(a), float(b)) for a, b in zip(x, y)],
                               "study string, yr int, x double, y double")
    exact = kd.kendall_tau(df, ["study", "yr"], "x", "y").first()
    got = kd.approx_kendall_tau(df, ["study", "yr"], "x", "y", buckets=256).first()
    assert got.n == 4000 and abs(got.tau_b - exact.tau_b) < 0.01
    same = kd.approx_kendall_tau(df.withColumn("x", df.x * 0), ["study", "yr"], "x", "y").first()
    assert same.n == 4000 and same.tau_b is None
