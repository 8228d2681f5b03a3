"""Distributed quantiles, ranks and tests against brute-force versions on small built inputs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareline.functions.special import chi2_survival, f_survival
from fareline.operators import stats


def _mid_ranks(values):
    order = sorted(values)
    first = {}
    count = {}
    for i, v in enumerate(order):
        first.setdefault(v, i)
        count[v] = count.get(v, 0) + 1
    return [first[v] + (count[v] + 1) / 2 for v in values]


def brute_kruskal(groups: dict):
    values = [v for vs in groups.values() for v in vs]
    ranks = _mid_ranks(values)
    n = len(values)
    pos = 0
    h = 0.0
    for vs in groups.values():
        r = sum(ranks[pos:pos + len(vs)])
        pos += len(vs)
        h += r * r / len(vs)
    h = 12 / (n * (n + 1)) * h - 3 * (n + 1)
    ties = {}
    for v in values:
        ties[v] = ties.get(v, 0) + 1
    c = 1 - sum(t ** 3 - t for t in ties.values()) / (n ** 3 - n)
    return h / c if c > 0 and len(groups) > 1 else None


@pytest.mark.parametrize("buckets", [1, 3, 16, None])
def test_cumulative_below_matches_sorted_counts(spark, buckets):
    rng = np.random.default_rng(3)
    vals = rng.integers(-20, 40, size=500).astype(float).tolist() + [7.0] * 200
    df = spark.createDataFrame([(k % 3, v) for k, v in enumerate(vals)], "k int, value double")
    hist = df.groupBy("k", "value").agg(F.count(F.lit(1)).alias("t"))
    got = {(r.k, r.value): r.below for r in stats.cumulative_below(hist, ["k"], "value", "t", buckets).collect()}
    for (k, v), below in got.items():
        expect = sum(1 for j, x in enumerate(vals) if j % 3 == k and x < v)
        assert below == expect


@pytest.mark.parametrize("buckets", [1, 5, None])
def test_exact_quantiles_match_numpy(spark, buckets):
    rng = np.random.default_rng(7)
    rows = [(k, float(v)) for k in range(3) for v in rng.normal(10 * k, 5, size=101 + 50 * k).round(1)]
    rows += [(9, 4.0)]  # a key with one value
    rows += [(2, None)]  # NULL values are skipped
    df = spark.createDataFrame(rows, "k int, value double")
    probs = {"a": 0.25, "b": 0.5, "c": 0.98}
    got = {r.k: r for r in stats.exact_quantiles(df, ["k"], "value", probs, buckets).collect()}
    for k in (0, 1, 2, 9):
        xs = np.array([v for kk, v in rows if kk == k and v is not None])
        for name, q in probs.items():
            assert math.isclose(got[k][name], float(np.quantile(xs, q, method="linear")), rel_tol=1e-12, abs_tol=1e-12)


def test_kruskal_matches_brute_force_with_ties(spark):
    groups = {"a": [1, 2, 2, 3, 3, 3, 10], "b": [2, 3, 4, 4, 4], "c": [0, 0, 1, 9, 9, 9, 9, 9]}
    rows = [("x", g, float(v)) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "key string, g string, v double")
    out = stats.kruskal_wallis(df, ["key"], "g", "v", buckets=3).collect()[0]
    assert out.n == sum(len(v) for v in groups.values())
    assert math.isclose(out.h, brute_kruskal(groups), rel_tol=1e-12)
    assert math.isclose(out.p_value, chi2_survival(out.h, 2), rel_tol=1e-12)
    assert out.significant == (out.p_value < 0.05)


def test_kruskal_degenerate_cases_give_null(spark):
    rows = [("one_group", "a", 1.0), ("one_group", "a", 2.0),
            ("all_equal", "a", 5.0), ("all_equal", "b", 5.0), ("all_equal", "b", 5.0)]
    df = spark.createDataFrame(rows, "key string, g string, v double")
    out = {r.key: r for r in stats.kruskal_wallis(df, ["key"], "g", "v").collect()}
    for key in ("one_group", "all_equal"):
        assert out[key].h is None and out[key].p_value is None and out[key].significant is None


def test_anova_matches_numpy(spark):
    groups = {"a": [3.0, 4.0, 5.0, 4.5], "b": [6.0, 7.5, 8.0], "c": [1.0, 2.0, 2.5, 3.0, 1.5]}
    rows = [("x", g, v) for g, vs in groups.items() for v in vs] + [("flat", "a", 1.0), ("flat", "b", 1.0)]
    df = spark.createDataFrame(rows, "key string, g string, v double")
    out = {r.key: r for r in stats.anova_oneway(df, ["key"], "g", "v").collect()}
    allv = np.concatenate([np.array(v) for v in groups.values()])
    ssb = sum(len(v) * (np.mean(v) - allv.mean()) ** 2 for v in groups.values())
    ssw = sum(((np.array(v) - np.mean(v)) ** 2).sum() for v in groups.values())
    f = (ssb / 2) / (ssw / (len(allv) - 3))
    assert math.isclose(out["x"].f_stat, f, rel_tol=1e-12)
    assert math.isclose(out["x"].p_value, f_survival(f, 2, len(allv) - 3), rel_tol=1e-12)
    assert out["flat"].f_stat is None


def test_least_squares_and_single_x(spark):
    rows = [("x", 1.0, 2.0), ("x", 2.0, 4.1), ("x", 3.0, 5.9), ("y", 1.0, 1.0), ("y", 1.0, 3.0)]
    df = spark.createDataFrame(rows, "key string, x double, y double")
    out = {r.key: r for r in stats.least_squares(df, ["key"], "x", "y").collect()}
    slope, intercept = np.polyfit([1, 2, 3], [2, 4.1, 5.9], 1)
    assert math.isclose(out["x"].slope, slope, rel_tol=1e-12)
    assert math.isclose(out["x"].intercept, intercept, rel_tol=1e-9)
    assert out["y"].n == 2 and out["y"].slope is None and out["y"].r2 is None


def test_tail_probabilities_known_values():
    assert math.isclose(chi2_survival(3.841458820694124, 1), 0.05, rel_tol=1e-9)
    assert math.isclose(chi2_survival(11.070497693516351, 5), 0.05, rel_tol=1e-9)
    assert math.isclose(f_survival(4.351243503, 1, 20), 0.05, rel_tol=1e-7)
    assert math.isclose(f_survival(1.0, 5, 5), 0.5, rel_tol=1e-9)
