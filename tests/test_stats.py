"""Statistics against NumPy and known values."""

import math
import random

import numpy as np
from pyspark.sql import Window, functions as F

from shoplens.functions.stats import exact_quantiles
from shoplens.functions.windows import global_rank, previous_value
from shoplens.operators import drivers


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(7)
    rows = [(g, float(rng.randint(0, 30))) for g in range(4) for _ in range(rng.randint(1, 60))]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", {"q1": 0.25, "med": 0.5, "p99": 0.99}).collect()}
    for g in range(4):
        vals = np.array([v for gg, v in rows if gg == g])
        assert math.isclose(got[g]["q1"], np.percentile(vals, 25), abs_tol=1e-9)
        assert math.isclose(got[g]["med"], np.percentile(vals, 50), abs_tol=1e-9)
        assert math.isclose(got[g]["p99"], np.percentile(vals, 99), abs_tol=1e-9)


def _long(spark, a, b):
    rows = [(drivers.GROUP_A, "f", float(v)) for v in a] + [(drivers.GROUP_B, "f", float(v)) for v in b]
    return spark.createDataFrame(rows, "group string, feature string, value double")


def test_mann_whitney_matches_brute_force(spark):
    a, b = [1, 2, 2, 3, 5, 8, 8], [2, 4, 6, 8, 9, 9, 10, 11]
    r = drivers.mann_whitney(_long(spark, a, b)).first()
    u = sum((x > y) + 0.5 * (x == y) for x in b for y in a)
    assert math.isclose(r["u_statistic"], u)
    assert math.isclose(r["rank_biserial"], 2 * u / (len(a) * len(b)) - 1)
    n = len(a) + len(b)
    vals = a + b
    ties = sum(vals.count(v) ** 3 - vals.count(v) for v in set(vals))
    sigma = math.sqrt(len(a) * len(b) / 12 * (n + 1 - ties / (n * (n - 1))))
    z = (abs(u - len(a) * len(b) / 2) - 0.5) / sigma
    assert math.isclose(r["p_value"], min(1.0, math.erfc(z / math.sqrt(2))), rel_tol=1e-9)


def test_welch_statistic(spark):
    a, b = [1.0, 2.0, 3.0, 4.0], [2.0, 4.0, 6.0, 9.0, 10.0]
    r = drivers.welch_tests(_long(spark, a, b)).first()
    va, vb = np.var(a, ddof=1), np.var(b, ddof=1)
    t = (np.mean(b) - np.mean(a)) / math.sqrt(va / 4 + vb / 5)
    assert math.isclose(r["t_statistic"], t, rel_tol=1e-9)
    assert 0 < r["p_value"] < 1


def test_two_level_lag_equals_plain_lag(spark):
    rng = random.Random(3)
    rows = [(rng.choice([1, 2, None]), i,
             None if i % 37 == 0 else f"2020-{rng.randint(1, 12):02d}-{rng.randint(1, 28):02d}")
            for i in range(300)]
    df = spark.createDataFrame(rows, "k long, id long, s string").select("k", "id", F.to_date("s").alias("d"))
    order = [F.col("d").asc_nulls_last(), F.col("id")]
    mine = previous_value(df, "k", order, "d", F.trunc("d", "month"), "prev")
    plain = df.withColumn("prev", F.lag("d").over(Window.partitionBy("k").orderBy(*order)))
    assert {r["id"]: r["prev"] for r in mine.collect()} == {r["id"]: r["prev"] for r in plain.collect()}


def test_global_rank_is_a_permutation_in_order(spark):
    df = spark.range(500).select((F.col("id") * 7919 % 500).alias("v"), F.col("id")).repartition(5)
    ranked = global_rank(df, [F.col("v"), F.col("id")], "r").collect()
    assert sorted(r["r"] for r in ranked) == list(range(500))
    assert all(r["r"] == r["v"] for r in ranked)


def test_exact_quantiles_across_many_buckets(spark):
    rng = np.random.default_rng(5)
    big = np.round(rng.lognormal(3, 1.2, 20000), 2)
    rows = [(0, float(x)) for x in big] + [(1, 7.0)] + [(2, float(x)) for x in (3, 3, 3, 9)]
    df = spark.createDataFrame(rows, "g int, v double")
    probs = {"p01": 0.01, "q1": 0.25, "med": 0.5, "p99": 0.99, "top": 1.0}
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", probs, buckets=64).collect()}
    for g, vals in ((0, big), (1, np.array([7.0])), (2, np.array([3.0, 3, 3, 9]))):
        assert got[g]["n"] == len(vals)
        for name, p in probs.items():
            assert math.isclose(got[g][name], np.percentile(vals, 100 * p), rel_tol=1e-12, abs_tol=1e-9)
