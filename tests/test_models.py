"""K-Means, cluster quality and the upgrade model, checked by their properties."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.operators import kmeans, propensity, segmentation
from shoplens.operators.drivers import GROUP_A, GROUP_B


@pytest.fixture(scope="module")
def planted(spark):
    rng = random.Random(11)
    centres = [(-4.0, 0.0, 0.0), (0.0, 4.0, 0.0), (4.0, 0.0, 4.0)]
    rows = []
    for i in range(300):
        c = centres[i % 3]
        rows.append((i, c[0] + rng.gauss(0, 0.3), c[1] + rng.gauss(0, 0.3), c[2] + rng.gauss(0, 0.3), i % 3))
    return spark.createDataFrame(rows, "customer_id long, z_recency double, z_frequency double, "
                                       "z_monetary double, truth int")


def test_kmeans_recovers_planted_clusters(planted):
    labels = segmentation.kmeans_segments(planted.drop("truth"), k=3, seed=1, n_init=5)
    joined = labels.join(planted, "customer_id").collect()
    pairs = {(r["truth"], r["cluster_id"]) for r in joined}
    assert len(pairs) == 3
    pts = np.array([[r["z_recency"], r["z_frequency"], r["z_monetary"]] for r in joined])
    cent = np.array([[r["centre_recency"], r["centre_frequency"], r["centre_monetary"]] for r in joined])
    for cid in {r["cluster_id"] for r in joined}:
        members = pts[[r["cluster_id"] == cid for r in joined]]
        centre = cent[[r["cluster_id"] == cid for r in joined]][0]
        assert np.allclose(members.mean(axis=0), centre, rtol=1e-6, atol=1e-9)
    all_centres = np.unique(cent, axis=0)
    for p, c in zip(pts, cent):
        assert ((p - c) ** 2).sum() <= ((all_centres - p) ** 2).sum(axis=1).min() + 1e-12


def test_nearest_centre_equals_a_loop_over_points():
    """With ties, which go to the lower number, and with missing coordinates, which add nothing."""
    noise = np.random.default_rng(5)
    x, centres = noise.integers(-3, 4, (500, 3)).astype(float), noise.integers(-3, 4, (9, 3)).astype(float)
    x[noise.random(x.shape) < 0.1] = np.nan
    found, distance = kmeans._nearest(x, centres)
    for point, i, d in zip(x, found, distance):
        every = [sum((a - b) ** 2 for a, b in zip(point, c) if not math.isnan(a)) for c in centres]
        assert (i, d) == (every.index(min(every)), min(every))


def test_lloyd_is_reproducible(planted):
    a = segmentation.lloyd_segments(planted.drop("truth")).orderBy("customer_id").collect()
    b = segmentation.lloyd_segments(planted.drop("truth")).orderBy("customer_id").collect()
    assert a == b
    assert a[0]["iterations"] >= 1


def test_segment_names_follow_value_score():
    centres = np.array([[1.0, -1.0, -1.0], [0.0, 0.0, 0.0], [-1.0, 1.0, 1.0]])
    assert segmentation.segment_names(centres) == {0: "Low-Value Customers", 1: "Mid-Value Customers",
                                                   2: "High-Value Customers"}


def test_logistic_fit_has_zero_penalized_gradient(spark):
    rng = random.Random(5)
    rows = []
    for i in range(400):
        x = [rng.gauss(0, 1) for _ in range(7)]
        p = 1 / (1 + math.exp(-(0.5 + 1.2 * x[0] - 0.8 * x[1])))
        grp = GROUP_B if rng.random() < p else GROUP_A
        rows.append((i, 2020 + (i % 3), grp, *x))
    cols = ", ".join(f"{c} double" for c in propensity.PREDICTORS)
    fp = spark.createDataFrame(rows, f"customer_id long, year int, group string, {cols}")
    model, scores, _ = propensity.fit_upgrade_model(fp)
    train = [r for r in rows if r[1] < 2022]
    X = np.array([[(v - model.means[c]) / model.stds[c] for v, c in zip(r[3:], propensity.PREDICTORS)]
                  for r in train])
    y = np.array([1.0 if r[2] == GROUP_B else 0.0 for r in train])
    w, b = np.array(model.coefficients), model.intercept
    p = 1 / (1 + np.exp(-(X @ w + b)))
    grad_w = w + X.T @ (p - y)
    grad_b = (p - y).sum()
    assert np.abs(grad_w).max() < 1e-3 and abs(grad_b) < 1e-3
    assert scores.count() == len(rows) - len(train)


def test_fits_do_not_depend_on_partitions(planted, monkeypatch):
    from shoplens.operators import kmeans

    points = planted.drop("truth")
    single = kmeans.BatchKMeans(points, "customer_id", ["z_recency", "z_frequency", "z_monetary"])
    monkeypatch.setattr(kmeans, "ROWS_PER_PARTITION", 40)
    spread = kmeans.BatchKMeans(points, "customer_id", ["z_recency", "z_frequency", "z_monetary"])
    assert single.points.rdd.getNumPartitions() == 1 and spread.points.rdd.getNumPartitions() > 1
    a = kmeans.best_of_starts(single, [2, 3], [7], n_init=4)
    b = kmeans.best_of_starts(spread, [2, 3], [7], n_init=4)
    for key in a:
        assert a[key].iterations == b[key].iterations
        assert math.isclose(a[key].inertia, b[key].inertia, rel_tol=1e-9)
        assert np.allclose(a[key].last_used, b[key].last_used, rtol=1e-9)


def test_scores_follow_value_order(planted):
    import datetime as dt

    from shoplens.operators.segmentation import score_customers

    rng = random.Random(2)
    mart = planted.sparkSession.createDataFrame(
        [(i, rng.randint(0, 400), rng.randint(1, 12), rng.uniform(5, 900)) for i in range(200)],
        "customer_id long, days_since_last_purchase int, total_orders long, total_revenue double")
    scores = score_customers(mart, scored_at=dt.datetime(2024, 1, 1), n_init=3).collect()
    assert len(scores) == 200 and {r["model_version"] for r in scores} == {"rfm_kmeans_k3_v1"}
    names = {r["segment_name"] for r in scores}
    assert names == {"Low-Value Customers", "Mid-Value Customers", "High-Value Customers"}
    by_name = {}
    rows = {r["customer_id"]: r for r in mart.collect()}
    for r in scores:
        by_name.setdefault(r["segment_name"], []).append(rows[r["customer_id"]]["total_revenue"])
    assert np.mean(by_name["High-Value Customers"]) > np.mean(by_name["Low-Value Customers"])


def test_auc_and_average_precision_match_brute_force(spark):
    rng = random.Random(9)
    rows = [(i, 2022, "g", int(rng.random() < 0.4), round(rng.random(), 2)) for i in range(400)]
    scores = spark.createDataFrame(rows, "customer_id long, year int, group string, target int, "
                                         "upgrade_probability double")
    model = propensity.UpgradeModel({}, {}, {}, [], 0.0, 10, 2022)
    r = propensity.classifier_report(model, scores).first()
    pos = [s for *_, t, s in rows if t == 1]
    neg = [s for *_, t, s in rows if t == 0]
    auc = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    ap, prev_recall = 0.0, 0.0
    for thr in sorted({s for *_, s in rows}, reverse=True):
        tp = sum(1 for *_, t, s in rows if t == 1 and s >= thr)
        fp = sum(1 for *_, t, s in rows if t == 0 and s >= thr)
        recall = tp / len(pos)
        ap += (recall - prev_recall) * tp / (tp + fp)
        prev_recall = recall
    assert math.isclose(r["roc_auc"], auc, rel_tol=1e-12)
    assert math.isclose(r["average_precision"], ap, rel_tol=1e-12)
    assert r["test_rows"] == 400


def test_customers_with_an_undefined_feature_are_clustered(spark):
    """Made-up points; two lack a coordinate, which adds nothing to distances and means."""
    from shoplens.operators import segmentation

    rng = random.Random(3)
    rows = [(i, *(rng.gauss(6 * (i % 3), 0.3) for _ in range(3))) for i in range(90)]
    rows += [(100, 0.0, 0.0, None), (101, 12.0, 12.0, None)]
    points = spark.createDataFrame(rows, "customer_id long, z_recency double, z_frequency double, z_monetary double")
    for labels in (segmentation.kmeans_segments(points, n_init=3), segmentation.lloyd_segments(points)):
        cluster = {r["customer_id"]: r["cluster_id"] for r in labels.collect()}
        assert len(cluster) == 92 and cluster[100] == cluster[0] and cluster[101] == cluster[2]


def test_only_undefined_logarithms_may_be_missing(spark):
    from shoplens.operators.segmentation import standardize_rfm

    schema = "customer_id long, recency int, frequency long, monetary double, log_frequency double, log_monetary double"
    rows = [(1, 5, 1, 10.0, 0.7, 2.4), (2, 7, 2, -3.0, 1.1, None), (3, 9, 2, 20.0, 1.1, 3.0)]
    scaled = {r[0]: r for r in standardize_rfm(spark.createDataFrame(rows, schema)).collect()}
    assert scaled[2]["z_monetary"] is None and math.isclose(scaled[1]["z_monetary"], -1) and math.isclose(scaled[3]["z_monetary"], 1)
    with pytest.raises(ValueError, match="missing values"):
        standardize_rfm(spark.createDataFrame([(1, None, 1, 10.0, 0.7, 2.4)], schema))


def test_intervention_candidates_are_ranked_from_the_threshold_up(spark):
    scores = spark.range(400).selectExpr("id as customer_id", "2023 as year", f"if(id % 4 = 0, '{GROUP_B}', '{GROUP_A}') as `group`",
                                         "(id * 37 % 101) / 101 as upgrade_probability")
    features = spark.range(400).selectExpr("id as customer_id", "2023 as year", *[f"id as {c}" for c in propensity.PREDICTORS])
    found, summary = propensity.intervention_candidates(scores, features)
    rows = sorted(found.collect(), key=lambda r: r["rank"])
    chances = np.array([i * 37 % 101 / 101 for i in range(400) if i % 4])
    threshold = np.quantile(chances, 0.75)
    assert [r["rank"] for r in rows] == list(range(1, int((chances >= threshold).sum()) + 1))
    order = [(-r["upgrade_probability"], r["customer_id"]) for r in rows]
    assert order == sorted(order)
    assert [tuple(r) for r in summary.collect()] == [(2023, 300, 0.75, pytest.approx(threshold), len(rows))]


def test_points_of_a_small_shop_are_shared_between_tasks(spark):
    points = spark.range(20_000).select("id", (F.col("id") % 7).cast("double").alias("x"))
    engine = kmeans.BatchKMeans(points, "id", ["x"])
    assert engine.blocks.getNumPartitions() == min(spark.sparkContext.defaultParallelism, 20_000 // kmeans.ROWS_PER_TASK)
    engine.release()


def test_joint_passes_find_the_clusters_of_plain_iterations(spark):
    """Ties, missing values and fits of several sizes included."""
    noise = np.random.default_rng(3)
    rows = [(i, *[None if i % 11 == j else float(v) for j, v in enumerate(p)]) for i, p in enumerate(noise.normal(size=(600, 3)).round(2))]
    engine = kmeans.BatchKMeans(spark.createDataFrame(rows, "id long, a double, b double, c double"), "id", ["a", "b", "c"])

    def fits():
        return [kmeans.Fit(key=(k, s), k=k, salt=31 * k + s) for k in (1, 2, 5) for s in range(3)]
    plain, joint = fits(), fits()
    engine.seed_plus_plus(plain)
    engine.lloyd(plain)
    engine.seed_plus_plus(joint)
    engine.approach(joint)
    engine.lloyd(joint)
    for a, b in zip(plain, joint):
        assert np.array_equal(a.last_used, b.last_used) and a.inertia == b.inertia
        assert b.iterations == a.iterations + 2  # only two passes are left to plain distances
    engine.release()
