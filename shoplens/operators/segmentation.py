"""RFM segmentation: features, population z-scores, K-Means and segment naming."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, functions as F

from shoplens.operators.kmeans import BatchKMeans, Fit, best_of_starts, value_ordered_start
from shoplens.operators.yearly import HIGH, LOW, MID
from shoplens.session import cut_lineage

MODEL_VERSION = "rfm_kmeans_k3_v1"
Z_COLUMNS = ("z_recency", "z_frequency", "z_monetary")


def rfm_features(mart: DataFrame) -> DataFrame:
    """Buying customers with recency and log-transformed frequency and monetary."""
    buyers = mart.where((F.col("total_orders") > 0) & F.col("days_since_last_purchase").isNotNull())
    return buyers.select(
        "customer_id",
        F.col("days_since_last_purchase").alias("recency"),
        F.col("total_orders").alias("frequency"),
        F.col("total_revenue").alias("monetary"),
        F.log1p(F.col("total_orders").cast("double")).alias("log_frequency"),
        F.log1p(F.col("total_revenue")).alias("log_monetary"))


def standardize(df: DataFrame, columns: dict[str, str], keep: list[str], by: list[str] | None = None,
                required: tuple[str, ...] = ()) -> DataFrame:
    """Population z-scores of ``columns`` (source -> output name), optionally per group.

    A column with zero spread scales to 0.  A missing value stays missing and is left
    out of mean and spread, except in the ``required`` columns: there it is an error and
    no rows are returned.
    """
    by = by or []
    stats = df.groupBy(*by).agg(
        *[F.avg(c).alias(f"_mean_{c}") for c in columns],
        *[F.stddev_pop(c).alias(f"_std_{c}") for c in columns],
        F.sum(sum((F.col(c).isNull().cast("int") for c in required), F.lit(0))).alias("_nulls"))
    missing = stats.agg(F.sum("_nulls")).first()[0]
    if missing:
        raise ValueError(f"standardize: {missing} missing values in {sorted(required)}")
    joined = df.join(F.broadcast(stats), by) if by else df.crossJoin(F.broadcast(stats))
    out = []
    for c, name in columns.items():
        std = F.col(f"_std_{c}")
        out.append(F.when(std == 0, F.lit(0.0))
                   .otherwise((F.col(c).cast("double") - F.col(f"_mean_{c}")) / std).alias(name))
    return joined.select(*keep, *out)


def standardize_summary(scaled: DataFrame, columns=Z_COLUMNS) -> DataFrame:
    """Mean, population std, min and max of each z column after scaling."""
    long = scaled.unpivot([], list(columns), "column_name", "value")
    return long.groupBy("column_name").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"),
                                          F.min("value").alias("min"), F.max("value").alias("max"))


def standardize_rfm(features: DataFrame) -> DataFrame:
    """One row per customer; z_monetary is NULL where ln(1 + monetary) is undefined."""
    return standardize(features, {"recency": "z_recency", "log_frequency": "z_frequency",
                                  "log_monetary": "z_monetary"}, ["customer_id"],
                       required=("recency", "frequency", "monetary"))


def value_order(centres: np.ndarray) -> list[int]:
    """Cluster ids from lowest to highest value score z(f) + z(m) - z(r)."""
    score = centres[:, 1] + centres[:, 2] - centres[:, 0]
    return sorted(range(len(centres)), key=lambda i: (score[i], i))


def segment_names(centres: np.ndarray) -> dict[int, str]:
    """Low, Mid and High names for a three-cluster fit by ascending value score."""
    order = value_order(centres)
    return dict(zip(order, (LOW, MID, HIGH)))


class RfmClusters:
    """Standardized RFM points with K-Means fits over them."""

    def __init__(self, scaled: DataFrame, id_col: str = "customer_id", features=Z_COLUMNS):
        self.scaled = scaled
        self.engine = BatchKMeans(scaled, id_col, list(features))

    def fit(self, ks, seeds=(42,), n_init: int = 20, max_iter: int | None = None) -> dict[tuple[int, int], Fit]:
        return best_of_starts(self.engine, list(ks), list(seeds), n_init=n_init, max_iter=max_iter)

    def labels(self, fits: dict[tuple[int, int], Fit], key_cols=("k", "seed")) -> DataFrame:
        """Labels of every fit, with centre coordinates named after the features."""
        df = self.engine.labels({key: f.last_used for key, f in fits.items()}, list(key_cols))
        return df.select(*key_cols, "customer_id", "cluster_id",
                         F.col("centre_0").alias("centre_recency"), F.col("centre_1").alias("centre_frequency"),
                         F.col("centre_2").alias("centre_monetary"))

    def labelled_points(self, fits: dict[tuple[int, int], Fit], key_cols=("k", "seed")) -> DataFrame:
        """Labels with centre and point coordinates, for quality measures that need both."""
        df = self.engine.labels({key: f.last_used for key, f in fits.items()}, list(key_cols))
        return df.select(*key_cols, "customer_id", "cluster_id",
                         F.col("centre_0").alias("centre_recency"), F.col("centre_1").alias("centre_frequency"),
                         F.col("centre_2").alias("centre_monetary"), F.col("point_0").alias("z_recency"),
                         F.col("point_1").alias("z_frequency"), F.col("point_2").alias("z_monetary"))

    def lloyd(self, k: int = 3, max_iter: int = 100) -> Fit:
        known = [F.coalesce(f"_x{i}", F.lit(0.0)) for i in range(3)]
        score = known[1] + known[2] - known[0]
        fit = value_ordered_start(self.engine, score, k)
        self.engine.run([fit], max_iter=max_iter)
        return fit

    def release(self):
        self.engine.release()


def kmeans_segments(scaled: DataFrame, k: int = 3, seed: int = 42, n_init: int = 20) -> DataFrame:
    clusters = RfmClusters(scaled)
    fits = clusters.fit([k], [seed], n_init=n_init)
    return clusters.labels(fits).drop("k", "seed")


def lloyd_segments(scaled: DataFrame, k: int = 3, max_iter: int = 100) -> DataFrame:
    """Reproducible K-Means from value-ordered starting groups."""
    clusters = RfmClusters(scaled)
    fit = clusters.lloyd(k, max_iter)
    labels = clusters.engine.labels({(k,): fit.last_used}, ["k"])
    return labels.select("customer_id", "cluster_id", F.lit(fit.iterations).cast("int").alias("iterations"))


def score_customers(mart: DataFrame, scored_at: dt.datetime | None = None, seed: int = 42,
                    n_init: int = 20) -> DataFrame:
    """Low, Mid and High value segments of buying customers from a three-cluster fit."""
    scaled = standardize_rfm(cut_lineage(rfm_features(mart)))
    clusters = RfmClusters(scaled)
    fit = clusters.fit([3], [seed], n_init=n_init)[(3, seed)]
    names = segment_names(fit.last_used)
    when = scored_at or dt.datetime.now(dt.timezone.utc)
    name_col = F.element_at(F.create_map(*[x for cid, n in sorted(names.items())
                                            for x in (F.lit(cid), F.lit(n))]), F.col("cluster_id"))
    labels = clusters.engine.labels({(3,): fit.last_used}, ["k"])
    return labels.select("customer_id", F.col("cluster_id").cast("int"), name_col.alias("segment_name"),
                         F.lit(MODEL_VERSION).alias("model_version"),
                         F.lit(when).cast("timestamp").alias("scored_at"))


def segment_summary(mart: DataFrame) -> DataFrame:
    """Customers, revenue, shares and median behaviour of each current segment."""
    from shoplens.functions.stats import exact_quantiles

    seg = mart.where(F.col("rfm_segment").isNotNull())
    totals = seg.groupBy("rfm_segment").agg(F.count_distinct("customer_id").alias("customer_count"),
                                           F.sum("total_revenue").alias("total_revenue"))
    long = seg.select("rfm_segment",
                      F.col("days_since_last_purchase").cast("double").alias("recency"),
                      F.col("total_orders").cast("double").alias("frequency"),
                      F.col("total_revenue").alias("monetary"),
                      F.col("average_order_value").alias("aov"),
                      F.col("total_quantity").cast("double").alias("units")
                      ).unpivot(["rfm_segment"], ["recency", "frequency", "monetary", "aov", "units"],
                                "variable", "value")
    medians = exact_quantiles(long, ["rfm_segment", "variable"], "value", {"median": 0.5})
    wide = medians.groupBy("rfm_segment").pivot("variable", ["recency", "frequency", "monetary", "aov", "units"]) \
        .agg(F.first("median"))
    grand = totals.agg(F.sum("customer_count").alias("all_customers"), F.sum("total_revenue").alias("all_revenue"))
    joined = totals.join(wide, "rfm_segment").crossJoin(F.broadcast(grand))
    rpc = F.try_divide(F.col("total_revenue"), F.col("customer_count").cast("double"))
    from pyspark.sql import Window
    return joined.select(
        "rfm_segment", "customer_count",
        (100.0 * F.col("customer_count") / F.col("all_customers")).alias("customer_share_pct"),
        "total_revenue",
        F.try_divide(100.0 * F.col("total_revenue"), F.when(F.col("all_revenue") != 0, F.col("all_revenue")))
        .alias("revenue_share_pct"),
        rpc.alias("revenue_per_customer"),
        F.col("recency").alias("median_recency"), F.col("frequency").alias("median_frequency"),
        F.col("monetary").alias("median_monetary"), F.col("aov").alias("median_aov"),
        F.col("units").alias("median_units"),
        F.row_number().over(Window.orderBy(rpc.desc(), F.col("rfm_segment"))).alias("rank"))
