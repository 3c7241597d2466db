"""End-to-end jobs: build and publish the warehouse, export marts, run analyst
queries, and the two studies that tie the analyses together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplens.operators import cluster_quality, distributions, migration, propensity
from shoplens.plans.warehouse import Warehouse
from shoplens.session import cut_lineage, store
from shoplens.sources import sinks

WAREHOUSE_TABLES = (
    "stage_customers", "stage_locations", "stage_products", "stage_orders", "stage_order_items", "stage_payments",
    "stage_shipments", "stage_returns", "stage_reviews", "stage_inventory", "stage_web_traffic",
    "stage_promotions", "order_lines", "orders_enriched", "customer_metrics", "dim_date", "dim_customer",
    "dim_geography", "dim_product", "dim_promotion", "dim_traffic_source", "fact_sales", "fact_order",
    "fact_return", "fact_inventory_snapshot", "fact_web_traffic", "bridge_sales_promotion", "mart_customer",
)

_STAGE_ATTR = {"stage_customers": "customers", "stage_locations": "locations", "stage_products": "products",
               "stage_orders": "orders", "stage_order_items": "order_items", "stage_payments": "payments",
               "stage_shipments": "shipments", "stage_returns": "returns", "stage_reviews": "reviews",
               "stage_inventory": "inventory", "stage_web_traffic": "web_traffic", "stage_promotions": "promotions"}


def warehouse_tables(wh: Warehouse) -> dict[str, DataFrame]:
    return {name: getattr(wh, _STAGE_ATTR.get(name, name)) for name in WAREHOUSE_TABLES}


def warehouse_root(spark: SparkSession, name: str = "shoplens") -> str:
    """Where this package keeps its tables: below the session's warehouse folder."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}"


def build_warehouse(wh: Warehouse, root: str) -> DataFrame:
    """Write all 28 warehouse tables as one new version, published only when every
    table was written; returns (table_name, row_count)."""
    wh.persist_core()
    try:
        _, counts = sinks.write_tables(warehouse_tables(wh), root)
        return counts
    finally:
        wh.release()


def export_published_marts(spark: SparkSession, root: str, out_dir: str,
                           prefixes=sinks.DEFAULT_PREFIXES) -> DataFrame:
    return sinks.export_marts(sinks.read_tables(spark, root), out_dir, prefixes)


# An analyst's question with named parameters: revenue of delivered sales per
# customer status and product category from a date on, for categories above a
# revenue floor.
ANALYST_QUERY = """
SELECT m.customer_status, p.category, COUNT(DISTINCT f.customer_key) AS customers,
       SUM(f.quantity) AS units, SUM(f.net_sales) AS net_sales
FROM fact_sales f
JOIN dim_product p ON f.product_key = p.product_key
JOIN mart_customer m ON f.customer_key = m.customer_key
WHERE f.date_key >= :from_date_key
GROUP BY m.customer_status, p.category
HAVING SUM(f.net_sales) >= :min_revenue
"""


def run_query(spark: SparkSession, tables: dict[str, DataFrame], sql: str, params: dict) -> DataFrame:
    """Run query text with named ``:param`` markers over the given tables as views."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=params)


def stacked(parts: dict[str, DataFrame]) -> DataFrame:
    """The rows of all tables below each other: the name of the table and the row as JSON, missing values included."""
    rows = [table.select(F.lit(name).alias("part"), F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("result"))
            for name, table in parts.items()]
    return reduce(DataFrame.union, rows)


def segmentation_study(spark: SparkSession, wh: Warehouse, seed: int = 42, stability_seeds=tuple(range(20)),
                       out: str | None = None) -> DataFrame:
    """Diagnostics, choice of k, cluster quality, stability, profiles and projection.

    All K-Means fits share one cached point set.  Returns every row of every part
    (part, result); with ``out`` each part is also written as its own table.
    """
    from shoplens.operators import segmentation

    rfm = cut_lineage(segmentation.rfm_features(wh.mart_customer))
    scaled = cut_lineage(segmentation.standardize_rfm(rfm))
    clusters = segmentation.RfmClusters(scaled)
    try:
        fits = clusters.fit(range(2, 11), [seed])
        labels = store(clusters.labelled_points(fits).drop("seed"), "study-labels")
        sample = cluster_quality.silhouette_sample(scaled)
        sil = store(cluster_quality.silhouette_scores(sample, labels), "study-silhouettes")
        small = labels.where(F.col("k") <= 5)
        stab_fits = clusters.fit((2, 3), stability_seeds)
        runs = {k: [stab_fits[(k, s)].last_used for s in stability_seeds] for k in (2, 3)}
        ari = cluster_quality.adjusted_rand_pairs(clusters.engine.label_arrays(runs), len(stability_seeds))
        names = segmentation.segment_names(fits[(3, seed)].last_used)
        named = F.create_map(*[F.lit(x) for pair in sorted(names.items()) for x in pair])[F.col("cluster_id")]
        segments = labels.where("k = 3").select("customer_id", named.alias("segment_name"))
        parts = {
            "distribution_diagnostics": distributions.distribution_diagnostics(rfm, ["recency", "frequency",
                                                                                 "monetary"]),
            "skew_comparison": distributions.skew_comparison(rfm),
            "evaluate_k": cluster_quality.evaluate_k(labels, scaled, sil),
            "cluster_shares": cluster_quality.cluster_shares(small),
            "silhouette_summary": cluster_quality.silhouette_summary(sil.where(F.col("k") <= 5)),
            "cluster_profile": cluster_quality.cluster_profile(small, rfm),
            "closest_centroids": cluster_quality.closest_centroids(cluster_quality.centres_table(small)),
            "cluster_crosswalk": cluster_quality.cluster_crosswalk(small),
            "cluster_stability": cluster_quality.cluster_stability(ari, len(stability_seeds)),
            "pca_projection": cluster_quality.pca_projection(scaled, segments),
        }
        if out:
            sinks.write_tables(parts, out)
            parts = sinks.read_tables(spark, out)
        return store(stacked(parts), "segmentation-study")
    finally:
        clusters.release()


def migration_study(spark: SparkSession, m, out: str | None = None) -> DataFrame:
    """Yearly segments, transitions, candidates, feature tests and the upgrade model.

    ``m`` is the shared migration context of one folder.  Returns every row of every
    part (part, result); with ``out`` each part is also written as its own table.
    """
    candidates = migration.migration_candidates(m.transitions, m.benchmarks)
    model, scores, _ = m.model
    parts = {
        "yearly_segments": m.panel,
        "annual_segment_share": migration.annual_segment_share(m.panel),
        "transitions": m.transitions,
        "migration_matrix": migration.migration_matrix(m.transitions),
        "migration_rates": migration.migration_rates(m.transitions),
        "migration_candidates": candidates,
        "candidate_counts": migration.candidate_counts(candidates, m.transitions),
        "compare_features": m.compared,
        "classifier_report": propensity.classifier_report(model, scores),
        "coefficient_report": propensity.coefficient_report(spark, model),
    }
    if out:
        sinks.write_tables(parts, out)
        parts = sinks.read_tables(spark, out)
    return stacked(parts)
