"""Named jobs: each reads the raw tables of one folder and returns one result.

Every function takes ``(spark, folder)`` where ``folder`` holds the shop's raw
tables as ``<name>.parquet``, and returns a lazy DataFrame.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplens.operators import (cluster_quality, distributions, drivers, integrity, marts, migration, propensity,
                                quality, reports, segmentation, trends, yearly)
from shoplens.plans.warehouse import Warehouse
from shoplens.session import cut_lineage, store


def _wh(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse.from_folder(spark, folder)


# staging
def stage_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).customers


def stage_locations(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).locations


def stage_products(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).products


def stage_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).orders


def stage_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).order_items


def stage_payments(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).payments


def stage_shipments(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).shipments


def stage_returns(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).returns


def stage_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).reviews


def stage_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).inventory


def stage_web_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).web_traffic


def stage_promotions(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).promotions


# enrichment
def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).order_lines


def orders_enriched(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).orders_enriched


def customer_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).customer_metrics


def fulfilled_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).fulfilled_orders


# star schema
def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).dim_date


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).dim_customer


def dim_geography(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).dim_geography


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).dim_product


def dim_promotion(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).dim_promotion


def dim_traffic_source(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).dim_traffic_source


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).fact_sales


def fact_order(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).fact_order


def fact_return(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).fact_return


def fact_inventory_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).fact_inventory_snapshot


def fact_web_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).fact_web_traffic


def bridge_sales_promotion(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).bridge_sales_promotion


# reports on the facts
def inventory_health(spark: SparkSession, folder: str) -> DataFrame:
    return reports.inventory_health(_wh(spark, folder).fact_inventory_snapshot)


def promotion_uplift(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    used = wh.order_items.select(F.explode(F.array("promo_id", "secondary_promo_id")).alias("promo_id"))
    return reports.promotion_uplift(wh.fact_sales, wh.dim_product, wh.bridge_sales_promotion,
                                    used.where("promo_id is not null").distinct())


def traffic_conversion(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return reports.traffic_conversion(wh.fact_web_traffic, wh.dim_traffic_source, wh.fact_order)


def performance_baseline(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return trends.performance_baseline(wh.fact_sales, wh.fact_order, wh.dim_product, wh.locations)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    # Stored first: the report needs the months of every customer several times.
    return trends.cohort_retention(store(_wh(spark, folder).fulfilled_orders, "fulfilled-orders"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    lines = _wh(spark, folder).order_lines.where("is_fulfilled_order").select("order_id", "product_id")
    return trends.products_bought_together(store(lines, "baskets"))


def mart_product(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product mart and replace the stored one."""
    wh = _wh(spark, folder)
    return _replace_table(trends.mart_product(wh.dim_product, wh.order_lines.where("is_fulfilled_order"), wh.fact_return, wh.reviews,
                                              wh.fact_inventory_snapshot), "mart_product")


def sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    sales = _wh(spark, folder).fact_sales
    daily = sales.groupBy("date_key").agg(F.sum("net_sales").alias("net_sales"), F.sum("cogs_amount").alias("cogs_amount"))
    return trends.sales_forecast(store(daily, "daily-sales"))


# customer mart
def mart_customer(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).mart_customer


def customer_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers are active, at risk, churned or prospects, and what each spent."""
    return marts.customer_status_summary(_wh(spark, folder).mart_customer)


# yearly customer panel
def snapshot_years(spark: SparkSession, folder: str) -> DataFrame:
    return yearly.snapshot_years(_wh(spark, folder).fulfilled_orders)


def rfm_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return yearly.rfm_snapshots(_wh(spark, folder).fulfilled_orders)


def purchase_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return yearly.purchase_gaps(_wh(spark, folder).fulfilled_orders)


def annual_behavior(spark: SparkSession, folder: str) -> DataFrame:
    return yearly.annual_behavior(yearly.purchase_gaps(_wh(spark, folder).fulfilled_orders))


# segmentation
def rfm_features(spark: SparkSession, folder: str) -> DataFrame:
    return segmentation.rfm_features(_wh(spark, folder).mart_customer)


def standardize_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Population z-scores of every buying customer; their spread is stored as ``rfm_scaling``."""
    scaled = _scaled(_wh(spark, folder))
    _replace_table(segmentation.standardize_summary(scaled), "rfm_scaling")
    return scaled


def _scaled(wh: Warehouse) -> DataFrame:
    """z-scores of every buying customer, the input of every fit."""
    rfm = cut_lineage(segmentation.rfm_features(wh.mart_customer))
    return segmentation.standardize_rfm(rfm)


def kmeans_segments(spark: SparkSession, folder: str) -> DataFrame:
    return segmentation.kmeans_segments(_scaled(_wh(spark, folder)))


def lloyd_segments(spark: SparkSession, folder: str) -> DataFrame:
    return segmentation.lloyd_segments(_scaled(_wh(spark, folder)))


def _replace_table(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as the new version of the stored table ``name`` and return its rows.

    Readers see the version before until the new one is complete, and several writers never
    touch each other's files.
    """
    from shoplens.plans.pipelines import warehouse_root
    from shoplens.sources import sinks
    version, _ = sinks.write_tables({name: df}, f"{warehouse_root(df.sparkSession, 'shoplens_tables')}/{name}")
    return df.sparkSession.read.parquet(f"{version}/{name}")


def _score_table(wh: Warehouse) -> str:
    """The score table's name: each folder of raw tables has scores of its own."""
    return f"customer_segment-{hashlib.sha256(wh.raw.folder.rstrip('/').encode()).hexdigest()[:16]}"


def score_customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the current mart and replace the score table with the new scores."""
    wh = _wh(spark, folder)
    return _replace_table(segmentation.score_customers(wh.mart_customer), _score_table(wh))


def published_segments(wh: Warehouse) -> DataFrame:
    """The current score table; customers are scored first only if they never were."""
    from shoplens.plans.pipelines import warehouse_root
    from shoplens.sources import sinks
    name = _score_table(wh)
    version = sinks.current_version(wh.spark, f"{warehouse_root(wh.spark, 'shoplens_tables')}/{name}")
    if version is None:
        return _replace_table(segmentation.score_customers(wh.mart_customer), name)
    return wh.spark.read.parquet(f"{version}/{name}")


def _segmented_mart(wh: Warehouse) -> DataFrame:
    """The customer mart with the segments of the score table."""
    return marts.mart_customer(wh.customers, wh.locations, wh.orders, wh.fulfilled_orders, published_segments(wh))


def customer_mart_with_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the customer mart with current segments and replace the stored mart."""
    return _replace_table(_segmented_mart(_wh(spark, folder)), "mart_customer")


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return segmentation.segment_summary(_segmented_mart(_wh(spark, folder)))


def segment_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return yearly.segment_centroids(_segmented_mart(_wh(spark, folder)))


def _assigned(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    snapshots = yearly.rfm_snapshots(wh.fulfilled_orders)
    centroids = yearly.segment_centroids(_segmented_mart(wh))
    return snapshots, yearly.assign_snapshot_segments(snapshots, centroids)


def assign_snapshot_segments(spark: SparkSession, folder: str) -> DataFrame:
    return _assigned(_wh(spark, folder))[1]


def segment_movement(spark: SparkSession, folder: str) -> DataFrame:
    return yearly.segment_movement(_assigned(_wh(spark, folder))[1])


def _yearly_mart(wh: Warehouse) -> DataFrame:
    snapshots, assigned = _assigned(wh)
    behavior = yearly.annual_behavior(yearly.purchase_gaps(wh.fulfilled_orders))
    return yearly.mart_customer_yearly(snapshots, yearly.segment_movement(assigned), behavior)


def mart_customer_yearly(spark: SparkSession, folder: str) -> DataFrame:
    return _replace_table(_yearly_mart(_wh(spark, folder)), "mart_customer_yearly")


# distributions of the RFM features
RFM_COLUMNS = ["recency", "frequency", "monetary"]


def _rfm(spark: SparkSession, folder: str) -> DataFrame:
    return segmentation.rfm_features(_wh(spark, folder).mart_customer)


def distribution_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    return distributions.distribution_diagnostics(_rfm(spark, folder), RFM_COLUMNS)


def distribution_diagnostics_approx(spark: SparkSession, folder: str) -> DataFrame:
    return distributions.distribution_diagnostics_approx(_rfm(spark, folder), RFM_COLUMNS)


def rfm_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return distributions.histogram(_rfm(spark, folder), RFM_COLUMNS)


def box_summary(spark: SparkSession, folder: str) -> DataFrame:
    return distributions.box_summary(_rfm(spark, folder), RFM_COLUMNS)


def skew_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return distributions.skew_comparison(_rfm(spark, folder))


# cluster quality
class _Clusters:
    """Standardized RFM points of one folder with the fits a job asks for."""

    def __init__(self, spark: SparkSession, folder: str):
        self.rfm = cut_lineage(_rfm(spark, folder))
        self.scaled = segmentation.standardize_rfm(self.rfm)
        self.clusters = segmentation.RfmClusters(self.scaled)

    def labels(self, ks, seed: int = 42) -> DataFrame:
        fits = self.clusters.fit(ks, [seed])
        return self.clusters.labels(fits).drop("seed")


def silhouette_scores(spark: SparkSession, folder: str) -> DataFrame:
    c = _Clusters(spark, folder)
    return cluster_quality.silhouette_scores(cluster_quality.silhouette_sample(c.scaled), c.labels(range(2, 11)))


def evaluate_k(spark: SparkSession, folder: str) -> DataFrame:
    c = _Clusters(spark, folder)
    labels = c.clusters.labelled_points(c.clusters.fit(range(2, 11), [42])).drop("seed")
    sil = cluster_quality.silhouette_scores(cluster_quality.silhouette_sample(c.scaled), labels)
    return cluster_quality.evaluate_k(labels, c.scaled, sil)


def cluster_shares(spark: SparkSession, folder: str) -> DataFrame:
    return cluster_quality.cluster_shares(_Clusters(spark, folder).labels(range(2, 6)))


def silhouette_summary(spark: SparkSession, folder: str) -> DataFrame:
    c = _Clusters(spark, folder)
    scores = cluster_quality.silhouette_scores(cluster_quality.silhouette_sample(c.scaled), c.labels(range(2, 6)))
    return cluster_quality.silhouette_summary(scores)


def cluster_profile(spark: SparkSession, folder: str) -> DataFrame:
    c = _Clusters(spark, folder)
    return cluster_quality.cluster_profile(c.labels(range(2, 6)), c.rfm)


def cluster_flags(spark: SparkSession, folder: str) -> DataFrame:
    c = _Clusters(spark, folder)
    return cluster_quality.cluster_flags(cluster_quality.cluster_profile(c.labels(range(2, 6)), c.rfm), c.rfm)


def closest_centroids(spark: SparkSession, folder: str) -> DataFrame:
    c = _Clusters(spark, folder)
    return cluster_quality.closest_centroids(cluster_quality.centres_table(c.labels(range(2, 6))))


def cluster_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    return cluster_quality.cluster_crosswalk(_Clusters(spark, folder).labels(range(2, 6)))


def cluster_stability(spark: SparkSession, folder: str, ks=(2, 3), seeds=tuple(range(20))) -> DataFrame:
    c = _Clusters(spark, folder)
    fits = c.clusters.fit(ks, seeds)
    runs = {k: [fits[(k, s)].last_used for s in seeds] for k in ks}
    vectors = c.clusters.engine.label_arrays(runs)
    ari = cluster_quality.adjusted_rand_pairs(vectors, len(seeds))
    return cluster_quality.cluster_stability(ari, len(seeds))


def pca_projection(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    scaled = _scaled(wh)
    return cluster_quality.pca_projection(scaled, published_segments(wh))


# yearly migration and upgrade drivers
class _Migration:
    """The yearly refitted panel of one folder and everything derived from it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.wh = _wh(spark, folder)

    @cached_property
    def snapshots(self) -> DataFrame:
        return cut_lineage(yearly.rfm_snapshots(self.wh.fulfilled_orders))

    @cached_property
    def panel(self) -> DataFrame:
        return cut_lineage(migration.refit_yearly_segments(self.snapshots))

    @cached_property
    def transitions(self) -> DataFrame:
        return migration.segment_transitions(self.panel)

    @cached_property
    def benchmarks(self) -> DataFrame:
        return migration.mid_value_benchmarks(self.panel)

    @cached_property
    def comparison(self) -> DataFrame:
        return cut_lineage(drivers.comparison_panel(self.transitions, self.benchmarks, self.panel))

    @cached_property
    def gaps(self) -> DataFrame:
        return yearly.purchase_gaps(self.wh.fulfilled_orders)

    @cached_property
    def features(self) -> DataFrame:
        wh = self.wh
        behavior = drivers.order_behavior(wh.order_lines, self.gaps)
        breadth = drivers.product_breadth(wh.order_lines, wh.products)
        active = drivers.active_years(wh.fulfilled_orders, self.snapshots)
        return cut_lineage(drivers.feature_panel(self.comparison, behavior, breadth, active, wh.mart_customer))

    @cached_property
    def long(self) -> DataFrame:
        return drivers.long_features(self.features)

    @cached_property
    def compared(self) -> DataFrame:
        return cut_lineage(drivers.compare_features(drivers.group_descriptives(self.long),
                                                    drivers.welch_tests(self.long), drivers.mann_whitney(self.long)))

    def top_features(self) -> list[str]:
        return [r["feature"] for r in self.compared.where("is_top").select("feature").collect()]

    @cached_property
    def yearly_effects(self) -> DataFrame:
        return drivers.yearly_effects(self.features, self.top_features())

    @cached_property
    def model(self):
        return propensity.fit_upgrade_model(self.features)

    @cached_property
    def panel_lines(self) -> DataFrame:
        return drivers.panel_lines(self.comparison, self.wh.order_lines, self.wh.products)


def refit_yearly_segments(spark: SparkSession, folder: str) -> DataFrame:
    return _Migration(spark, folder).panel


def annual_segment_share(spark: SparkSession, folder: str) -> DataFrame:
    return migration.annual_segment_share(_Migration(spark, folder).panel)


def segment_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return _Migration(spark, folder).transitions


def migration_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return migration.migration_matrix(_Migration(spark, folder).transitions)


def migration_rates(spark: SparkSession, folder: str) -> DataFrame:
    return migration.migration_rates(_Migration(spark, folder).transitions)


def segment_migration_rates(spark: SparkSession, folder: str) -> DataFrame:
    return migration.segment_migration_rates(_Migration(spark, folder).transitions)


def mid_value_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    return _Migration(spark, folder).benchmarks


def migration_candidates(spark: SparkSession, folder: str) -> DataFrame:
    m = _Migration(spark, folder)
    return migration.migration_candidates(m.transitions, m.benchmarks)


def candidate_counts(spark: SparkSession, folder: str) -> DataFrame:
    m = _Migration(spark, folder)
    return migration.candidate_counts(migration.migration_candidates(m.transitions, m.benchmarks), m.transitions)


def comparison_panel(spark: SparkSession, folder: str) -> DataFrame:
    return _Migration(spark, folder).comparison


def panel_audit(spark: SparkSession, folder: str) -> DataFrame:
    return drivers.panel_audit(_Migration(spark, folder).comparison)


def order_behavior(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return drivers.order_behavior(wh.order_lines, yearly.purchase_gaps(wh.fulfilled_orders))


def product_breadth(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return drivers.product_breadth(wh.order_lines, wh.products)


def active_years(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return drivers.active_years(wh.fulfilled_orders, yearly.rfm_snapshots(wh.fulfilled_orders))


def feature_panel(spark: SparkSession, folder: str) -> DataFrame:
    return _Migration(spark, folder).features


def group_descriptives(spark: SparkSession, folder: str) -> DataFrame:
    return drivers.group_descriptives(_Migration(spark, folder).long)


def welch_tests(spark: SparkSession, folder: str) -> DataFrame:
    return drivers.welch_tests(_Migration(spark, folder).long)


def mann_whitney_tests(spark: SparkSession, folder: str) -> DataFrame:
    return drivers.mann_whitney(_Migration(spark, folder).long)


def compare_features(spark: SparkSession, folder: str) -> DataFrame:
    return _Migration(spark, folder).compared


def purchase_cadence(spark: SparkSession, folder: str) -> DataFrame:
    m = _Migration(spark, folder)
    return drivers.purchase_cadence(m.comparison, m.gaps)


def purchase_gap_histogram(spark: SparkSession, folder: str) -> DataFrame:
    m = _Migration(spark, folder)
    return drivers.purchase_gap_histogram(store(drivers.panel_gaps(m.comparison, m.gaps), "panel-gaps"))


def feature_box_summary(spark: SparkSession, folder: str) -> DataFrame:
    return drivers.feature_box_summary(_Migration(spark, folder).features)


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    return drivers.top_categories(_Migration(spark, folder).panel_lines)


def category_penetration(spark: SparkSession, folder: str) -> DataFrame:
    m = _Migration(spark, folder)
    return drivers.category_penetration(m.comparison, m.panel_lines)


def category_tests(spark: SparkSession, folder: str) -> DataFrame:
    m = _Migration(spark, folder)
    return drivers.category_tests(drivers.category_penetration(m.comparison, m.panel_lines))


def categorical_association(spark: SparkSession, folder: str) -> DataFrame:
    return drivers.categorical_association(_Migration(spark, folder).features)


def yearly_effects(spark: SparkSession, folder: str) -> DataFrame:
    return _Migration(spark, folder).yearly_effects


def effect_consistency(spark: SparkSession, folder: str) -> DataFrame:
    m = _Migration(spark, folder)
    return drivers.effect_consistency(m.yearly_effects, m.compared)


# upgrade propensity
def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    return propensity.impute_median(_Migration(spark, folder).features)


def variance_inflation(spark: SparkSession, folder: str) -> DataFrame:
    return propensity.variance_inflation(propensity.impute_median(_Migration(spark, folder).features))


def temporal_split(spark: SparkSession, folder: str) -> DataFrame:
    return propensity.temporal_split(_Migration(spark, folder).features)


def upgrade_propensity(spark: SparkSession, folder: str) -> DataFrame:
    return _Migration(spark, folder).model[1]


def classifier_report(spark: SparkSession, folder: str) -> DataFrame:
    model, scores, _ = _Migration(spark, folder).model
    return propensity.classifier_report(model, scores)


def coefficient_report(spark: SparkSession, folder: str) -> DataFrame:
    return propensity.coefficient_report(spark, _Migration(spark, folder).model[0])


def intervention_candidates(spark: SparkSession, folder: str) -> DataFrame:
    m = _Migration(spark, folder)
    candidates, summary = propensity.intervention_candidates(m.model[1], m.features)
    _replace_table(summary, "intervention_summary")
    return candidates


# data-quality checks
def _staged(wh: Warehouse) -> dict[str, DataFrame]:
    return {
        "stage_customers": wh.customers, "stage_locations": wh.locations, "stage_products": wh.products,
        "stage_orders": wh.orders, "stage_order_items": wh.order_items, "stage_payments": wh.payments,
        "stage_shipments": wh.shipments, "stage_returns": wh.returns, "stage_reviews": wh.reviews,
        "stage_inventory": wh.inventory, "stage_web_traffic": wh.web_traffic, "stage_promotions": wh.promotions,
    }


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_keys(_staged(_wh(spark, folder)))


def negative_values(spark: SparkSession, folder: str) -> DataFrame:
    return quality.negative_counts(_staged(_wh(spark, folder)))


def range_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.range_counts(_staged(_wh(spark, folder)))


def not_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.not_null_counts(_staged(_wh(spark, folder)))


def unique_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unique_violations(_staged(_wh(spark, folder)))


def accepted_value_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.accepted_value_violations(_staged(_wh(spark, folder)))


def _grain_models(wh: Warehouse) -> dict:
    return {
        "customer_metrics": (wh.customer_metrics, ("customer_id",)),
        "order_lines": (wh.order_lines, ("order_id", "product_id")),
        "orders_enriched": (wh.orders_enriched, ("order_id",)),
        "fact_sales": (wh.fact_sales, ("sales_key",)),
        "fact_inventory_snapshot": (wh.fact_inventory_snapshot, ("snapshot_date_key", "product_key")),
        "fact_web_traffic": (wh.fact_web_traffic, ("date_key", "traffic_source_key")),
    }


def grain_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.grain_violations(_grain_models(_wh(spark, folder)))


def exact_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.exact_duplicates(_wh(spark, folder).order_items)


def excess_discounts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.excess_discounts(_wh(spark, folder).order_items)


def date_order_violations(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return quality.date_order_violations(wh.returns, wh.shipments, wh.orders)


def traffic_violations(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return quality.traffic_violations(wh.web_traffic, wh.fact_web_traffic)


def sales_identity_violations(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return quality.sales_identity_violations(wh.order_lines, wh.fact_sales)


def status_flag_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.status_flag_violations(_wh(spark, folder).orders_enriched)


def customer_metric_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.customer_metric_violations(_wh(spark, folder).customer_metrics)


def reconcile_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return quality.reconcile_order_lines(wh.order_items, wh.order_lines, wh.fact_sales)


def reconcile_orders(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return quality.reconcile_orders(wh.orders_enriched, wh.fact_order)


def reconcile_customer_revenue(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return quality.reconcile_customer_revenue(wh.customer_metrics, wh.order_lines)


def calendar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return quality.calendar_gaps(_wh(spark, folder).dim_date)


def key_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.key_audit(_wh(spark, folder).customers, "customer_id", "acquisition_channel")


def validate_required(spark: SparkSession, folder: str) -> DataFrame:
    """The validation report of staged orders: the first failing check, or 'ok'.

    ``quality.validate`` is the loud variant that raises on a failing check.
    """
    return quality.validation_report(_wh(spark, folder).orders,
                                     ["order_id", "order_date", "customer_id", "order_status"],
                                     ["order_id", "order_date"], ["order_id"])


def star_schema_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and repeated parents of every key relation of the star schema."""
    wh = _wh(spark, folder)
    return integrity.check_relations({name: getattr(wh, name) for name in integrity.tables_of(integrity.STAR_RELATIONS)},
                                     integrity.STAR_RELATIONS)


def _modelled(wh: Warehouse) -> dict[str, DataFrame]:
    """Every table above staging that has value rules."""
    own = {"score_customer_segments": published_segments, "mart_customer": _segmented_mart, "mart_customer_yearly": _yearly_mart}
    return {name: own[name](wh) if name in own else getattr(wh, name) for name in integrity.VALUE_RULES}


def warehouse_value_violations(spark: SparkSession, folder: str) -> DataFrame:
    """How many rows break each value rule of the tables above staging."""
    return integrity.check_values(_modelled(_wh(spark, folder)), integrity.VALUE_RULES)


def warehouse_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    from shoplens.plans.audit import SHARED_LAYERS, quality_audit
    wh = _wh(spark, folder).materialize(list(SHARED_LAYERS))
    return quality_audit(wh, _modelled(wh))


# pipelines and studies
def warehouse_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build and publish all warehouse tables below the session's warehouse folder."""
    from shoplens.plans import pipelines
    return pipelines.build_warehouse(_wh(spark, folder), pipelines.warehouse_root(spark))


def export_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse, then export its dimension, fact and mart tables."""
    from shoplens.plans import pipelines
    root = pipelines.warehouse_root(spark)
    pipelines.build_warehouse(_wh(spark, folder), root)
    return pipelines.export_published_marts(spark, root, pipelines.warehouse_root(spark, "shoplens_exports"))


def parameterized_mart_query(spark: SparkSession, folder: str, sql: str | None = None,
                             params: dict | None = None) -> DataFrame:
    from shoplens.plans import pipelines
    wh = _wh(spark, folder)
    tables = {"fact_sales": wh.fact_sales, "dim_product": wh.dim_product, "mart_customer": wh.mart_customer}
    return pipelines.run_query(spark, tables, sql or pipelines.ANALYST_QUERY,
                               params or {"from_date_key": 20220101, "min_revenue": 0.0})


def segmentation_study(spark: SparkSession, folder: str) -> DataFrame:
    from shoplens.plans import pipelines
    return pipelines.segmentation_study(spark, _wh(spark, folder))


def migration_study(spark: SparkSession, folder: str) -> DataFrame:
    from shoplens.plans import pipelines
    return pipelines.migration_study(spark, _Migration(spark, folder))
