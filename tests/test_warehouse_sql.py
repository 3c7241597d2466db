"""Staging, enrichment, star schema and the customer mart against their reference SQL."""

import pytest

from shoplens.operators import distributions_sql, drivers_sql, enrich_sql, quality_sql, segmentation_sql, staging_sql, star_sql, yearly_sql
from shoplens.plans import jobs
from tests.conftest import compare_with_sql

CASES = {
    **{name: sql for name, sql in staging_sql.STAGED_SQL.items()},
    "order_lines": enrich_sql.ORDER_LINES_SQL,
    "orders_enriched": enrich_sql.ORDERS_ENRICHED_SQL,
    "customer_metrics": enrich_sql.CUSTOMER_METRICS_SQL,
    "fulfilled_orders": enrich_sql.FULFILLED_ORDERS_SQL,
    "mart_customer": enrich_sql.MART_CUSTOMER_SQL,
    "customer_status_summary": enrich_sql.CUSTOMER_STATUS_SUMMARY_SQL,
    "dim_date": star_sql.DIM_DATE_SQL,
    "dim_customer": star_sql.DIM_CUSTOMER_SQL,
    "dim_geography": star_sql.DIM_GEOGRAPHY_SQL,
    "dim_product": star_sql.DIM_PRODUCT_SQL,
    "dim_promotion": star_sql.DIM_PROMOTION_SQL,
    "dim_traffic_source": star_sql.DIM_TRAFFIC_SOURCE_SQL,
    "fact_sales": star_sql.FACT_SALES_SQL,
    "fact_order": star_sql.FACT_ORDER_SQL,
    "fact_return": star_sql.FACT_RETURN_SQL,
    "fact_inventory_snapshot": star_sql.FACT_INVENTORY_SNAPSHOT_SQL,
    "fact_web_traffic": star_sql.FACT_WEB_TRAFFIC_SQL,
    "bridge_sales_promotion": star_sql.BRIDGE_SALES_PROMOTION_SQL,
    "snapshot_years": yearly_sql.SNAPSHOT_YEARS_SQL,
    "rfm_snapshots": yearly_sql.RFM_SNAPSHOTS_SQL,
    "purchase_gaps": yearly_sql.PURCHASE_GAPS_SQL,
    "annual_behavior": yearly_sql.ANNUAL_BEHAVIOR_SQL,
    "not_null_violations": quality_sql.NOT_NULL_VIOLATIONS_SQL,
    "negative_values": quality_sql.NEGATIVE_VALUES_SQL,
    "range_violations": quality_sql.RANGE_VIOLATIONS_SQL,
    "accepted_value_violations": quality_sql.ACCEPTED_VALUE_VIOLATIONS_SQL,
    "exact_duplicate_lines": quality_sql.EXACT_DUPLICATE_LINES_SQL,
    "excess_discounts": quality_sql.EXCESS_DISCOUNTS_SQL,
    "date_order_violations": quality_sql.DATE_ORDER_VIOLATIONS_SQL,
    "traffic_violations": quality_sql.TRAFFIC_VIOLATIONS_SQL,
    "sales_identity_violations": quality_sql.SALES_IDENTITY_VIOLATIONS_SQL,
    "status_flag_violations": quality_sql.STATUS_FLAG_VIOLATIONS_SQL,
    "orphan_keys": quality_sql.ORPHAN_KEYS_SQL,
    "unique_violations": quality_sql.UNIQUE_VIOLATIONS_SQL,
    "customer_metric_violations": quality_sql.CUSTOMER_METRIC_VIOLATIONS_SQL,
    "reconcile_customer_revenue": quality_sql.RECONCILE_CUSTOMER_REVENUE_SQL,
    "rfm_features": segmentation_sql.RFM_FEATURES_SQL,
    "standardize_rfm": segmentation_sql.STANDARDIZE_RFM_SQL,
    "order_behavior": drivers_sql.ORDER_BEHAVIOR_SQL,
    "product_breadth": drivers_sql.PRODUCT_BREADTH_SQL,
    "active_years": yearly_sql.ACTIVE_YEARS_SQL,
    "distribution_diagnostics": distributions_sql.DISTRIBUTION_DIAGNOSTICS_SQL,
    "rfm_histogram": distributions_sql.RFM_HISTOGRAM_SQL,
    "box_summary": distributions_sql.BOX_SUMMARY_SQL,
    "skew_comparison": distributions_sql.SKEW_COMPARISON_SQL,
    "grain_violations": quality_sql.GRAIN_VIOLATIONS_SQL,
    "reconcile_orders": quality_sql.RECONCILE_ORDERS_SQL,
    "key_audit": quality_sql.KEY_AUDIT_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd_folder, name):
    compare_with_sql(spark, getattr(jobs, name), CASES[name], odd_folder)
