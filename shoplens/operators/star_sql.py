"""Reference SQL of the star schema."""

from shoplens.operators.enrich_sql import CTES, LINE_INPUTS
from shoplens.operators.sqltext import with_ctes

_DATE_KEY = "CAST(strftime({d}, '%Y%m%d') AS INTEGER)"


def _dk(d: str) -> str:
    return _DATE_KEY.format(d=d)


DIM_DATE_SQL = with_ctes(CTES, ["stage_customers", "stage_orders", "stage_shipments", "stage_returns",
                                "stage_reviews", "stage_inventory", "stage_web_traffic",
                                "stage_promotions"], f"""
, all_dates AS (
  SELECT signup_date AS d FROM stage_customers UNION ALL SELECT order_date FROM stage_orders
  UNION ALL SELECT ship_date FROM stage_shipments UNION ALL SELECT delivery_date FROM stage_shipments
  UNION ALL SELECT return_date FROM stage_returns UNION ALL SELECT review_date FROM stage_reviews
  UNION ALL SELECT snapshot_date FROM stage_inventory UNION ALL SELECT traffic_date FROM stage_web_traffic
  UNION ALL SELECT start_date FROM stage_promotions UNION ALL SELECT end_date FROM stage_promotions),
days AS (
  SELECT CAST(unnest(generate_series(MIN(d), MAX(d), INTERVAL 1 DAY)) AS DATE) AS full_date
  FROM all_dates HAVING MIN(d) IS NOT NULL)
SELECT {_dk('full_date')} AS date_key, full_date, CAST(day(full_date) AS INTEGER) AS day,
       CAST(month(full_date) AS INTEGER) AS month, strftime(full_date, '%Y-%m') AS month_year,
       CAST(quarter(full_date) AS INTEGER) AS quarter, CAST(year(full_date) AS INTEGER) AS year,
       dayname(full_date) AS day_of_week, isodow(full_date) >= 6 AS is_weekend
FROM days""")

DIM_CUSTOMER_SQL = with_ctes(CTES, ["stage_customers"], """
SELECT DISTINCT customer_id AS customer_key, customer_id, signup_date, gender, age_group,
       acquisition_channel
FROM (SELECT DISTINCT * FROM stage_customers)""")

DIM_GEOGRAPHY_SQL = with_ctes(CTES, ["stage_locations"], """
SELECT zip AS geography_key, zip, city, district, region FROM (SELECT DISTINCT * FROM stage_locations)""")

DIM_PRODUCT_SQL = with_ctes(CTES, ["stage_products"], """
SELECT product_id AS product_key, product_id, product_name, category, segment, size, color,
       price AS list_price, cogs
FROM stage_products""")

DIM_PROMOTION_SQL = with_ctes(CTES, ["stage_promotions"], """
SELECT md5(promo_id) AS promotion_key, * FROM stage_promotions""")

DIM_TRAFFIC_SOURCE_SQL = with_ctes(CTES, ["stage_web_traffic"], """
SELECT md5(traffic_source) AS traffic_source_key, traffic_source
FROM (SELECT DISTINCT traffic_source FROM stage_web_traffic)""")

FACT_SALES_BODY = f"""
SELECT md5(concat_ws('|', CAST(order_id AS VARCHAR), CAST(product_id AS VARCHAR))) AS sales_key,
       md5(CAST(order_id AS VARCHAR)) AS order_key, order_id, {_dk('order_date')} AS date_key,
       product_id AS product_key, customer_id AS customer_key, zip AS geography_key, quantity,
       average_unit_price AS unit_price, discount_amount, gross_sales, net_sales, cogs_amount,
       gross_profit
FROM order_lines WHERE is_completed_order"""
FACT_SALES_SQL = with_ctes(CTES, LINE_INPUTS, FACT_SALES_BODY)

FACT_ORDER_SQL = with_ctes(CTES, ["stage_orders", "stage_payments", "stage_shipments", "orders_enriched"], f"""
SELECT md5(CAST(order_id AS VARCHAR)) AS order_key, order_id, {_dk('order_date')} AS order_date_key,
       {_dk('ship_date')} AS ship_date_key, {_dk('delivery_date')} AS delivery_date_key,
       customer_id AS customer_key, zip AS geography_key, order_status, device_type, order_source,
       payment_method, payment_value, shipping_fee, installments, delivery_days
FROM orders_enriched""")

FACT_RETURN_SQL = with_ctes(CTES, ["stage_returns", "stage_orders"], f"""
SELECT md5(r.return_id) AS return_key, md5(CAST(r.order_id AS VARCHAR)) AS order_key, r.return_id,
       r.order_id, {_dk('r.return_date')} AS return_date_key, r.product_id AS product_key,
       o.customer_id AS customer_key, o.zip AS geography_key, r.return_quantity, r.refund_amount,
       r.return_reason
FROM (SELECT DISTINCT * FROM stage_returns) r
JOIN (SELECT DISTINCT order_id, customer_id, zip FROM stage_orders) o ON r.order_id = o.order_id""")

FACT_INVENTORY_SNAPSHOT_SQL = with_ctes(CTES, ["stage_inventory"], f"""
SELECT md5(concat_ws('|', CAST(snapshot_date AS VARCHAR), CAST(product_id AS VARCHAR)))
         AS inventory_snapshot_key,
       {_dk('snapshot_date')} AS snapshot_date_key, product_id AS product_key, stock_on_hand,
       units_received, units_sold, stockout_days, days_of_supply, fill_rate, sell_through_rate,
       is_stockout AS stockout_flag, is_overstock AS overstock_flag, requires_reorder AS reorder_flag
FROM (SELECT DISTINCT * FROM stage_inventory)""")

FACT_WEB_TRAFFIC_BODY = f"""
SELECT md5(concat_ws('|', CAST(traffic_date AS VARCHAR), traffic_source)) AS web_traffic_key,
       {_dk('traffic_date')} AS date_key, md5(traffic_source) AS traffic_source_key, sessions,
       unique_visitors, page_views, bounce_rate, avg_session_duration_seconds
FROM (SELECT DISTINCT * FROM stage_web_traffic)"""
FACT_WEB_TRAFFIC_SQL = with_ctes(CTES, ["stage_web_traffic"], FACT_WEB_TRAFFIC_BODY)

BRIDGE_SALES_PROMOTION_SQL = with_ctes(CTES, ["stage_order_items", "stage_orders"], """
SELECT md5(concat_ws('|', CAST(order_id AS VARCHAR), CAST(product_id AS VARCHAR), promo_id))
         AS sales_promotion_key,
       md5(concat_ws('|', CAST(order_id AS VARCHAR), CAST(product_id AS VARCHAR))) AS sales_key,
       md5(promo_id) AS promotion_key, CAST(MIN(seq) AS INTEGER) AS promotion_sequence
FROM (SELECT order_id, product_id, promo_id, 1 AS seq FROM stage_order_items
      UNION ALL SELECT order_id, product_id, secondary_promo_id, 2 FROM stage_order_items)
WHERE promo_id IS NOT NULL
  AND order_id IN (SELECT order_id FROM stage_orders WHERE order_status = 'delivered')
GROUP BY order_id, product_id, promo_id""")
