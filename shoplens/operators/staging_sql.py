"""Reference SQL of the staged tables, one SELECT over each raw table."""

from shoplens.operators.sqltext import title_case_sql

STAGE_CUSTOMERS_SQL = f"""
SELECT CAST(customer_id AS BIGINT) AS customer_id, CAST(zip AS INTEGER) AS zip,
       {title_case_sql('trim(city)')} AS city, CAST(signup_date AS DATE) AS signup_date,
       lower(trim(gender)) AS gender, trim(age_group) AS age_group,
       lower(trim(acquisition_channel)) AS acquisition_channel
FROM customers"""

STAGE_LOCATIONS_SQL = f"""
SELECT CAST(zip AS INTEGER) AS zip, {title_case_sql('trim(city)')} AS city,
       lower(trim(region)) AS region, trim(district) AS district
FROM locations"""

STAGE_PRODUCTS_SQL = """
SELECT CAST(product_id AS BIGINT) AS product_id, trim(product_name) AS product_name,
       lower(trim(category)) AS category, lower(trim(segment)) AS segment,
       upper(trim(size)) AS size, lower(trim(color)) AS color,
       CAST(price AS DOUBLE) AS price, CAST(cogs AS DOUBLE) AS cogs
FROM products"""

STAGE_ORDERS_SQL = """
SELECT CAST(order_id AS BIGINT) AS order_id, CAST(order_date AS DATE) AS order_date,
       CAST(customer_id AS BIGINT) AS customer_id, CAST(zip AS INTEGER) AS zip,
       lower(trim(order_status)) AS order_status, lower(trim(payment_method)) AS payment_method,
       lower(trim(device_type)) AS device_type, lower(trim(order_source)) AS order_source
FROM shop_orders"""

STAGE_ORDER_ITEMS_SQL = """
SELECT CAST(order_id AS BIGINT) AS order_id, CAST(product_id AS BIGINT) AS product_id,
       CAST(quantity AS INTEGER) AS quantity, CAST(unit_price AS DOUBLE) AS unit_price,
       CAST(discount_amount AS DOUBLE) AS discount_amount,
       nullif(trim(promo_id), '') AS promo_id, nullif(trim(promo_id_2), '') AS secondary_promo_id
FROM order_items"""

STAGE_PAYMENTS_SQL = """
SELECT CAST(order_id AS BIGINT) AS order_id, lower(trim(payment_method)) AS payment_method,
       CAST(payment_value AS DOUBLE) AS payment_value, CAST(installments AS INTEGER) AS installments
FROM payments"""

STAGE_SHIPMENTS_SQL = """
SELECT CAST(order_id AS BIGINT) AS order_id, CAST(ship_date AS DATE) AS ship_date,
       CAST(delivery_date AS DATE) AS delivery_date, CAST(shipping_fee AS DOUBLE) AS shipping_fee
FROM shipments"""

STAGE_RETURNS_SQL = """
SELECT trim(return_id) AS return_id, CAST(order_id AS BIGINT) AS order_id,
       CAST(product_id AS BIGINT) AS product_id, CAST(return_date AS DATE) AS return_date,
       lower(trim(return_reason)) AS return_reason, CAST(return_quantity AS INTEGER) AS return_quantity,
       CAST(refund_amount AS DOUBLE) AS refund_amount
FROM order_returns"""

STAGE_REVIEWS_SQL = """
SELECT trim(review_id) AS review_id, CAST(order_id AS BIGINT) AS order_id,
       CAST(product_id AS BIGINT) AS product_id, CAST(customer_id AS BIGINT) AS customer_id,
       CAST(review_date AS DATE) AS review_date, CAST(rating AS INTEGER) AS rating,
       trim(review_title) AS review_title
FROM reviews"""

STAGE_INVENTORY_SQL = """
SELECT CAST(snapshot_date AS DATE) AS snapshot_date, CAST(product_id AS BIGINT) AS product_id,
       stock_on_hand, units_received, units_sold, stockout_days, days_of_supply, fill_rate,
       stockout_flag = 1 AS is_stockout, overstock_flag = 1 AS is_overstock,
       reorder_flag = 1 AS requires_reorder, sell_through_rate, trim(product_name) AS product_name,
       lower(trim(category)) AS category, lower(trim(segment)) AS segment, year, month
FROM inventory"""

STAGE_WEB_TRAFFIC_SQL = """
SELECT CAST(date AS DATE) AS traffic_date, sessions, unique_visitors, page_views, bounce_rate,
       CAST(avg_session_duration_sec AS DOUBLE) AS avg_session_duration_seconds,
       lower(trim(traffic_source)) AS traffic_source
FROM web_traffic"""

STAGE_PROMOTIONS_SQL = """
SELECT trim(promo_id) AS promo_id, trim(promo_name) AS promo_name, lower(trim(promo_type)) AS promo_type,
       CAST(discount_value AS DOUBLE) AS discount_value, CAST(start_date AS DATE) AS start_date,
       CAST(end_date AS DATE) AS end_date, lower(nullif(trim(applicable_category), '')) AS applicable_category,
       lower(trim(promo_channel)) AS promo_channel, stackable_flag = 1 AS is_stackable,
       CAST(min_order_value AS INTEGER) AS min_order_value
FROM promotions"""

# Each staged table's SQL under its staged name.
STAGED_SQL = {
    "stage_customers": STAGE_CUSTOMERS_SQL,
    "stage_locations": STAGE_LOCATIONS_SQL,
    "stage_products": STAGE_PRODUCTS_SQL,
    "stage_orders": STAGE_ORDERS_SQL,
    "stage_order_items": STAGE_ORDER_ITEMS_SQL,
    "stage_payments": STAGE_PAYMENTS_SQL,
    "stage_shipments": STAGE_SHIPMENTS_SQL,
    "stage_returns": STAGE_RETURNS_SQL,
    "stage_reviews": STAGE_REVIEWS_SQL,
    "stage_inventory": STAGE_INVENTORY_SQL,
    "stage_web_traffic": STAGE_WEB_TRAFFIC_SQL,
    "stage_promotions": STAGE_PROMOTIONS_SQL,
}
