"""Reference SQL of the enriched tables and the customer mart."""

from shoplens.operators.sqltext import with_ctes
from shoplens.operators.staging_sql import STAGED_SQL

ORDER_LINES_BODY = """
SELECT l.order_id, l.product_id, o.order_date, o.customer_id, o.zip, o.order_status,
       o.order_status = 'delivered' AS is_completed_order,
       o.order_status = 'returned' AS is_returned_order,
       o.order_status IN ('delivered', 'returned') AS is_fulfilled_order,
       CAST(l.quantity AS BIGINT) AS quantity,
       CASE WHEN l.quantity <> 0 THEN l.gross_sales / l.quantity END AS average_unit_price,
       l.discount_amount, l.gross_sales, l.gross_sales - l.discount_amount AS net_sales,
       l.quantity * p.cogs AS cogs_amount,
       (l.gross_sales - l.discount_amount) - l.quantity * p.cogs AS gross_profit
FROM (SELECT order_id, product_id, SUM(quantity) AS quantity,
             SUM(unit_price * quantity) AS gross_sales, SUM(discount_amount) AS discount_amount
      FROM stage_order_items GROUP BY order_id, product_id) l
JOIN (SELECT DISTINCT order_id, order_date, customer_id, zip, order_status FROM stage_orders) o
  ON l.order_id = o.order_id
JOIN (SELECT DISTINCT product_id, cogs FROM stage_products) p ON l.product_id = p.product_id"""

ORDERS_ENRICHED_BODY = """
SELECT o.order_id, o.order_date, s.ship_date, s.delivery_date, o.customer_id, o.zip, o.order_status,
       o.device_type, o.order_source, coalesce(p.paid_method, o.payment_method) AS payment_method,
       p.payment_value, s.shipping_fee, p.installments,
       CAST(s.delivery_date - o.order_date AS INTEGER) AS delivery_days,
       o.order_status = 'delivered' AS is_completed_order,
       o.order_status = 'returned' AS is_returned_order,
       o.order_status IN ('delivered', 'returned') AS is_fulfilled_order
FROM (SELECT DISTINCT * FROM stage_orders) o
LEFT JOIN (SELECT order_id, SUM(payment_value) AS payment_value, MAX(installments) AS installments,
                  MIN(payment_method) AS paid_method
           FROM (SELECT DISTINCT * FROM stage_payments) GROUP BY order_id) p ON o.order_id = p.order_id
LEFT JOIN (SELECT DISTINCT * FROM stage_shipments) s ON o.order_id = s.order_id"""

CUSTOMER_METRICS_BODY = """
SELECT c.customer_id, c.signup_date, c.gender, c.age_group, c.acquisition_channel, r.reference_date,
       CAST(coalesce(a.total, 0) AS BIGINT) AS total_order_count,
       CAST(coalesce(a.completed, 0) AS BIGINT) AS completed_order_count,
       CAST(coalesce(a.returned, 0) AS BIGINT) AS returned_order_count,
       CAST(coalesce(a.cancelled, 0) AS BIGINT) AS cancelled_order_count,
       a.first_order_date, a.latest_order_date, a.first_completed_order_date,
       a.latest_completed_order_date,
       CAST(r.reference_date - a.latest_order_date AS INTEGER) AS days_since_latest_order,
       CAST(r.reference_date - c.signup_date AS INTEGER) AS customer_tenure_days,
       coalesce(CAST(a.cancelled AS DOUBLE) / nullif(a.total, 0), 0.0) AS cancellation_rate,
       CAST(coalesce(v.q, 0) AS BIGINT) AS lifetime_order_quantity,
       coalesce(v.g, 0.0) AS lifetime_gross_sales, coalesce(v.n, 0.0) AS lifetime_net_sales,
       coalesce(v.p, 0.0) AS lifetime_gross_profit, coalesce(v.aov, 0.0) AS average_order_value,
       coalesce(a.completed, 0) > 1 AS is_repeat_customer
FROM (SELECT DISTINCT customer_id, signup_date, gender, age_group, acquisition_channel
      FROM stage_customers) c
CROSS JOIN (SELECT MAX(order_date) AS reference_date FROM orders_enriched) r
LEFT JOIN (SELECT customer_id, COUNT(DISTINCT order_id) AS total,
                  COUNT(DISTINCT CASE WHEN order_status = 'delivered' THEN order_id END) AS completed,
                  COUNT(DISTINCT CASE WHEN order_status = 'returned' THEN order_id END) AS returned,
                  COUNT(DISTINCT CASE WHEN order_status = 'cancelled' THEN order_id END) AS cancelled,
                  MIN(order_date) AS first_order_date, MAX(order_date) AS latest_order_date,
                  MIN(CASE WHEN order_status = 'delivered' THEN order_date END) AS first_completed_order_date,
                  MAX(CASE WHEN order_status = 'delivered' THEN order_date END) AS latest_completed_order_date
           FROM orders_enriched WHERE customer_id IS NOT NULL GROUP BY customer_id) a
  ON c.customer_id = a.customer_id
LEFT JOIN (SELECT customer_id, SUM(q) AS q, SUM(g) AS g, SUM(n) AS n, SUM(p) AS p, AVG(n) AS aov
           FROM (SELECT customer_id, order_id, SUM(quantity) AS q, SUM(gross_sales) AS g,
                        SUM(net_sales) AS n, SUM(gross_profit) AS p
                 FROM order_lines WHERE is_completed_order AND customer_id IS NOT NULL
                 GROUP BY customer_id, order_id)
           GROUP BY customer_id) v
  ON c.customer_id = v.customer_id"""

FULFILLED_ORDERS_BODY = """
SELECT customer_id, order_id, order_date, CAST(SUM(quantity) AS BIGINT) AS quantity,
       SUM(net_sales) AS revenue
FROM order_lines WHERE is_fulfilled_order
GROUP BY customer_id, order_id, order_date"""

MART_CUSTOMER_BODY = """
SELECT c.customer_id AS customer_key, c.customer_id, c.signup_date, c.gender, c.age_group,
       c.acquisition_channel, l.city, l.district, l.region, h.first_order_date, h.last_order_date,
       CAST(r.reference_date - h.last_order_date AS INTEGER) AS days_since_last_purchase,
       CASE WHEN h.total_orders IS NULL THEN 'prospect'
            WHEN r.reference_date - h.last_order_date <= 30 THEN 'active'
            WHEN r.reference_date - h.last_order_date <= 90 THEN 'at_risk'
            ELSE 'churned' END AS customer_status,
       CAST(coalesce(h.total_orders, 0) AS BIGINT) AS total_orders,
       CAST(coalesce(h.total_quantity, 0) AS BIGINT) AS total_quantity,
       coalesce(h.total_revenue, 0.0) AS total_revenue,
       coalesce(h.average_order_value, 0.0) AS average_order_value,
       coalesce(h.total_orders, 0) >= 2 AS is_repeat_customer,
       CAST(NULL AS VARCHAR) AS rfm_segment
FROM (SELECT DISTINCT * FROM stage_customers) c
CROSS JOIN (SELECT MAX(order_date) AS reference_date FROM stage_orders) r
LEFT JOIN (SELECT zip, arg_min(district, city) AS district, arg_min(region, city) AS region,
                  MIN(city) AS city
           FROM (SELECT DISTINCT * FROM stage_locations) WHERE zip IS NOT NULL GROUP BY zip) l
  ON c.zip = l.zip
LEFT JOIN (SELECT customer_id, MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date,
                  COUNT(order_id) AS total_orders, SUM(quantity) AS total_quantity,
                  SUM(revenue) AS total_revenue, AVG(revenue) AS average_order_value
           FROM fulfilled_orders WHERE customer_id IS NOT NULL GROUP BY customer_id) h
  ON c.customer_id = h.customer_id"""

CUSTOMER_STATUS_SUMMARY_BODY = """
SELECT s.customer_status, CAST(coalesce(m.n, 0) AS BIGINT) AS customer_count,
       CAST(coalesce(m.orders, 0) AS BIGINT) AS total_orders,
       coalesce(m.revenue, 0.0) AS total_revenue,
       coalesce(m.revenue, 0.0) / nullif(coalesce(m.n, 0), 0) AS revenue_per_customer,
       100.0 * coalesce(m.revenue, 0.0) / nullif(t.all_revenue, 0) AS revenue_share_pct
FROM (VALUES ('active'), ('at_risk'), ('churned'), ('prospect')) s(customer_status)
LEFT JOIN (SELECT customer_status, COUNT(*) AS n, SUM(total_orders) AS orders,
                  SUM(total_revenue) AS revenue
           FROM mart_customer GROUP BY customer_status) m ON s.customer_status = m.customer_status
CROSS JOIN (SELECT SUM(total_revenue) AS all_revenue FROM mart_customer) t"""

# Pieces that later queries build on, in dependency order.
CTES = {
    **STAGED_SQL,
    "order_lines": ORDER_LINES_BODY,
    "orders_enriched": ORDERS_ENRICHED_BODY,
    "customer_metrics": CUSTOMER_METRICS_BODY,
    "fulfilled_orders": FULFILLED_ORDERS_BODY,
    "mart_customer": MART_CUSTOMER_BODY,
}

LINE_INPUTS = ["stage_order_items", "stage_orders", "stage_products", "order_lines"]
MART_INPUTS = ["stage_customers", "stage_locations", *LINE_INPUTS, "fulfilled_orders"]

ORDER_LINES_SQL = with_ctes(CTES, LINE_INPUTS[:-1], ORDER_LINES_BODY)
ORDERS_ENRICHED_SQL = with_ctes(CTES, ["stage_orders", "stage_payments", "stage_shipments"],
                                ORDERS_ENRICHED_BODY)
CUSTOMER_METRICS_SQL = with_ctes(
    CTES, ["stage_customers", "stage_payments", "stage_shipments", *LINE_INPUTS, "orders_enriched"],
    CUSTOMER_METRICS_BODY)
FULFILLED_ORDERS_SQL = with_ctes(CTES, LINE_INPUTS, FULFILLED_ORDERS_BODY)
MART_CUSTOMER_SQL = with_ctes(CTES, MART_INPUTS, MART_CUSTOMER_BODY)
CUSTOMER_STATUS_SUMMARY_SQL = with_ctes(CTES, [*MART_INPUTS, "mart_customer"],
                                        CUSTOMER_STATUS_SUMMARY_BODY)
