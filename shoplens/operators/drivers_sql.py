"""Reference SQL of the yearly behavioural features."""

from shoplens.operators.enrich_sql import CTES, LINE_INPUTS
from shoplens.operators.sqltext import with_ctes
from shoplens.operators.yearly_sql import PURCHASE_GAPS_BODY

_FO = [*LINE_INPUTS, "fulfilled_orders"]

ORDER_BEHAVIOR_SQL = with_ctes({**CTES, "purchase_gaps": PURCHASE_GAPS_BODY}, [*_FO, "purchase_gaps"], """
, o AS (SELECT customer_id, order_id, order_date, SUM(quantity) AS units, SUM(discount_amount) AS discount,
               SUM(net_sales) AS revenue
        FROM order_lines WHERE is_fulfilled_order AND customer_id IS NOT NULL
        GROUP BY customer_id, order_id, order_date),
g AS (SELECT o.*, p.days_between_purchases FROM o LEFT JOIN purchase_gaps p ON o.order_id = p.order_id),
y AS (SELECT customer_id, CAST(year(order_date) AS INTEGER) AS year, COUNT(order_id) AS n,
             SUM(revenue) AS revenue_in_year, SUM(units) AS units_in_year,
             COUNT(DISTINCT date_trunc('month', order_date)) AS active_months,
             quantile_cont(days_between_purchases, 0.5) AS median_gap, stddev_samp(days_between_purchases) AS gap_std,
             AVG(CASE WHEN discount > 0 THEN 1.0 ELSE 0.0 END) AS discounted_order_rate,
             AVG(discount) AS avg_discount_per_order,
             SUM(CASE WHEN discount > 0 THEN revenue ELSE 0.0 END) AS discounted_revenue
      FROM g GROUP BY customer_id, year(order_date))
SELECT customer_id, year, CAST(n AS BIGINT) AS orders_in_year, revenue_in_year,
       CAST(units_in_year AS BIGINT) AS units_in_year, CAST(active_months AS BIGINT) AS active_months,
       CAST(median_gap AS DOUBLE) AS median_days_between_purchases, gap_std AS purchase_interval_std,
       discounted_order_rate, avg_discount_per_order, discounted_revenue,
       discounted_revenue / nullif(revenue_in_year, 0) AS discounted_revenue_share,
       revenue_in_year / nullif(n, 0) AS aov_in_year, CAST(units_in_year AS DOUBLE) / nullif(n, 0) AS units_per_order
FROM y""")

PRODUCT_BREADTH_SQL = with_ctes(CTES, LINE_INPUTS, """
, b AS (SELECT l.customer_id, CAST(year(l.order_date) AS INTEGER) AS year, l.product_id, p.category, l.net_sales
        FROM order_lines l LEFT JOIN (SELECT DISTINCT product_id, category FROM stage_products) p
          ON l.product_id = p.product_id
        WHERE l.is_fulfilled_order AND l.customer_id IS NOT NULL),
c AS (SELECT customer_id, year, category, SUM(net_sales) AS rev FROM b GROUP BY customer_id, year, category)
SELECT x.customer_id, x.year, CAST(x.products AS BIGINT) AS distinct_products,
       CAST(y.cats AS BIGINT) AS distinct_categories, y.top / nullif(y.total, 0) AS category_concentration
FROM (SELECT customer_id, year, COUNT(DISTINCT product_id) AS products FROM b GROUP BY customer_id, year) x
JOIN (SELECT customer_id, year, COUNT(category) AS cats, MAX(CASE WHEN category IS NOT NULL THEN rev END) AS top,
             SUM(CASE WHEN category IS NOT NULL THEN rev END) AS total
      FROM c GROUP BY customer_id, year) y
  ON x.customer_id = y.customer_id AND x.year IS NOT DISTINCT FROM y.year""")
