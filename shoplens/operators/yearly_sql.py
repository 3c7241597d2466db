"""Reference SQL of the yearly customer panel (snapshots by a range join)."""

from shoplens.operators.enrich_sql import CTES, LINE_INPUTS
from shoplens.operators.sqltext import with_ctes

_FO = [*LINE_INPUTS, "fulfilled_orders"]

_BOUNDS = """
SELECT MIN(order_date) AS data_start, MAX(order_date) AS data_end,
       CASE WHEN month(MIN(order_date)) = 1 AND day(MIN(order_date)) = 1 THEN year(MIN(order_date))
            ELSE year(MIN(order_date)) + 1 END AS first_year,
       CASE WHEN month(MAX(order_date)) = 12 AND day(MAX(order_date)) = 31 THEN year(MAX(order_date))
            ELSE year(MAX(order_date)) - 1 END AS last_year
FROM fulfilled_orders"""

SNAPSHOT_YEARS_SQL = with_ctes({**CTES, "bounds": _BOUNDS}, [*_FO, "bounds"], """
SELECT CAST(y AS INTEGER) AS year, make_date(CAST(y AS INTEGER), 12, 31) AS snapshot_date, data_start, data_end,
       CAST(last_year - first_year + 1 AS INTEGER) AS year_count
FROM (SELECT *, unnest(range(first_year, last_year + 1)) AS y FROM bounds WHERE first_year <= last_year)""")

RFM_SNAPSHOTS_SQL = with_ctes({**CTES, "bounds": _BOUNDS}, [*_FO, "bounds"], """
, years AS (SELECT CAST(unnest(range(first_year, last_year + 1)) AS INTEGER) AS year FROM bounds
            WHERE first_year <= last_year)
SELECT f.customer_id, y.year, make_date(y.year, 12, 31) AS snapshot_date,
       CAST(make_date(y.year, 12, 31) - MAX(f.order_date) AS INTEGER) AS recency,
       CAST(COUNT(*) AS BIGINT) AS frequency, SUM(f.revenue) AS monetary,
       CAST(SUM(f.quantity) AS BIGINT) AS units_purchased, SUM(f.revenue) / COUNT(*) AS average_order_value,
       ln(1 + COUNT(*)) AS log_frequency, ln(1 + SUM(f.revenue)) AS log_monetary
FROM fulfilled_orders f JOIN years y ON f.order_date <= make_date(y.year, 12, 31)
WHERE f.customer_id IS NOT NULL AND f.order_date IS NOT NULL
GROUP BY f.customer_id, y.year""")

PURCHASE_GAPS_BODY = """
SELECT customer_id, order_id, order_date, quantity, revenue,
       CAST(order_date - lag(order_date) OVER (PARTITION BY customer_id
                                               ORDER BY order_date ASC NULLS LAST, order_id) AS INTEGER)
         AS days_between_purchases
FROM fulfilled_orders"""
PURCHASE_GAPS_SQL = with_ctes(CTES, _FO, PURCHASE_GAPS_BODY)

ANNUAL_BEHAVIOR_SQL = with_ctes({**CTES, "purchase_gaps": PURCHASE_GAPS_BODY}, [*_FO, "purchase_gaps"], """
SELECT customer_id, CAST(year(order_date) AS INTEGER) AS year, CAST(COUNT(order_id) AS BIGINT) AS orders_in_year,
       SUM(revenue) AS revenue_in_year, CAST(SUM(quantity) AS BIGINT) AS units_in_year,
       SUM(revenue) / COUNT(order_id) AS aov_in_year,
       CAST(quantile_cont(days_between_purchases, 0.5) AS DOUBLE) AS median_days_between_purchases
FROM purchase_gaps GROUP BY customer_id, year(order_date)""")

ACTIVE_YEARS_SQL = with_ctes({**CTES, "bounds": _BOUNDS}, [*_FO, "bounds"], """
, years AS (SELECT CAST(unnest(range(first_year, last_year + 1)) AS INTEGER) AS year FROM bounds
            WHERE first_year <= last_year),
snap AS (SELECT DISTINCT f.customer_id, y.year FROM fulfilled_orders f
         JOIN years y ON f.order_date <= make_date(y.year, 12, 31) WHERE f.customer_id IS NOT NULL),
bought AS (SELECT DISTINCT customer_id, year(order_date) AS y FROM fulfilled_orders
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)
SELECT s.customer_id, s.year, CAST(COUNT(b.y) FILTER (WHERE b.y <= s.year) AS BIGINT) AS active_years
FROM snap s LEFT JOIN bought b ON s.customer_id = b.customer_id
GROUP BY s.customer_id, s.year""")
