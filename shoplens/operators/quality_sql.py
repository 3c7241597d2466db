"""Reference SQL of the data-quality checks."""

from shoplens.operators.enrich_sql import CTES, LINE_INPUTS
from shoplens.operators.quality import ALLOWED_VALUES, NON_NEGATIVE, RANGES, RELATIONS, REQUIRED, UNIQUE_KEYS
from shoplens.operators.sqltext import with_ctes
from shoplens.operators.star_sql import FACT_SALES_BODY, FACT_WEB_TRAFFIC_BODY

_ALL_STAGED = [n for n in CTES if n.startswith("stage_")]


def _count_union(checks: dict[str, list[tuple[str, str]]]) -> str:
    parts = [f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(COUNT(*) FILTER (WHERE {cond}) AS BIGINT) "
             f"AS failing_rows FROM {t}" for t, items in checks.items() for c, cond in items]
    return "\nUNION ALL ".join(parts)


NOT_NULL_VIOLATIONS_SQL = with_ctes(CTES, _ALL_STAGED, _count_union(
    {t: [(c, f"{c} IS NULL") for c in cols] for t, cols in REQUIRED.items()}))

NEGATIVE_VALUES_SQL = with_ctes(CTES, _ALL_STAGED, _count_union(
    {t: [(c, f"{c} < 0") for c in cols] for t, cols in NON_NEGATIVE.items()}))

RANGE_VIOLATIONS_SQL = with_ctes(CTES, _ALL_STAGED, _count_union(
    {t: [(c, f"{c} < {lo} OR {c} > {hi}") for c, (lo, hi) in cols.items()] for t, cols in RANGES.items()}))

ACCEPTED_VALUE_VIOLATIONS_SQL = with_ctes(CTES, _ALL_STAGED, "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
    f"CAST(COUNT(*) AS BIGINT) AS row_count FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN "
    f"({', '.join(repr(v) for v in vals)}) GROUP BY {c}" for (t, c), vals in ALLOWED_VALUES.items()))

EXACT_DUPLICATE_LINES_SQL = with_ctes(CTES, ["stage_order_items"], """
SELECT order_id, product_id, quantity, unit_price, discount_amount, promo_id, secondary_promo_id,
       CAST(COUNT(*) AS BIGINT) AS row_count
FROM stage_order_items
GROUP BY order_id, product_id, quantity, unit_price, discount_amount, promo_id, secondary_promo_id
HAVING COUNT(*) > 1""")

EXCESS_DISCOUNTS_SQL = with_ctes(CTES, ["stage_order_items"], """
SELECT * FROM stage_order_items WHERE discount_amount > unit_price * quantity""")

DATE_ORDER_VIOLATIONS_SQL = with_ctes(CTES, ["stage_returns", "stage_shipments", "stage_orders"], """
, od AS (SELECT DISTINCT order_id, order_date FROM (SELECT DISTINCT * FROM stage_orders))
SELECT 'return_before_order' AS rule, r.order_id, r.return_id, r.return_date AS event_date,
       od.order_date AS compared_date
FROM stage_returns r JOIN od ON r.order_id = od.order_id WHERE r.return_date < od.order_date
UNION ALL
SELECT 'ship_before_order', s.order_id, NULL, s.ship_date, od.order_date
FROM stage_shipments s JOIN od ON s.order_id = od.order_id WHERE s.ship_date < od.order_date
UNION ALL
SELECT 'delivery_before_ship', order_id, NULL, delivery_date, ship_date
FROM stage_shipments WHERE delivery_date < ship_date""")

TRAFFIC_VIOLATIONS_SQL = with_ctes({**CTES, "fact_web_traffic": FACT_WEB_TRAFFIC_BODY},
                                   ["stage_web_traffic", "fact_web_traffic"], """
SELECT 'staging' AS layer, CAST(strftime(traffic_date, '%Y%m%d') AS INTEGER) AS date_key, traffic_source,
       sessions, unique_visitors, page_views
FROM stage_web_traffic WHERE unique_visitors > sessions OR sessions > page_views
UNION ALL
SELECT 'fact', date_key, NULL, sessions, unique_visitors, page_views
FROM fact_web_traffic WHERE unique_visitors > sessions OR sessions > page_views""")

SALES_IDENTITY_VIOLATIONS_SQL = with_ctes({**CTES, "fact_sales": FACT_SALES_BODY}, [*LINE_INPUTS, "fact_sales"], """
SELECT 'lines' AS layer, order_id, product_id, net_sales, gross_sales, discount_amount FROM order_lines
WHERE abs(gross_sales - average_unit_price * quantity) > 0.01 OR abs(net_sales - (gross_sales - discount_amount)) > 0.01
   OR abs(gross_profit - (net_sales - cogs_amount)) > 0.01 OR discount_amount > gross_sales
UNION ALL
SELECT 'fact', order_id, product_key, net_sales, gross_sales, discount_amount FROM fact_sales
WHERE abs(gross_sales - unit_price * quantity) > 0.01 OR abs(net_sales - (gross_sales - discount_amount)) > 0.01
   OR abs(gross_profit - (net_sales - cogs_amount)) > 0.01 OR discount_amount > gross_sales""")

STATUS_FLAG_VIOLATIONS_SQL = with_ctes(CTES, ["stage_orders", "stage_payments", "stage_shipments",
                                              "orders_enriched"], """
SELECT order_id, order_status, is_completed_order, is_returned_order, is_fulfilled_order FROM orders_enriched
WHERE is_completed_order <> (order_status = 'delivered') OR is_returned_order <> (order_status = 'returned')
   OR is_fulfilled_order <> (order_status IN ('delivered', 'returned'))""")


_KEY_TEXT = "concat_ws('|', {})"


def _key_text(cols) -> str:
    return _KEY_TEXT.format(", ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in cols))


ORPHAN_KEYS_SQL = with_ctes(CTES, _ALL_STAGED, "\nUNION ALL ".join(
    f"SELECT '{child.removeprefix('stage_')}' AS child_table, '{col}' AS child_column, "
    f"CAST({col} AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS row_count FROM {child} "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {field} FROM {parent} WHERE {field} IS NOT NULL) "
    f"GROUP BY {col}"
    for child, col, parent, field in RELATIONS))

UNIQUE_VIOLATIONS_SQL = with_ctes(CTES, _ALL_STAGED, "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, {_key_text(keys)} AS key_value, CAST(COUNT(*) AS BIGINT) AS row_count "
    f"FROM {t} WHERE {' AND '.join(f'{k} IS NOT NULL' for k in keys)} GROUP BY {', '.join(keys)} "
    f"HAVING COUNT(*) > 1"
    for t, keys in UNIQUE_KEYS.items()))

CUSTOMER_METRIC_VIOLATIONS_SQL = with_ctes(
    CTES, ["stage_customers", "stage_payments", "stage_shipments", *LINE_INPUTS, "orders_enriched",
           "customer_metrics"], """
SELECT customer_id, rule FROM (
  SELECT customer_id, CASE
    WHEN completed_order_count > total_order_count OR returned_order_count > total_order_count
      OR cancelled_order_count > total_order_count THEN 'status_count_above_total'
    WHEN is_repeat_customer <> (completed_order_count > 1) THEN 'repeat_flag'
    WHEN days_since_latest_order <> (reference_date - latest_order_date) THEN 'recency'
    WHEN abs(cancellation_rate - CAST(cancelled_order_count AS DOUBLE) / nullif(total_order_count, 0)) > 1e-6
      THEN 'cancellation_rate'
    WHEN cancellation_rate <> 0 AND total_order_count = 0 THEN 'cancellation_without_orders'
  END AS rule FROM customer_metrics)
WHERE rule IS NOT NULL""")

RECONCILE_CUSTOMER_REVENUE_SQL = with_ctes(
    CTES, ["stage_customers", "stage_payments", "stage_shipments", *LINE_INPUTS, "orders_enriched",
           "customer_metrics"], """
, fresh AS (SELECT customer_id, SUM(quantity) AS q, SUM(gross_sales) AS g, SUM(net_sales) AS n,
                   SUM(gross_profit) AS p
            FROM order_lines WHERE is_completed_order GROUP BY customer_id),
j AS (SELECT m.*, coalesce(CAST(f.q AS DOUBLE), 0.0) AS lq, coalesce(f.g, 0.0) AS lg,
             coalesce(f.n, 0.0) AS ln_, coalesce(f.p, 0.0) AS lp
      FROM customer_metrics m LEFT JOIN fresh f ON m.customer_id = f.customer_id)
SELECT customer_id, measure, metric_value, line_value FROM (
  SELECT customer_id,
    CASE WHEN CAST(lifetime_order_quantity AS DOUBLE) <> lq THEN 'lifetime_order_quantity'
         WHEN abs(lifetime_gross_sales - lg) > 0.01 THEN 'lifetime_gross_sales'
         WHEN abs(lifetime_net_sales - ln_) > 0.01 THEN 'lifetime_net_sales'
         WHEN abs(lifetime_gross_profit - lp) > 0.01 THEN 'lifetime_gross_profit' END AS measure,
    CASE WHEN CAST(lifetime_order_quantity AS DOUBLE) <> lq THEN CAST(lifetime_order_quantity AS DOUBLE)
         WHEN abs(lifetime_gross_sales - lg) > 0.01 THEN lifetime_gross_sales
         WHEN abs(lifetime_net_sales - ln_) > 0.01 THEN lifetime_net_sales
         WHEN abs(lifetime_gross_profit - lp) > 0.01 THEN lifetime_gross_profit END AS metric_value,
    CASE WHEN CAST(lifetime_order_quantity AS DOUBLE) <> lq THEN lq
         WHEN abs(lifetime_gross_sales - lg) > 0.01 THEN lg
         WHEN abs(lifetime_net_sales - ln_) > 0.01 THEN ln_
         WHEN abs(lifetime_gross_profit - lp) > 0.01 THEN lp END AS line_value
  FROM j)
WHERE measure IS NOT NULL""")

_ENRICHED = ["stage_customers", "stage_payments", "stage_shipments", *LINE_INPUTS, "orders_enriched",
             "customer_metrics"]

GRAIN_VIOLATIONS_SQL = with_ctes(
    {**CTES, "fact_sales": FACT_SALES_BODY, "fact_web_traffic": FACT_WEB_TRAFFIC_BODY,
     "fact_inventory_snapshot": """
SELECT CAST(strftime(snapshot_date, '%Y%m%d') AS INTEGER) AS snapshot_date_key, product_id AS product_key
FROM (SELECT DISTINCT * FROM stage_inventory)"""},
    [*_ENRICHED, "stage_inventory", "stage_web_traffic", "fact_sales", "fact_web_traffic", "fact_inventory_snapshot"],
    "\nUNION ALL ".join(
        f"SELECT '{model}' AS model, {_key_text(keys)} AS key_value, CAST(COUNT(*) AS BIGINT) AS row_count "
        f"FROM {model} GROUP BY {', '.join(keys)} HAVING COUNT(*) > 1"
        for model, keys in (("customer_metrics", ("customer_id",)), ("order_lines", ("order_id", "product_id")),
                            ("orders_enriched", ("order_id",)), ("fact_sales", ("sales_key",)),
                            ("fact_inventory_snapshot", ("snapshot_date_key", "product_key")),
                            ("fact_web_traffic", ("date_key", "traffic_source_key")))))

RECONCILE_ORDERS_SQL = with_ctes(CTES, ["stage_orders", "stage_payments", "stage_shipments", "orders_enriched"], """
, fact_order AS (SELECT order_id, order_status, payment_value, shipping_fee, installments, delivery_days
                 FROM orders_enriched)
SELECT coalesce(l.order_id, r.order_id) AS order_id, CASE
    WHEN l.order_id IS NULL OR r.order_id IS NULL THEN 'missing'
    WHEN l.order_status IS DISTINCT FROM r.order_status THEN 'order_status'
    WHEN l.payment_value IS DISTINCT FROM r.payment_value THEN 'payment_value'
    WHEN l.shipping_fee IS DISTINCT FROM r.shipping_fee THEN 'shipping_fee'
    WHEN l.installments IS DISTINCT FROM r.installments THEN 'installments'
    WHEN l.delivery_days IS DISTINCT FROM r.delivery_days THEN 'delivery_days' END AS difference
FROM orders_enriched l FULL OUTER JOIN fact_order r ON l.order_id = r.order_id
WHERE difference IS NOT NULL""")

KEY_AUDIT_SQL = with_ctes(CTES, ["stage_customers"], """
SELECT 'rows' AS measure, CAST(NULL AS VARCHAR) AS item, CAST(COUNT(*) AS BIGINT) AS value FROM stage_customers
UNION ALL SELECT 'columns', NULL, 7
UNION ALL SELECT 'distinct_keys', NULL, COUNT(DISTINCT customer_id) FROM stage_customers
UNION ALL SELECT 'duplicated_key_rows', NULL, coalesce(SUM(c), 0) FROM (
  SELECT COUNT(*) AS c FROM stage_customers GROUP BY customer_id HAVING COUNT(*) > 1)
UNION ALL SELECT 'nulls', 'customer_id', COUNT(*) FILTER (WHERE customer_id IS NULL) FROM stage_customers
UNION ALL SELECT 'nulls', 'zip', COUNT(*) FILTER (WHERE zip IS NULL) FROM stage_customers
UNION ALL SELECT 'nulls', 'city', COUNT(*) FILTER (WHERE city IS NULL) FROM stage_customers
UNION ALL SELECT 'nulls', 'signup_date', COUNT(*) FILTER (WHERE signup_date IS NULL) FROM stage_customers
UNION ALL SELECT 'nulls', 'gender', COUNT(*) FILTER (WHERE gender IS NULL) FROM stage_customers
UNION ALL SELECT 'nulls', 'age_group', COUNT(*) FILTER (WHERE age_group IS NULL) FROM stage_customers
UNION ALL SELECT 'nulls', 'acquisition_channel', COUNT(*) FILTER (WHERE acquisition_channel IS NULL)
  FROM stage_customers
UNION ALL SELECT 'group_rows', acquisition_channel, COUNT(*) FROM stage_customers GROUP BY acquisition_channel""")
