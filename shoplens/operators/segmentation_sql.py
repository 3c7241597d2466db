"""Reference SQL of the RFM features and their population z-scores."""

from shoplens.operators.enrich_sql import CTES, MART_INPUTS
from shoplens.operators.sqltext import with_ctes

RFM_FEATURES_BODY = """
SELECT customer_id, days_since_last_purchase AS recency, total_orders AS frequency, total_revenue AS monetary,
       ln(1 + total_orders) AS log_frequency, ln(1 + total_revenue) AS log_monetary
FROM mart_customer WHERE total_orders > 0 AND days_since_last_purchase IS NOT NULL"""

RFM_FEATURES_SQL = with_ctes(CTES, [*MART_INPUTS, "mart_customer"], RFM_FEATURES_BODY)

STANDARDIZE_RFM_SQL = with_ctes({**CTES, "rfm": RFM_FEATURES_BODY}, [*MART_INPUTS, "mart_customer", "rfm"], """
, s AS (SELECT AVG(recency) AS mr, stddev_pop(recency) AS sr, AVG(log_frequency) AS mf,
               stddev_pop(log_frequency) AS sf, AVG(log_monetary) AS mm, stddev_pop(log_monetary) AS sm FROM rfm)
SELECT customer_id,
       CASE WHEN sr = 0 THEN 0.0 ELSE (recency - mr) / sr END AS z_recency,
       CASE WHEN sf = 0 THEN 0.0 ELSE (log_frequency - mf) / sf END AS z_frequency,
       CASE WHEN sm = 0 THEN 0.0 ELSE (log_monetary - mm) / sm END AS z_monetary
FROM rfm, s""")
