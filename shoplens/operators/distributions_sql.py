"""Reference SQL of the RFM distribution diagnostics, histogram, box summary and skew."""

from shoplens.operators.enrich_sql import CTES, MART_INPUTS
from shoplens.operators.segmentation_sql import RFM_FEATURES_BODY
from shoplens.operators.sqltext import with_ctes

_BASE = {**CTES, "rfm": RFM_FEATURES_BODY, "long": """
SELECT 'recency' AS variable, CAST(recency AS DOUBLE) AS value FROM rfm
UNION ALL SELECT 'frequency', CAST(frequency AS DOUBLE) FROM rfm
UNION ALL SELECT 'monetary', CAST(monetary AS DOUBLE) FROM rfm"""}
_INPUTS = [*MART_INPUTS, "mart_customer", "rfm", "long"]

DISTRIBUTION_DIAGNOSTICS_SQL = with_ctes(_BASE, _INPUTS, """
, s AS (SELECT variable, COUNT(value) AS n, COUNT(*) AS all_rows, AVG(value) AS mean,
               quantile_cont(value, 0.5) AS median, stddev_samp(value) AS std, MIN(value) AS mn,
               quantile_cont(value, 0.01) AS p01, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
               quantile_cont(value, 0.95) AS p95, quantile_cont(value, 0.99) AS p99, MAX(value) AS mx,
               skewness(value) AS sk, kurtosis(value) AS ku, stddev_pop(value) AS sp,
               COUNT(*) FILTER (WHERE value = 0) AS zeros
        FROM long GROUP BY variable),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM s),
o AS (SELECT l.variable, COUNT(*) FILTER (WHERE l.value < f.lo OR l.value > f.hi) AS outliers
      FROM long l JOIN f ON l.variable = f.variable GROUP BY l.variable)
SELECT f.variable, CAST(n AS BIGINT) AS count, 100.0 * (all_rows - n) / all_rows AS missing_pct, mean, median, std,
       CASE WHEN mean <> 0 THEN std / mean END AS cv, mn AS min, p01, q1, p95, p99, mx AS max,
       CASE WHEN n < 3 THEN NULL WHEN sp = 0 THEN 0.0 ELSE sk END AS skewness,
       CASE WHEN n < 4 THEN NULL WHEN sp = 0 THEN 0.0 ELSE ku END AS excess_kurtosis,
       lo AS iqr_lower_fence, hi AS iqr_upper_fence, CAST(outliers AS BIGINT) AS iqr_outlier_count,
       100.0 * outliers / n AS iqr_outlier_pct, 100.0 * zeros / n AS zero_pct
FROM f JOIN o ON f.variable = o.variable""")

RFM_HISTOGRAM_SQL = with_ctes(_BASE, _INPUTS, """
, r AS (SELECT variable, MIN(value) AS lo, MAX(value) AS hi FROM long WHERE value IS NOT NULL GROUP BY variable),
b AS (SELECT l.variable, CASE WHEN r.hi = r.lo THEN 1
             ELSE least(CAST(floor((l.value - r.lo) / ((r.hi - r.lo) / 30)) AS BIGINT) + 1, 30) END AS bin
      FROM long l JOIN r ON l.variable = r.variable WHERE l.value IS NOT NULL),
c AS (SELECT variable, bin, COUNT(*) AS n FROM b GROUP BY variable, bin),
g AS (SELECT variable, lo, hi, CAST(unnest(CASE WHEN hi = lo THEN [1] ELSE range(1, 31) END) AS INTEGER) AS bin
      FROM r)
SELECT g.variable, g.bin,
       CASE WHEN hi = lo THEN lo ELSE lo + (g.bin - 1) * ((hi - lo) / 30) END AS bin_start,
       CASE WHEN hi = lo THEN hi ELSE lo + g.bin * ((hi - lo) / 30) END AS bin_end,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM g LEFT JOIN c ON g.variable = c.variable AND g.bin = c.bin""")

BOX_SUMMARY_SQL = with_ctes(_BASE, _INPUTS, """
, q AS (SELECT variable, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
               quantile_cont(value, 0.75) AS q3 FROM long WHERE value IS NOT NULL GROUP BY variable),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.variable, q1, median, q3, MIN(l.value) FILTER (WHERE l.value >= lo) AS lower_whisker,
       MAX(l.value) FILTER (WHERE l.value <= hi) AS upper_whisker,
       CAST(COUNT(*) FILTER (WHERE l.value < lo OR l.value > hi) AS BIGINT) AS outlier_count
FROM f JOIN long l ON f.variable = l.variable AND l.value IS NOT NULL
GROUP BY f.variable, q1, median, q3""")

SKEW_COMPARISON_SQL = with_ctes(_BASE, _INPUTS[:-1], """
, m AS (SELECT COUNT(recency) AS n, skewness(recency) AS r, stddev_pop(recency) AS rs,
               skewness(frequency) AS f, stddev_pop(frequency) AS fs, skewness(monetary) AS mo, stddev_pop(monetary) AS ms,
               COUNT(log_frequency) AS nlf, skewness(log_frequency) AS lf, stddev_pop(log_frequency) AS lfs,
               COUNT(log_monetary) AS nlm, skewness(log_monetary) AS lm, stddev_pop(log_monetary) AS lms FROM rfm)
SELECT 'recency' AS variable, CASE WHEN n < 3 THEN NULL WHEN rs = 0 THEN 0.0 ELSE r END AS skewness_before,
       CASE WHEN n < 3 THEN NULL WHEN rs = 0 THEN 0.0 ELSE r END AS skewness_after, 'Unchanged' AS treatment FROM m
UNION ALL
SELECT 'frequency', CASE WHEN n < 3 THEN NULL WHEN fs = 0 THEN 0.0 ELSE f END,
       CASE WHEN nlf < 3 THEN NULL WHEN lfs = 0 THEN 0.0 ELSE lf END, 'log1p' FROM m
UNION ALL
SELECT 'monetary', CASE WHEN n < 3 THEN NULL WHEN ms = 0 THEN 0.0 ELSE mo END,
       CASE WHEN nlm < 3 THEN NULL WHEN lms = 0 THEN 0.0 ELSE lm END, 'log1p' FROM m""")
