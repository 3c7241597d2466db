"""Distributed statistics as DataFrame aggregations.

Exact quantiles collapse the data to (group, value, count) first and rank only
the value ranges that hold a wanted rank, so no task sorts a whole group.  Tail probabilities are evaluated on the
few result rows with the special functions that ship with Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def exact_quantiles(df: DataFrame, by: list[str], value: str, probs: dict[str, float],
                    buckets: int = 64) -> DataFrame:
    """Linearly interpolated quantiles (numpy's default) of ``value`` per group.

    Returns the group columns plus one column per entry of ``probs`` and ``n`` (the
    number of non-NULL values).  NULL values are skipped.

    The result is exact, and no task ranks a whole group: values are collapsed to
    (group, value, count); approximate quantiles cut each group into ``buckets``
    ranges of similar size; bucket totals give each bucket's first rank; and only
    the buckets that hold a wanted rank are sorted, each in its own task.
    """
    v = F.col(value)
    keys = [*by, "_k"]
    cuts = [i / buckets for i in range(1, buckets)]
    bounds = df.where(v.isNotNull()).groupBy(*by).agg(F.percentile_approx(v, cuts, 10000).alias("_b"))
    counts = df.where(v.isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    with_bounds = counts.join(bounds, by) if by else counts.crossJoin(bounds)
    bucketed = with_bounds.select(*by, value, "_c", F.size(F.filter("_b", lambda b: b < v)).alias("_k"))
    per_bucket = bucketed.groupBy(*keys).agg(F.sum("_c").alias("_bc"))
    before = Window.partitionBy(*by).orderBy("_k").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*keys, "_bc", F.coalesce(F.sum("_bc").over(before), F.lit(0)).alias("_bs"),
                                F.sum("_bc").over(Window.partitionBy(*by)).alias("_n"))
    wanted = None
    for p in probs.values():
        h = (F.col("_n") - 1) * F.lit(float(p))
        for r in (F.floor(h), F.ceil(h)):
            hit = (F.col("_bs") <= r) & (r < F.col("_bs") + F.col("_bc"))
            wanted = hit if wanted is None else wanted | hit
    targets = offsets.where(wanted).select(*keys, "_bs", "_n")
    inside = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (bucketed.join(targets, keys)
              .withColumn("_end", F.col("_bs") + F.sum("_c").over(inside))
              .withColumn("_start", F.col("_end") - F.col("_c")))
    aggs = [F.max("_n").alias("_nn")]
    for name, p in probs.items():
        h = (F.col("_n") - 1) * F.lit(float(p))
        lo, hi = F.floor(h), F.ceil(h)
        aggs += [
            F.max(F.when((F.col("_start") <= lo) & (lo < F.col("_end")), v)).alias(f"_lo_{name}"),
            F.max(F.when((F.col("_start") <= hi) & (hi < F.col("_end")), v)).alias(f"_hi_{name}"),
            F.max(h - lo).alias(f"_f_{name}"),
        ]
    grouped = ranked.groupBy(*by).agg(*aggs)
    out = [*by, F.col("_nn").alias("n")]
    for name in probs:
        lo_v, hi_v, frac = (F.col(f"_lo_{name}").cast("double"), F.col(f"_hi_{name}").cast("double"),
                            F.col(f"_f_{name}"))
        out.append((lo_v + frac * (hi_v - lo_v)).alias(name))
    return grouped.select(*out)


def corrected_skewness(n: Column, g1: Column, std_pop: Column) -> Column:
    """Bias-corrected sample skewness from the population moment ratio g1.

    0 for a constant series, NULL below three values.
    """
    n = n.cast("double")
    return (F.when(n < 3, F.lit(None).cast("double"))
            .when(std_pop == 0, F.lit(0.0))
            .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2)))


def corrected_kurtosis(n: Column, g2: Column, std_pop: Column) -> Column:
    """Bias-corrected sample excess kurtosis from the population excess g2.

    0 for a constant series, NULL below four values.
    """
    n = n.cast("double")
    return (F.when(n < 4, F.lit(None).cast("double"))
            .when(std_pop == 0, F.lit(0.0))
            .otherwise(((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))))


def moments(value: str) -> list[Column]:
    """Aggregates behind the shape statistics of one column."""
    v = F.col(value)
    return [F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
            F.stddev_pop(v).alias("std_pop"), F.skewness(v).alias("g1"), F.kurtosis(v).alias("g2"),
            F.min(v).alias("min"), F.max(v).alias("max")]


def _special(cls: str, method: str, *args: Column) -> Column:
    return F.reflect(F.lit(f"org.apache.commons.math3.special.{cls}"), F.lit(method), *args).cast("double")


def normal_two_sided_p(z: Column) -> Column:
    """2 × (1 − Φ(|z|)), capped at 1."""
    return F.least(F.lit(1.0), _special("Erf", "erfc", F.abs(z) / F.sqrt(F.lit(2.0))))


def chi_square_upper_p(x: Column, df: Column) -> Column:
    """Upper tail of the chi-square distribution with ``df`` degrees of freedom."""
    return F.when(x.isNotNull() & df.isNotNull(),
                  _special("Gamma", "regularizedGammaQ", df.cast("double") / 2, x.cast("double") / 2))


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided tail of Student's t with ``df`` degrees of freedom."""
    d = df.cast("double")
    return F.when(t.isNotNull() & d.isNotNull() & (d > 0),
                  _special("Beta", "regularizedBeta", d / (d + t * t), d / 2, F.lit(0.5)))
