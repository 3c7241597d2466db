"""What precedes a Mid-to-High upgrade: the comparison panel, behavioural
features and the statistical comparison of the two groups.

Features are unpivoted once to (feature, group, value), so every test runs as a
grouped aggregation over all features (and years) together instead of a loop.
Ranks for the Mann–Whitney test come from a running count over the collapsed
(feature, value) table, never from sorting raw rows per feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from shoplens.functions.stats import (chi_square_upper_p, corrected_skewness, exact_quantiles, moments,
                                      student_t_two_sided_p)
from shoplens.functions.windows import running_totals
from shoplens.operators.distributions import box_summary, histogram
from shoplens.operators.yearly import HIGH, MID

GROUP_A = "Group A: Mid-Stay Potential"
GROUP_B = "Group B: Mid-to-High"

# The nineteen behavioural features compared between the groups.
FEATURES = ("recency", "frequency", "monetary", "average_order_value", "units_purchased", "orders_in_year",
            "revenue_in_year", "aov_in_year", "units_per_order", "median_days_between_purchases",
            "purchase_interval_std", "active_months", "active_years", "distinct_products",
            "distinct_categories", "category_concentration", "discounted_order_rate",
            "avg_discount_per_order", "discounted_revenue_share")

# Features that may use the t-test when both groups look symmetric and outlier-free.
WELCH_CANDIDATES = ("recency", "monetary", "average_order_value", "revenue_in_year", "aov_in_year",
                    "median_days_between_purchases", "purchase_interval_std", "avg_discount_per_order")

# Features that are 0 rather than missing in a year without fulfilled orders.
IDLE_ZERO = ("orders_in_year", "revenue_in_year", "units_in_year", "active_months", "distinct_products",
             "distinct_categories", "discounted_revenue")

RFM_KEEP = ["recency", "frequency", "monetary", "average_order_value", "units_purchased"]


def comparison_panel(transitions: DataFrame, benchmarks: DataFrame, panel: DataFrame) -> DataFrame:
    """Mid customer-years at t: Group B rose to High at t+1, Group A stayed Mid with potential at t."""
    mids = transitions.where(F.col("previous_segment") == MID).select(
        "customer_id", F.col("previous_year").alias("year"), F.col("year").alias("outcome_year"),
        F.col("segment").alias("next_segment"))
    pot = benchmarks.select("customer_id", "year", "has_potential")
    rfm = panel.select("customer_id", "year", *RFM_KEEP)
    joined = mids.join(pot, ["customer_id", "year"], "left").join(rfm, ["customer_id", "year"])
    group = (F.when(F.col("next_segment") == HIGH, GROUP_B)
             .when((F.col("next_segment") == MID) & F.coalesce("has_potential", F.lit(False)), GROUP_A))
    return (joined.select("customer_id", F.col("year").cast("int"), F.col("outcome_year").cast("int"),
                          group.alias("group"), *RFM_KEEP)
            .where(F.col("group").isNotNull()))


def panel_audit(cp: DataFrame) -> DataFrame:
    spark = cp.sparkSession
    schema = "measure string, group_name string, year int, value bigint"
    per_group = cp.groupBy("group").agg(F.count(F.lit(1)).alias("rows"),
                                        F.count_distinct("customer_id").alias("customers"),
                                        F.count_distinct("year").alias("years"))
    parts = [per_group.select(F.lit(m).alias("measure"), F.col("group").alias("group_name"),
                              F.lit(None).cast("int").alias("year"), F.col(m).cast("bigint").alias("value"))
             for m in ("rows", "customers", "years")]
    multi = cp.groupBy("customer_id").agg(F.count_distinct("year").alias("y")).agg(
        F.count_if(F.col("y") > 1).alias("value"))
    parts.append(multi.select(F.lit("customers_in_several_years"), F.lit(None).cast("string"),
                              F.lit(None).cast("int"), F.col("value").cast("bigint")))
    dup = cp.groupBy("customer_id", "year").agg(F.count(F.lit(1)).alias("c")).agg(
        F.sum(F.col("c") - 1).alias("value"))
    parts.append(dup.select(F.lit("duplicate_customer_years"), F.lit(None).cast("string"),
                            F.lit(None).cast("int"), F.coalesce("value", F.lit(0)).cast("bigint")))
    groups = spark.createDataFrame([(GROUP_A,), (GROUP_B,)], "group string")
    grid = cp.select("year").distinct().crossJoin(F.broadcast(groups))
    per_year = cp.groupBy("year", "group").agg(F.count_distinct("customer_id").alias("c"))
    parts.append(grid.join(per_year, ["year", "group"], "left").select(
        F.lit("customers_per_year"), F.col("group"), F.col("year").cast("int"),
        F.coalesce("c", F.lit(0)).cast("bigint")))
    nulls = cp.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cp.columns])
    parts.append(nulls.select(F.inline(F.array(*[
        F.struct(F.lit(f"nulls_{c}").alias("measure"), F.lit(None).cast("string").alias("group_name"),
                 F.lit(None).cast("int").alias("year"), F.col(c).cast("bigint").alias("value"))
        for c in cp.columns]))))
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return spark.createDataFrame([], schema).union(out)


def order_behavior(lines: DataFrame, gaps: DataFrame) -> DataFrame:
    """Yearly buying behaviour per customer from fulfilled orders."""
    orders = (lines.where(F.col("is_fulfilled_order") & F.col("customer_id").isNotNull())
              .groupBy("customer_id", "order_id", "order_date")
              .agg(F.sum("quantity").alias("units"), F.sum("discount_amount").alias("discount"),
                   F.sum("net_sales").alias("revenue")))
    with_gap = orders.join(gaps.select("order_id", "days_between_purchases"), "order_id", "left")
    disc = F.col("discount") > 0
    per_year = with_gap.groupBy("customer_id", F.year("order_date").alias("year")).agg(
        F.count("order_id").alias("orders_in_year"), F.sum("revenue").alias("revenue_in_year"),
        F.sum("units").alias("units_in_year"),
        F.count_distinct(F.trunc("order_date", "month")).alias("active_months"),
        F.median("days_between_purchases").alias("median_days_between_purchases"),
        F.stddev_samp("days_between_purchases").alias("purchase_interval_std"),
        F.avg(F.coalesce(disc, F.lit(False)).cast("double")).alias("discounted_order_rate"),
        F.avg("discount").alias("avg_discount_per_order"),
        F.sum(F.when(disc, F.col("revenue")).otherwise(F.lit(0.0))).alias("discounted_revenue"))
    n = F.col("orders_in_year")
    div = lambda a, b: F.try_divide(a, F.when(b != 0, b))
    return per_year.select(
        "customer_id", F.col("year").cast("int"), n.cast("bigint").alias("orders_in_year"), "revenue_in_year",
        F.col("units_in_year").cast("bigint"), F.col("active_months").cast("bigint"),
        F.col("median_days_between_purchases").cast("double"), "purchase_interval_std",
        "discounted_order_rate", "avg_discount_per_order", "discounted_revenue",
        div(F.col("discounted_revenue"), F.col("revenue_in_year")).alias("discounted_revenue_share"),
        div(F.col("revenue_in_year"), n.cast("double")).alias("aov_in_year"),
        div(F.col("units_in_year").cast("double"), n.cast("double")).alias("units_per_order"))


def product_breadth(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct products and categories per customer-year, and category concentration."""
    cats = products.select("product_id", "category").distinct()
    bought = (lines.where(F.col("is_fulfilled_order") & F.col("customer_id").isNotNull())
              .join(cats, "product_id", "left")
              .select("customer_id", F.year("order_date").alias("year"), "product_id", "category", "net_sales"))
    per_product = bought.groupBy("customer_id", "year", "category", "product_id").agg(
        F.sum("net_sales").alias("rev"))
    per_cat = per_product.groupBy("customer_id", "year", "category").agg(
        F.count(F.lit(1)).alias("products"), F.sum("rev").alias("rev"))
    known = F.col("category").isNotNull()
    per_year = per_cat.groupBy("customer_id", "year").agg(
        F.sum("products").alias("distinct_products"), F.count("category").alias("distinct_categories"),
        F.max(F.when(known, F.col("rev"))).alias("top"), F.sum(F.when(known, F.col("rev"))).alias("total"))
    return per_year.select(
        "customer_id", F.col("year").cast("int"), F.col("distinct_products").cast("bigint"),
        F.col("distinct_categories").cast("bigint"),
        F.try_divide(F.col("top"), F.when(F.col("total") != 0, F.col("total"))).alias("category_concentration"))


def active_years(fulfilled: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Calendar years with a purchase up to each snapshot year (at most a few per customer)."""
    bought = (fulfilled.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
              .select("customer_id", F.year("order_date").alias("bought_year")).distinct())
    pairs = snapshots.select("customer_id", "year").join(bought, "customer_id")
    counted = pairs.groupBy("customer_id", "year").agg(
        F.count_if(F.col("bought_year") <= F.col("year")).alias("active_years"))
    return snapshots.select("customer_id", "year").join(counted, ["customer_id", "year"], "left").select(
        "customer_id", "year", F.coalesce("active_years", F.lit(0)).cast("bigint").alias("active_years"))


def feature_panel(cp: DataFrame, behavior: DataFrame, breadth: DataFrame, active: DataFrame,
                  mart: DataFrame) -> DataFrame:
    attrs = mart.select("customer_id", "acquisition_channel", "region").distinct()
    joined = (cp.join(behavior, ["customer_id", "year"], "left")
              .join(breadth, ["customer_id", "year"], "left")
              .join(active, ["customer_id", "year"], "left")
              .join(attrs, "customer_id", "left"))
    zero = {c: (F.coalesce(F.col(c), F.lit(0.0)) if c in ("revenue_in_year", "discounted_revenue")
                else F.coalesce(F.col(c), F.lit(0)).cast("bigint")) for c in IDLE_ZERO}
    cols = ["customer_id", "year", "group", *RFM_KEEP, "orders_in_year", "revenue_in_year", "aov_in_year",
            "units_per_order", "median_days_between_purchases", "purchase_interval_std", "active_months",
            "active_years", "distinct_products", "distinct_categories", "category_concentration",
            "discounted_order_rate", "avg_discount_per_order", "discounted_revenue", "discounted_revenue_share",
            "units_in_year", "acquisition_channel", "region"]
    return joined.select(*[zero[c].alias(c) if c in zero else F.col(c) for c in cols])


def long_features(fp: DataFrame, features=FEATURES, by: tuple = ()) -> DataFrame:
    cols = [F.col(c).cast("double").alias(c) for c in features]
    return (fp.select(*by, "group", *cols).unpivot([*by, "group"], list(features), "feature", "value")
            .where(F.col("value").isNotNull()))


def group_descriptives(long: DataFrame, by: tuple = ()) -> DataFrame:
    keys = [*by, "feature", "group"]
    q = exact_quantiles(long, keys, "value", {"median": 0.5, "p25": 0.25, "p75": 0.75}).drop("n")
    stats = long.groupBy(*keys).agg(*moments("value"))
    fences = q.select(*keys, "median", "p25", "p75",
                      (F.col("p25") - 1.5 * (F.col("p75") - F.col("p25"))).alias("lo"),
                      (F.col("p75") + 1.5 * (F.col("p75") - F.col("p25"))).alias("hi"))
    out = (long.join(F.broadcast(fences), keys).groupBy(*keys, "median", "p25", "p75")
           .agg(F.avg(((F.col("value") < F.col("lo")) | (F.col("value") > F.col("hi"))).cast("double"))
                .alias("o")))
    res = stats.join(out, keys)
    return res.select(*keys, F.col("n").cast("bigint").alias("count"), "mean", "median", "std", "p25", "p75",
                      corrected_skewness(F.col("n"), F.col("g1"), F.col("std_pop")).alias("skewness"),
                      (100.0 * F.col("o")).alias("iqr_outlier_pct"))


def _by_group(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Pivot per-group statistics into _a and _b columns."""
    a = df.where(F.col("group") == GROUP_A).select(*keys, *[F.col(c).alias(f"{c}_a") for c in cols])
    b = df.where(F.col("group") == GROUP_B).select(*keys, *[F.col(c).alias(f"{c}_b") for c in cols])
    return a.join(b, keys, "full_outer")


def welch_tests(long: DataFrame, by: tuple = ()) -> DataFrame:
    keys = [*by, "feature"]
    stats = long.groupBy(*keys, "group").agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
                                             F.var_samp("value").alias("var"))
    w = _by_group(stats, keys, ["n", "mean", "var"])
    na, nb = F.coalesce("n_a", F.lit(0)).cast("double"), F.coalesce("n_b", F.lit(0)).cast("double")
    va, vb = F.col("var_a"), F.col("var_b")
    se2 = va / na + vb / nb
    ok = (na >= 2) & (nb >= 2)
    t = F.when(ok & (se2 > 0), (F.col("mean_b") - F.col("mean_a")) / F.sqrt(se2))
    df = F.when(ok & (se2 > 0),
                se2 * se2 / ((va / na) ** 2 / (na - 1) + (vb / nb) ** 2 / (nb - 1)))
    pooled = ((na - 1) * va + (nb - 1) * vb) / (na + nb - 2)
    d = F.when(ok & (pooled > 0), (F.col("mean_b") - F.col("mean_a")) / F.sqrt(pooled))
    return w.select(*keys, na.cast("bigint").alias("n_a"), nb.cast("bigint").alias("n_b"), "mean_a", "mean_b",
                    t.alias("t_statistic"), df.alias("df"),
                    student_t_two_sided_p(t, df).alias("p_value"), d.alias("cohens_d"))


def mann_whitney(long: DataFrame, by: tuple = ()) -> DataFrame:
    """Two-sided Mann–Whitney U of B against A with tie-corrected normal p-values."""
    keys = [*by, "feature"]
    counts = long.groupBy(*keys, "value").agg(
        F.count_if(F.col("group") == GROUP_A).alias("ca"), F.count_if(F.col("group") == GROUP_B).alias("cb"))
    t = F.col("ca") + F.col("cb")
    ranked = running_totals(counts.withColumn("t", t), "value", ["t"], by=keys)
    mid = F.col("cum_t") - t + (t + 1) / 2.0
    agg = ranked.groupBy(*keys).agg(
        F.sum("ca").alias("n_a"), F.sum("cb").alias("n_b"), F.sum(F.col("cb") * mid).alias("rb"),
        F.sum(t.cast("double") ** 3 - t).alias("ties"))
    na, nb = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    n = na + nb
    u = F.col("rb") - nb * (nb + 1) / 2
    sigma = F.sqrt(na * nb / 12.0 * (n + 1 - F.try_divide(F.col("ties"), n * (n - 1))))
    valid = (na > 0) & (nb > 0) & (sigma > 0)
    z = (F.abs(u - na * nb / 2) - 0.5) / sigma
    p = F.least(F.lit(1.0), F.reflect(F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"),
                                      z / F.sqrt(F.lit(2.0))).cast("double"))
    empty = (na == 0) | (nb == 0)
    return agg.select(*keys, F.col("n_a").cast("bigint"), F.col("n_b").cast("bigint"),
                      F.when(~empty, u).alias("u_statistic"),
                      F.when(~empty, 2 * u / (na * nb) - 1).alias("rank_biserial"),
                      F.when(valid, p).alias("p_value"))


def compare_features(desc: DataFrame, welch: DataFrame, mw: DataFrame, top: int = 6) -> DataFrame:
    d = _by_group(desc, ["feature"], ["median", "skewness", "iqr_outlier_pct"])
    joined = (d.join(welch.select("feature", F.col("p_value").alias("p_welch"), "cohens_d"), "feature", "left")
              .join(mw.select("feature", "n_a", "n_b", F.col("p_value").alias("p_mw"), "rank_biserial"),
                    "feature", "left"))
    shape_ok = ((F.abs("skewness_a") < 1) & (F.abs("skewness_b") < 1)
                & (F.col("iqr_outlier_pct_a") < 5) & (F.col("iqr_outlier_pct_b") < 5))
    use_welch = F.col("feature").isin(*WELCH_CANDIDATES) & F.coalesce(shape_ok, F.lit(False))
    use_d = use_welch & F.col("cohens_d").isNotNull()
    effect = F.when(use_d, F.col("cohens_d")).otherwise(F.col("rank_biserial"))
    diff = F.col("median_b") - F.col("median_a")
    base = joined.select(
        "feature", "median_a", "median_b", diff.alias("absolute_difference"),
        F.try_divide(100.0 * diff, F.when(F.col("median_a") != 0, F.abs("median_a"))).alias("percentage_difference"),
        F.when(use_welch, "Welch t-test").otherwise("Mann-Whitney U").alias("test_name"),
        F.when(use_welch, F.col("p_welch")).otherwise(F.col("p_mw")).alias("p_value"),
        effect.alias("effect_size"),
        F.when(use_d, "cohens_d").otherwise("rank_biserial").alias("effect_type"), "n_a", "n_b")
    order = Window.orderBy(F.abs("effect_size").desc_nulls_last(), "feature")
    return base.select("*", F.row_number().over(order).alias("rank")).select(
        "*", (F.col("rank") <= top).alias("is_top"))


def panel_gaps(cp: DataFrame, gaps: DataFrame) -> DataFrame:
    """The days between purchases in each customer-year of the comparison panel: (customer_id, year, group, gap)."""
    keys = cp.select("customer_id", "year", "group").distinct()
    g = (gaps.where(F.col("days_between_purchases").isNotNull())
         .select("customer_id", F.year("order_date").alias("year"),
                 F.col("days_between_purchases").cast("double").alias("gap")))
    return keys.join(g, ["customer_id", "year"])


def purchase_cadence(cp: DataFrame, gaps: DataFrame) -> DataFrame:
    taken = panel_gaps(cp, gaps)
    stats = taken.groupBy("group").agg(F.count(F.lit(1)).alias("gap_count"), F.avg("gap").alias("mean"),
                                       F.stddev_samp("gap").alias("std"), F.min("gap").alias("min"),
                                       F.max("gap").alias("max"))
    med = exact_quantiles(taken, ["group"], "gap", {"median": 0.5}).drop("n")
    p99 = exact_quantiles(taken.withColumn("_all", F.lit(1)), ["_all"], "gap", {"pooled_p99": 0.99}).drop("n", "_all")
    return stats.join(med, "group").crossJoin(F.broadcast(p99)).select(
        "group", F.col("gap_count").cast("bigint"), "mean", "median", "std", "min", "max", "pooled_p99")


def purchase_gap_histogram(taken: DataFrame, bins: int = 30) -> DataFrame:
    """Gaps per comparison group in equal bins, those above the pooled 99th percentile in one more bin."""
    p99 = exact_quantiles(taken.select(F.lit(1).alias("all"), "gap"), ["all"], "gap", {"cap": 0.99}).select("cap")
    return histogram(taken, ["gap"], bins, by=["group"], cap=p99).drop("variable")


def feature_box_summary(fp: DataFrame) -> DataFrame:
    """Box-plot numbers of every feature in both groups; a feature without values in a group keeps its row."""
    summary = box_summary(fp, list(FEATURES), by=["group"]).withColumnRenamed("variable", "feature")
    every = fp.select("group").distinct().select("group", F.explode(F.array(*map(F.lit, FEATURES))).alias("feature"))
    return every.join(summary, ["feature", "group"], "left").fillna(0, ["outlier_count"]).select(
        "feature", "group", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outlier_count")


def panel_lines(cp: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Fulfilled lines of panel customers dated in their panel year, with category."""
    cats = products.select("product_id", "category").distinct()
    fl = (lines.where(F.col("is_fulfilled_order") & F.col("customer_id").isNotNull())
          .select("customer_id", F.year("order_date").alias("year"), "product_id", "net_sales"))
    keys = cp.select("customer_id", "year", "group").distinct()
    return keys.join(fl, ["customer_id", "year"]).join(cats, "product_id", "left")


def top_categories(pl: DataFrame, n: int = 10) -> DataFrame:
    rev = (pl.where(F.col("category").isNotNull()).groupBy("group", "category")
           .agg(F.sum("net_sales").alias("revenue")))
    w = Window.partitionBy("group").orderBy(F.col("revenue").desc_nulls_last(), "category")
    return (rev.select("group", "category", F.row_number().over(w).alias("rank"), "revenue")
            .where(F.col("rank") <= n))


def category_penetration(cp: DataFrame, pl: DataFrame) -> DataFrame:
    sizes = cp.select("customer_id", "year", "group").distinct().groupBy("group").agg(
        F.count(F.lit(1)).alias("size"))
    buyers = (pl.where(F.col("category").isNotNull()).select("customer_id", "year", "group", "category")
              .distinct().groupBy("category", "group").agg(F.count(F.lit(1)).alias("buyers")))
    cats = buyers.select("category").distinct()
    grid = cats.crossJoin(F.broadcast(sizes))
    full = grid.join(buyers, ["category", "group"], "left").select(
        "category", "group", F.coalesce("buyers", F.lit(0)).alias("buyers"), "size")
    w = _by_group(full, ["category"], ["buyers", "size"])
    pct = lambda s: F.try_divide(100.0 * F.coalesce(f"buyers_{s}", F.lit(0)), F.col(f"size_{s}").cast("double"))
    diff = pct("b") - pct("a")
    order = Window.orderBy(F.abs(diff).desc_nulls_last(), "category")
    return w.select("category", F.coalesce("buyers_a", F.lit(0)).cast("bigint").alias("buyers_a"),
                    F.coalesce("size_a", F.lit(0)).cast("bigint").alias("size_a"), pct("a").alias("pct_a"),
                    F.coalesce("buyers_b", F.lit(0)).cast("bigint").alias("buyers_b"),
                    F.coalesce("size_b", F.lit(0)).cast("bigint").alias("size_b"), pct("b").alias("pct_b"),
                    diff.alias("difference_pp"), F.row_number().over(order).alias("rank"))


def category_tests(pen: DataFrame) -> DataFrame:
    """Yates-corrected 2 x 2 chi-square per category.

    Without any expected count in a cell there is no chi-square and the test is not valid.
    """
    a1, b1 = F.col("buyers_a").cast("double"), F.col("buyers_b").cast("double")
    a0, b0 = F.col("size_a") - a1, F.col("size_b") - b1
    n = (F.col("size_a") + F.col("size_b")).cast("double")
    bought, not_bought = a1 + b1, a0 + b0
    cells = [(a1, F.col("size_a"), bought), (a0, F.col("size_a"), not_bought),
             (b1, F.col("size_b"), bought), (b0, F.col("size_b"), not_bought)]
    chi = None
    valid = None
    for o, row_total, col_total in cells:
        e = F.try_divide(row_total * col_total, n)
        dev = F.abs(o - e)
        term = F.try_divide(F.pow(dev - F.least(F.lit(0.5), dev), 2), e)
        chi = term if chi is None else chi + term
        ok = e >= 5
        valid = ok if valid is None else valid & ok
    valid = F.coalesce(valid, F.lit(False))
    return pen.select("category", chi.alias("chi_square"), valid.alias("is_valid"),
                      F.when(valid, chi_square_upper_p(chi, F.lit(1.0))).alias("p_value"),
                      F.when(valid, F.signum("difference_pp") * F.sqrt(chi / n)).alias("signed_phi"))


def categorical_association(fp: DataFrame, features=("acquisition_channel", "region")) -> DataFrame:
    long = (fp.select("group", *[F.col(c).cast("string").alias(c) for c in features])
            .unpivot(["group"], list(features), "feature", "level").where(F.col("level").isNotNull()))
    counts = long.groupBy("feature", "group", "level").agg(F.count(F.lit(1)).alias("c"))
    groups = counts.select("feature", "group").distinct()
    levels = counts.select("feature", "level").distinct()
    grid = groups.join(levels, "feature").join(counts, ["feature", "group", "level"], "left").select(
        "feature", "group", "level", F.coalesce("c", F.lit(0)).alias("count"))
    row_w, col_w, all_w = (Window.partitionBy("feature", "group"), Window.partitionBy("feature", "level"),
                           Window.partitionBy("feature"))
    m = grid.select("*", F.sum("count").over(row_w).alias("rt"), F.sum("count").over(col_w).alias("ct"),
                    F.sum("count").over(all_w).alias("n"))
    e = F.col("rt") * F.col("ct") / F.col("n")
    cells = m.select("*", e.alias("e"))
    shape = cells.groupBy("feature").agg(F.count_distinct("group").alias("r"), F.count_distinct("level").alias("k"))
    cells = cells.join(shape, "feature")
    dof = (F.col("r") - 1) * (F.col("k") - 1)
    dev = F.abs(F.col("count") - F.col("e"))
    adj = F.when(dof == 1, dev - F.least(F.lit(0.5), dev)).otherwise(dev)
    per = cells.groupBy("feature").agg(F.sum(F.pow(adj, 2) / F.col("e")).alias("chi_square"),
                                       F.min("e").alias("min_e"), F.max("n").alias("n"),
                                       F.max("r").alias("r"), F.max("k").alias("k"))
    valid = (F.col("min_e") >= 5) & ((F.col("r") - 1) * (F.col("k") - 1) > 0)
    stats = per.select(
        "feature", "chi_square", valid.alias("is_valid"),
        F.when(valid, chi_square_upper_p(F.col("chi_square"), (F.col("r") - 1) * (F.col("k") - 1))).alias("p_value"),
        F.when(valid, F.sqrt(F.col("chi_square") / (F.col("n") * F.least(F.col("r") - 1, F.col("k") - 1))))
        .alias("cramers_v"))
    return cells.join(stats, "feature").select(
        "feature", "group", "level", F.col("count").cast("bigint"),
        (100.0 * F.col("count") / F.col("rt")).alias("row_pct"), "chi_square", "is_valid", "p_value", "cramers_v")


def yearly_effects(fp: DataFrame, top_features: list[str]) -> DataFrame:
    long = long_features(fp, tuple(top_features), by=("year",))
    med = exact_quantiles(long, ["year", "feature", "group"], "value", {"median": 0.5}).drop("n")
    meds = _by_group(med, ["year", "feature"], ["median"])
    mw = mann_whitney(long, by=("year",))
    # Every year and feature has a row, also where no customer has a value.
    grid = fp.select("year").distinct().withColumn("feature", F.explode(F.array(*map(F.lit, top_features))))
    return grid.join(mw, ["year", "feature"], "left").join(meds, ["year", "feature"], "left").select(
        F.col("year").cast("int"), "feature", F.coalesce("n_a", F.lit(0)).cast("long").alias("n_a"),
        F.coalesce("n_b", F.lit(0)).cast("long").alias("n_b"), "median_a", "median_b",
        (F.col("median_b") - F.col("median_a")).alias("median_difference"),
        F.when((F.col("n_a") > 0) & (F.col("n_b") > 0), F.col("rank_biserial")).alias("rank_biserial"),
        "p_value")


def effect_consistency(yearly: DataFrame, compared: DataFrame) -> DataFrame:
    pooled = compared.where("is_top").select("feature", F.col("effect_size").alias("pooled"))
    obs = yearly.where(F.col("rank_biserial").isNotNull()).join(pooled, "feature")
    med = exact_quantiles(obs, ["feature"], "rank_biserial", {"median_effect": 0.5}).drop("n")
    agg = obs.groupBy("feature").agg(
        F.count(F.lit(1)).alias("years_observed"),
        (100.0 * F.avg((F.signum("rank_biserial") == F.signum("pooled")).cast("double"))).alias("sign_consistency_pct"),
        F.min("rank_biserial").alias("min_effect"), F.max("rank_biserial").alias("max_effect"))
    out = pooled.select("feature").join(agg, "feature", "left").join(med, "feature", "left")
    order = Window.orderBy(F.col("sign_consistency_pct").desc_nulls_last(), "feature")
    return out.select("feature", F.coalesce("years_observed", F.lit(0)).cast("bigint").alias("years_observed"),
                      "sign_consistency_pct", "median_effect", "min_effect", "max_effect",
                      F.row_number().over(order).alias("rank"))
