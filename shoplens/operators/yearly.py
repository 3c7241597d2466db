"""The yearly customer panel: year-end RFM snapshots, purchase gaps, yearly
behaviour, segments by today's centroids and movement between years.

History "as of 31 December" is a running window over one row per customer and
year, not a range join of orders against years: each customer has at most a
handful of yearly rows, so the windows stay small even for a customer with a
very large share of the orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from shoplens.functions.windows import previous_value

LOW, MID, HIGH = "Low-Value Customers", "Mid-Value Customers", "High-Value Customers"
SEGMENT_NAMES = (LOW, MID, HIGH)
SEGMENT_RANK = {LOW: 1, MID: 2, HIGH: 3}


def segment_rank(c: str = "segment"):
    col = F.col(c)
    return F.when(col == LOW, 1).when(col == MID, 2).when(col == HIGH, 3)


def snapshot_bounds(fulfilled: DataFrame) -> DataFrame:
    """One row: data_start, data_end, first and last whole calendar year."""
    bounds = fulfilled.agg(F.min("order_date").alias("data_start"), F.max("order_date").alias("data_end"))
    start, end = F.col("data_start"), F.col("data_end")
    first = F.when((F.month(start) == 1) & (F.dayofmonth(start) == 1), F.year(start)).otherwise(F.year(start) + 1)
    last = F.when((F.month(end) == 12) & (F.dayofmonth(end) == 31), F.year(end)).otherwise(F.year(end) - 1)
    return bounds.select("data_start", "data_end", first.alias("first_year"), last.alias("last_year"))


def snapshot_years(fulfilled: DataFrame) -> DataFrame:
    """Whole calendar years covered by fulfilled orders; none when first > last."""
    b = snapshot_bounds(fulfilled).where(F.col("first_year") <= F.col("last_year"))
    years = b.select("*", F.explode(F.sequence("first_year", "last_year")).alias("year"))
    return years.select(
        F.col("year").cast("int"),
        F.make_date("year", F.lit(12), F.lit(31)).alias("snapshot_date"),
        "data_start", "data_end",
        (F.col("last_year") - F.col("first_year") + 1).cast("int").alias("year_count"))


def rfm_snapshots(fulfilled: DataFrame) -> DataFrame:
    """Cumulative recency, frequency and monetary of every buying customer at each
    year-end snapshot, idle years included; earlier orders count."""
    orders = fulfilled.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    yearly = (orders.groupBy("customer_id", F.year("order_date").alias("year"))
              .agg(F.count("order_id").alias("orders"), F.sum("revenue").alias("revenue"),
                   F.sum("quantity").alias("units"), F.max("order_date").alias("last_date")))
    bounds = F.broadcast(snapshot_bounds(fulfilled).select("first_year", "last_year"))
    first_buy = yearly.groupBy("customer_id").agg(F.min("year").alias("first_buy_year"))
    spine = (first_buy.crossJoin(bounds)
             .where(F.col("first_buy_year") <= F.col("last_year"))
             .select("customer_id", "first_year", "last_year",
                     F.explode(F.sequence("first_buy_year", "last_year")).alias("year")))
    w = Window.partitionBy("customer_id").orderBy("year").rowsBetween(Window.unboundedPreceding,
                                                                      Window.currentRow)
    cumulative = (spine.join(yearly, ["customer_id", "year"], "left")
                  .select("customer_id", "year", "first_year",
                          F.sum(F.coalesce("orders", F.lit(0))).over(w).alias("frequency"),
                          F.sum("revenue").over(w).alias("monetary_raw"),
                          F.sum("units").over(w).alias("units_purchased"),
                          F.max("last_date").over(w).alias("last_date")))
    kept = cumulative.where(F.col("year") >= F.col("first_year"))
    snapshot = F.make_date("year", F.lit(12), F.lit(31))
    frequency = F.col("frequency").cast("bigint")
    monetary = F.col("monetary_raw")
    return kept.select(
        "customer_id", F.col("year").cast("int"), snapshot.alias("snapshot_date"),
        F.datediff(snapshot, "last_date").alias("recency"),
        frequency.alias("frequency"),
        monetary.alias("monetary"),
        F.col("units_purchased").cast("bigint").alias("units_purchased"),
        F.try_divide(monetary, F.when(frequency != 0, frequency)).alias("average_order_value"),
        F.log1p(frequency.cast("double")).alias("log_frequency"),
        F.log1p(monetary).alias("log_monetary"))


def purchase_gaps(fulfilled: DataFrame) -> DataFrame:
    """Days since the same customer's previous fulfilled order, in (date, order_id) order.

    Guest orders form one group under a NULL customer_id.  The lag is computed per
    (customer, month) and carried across months, so a customer with a very large
    share of orders is spread over many tasks.
    """
    order = [F.col("order_date").asc_nulls_last(), F.col("order_id").asc_nulls_last()]
    with_prev = previous_value(fulfilled, "customer_id", order, "order_date",
                               F.trunc("order_date", "month"), "previous_order_date")
    return with_prev.select(
        "customer_id", "order_id", "order_date", "quantity", "revenue",
        F.datediff("order_date", "previous_order_date").alias("days_between_purchases"))


def annual_behavior(gaps: DataFrame) -> DataFrame:
    """Per customer and calendar year: orders, revenue, units, AOV and median gap."""
    per_year = (gaps.groupBy("customer_id", F.year("order_date").alias("year"))
                .agg(F.count("order_id").alias("orders_in_year"),
                     F.sum("revenue").alias("revenue_in_year"),
                     F.sum("quantity").alias("units_in_year"),
                     F.median("days_between_purchases").alias("median_days_between_purchases")))
    orders = F.col("orders_in_year")
    return per_year.select(
        "customer_id", F.col("year").cast("int"), orders.cast("bigint").alias("orders_in_year"),
        "revenue_in_year", F.col("units_in_year").cast("bigint").alias("units_in_year"),
        F.try_divide(F.col("revenue_in_year"), F.when(orders != 0, orders)).alias("aov_in_year"),
        F.col("median_days_between_purchases").cast("double").alias("median_days_between_purchases"))


def segment_centroids(mart: DataFrame) -> DataFrame:
    """Today's scaler and each segment's mean z-vector, from the segmented customer mart."""
    seg = mart.where(F.col("rfm_segment").isNotNull()).select(
        "rfm_segment",
        F.col("days_since_last_purchase").cast("double").alias("r"),
        F.log1p(F.col("total_orders").cast("double")).alias("f"),
        F.log1p(F.col("total_revenue")).alias("m"))
    scaler = seg.agg(F.avg("r").alias("mean_recency"), F.stddev_pop("r").alias("std_recency"),
                     F.avg("f").alias("mean_log_frequency"), F.stddev_pop("f").alias("std_log_frequency"),
                     F.avg("m").alias("mean_log_monetary"), F.stddev_pop("m").alias("std_log_monetary"))

    def z(c, mean, std):
        return F.try_divide(F.col(c) - F.col(mean), F.when(F.col(std) != 0, F.col(std)))

    scaled = seg.crossJoin(F.broadcast(scaler)).select(
        "rfm_segment",
        z("r", "mean_recency", "std_recency").alias("zr"),
        z("f", "mean_log_frequency", "std_log_frequency").alias("zf"),
        z("m", "mean_log_monetary", "std_log_monetary").alias("zm"))
    centres = scaled.groupBy("rfm_segment").agg(
        F.avg("zr").alias("centroid_recency"), F.avg("zf").alias("centroid_frequency"),
        F.avg("zm").alias("centroid_monetary"))
    return centres.crossJoin(F.broadcast(scaler))


def assign_snapshot_segments(snapshots: DataFrame, centroids: DataFrame) -> DataFrame:
    """Nearest current centroid for every snapshot, scaled with today's scaler.

    The centroids (at most one per segment) travel as one broadcast array, so each
    snapshot picks its segment in place without a shuffle.  A feature with zero
    spread adds nothing to the distance; ties go to the lower-value segment.
    """
    packed = centroids.agg(
        F.collect_list(F.struct(
            segment_rank("rfm_segment").alias("rank"), F.col("rfm_segment").alias("segment"),
            F.col("centroid_recency").alias("cr"), F.col("centroid_frequency").alias("cf"),
            F.col("centroid_monetary").alias("cm"))).alias("centres"),
        F.max("mean_recency").alias("mr"), F.max("std_recency").alias("sr"),
        F.max("mean_log_frequency").alias("mf"), F.max("std_log_frequency").alias("sf"),
        F.max("mean_log_monetary").alias("mm"), F.max("std_log_monetary").alias("sm"))

    def z(c, mean, std):
        return F.try_divide(F.col(c).cast("double") - F.col(mean), F.when(F.col(std) != 0, F.col(std)))

    scaled = snapshots.crossJoin(F.broadcast(packed)).select(
        "customer_id", "year", "centres",
        z("recency", "mr", "sr").alias("zr"), z("log_frequency", "mf", "sf").alias("zf"),
        z("log_monetary", "mm", "sm").alias("zm"))

    def sq(a, b):
        return F.coalesce(F.pow(a - b, 2), F.lit(0.0))

    nearest = F.array_min(F.transform(
        "centres",
        lambda c: F.struct(
            (sq(F.col("zr"), c["cr"]) + sq(F.col("zf"), c["cf"]) + sq(F.col("zm"), c["cm"])).alias("d"),
            c["rank"].alias("rank"), c["segment"].alias("segment"))))
    return (scaled.select("customer_id", "year", nearest["segment"].alias("segment"))
            .where(F.col("segment").isNotNull()))


def segment_movement(panel: DataFrame) -> DataFrame:
    """Previous year's segment and the movement from it, per customer and year."""
    w = Window.partitionBy("customer_id").orderBy("year")
    ranked = panel.select("customer_id", "year", "segment", segment_rank("segment").alias("segment_rank"))
    prev = ranked.select(
        "*", F.lag("year").over(w).alias("previous_year"),
        F.lag("segment").over(w).alias("previous_segment"),
        F.lag("segment_rank").over(w).alias("previous_segment_rank"))
    consecutive = F.col("year") - F.col("previous_year") == 1
    movement = (F.when(F.col("previous_year").isNull() | ~consecutive, F.lit(None).cast("string"))
                .when(F.col("segment_rank") > F.col("previous_segment_rank"), "Upgrade")
                .when(F.col("segment_rank") < F.col("previous_segment_rank"), "Downgrade")
                .otherwise("Stay"))
    return prev.select("customer_id", F.col("year").cast("int"), "segment",
                       F.col("segment_rank").cast("int"), F.col("previous_year").cast("int"),
                       "previous_segment", F.col("previous_segment_rank").cast("int"),
                       movement.alias("movement"))


def mart_customer_yearly(snapshots: DataFrame, movement: DataFrame, behavior: DataFrame) -> DataFrame:
    """The 18-column yearly panel at (customer, year)."""
    joined = (snapshots.join(movement, ["customer_id", "year"])
              .join(behavior, ["customer_id", "year"], "left"))
    return joined.select(
        "customer_id", "year", "previous_year", "previous_segment", "segment", "previous_segment_rank",
        "segment_rank", "movement", "recency", "frequency", "monetary", "average_order_value",
        "units_purchased",
        F.coalesce("orders_in_year", F.lit(0)).cast("bigint").alias("orders_in_year"),
        F.coalesce("revenue_in_year", F.lit(0.0)).alias("revenue_in_year"),
        F.coalesce("units_in_year", F.lit(0)).cast("bigint").alias("units_in_year"),
        "aov_in_year", "median_days_between_purchases")
