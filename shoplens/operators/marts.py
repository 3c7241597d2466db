"""The customer mart and its status report."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shoplens.operators.enrich import copies_once, reference_date

STATUSES = ("active", "at_risk", "churned", "prospect")
ACTIVE_DAYS = 30
AT_RISK_DAYS = 90


def location_by_zip(locations: DataFrame) -> DataFrame:
    """One location per zip: among differently spelled rows, the smallest city."""
    return (locations.where(F.col("zip").isNotNull())
            .groupBy("zip")
            .agg(F.min(F.struct("city", "district", "region")).alias("loc"))
            .select("zip", "loc.city", "loc.district", "loc.region"))


def mart_customer(customers: DataFrame, locations: DataFrame, orders: DataFrame,
                  fulfilled: DataFrame, segments: DataFrame | None = None,
                  active_days: int = ACTIVE_DAYS, at_risk_days: int = AT_RISK_DAYS) -> DataFrame:
    """Every customer with location, fulfilled purchase history, status and segment.

    ``segments`` is an optional score table (customer_id, segment_name); without it
    rfm_segment is NULL, which breaks the cycle between scoring and the mart.
    """
    history = (fulfilled.where(F.col("customer_id").isNotNull())
               .groupBy("customer_id")
               .agg(F.min("order_date").alias("first_order_date"),
                    F.max("order_date").alias("last_order_date"),
                    F.count("order_id").alias("total_orders"),
                    F.sum("quantity").alias("total_quantity"),
                    F.sum("revenue").alias("total_revenue"),
                    F.avg("revenue").alias("average_order_value")))
    ref = F.broadcast(reference_date(orders))
    base = copies_once(customers, ["customer_id"])
    joined = (base.join(location_by_zip(locations).withColumnRenamed("city", "loc_city"), "zip", "left")
              .join(history, "customer_id", "left")
              .crossJoin(ref))
    if segments is not None:
        seg = segments.select("customer_id", F.col("segment_name").alias("rfm_segment"))
        joined = joined.join(seg, "customer_id", "left")
    else:
        joined = joined.withColumn("rfm_segment", F.lit(None).cast("string"))
    days = F.datediff("reference_date", "last_order_date")
    orders_n = F.coalesce("total_orders", F.lit(0)).cast("bigint")
    status = (F.when(F.col("total_orders").isNull(), "prospect")
              .when(days <= active_days, "active")
              .when(days <= at_risk_days, "at_risk")
              .otherwise("churned"))
    return joined.select(
        F.col("customer_id").alias("customer_key"), "customer_id", "signup_date", "gender", "age_group",
        "acquisition_channel", F.col("loc_city").alias("city"), "district", "region",
        "first_order_date", "last_order_date", days.alias("days_since_last_purchase"),
        status.alias("customer_status"),
        orders_n.alias("total_orders"),
        F.coalesce("total_quantity", F.lit(0)).cast("bigint").alias("total_quantity"),
        F.coalesce("total_revenue", F.lit(0.0)).alias("total_revenue"),
        F.coalesce("average_order_value", F.lit(0.0)).alias("average_order_value"),
        (orders_n >= 2).alias("is_repeat_customer"),
        "rfm_segment",
    )


def customer_status_summary(mart: DataFrame) -> DataFrame:
    """Customers, orders and revenue per status; all four statuses, zero-filled."""
    spark = mart.sparkSession
    statuses = spark.createDataFrame([(s,) for s in STATUSES], "customer_status string")
    per_status = (mart.groupBy("customer_status")
                  .agg(F.count(F.lit(1)).alias("customer_count"),
                       F.sum("total_orders").alias("total_orders"),
                       F.sum("total_revenue").alias("total_revenue")))
    grand = mart.agg(F.sum("total_revenue").alias("all_revenue"))
    joined = (F.broadcast(statuses).join(per_status, "customer_status", "left")
              .crossJoin(F.broadcast(grand)))
    count = F.coalesce("customer_count", F.lit(0)).cast("bigint")
    revenue = F.coalesce("total_revenue", F.lit(0.0))
    return joined.select(
        "customer_status",
        count.alias("customer_count"),
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        revenue.alias("total_revenue"),
        F.try_divide(revenue, F.when(count != 0, count)).alias("revenue_per_customer"),
        F.try_divide(100.0 * revenue, F.when(F.col("all_revenue") != 0, F.col("all_revenue")))
        .alias("revenue_share_pct"),
    )
