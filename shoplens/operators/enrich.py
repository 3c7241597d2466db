"""Enrichment: order lines, orders and customer lifetime metrics.

Shuffles are arranged on the order key: lines are hash-partitioned by order_id
once, aggregated to the (order, product) grain inside that partitioning and
joined to the orders without a second exchange.  Dimension-sized sides
(products) are left to adaptive execution, which broadcasts them only when their
measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

COMPLETED = "delivered"
RETURNED = "returned"
FULFILLED = (COMPLETED, RETURNED)


def copies_once(df: DataFrame, key: list[str]) -> DataFrame:
    """Remove exact repeats of a table whose rows are copies whenever their key is equal.

    For such tables one row per key is the same as one row per distinct row, and
    deduplicating on the key alone hash-partitions the result by that key, which
    the following join on the key reuses instead of shuffling again.
    """
    return df.dropDuplicates(key)


def status_flags(status: str = "order_status") -> list:
    """Completed, returned and fulfilled flags; NULL when the status is NULL."""
    s = F.col(status)
    return [
        (s == F.lit(COMPLETED)).alias("is_completed_order"),
        (s == F.lit(RETURNED)).alias("is_returned_order"),
        s.isin(*FULFILLED).alias("is_fulfilled_order"),
    ]


def order_lines(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """One row per (order, product) whose order and product both exist.

    ``items``, ``orders`` and ``products`` are staged tables.  Every line counts,
    repeated lines included; exact repeated orders and products count once.
    """
    lines = (items
             .repartition("order_id")
             .groupBy("order_id", "product_id")
             .agg(F.sum("quantity").alias("quantity"),
                  F.sum(F.col("unit_price") * F.col("quantity")).alias("gross_sales"),
                  F.sum("discount_amount").alias("discount_amount")))
    order_attrs = copies_once(orders.select("order_id", "order_date", "customer_id", "zip", "order_status"),
                              ["order_id"])
    product_cost = products.select("product_id", "cogs").distinct()
    joined = (lines.join(order_attrs, "order_id")
              .join(product_cost, "product_id"))
    net = F.col("gross_sales") - F.col("discount_amount")
    cogs_amount = F.col("quantity") * F.col("cogs")
    return joined.select(
        "order_id", "product_id", "order_date", "customer_id", "zip", "order_status",
        *status_flags(),
        F.col("quantity").cast("bigint").alias("quantity"),
        F.try_divide(F.col("gross_sales"), F.when(F.col("quantity") != 0, F.col("quantity")))
        .alias("average_unit_price"),
        "discount_amount",
        "gross_sales",
        net.alias("net_sales"),
        cogs_amount.alias("cogs_amount"),
        (net - cogs_amount).alias("gross_profit"),
    )


def orders_enriched(orders: DataFrame, payments: DataFrame, shipments: DataFrame) -> DataFrame:
    """Every distinct order with its payment, shipment, delivery time and flags."""
    order_rows = copies_once(orders, ["order_id"])
    paid = (payments.distinct().groupBy("order_id")
            .agg(F.sum("payment_value").alias("payment_value"),
                 F.max("installments").alias("installments"),
                 F.min("payment_method").alias("paid_method")))
    shipped = copies_once(shipments, ["order_id"]).select("order_id", "ship_date", "delivery_date", "shipping_fee")
    joined = order_rows.join(paid, "order_id", "left").join(shipped, "order_id", "left")
    return joined.select(
        "order_id", "order_date", "ship_date", "delivery_date", "customer_id", "zip",
        "order_status", "device_type", "order_source",
        F.coalesce("paid_method", "payment_method").alias("payment_method"),
        "payment_value", "shipping_fee", "installments",
        F.datediff("delivery_date", "order_date").alias("delivery_days"),
        *status_flags(),
    )


def reference_date(orders: DataFrame) -> DataFrame:
    """One row: the latest order date of any order and status."""
    return orders.agg(F.max("order_date").alias("reference_date"))


def customer_metrics(customers: DataFrame, enriched_orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Lifetime counts, dates, value and cancellation rate of every customer.

    ``enriched_orders`` holds one row per order, so the distinct order counts are
    plain conditional counts and need no distinct aggregation.
    """
    status = F.col("order_status")
    per_customer = (enriched_orders.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.count("order_id").alias("total_order_count"),
                         F.count_if(status == "delivered").alias("completed_order_count"),
                         F.count_if(status == "returned").alias("returned_order_count"),
                         F.count_if(status == "cancelled").alias("cancelled_order_count"),
                         F.min("order_date").alias("first_order_date"),
                         F.max("order_date").alias("latest_order_date"),
                         F.min(F.when(status == "delivered", F.col("order_date")))
                         .alias("first_completed_order_date"),
                         F.max(F.when(status == "delivered", F.col("order_date")))
                         .alias("latest_completed_order_date")))
    completed_orders = (lines.where(F.col("is_completed_order") & F.col("customer_id").isNotNull())
                        .groupBy("customer_id", "order_id")
                        .agg(F.sum("quantity").alias("q"), F.sum("gross_sales").alias("g"),
                             F.sum("net_sales").alias("n"), F.sum("gross_profit").alias("p")))
    value = (completed_orders.groupBy("customer_id")
             .agg(F.sum("q").alias("lifetime_order_quantity"),
                  F.sum("g").alias("lifetime_gross_sales"),
                  F.sum("n").alias("lifetime_net_sales"),
                  F.sum("p").alias("lifetime_gross_profit"),
                  F.avg("n").alias("average_order_value")))
    ref = F.broadcast(reference_date(enriched_orders))
    base = copies_once(customers, ["customer_id"]).select("customer_id", "signup_date", "gender", "age_group",
                                                          "acquisition_channel")
    joined = (base.join(per_customer, "customer_id", "left")
              .join(value, "customer_id", "left")
              .crossJoin(ref))
    zero = F.lit(0)
    total = F.coalesce("total_order_count", zero)
    cancelled = F.coalesce("cancelled_order_count", zero)
    completed = F.coalesce("completed_order_count", zero)
    return joined.select(
        "customer_id", "signup_date", "gender", "age_group", "acquisition_channel", "reference_date",
        total.cast("bigint").alias("total_order_count"),
        completed.cast("bigint").alias("completed_order_count"),
        F.coalesce("returned_order_count", zero).cast("bigint").alias("returned_order_count"),
        cancelled.cast("bigint").alias("cancelled_order_count"),
        "first_order_date", "latest_order_date", "first_completed_order_date",
        "latest_completed_order_date",
        F.datediff("reference_date", "latest_order_date").alias("days_since_latest_order"),
        F.datediff("reference_date", "signup_date").alias("customer_tenure_days"),
        F.coalesce(F.try_divide(cancelled.cast("double"), F.when(total != 0, total)), F.lit(0.0))
        .alias("cancellation_rate"),
        F.coalesce("lifetime_order_quantity", zero).cast("bigint").alias("lifetime_order_quantity"),
        F.coalesce("lifetime_gross_sales", F.lit(0.0)).alias("lifetime_gross_sales"),
        F.coalesce("lifetime_net_sales", F.lit(0.0)).alias("lifetime_net_sales"),
        F.coalesce("lifetime_gross_profit", F.lit(0.0)).alias("lifetime_gross_profit"),
        F.coalesce("average_order_value", F.lit(0.0)).alias("average_order_value"),
        (completed > 1).alias("is_repeat_customer"),
    )


def fulfilled_orders(lines: DataFrame) -> DataFrame:
    """One row per fulfilled (delivered or returned) order with units and revenue."""
    return (lines.where(F.col("is_fulfilled_order"))
            .groupBy("customer_id", "order_id", "order_date")
            .agg(F.sum("quantity").alias("quantity"), F.sum("net_sales").alias("revenue")))
