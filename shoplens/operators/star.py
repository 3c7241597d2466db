"""Star schema: calendar, dimensions, facts and the sales-promotion bridge."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from shoplens.functions.keys import date_key, hash_key
from shoplens.operators.enrich import copies_once


def _bounds(df: DataFrame, *cols: str) -> DataFrame:
    lows = [F.min(c) for c in cols]
    highs = [F.max(c) for c in cols]
    if len(cols) == 1:
        return df.agg(lows[0].alias("lo"), highs[0].alias("hi"))
    return df.agg(F.least(*lows).alias("lo"), F.greatest(*highs).alias("hi"))


def dim_date(customers: DataFrame, orders: DataFrame, shipments: DataFrame, returns: DataFrame,
             reviews: DataFrame, inventory: DataFrame, web_traffic: DataFrame,
             promotions: DataFrame) -> DataFrame:
    """One row per day between the earliest and latest business date, both included."""
    parts = [
        _bounds(customers, "signup_date"),
        _bounds(orders, "order_date"),
        _bounds(shipments, "ship_date", "delivery_date"),
        _bounds(returns, "return_date"),
        _bounds(reviews, "review_date"),
        _bounds(inventory, "snapshot_date"),
        _bounds(web_traffic, "traffic_date"),
        _bounds(promotions, "start_date", "end_date"),
    ]
    span = reduce(DataFrame.unionByName, parts).agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("full_date"))
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_key"),
        d,
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.date_format(d, "yyyy-MM").alias("month_year"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        (F.weekday(d) >= 5).alias("is_weekend"),
    )


def dim_customer(customers: DataFrame) -> DataFrame:
    return copies_once(customers, ["customer_id"]).select(
        F.col("customer_id").alias("customer_key"), "customer_id", "signup_date", "gender",
        "age_group", "acquisition_channel")


def dim_geography(locations: DataFrame) -> DataFrame:
    return locations.distinct().select(F.col("zip").alias("geography_key"), "zip", "city",
                                       "district", "region")


def dim_product(products: DataFrame) -> DataFrame:
    return products.select(
        F.col("product_id").alias("product_key"), "product_id", "product_name", "category",
        "segment", "size", "color", F.col("price").alias("list_price"), "cogs")


def dim_promotion(promotions: DataFrame) -> DataFrame:
    return promotions.select(hash_key("promo_id").alias("promotion_key"), *promotions.columns)


def dim_traffic_source(web_traffic: DataFrame) -> DataFrame:
    return (web_traffic.select("traffic_source").distinct()
            .select(hash_key("traffic_source").alias("traffic_source_key"), "traffic_source"))


def fact_sales(lines: DataFrame) -> DataFrame:
    """Delivered order lines with hashed keys and money measures."""
    return lines.where(F.col("is_completed_order")).select(
        hash_key("order_id", "product_id").alias("sales_key"),
        hash_key("order_id").alias("order_key"),
        "order_id",
        date_key("order_date").alias("date_key"),
        F.col("product_id").alias("product_key"),
        F.col("customer_id").alias("customer_key"),
        F.col("zip").alias("geography_key"),
        "quantity",
        F.col("average_unit_price").alias("unit_price"),
        "discount_amount", "gross_sales", "net_sales", "cogs_amount", "gross_profit",
    )


def fact_order(enriched_orders: DataFrame) -> DataFrame:
    return enriched_orders.select(
        hash_key("order_id").alias("order_key"),
        "order_id",
        date_key("order_date").alias("order_date_key"),
        date_key("ship_date").alias("ship_date_key"),
        date_key("delivery_date").alias("delivery_date_key"),
        F.col("customer_id").alias("customer_key"),
        F.col("zip").alias("geography_key"),
        "order_status", "device_type", "order_source", "payment_method", "payment_value",
        "shipping_fee", "installments", "delivery_days",
    )


def fact_return(returns: DataFrame, orders: DataFrame) -> DataFrame:
    """Returns whose order exists, with the order's customer and zip."""
    order_keys = copies_once(orders.select("order_id", "customer_id", "zip"), ["order_id"])
    joined = copies_once(returns, ["return_id"]).join(order_keys, "order_id")
    return joined.select(
        hash_key("return_id").alias("return_key"),
        hash_key("order_id").alias("order_key"),
        "return_id", "order_id",
        date_key("return_date").alias("return_date_key"),
        F.col("product_id").alias("product_key"),
        F.col("customer_id").alias("customer_key"),
        F.col("zip").alias("geography_key"),
        "return_quantity", "refund_amount", "return_reason",
    )


def fact_inventory_snapshot(inventory: DataFrame) -> DataFrame:
    return copies_once(inventory, ["snapshot_date", "product_id"]).select(
        hash_key("snapshot_date", "product_id").alias("inventory_snapshot_key"),
        date_key("snapshot_date").alias("snapshot_date_key"),
        F.col("product_id").alias("product_key"),
        "stock_on_hand", "units_received", "units_sold", "stockout_days", "days_of_supply",
        "fill_rate", "sell_through_rate",
        F.col("is_stockout").alias("stockout_flag"),
        F.col("is_overstock").alias("overstock_flag"),
        F.col("requires_reorder").alias("reorder_flag"),
    )


def fact_web_traffic(web_traffic: DataFrame) -> DataFrame:
    return web_traffic.distinct().select(
        hash_key("traffic_date", "traffic_source").alias("web_traffic_key"),
        date_key("traffic_date").alias("date_key"),
        hash_key("traffic_source").alias("traffic_source_key"),
        "sessions", "unique_visitors", "page_views", "bounce_rate", "avg_session_duration_seconds",
    )


def bridge_sales_promotion(items: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per delivered (order, product, promotion) with its lowest slot number."""
    slots = items.select(
        "order_id", "product_id",
        F.inline(F.array(
            F.struct(F.col("promo_id").alias("promo_id"), F.lit(1).alias("promotion_sequence")),
            F.struct(F.col("secondary_promo_id").alias("promo_id"),
                     F.lit(2).alias("promotion_sequence")))))
    applied = (slots.where(F.col("promo_id").isNotNull())
               .groupBy("order_id", "product_id", "promo_id")
               .agg(F.min("promotion_sequence").alias("promotion_sequence")))
    delivered = orders.where(F.col("order_status") == "delivered").select("order_id")
    kept = applied.join(delivered, "order_id", "left_semi")
    return kept.select(
        hash_key("order_id", "product_id", "promo_id").alias("sales_promotion_key"),
        hash_key("order_id", "product_id").alias("sales_key"),
        hash_key("promo_id").alias("promotion_key"),
        F.col("promotion_sequence").cast("int").alias("promotion_sequence"),
    )
