"""Staging: typed and cleaned copies of the raw tables, one row per raw row.

Every function keeps every row (repeats included) and never drops or nulls a
value outside the allowed lists; the quality checks report those instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shoplens.functions.text import blank_to_null, normalize, title_case


def _flag(c: str):
    """A 0/1 flag as a boolean: true for 1, false for any other number, NULL stays NULL."""
    return F.col(c) == F.lit(1)


def stage_customers(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("customer_id").cast("bigint"),
        F.col("zip").cast("int"),
        title_case(F.trim("city")).alias("city"),
        F.col("signup_date").cast("date"),
        normalize("gender").alias("gender"),
        F.trim("age_group").alias("age_group"),
        normalize("acquisition_channel").alias("acquisition_channel"),
    )


def stage_locations(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("zip").cast("int"),
        title_case(F.trim("city")).alias("city"),
        normalize("region").alias("region"),
        F.trim("district").alias("district"),
    )


def stage_products(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("product_id").cast("bigint"),
        F.trim("product_name").alias("product_name"),
        normalize("category").alias("category"),
        normalize("segment").alias("segment"),
        F.upper(F.trim("size")).alias("size"),
        normalize("color").alias("color"),
        F.col("price").cast("double"),
        F.col("cogs").cast("double"),
    )


def stage_orders(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("order_id").cast("bigint"),
        F.col("order_date").cast("date"),
        F.col("customer_id").cast("bigint"),
        F.col("zip").cast("int"),
        normalize("order_status").alias("order_status"),
        normalize("payment_method").alias("payment_method"),
        normalize("device_type").alias("device_type"),
        normalize("order_source").alias("order_source"),
    )


def stage_order_items(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("order_id").cast("bigint"),
        F.col("product_id").cast("bigint"),
        F.col("quantity").cast("int"),
        F.col("unit_price").cast("double"),
        F.col("discount_amount").cast("double"),
        blank_to_null("promo_id").alias("promo_id"),
        blank_to_null("promo_id_2").alias("secondary_promo_id"),
    )


def stage_payments(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("order_id").cast("bigint"),
        normalize("payment_method").alias("payment_method"),
        F.col("payment_value").cast("double"),
        F.col("installments").cast("int"),
    )


def stage_shipments(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("order_id").cast("bigint"),
        F.col("ship_date").cast("date"),
        F.col("delivery_date").cast("date"),
        F.col("shipping_fee").cast("double"),
    )


def stage_returns(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.trim("return_id").alias("return_id"),
        F.col("order_id").cast("bigint"),
        F.col("product_id").cast("bigint"),
        F.col("return_date").cast("date"),
        normalize("return_reason").alias("return_reason"),
        F.col("return_quantity").cast("int"),
        F.col("refund_amount").cast("double"),
    )


def stage_reviews(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.trim("review_id").alias("review_id"),
        F.col("order_id").cast("bigint"),
        F.col("product_id").cast("bigint"),
        F.col("customer_id").cast("bigint"),
        F.col("review_date").cast("date"),
        F.col("rating").cast("int"),
        F.trim("review_title").alias("review_title"),
    )


def stage_inventory(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("snapshot_date").cast("date"),
        F.col("product_id").cast("bigint"),
        F.col("stock_on_hand").cast("int"),
        F.col("units_received").cast("int"),
        F.col("units_sold").cast("int"),
        F.col("stockout_days").cast("int"),
        F.col("days_of_supply").cast("double"),
        F.col("fill_rate").cast("double"),
        _flag("stockout_flag").alias("is_stockout"),
        _flag("overstock_flag").alias("is_overstock"),
        _flag("reorder_flag").alias("requires_reorder"),
        F.col("sell_through_rate").cast("double"),
        F.trim("product_name").alias("product_name"),
        normalize("category").alias("category"),
        normalize("segment").alias("segment"),
        F.col("year").cast("int"),
        F.col("month").cast("int"),
    )


def stage_web_traffic(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("date").cast("date").alias("traffic_date"),
        F.col("sessions").cast("int"),
        F.col("unique_visitors").cast("int"),
        F.col("page_views").cast("int"),
        F.col("bounce_rate").cast("double"),
        F.col("avg_session_duration_sec").cast("double").alias("avg_session_duration_seconds"),
        normalize("traffic_source").alias("traffic_source"),
    )


def stage_promotions(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.trim("promo_id").alias("promo_id"),
        F.trim("promo_name").alias("promo_name"),
        normalize("promo_type").alias("promo_type"),
        F.col("discount_value").cast("double"),
        F.col("start_date").cast("date"),
        F.col("end_date").cast("date"),
        F.lower(blank_to_null("applicable_category")).alias("applicable_category"),
        normalize("promo_channel").alias("promo_channel"),
        _flag("stackable_flag").alias("is_stackable"),
        F.col("min_order_value").cast("int"),
    )


# Staging function and raw table of every staged table.
STAGES = {
    "stage_customers": (stage_customers, "customers"),
    "stage_locations": (stage_locations, "locations"),
    "stage_products": (stage_products, "products"),
    "stage_orders": (stage_orders, "shop_orders"),
    "stage_order_items": (stage_order_items, "order_items"),
    "stage_payments": (stage_payments, "payments"),
    "stage_shipments": (stage_shipments, "shipments"),
    "stage_returns": (stage_returns, "order_returns"),
    "stage_reviews": (stage_reviews, "reviews"),
    "stage_inventory": (stage_inventory, "inventory"),
    "stage_web_traffic": (stage_web_traffic, "web_traffic"),
    "stage_promotions": (stage_promotions, "promotions"),
}
