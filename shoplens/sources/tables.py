"""The shop's raw tables as the loader receives them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The twelve raw tables of the shop and their Spark schemas.
RAW_SCHEMAS: dict[str, str] = {
    "customers": "customer_id BIGINT, zip INT, city STRING, signup_date DATE, gender STRING, "
                 "age_group STRING, acquisition_channel STRING",
    "locations": "zip INT, city STRING, region STRING, district STRING",
    "products": "product_id BIGINT, product_name STRING, category STRING, segment STRING, "
                "size STRING, color STRING, price DOUBLE, cogs DOUBLE",
    "promotions": "promo_id STRING, promo_name STRING, promo_type STRING, discount_value DOUBLE, "
                  "start_date DATE, end_date DATE, applicable_category STRING, promo_channel STRING, "
                  "stackable_flag SMALLINT, min_order_value INT",
    "shop_orders": "order_id BIGINT, order_date DATE, customer_id BIGINT, zip INT, order_status STRING, "
                   "payment_method STRING, device_type STRING, order_source STRING",
    "order_items": "order_id BIGINT, product_id BIGINT, quantity INT, unit_price DOUBLE, "
                   "discount_amount DOUBLE, promo_id STRING, promo_id_2 STRING",
    "payments": "order_id BIGINT, payment_method STRING, payment_value DOUBLE, installments INT",
    "shipments": "order_id BIGINT, ship_date DATE, delivery_date DATE, shipping_fee DOUBLE",
    "order_returns": "return_id STRING, order_id BIGINT, product_id BIGINT, return_date DATE, "
                     "return_reason STRING, return_quantity INT, refund_amount DOUBLE",
    "reviews": "review_id STRING, order_id BIGINT, product_id BIGINT, customer_id BIGINT, "
               "review_date DATE, rating INT, review_title STRING",
    "inventory": "snapshot_date DATE, product_id BIGINT, stock_on_hand INT, units_received INT, "
                 "units_sold INT, stockout_days INT, days_of_supply DOUBLE, fill_rate DOUBLE, "
                 "stockout_flag SMALLINT, overstock_flag SMALLINT, reorder_flag SMALLINT, "
                 "sell_through_rate DOUBLE, product_name STRING, category STRING, segment STRING, "
                 "year INT, month INT",
    "web_traffic": "date DATE, sessions INT, unique_visitors INT, page_views INT, bounce_rate DOUBLE, "
                   "avg_session_duration_sec DOUBLE, traffic_source STRING",
}

RAW_TABLES = tuple(RAW_SCHEMAS)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


class RawTables:
    """Lazily opened raw tables of one folder, each read at most once per run."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_SCHEMAS:
            raise AttributeError(name)
        return self[name]

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "RawTables":
        tables = cls(spark, "")
        tables._cache.update(frames)
        return tables
