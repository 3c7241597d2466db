"""The warehouse as lazily built layers over one set of raw tables.

Each property is built once per ``Warehouse`` and returns a lazy DataFrame, so a
job that needs several layers composes them into one logical plan and Spark
reuses identical exchanges.  Layers that several later stages read more than once
(order lines and fulfilled orders) can be persisted with ``persist_core``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import enrich, marts, staging, star
from shoplens.sources.tables import RawTables


class Warehouse:
    def __init__(self, raw: RawTables):
        self.raw = raw
        self.spark: SparkSession = raw.spark
        self._persisted: list[DataFrame] = []

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Warehouse":
        return cls(RawTables(spark, folder))

    def stage(self, name: str) -> DataFrame:
        fn, table = staging.STAGES[name]
        return fn(self.raw[table])

    # staged tables
    @cached_property
    def customers(self) -> DataFrame:
        return self.stage("stage_customers")

    @cached_property
    def locations(self) -> DataFrame:
        return self.stage("stage_locations")

    @cached_property
    def products(self) -> DataFrame:
        return self.stage("stage_products")

    @cached_property
    def orders(self) -> DataFrame:
        return self.stage("stage_orders")

    @cached_property
    def order_items(self) -> DataFrame:
        return self.stage("stage_order_items")

    @cached_property
    def payments(self) -> DataFrame:
        return self.stage("stage_payments")

    @cached_property
    def shipments(self) -> DataFrame:
        return self.stage("stage_shipments")

    @cached_property
    def returns(self) -> DataFrame:
        return self.stage("stage_returns")

    @cached_property
    def reviews(self) -> DataFrame:
        return self.stage("stage_reviews")

    @cached_property
    def inventory(self) -> DataFrame:
        return self.stage("stage_inventory")

    @cached_property
    def web_traffic(self) -> DataFrame:
        return self.stage("stage_web_traffic")

    @cached_property
    def promotions(self) -> DataFrame:
        return self.stage("stage_promotions")

    # enrichment
    @cached_property
    def order_lines(self) -> DataFrame:
        return enrich.order_lines(self.order_items, self.orders, self.products)

    @cached_property
    def orders_enriched(self) -> DataFrame:
        return enrich.orders_enriched(self.orders, self.payments, self.shipments)

    @cached_property
    def customer_metrics(self) -> DataFrame:
        return enrich.customer_metrics(self.customers, self.orders_enriched, self.order_lines)

    @cached_property
    def fulfilled_orders(self) -> DataFrame:
        return enrich.fulfilled_orders(self.order_lines)

    # star schema
    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.customers, self.orders, self.shipments, self.returns, self.reviews,
                             self.inventory, self.web_traffic, self.promotions)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return star.dim_customer(self.customers)

    @cached_property
    def dim_geography(self) -> DataFrame:
        return star.dim_geography(self.locations)

    @cached_property
    def dim_product(self) -> DataFrame:
        return star.dim_product(self.products)

    @cached_property
    def dim_promotion(self) -> DataFrame:
        return star.dim_promotion(self.promotions)

    @cached_property
    def dim_traffic_source(self) -> DataFrame:
        return star.dim_traffic_source(self.web_traffic)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return star.fact_sales(self.order_lines)

    @cached_property
    def fact_order(self) -> DataFrame:
        return star.fact_order(self.orders_enriched)

    @cached_property
    def fact_return(self) -> DataFrame:
        return star.fact_return(self.returns, self.orders)

    @cached_property
    def fact_inventory_snapshot(self) -> DataFrame:
        return star.fact_inventory_snapshot(self.inventory)

    @cached_property
    def fact_web_traffic(self) -> DataFrame:
        return star.fact_web_traffic(self.web_traffic)

    @cached_property
    def bridge_sales_promotion(self) -> DataFrame:
        return star.bridge_sales_promotion(self.order_items, self.orders)

    # customer mart
    @cached_property
    def mart_customer(self) -> DataFrame:
        return marts.mart_customer(self.customers, self.locations, self.orders, self.fulfilled_orders)

    def persist_core(self) -> "Warehouse":
        """Keep order lines and fulfilled orders for jobs that read them many times.

        Persisted data spills to disk and is recomputed from lineage if an
        executor is lost.
        """
        for name in ("order_lines", "fulfilled_orders"):
            df = getattr(self, name).persist(StorageLevel.MEMORY_AND_DISK)
            self.__dict__[name] = df
            self._persisted.append(df)
        return self

    def materialize(self, names: list[str]) -> "Warehouse":
        """Store the named layers (in dependency order) and continue from the stored
        rows, so jobs that run many checks over them plan against short plans."""
        from shoplens.session import store
        for name in names:
            self.__dict__[name] = store(getattr(self, name), name)
        return self

    def release(self) -> None:
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()
