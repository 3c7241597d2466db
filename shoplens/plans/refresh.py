"""Bring the stored sales fact up to date from new and changed orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import enrich, star
from shoplens.session import store
from shoplens.sources.monthly import MonthlyTable


def sales_table(spark: SparkSession, root: str) -> MonthlyTable:
    return MonthlyTable(spark, root, month="date_key", key="order_id")


def refresh_sales(table: MonthlyTable, orders: DataFrame, items: DataFrame, products: DataFrame) -> list[str]:
    """Apply a batch of staged ``orders`` with all their staged order lines to the stored fact.

    Lines of delivered orders are added or replaced, those of all other orders in the batch removed.
    ``items`` may hold lines of other orders, which are left out.  Returns the months written.
    """
    lines = enrich.order_lines(items.join(orders.select("order_id").distinct(), "order_id", "left_semi"), orders, products)
    # Stored, because the rows are read once to find their months and once to write them.
    return table.replace_keys(orders, store(star.fact_sales(lines), "sales-batch"))
