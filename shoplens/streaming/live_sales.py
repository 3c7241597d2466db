"""Running sales per day and category while order lines arrive.

Lines are read as a stream and joined with orders and products at rest.  Sums are kept as state
without a time limit, so no line is too late.  After every batch the whole result, one row per day
and category, is published as a new version.  A restart goes on after the last finished batch; a batch
that was cut off is taken again with the state from before it, so no line is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplens.functions.text import normalize
from shoplens.operators.enrich import FULFILLED, copies_once
from shoplens.sources import sinks
from shoplens.sources.tables import RAW_SCHEMAS

RESULT = "live_sales"


def running_sales(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, units and net sales of fulfilled orders by day and category, from raw tables.

    ``items`` may be a stream.  Every line counts, repeated ones too; repeated orders count once.
    Missing amounts add nothing.
    """
    fulfilled = copies_once(orders, ["order_id"]).where(normalize("order_status").isin(*FULFILLED)).select("order_id", "order_date")
    categories = products.select("product_id", normalize("category").alias("category"))
    lines = items.join(fulfilled, "order_id").join(categories, "product_id")
    amount = F.coalesce(F.col("unit_price") * F.col("quantity"), F.lit(0.0)) - F.coalesce("discount_amount", F.lit(0.0))
    return lines.groupBy("order_date", "category").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum(F.coalesce("quantity", F.lit(0))).cast("bigint").alias("units"),
        F.sum(amount).alias("net_sales"))


def update_sales(spark: SparkSession, landing: str, orders: DataFrame, products: DataFrame, table: str, checkpoint: str,
                 max_files: int | None = None) -> None:
    """Add every order line that has landed since the last run to the result at ``table``, then stop."""
    reader = spark.readStream.schema(RAW_SCHEMAS["order_items"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))

    def publish(result: DataFrame, batch: int) -> None:
        sinks.write_tables({RESULT: result}, table)

    query = (running_sales(reader.parquet(landing), orders, products).writeStream.outputMode("complete")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).foreachBatch(publish).start())
    query.awaitTermination()


def current_sales(spark: SparkSession, table: str) -> DataFrame:
    """The result after the last finished batch."""
    return sinks.read_tables(spark, table)[RESULT]
