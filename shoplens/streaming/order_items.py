"""Ingest order-line CSV files as they land, typed and staged, exactly once.

A file-source stream with the fixed order_items schema picks up new files in
the landing folder; each micro-batch is staged and appended to a Parquet table
by the file sink.  The checkpoint records which files were committed and the
sink's metadata log records which output files belong to committed batches, so
a restart resumes after the last committed file and never adds a file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.staging import stage_order_items
from shoplens.sources.tables import RAW_SCHEMAS


def order_items_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = (spark.readStream.schema(RAW_SCHEMAS["order_items"])
              .option("header", "true").option("escape", '"').option("multiLine", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return stage_order_items(reader.csv(landing))


def run_order_items_load(spark: SparkSession, landing: str, table: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Process every file present now, append the staged rows to ``table`` and stop."""
    query = (order_items_stream(spark, landing, max_files_per_trigger).writeStream
             .format("parquet").option("path", table).option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()


def staged_order_items(spark: SparkSession, table: str) -> DataFrame:
    """The staged order-lines table as committed so far."""
    return spark.read.schema(
        "order_id BIGINT, product_id BIGINT, quantity INT, unit_price DOUBLE, discount_amount DOUBLE, "
        "promo_id STRING, secondary_promo_id STRING").parquet(table)
