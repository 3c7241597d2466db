"""A stored table in monthly parts that a batch of changed keys can update in place.

Every month is a folder of its own that is never written again.  A published version lists the
folders that make up the table; a refresh writes new folders for the months it touches and then
publishes a new list.  Until then, and after a failure, readers see the table as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shoplens.sources import sinks

UNDATED = "undated"


class MonthlyTable:
    """The table below ``root`` with one folder per month of ``month``, a date or a yyyymmdd key."""

    def __init__(self, spark: SparkSession, root: str, month: str, key: str):
        self.spark, self.root, self.month, self.key = spark, root.rstrip("/"), month, key

    def _month_of(self, df: DataFrame) -> Column:
        value = F.col(self.month).cast("string")
        return F.coalesce(F.substring(F.regexp_replace(value, "-", ""), 1, 6), F.lit(UNDATED)).alias("_month")

    def folders(self) -> dict[str, str]:
        """The current folder of each month, a short list however large the table is."""
        version = sinks.current_version(self.spark, self.root)
        if version is None:
            raise FileNotFoundError(f"no published table below {self.root}")
        return {row.month: row.folder for row in self.spark.read.parquet(f"{version}/months").collect()}

    def _read(self, folders: list[str], schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def rows(self) -> DataFrame:
        folders = self.folders()
        return self._read(list(folders.values()), self._schema())

    def _schema(self):
        return self.spark.read.parquet(f"{sinks.current_version(self.spark, self.root)}/schema").schema

    def _write(self, rows: DataFrame) -> dict[str, str]:
        """Write rows into new folders, one per month, and return those that were written."""
        folder = f"{self.root}/data-{uuid.uuid4().hex}"
        # Few files per month, and a large month is split over several tasks.
        rows.select("*", self._month_of(rows)).hint("rebalance", "_month").write.partitionBy("_month").parquet(folder)
        written = self.spark.read.schema("_month string").parquet(folder)
        months = [row[0] for row in written.distinct().collect()]
        return {month: f"{folder}/_month={month}" for month in months}

    def _publish(self, folders: dict[str, str], rows: DataFrame) -> None:
        version = sinks.new_version(self.root)
        self.spark.createDataFrame(sorted(folders.items()), "month string, folder string").coalesce(1).write.parquet(f"{version}/months")
        rows.limit(0).write.parquet(f"{version}/schema")
        sinks.publish(self.spark, version)

    def create(self, rows: DataFrame) -> None:
        """Write ``rows`` as the whole table."""
        self._publish(self._write(rows), rows)

    def replace_keys(self, keys: DataFrame, rows: DataFrame) -> list[str]:
        """Replace all stored rows of ``keys`` by ``rows``; returns the months that were written.

        Keys without new rows disappear.  Only months that hold or held rows of these keys are
        written, so the cost follows the batch; of the other months only the key column is read.
        Applying a batch again gives the same table.
        """
        folders, schema = self.folders(), self._schema()
        keys = keys.select(self.key).distinct()
        stored = self._read(list(folders.values()), schema)
        held = stored.select(self.key, self.month).join(keys, self.key, "left_semi").select(self._month_of(stored))
        touched = {row[0] for row in held.unionAll(rows.select(self._month_of(rows))).distinct().collect()}
        if not touched:
            return []
        old = self._read([folders[month] for month in sorted(touched & folders.keys())], schema)
        kept = old.join(keys, self.key, "left_anti")
        written = self._write(kept.unionByName(rows.select(*kept.columns)))
        self._publish({month: folder for month, folder in folders.items() if month not in touched} | written, old)
        return sorted(touched)
