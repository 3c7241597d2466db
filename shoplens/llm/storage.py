"""Where jobs keep intermediate tables: one shared folder that every executor sees."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, uniquely named folder for one job.

    It lies below the folder that ``spark.checkpoint.dir`` names, or below the
    session's warehouse folder where that setting is missing.
    """
    root = (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
            or spark.conf.get("spark.sql.warehouse.dir"))
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet into a new work folder and return the written rows.

    Later steps read the files instead of repeating the work, also after the loss
    of an executor.  The files stay, because the returned rows are read lazily.
    """
    folder = work_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
