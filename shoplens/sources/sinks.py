"""Table sinks: write modes, versioned all-or-nothing publishing and the mart export.

A set of tables is published as a new version folder; a marker file written
after the last table makes it visible.  Readers take the newest version with a
marker, so a failed run never exposes a partial set and a rerun after a stop
simply writes a new version.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

MODES = {"fail": "errorifexists", "replace": "overwrite", "append": "append"}
PUBLISHED = "_PUBLISHED"
DEFAULT_PREFIXES = ("dim_", "fact_", "mart_")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def write_table(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write ``df`` to the table at ``path``: mode fail, replace or append.

    fail raises if the table exists; replace overwrites it; append adds rows,
    columns matched by name.  Any other mode is an error and writes nothing.
    """
    if mode not in MODES:
        raise ValueError(f"unknown write mode {mode!r}; use one of {sorted(MODES)}")
    spark = df.sparkSession
    if mode == "append" and path_exists(spark, path):
        existing = spark.read.parquet(path).columns
        df = df.select(*existing)
    df.write.mode(MODES[mode]).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """One CSV report file with header, replacing an earlier report."""
    df.coalesce(1).write.mode("overwrite").option("header", "true").csv(path)


def new_version(root: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/v-{stamp}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, version: str) -> None:
    fs, p = _fs(spark, f"{version}/{PUBLISHED}")
    fs.create(p, False).close()


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest published version folder below ``root``."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return None
    versions = sorted(s.getPath().toString() for s in fs.listStatus(p)
                      if s.isDirectory() and s.getPath().getName().startswith("v-"))
    for v in reversed(versions):
        if fs.exists(_fs(spark, f"{v}/{PUBLISHED}")[1]):
            return v
    return None


def write_tables(tables: dict[str, DataFrame], root: str) -> tuple[str, DataFrame]:
    """Write every table into a new version folder and publish it only when all
    succeeded.  Returns the version and (table_name, row_count) of what was written."""
    if not tables:
        raise ValueError("no tables to write")
    spark = next(iter(tables.values())).sparkSession
    version = new_version(root)
    counts = []
    for name in sorted(tables):
        path = f"{version}/{name}"
        tables[name].write.mode("errorifexists").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    publish(spark, version)
    return version, spark.createDataFrame(counts, "table_name string, row_count bigint")


def read_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no published tables below {root}")
    fs, p = _fs(spark, version)
    names = sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())
    return {n: spark.read.parquet(f"{version}/{n}") for n in names}


def export_marts(tables: dict[str, DataFrame], out_dir: str, prefixes=DEFAULT_PREFIXES) -> DataFrame:
    """Snappy Parquet folder per table whose name starts with a prefix, in name order,
    replacing an earlier export; returns rows written per table."""
    chosen = sorted(n for n in tables if n.startswith(tuple(prefixes)))
    if not chosen:
        raise ValueError(f"no tables match prefixes {list(prefixes)}")
    spark = tables[chosen[0]].sparkSession
    counts = []
    for name in chosen:
        path = f"{out_dir.rstrip('/')}/{name}"
        tables[name].write.mode("overwrite").option("compression", "snappy").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
