"""Window helpers that stay safe when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def previous_value(df: DataFrame, key: str, order: list[Column], value: str, bucket: Column,
                   out: str) -> DataFrame:
    """``lag(value)`` over ``key`` in ``order``, computed in two levels.

    A plain window puts all rows of one key in one task.  Here rows are first
    windowed within (key, bucket), where the bucket is a coarse part of the order
    (for dates, their month), and the first row of each bucket takes the last
    value of the key's previous bucket from a small per-bucket summary.  ``bucket``
    must be non-decreasing along ``order`` (NULL buckets sort last).
    """
    b = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(key, "_bucket").orderBy(*order)
    with_lag = (b.withColumn("_prev", F.lag(value).over(inner))
                .withColumn("_pos", F.row_number().over(inner)))
    last_in_bucket = (with_lag.groupBy(key, "_bucket")
                      .agg(F.max_by(F.col(value), F.col("_pos")).alias("_last")))
    across = Window.partitionBy(key).orderBy(F.col("_bucket").asc_nulls_last())
    carried = last_in_bucket.select(key, "_bucket", F.lag("_last").over(across).alias("_carry"))
    joined = with_lag.join(
        carried,
        (with_lag[key].eqNullSafe(carried[key])) & (with_lag["_bucket"].eqNullSafe(carried["_bucket"])),
        "left").select(with_lag["*"], carried["_carry"])
    return (joined.withColumn(out, F.when(F.col("_pos") == 1, F.col("_carry")).otherwise(F.col("_prev")))
            .drop("_bucket", "_prev", "_pos", "_carry"))


def global_rank(df: DataFrame, order: list[Column], out: str = "rank",
                held: list[DataFrame] | None = None) -> DataFrame:
    """0-based position of every row in a total order, without a single-task window.

    The rows are range-partitioned and sorted by Spark; each partition's row count
    gives its offset, and the position is that offset plus the row's index inside
    its partition.  The sorted frame is persisted so both passes see the same
    partitioning; it is appended to ``held`` so the caller can release it after use.
    """
    sorted_rows = (df.orderBy(*order)
                   .withColumn("_pid", F.spark_partition_id())
                   .withColumn("_mid", F.monotonically_increasing_id())
                   .persist())
    if held is not None:
        held.append(sorted_rows)
    per_partition = sorted_rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"),
                                                   F.min("_mid").alias("_first"))
    offsets = per_partition.select(
        "_pid", "_first",
        (F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    ranked = sorted_rows.join(F.broadcast(offsets), "_pid").select(
        *df.columns,
        (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_mid") - F.col("_first")).alias(out))
    return ranked


def running_totals(df: DataFrame, value: str, cols: list[str], descending: bool = False,
                   buckets: int = 64, by: tuple | list = ()) -> DataFrame:
    """Inclusive running sums of ``cols`` over rows ordered by a distinct ``value``.

    ``by`` names non-null columns whose groups are summed apart.  The rows of each group are
    cut into ranges of similar size by approximate quantiles; range totals give each
    range's offset (at most ``buckets`` rows a group) and the running sum inside a
    range is a window over that range alone, so no task orders a whole group.  Adds
    ``cum_<col>`` for every column.
    """
    key = -F.col(value) if descending else F.col(value)
    d = df.withColumn("_v", key)
    cuts = [i / buckets for i in range(1, buckets)]
    bounds = d.groupBy(*by).agg(F.percentile_approx("_v", cuts, 10000).alias("_b"))
    b = (d.join(bounds, list(by)) if by else d.crossJoin(bounds)).withColumn(
        "_k", F.coalesce(F.size(F.filter("_b", lambda x: x < F.col("_v"))), F.lit(0))).drop("_b")
    totals = b.groupBy(*by, "_k").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    before = Window.partitionBy(*by).orderBy("_k").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_k", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
                                         for c in cols])
    inside = Window.partitionBy(*by, "_k").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return b.join(offsets, [*by, "_k"]).select(
        *df.columns, *[(F.col(f"_o_{c}") + F.sum(c).over(inside)).alias(f"cum_{c}") for c in cols])
