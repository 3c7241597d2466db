"""Connected components of links between documents, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shoplens.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id: rows (id, component).

    ``links`` has the columns ``a`` and ``b``.  Each round ties every id's neighbours to the
    smallest of them, first the larger neighbours and then the smaller ones, until all links
    lead to a component's smallest id.  The rounds grow with the logarithm of the longest chain.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "links")
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = stored(large.distinct(), "links")  # of the larger neighbours
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(small.unionAll(least.select("a", F.col("least").alias("b"))).distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.xxhash64("a", "b") % (1 << 40)), F.lit(0))).first()
        if now == before:
            tops = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(tops)
        before = now
