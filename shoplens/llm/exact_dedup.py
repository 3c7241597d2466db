"""Exact deduplication against a persistent index of text digests.

The index is a table of Parquet files, bucketed and sorted by digest.  A batch of new
documents is reduced to one row per digest, compared with the index by a sort-merge
anti-join that reads the index in place, and appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shoplens.llm.storage import stored


def text_digest(text: Column) -> Column:
    """SHA-256 of a text in which each run of ASCII white space counts as one space."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


class DigestIndex:
    """Digests of all documents seen so far, with the id of the document that stays.

    ``folder`` holds the files and outlives the session; opening it again with the same
    number of ``buckets`` continues the index.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 64):
        self.spark = spark
        self.table = f"digest_index_{uuid.uuid5(uuid.NAMESPACE_URL, folder).hex}"
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self.table} (digest STRING, keep_id BIGINT) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{folder}'""")

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, digests: DataFrame) -> None:
        """Append the rows (digest, keep_id) whose digest the index lacks; one row per digest."""
        fresh = digests.select("digest", "keep_id").join(self.rows().hint("merge"), "digest", "left_anti")
        # Stored first: a job must not append to the files that it is reading.
        stored(fresh, "new-digests").write.insertInto(self.table)


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Mark every document whose text is in the index already or repeats within ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row per
    document: doc_id, keep_id (the document that stays), group_size (documents of ``docs``
    with this text), kept and text_sha256.  A missing text counts as empty; of equal texts
    in ``docs`` the smallest doc_id stays, unless the index knows the text from before.  Of
    repeated rows one is kept.  Where no row of a text has a doc_id, one of them stays without a keep_id.
    An empty table gives no rows and leaves the index as it is.
    """
    digests = stored(docs.select("doc_id", F.monotonically_increasing_id().alias("row"), text_digest(F.col("text")).alias("digest")), "digests")
    groups = digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    index.add(groups)
    known = groups.drop("keep_id").join(index.rows().hint("merge"), "digest")
    # The document that stays may itself be repeated; its first row is kept.
    stays = known.select(F.col("digest").alias("known"), "keep_id")
    first = (digests.join(stays, (F.col("digest") == F.col("known")) & F.col("doc_id").eqNullSafe(F.col("keep_id")))
             .groupBy("digest").agg(F.min("row").alias("first_row")))
    # Stored, so that both sides of the last join are shuffled and Spark can split a text with very many copies.
    known = stored(known.join(first, "digest", "left"), "known-digests")
    return digests.join(known, "digest").select(
        "doc_id", "keep_id", "group_size", F.coalesce(F.col("row") == F.col("first_row"), F.lit(False)).alias("kept"),
        F.col("digest").alias("text_sha256"))
