"""From raw documents to packed training sequences, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplens.llm import exact_dedup, mixing, near_dedup, packing, quality
from shoplens.llm.encoding import tokenizer_file
from shoplens.llm.jobs import held_out
from shoplens.llm.storage import stored, work_folder


def _only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    return docs.join(chosen.select("row_id"), "row_id", "left_semi").select(docs.columns)


def _by_row(docs: DataFrame) -> DataFrame:
    """The texts under their row_id, which unlike doc_id is never missing and never repeats."""
    return docs.select(F.col("row_id").alias("doc_id"), "text")


def _one_of_each(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Of each group (row_id, group) the row with the smallest doc_id; missing ones come last."""
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row_id")
    first = docs.select("row_id", "doc_id").join(groups, "row_id").groupBy("group").agg(F.min(order).alias("first"))
    return _only(docs, first.select("first.row_id"))


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text the quality classifier rejects, and number the others.

    The column ``row_id`` is added, or replaced if there is one, by which the later stages choose rows.  It is fixed once the
    result is written, so the next stage must read the written rows.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out(4, 2))
    rows = docs.withColumn("row_id", F.monotonically_increasing_id())
    free = "_".join(["score", *rows.columns])  # longer than any other name, so it is not taken
    return quality.score_quality(rows, labels, keep=rows.columns, name=free).where(F.col(f"`{free}`") >= 0.7).select(rows.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each text."""
    index = exact_dedup.DigestIndex(spark, work_folder(spark, "digest-index"))
    found = exact_dedup.deduplicate(_by_row(docs), index)
    return _one_of_each(docs, found.select(F.col("doc_id").alias("row_id"), F.col("keep_id").alias("group")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies."""
    found = near_dedup.near_duplicates(_by_row(docs))
    return _one_of_each(docs, found.select(F.col("doc_id").alias("row_id"), F.col("group_id").alias("group")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample rows so that sources, languages and topics get their target shares.

    Rows without a doc_id are drawn by their text, each on its own.
    """
    named = docs.withColumn("doc_id", F.coalesce("doc_id", F.xxhash64("text")))
    return _only(docs, mixing.sample_mixture(mixing.with_topic(named), keep=["row_id"]).where("sampled"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 2,048 tokens; a missing doc_id stays missing."""
    return packing.pack(docs, tokenizer_file(), end_id=0, capacity=2048)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("source mixing", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each is written and read again before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
