"""The jobs over a folder of tables, as their users schedule them, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shoplens.llm import (exact_dedup, fill_middle, id_files, licenses, mixing, near_dedup, packing, quality, repeated_passages, text_scores,
                          toxicity, vector_search)
from shoplens.llm.encoding import tokenizer_file
from shoplens.llm.storage import work_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts, judged against a new digest index."""
    index = exact_dedup.DigestIndex(spark, work_folder(spark, "digest-index"))
    return exact_dedup.deduplicate(_table(spark, folder, "documents"), index)


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids in ORC files and list what the files hold."""
    files = work_folder(spark, "token-ids")
    id_files.write_ids(_table(spark, folder, "documents"), files, tokenizer_file(), end_id=2)
    return id_files.document_spans(spark, files)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2,048 tokens."""
    packed = packing.pack(_table(spark, folder, "documents"), tokenizer_file(), end_id=0, capacity=2048)
    return packed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")



def _classified(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", held_out(4, 2).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def held_out(parts: int, part: int) -> Column:
    """Rows that no model learns from, so that its scores of them show how good it is."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic; a quarter of the labels is held out."""
    labels = _table(spark, folder, "labels").where(~held_out(4, 2))
    return _classified(toxicity.score_toxicity(_table(spark, folder, "documents"), labels), 0.3)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality; a quarter of the labels is held out."""
    labels = _table(spark, folder, "labels").where(~held_out(4, 2))
    return _classified(quality.score_quality(_table(spark, folder, "documents"), labels), 0.7)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents enter a mixture that is more even in source, language and topic."""
    return mixing.sample_mixture(mixing.with_topic(_table(spark, folder, "documents")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return vector_search.nearest(_table(spark, folder, "embeddings"), "vec_id % 20 = 0", k=20)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose texts are at least 80 per cent alike, and the one that stays."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in every document."""
    return licenses.license_notices(_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is to a language model that learned from four fifths of them."""
    docs, unseen = _table(spark, folder, "documents"), held_out(5, 1)
    return text_scores.score_texts(docs, ~unseen, tokenizer_file()).withColumn("held_out", unseen)


def fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its middle moved to the end, as checksums of the result and of the text rebuilt from it."""
    moved = fill_middle.restore_texts(fill_middle.fill_in_middle(_table(spark, folder, "documents")))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2("restored", 256).alias("restored_sha256"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 35 words and more that stand elsewhere too."""
    left = repeated_passages.remove_repeats(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
