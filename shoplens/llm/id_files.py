"""Token ids of documents in ORC files.

ORC packs the integers by run length, cuts files into stripes that tasks read in parallel,
and keeps row indexes and Bloom filters on doc_id, so that a look-up skips most stripes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shoplens.llm.encoding import encoder_for, text_slices
from shoplens.llm.storage import stored

ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "5000",
    "orc.stripe.size": str(32 << 20),
    "compression": "zstd",
}


def write_ids(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole text, append ``end_id`` and write the ids in ascending doc_id order.

    ``tokenizer`` is the content of a tokenizer file.  A missing text counts as empty and
    gives the end id alone.  Columns other than doc_id and text are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer)
        for batch in batches:
            for part in text_slices(batch.column(1)):
                ids, bounds = encoder.encode(batch.column(1)[part], end_id)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part], pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.view("i4")))],
                    ["doc_id", "ids"])

    (docs.select("doc_id", "text").orderBy("doc_id").mapInArrow(encode, "doc_id bigint, ids array<int>")
     .write.options(**ORC_OPTIONS).orc(folder))


def read_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents: doc_id and ids.  A filter on doc_id reaches indexes and Bloom filters."""
    return spark.read.schema("doc_id bigint, ids array<int>").orc(folder)


def document_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each stored document lies in the whole stream of ids, and a checksum of its ids.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids_crc32, read from
    the files.  Documents are numbered within their file; the files' totals give the rest, so
    no task orders the whole table.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(1)
            bounds = ids.offsets.to_numpy() - ids.offsets[0].as_py()
            data = memoryview(ids.flatten().to_numpy().astype("<i4").tobytes())
            crc = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(bounds).astype("i8")), pa.array(crc, pa.int64()), batch.column(2)],
                ["doc_id", "n_tokens", "ids_crc32", "file"])

    rows = stored(read_ids(spark, folder).select("doc_id", "ids", F.col("_metadata.file_name").alias("file"))
                  .mapInArrow(measure, "doc_id bigint, n_tokens bigint, ids_crc32 bigint, file string"), "id-spans")
    files = rows.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1))
    starts = files.select("file", F.coalesce(before, F.lit(0)).alias("file_start"))
    inside = Window.partitionBy("file").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("start", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
            .join(starts, "file").select("doc_id", (F.col("start") + F.col("file_start")).alias("start"),
                                         "n_tokens", "ids_crc32"))
