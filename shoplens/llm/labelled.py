"""Labelled texts for the classifiers that are trained here."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> tuple[pa.Array, list[int]]:
    """At most ``most`` texts with their 0/1 label, chosen by a hash of doc_id.

    The bound lets the training run in one place; which rows are chosen depends on their ids
    alone.  Rows without a label or with another value are left out, as are empty texts.
    """
    chosen = (labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = (docs.select("doc_id", "text").where("text is not null and trim(text) != ''")
            .join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").select("text", "_label").toArrow())
    return rows.column("text").combine_chunks(), rows.column("_label").to_pylist()
