"""Quality of texts: logistic regression on hashed word n-grams.

The weights are learned one text at a time by the follow-the-regularised-leader rule, which
keeps most of them at zero.  Tasks score whole texts as sparse dot products.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructType

from shoplens.llm.encoding import split_words, text_slices
from shoplens.llm.hashing import word_hashes
from shoplens.llm.labelled import labelled_texts

BITS = 20
TRAINING_BYTES = 1_000_000  # of text turned into n-grams at a time, whose arrays take some thirty times as much
_SAME = np.uint64(0x9E3779B97F4A7C15)  # stands for a word that repeats one of the two before it


def ngrams(texts: pa.Array, bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word pairs of each text, and where each text's words begin.

    Words and runs of signs count apart.  The pair at a position is that of its word and the
    next one; the last word of a text has none and repeats its own number.
    """
    codes, bounds, words = split_words(pc.replace_substring_regex(texts, r"([^\pL\pN\s]+)", r" \1 "))
    hashes = word_hashes(words)[codes]
    starts = np.zeros(len(codes) + 1, bool)
    starts[bounds] = True
    same = np.zeros(len(codes), bool)
    same[1:] = (codes[1:] == codes[:-1]) & ~starts[1:-1]
    same[2:] |= (codes[2:] == codes[:-2]) & ~starts[1:-2] & ~starts[2:-1]  # a sign may stand between
    hashes = np.where(same, _SAME, hashes)
    pairs = hashes.copy()
    inner = ~starts[1:-1]
    pairs[:-1][inner] = (hashes[:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[1:])[inner]
    pairs *= np.uint64(0xFF51AFD7ED558CCD)
    return np.stack([hashes, pairs], axis=1) >> np.uint64(64 - bits), bounds


def _means(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The mean of each text's values; 0 for a text without words."""
    sums = np.concatenate([[0.0], np.cumsum(values)])
    return (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)


def train(texts: pa.Array, labels: list[int], bits: int = BITS, passes: int = 4, rate: float = 1.0,
          l1: float = 0.02, l2: float = 0.02, scale: float = 30.0) -> tuple[np.ndarray, float]:
    """Weights of the n-grams and a constant, learned by follow-the-regularised-leader updates.

    A text's value of an n-gram is its share of the text times ``scale``.
    """
    size = (1 << bits) + 1  # the last one is the constant
    z, n = np.zeros(size), np.zeros(size)
    rows = []
    for part in text_slices(texts, TRAINING_BYTES):
        grams, bounds = ngrams(texts[part], bits)
        for first, last in zip(bounds[:-1], bounds[1:]):
            index, count = np.unique(grams[first:last], return_counts=True)
            rows.append((np.append(index.astype("i8"), size - 1), np.append(count * (scale / max(1, last - first)), 1.0)))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0, -(z - np.sign(z) * l1) / ((1 + np.sqrt(n)) / rate + l2))

    for _ in range(passes):
        for (index, value), label in zip(rows, labels):
            w = weights(z[index], n[index])
            gradient = (1 / (1 + np.exp(-np.clip(w @ value, -30, 30))) - label) * value
            grown = n[index] + gradient ** 2
            z[index] += gradient - (np.sqrt(grown) - np.sqrt(n[index])) / rate * w
            n[index] = grown
    w = weights(z, n)
    return (w[:-1] * scale).astype("f4"), float(w[-1])


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = 6000,
                  keep: Sequence[str] = ("doc_id",), name: str = "score") -> DataFrame:
    """The probability that a text is labelled 1, for every document.

    Learns from at most ``most`` rows of ``labels`` (doc_id and a 0/1 column ``label``).  ``docs``
    needs doc_id and text; other columns are ignored.  A missing or empty text scores by the
    constant alone.  Without labelled rows every score is 0.5.  Returns the columns ``keep`` of every
    row, repeated ones too, and its score under ``name``, which ``keep`` must not hold.
    """
    texts, known = labelled_texts(docs, labels, label, most)
    table, constant = train(texts, known) if known else (np.zeros(1 << BITS, "f4"), 0.0)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for part in text_slices(texts):
                grams, bounds = ngrams(texts[part])
                logits = _means(shared.value[grams].sum(axis=1, dtype="f8"), bounds) + constant
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(column)[part] for column in keep), pa.array(1 / (1 + np.exp(-np.clip(logits, -500, 500))))],
                    [*keep, name])

    schema = StructType(docs.select(*keep).schema.fields).add(name, DoubleType())
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(score, schema)
