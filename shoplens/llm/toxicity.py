"""Toxicity of texts from the letter groups of their words.

A word is the mean of vectors that belong to its hashed letter groups, a text the mean of its
words, and a linear softmax tells the classes apart.  Vectors and softmax are learned jointly,
so a misspelt word that training never saw still shares most of its vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shoplens.llm.encoding import split_words, text_slices
from shoplens.llm.hashing import letter_groups
from shoplens.llm.labelled import labelled_texts

BITS = 17
GROUPS = (3, 4, 5, 6)
SCALE = 20.0  # of a text's mean vector before the softmax: a few telling words among hundreds must weigh


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    return split_words(pc.replace_substring_regex(texts, r"[^\pL\pN\s]+", " "))


def _groups(words: list[bytes], bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and word of every letter group, and how many each word has."""
    hashes, owners = letter_groups(words, GROUPS)
    return (hashes >> np.uint64(64 - bits)).astype("i8"), owners, np.bincount(owners, minlength=len(words))


def _sum_by(keys: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sum rows with the same key."""
    return np.stack([np.bincount(keys, column, size) for column in rows.T], axis=1)


def train(texts: pa.Array, labels: list[int], bits: int = BITS, width: int = 4, steps: int = 40, rate: float = 0.1,
          shrink: float = 0.08, least: int = 3, seed: int = 7) -> tuple[np.ndarray, float]:
    """The log-odds that each letter group lends to a word, and a constant.

    Words in fewer than ``least`` texts do not take part in the training.  After each step
    every vector gets shorter by ``shrink``, which removes groups that tell nothing.
    Learns vectors and softmax together by Adam steps over all given texts.  As the score is
    linear in the vectors, vector times softmax is all that scoring needs.
    """
    codes, bounds, words = _words(texts)
    text = np.repeat(np.arange(len(labels)), np.diff(bounds))
    share = 1 / np.maximum(np.diff(bounds), 1)[text]
    seen, pairs = np.unique(codes * len(labels) + text, return_inverse=True)  # each word of a text once
    share = np.bincount(pairs, share)
    codes, text = seen // len(labels), seen % len(labels)
    common = np.bincount(codes, minlength=len(words)) >= min(least, len(labels))
    kept = common[codes]
    codes, text, share = (np.cumsum(common) - 1)[codes[kept]], text[kept], share[kept]
    words = [word for word, keep in zip(words, common) if keep]
    buckets, owners, counts = _groups(words, bits)
    used, buckets = np.unique(buckets, return_inverse=True)
    part = 1 / np.maximum(counts, 1)[owners]
    target = np.eye(2)[labels]
    noise = np.random.default_rng(seed)
    state = [noise.normal(0, 0.1, (len(used), width)), noise.normal(0, 0.1, (width, 2)), np.log(target.mean(axis=0) + 1e-3)]
    mean, square = [np.zeros_like(x) for x in state], [np.zeros_like(x) for x in state]
    for step in range(1, steps + 1):
        vectors, softmax, constant = state
        word = _sum_by(owners, vectors[buckets] * part[:, None], len(words))
        bag = _sum_by(text, word[codes] * share[:, None], len(labels))
        logits = SCALE * bag @ softmax + constant
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (chance / chance.sum(axis=1, keepdims=True) - target) / len(labels)
        back = _sum_by(codes, (SCALE * error @ softmax.T)[text] * share[:, None], len(words))
        gradients = [_sum_by(buckets, back[owners] * part[:, None], len(used)), SCALE * bag.T @ error, error.sum(axis=0)]
        for i, gradient in enumerate(gradients):
            mean[i] = 0.9 * mean[i] + 0.1 * gradient
            square[i] = 0.99 * square[i] + 0.01 * gradient ** 2
            state[i] = state[i] - rate * (mean[i] / (1 - 0.9 ** step)) / (np.sqrt(square[i] / (1 - 0.99 ** step)) + 1e-8)
        size = np.sqrt((state[0] ** 2).sum(axis=1, keepdims=True))
        state[0] *= np.maximum(0, 1 - shrink / np.maximum(size, 1e-12))
    odds = np.zeros(1 << bits)
    odds[used] = SCALE * state[0] @ (state[1][:, 1] - state[1][:, 0])
    return odds.astype("f4"), float(state[2][1] - state[2][0])


def log_odds(texts: pa.Array, odds: np.ndarray, constant: float) -> np.ndarray:
    """The log-odds of class 1 for each text; a text without words gets the constant."""
    codes, bounds, words = _words(texts)
    buckets, owners, counts = _groups(words, int(np.log2(len(odds))))
    word = np.bincount(owners, odds[buckets], len(words)) / np.maximum(counts, 1)
    sums = np.concatenate([[0.0], np.cumsum(word[codes])])
    return (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(np.diff(bounds), 1) + constant


def score_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = 6000) -> DataFrame:
    """The probability that a text is labelled 1, for every document.

    Learns from at most ``most`` rows of ``labels`` (doc_id and a 0/1 column ``label``).  ``docs``
    needs doc_id and text; other columns are ignored.  A missing or empty text scores by the
    constant alone.  Without labelled rows every score is 0.5.  Returns doc_id and score.
    """
    texts, known = labelled_texts(docs, labels, label, most)
    odds, constant = train(texts, known) if known else (np.zeros(1 << BITS, "f4"), 0.0)
    shared = docs.sparkSession.sparkContext.broadcast(odds)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                logits = log_odds(batch.column(1)[part], shared.value, constant)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part], pa.array(1 / (1 + np.exp(-np.clip(logits, -500, 500))))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double")
