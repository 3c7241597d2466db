"""Log-probabilities of whole documents, by a subword model and by plain word counts.

Texts are turned into word numbers once, in slices of some megabytes with a word list of their own.
Word counts are then looked up per slice, so a frequent word travels once per slice instead of once
per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from shoplens.llm.encoding import encoder_for, forget_words, split_words, text_slices
from shoplens.llm.language_model import CELLS, Adam, AttentionModel, Vocabulary, count_cells, windows_of
from shoplens.llm.storage import stored

SLICE_SCHEMA = ("slice bigint, doc_ids array<bigint>, learn array<boolean>, bounds binary, codes binary, "
                "words binary, ids binary, sizes binary")
PACKED = ("codes", "words", "ids", "sizes")  # compressed, because slices travel whole

STEPS = 40  # gradient steps per slice, each with its own part of the slice's windows

SLICE_BYTES = 4_000_000  # of text in a slice; its arrays take some thirty times as much


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """The slices of a batch, one at a time because they are large, and unpacked."""
    unpack = zstandard.ZstdDecompressor().decompress
    for i in range(len(batch)):
        row = batch.slice(i, 1).to_pylist()[0]
        yield row | {name: unpack(row[name]) for name in PACKED if name in row}


def _sliced(docs: DataFrame, tokenizer: str) -> DataFrame:
    """One row per slice: its documents, their words as numbers, the words and the subwords of each."""
    names = [field.split()[0] for field in SLICE_SCHEMA.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = encoder_for(tokenizer), TaskContext.get().partitionId() << 32
        pack = zstandard.ZstdCompressor(3).compress
        for batch in batches:
            for part in text_slices(batch.column(2), SLICE_BYTES):
                codes, bounds, words = split_words(batch.column(2)[part])
                ids = [encoder[word] for word in words]
                row = [number, batch.column(0)[part].to_pylist(), batch.column(1)[part].to_pylist(), bounds.astype("i8").tobytes(),
                       *map(pack, (codes.astype("i4").tobytes(), b" ".join(words), b"".join(ids),
                                   np.array([len(x) // 4 for x in ids], "i8").tobytes()))]
                types = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), *[pa.binary()] * 5)
                yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], names)
                number += 1

    return docs.mapInArrow(cut, SLICE_SCHEMA)


def _subwords(codes: np.ndarray, bounds: np.ndarray, ids: bytes, sizes: bytes, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The subword ids of a slice's texts, each closed by ``end``, and where each text begins."""
    table, sizes = np.frombuffer(ids, "u4").astype("i4"), np.frombuffer(sizes, "i8")
    ends = np.concatenate([[0], np.cumsum(sizes[codes])])
    place = np.repeat((np.cumsum(sizes) - sizes)[codes] - ends[:-1], sizes[codes])
    place += np.arange(len(place))
    return np.insert(table[place], ends[bounds[1:]], end), ends[bounds] + np.arange(len(bounds))


def _arrays(row: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(row["codes"], "i4"), np.frombuffer(row["bounds"], "i8")


def _learning(row: dict, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Subwords of the slice's documents that may be learned from."""
    ids, bounds = _subwords(*_arrays(row), row["ids"], row["sizes"], end)
    learn = np.array(row["learn"], bool)
    return ids[np.repeat(learn, np.diff(bounds))], np.concatenate([[0], np.cumsum(np.diff(bounds)[learn])])


BLOCK = 100_000  # counts that travel together


def _summed(slices: DataFrame, count, size: int, most: int) -> np.ndarray:
    """Add up ``size`` counts over all slices; ``count`` adds those of one slice to an array.

    ``most`` tasks each send packed blocks of their counts, and Spark brings equal blocks together.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()
        total, pack = np.zeros(size, "i8"), zstandard.ZstdCompressor(3).compress
        for batch in batches:
            for row in _rows(batch):
                count(row, total)
        for first in range(0, size, BLOCK):
            if total[first:first + BLOCK].any():
                yield pa.RecordBatch.from_arrays([pa.array([first]), pa.array([pack(total[first:first + BLOCK].tobytes())])], ["first", "counts"])

    def merge(blocks: pa.Table) -> pa.Table:
        packed = blocks.column("counts").to_pylist()
        total = np.frombuffer(zstandard.decompress(packed[0]), "i8").copy()
        for other in packed[1:]:
            total += np.frombuffer(zstandard.decompress(other), "i8")
        return pa.table({"first": blocks.column("first")[:1], "counts": [zstandard.compress(total.tobytes())]})

    schema = "first bigint, counts binary"
    rows = (slices.select("learn", "bounds", "codes", "ids", "sizes").coalesce(most)
            .mapInArrow(add, schema).groupBy("first").applyInArrow(merge, schema)).toArrow().to_pylist()
    total = np.zeros(size, "i8")
    for row in rows:
        counts = np.frombuffer(zstandard.decompress(row["counts"]), "i8")
        total[row["first"]:row["first"] + len(counts)] = counts
    return total


def _fitted(slices: DataFrame, end: int, model: AttentionModel) -> np.ndarray:
    """Queries, keys and biases after gradient steps over every window of the training text.

    Each task starts from the same values and learns from its own slices, one after another.  The
    mean of what the tasks arrive at, weighted by the subwords each has seen, is the result.
    """
    counted, start = slices.sparkSession.sparkContext.broadcast(model), model.learned

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()
        own, adam, now, seen, number = counted.value, Adam(len(start)), start, 0, 0
        rate = adam.rate
        for batch in batches:
            for row in _rows(batch):
                windows, missing, at = windows_of(*_learning(row, end), end)
                if not len(windows):
                    continue
                number += 1
                adam.rate = rate / number ** 0.5  # smaller steps the more is known
                order = np.random.default_rng(row["slice"]).permutation(len(windows))
                for part in np.array_split(order, min(STEPS, len(order))):
                    own.learned = now
                    total = own.gradient(windows[part], missing[part], at[part] >= 0)
                    now = now - adam.change(total[:-1] / total[-1])
                    seen += int(total[-1])
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(now) + 1)), pa.array(np.append(now, 1.0) * seen)], ["cell", "value"])

    sums = (slices.select("slice", "learn", "bounds", "codes", "ids", "sizes").mapInArrow(learn, "cell bigint, value double")
            .groupBy("cell").agg(F.sum("value").alias("value")).toArrow())
    counted.unpersist()
    values = sums.column("value").to_numpy()[np.argsort(sums.column("cell").to_numpy())]
    return values[:-1] / values[-1] if len(values) else start


def train_model(slices: DataFrame, end: int) -> AttentionModel:
    """Count subwords and their contexts over all training text, then fit the attention.

    Both read every training document whole.
    """
    context = slices.sparkSession.sparkContext
    tasks = context.defaultParallelism

    def subwords(row: dict, total: np.ndarray) -> None:
        total += np.bincount(_learning(row, end)[0], minlength=end + 1)

    words = Vocabulary.of(_summed(slices, subwords, end + 1, tasks).astype("f8"))
    shared = context.broadcast(words)
    model = AttentionModel(words, _summed(
        slices, lambda row, total: count_cells(*_learning(row, end), end, shared.value, total), CELLS, tasks))
    model.learned = _fitted(slices, end, model)
    model.settle()
    return model


def score_texts(docs: DataFrame, learn: Column, tokenizer: str) -> DataFrame:
    """The log10 probability of every whole text by two models that learn where ``learn`` holds.

    ``docs`` needs doc_id and text; other columns are ignored.  A-Z count as a-z.  Tokens are words
    between white space and one end per text, so a missing or empty text has one token.  Returns
    doc_id, n_tokens, n_known (tokens seen in training), train_tokens, base_score (by smoothed word
    counts) and score (by the subword model).  Without training text both know nothing: the base
    gives every token the same chance, the model every subword.
    """
    slices = stored(_sliced(docs.select("doc_id", F.coalesce(learn, F.lit(False)).alias("learn"), "text"), tokenizer), "word-slices")

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                codes, bounds = _arrays(row)
                learned = np.repeat(np.array(row["learn"], bool), np.diff(bounds))
                words = row["words"].split(b" ") if row["words"] else []
                n = np.bincount(codes[learned], minlength=len(words))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(n), row["slice"])), pa.array(np.arange(len(n), dtype="i4")), pa.array(words, pa.binary()),
                     pa.array(n)], ["slice", "code", "word", "n"])

    words = slices.select("slice", "learn", "bounds", "codes", "words").mapInArrow(
        list_words, "slice bigint, code int, word binary, n bigint")
    counts = stored(words.groupBy("word").agg(F.sum("n").alias("total")).where("total > 0"), "word-counts")
    known = counts.agg(F.coalesce(F.sum("total"), F.lit(0)), F.count(F.lit(1))).first()
    texts = slices.agg(F.coalesce(F.sum(F.size(F.filter("learn", lambda x: x))), F.lit(0))).first()[0]
    tokens, distinct = known[0] + texts, known[1] + (texts > 0)
    found = words.join(counts, "word").groupBy("slice").agg(F.collect_list("code").alias("known"), F.collect_list("total").alias("totals"))

    end = 1 << 16
    model = docs.sparkSession.sparkContext.broadcast(train_model(slices, end))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()
        rest = np.log10(tokens + 0.5 * (distinct + 1))
        for batch in batches:
            for row in _rows(batch):
                codes, bounds = _arrays(row)
                sizes = np.diff(bounds)
                seen = np.zeros(len(row["sizes"]) // 8)
                if row["known"]:
                    seen[row["known"]] = row["totals"]
                text = np.repeat(np.arange(len(sizes)), sizes)
                base = np.bincount(text, (np.log10(seen + 0.5) - rest)[codes], len(sizes)) + np.log10(texts + 0.5) - rest
                n_known = np.bincount(text, seen[codes] > 0, len(sizes)).astype("i8") + (texts > 0)

                ids, starts = _subwords(codes, bounds, row["ids"], row["sizes"], end)
                windows, missing, at = windows_of(ids, starts, end)
                chances = np.empty(len(ids))
                for first in range(0, len(windows), 512):
                    part = slice(first, first + 512)
                    real = at[part] >= 0
                    chances[at[part][real]] = model.value.log_chances(windows[part], missing[part])[real]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(sizes + 1), pa.array(n_known), pa.array(np.full(len(sizes), tokens)),
                     pa.array(base), pa.array(np.add.reduceat(chances, starts[:-1]))],
                    ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return slices.drop("learn", "words").join(found, "slice", "left").mapInArrow(
        score, "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
