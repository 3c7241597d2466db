"""Remove long passages that stand in several places, by compacting a graph of word groups.

The nodes of the graph are groups of words (k-mers) that are chosen by their own words alone, so a
passage has the same nodes wherever it stands.  An edge is the text from one node to the next.  Nodes
that are always reached from and left by the same edges form a path; wherever one of its nodes stands,
the whole path stands.  So one hash for each path and place tells that a long passage is repeated,
however long it is.  Only windows across the ends of paths are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from shoplens.llm.encoding import split_words, text_slices
from shoplens.llm.hashing import mixed, word_hashes
from shoplens.llm.storage import stored

SLICE_BYTES = 4_000_000  # of text in a slice; its arrays take some thirty times as much
_SEED_WORDS = 3  # the groups of words whose least hash decides which k-mers are nodes
_BASES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))  # of two independent hashes


class Words:
    """The words of a slice and the hashes of any span of them, each in constant time."""

    def __init__(self, row: dict):
        unpack = zstandard.ZstdDecompressor().decompress
        self.bounds, self.codes = np.frombuffer(row["bounds"], "i4").astype("i8"), np.frombuffer(unpack(row["codes"]), "i4")
        self.words = unpack(row["words"]).split(b" ")
        self._sums: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def hashes(self, starts: np.ndarray, ends: np.ndarray, which: int = 0) -> np.ndarray:
        """A 64-bit hash of the words of each span [start, end)."""
        if which not in self._sums:
            values, base = mixed(word_hashes(self.words) + np.uint64(which))[self.codes], _BASES[which]
            powers = np.cumprod(np.full(len(values), base), dtype="u8")
            back = np.cumprod(np.full(len(values) + 1, np.uint64(pow(int(base), -1, 1 << 64))), dtype="u8")
            self._sums[which] = np.append(np.uint64(0), np.cumsum(values * powers, dtype="u8")), back
        sums, back = self._sums[which]
        return mixed((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype("u8"))


class Nodes:
    """The nodes in a slice: where each stands, its hash, and the edges before and after it.

    A k-mer is a node if the least hash of its groups of three words is that of its first or its last
    group.  Any ``least`` neighbouring words of a text hold at least one whole node.
    """

    def __init__(self, words: Words, least: int):
        self.size = k = (least + _SEED_WORDS) // 2
        total, bounds = len(words.codes), words.bounds
        end = np.repeat(bounds[1:], np.diff(bounds))  # of each word's text
        at = np.arange(total)
        groups = words.hashes(at[:max(total - _SEED_WORDS + 1, 0)], at[_SEED_WORDS - 1:] + 1)
        inner = k - _SEED_WORDS  # from the first to the last group of a k-mer
        if total < k:
            self.at = np.zeros(0, "i8")
        else:
            low, width = groups, 1
            while width * 2 <= inner + 1:
                low, width = np.minimum(low[:-width], low[width:]), width * 2
            low = np.minimum(low[:len(groups) - inner], low[inner + 1 - width:][:len(groups) - inner])
            chosen = ((groups[:len(low)] == low) | (groups[inner:] == low)) & (at[:len(low)] + k <= end[:len(low)])
            self.at = np.flatnonzero(chosen)
        text = np.searchsorted(bounds, self.at, "right") - 1
        self.text_start, self.text_end = bounds[text], bounds[text + 1]
        self.first = np.diff(text, prepend=-1) != 0
        self.last = np.diff(text, append=-1) != 0
        # Edges reach from the node before, or the start of the text, to the node after, or its end.
        self.left = np.where(self.first, self.text_start, np.roll(self.at, 1))
        self.right = np.where(self.last, self.text_end, np.roll(self.at, -1) + k)
        self.hash, self.code, self.count = np.unique(
            words.hashes(self.at, self.at + k), return_inverse=True, return_counts=True)

    def edges(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The hash of the edge before and after each distinct node, 0 where it differs within the slice."""
        found = []
        for ends, edge in ((self.first, words.hashes(self.left, self.at + self.size)), (self.last, words.hashes(self.at, self.right))):
            edge = np.where(ends, mixed(edge), edge) | np.uint64(1)
            one = np.zeros(len(self.hash), "u8")
            one[self.code] = edge
            differs = np.zeros(len(self.hash), bool)
            differs[self.code[one[self.code] != edge]] = True
            found.append(np.where(differs, np.uint64(0), one))
        return found[0], found[1]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one at a time, because each is large."""
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def _sliced(docs: DataFrame) -> DataFrame:
    """Documents in slices of some megabytes, as numbers of words and the distinct words.

    Both are packed, because slices travel whole when they meet what was found about them.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, pack = TaskContext.get().partitionId() << 32, zstandard.ZstdCompressor(3).compress
        for batch in batches:
            for part in text_slices(batch.column(1), SLICE_BYTES):
                codes, bounds, words = split_words(batch.column(1)[part], lower=False)
                ids = batch.column(0)[part]
                data = bounds.astype("i4").tobytes(), pack(codes.astype("i4").tobytes()), pack(b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                     *(pa.array([x], pa.binary()) for x in data)],
                    ["slice", "doc_ids", "bounds", "codes", "words"])
                number += 1

    return stored(docs.select("doc_id", "text").mapInArrow(
        cut, "slice bigint, doc_ids array<bigint>, bounds binary, codes binary, words binary"), "word-slices")


def _listed(slices: DataFrame, least: int) -> DataFrame:
    """One row for each distinct node of a slice."""
    def listing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            words = Words(row)
            nodes = Nodes(words, least)
            left, right = nodes.edges(words)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(left), row["slice"])), pa.array(np.arange(len(left), dtype="i4")), pa.array(nodes.hash.view("i8")),
                 pa.array(nodes.count.astype("i4")), pa.array(left.view("i8")), pa.array(right.view("i8"))],
                ["slice", "code", "node", "n", "left", "right"])

    return slices.select("slice", "bounds", "codes", "words").mapInArrow(
        listing, "slice bigint, code int, node bigint, n int, left bigint, right bigint")


def _one_edge(side: str):
    """Whether a node has the same edge on this side wherever it stands."""
    return (F.min(side) == F.max(side)) & (F.min(side) != 0)


def spans_to_compare(words: Words, nodes: Nodes, marks: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the paths in a slice, and of the windows across their ends.

    ``marks`` tells of each distinct node whether it is repeated (1), and has one edge before (2) and
    after it (4) in the whole table.  What these spans do not cover is not repeated.
    """
    mark = marks[nodes.code]
    repeated, before, after = mark & 1 > 0, mark & 2 > 0, mark & 4 > 0
    tied = repeated[:-1] & repeated[1:] & after[:-1] & before[1:] & ~nodes.last[:-1]  # to the next node
    opens = np.flatnonzero(repeated & ~np.append(False, tied))
    closes = np.flatnonzero(repeated & ~np.append(tied, False))
    starts = np.where(before[opens], nodes.left[opens], nodes.at[opens])
    ends = np.where(after[closes], nodes.right[closes], nodes.at[closes] + nodes.size)
    long = ends - starts >= least
    starts, ends = starts[long], ends[long]

    total = len(words.codes)
    inside = np.zeros(total + 1, "i4")  # how many paths hold the window that begins here
    np.add.at(inside, starts, 1)
    np.add.at(inside, ends - least + 1, -1)
    single = np.zeros(total + 1, "i4")
    single[nodes.at[~repeated] + 1] = 1
    single = np.cumsum(single)  # nodes before each word that stand only once
    at = np.flatnonzero(np.cumsum(inside)[:-1] == 0)
    text_end = np.repeat(words.bounds[1:], np.diff(words.bounds))
    at = at[at + least <= text_end[at]]
    at = at[single[at + least - nodes.size + 1] == single[at]]
    return np.append(starts, at), np.append(ends, at + least)


def remove_repeats(docs: DataFrame, least: int = 35) -> DataFrame:
    """Remove every word that belongs to ``least`` neighbouring words which also stand elsewhere.

    ``docs`` needs doc_id and text; other columns are ignored.  Words are what white space separates,
    compared letter by letter.  All places of a repeated passage lose it, also within one document and
    in repeated rows.  ``least`` is 5 or more.  Returns one row per row: doc_id, n_words, n_removed and
    kept, the other words with one space between them.  A missing text has no words.
    """
    slices = _sliced(docs)
    nodes = _listed(slices, least)
    known = (nodes.groupBy("node").agg(F.sum("n").alias("n"), _one_edge("left").alias("before"), _one_edge("right").alias("after"))
             .where("n > 1").select("node", (1 + F.col("before").cast("int") * 2 + F.col("after").cast("int") * 4).alias("mark")))
    marks = (nodes.select("slice", "code", "node").join(known, "node").groupBy("slice")
             .agg(F.collect_list("code").alias("nodes"), F.collect_list("mark").alias("marks")))

    def compact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            words = Words(row)
            found = Nodes(words, least)
            mark = np.zeros(len(found.hash), "i4")
            mark[row["nodes"]] = row["marks"]
            starts, ends = spans_to_compare(words, found, mark, least)
            _, first, code, count = np.unique(words.hashes(starts, ends), return_index=True, return_inverse=True, return_counts=True)
            hashes = [words.hashes(starts[first], ends[first], which).view("i8") for which in (0, 1)]
            places = [x.astype("i4").tobytes() for x in (starts, ends, code)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["slice"]]), *(pa.array([x], pa.binary()) for x in places),
                 *(pa.array([x.tolist()], pa.list_(pa.int64())) for x in (*hashes, count))],
                ["slice", "starts", "ends", "spans", "hash1", "hash2", "n"])

    spans = stored(slices.select("slice", "bounds", "codes", "words").join(marks, "slice").mapInArrow(
        compact, "slice bigint, starts binary, ends binary, spans binary, hash1 array<bigint>, hash2 array<bigint>, n array<bigint>"),
        "repeated-spans")
    hashes = spans.select("slice", F.posexplode(F.arrays_zip("hash1", "hash2", "n")).alias("code", "span"))
    hashes = hashes.select("slice", "code", "span.*")
    again = hashes.groupBy("hash1", "hash2").agg(F.sum("n").alias("total")).where("total > 1").drop("total")
    again = hashes.join(again, ["hash1", "hash2"]).groupBy("slice").agg(F.collect_list("code").alias("again"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            words = Words(row)
            covered = np.zeros(len(words.codes) + 1, "i4")
            if row["again"]:
                starts, ends, spans = (np.frombuffer(row[name], "i4") for name in ("starts", "ends", "spans"))
                chosen = np.isin(spans, row["again"])
                np.add.at(covered, starts[chosen], 1)
                np.add.at(covered, ends[chosen], -1)
            keep = np.cumsum(covered)[:-1] == 0
            left = np.append(0, np.cumsum(keep))[words.bounds]
            table, codes = np.array(words.words, object), words.codes[keep]
            kept = [b" ".join(table[codes[a:b]].tolist()) for a, b in zip(left[:-1], left[1:])]
            sizes = np.diff(words.bounds)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(sizes), pa.array(sizes - np.diff(left)),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"])

    found = spans.select("slice", "starts", "ends", "spans").join(again, "slice")
    return slices.join(found, "slice", "left").mapInArrow(remove, "doc_id bigint, n_words bigint, n_removed bigint, kept string")
