"""Pack documents into training sequences of fixed length.

The packing is planned on the number of pieces of each length, a table that is never larger
than the sequence length: large pieces are matched in pairs, smaller ones go to the tightest
gap that holds them.  Tasks then look up the place of each piece by its length and its rank
among pieces of that length, so the result equals that of one packer over all pieces.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from shoplens.llm.encoding import encoder_for, text_slices
from shoplens.llm.storage import stored

# Most rows of the table of ranks that may be broadcast (about 24 bytes each); a larger one is joined by a shuffle.
MAX_BROADCAST_RANKS = 1_000_000

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length int, ids binary, block int, slot bigint"


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Token ids of every whole document, cut into pieces of ``capacity`` where it is longer.

    ``ids`` holds little-endian unsigned 32-bit integers.  ``slot`` numbers the pieces of one
    length within one task's ``block``.
    """
    names = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]
    types = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.int64())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, block = encoder_for(tokenizer), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in batches:
            for part in text_slices(batch.column(1)):
                ids, bounds = encoder.encode(batch.column(1)[part], end_id)
                data, rows = ids.tobytes(), []
                for doc_id, first, last in zip(batch.column(0)[part].to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                    for piece, at in enumerate(range(first, last, capacity)):
                        stop = min(at + capacity, last)
                        rows.append((doc_id, piece, at - first, stop - at, data[4 * at:4 * stop], block, seen[stop - at]))
                        seen[stop - at] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


def plan_packing(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Place ``counts[length]`` pieces of each length into as few sequences as it can.

    Returns runs of pieces: the pieces of ``length`` with ranks from ``rank`` on, up to the next
    run, go to the sequences from ``sequence`` on, ``each`` of them side by side from ``offset``.

    Pieces above a third of the capacity come first, longest first; each is matched with the
    longest other one that still fits, at most two per sequence.  Then the smaller ones, longest
    first, fill the tightest gap that holds them, and open new sequences when none does.
    """
    left = {length: n for length, n in counts.items() if n}
    used = dict.fromkeys(left, 0)
    runs: list[tuple[int, int, int, int, int]] = []
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by gap: (first sequence, how many)
    sequences = 0

    def place(length: int, n: int, sequence: int, offset: int, each: int = 1) -> None:
        runs.append((length, used[length], sequence, offset, each))
        used[length] += n
        left[length] -= n

    large = sorted((length for length in left if 3 * length > capacity), reverse=True)
    for length in large:
        while left[length]:
            partner = next((p for p in large if p <= min(length, capacity - length) and left[p] > (p == length)), None)
            if partner is None:
                n = left[length]
                place(length, n, sequences, 0)
                gaps[capacity - length].append((sequences, n))
            elif partner == length:
                n = left[length] // 2
                place(length, 2 * n, sequences, 0, 2)
                gaps[capacity - 2 * length].append((sequences, n))
            else:
                n = min(left[length], left[partner])
                place(length, n, sequences, 0)
                place(partner, n, sequences, length)
                gaps[capacity - length - partner].append((sequences, n))
            sequences += n

    filled = [gap for gap in range(1, capacity + 1) if gaps[gap]]
    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        waiting = [gap for gap in filled if gap >= length]
        heapq.heapify(waiting)
        while left[length]:
            if waiting:
                gap = waiting[0]
                if not gaps[gap]:
                    heapq.heappop(waiting)
                    continue
                first, n = gaps[gap].pop()
            else:
                gap, first, n = capacity, sequences, -(-left[length] // (capacity // length))
                sequences += n
            each = gap // length
            full = min(n, left[length] // each)
            if full:
                place(length, full * each, first, capacity - gap, each)
                gaps[gap - each * length].append((first, full))
            if full < n and left[length]:  # the last pieces of this length do not fill a whole gap
                rest = left[length]
                place(length, rest, first + full, capacity - gap, rest)
                gaps[gap - rest * length].append((first + full, 1))
                full += 1
            if full < n:
                gaps[gap].append((first + full, n - full))
        filled = [gap for gap in range(1, capacity + 1) if gaps[gap]]
    return pd.DataFrame(runs, columns=["length", "rank", "sequence", "offset", "each"]).sort_values(
        ["length", "rank"], ignore_index=True)


def pack(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    ``docs`` needs doc_id and text; other columns are ignored.  Every document ends with
    ``end_id``; only longer ones are cut.  A missing or empty text gives the end id alone, and
    repeated rows are packed as often as they occur.  Returns one row per piece: doc_id, piece,
    start (the document's ids before it), length, ids, sequence_id and offset.
    """
    pieces = stored(cut_pieces(docs, tokenizer, end_id, capacity), "pieces")
    blocks = stored(pieces.groupBy("length", "block").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    plan = plan_packing({r["length"]: r["n"] for r in blocks.groupBy("length").agg(F.sum("n").alias("n")).collect()},
                        capacity)
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    ranks = blocks.select("length", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    if blocks.count() <= MAX_BROADCAST_RANKS:
        ranks = F.broadcast(ranks)

    columns = {name: plan[name].to_numpy("i8") for name in plan}
    begins = [int(np.searchsorted(columns["length"], length)) for length in range(capacity + 2)]

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        lengths, places = length.to_numpy(), rank.to_numpy()
        run = np.empty(len(lengths), "i8")
        order = np.argsort(lengths, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(order) else []:
            a, b = begins[lengths[rows[0]]], begins[lengths[rows[0]] + 1]
            run[rows] = a + np.searchsorted(columns["rank"][a:b], places[rows], "right") - 1
        at = places - columns["rank"][run]
        each = columns["each"][run]
        return pd.DataFrame({"sequence_id": columns["sequence"][run] + at // each,
                             "offset": columns["offset"][run] + at % each * lengths})

    return (pieces.join(ranks, ["length", "block"]).withColumn("at", place("length", F.col("first") + F.col("slot")))
            .select("doc_id", "piece", "start", "length", "ids", "at.sequence_id", "at.offset"))
