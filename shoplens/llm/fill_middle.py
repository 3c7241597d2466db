"""Rearrange texts for fill-in-the-middle training, and put them back in order.

Texts are handled as one long run of bytes.  The cuts of all texts go into a difference array of
shifts; its running sum tells every byte its place in the output, where one scatter puts them all.
Restoring builds the same places from the marks in the output and gathers the bytes back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shoplens.llm.encoding import text_slices

MARKS = ("<P>", "<S>", "<M>")  # before the prefix, the suffix and the middle
FORMS = ("plain", "psm", "spm")
SLICE_BYTES = 4_000_000  # of text at once; the arrays over it take some forty times as much

_SIZE = len(MARKS[0])
# The order of prefix, middle and suffix (0, 1, 2) in the output of each form.
_ORDER = {1: (0, 2, 1), 2: (2, 0, 1)}
_MARK_OF = (0, 2, 1)  # the mark of prefix, middle and suffix


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of bytes, and where each begins and the last one ends."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], "i8", len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", "u1")[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def _texts_of(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype("i4")), pa.py_buffer(data))


def _places(starts: np.ndarray, sizes: np.ndarray, form: np.ndarray, out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each byte of the texts lies in the output, and where the output's marks begin.

    ``starts`` and ``sizes`` (texts x 3) describe prefix, middle and suffix; ``out`` says where each
    text's output begins.  A plain text is one prefix without a mark.
    """
    shifts = np.empty_like(starts)
    marks = np.full(starts.shape, -1)
    shifts[form == 0] = (out[:-1] - starts[:, 0])[form == 0, None]
    for code, order in _ORDER.items():
        rows = form == code
        at = out[:-1][rows]
        for part in order:
            marks[rows, _MARK_OF[part]] = at
            shifts[rows, part] = at + _SIZE - starts[rows, part]
            at = at + _SIZE + sizes[rows, part]
    # Parts follow each other in the texts, so the shift changes only where a part begins.
    change = np.zeros(int(sizes.sum()) + 1, "i8")
    np.add.at(change, starts.ravel(), np.diff(shifts.ravel(), prepend=0))
    return np.cumsum(change[:-1]) + np.arange(len(change) - 1), marks


def rearrange(texts: pa.Array, picks: np.ndarray, plain: np.ndarray, spm: np.ndarray) -> list[pa.Array]:
    """Cut and reorder texts: their lines, form, prefix and middle in characters, and the output.

    ``picks`` (texts x 2) are random numbers that choose the cuts among the ends of lines.
    """
    data, bounds = _bytes_of(texts)
    sizes = np.diff(bounds)
    ends = np.flatnonzero(data == ord("\n")) + 1
    open_end = bounds[1:][(sizes > 0) & (data[np.maximum(bounds[1:] - 1, 0)] != ord("\n"))] if len(data) else ends
    ends = np.sort(np.concatenate([ends, open_end]))  # of all lines
    first = np.searchsorted(ends, bounds[:-1], "right")
    lines = np.searchsorted(ends, bounds[1:], "right") - first

    cuts = np.sort(picks % (lines[:, None] + 1), axis=1)
    after = np.append(0, ends)  # the end of the line before each line
    cuts = np.where(cuts == 0, bounds[:-1, None], after[np.minimum(first[:, None] + cuts, len(ends))])
    marked = np.zeros(len(sizes), bool)
    for mark in MARKS:
        marked |= pc.fill_null(pc.match_substring(texts, mark), False).to_numpy(zero_copy_only=False)
    form = np.where((sizes == 0) | marked | plain, 0, np.where(spm, 2, 1))
    cuts[form == 0] = bounds[1:][form == 0, None]

    starts = np.column_stack([bounds[:-1], cuts])
    parts = np.diff(np.column_stack([starts, bounds[1:]]), axis=1)
    out = np.append(0, np.cumsum(sizes + 3 * _SIZE * (form > 0)))
    place, marks = _places(starts, parts, form, out)
    output = np.empty(out[-1], "u1")
    output[place] = data
    for mark, at in zip(MARKS, marks.T):
        output[at[at >= 0][:, None] + np.arange(_SIZE)] = np.frombuffer(mark.encode(), "u1")

    letters = np.append(0, np.cumsum((data & 0xC0) != 0x80))  # bytes that begin a character
    chars = np.diff(letters[np.column_stack([starts, bounds[1:]])], axis=1)
    return [pa.array(lines), pa.array(FORMS).take(pa.array(form)), pa.array(chars[:, 0], mask=form == 0),
            pa.array(chars[:, 1], mask=form == 0), _texts_of(output, out)]


def put_back(output: pa.Array, forms: pa.Array) -> pa.Array:
    """The exact texts that ``rearrange`` turned into ``output``, told from the marks alone."""
    data, out = _bytes_of(output)
    form = pc.index_in(forms, pa.array(FORMS)).to_numpy()
    moved = form > 0
    if not moved.any():
        return _texts_of(data, out)
    owner = np.repeat(np.arange(len(form), dtype="i4"), np.diff(out))
    inside = moved[owner[:-2]] & (owner[:-2] == owner[2:])
    marks = np.full((len(form), 3), -1)
    for i, mark in enumerate(MARKS):  # each stands exactly once in a rearranged text
        a, b, c = mark.encode()
        marks[moved, i] = np.flatnonzero((data[:-2] == a) & (data[1:-1] == b) & (data[2:] == c) & inside)
    parts = np.zeros((len(form), 3), "i8")
    parts[~moved, 0] = np.diff(out)[~moved]
    for code, order in _ORDER.items():
        rows = form == code
        at = np.column_stack([marks[rows][:, [_MARK_OF[part] for part in order]], out[1:][rows]])
        parts[np.flatnonzero(rows)[:, None], order] = np.diff(at, axis=1) - _SIZE
    bounds = np.append(0, np.cumsum(parts.sum(axis=1)))
    starts = bounds[:-1, None] + np.cumsum(parts, axis=1) - parts
    return _texts_of(data[_places(starts, parts, form, out)[0]], bounds)


def _draws(seed: int) -> list[Column]:
    """Four numbers of 32 bits for each document, the same on every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50) -> DataFrame:
    """Cut each text at two ends of lines and move its middle to the end, for ``percent`` of the texts.

    ``docs`` needs doc_id and text; other columns are ignored.  Returns one row per row: doc_id, n
    (lines), form, prefix_chars, middle_chars and output.  The form is ``psm`` (prefix, suffix,
    middle), ``spm`` (suffix first, ``spm_percent`` of the texts) or ``plain``: the text as it is,
    because it was not drawn, is empty or missing, or holds one of the marks itself.  A plain text
    has no prefix_chars and middle_chars.  The cuts depend on seed and doc_id alone, so repeated rows
    get the same output; rows without a doc_id share one draw.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1), SLICE_BYTES):
                ids, texts, *draws = (column[part] for column in batch.columns)
                h = [draw.to_numpy() for draw in draws]
                yield pa.RecordBatch.from_arrays(
                    [ids, *rearrange(texts, np.column_stack(h[:2]), h[2] % 100 >= percent, h[3] % 100 < spm_percent)],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select("doc_id", "text", *_draws(seed)).mapInArrow(
        cut, "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def restore_texts(moved: DataFrame) -> DataFrame:
    """Rebuild every text from ``output`` and ``form`` alone; adds the column restored."""
    at = moved.columns.index("output"), moved.columns.index("form")

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(at[0]), SLICE_BYTES):
                rows = batch.slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, put_back(rows.column(at[0]), rows.column(at[1]))], [*batch.schema.names, "restored"])

    return moved.mapInArrow(restore, StructType([*moved.schema.fields, StructField("restored", StringType())]))
