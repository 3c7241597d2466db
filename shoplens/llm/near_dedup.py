"""Near duplicates by weighted Jaccard similarity of word shingles.

Signatures come from Poisson processes over discretised weights (BagMinHash).  Texts whose
signatures agree in a band are candidates; the exact overlap of their shingle counts decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from shoplens.llm.components import components
from shoplens.llm.encoding import split_words, text_slices
from shoplens.llm.hashing import mixed, word_hashes
from shoplens.llm.storage import stored

SHINGLE = 5
PARTS, BANDS = 64, 16  # numbers of a signature, and the bands of four numbers into which it is cut
NEIGHBOURS = 3  # of each text in the order of a band, with which it is compared first
UNNAMED = 7 << 60  # from here on, ids stand for texts whose rows have none
BLOCK = 64  # texts of a bucket that meet another such block at once


def shingles(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct shingles with their counts, and a hash of its whole word sequence.

    Returns the text of each shingle, its 64-bit hash, its count, and the texts' hashes.  Words are
    separated by white space and A-Z count as a-z.  A text of fewer than ``size`` words has one
    shingle of all its words, an empty text none.
    """
    codes, bounds, words = split_words(texts)
    sizes = np.diff(bounds)
    hashes = np.append(word_hashes(words)[codes], np.zeros(size, "u8"))
    text = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(codes)) - bounds[text]
    left = sizes[text] - place
    rolled = np.zeros(len(codes), "u8")
    for i in range(size):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + np.where(left > i, hashes[i:i + len(codes)], np.uint64(1))
    full = (left >= size) | (place == 0)
    text, rolled = text[full], mixed(rolled[full])
    order = np.lexsort((rolled, text))
    text, rolled = text[order], rolled[order]
    first = np.flatnonzero(np.append(True, (np.diff(text) != 0) | (rolled[1:] != rolled[:-1]))) if len(text) else np.zeros(0, "i8")
    counts = np.diff(np.append(first, len(text)))
    sequence = mixed(hashes[:len(codes)] + mixed((np.arange(len(codes)) - np.repeat(bounds[:-1], sizes)).astype("u8")))
    total = np.append(np.uint64(0), np.cumsum(sequence, dtype="u8"))
    return text[first], rolled[first], counts, total[bounds[1:]] - total[bounds[:-1]]


def signatures(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, texts: int, parts: int = PARTS) -> np.ndarray:
    """BagMinHash signatures: two texts agree in each number with the chance of their similarity.

    Counts are cut into the ranges [0,1), [1,2), [2,4), [4,8) and so on.  Every shingle has a
    Poisson process on each range that its count reaches; a point has a time, a place in the range
    and one of ``parts`` numbers, and counts if its place lies below the shingle's count.  A number
    is its earliest time.  A process ends once it is later than all numbers of its text.
    """
    best = np.full(texts * parts, np.inf)
    levels = np.ceil(np.log2(np.maximum(count, 1))).astype("i8") + 1
    owner = np.repeat(np.arange(len(text)), levels)
    level = np.arange(len(owner)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.where(level > 0, low, 1.0)
    seed, limit, where = mixed(shingle[owner] + level.astype("u8") * np.uint64(0xD6E8FEB86659FD93)), count[owner], text[owner]
    time = np.zeros(len(owner))
    while len(seed):
        seed = mixed(seed)
        time = time - np.log(((seed >> np.uint64(11)).astype("f8") + 0.5) / 2.0 ** 53) / (parts * width)
        other = mixed(seed ^ np.uint64(0xA5A5A5A5A5A5A5A5))
        counts = low + width * ((other >> np.uint64(32)).astype("f8") / 2.0 ** 32) < limit
        part = where * parts + (other % np.uint64(parts)).astype("i8")
        np.minimum.at(best, part[counts], time[counts])
        going = time < best.reshape(texts, parts).max(axis=1)[where]
        seed, time, low, width, limit, where = (x[going] for x in (seed, time, low, width, limit, where))
    return mixed(best.view("u8")).astype("u4").reshape(texts, parts)


def similarity(first: pa.Array, second: pa.Array) -> np.ndarray:
    """Exact weighted Jaccard similarity of the shingle counts of each pair of texts."""
    pairs = len(first)
    text, shingle, count, _ = shingles(pa.concat_arrays([first, second]))
    order = np.lexsort((shingle, text % pairs))
    pair, shingle, count = text[order] % pairs, shingle[order], count[order]
    both = np.flatnonzero((pair[1:] == pair[:-1]) & (shingle[1:] == shingle[:-1]))
    common = np.bincount(pair[both], np.minimum(count[both], count[both + 1]), pairs)
    return common / np.maximum(np.bincount(pair, count, pairs) - common, 1)


def similarities(first: pa.Array, second: pa.Array) -> np.ndarray:
    """Exact weighted Jaccard similarity of every text in ``first`` to every text in ``second``."""
    text, shingle, count, _ = shingles(pa.concat_arrays([first, second]))
    codes = np.unique(shingle, return_inverse=True)[1]
    sizes = np.bincount(text, count, len(first) + len(second))
    starts = np.searchsorted(text, np.arange(len(first) + 1))
    others, other_codes, other_count = (x[starts[-1]:] for x in (text - len(first), codes, count))
    own = np.zeros(len(codes))
    common = np.zeros((len(first), len(second)))
    for i, (a, b) in enumerate(zip(starts[:-1], starts[1:])):
        own[codes[a:b]] = count[a:b]
        common[i] = np.bincount(others, np.minimum(own[other_codes], other_count), len(second))
        own[codes[a:b]] = 0
    return common / np.maximum(sizes[:len(first), None] + sizes[None, len(first):] - common, 1)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column(1)):
            text, shingle, count, whole = shingles(batch.column(1)[part])
            numbers = signatures(text, shingle, count, len(whole))
            bands = numbers.reshape(len(whole), BANDS, -1).astype("u8")
            keys = np.zeros(bands.shape[:2], "u8")
            for i in range(bands.shape[2]):
                keys = mixed(keys + bands[:, :, i])
            size = np.bincount(text, minlength=len(whole))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[part], pa.array(whole.view("i8")), pa.array(size, pa.int64()),
                 pa.array([row.tobytes() for row in numbers], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(whole) + 1) * BANDS, pa.int32()), pa.array(keys.view("i8").ravel()))],
                ["doc_id", "whole", "size", "signature", "bands"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of rows that are at most NEIGHBOURS apart and share their bucket, from sorted rows.

    The first row of a task's part of a bucket is paired with itself: buckets that are spread
    over several tasks are tied together by these.
    """
    old = [np.zeros(0, "i8")] * 3
    for batch in batches:
        new = [np.concatenate([o, c.to_numpy()]) for o, c in zip(old, batch.columns[:3])]
        start = len(old[0])
        band, bucket, ids = new
        pairs = []
        for apart in range(1, NEIGHBOURS + 1):
            at = np.arange(max(start, apart), len(ids))
            same = at[(band[at] == band[at - apart]) & (bucket[at] == bucket[at - apart])]
            pairs.append((ids[same], ids[same - apart], bucket[same], np.zeros(len(same), bool)))
        at = np.arange(start, len(ids))
        fresh = at[(at == 0) | (band[at] != band[at - 1]) | (bucket[at] != bucket[at - 1])]
        pairs.append((ids[fresh], ids[fresh], bucket[fresh], np.ones(len(fresh), bool)))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*pairs)], ["a", "b", "bucket", "first"])
        old = [c[-NEIGHBOURS:] for c in new]


def candidates(signed: DataFrame) -> DataFrame:
    """Pairs of texts that agree in a band and lie next to each other there: rows (a, b), a > b.

    Within a bucket, texts are ordered by their other bands, so that the most similar ones meet.
    The order is global, which spreads a bucket with very many texts over many tasks.
    """
    rows = signed.select("doc_id", "bands", F.posexplode("bands").alias("band", "bucket")).select(
        F.col("band").cast("long").alias("band"), "bucket", "doc_id",
        *[F.get("bands", (F.col("band") + i) % BANDS).alias(f"next{i}") for i in (1, 2)])
    found = stored(rows.orderBy("band", "bucket", "next1", "next2", "doc_id").mapInArrow(
        _neighbours, "a bigint, b bigint, bucket bigint, first boolean"), "neighbours")
    parts = found.where("first").groupBy("bucket").agg(F.min("a").alias("b"), F.collect_list("a").alias("all")).where(
        "size(all) > 1").select(F.explode("all").alias("a"), "b")
    return found.where("not first").select("a", "b").unionAll(parts).where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _verified(pairs: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """The pairs whose whole texts are at least ``least`` similar."""
    texts = docs.select("doc_id", "text")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(2), 2_000_000):
                rows = batch.slice(part.start, part.stop - part.start)
                alike = similarity(rows.column(2), rows.column(3)) >= least - 1e-12
                yield pa.RecordBatch.from_arrays([c.filter(pa.array(alike)) for c in rows.columns[:2]], ["a", "b"])

    return (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(check, "a bigint, b bigint"))


def links_across_groups(single: DataFrame, groups: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """All near copies that agree in a band but are not in one group yet: rows (a, b).

    In each bucket, the texts outside its largest group meet all texts of the bucket, block by
    block.  A task holds two blocks at a time, never a whole bucket, and only links leave it.
    """
    rows = (single.select("doc_id", "bands").join(groups.toDF("doc_id", "component"), "doc_id", "left")
            .select("doc_id", F.coalesce("component", "doc_id").alias("group"), F.posexplode("bands").alias("band", "bucket")))
    sizes = rows.groupBy("band", "bucket", "group").agg(F.count(F.lit(1)).alias("n"))
    buckets = stored(
        sizes.groupBy("band", "bucket")
        .agg(F.max_by("group", F.struct("n", "group")).alias("main"), F.max("n").alias("most"), F.sum("n").alias("n")).where("n > most")
        .select("band", "bucket", "main", F.ceil((F.col("n") - F.col("most")) / BLOCK).alias("others"),
                F.ceil(F.col("most") / BLOCK).alias("mains")), "open-buckets")
    place = F.xxhash64("doc_id")
    members = rows.join(buckets, ["band", "bucket"]).withColumn(
        "block", F.when(F.col("group") != F.col("main"), F.pmod(place, "others")).otherwise(F.col("others") + F.pmod(place, "mains")))
    blocks = stored(members.join(docs.select("doc_id", "text"), "doc_id").groupBy("band", "bucket", "block").agg(
        F.collect_list("doc_id").alias("ids"), F.collect_list("group").alias("groups"), F.collect_list("text").alias("texts")), "blocks")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids, group, texts, other_ids, other_group, other_texts = (column[row].values for column in batch.columns)
                alike = similarities(texts, other_texts) >= least - 1e-12
                a, b = np.nonzero(alike & (group.to_numpy()[:, None] != other_group.to_numpy()[None]))
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(a)), other_ids.take(pa.array(b))], ["a", "b"])

    meetings = (buckets.select("band", "bucket", "mains", "others", F.explode(F.expr("sequence(0, others - 1)")).alias("block"))
                .select("band", "bucket", "block", F.explode(F.expr("sequence(block, others + mains - 1)")).alias("other_block")))
    return (meetings.join(blocks, ["band", "bucket", "block"])
            .join(blocks.toDF("band", "bucket", "other_block", "other_ids", "other_groups", "other_texts"), ["band", "bucket", "other_block"])
            .where("block != other_block or size(ids) > 1")
            .select("ids", "groups", "texts", "other_ids", "other_groups", "other_texts").mapInArrow(compare, "a bigint, b bigint"))


def _agreement(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many numbers the signatures of each pair share, as a part of all."""
    for batch in batches:
        signs = [np.frombuffer(b"".join(c.to_pylist()), "u4").reshape(-1, PARTS) for c in batch.columns[2:]]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array((signs[0] == signs[1]).mean(axis=1))], ["a", "b", "guess"])


def near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Group documents whose texts are near copies, directly or through other documents.

    ``docs`` needs doc_id and text; other columns are ignored.  Two texts are near copies if the
    weighted Jaccard similarity of their five-word shingles is ``least`` or more.  Returns one row
    per document: doc_id, group_id (the smallest doc_id of its group), group_size and kept.  A
    missing text counts as empty; empty texts are copies of each other.  Of repeated rows one is kept.
    Rows without a doc_id take part like others; a group of such rows alone has no group_id.  The highest
    eighth of positive doc_ids, from ``UNNAMED`` on, is reserved for them.
    """
    unnamed = F.lit(UNNAMED) + F.xxhash64(F.coalesce("text", F.lit(""))).bitwiseAND(F.lit((1 << 60) - 1))
    docs = docs.select(F.coalesce("doc_id", unnamed).alias("doc_id"), "text")
    signed = stored(docs.select("doc_id", "text").mapInArrow(
        _sign, "doc_id bigint, whole bigint, size bigint, signature binary, bands array<bigint>"), "signatures")
    # Equal texts are grouped first; one of each stands for all in the search.
    copies = stored(signed.groupBy("whole", "size").agg(F.min("doc_id").alias("first")), "distinct-texts")
    single = stored(signed.where("size > 0").join(copies.select(F.col("first").alias("doc_id")), "doc_id", "left_semi"), "single-texts")
    signs = single.select("doc_id", "signature")
    pairs = (candidates(single).join(signs.toDF("a", "sign_a"), "a").join(signs.toDF("b", "sign_b"), "b")
             .select("a", "b", "sign_a", "sign_b").mapInArrow(_agreement, "a bigint, b bigint, guess double"))
    # Five standard deviations below the wanted similarity, no true pair is lost.
    pairs = stored(pairs.where(F.col("guess") >= least - 5 * (least * (1 - least) / PARTS) ** 0.5), "candidates")

    # First only the best partner of each text is read; of the other pairs, those between groups.
    best = Window.partitionBy("a").orderBy(F.desc("guess"), "b")
    first = pairs.withColumn("rank", F.row_number().over(best)).where("rank = 1").select("a", "b")
    links = stored(_verified(first, docs, least), "links")
    groups = stored(components(links), "groups")
    rest = (pairs.select("a", "b").join(first, ["a", "b"], "left_anti")
            .join(groups.toDF("a", "group_a"), "a", "left").join(groups.toDF("b", "group_b"), "b", "left")
            .where("group_a is null or group_b is null or group_a != group_b").select("a", "b"))
    links = links.unionAll(stored(_verified(rest, docs, least), "links"))
    groups = stored(components(links), "groups")

    # Neighbours have joined most of each group; whatever else a bucket holds is compared in full.
    more = stored(links_across_groups(single, groups, docs, least), "links")
    groups = components(groups.toDF("a", "b").unionAll(more))

    group = copies.join(groups.withColumnRenamed("id", "first"), "first", "left").select(
        "whole", "size", F.coalesce("component", "first").alias("group_id"))
    members = stored(signed.select("doc_id", "whole", "size").join(stored(group, "groups"), ["whole", "size"]).select(
        "doc_id", "group_id", F.monotonically_increasing_id().alias("row")), "members")
    sizes = stored(members.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("group_size"), F.min(F.when(F.col("doc_id") == F.col("group_id"), F.col("row"))).alias("first_row")), "group-sizes")
    named = [F.when(F.col(name) < UNNAMED, F.col(name)).alias(name) for name in ("doc_id", "group_id")]
    return members.join(sizes, "group_id").select(*named, "group_size",
                                                  F.coalesce(F.col("row") == F.col("first_row"), F.lit(False)).alias("kept"))
