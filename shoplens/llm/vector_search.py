"""Nearest vectors by inner product with a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector is put into a leaf.  A query opens the
most promising nodes first, from a priority queue.  How many leaves it visits is widened until
sample queries, compared with a full scan, reach the wanted recall.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from shoplens.llm.storage import stored

BLOCK = 4096  # most vectors and most queries that one task compares at a time


@dataclass
class Tree:
    """Nodes with their centre and children; a node without children is a leaf.

    Vectors get one more component that makes all of them equally long (``length``), so that the
    largest inner product is the smallest distance.
    """
    length: float
    centres: np.ndarray
    children: list[list[int]]

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.length ** 2 - (vectors ** 2).sum(axis=1), 0))
        return np.column_stack([vectors, rest])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: the nearest child at every level."""
        lifted, node = self.lift(vectors), np.zeros(len(vectors), "i8")
        waiting = [0]
        while waiting:
            at = waiting.pop()
            if self.children[at] and (here := np.flatnonzero(node == at)).size:
                node[here] = np.array(self.children[at])[_nearest(lifted[here], self.centres[self.children[at]])]
                waiting += self.children[at]
        return node

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in the order in which a best-bin-first search opens them."""
        query = np.append(query * (self.length / np.sqrt(query @ query)), 0.0)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            children = self.children[node]
            if not children:
                yield node
            else:
                for far, child in zip(((self.centres[children] - query) ** 2).sum(axis=1), children):
                    heapq.heappush(queue, (float(far), child))


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(axis=1) - 2 * vectors @ centres.T, axis=1)


def fit_tree(sample: np.ndarray, length: float, branches: int, levels: int, seed: int = 7) -> Tree:
    """Split the sample by k-means into ``branches`` parts, and each part again, ``levels`` times."""
    noise = np.random.default_rng(seed)
    tree = Tree(length, np.zeros((1, sample.shape[1] + 1)), [[]])
    parts = [(0, tree.lift(sample), levels)]
    while parts:
        node, rows, level = parts.pop()
        distinct = np.unique(rows, axis=0)
        if not level or len(distinct) < 4 * branches:
            continue
        centres = distinct[noise.choice(len(distinct), branches, replace=False)]
        for _ in range(12):
            part = _nearest(rows, centres)
            centres = np.stack([rows[part == i].mean(axis=0) if (part == i).any() else centres[i] for i in range(branches)])
        part = _nearest(rows, centres)
        for i in range(branches):
            tree.children[node].append(len(tree.children))
            parts.append((len(tree.children), rows[part == i], level - 1))
            tree.children.append([])
        tree.centres = np.concatenate([tree.centres, centres])
    return tree


def _best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest of ``vectors`` for each query, ties to the smaller id."""
    found = []
    for first in range(0, len(queries), 256):
        scores = queries[first:first + 256] @ vectors.T
        for query, query_id, score in zip(queries[first:first + 256], query_ids[first:first + 256], scores):
            score[ids == query_id] = -np.inf
            bound = np.partition(score, -k)[-k] if len(score) > k else -np.inf
            # A matrix product rounds equal vectors differently, so those near the bound are measured again.
            near = np.flatnonzero((score >= bound - 1e-9 * max(1.0, abs(bound))) & np.isfinite(score))
            exact = (vectors[near] * query).sum(axis=1)
            order = np.lexsort((ids[near], -exact))[:k]
            found.append((np.full(len(order), query_id), ids[near][order], exact[order]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, "i8"), np.zeros(0, "i8"), np.zeros(0)]
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    if isinstance(column, pa.Array):
        return column.flatten().to_numpy(zero_copy_only=False).astype("f8").reshape(len(column), -1)
    return np.stack(column.to_numpy()).astype("f8")


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(vectors: DataFrame, is_query: str, k: int = 20, recall: float = 0.97, branches: int = 8, levels: int = 2,
            sample: int = 20_000, probes: int = 200) -> DataFrame:
    """The ``k`` nearest other vectors of every row that meets the SQL condition ``is_query``.

    ``vectors`` needs vec_id and embedding; other columns are ignored.  Vectors that are missing,
    zero, or hold a missing or non-finite component take no part, nor do those of another size
    than most or without a vec_id.  Repeated rows are neighbours of their own, but not of each other.
    The tree is fitted on at most ``sample`` vectors and the number of visited leaves on at most
    ``probes`` queries, both chosen by a hash of vec_id; every vector is searched.  A query visits more
    leaves as long as they hold too few vectors, so it gets ``k`` rows wherever there are so many.
    More ``levels`` make smaller leaves, which pays where the vectors form many clusters.
    Returns query_id, rank (from 1), vec_id and score, the inner product in double precision.
    """
    schema = "vec_id bigint, embedding array<double>"
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        "vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
        " and exists(embedding, x -> x != 0)")
    sizes = usable.groupBy(F.size("embedding").alias("size")).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)).alias("square"))
    common = sizes.orderBy(F.desc("n"), "size").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    usable = usable.where(F.size("embedding") == common["size"])

    chosen = usable.orderBy(F.xxhash64("vec_id"), "vec_id")
    tree = fit_tree(_matrix(chosen.limit(sample).toArrow().column("embedding").combine_chunks()),
                    float(np.sqrt(common["square"])), branches, levels)

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tree.leaves(_matrix(batch.column(1))), pa.int64())],
                                                 ["vec_id", "embedding", "leaf"])

    members = stored(usable.mapInArrow(put, schema + ", leaf bigint"), "tree-leaves")
    queries = members.where(is_query)

    # How many leaves must be visited: compare sample queries with all vectors.
    probe = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(probes).toArrow()
    if not probe.num_rows:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    probe_ids, probe_vectors = probe.column("vec_id").to_numpy(), _matrix(probe.column("embedding").combine_chunks())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                ids, leaves = batch.column(0).to_numpy(), batch.column(2).to_numpy()
                found = _best(probe_vectors, probe_ids, _matrix(batch.column(1)), ids, k)
                order = np.argsort(ids)
                found["leaf"] = leaves[order[np.searchsorted(ids[order], found["vec_id"])]]
                yield pa.RecordBatch.from_pandas(found, preserve_index=False)

    truth = _top(members.mapInArrow(scan, "query_id bigint, vec_id bigint, score double, leaf bigint"), k).toPandas()
    place = {q: {leaf: i for i, leaf in enumerate(tree.visits(v))} for q, v in zip(probe_ids, probe_vectors)}
    needed = np.sort([place[q][leaf] + 1 for q, leaf in zip(truth["query_id"], truth["leaf"])])
    visited = int(needed[int(np.ceil(recall * len(needed))) - 1]) if len(needed) else 1

    held = {row["leaf"]: row["n"] for row in members.groupBy("leaf").agg(F.count_distinct("vec_id").alias("n")).collect()}

    def enough(query: np.ndarray) -> list[int]:
        """The calibrated number of leaves, and more until they hold ``k`` vectors besides the query."""
        leaves, vectors = [], 0
        for leaf in tree.visits(query):
            if len(leaves) >= visited and vectors > k:
                break
            leaves.append(leaf)
            vectors += held.get(leaf, 0)
        return leaves

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = [enough(v) for v in _matrix(batch.column(1))] if len(batch) else []
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(leaves, pa.list_(pa.int64()))],
                                             ["vec_id", "embedding", "leaves"])

    routed = queries.select("vec_id", "embedding").mapInArrow(route, schema + ", leaves array<bigint>").withColumn(
        "leaf", F.explode("leaves")).drop("leaves")

    # Large leaves are cut into blocks; each block of vectors meets each block of the leaf's queries.
    # Both counts have one row per leaf of the tree.
    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias(name))

    counts = F.broadcast(stored(blocks(members, "vector_blocks").join(blocks(routed, "query_blocks"), "leaf"), "leaf-blocks"))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int").alias(own)
        return rows.join(counts, "leaf").select(
            "vec_id", "embedding", "leaf", block, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)).groupBy(
            "leaf", "vector_blocks", "query_blocks")

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": pd.Series(dtype="i8"), "vec_id": pd.Series(dtype="i8"), "score": pd.Series(dtype="f8")})
        return _best(_matrix(asked["embedding"]), asked["vec_id"].to_numpy(), _matrix(held["embedding"]),
                     held["vec_id"].to_numpy(), k)

    found = dealt(routed, "query_blocks", "vector_blocks").cogroup(
        dealt(members, "vector_blocks", "query_blocks")).applyInPandas(compare, "query_id bigint, vec_id bigint, score double")
    return _top(found, k).select("query_id", "rank", "vec_id", "score")
