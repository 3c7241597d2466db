"""Vector search on small made-up vectors, against a full scan."""

from __future__ import annotations

import numpy as np

from shoplens.llm import vector_search

SCHEMA = "vec_id bigint, embedding array<float>, leaf int, score string"


def brute(vectors: dict[int, list[float]], query: int, k: int) -> list[int]:
    others = sorted((-np.dot(np.array(v, "f4").astype("f8"), np.array(vectors[query], "f4").astype("f8")), i)
                    for i, v in vectors.items() if i != query)
    return [i for _, i in others[:k]]


def test_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    good = {i: rng.normal(size=16).tolist() for i in range(3000)}
    same = rng.normal(size=16).tolist()
    good |= {i: same for i in range(3000, 4500)}  # a third of all rows are copies of one vector
    odd = {5000: None, 5001: [], 5002: [0.0] * 16, 5003: [1.0] * 15 + [None], 5004: [float("nan")] * 16, 5005: [1.0, 2.0], 5020: None}
    rows = spark.createDataFrame([(i, v, None, "x") for i, v in (good | odd).items()], SCHEMA)
    found = vector_search.nearest(rows, "vec_id % 20 = 0", k=10).toPandas()
    hits = 0
    for query, group in found.groupby("query_id"):
        group = group.sort_values("rank")
        assert group["rank"].tolist() == list(range(1, 11)) and group["score"].is_monotonic_decreasing
        if query >= 3000:
            assert group["vec_id"].tolist() == brute(good, query, 10)
        hits += len(set(group["vec_id"]) & set(brute(good, query, 10)))
    assert set(found["query_id"]) == {i for i in good if i % 20 == 0}
    assert hits >= 0.9 * len(found)


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], 1, ""), (1, [0.5, 0.0], 1, ""), (2, [0.5, 0.0], 1, "")], SCHEMA)
    assert [tuple(r) for r in vector_search.nearest(few, "vec_id = 0").collect()] == [(0, 1, 1, 0.5), (0, 2, 2, 0.5)]
    assert vector_search.nearest(few.limit(0), "true").count() == 0
    assert vector_search.nearest(few, "vec_id = 77").count() == 0


def test_every_query_gets_all_its_rows_from_skewed_vectors(spark):
    """Many copies of a few vectors and a few single ones far away; one row has no id."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 8))
    vectors = {i: centres[i % 6].tolist() for i in range(4000)} | {i: (30 * rng.normal(size=8)).tolist() for i in range(4000, 4060)}
    rows = spark.createDataFrame([*((i, v, 1, "") for i, v in vectors.items()), (None, centres[0].tolist(), 1, "")], SCHEMA)
    found = vector_search.nearest(rows, "vec_id % 20 = 0", k=20).groupBy("query_id").count().collect()
    assert {row.query_id: row["count"] for row in found} == {i: 20 for i in vectors if i % 20 == 0}
