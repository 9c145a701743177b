"""Vector search against brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tidemark.llm import neighbours
from tidemark.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, _id string, rank int"


def _table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", 5) for i, v in vectors], SCHEMA)


def _found(result):
    rows = {}
    for r in result.orderBy("query_id", "rank").collect():
        rows.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    return rows


def test_finds_nearly_all_true_neighbours_over_many_shards(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 24))
    points = (centres[rng.integers(0, 40, 4000)] + 0.4 * rng.normal(size=(4000, 24))).astype(np.float32)
    vectors = _table(spark, [(i, p.tolist()) for i, p in enumerate(points)])
    found = _found(nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), shard_rows=600))
    exact, hits = points.astype(np.float64), 0
    assert sorted(found) == list(range(0, 4000, 20))
    for query, near in found.items():
        scores = exact @ exact[query]
        scores[query] = -np.inf
        best = set(np.argsort(-scores)[:20].tolist())
        assert [rank for rank, _, _ in near] == list(range(1, 21))
        assert np.allclose([s for _, _, s in near], scores[[i for _, i, _ in near]], rtol=1e-12)
        hits += len(best & {i for _, i, _ in near})
    assert hits / (20 * len(found)) >= 0.9


def test_points_added_by_search_are_found(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_COMPARED", 300)
    points = np.random.default_rng(2).normal(size=(3000, 16))
    shard = pd.DataFrame({"_order": range(3000), "_vector": list(points), "_ids": [[i] for i in range(3000)], "_shard": 0})
    queries = pd.DataFrame({"_query": range(0, 3000, 30), "_vector": list(points[::30])})
    found = pd.concat(neighbours._search(neighbours._build(shard), queries, 20, 160)).groupby("query_id")["vec_id"].apply(set)
    hits = 0
    for query, near in found.items():
        scores = points @ points[query]
        scores[query] = -np.inf
        hits += len(near & set(np.argsort(-scores)[:20].tolist()))
    assert hits / (20 * len(found)) >= 0.95


def test_odd_vectors_take_no_part_and_ties_go_to_smaller_ids(spark):
    same = [1.0, 2.0]
    odd = [(50, None), (51, [0.0, 0.0]), (52, [1.0, None]), (53, [float("nan"), 1.0]), (54, [float("inf"), 1.0]), (None, same), (55, [1.0])]
    vectors = _table(spark, [(i, same) for i in range(30, 0, -1)] + [(40, [5.0, 5.0]), (3, same)] + odd)
    found = _found(nearest_neighbours(vectors, vectors, results=4))
    assert sorted(found) == [*range(1, 31), 40]  # 55 has no other vector of its length
    assert found[1] == [(1, 40, 15.0), (2, 2, 5.0), (3, 3, 5.0), (4, 3, 5.0)]


def test_empty_tables(spark):
    empty = _table(spark, [])
    assert nearest_neighbours(empty, empty).count() == 0
