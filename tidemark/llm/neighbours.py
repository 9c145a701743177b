"""Approximate nearest neighbours by hierarchical navigable small-world graphs.

Distinct vectors are dealt into shards of bounded size.  Each shard becomes one
row of an index table that holds its vectors and, for every layer of its graph,
flat arrays of neighbour numbers.  Queries visit the graph of every shard, and
the best matches of the shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import written

# Vectors in a shard.  Every query searches every shard.  On vectors without any structure, a search that finds as
# much takes longer in a larger graph by as much as the fewer graphs save.
SHARD_ROWS = 20_000
# Queries searched together in one task.
_QUERY_BLOCK = 16_384
_LINKS = 16
_CANDIDATES = 48
# Share of a layer's nodes that also stand in the layer above, and the size at which layers end.
_THINNING = 16
_TOP_ROWS = 64
_AT_ONCE = 256
# Points of a layer that are all compared with each other before searches take over.
_COMPARED = 16_384
# Points of a smaller layer from which a search goes on in the next.
_ENTRIES = 8
# Nodes of a query's list whose neighbours are read in one step.
_STEP = 8


def usable(vector: Column) -> Column:
    """True for vectors without null or non-finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _layer_sizes(size: int) -> list[int]:
    """The number of points in each layer, all of them first."""
    sizes = [size]
    while sizes[-1] > _TOP_ROWS:
        sizes.append(max(_TOP_ROWS // 2, sizes[-1] // _THINNING))
    return sizes


def _chosen(points: np.ndarray, found: np.ndarray, to_point: np.ndarray) -> np.ndarray:
    """The places in ``found``, which is sorted by nearness, of the neighbours that each point links to.

    A point keeps a near candidate only if that is nearer to it than to the
    neighbours it already has, so links also lead out of dense groups.
    """
    candidates = points[found]
    among = candidates @ candidates.transpose(0, 2, 1)
    kept = np.zeros(found.shape, bool)
    for c in range(found.shape[1]):
        hidden = (kept[:, :c] & (among[:, c, :c] >= to_point[:, c, None])).any(axis=1)
        kept[:, c] = ~hidden & (kept.sum(axis=1) < _LINKS)
    # Fill up with the nearest of those passed over.
    return np.argsort(~kept, axis=1, kind="stable")[:, :_LINKS]


class _Layer:
    """The neighbour numbers of each point and how near they are; -1 where there are fewer."""

    def __init__(self, size: int):
        self.links = np.full((size, 2 * _LINKS), -1, np.int32)
        self.near = np.full((size, 2 * _LINKS), -np.inf, np.float32)

    def add(self, points: np.ndarray, start: int, found: np.ndarray, to_point: np.ndarray) -> None:
        """Links the points from ``start`` on to their candidates in ``found``, and those back to them."""
        order = np.argsort(-to_point, axis=1)
        found, to_point = np.take_along_axis(found, order, 1), np.take_along_axis(to_point, order, 1)
        first = _chosen(points, found, to_point)
        one = np.repeat(np.arange(start, start + len(found)), first.shape[1])
        other, near = np.take_along_axis(found, first, 1).ravel(), np.take_along_axis(to_point, first, 1).ravel()
        a, b, near = np.concatenate([one, other]), np.concatenate([other, one]), np.concatenate([near, near])
        # The links that these points have compete with the new ones.
        touched = np.unique(a)
        row, place = np.nonzero(self.links[touched] >= 0)
        a, b = np.concatenate([a, touched[row]]), np.concatenate([b, self.links[touched[row], place]])
        near = np.concatenate([near, self.near[touched[row], place]])
        _, once = np.unique(a * len(self.links) + b, return_index=True)
        order = once[np.lexsort((-near[once], a[once]))]
        a, b, near = a[order], b[order], near[order]
        place = np.arange(len(a)) - np.searchsorted(a, a)
        fits = place < 2 * _LINKS
        self.links[touched], self.near[touched] = -1, -np.inf
        self.links[a[fits], place[fits]], self.near[a[fits], place[fits]] = b[fits], near[fits]


def _links_of_layer(points: np.ndarray, above: list[np.ndarray]) -> np.ndarray:
    """Links between the points of a layer; ``above`` has those of the smaller layers, the smallest last.

    The first points are compared with each other, all later ones search the
    graph of those before them, so the work grows little faster than the layer.
    """
    layer, compared = _Layer(len(points)), min(len(points), _COMPARED)
    width = min(_CANDIDATES, compared - 1)
    for start in range(0, compared if width else 0, _AT_ONCE):
        block = points[start : min(start + _AT_ONCE, compared)]
        closeness = block @ points[:compared].T
        rows = np.arange(len(block))
        closeness[rows, start + rows] = -np.inf
        found = np.argpartition(-closeness, width - 1, axis=1)[:, :width]
        layer.add(points, start, found, np.take_along_axis(closeness, found, 1))
    for start in range(compared, len(points), _AT_ONCE):
        block = points[start : start + _AT_ONCE]
        found = _descend(points, [*above, layer.links[:start]], block, _CANDIDATES)
        layer.add(points, start, found, np.einsum("qd,qfd->qf", block, points[found]))
    return layer.links


def _build(shard: pd.DataFrame) -> pd.DataFrame:
    """The index row of one shard."""
    shard = shard.sort_values("_order", ignore_index=True)
    vectors = np.array(shard["_vector"].tolist(), np.float64)
    # One more component makes all vectors equally long, so the largest inner product is the nearest point.
    squares = (vectors**2).sum(axis=1)
    points = np.c_[vectors, np.sqrt(squares.max() - squares)].astype(np.float32)
    layers: list[np.ndarray] = []
    for size in reversed(_layer_sizes(len(points))):
        layers.append(_links_of_layer(points[:size], layers))
    ids = shard["_ids"].tolist()
    row = {
        "_dim": vectors.shape[1],
        "_shard": shard["_shard"][0],
        "vectors": vectors.tobytes(),
        "ids": np.concatenate(ids).astype(np.int64).tobytes(),
        "id_counts": np.array([len(x) for x in ids], np.int32).tobytes(),
        "layers": [links.ravel().tobytes() for links in layers],
    }
    return pd.DataFrame([row])


_INDEX = "_dim int, _shard int, vectors binary, ids binary, id_counts binary, layers array<binary>"


def build_index(vectors: DataFrame, results: int, id_column: str, vector_column: str, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per shard with its graph, ready to be searched for up to ``results`` neighbours.

    Equal vectors are one node that carries its ``results`` + 1 smallest ids,
    all that any answer can need.  Spark cuts the ids of a frequent vector
    down before the shuffle.
    """
    rows = vectors.where(usable(F.col(vector_column))).select(F.col(id_column).alias("_id"), F.col(vector_column).alias("_vector"))
    place = F.row_number().over(Window.partitionBy("_vector").orderBy("_id"))
    nodes = rows.where("_id is not null").withColumn("_place", place).where(F.col("_place") <= results + 1)
    nodes = written(nodes.groupBy("_vector").agg(F.sort_array(F.collect_list("_id")).alias("_ids")), "distinct-vectors")
    shards = max(1, -(-nodes.count() // shard_rows))
    order = F.xxhash64("_vector")
    dealt = nodes.select(
        "_vector", "_ids", F.size("_vector").alias("_dim"), F.pmod(order, F.lit(shards)).cast("int").alias("_shard"), order.alias("_order")
    )
    return dealt.groupBy("_dim", "_shard").applyInPandas(_build, _INDEX)


def _search_layer(points: np.ndarray, links: np.ndarray, queries: np.ndarray, found: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` best points that each query reaches from the points in ``found``."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, -1] = True  # the place of missing neighbours
    seen[rows, found] = True
    closeness = np.where(found < 0, -np.inf, np.einsum("qd,qfd->qf", queries, points[found]))
    done = found < 0
    while True:
        open_closeness = np.where(done, -np.inf, closeness)
        step = min(_STEP, found.shape[1])
        best = np.argpartition(-open_closeness, step - 1, axis=1)[:, :step]
        live = np.take_along_axis(open_closeness, best, 1) > -np.inf
        if not live.any():
            return found
        np.put_along_axis(done, best, True, 1)
        new = np.where(live[:, :, None], links[np.take_along_axis(found, best, 1)], -1).reshape(len(queries), -1)
        new = np.sort(new, axis=1)
        fresh = ~seen[rows, new]
        fresh[:, 1:] &= new[:, 1:] != new[:, :-1]
        seen[rows, new] = True
        row, place = np.nonzero(fresh)
        reached = np.full(new.shape, -np.inf, np.float32)
        reached[row, place] = np.einsum("nd,nd->n", queries[row], points[new[row, place]])
        found, closeness = np.c_[found, new], np.c_[closeness, reached]
        done = np.c_[done, ~fresh]
        if found.shape[1] > width:
            keep = np.argpartition(-closeness, width - 1, axis=1)[:, :width]
            found, closeness, done = (np.take_along_axis(x, keep, 1) for x in (found, closeness, done))


def _descend(points: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, width: int) -> np.ndarray:
    """The best points that each query reaches through ``layers``, the smallest first; all layers but the last narrow the way."""
    found = np.broadcast_to(np.arange(len(layers[0])), (len(queries), len(layers[0])))
    for links in layers[:-1]:
        found = _search_layer(points[: len(links)], links, queries, found, min(width, _ENTRIES))
    return _search_layer(points[: len(layers[-1])], layers[-1], queries, found, width)


def _search(index: pd.DataFrame, queries: pd.DataFrame, results: int, width: int) -> Iterator[pd.DataFrame]:
    """Each query's best matches in one shard."""
    if not len(index) or not len(queries):
        return
    shard = index.iloc[0]
    vectors = np.frombuffer(shard["vectors"]).reshape(-1, int(shard["_dim"]))
    points = vectors.astype(np.float32)
    ids, counts = np.frombuffer(shard["ids"], np.int64), np.frombuffer(shard["id_counts"], np.int32)
    starts = np.r_[0, np.cumsum(counts)]
    sizes = reversed(_layer_sizes(len(points)))
    layers = [np.frombuffer(flat, np.int32).reshape(size, -1) for size, flat in zip(sizes, shard["layers"], strict=True)]
    for start in range(0, len(queries), _AT_ONCE):
        block = queries.iloc[start : start + _AT_ONCE]
        wanted = np.array(block["_vector"].tolist(), np.float64)
        found = _descend(points, layers, wanted.astype(np.float32), width)
        for query_id, query, near in zip(block["_query"], wanted, found, strict=True):
            near = np.unique(near[near >= 0])
            scores = (vectors[near] * query).sum(axis=1)
            matched = np.concatenate([ids[starts[i] : starts[i + 1]] for i in near])
            scores = np.repeat(scores, counts[near])
            others = matched != query_id
            matched, scores = matched[others], scores[others]
            best = np.lexsort((matched, -scores))[:results]
            yield pd.DataFrame({"query_id": query_id, "vec_id": matched[best], "score": scores[best]})


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    results: int = 20,
    width: int = 160,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """The ``results`` rows of ``vectors`` with the largest inner product found for each row of ``queries``.

    Columns: query_id, rank (from 1), vec_id, score (in double precision),
    nearest first, ties to the smaller id.  A row is never its own neighbour.
    ``width`` is the length of the list that a search keeps: more finds more.
    Ids are whole numbers.  Null and all-zero vectors, vectors with null or
    non-finite components and rows without an id take no part; vectors of
    another length than the query's are not compared with it.  Both tables
    have the two named columns; others are ignored.
    """
    index = written(build_index(vectors, results, id_column, vector_column, shard_rows), "vector-index")
    asked = written(
        queries.where(usable(F.col(vector_column)) & F.col(id_column).isNotNull()).select(
            F.col(id_column).cast("long").alias("_query"), F.col(vector_column).alias("_vector"), F.size(vector_column).alias("_dim")
        ).distinct(),
        "vector-queries",
    )
    blocks = max(1, -(-asked.count() // _QUERY_BLOCK))
    shards = (index.agg(F.max("_shard")).first()[0] or 0) + 1
    each_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_block")
    each_shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("_shard")
    asked = asked.select("*", F.pmod(F.xxhash64("_query"), F.lit(blocks)).cast("int").alias("_block"), each_shard)
    keys = ["_dim", "_shard", "_block"]

    def search(shard: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        parts = list(_search(shard, wanted, results, max(width, results + 1)))
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = (
        index.select("*", each_block)
        .groupBy(*keys)
        .cogroup(asked.groupBy(*keys))
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")).cast("int")
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= results)
