"""Exact search for the largest inner products with M-trees.

Rows are dealt into blocks, and each block becomes a tree of pages.  An entry
stores its distance to the page's pivot and the radius that covers what lies
below.  The triangle inequality then rules out most entries before their own
distance is computed, and pages are read best first.

Inner products aren't distances.  One more coordinate gives all vectors of a
block the same length; the nearest vectors are then those with the largest
inner products.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

PAGE = 64
BRANCHES = 32
BLOCK = 8192
QUERY_BLOCK = 2048


def _matrix(vectors) -> np.ndarray:
    """Integer rows of one length; shorter vectors end in zeros."""
    vectors = [np.asarray(v, dtype=np.int64) for v in vectors]
    out = np.zeros((len(vectors), max((v.size for v in vectors), default=0)), dtype=np.int64)
    for row, vector in zip(out, vectors):
        row[:vector.size] = vector
    return out


class _Page:
    """``to_pivot``: the entries' distances to this page's pivot; ``rows``: their row numbers."""

    def __init__(self, rows, to_pivot, reach=None, pages=None):
        self.rows, self.to_pivot, self.reach, self.pages = rows, to_pivot, reach, pages


class MetricTree:
    def __init__(self, keys: np.ndarray, vectors: np.ndarray):
        self.keys, self.vectors = keys, vectors
        square = (vectors.astype(np.float64)**2).sum(axis=1)
        self.length = square.max()
        self.points = np.concatenate((vectors, np.sqrt(self.length - square)[:, None]), axis=1)
        self.root = self._build(np.arange(len(keys)), self.points[0])

    def _distances(self, rows: np.ndarray, point: np.ndarray) -> np.ndarray:
        return np.sqrt(((self.points[rows] - point)**2).sum(axis=1))

    def _build(self, rows: np.ndarray, pivot: np.ndarray) -> _Page:
        if len(rows) <= PAGE:
            return _Page(rows, self._distances(rows, pivot))
        heads = rows[np.linspace(0, len(rows) - 1, BRANCHES).astype(int)]
        nearest = np.stack([self._distances(rows, self.points[head]) for head in heads]).argmin(axis=0)
        groups = [(heads[k], rows[nearest == k]) for k in np.unique(nearest)]
        if len(groups) == 1:  # equal vectors: pages of equal size
            groups = [(part[0], part) for part in np.array_split(rows, BRANCHES)]
        heads = np.array([head for head, _ in groups])
        return _Page(heads, self._distances(heads, pivot),
                     np.array([self._distances(part, self.points[head]).max() for head, part in groups]),
                     [self._build(part, self.points[head]) for head, part in groups])

    def search(self, key: int, vector: np.ndarray, count: int) -> list[tuple[int, int]]:
        """``(score, -key)`` of the ``count`` best rows with another key, in any order."""
        best: list[tuple[int, int]] = []
        point = np.append(vector, 0.0).astype(np.float64)
        most = (point**2).sum() + self.length
        radius = np.inf  # no row farther away can be among the best
        slack = 1e-6 * (1 + np.sqrt(most))
        queue = [(0.0, 0, self.root, float(np.sqrt(((self.points[0] - point)**2).sum())))]
        turn = 0
        while queue:
            near, _, page, to_pivot = heapq.heappop(queue)
            if near > radius:
                break
            gap = np.abs(page.to_pivot - to_pivot)
            if page.pages is None:
                rows = page.rows[gap <= radius]
                scores = self.vectors[rows] @ vector
                for score, other in zip(scores.tolist(), self.keys[rows].tolist()):
                    if other != key:
                        entry = (score, -other)
                        if len(best) < count:
                            heapq.heappush(best, entry)
                        elif entry > best[0]:
                            heapq.heapreplace(best, entry)
                if len(best) == count:
                    radius = np.sqrt(max(0.0, most - 2 * best[0][0])) + slack
                continue
            able = np.flatnonzero(gap - page.reach <= radius)
            distances = self._distances(page.rows[able], point)
            for k, distance in zip(able.tolist(), distances.tolist()):
                near = max(0.0, distance - page.reach[k])
                if near <= radius:
                    turn += 1
                    heapq.heappush(queue, (near, turn, page.pages[k], distance))
        return best


def _search_block(count: int):
    def run(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(queries):
            both = _matrix([*rows["vector"], *queries["vector"]])
            tree = MetricTree(rows["id"].to_numpy(), both[:len(rows)])
            for key, vector in zip(queries["id"].tolist(), both[len(rows):]):
                found += [(key, -other, score) for score, other in tree.search(key, vector, count)]
        return pd.DataFrame(found, columns=["query_id", "id", "score"])
    return run


def top_inner_products(vectors: DataFrame, queries: DataFrame, count: int = 10) -> DataFrame:
    """``(query_id, rank, id, score)``: each query's ``count`` rows with the largest inner product.

    Both tables have columns ``id`` (long, one row each) and ``vector``
    (array of long, components below about a billion).  Shorter vectors count as
    ending in zeros, and rows with a null id or vector take no part.  A query
    never finds its own id, ties go to the smaller id, and a query with fewer
    other rows gets them all.  Every block of rows meets every block of queries.
    """
    vectors = vectors.where("id is not null and vector is not null").select("id", "vector")
    queries = queries.where("id is not null and vector is not null").select("id", "vector")
    blocks = max(1, -(-vectors.count() // BLOCK))
    parts = max(1, -(-queries.count() // QUERY_BLOCK))

    def dealt(frame: DataFrame, own: str, number: int, other: str, others: int) -> DataFrame:
        # Both numbers are ints on both sides: equal numbers of two types can land in different tasks.
        return (frame.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(number)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).groupBy("block", "part"))

    found = dealt(vectors, "block", blocks, "part", parts).cogroup(
        dealt(queries, "part", parts, "block", blocks)).applyInPandas(
        _search_block(count), "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "id", "score")
