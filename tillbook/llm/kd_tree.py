"""A KD-tree over integer vectors, searched for the highest inner products, inside a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MIN_SCORE = np.iinfo(np.int64).min
# Stands, with its sign, for any score that is this large or larger.
MAX_SCORE = np.iinfo(np.int64).max

_MAX_EXACT_DOUBLE_INT = 2**53


@dataclass(frozen=True)
class KdTree:
    """A complete binary tree: node `n` has the children `2n + 1` and `2n + 2`.

    The `points` and their `ids` are in the order of the leaves. `low` and `high` are the corners of
    the smallest box around each node's points.
    """

    ids: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> KdTree:
        """Split each node at the median of its widest dimension, down to `leaf_size` points."""
        depth = ((len(points) - 1) // max(leaf_size, 2)).bit_length()
        order = np.argsort(ids, kind="stable")
        low, high = [], []
        for level in range(depth + 1):
            bounds = _partition_bounds(len(points), 2**level)
            for start, stop in zip(bounds, bounds[1:]):
                own = points[order[start:stop]]
                low.append(own.min(axis=0))
                high.append(own.max(axis=0))
                if level < depth:
                    widest = own[:, (high[-1].astype(float) - low[-1]).argmax()]
                    order[start:stop] = order[start:stop][
                        np.argsort(widest, kind="stable")
                    ]
        return cls(ids[order], points[order], np.array(low), np.array(high))

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, floors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Each query's `k` best scores from its floor on, their ids, and how many leaves were read.

        Every query takes its most promising node next, and stops when no box can reach its `k`th
        score. All queries take a step together, so that those at one leaf share a matrix product.
        Points with the query's id are passed over. Places left open have `NO_SCORE`.
        """
        first_leaf = len(self.low) // 2
        leaves = _partition_bounds(len(self.points), first_leaf + 1)
        best = _TopKHits(k, floors)
        frontier = np.full((len(queries), len(self.low)), MIN_SCORE)
        active = np.arange(len(queries))
        frontier[:, 0] = self._reach(queries, np.zeros_like(active))
        leaves_read = 0
        while len(active):
            nodes = frontier[active].argmax(axis=1)
            reach = frontier[active, nodes]
            hopeful = (reach > MIN_SCORE) & (reach >= best.floors[active])
            active, nodes = active[hopeful], nodes[hopeful]
            frontier[active, nodes] = MIN_SCORE

            inner = nodes < first_leaf
            for children in (2 * nodes[inner] + 1, 2 * nodes[inner] + 2):
                frontier[active[inner], children] = self._reach(
                    queries[active[inner]], children
                )
            for node in np.unique(nodes[~inner]):
                here = active[nodes == node]
                own = slice(*leaves[node - first_leaf :][:2])
                scores = _inner_products(queries[here], self.points[own])
                scores[query_ids[here, None] == self.ids[own]] = MIN_SCORE
                best.offer(here, scores, self.ids[own])
                leaves_read += len(here)
        return best.scores, best.ids, leaves_read

    def _reach(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """The highest score of each query anywhere in its node's box."""
        low, high = self.low[nodes], self.high[nodes]
        if (
            max(_score_upper_bound(queries, corner) for corner in (low, high))
            >= MAX_SCORE
        ):
            queries = queries.astype(object)
        return _clip_scores(np.maximum(queries * low, queries * high).sum(axis=1))


class _TopKHits:
    """The best hits so far of each query, and the least score that can still enter."""

    def __init__(self, k: int, floors: np.ndarray):
        self.floors = floors.copy()
        self.scores = np.full((len(floors), k), MIN_SCORE)
        self.ids = np.zeros((len(floors), k), np.int64)

    def offer(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        scores[scores < self.floors[queries, None]] = MIN_SCORE
        gaining = (scores > MIN_SCORE).any(axis=1)
        if not gaining.any():
            return
        queries = queries[gaining]
        scores = scores[gaining]
        ids = np.hstack([self.ids[queries], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[queries], scores])
        top = np.lexsort((ids, ~scores))[:, : self.ids.shape[1]]
        self.ids[queries] = np.take_along_axis(ids, top, axis=1)
        self.scores[queries] = np.take_along_axis(scores, top, axis=1)
        self.floors[queries] = np.maximum(
            self.floors[queries], self.scores[queries, -1]
        )


def _partition_bounds(size: int, parts: int) -> list[int]:
    return [size * part // parts for part in range(parts + 1)]


def _score_upper_bound(queries: np.ndarray, points: np.ndarray) -> int:
    """A bound on the size of every inner product and of its partial sums."""
    query, point = (int(np.abs(side).max(initial=0)) for side in (queries, points))
    return query * point * points.shape[1]


def _clip_scores(scores: np.ndarray) -> np.ndarray:
    return np.clip(scores, -MAX_SCORE, MAX_SCORE).astype(np.int64)


def _inner_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact products; in doubles, which are much faster, where no sum can be rounded."""
    largest = _score_upper_bound(queries, points)
    if largest >= MAX_SCORE:
        return _clip_scores(queries.astype(object) @ points.T.astype(object))
    if largest >= _MAX_EXACT_DOUBLE_INT:
        return queries @ points.T
    return (queries.astype(float) @ points.T.astype(float)).astype(np.int64)
