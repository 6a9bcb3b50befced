"""Neighbour graphs over the vectors of one shard, as flat arrays.

A graph is an array with a row of neighbours for each vector, padded with -1.
All functions work on many vectors or queries at once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 256


def usable(vector: str = "embedding") -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def usable_vectors(table: DataFrame) -> DataFrame:
    """(vec_id, vector) in double precision, one row for each id: rows that repeat an id count once."""
    rows = table.where(usable()).where("vec_id is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    return rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def nearest(x: np.ndarray, k: int) -> np.ndarray:
    """For each row, its ``k`` most similar other rows by inner product, best first."""
    n, k = len(x), min(k, len(x) - 1)
    out = np.empty((n, max(k, 0)), np.int32)
    for a in range(0, n if k > 0 else 0, BLOCK):
        near = x[a:a + BLOCK] @ x.T
        near[np.arange(len(near)), np.arange(a, a + len(near))] = -np.inf
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        out[a:a + BLOCK] = np.take_along_axis(best, np.argsort(-np.take_along_axis(near, best, 1), axis=1), 1)
    return out


def robust_prune(x: np.ndarray, candidates: np.ndarray, degree: int, alpha: float, fill: bool = False) -> np.ndarray:
    """Keeps, best first, candidates that no kept one is ``alpha`` times closer to than the row itself.

    Rows of ``x`` have equal length, so distances follow from inner products.
    ``fill`` gives places that are left to the best of the other candidates:
    copies around one centre would otherwise all hang on it alone.
    """
    out = np.full((len(x), degree), -1, np.int32)
    norm = float(x[0] @ x[0]) if len(x) else 1.0
    for a in range(0, len(x) if candidates.shape[1] else 0, BLOCK):
        ids = candidates[a:a + BLOCK]
        some = x[ids]
        own = norm - np.einsum("bkd,bd->bk", some, x[a:a + BLOCK])
        between = norm - some @ some.transpose(0, 2, 1)
        alive, rows = np.ones(ids.shape, bool), np.arange(len(ids))
        turn = np.tile(np.arange(ids.shape[1]) + degree, (len(ids), 1))
        for slot in range(min(degree, ids.shape[1])):
            pick = alive.argmax(axis=1)
            left = alive[rows, pick]
            if not left.any():
                break
            out[a:a + BLOCK, slot] = np.where(left, ids[rows, pick], -1)
            turn[rows[left], pick[left]] = slot
            alive &= alpha * between[rows, pick] > own
            alive[rows, pick] = False
        if fill:
            order = np.argsort(turn, axis=1)[:, :degree]
            out[a:a + BLOCK, :order.shape[1]] = np.take_along_axis(ids, order, 1)
    return out


def both_ways(graph: np.ndarray, degree: int) -> np.ndarray:
    """The graph with each edge also reversed, up to ``degree`` edges for a row; own edges come first."""
    n, width = graph.shape
    a, b = np.repeat(np.arange(n), width), graph.ravel()
    slot = np.tile(np.arange(width), n)
    a, b, slot = a[b >= 0], b[b >= 0], slot[b >= 0]
    return from_pairs(np.r_[a, b], np.r_[b, a], np.r_[slot, slot + width], n, degree)


def from_pairs(a: np.ndarray, b: np.ndarray, order: np.ndarray, n: int, degree: int) -> np.ndarray:
    """A graph of the edges a -> b, the first ``degree`` by ``order`` for each a."""
    key, first = np.unique(a.astype(np.int64) * n + b, return_index=True)
    by = np.lexsort((order[first], key // n))
    a, b = (key // n)[by], (key % n)[by]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    out = np.full((n, degree), -1, np.int32)
    fits = place < degree
    out[a[fits], place[fits]] = b[fits]
    return out


def similarity(x: np.ndarray, queries: np.ndarray, q: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Inner products of chosen pairs, a bounded number at a time."""
    out = np.empty(len(q), x.dtype)
    for a in range(0, len(q), 1 << 16):
        out[a:a + (1 << 16)] = np.einsum("pd,pd->p", queries[q[a:a + (1 << 16)]], x[j[a:a + (1 << 16)]])
    return out


def greedy_search(x: np.ndarray, graph: np.ndarray, queries: np.ndarray, entries: np.ndarray, width: int,
                  at_once: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """For each query, the ``width`` best rows met on a walk from its ``entries`` (-1: none), best first.

    In each step the ``at_once`` best rows that were not looked at yet add
    their neighbours.  A query is done when all rows that it holds were looked at.
    """
    n, rows = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((n, len(x)), bool)
    best = np.full((n, width), -1, np.int64)
    score = np.full((n, width), -np.inf, x.dtype)
    looked = np.zeros((n, width), bool)
    active, new = np.arange(n), entries.astype(np.int64)
    while len(active):
        fresh = np.zeros((len(active), len(x)), bool)
        q, k = np.nonzero(new >= 0)
        fresh[q, new[q, k]] = True
        fresh &= ~seen[active]
        q, j = np.nonzero(fresh)
        seen[active[q], j] = True
        count = np.bincount(q, minlength=len(active))
        place = np.arange(len(q)) - np.repeat(np.cumsum(count) - count, count)
        more = np.full((len(active), max(int(count.max(initial=0)), 1)), -1, np.int64)
        gain = np.full(more.shape, -np.inf, x.dtype)
        more[q, place], gain[q, place] = j, similarity(x, queries, active[q], j)
        all_ids, all_scores = np.hstack([best[active], more]), np.hstack([score[active], gain])
        order = np.argsort(-all_scores, axis=1, kind="stable")[:, :width]
        best[active], score[active] = np.take_along_axis(all_ids, order, 1), np.take_along_axis(all_scores, order, 1)
        looked[active] = np.take_along_axis(np.hstack([looked[active], np.zeros(more.shape, bool)]), order, 1)
        todo = ~looked[active] & (best[active] >= 0)
        going = todo.any(axis=1)
        active, todo = active[going], todo[going]
        pick = np.argsort(~todo, axis=1, kind="stable")[:, :at_once]
        valid = np.take_along_axis(todo, pick, 1)
        looked[active[:, None], pick] = True
        new = np.where(valid[:, :, None], graph[best[active[:, None], pick]], -1).reshape(len(active), pick.shape[1] * graph.shape[1])
    return best, score


def range_search(x: np.ndarray, graph: np.ndarray, queries: np.ndarray, entries: np.ndarray, least: float,
                 slack: float) -> tuple[np.ndarray, np.ndarray]:
    """(query, row) pairs of similarity ``least`` or more, found by growing from ``entries``.

    Rows up to ``slack`` below the range are crossed, but not returned.
    """
    seen = np.zeros((len(queries), len(x)), bool)
    found = []
    q, k = np.nonzero(entries >= 0)
    j = entries[q, k]
    while len(q):
        fresh = np.zeros_like(seen)
        fresh[q, j] = True
        fresh &= ~seen
        seen |= fresh
        q, j = np.nonzero(fresh)
        near = similarity(x, queries, q, j)
        found.append((q[near >= least], j[near >= least]))
        q, j = q[near >= least - slack], j[near >= least - slack]
        grown = graph[j]
        q, j = np.repeat(q, grown.shape[1]), grown.ravel()
        q, j = q[j >= 0], j[j >= 0]
    return (np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])) if found else (q, k)
