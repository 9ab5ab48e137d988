"""Exact top-k search by inner product over an impact-ordered index.

Vectors are quantised to whole numbers. For every dimension the index holds
segments of rows with about the same impact (size of that component). A query
works through the segments by falling weight, adding up scores. After each
round, what a row can still gain or lose is bounded by the next segment's
weight times the number of dimensions in which the row has not been met. Work
stops only when these bounds prove that few rows can be among the best, and
those few are scored again exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from tablepack.llm.grid import best_of, nearest, ranges, usable

# Components whose size differs by less than this share a segment.
SEGMENT_WIDTH = 6
# Rows that may remain for exact scoring, as a multiple of k.
LEFT_TO_SCORE = 40


def quantise(x: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(x * scale).astype(np.int64)


class ImpactIndex:
    """Segments (dimension, level) over the rows of a matrix of whole numbers; zeros are not stored."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        row, dim = np.nonzero(rows)
        value = rows[row, dim]
        level = np.abs(value) // SEGMENT_WIDTH
        order = np.lexsort((-level, dim))
        self.row, self.value = row[order].astype(np.int32), value[order].astype(float)
        dim, level = dim[order], level[order]
        change = np.flatnonzero(np.diff(dim, prepend=-1) | np.diff(level, prepend=-1))
        self.begin, self.length = change, np.diff(np.append(change, len(dim)))
        self.dim, self.impact = dim[change], (level[change] + 1) * SEGMENT_WIDTH - 1

    def possible(self, query: np.ndarray, k: int) -> np.ndarray:
        """Rows that can be among the k best for ``query``; every other row is proven not to be."""
        n = len(self.rows)
        weight = np.abs(query)[self.dim] * self.impact
        order = np.argsort(-weight, kind="stable")
        order = order[:np.count_nonzero(weight)]
        score, unseen = np.zeros(n), np.full(n, float(np.count_nonzero(query)))
        done = np.cumsum(self.length[order])
        at, members = 0, np.arange(n)
        while at < len(order) and len(members) > LEFT_TO_SCORE * k:
            # The first half of the postings can hardly prove anything; after it, look every tenth.
            goal = (done[at - 1] + done[-1] // 10) if at else done[-1] // 2
            upto = max(at + 1, int(np.searchsorted(done, goal)))
            part = order[at:upto]
            where = ranges(self.begin[part], self.length[part])
            met = self.row[where]
            score += np.bincount(met, self.value[where] * np.repeat(query[self.dim[part]], self.length[part]), n)
            unseen -= np.bincount(met, minlength=n)
            at = upto
            slack = unseen * (weight[order[at]] if at < len(order) else 0)
            floor = np.partition(score - slack, n - k)[n - k] if n > k else -np.inf
            members = np.flatnonzero(score + slack >= floor)
        return members


def top_k(vectors: DataFrame, is_query, k: int = 5, scale: int = 256,
          id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each query row its k highest scores among all other rows: query_id, rank, vec_id, score.

    A component x counts as floor(scale * x); the score is the whole-number
    inner product, ties go to the smaller vec_id. With fewer than k other rows
    all are returned. Vectors that are null, empty or hold a null or non-finite
    number take no part, as do rows without an id. ``is_query`` is a condition
    on vec_id.
    """
    def search(query_ids, queries, ids, rows):
        index = ImpactIndex(quantise(rows, scale))
        out = []
        for query_id, query in zip(query_ids, quantise(queries, scale), strict=True):
            members = index.possible(query, k + 1)
            members = members[ids[members] != query_id]
            scores = index.rows[members] @ query
            best = best_of(ids[members], scores, k)
            out.append((np.full(len(best), query_id), ids[members][best], scores[best]))
        return tuple(map(np.concatenate, zip(*out, strict=True)))

    return nearest(usable(vectors, id_col, vector_col), is_query, k, "long", search)
