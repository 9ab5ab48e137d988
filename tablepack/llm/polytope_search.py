"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-rotation (three rounds of random signs and a fast Hadamard transform)
turns each unit vector; its bucket is the signed axis it then lies nearest to.
Each of several tables has its own rotation. A query also looks into the
buckets of its next nearest axes, and every candidate found is scored exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablepack.llm.grid import best_of, nearest, ranges, usable

TABLES = 12
PROBES = 12


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the length is a power of two."""
    n, width = x.shape
    step = 1
    while step < width:
        x = x.reshape(n, -1, 2, step)
        x = np.stack((x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]), axis=2)
        step *= 2
    return x.reshape(n, width)


def rotate(x: np.ndarray, table: int) -> np.ndarray:
    """The table's pseudo-rotation of each row, padded with zeros to a power of two."""
    width = 1 << max(0, x.shape[1] - 1).bit_length()
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, width))
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    for row in signs:
        x = hadamard(x * row)
    return x


def signed_axes(x: np.ndarray) -> np.ndarray:
    """How near each row lies to every signed axis: first the positive ones, then the negative."""
    return np.concatenate((x, -x), axis=1)


class PolytopeIndex:
    """Hash tables over the rows of a matrix; every row is in every table."""

    def __init__(self, rows: np.ndarray, tables: int):
        self.tables = []
        for table in range(tables):
            near = signed_axes(rotate(rows, table))
            bucket = near.argmax(axis=1)
            order = np.argsort(bucket, kind="stable")
            self.tables.append((order, np.searchsorted(bucket[order], np.arange(near.shape[1] + 1))))

    def candidates(self, queries: np.ndarray, probes: int):
        """For each query, the rows in its nearest buckets of any table."""
        axes = [np.argsort(-signed_axes(rotate(queries, t)), axis=1, kind="stable")[:, :probes]
                for t in range(len(self.tables))]
        n = len(self.tables[0][0])
        for q in range(len(queries)):
            met = np.zeros(n, bool)
            for (order, first), near in zip(self.tables, axes, strict=True):
                met[order[ranges(first[near[q]], first[near[q] + 1] - first[near[q]])]] = True
            yield np.flatnonzero(met)


def near_neighbours(vectors: DataFrame, is_query, k: int = 20, tables: int = TABLES, probes: int = PROBES,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each query row the k nearest rows found: query_id, rank, vec_id, score.

    The score is the inner product of the original vectors in double precision;
    ties go to the smaller vec_id. Buckets have no size limit, and where the
    probed buckets hold fewer than k rows of a block, the whole block is scored.
    Vectors that are null, empty, all zero or hold a null or non-finite number
    take no part, as do rows without an id. ``is_query`` is a condition on vec_id.
    """
    def search(query_ids, queries, ids, rows):
        index = PolytopeIndex(rows / np.linalg.norm(rows, axis=1, keepdims=True), tables)
        out = []
        for query_id, query, found in zip(query_ids, queries, index.candidates(queries, probes), strict=True):
            found = found[ids[found] != query_id]
            if len(found) < k:
                found = np.flatnonzero(ids != query_id)
            # Summed row by row, so that equal vectors get equal scores.
            scores = (rows[found] * query).sum(axis=1)
            best = best_of(ids[found], scores, k)
            out.append((np.full(len(best), query_id), ids[found][best], scores[best]))
        return tuple(map(np.concatenate, zip(*out, strict=True)))

    some = usable(vectors, id_col, vector_col).where(F.exists("vector", lambda v: v != 0))
    return nearest(some, is_query, k, "double", search)
