"""Searching a query set against a whole table of vectors, block against block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VECTORS = 8192
BLOCK_QUERIES = 8192


def usable(vectors: DataFrame, id_col: str, vector_col: str, *more: str) -> DataFrame:
    """Rows (vec_id, vector, more...) whose vector is neither null nor empty nor holds a null or non-finite number.

    An id stands for one vector: rows that share it count once, the smallest in
    Spark's order (vector first, then ``more``) standing for all. Rows without
    an id, or with a null in ``more``, take no part.
    """
    x = F.col(vector_col)
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    whole = F.col("vec_id").isNotNull() & (F.size("vector") > 0) & ~F.col("bad")
    for name in more:
        whole &= F.col(name).isNotNull()
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), x.cast("array<double>").alias("vector"),
                          *more, bad.alias("bad")).where(whole)
    one = F.min(F.struct("vector", *more)).alias("one")
    return rows.groupBy("vec_id").agg(one).select("vec_id", "one.*")


def matrix(column: pd.Series) -> np.ndarray:
    """Vectors of one length as the rows of an array."""
    return np.stack(column.to_list()) if len(column) else np.empty((0, 0))


def blocks(queries: DataFrame, rows: DataFrame):
    """Queries and rows, both with vec_id and vector, cogrouped so that each query meets every row once.

    Both are dealt by hash into blocks of bounded size; each pair of blocks is
    one group. Vectors of different lengths never meet.
    """
    n_rows = F.lit(1 + rows.count() // BLOCK_VECTORS).cast("int")
    n_queries = F.lit(1 + queries.count() // BLOCK_QUERIES).cast("int")
    length, block = F.size("vector").alias("length"), F.xxhash64("vec_id")
    # Renamed to themselves, so that queries taken from the same table keep columns of their own.
    left = queries.select(*[F.col(c).alias(c) for c in queries.columns], length, F.pmod(block, n_queries).cast("int").alias("j"),
                          F.explode(F.sequence(F.lit(0), n_rows - 1)).alias("i"))
    right = rows.select("*", length, F.pmod(block, n_rows).cast("int").alias("i"),
                        F.explode(F.sequence(F.lit(0), n_queries - 1)).alias("j"))
    keys = ("length", "i", "j")
    return left.groupBy(*keys).cogroup(right.groupBy(*keys))


def nearest(vectors: DataFrame, is_query, k: int, score_type: str,
            search: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple]) -> DataFrame:
    """The k best rows for each query: query_id, rank, vec_id, score; ties to smaller vec_id.

    ``vectors`` comes from :func:`usable` and ``is_query`` is a condition on
    vec_id. For each pair of :func:`blocks`, ``search(query ids, queries, ids,
    rows)`` returns the arrays (query id, id, score) of at least the k best
    rows of its block other than the query's own. Only those are compared
    across blocks.
    """
    cells = blocks(vectors.where(is_query), vectors)

    def cell(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        found = search(asked.vec_id.to_numpy(), matrix(asked.vector), rows.vec_id.to_numpy(), matrix(rows.vector))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    found = cells.applyInPandas(cell, f"query_id long, vec_id long, score {score_type}")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def ranges(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All positions of the ranges [begin, begin + length), one range after the other."""
    return np.arange(length.sum()) + np.repeat(begin - np.cumsum(length) + length, length)


def best_of(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to smaller ids."""
    if len(ids) > k:
        keep = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        keep = np.arange(len(ids))
    return keep[np.lexsort((ids[keep], -scores[keep]))[:k]]
