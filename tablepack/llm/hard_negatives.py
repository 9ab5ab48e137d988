"""Mining hard negatives: rows of another label that score nearly as high as a true match.

Vectors become whole numbers, a score is their inner product. For an anchor,
rows are found by threshold joins: only rows scoring at least a threshold are
looked for, and the threshold falls until every window of scores is full.

A block of rows keeps, for each threshold, an inverted index over groups of
dimensions. The norm of what is left of a row bounds what it can still add to
a score, so the dimensions after the point where this norm falls below the
threshold are left out of the index. Partial scores are added up group by
group; a row is dropped once the remaining norms of row and anchor prove it
too low, and the rest are scored again over all dimensions.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablepack.llm.common import staged
from tablepack.llm.grid import best_of, blocks, matrix, usable

# Dimensions that the index handles together.
GROUP = 8
# Each threshold is this share of the one before; after the last one, every row is scored.
FALL, LEVELS = 0.8, 12
# Work on partial scores stops once this share of the rows is left.
FEW = 0.05


class ThresholdIndex:
    """Rows of whole numbers, indexed to find those whose score reaches ``threshold`` times an anchor's norm."""

    def __init__(self, rows: np.ndarray, threshold: float):
        self.threshold = threshold
        starts = range(0, rows.shape[1], GROUP)
        self.left = tail_norms(rows)
        kept = (self.left[:, :-1] >= threshold).sum(axis=1)
        self.order = np.argsort(-kept, kind="stable")
        kept, self.left, self.rows = kept[self.order], self.left[self.order], rows[self.order]
        # The rows that keep a group come first, so that its postings are one slice.
        self.postings = [np.ascontiguousarray(self.rows[:np.count_nonzero(kept > g), at:at + GROUP])
                         for g, at in enumerate(starts)]
        self.kept = kept

    def reaching(self, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of all rows whose score is at least the threshold times the anchor's norm."""
        own = tail_norms(anchor[None, :])[0]
        least = self.threshold * own[0]
        score = np.zeros(len(self.rows))
        members = np.arange(len(self.rows))
        for g, part in enumerate(self.postings):
            score[:len(part)] += part @ anchor[g * GROUP:(g + 1) * GROUP]
            seen = np.minimum(self.kept, g + 1)
            # Half a point covers the rounding of the norms; scores are whole.
            members = np.flatnonzero(score + self.left[np.arange(len(seen)), seen] * own[seen] >= least - 0.5)
            if len(members) <= FEW * len(self.rows):
                break
        exact = self.rows[members] @ anchor
        hit = exact >= least
        return self.order[members[hit]], exact[hit]


def tail_norms(rows: np.ndarray) -> np.ndarray:
    """For each row the norm of what follows each group of dimensions: whole norm first, 0 last."""
    squares = np.add.reduceat(rows * rows, np.arange(0, rows.shape[1], GROUP), axis=1)
    tails = np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.concatenate([tails, np.zeros((len(rows), 1))], axis=1))


class Block:
    """Rows of one block with an index for each threshold, made when first asked for."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.top = float(np.sqrt((rows * rows).sum(axis=1).max()))
        self.made: dict[int, ThresholdIndex] = {}

    def scores(self, anchor: np.ndarray, highest: float, full: Callable[[np.ndarray, np.ndarray, float], bool]):
        """Positions and scores of rows, the threshold falling from ``highest`` until ``full`` says that is enough."""
        norm = float(np.sqrt(anchor @ anchor))
        for level in range(LEVELS):
            least = self.top * FALL ** (level + 1)
            if least * norm > highest and level + 1 < LEVELS:
                continue
            if level not in self.made:
                self.made[level] = ThresholdIndex(self.rows, least)
            at, score = self.made[level].reaching(anchor)
            if full(at, score, least * norm):
                return at, score
        return np.arange(len(self.rows)), self.rows @ anchor


def _windowed(anchors: DataFrame, rows: DataFrame, n: int, same_label: bool, scale: int,
              window: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """For each anchor and window the first n rows of the same or of other labels: anchor_id, slot, rank, vec_id, score.

    ``window`` turns the anchor's ``bases`` into the lowest and highest score of each window (slot).
    """
    def cell(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(held):
            ids, labels = held.vec_id.to_numpy(), held.label.to_numpy()
            block = Block(np.floor(matrix(held.vector) * scale))
            vectors = np.floor(matrix(asked.vector) * scale)
            for anchor_id, label, bases, anchor in zip(asked.vec_id, asked.label, asked.bases, vectors, strict=True):
                lows, highs = window(np.asarray(bases))
                wanted = (labels == label if same_label else labels != label) & (ids != anchor_id)

                def full(at, score, least):
                    score = score[wanted[at]]
                    return all(least <= low or np.count_nonzero(score <= high) >= n
                               for low, high in zip(lows, highs, strict=True))

                at, score = block.scores(anchor, max(highs, default=0), full)
                at, score = at[wanted[at]], score[wanted[at]]
                for slot, (low, high) in enumerate(zip(lows, highs, strict=True)):
                    inside = np.flatnonzero((score >= low) & (score <= high))
                    best = inside[best_of(ids[at[inside]], score[inside], n)]
                    out.append((np.full(len(best), anchor_id), np.full(len(best), slot), ids[at[best]], score[best]))
        columns = map(np.concatenate, zip(*out, strict=True)) if out else [[]] * 4
        return pd.DataFrame(dict(zip(("anchor_id", "slot", "vec_id", "score"), columns, strict=True)))

    found = blocks(anchors, rows).applyInPandas(cell, "anchor_id long, slot int, vec_id long, score long")
    first = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= n)


def hard_negatives(vectors: DataFrame, is_anchor, positives: int = 5, negatives: int = 10,
                   percent: tuple[int, int] = (30, 90), scale: int = 256, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Hard negatives for every anchor and each of its best positives.

    A component x counts as floor(scale * x); scores are inner products, ties
    go to the smaller vec_id. An anchor's positives are its ``positives`` best
    other rows of the same label. For each, the first ``negatives`` rows of
    other labels follow whose score is from ``percent[0]`` to ``percent[1]``
    percent of the positive's. With fewer rows, all are returned; a positive
    without any gives no row.

    Rows with a null id, label or vector, or with a null or non-finite
    component, take no part; rows that share an id count once. ``is_anchor`` is
    a condition on vec_id. Columns: anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score.
    """
    low, high = percent
    known = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"),
                           F.col(label_col).alias("label"))
    rows = staged(usable(known, "vec_id", "vector", "label"), "vectors")
    anchors = rows.where(is_anchor)
    anywhere = (np.array([-np.inf]), np.array([np.inf]))
    found = staged(_windowed(anchors.withColumn("bases", F.array(F.lit(0).cast("long"))), rows, positives, True, scale,
                             lambda _: anywhere), "positives")
    # At most ``positives`` scores for each anchor.
    bases = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "score"))), lambda s: s["score"]).alias("bases"))
    mined = _windowed(anchors.join(bases, "vec_id"), rows, negatives, False, scale,
                      lambda base: (-(-low * base // 100), high * base // 100))
    chosen = found.select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"),
                          F.col("score").alias("positive_score"))
    return mined.join(chosen, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
