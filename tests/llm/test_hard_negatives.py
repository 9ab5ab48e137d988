"""Hard negatives against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablepack.llm import grid
from tablepack.llm.hard_negatives import ThresholdIndex, hard_negatives


def mined(ids, labels, x, every: int, percent: tuple[int, int]) -> set:
    out = set()
    for a in np.flatnonzero(ids % every == 0):
        score = x @ x[a]
        order = np.lexsort((ids, -score))
        order = order[order != a]
        for p in order[labels[order] == labels[a]][:5]:
            low, high = percent[0] * score[p], percent[1] * score[p]
            hard = [q for q in order[labels[order] != labels[a]] if low <= 100 * score[q] <= high][:10]
            out |= {(ids[a], ids[p], r + 1, ids[q], score[p], score[q]) for r, q in enumerate(hard)}
    return out


def test_index_finds_all_that_reach_the_threshold():
    rng = np.random.default_rng(1)
    rows = np.floor(rng.normal(size=(300, 19)) * 40 / np.arange(1, 20))
    for threshold in (0.0, 10.0, 30.0, 60.0, 500.0):
        index = ThresholdIndex(rows, threshold)
        for anchor in rows[:20]:
            at, score = index.reaching(anchor)
            truth = rows @ anchor
            assert sorted(at) == list(np.flatnonzero(truth >= threshold * np.sqrt(anchor @ anchor)))
            assert (truth[at] == score).all()


@pytest.mark.parametrize("percent", [(30, 90), (0, 100)])
def test_matches_brute_force(spark, monkeypatch, percent):
    """Small blocks, ties, a vector that half of all rows share, odd rows and repeated ones."""
    monkeypatch.setattr(grid, "BLOCK_VECTORS", 60)
    monkeypatch.setattr(grid, "BLOCK_QUERIES", 4)
    rng = np.random.default_rng(2)
    x = rng.normal(size=(240, 12))
    x[::2] = x[0]
    ids, labels = rng.permutation(240), rng.integers(0, 4, 240)
    labels[5] = 77
    rows = [(int(i), [float(v) for v in r], int(lab), "x") for i, r, lab in zip(ids, x, labels)]
    odd = [(None, [1.0] * 12, 1, "x"), (1001, None, 1, "x"), (1002, [float("nan")] * 12, 1, "x"), (1003, [], 1, "x"),
           (1004, [None] * 12, 2, "x"), (1005, [1.0] * 12, None, "x"), (2000, [1.0, 2.0], 1, "x")]
    table = spark.createDataFrame(rows + rows[:30] + odd, "vec_id long, embedding array<double>, label int, score string")
    got = hard_negatives(table, F.col("vec_id") % 8 == 0, percent=percent).collect()
    want = mined(ids, labels, np.floor(x * 256).astype(int), 8, percent)
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert hard_negatives(table.limit(0), F.col("vec_id") % 8 == 0).count() == 0
