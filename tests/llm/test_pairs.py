"""Near copies, connected components and vector searches against brute force."""

from __future__ import annotations

import random
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablepack.llm import impact_search, ngram_join, polytope_search
from tablepack.llm.components import components
from tablepack.session import shared_dir


def shingles(text: str | None, k: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def groups(texts: dict[int, str | None], k: int, num: int, den: int) -> dict[int, int]:
    sets = {i: shingles(t, k) for i, t in texts.items()}
    root = {i: i for i in texts}
    for _ in texts:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and den * len(a & b) >= num * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return root


def stored_bytes(spark) -> int:
    return sum(f.stat().st_size for f in Path(shared_dir(spark).removeprefix("file:")).rglob("*") if f.is_file())


@pytest.mark.parametrize(("k", "similarity"), [(3, (9, 10)), (5, (4, 5))])
def test_groups_match_brute_force(spark, k, similarity, monkeypatch):
    """Chains of edited copies, a shared passage, odd texts; small blocks, so that parts are cut."""
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", 400)
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    passage = " ".join(word() for _ in range(60))
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n\t", 3: "one", 4: "ONE", 5: "one two", 6: "é é é é é é é"}
    for _ in range(12):
        text = [word() for _ in range(rng.randint(8, 160))]
        for _ in range(rng.randint(1, 6)):
            texts[len(texts)] = " ".join(text)
            for _ in range(rng.randint(0, 3)):
                text[rng.randrange(len(text))] = word()
    for _ in range(12):
        texts[len(texts)] = passage + " " + " ".join(word() for _ in range(rng.randint(1, 90)))
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, value string")
    got = ngram_join.ngram_groups(docs, k, similarity).collect()
    assert {r.doc_id: r.component_id for r in got} == groups(texts, k, *similarity)
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(shingles(t, k)) for i, t in texts.items()}
    assert ngram_join.ngram_groups(docs.limit(0), k, similarity).count() == 0


def test_groups_store_little(spark):
    """What is kept on disk between the steps is far smaller than the texts."""
    rng = random.Random(5)
    texts = [" ".join(str(rng.randrange(10**6)) for _ in range(600)) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate([*texts, *texts[:3]])), "doc_id long, text string").coalesce(2)
    before = stored_bytes(spark)
    got = {r.doc_id: r.component_id for r in ngram_join.ngram_groups(docs).collect()}
    assert got == {i: i % 400 for i in range(403)}
    assert stored_bytes(spark) - before < sum(map(len, texts)) / 10


def test_components(spark):
    edges = [(1, 2), (2, 3), (9, 8), (8, 7), (7, 1), (20, 21), (5, 5)] + [(i, i + 1) for i in range(100, 140)]
    got = {r.id: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == dict.fromkeys((1, 2, 3, 7, 8, 9), 1) | {20: 20, 21: 20} | dict.fromkeys(range(100, 141), 100)


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in v / np.linalg.norm(v)]) for i, v in enumerate(rng.normal(size=(600, 20)))]
    rows[7] = (7, rows[0][1])
    rows[9] = (9, rows[0][1])
    odd = [(1000, None), (1001, []), (1002, [float("nan")] * 20), (1003, [None] + [0.1] * 19), (1004, [0.0] * 20)]
    return rows, spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")


def expected(rows, queries, k, score):
    out = {}
    for q, v in rows:
        if q % queries == 0:
            scored = sorted((-score(np.float32(v), np.float32(w)), i) for i, w in rows if i != q)
            out[q] = [(i, -s) for s, i in scored[:k]]
    return out


def test_top_k_is_exact(vectors):
    rows, table = vectors
    whole = lambda a: np.floor(a.astype(float) * 256).astype(int)
    want = expected([*rows, (1004, [0.0] * 20)], 50, 5, lambda a, b: int(whole(a) @ whole(b)))
    got: dict[int, list] = {}
    for r in impact_search.top_k(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got == want


def test_near_neighbours_recall(vectors):
    rows, table = vectors
    want = expected(rows, 20, 20, lambda a, b: float(a.astype(float) @ b.astype(float)))
    got: dict[int, list] = {}
    for r in polytope_search.near_neighbours(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got.keys() == want.keys() and all(len(v) == 20 for v in got.values())
    assert got[0][:2] == [7, 9]
    assert np.mean([len({i for i, _ in want[q]} & set(got[q])) / 20 for q in want]) >= 0.9


def test_few_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (20, [0.5, 0.5])], "vec_id long, embedding array<double>")
    assert polytope_search.near_neighbours(table, "vec_id % 20 = 0").count() == 2
    assert impact_search.top_k(table.limit(0), "vec_id % 20 = 0").count() == 0
