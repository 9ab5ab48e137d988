"""Spelling variants and the one-edit composition against brute force."""

from __future__ import annotations

import random

import pytest

from tablepack.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants(counts: dict[str, int], ratio: int) -> dict[str, tuple]:
    out = {}
    for w, n in counts.items():
        near = [v for v in counts if one_edit(w, v)]
        form = min(near, key=lambda v: (-counts[v], v), default=None)
        out[w] = (form if form and counts[form] >= ratio * n else None, n, len(near))
    return out


def test_composition_finds_each_pair_once():
    rng = random.Random(5)
    words = {"".join(rng.choice("ab") for _ in range(rng.randint(0, 6))) for _ in range(200)}
    for m in range(6):
        short, long = [w for w in words if len(w) == m], [w for w in words if len(w) == m + 1]
        got = list(spelling.one_edit_pairs(short, long, m + 1))
        want = {frozenset((a, b)) for a in short for b in short + long if a != b and one_edit(a, b)}
        assert len(got) == len(want) and set(map(frozenset, got)) == want


@pytest.mark.parametrize("limit", [20_000, 4])
def test_variants_match_brute_force(spark, monkeypatch, limit):
    """A third of the words share their first half; small states are halved again and again."""
    monkeypatch.setattr(spelling, "STATE_WORDS", limit)
    rng = random.Random(limit)
    counts = {}
    for i in range(400):
        start = "abcdabcd" if i % 3 == 0 else "".join(rng.choice("abé") for _ in range(4))
        counts[start + "".join(rng.choice("abñ") for _ in range(rng.randint(3, 5)))] = rng.choice([2, 3, 20, 400])
    rows = [(w, 1) for w, n in counts.items() for _ in range(n)] + [(None, 1), ("short", 1), ("onlyonce", 1)]
    got = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n int")).collect()
    want = variants(counts, 10)
    assert {r.word: (r.form, r.n, r.n_near) for r in got} == want
    for r in got:
        root = r.word
        while want[root][0]:
            root = want[root][0]
        assert r.root == root and r.form_n == (counts[r.form] if r.form else None)


def test_very_long_and_no_words(spark):
    long = "ab" * 100_000
    rows = [(w,) for w in (long, long, long[:70_000] + "c" + long[70_000:]) for _ in range(2)]
    got = spelling.spelling_variants(spark.createDataFrame(rows, "word string"), ratio=2).collect()
    assert sorted((len(r.word), r.n_near, r.form == long) for r in got) == [(200_000, 1, False), (200_001, 1, True)]
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
