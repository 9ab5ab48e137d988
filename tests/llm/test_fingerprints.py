"""Document fingerprints against true shingle sets."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tablepack.llm import fingerprints as fp


def shingles(text: str | None, k: int = 5) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def made_up(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n))


def test_estimates_come_near_the_truth(spark):
    base = made_up(2000, 1)
    words = base.split()
    pairs = [(base, " ".join(words[:1000]) + " " + made_up(1000, 2)), (base, " ".join(words[500:])),
             (base, made_up(2000, 3)), (base, base.upper()), ("one two", "One  TWO\n"), ("one two", "two one")]
    a, b = F.col("pa"), F.col("pb")
    rows = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", fp.fingerprint(F.col("a"), 512).alias("pa"), fp.fingerprint(F.col("b"), 512).alias("pb")).select(
        "a", "b", fp.resemblance(a, b, 512).alias("alike"), fp.containment(b, a, 512).alias("inside"),
        fp.n_shingles(b, 512).alias("n")).collect()
    for r in rows:
        x, y = shingles(r.a), shingles(r.b)
        assert r.alike == pytest.approx(len(x & y) / len(x | y), abs=0.08)
        assert r.inside == pytest.approx(len(x & y) / len(y), abs=0.12)
        assert r.n == pytest.approx(len(y), rel=0.15)


def test_small_texts_are_exact(spark):
    texts = [None, "", " \t\n", "one", "a b c d e", "a b c d e f", "é ü x y", "a b c d e a b c d e"]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select(
        "i", fp.fingerprint(F.col("t")).alias("p")).collect()
    assert {r.i: len(r.p) for r in got} == {i: len(shingles(t)) for i, t in enumerate(texts)}
    empty = spark.range(1).select(fp.fingerprint(F.lit("")).alias("a"), fp.fingerprint(F.lit("x")).alias("b"))
    assert empty.select(fp.resemblance(F.col("a"), F.col("a")), fp.resemblance(F.col("a"), F.col("b")),
                        fp.containment(F.col("a"), F.col("b")), fp.n_shingles(F.col("a"))).first()[:] == (1, 0, 1, 0)


def test_long_runs_of_blanks(spark):
    blanks = " " * 1_000_000
    got = spark.createDataFrame([(blanks + "a b" + blanks + "c" + blanks,), ("a b c",)], "t string").select(
        fp.fingerprint(F.col("t")).alias("p")).collect()
    assert got[0].p == got[1].p and len(got[0].p) == 1


def test_parts_merge_into_the_whole(spark):
    """A group that holds most rows, null keys, repeated rows, and a column named like a helper."""
    parts = [("big", made_up(30, i % 40), 1) for i in range(120)] + [(None, "x y", 2), (None, None, 2), ("none", "", 3)]
    df = spark.createDataFrame(parts, "source string, text string, _hash int").repartition(7).withColumn(
        "fingerprint", fp.fingerprint(F.col("text"), 64))
    got = {r.source: r.fingerprint for r in fp.merged(df, ["source"], size=64).collect()}
    hashes = {}
    for r in df.collect():
        hashes.setdefault(r.source, set()).update(r.fingerprint)
    assert got == {k: sorted(v)[:64] for k, v in hashes.items()}
    assert fp.merged(df.limit(0), ["source"]).count() == 0
