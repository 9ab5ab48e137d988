"""Texts that strain the operations: long runs, odd rows, foreign alphabets; and the corpus pipeline as a whole."""

from __future__ import annotations

import os
import random
import re
import subprocess
import sys
import time
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark import cloudpickle
from tablepack.llm import mixing, pieces, pii_crf, quality_cnn, token_rollup, toxicity_svm
from tablepack.llm.queries import vocabulary

# The fixed patterns as they are defined, with nothing done to make them fast.
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP, CARD, PHONE = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"


def plain_spans(text: str) -> list:
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    tests = [(EMAIL, lambda m: True), (IP, lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             (CARD, lambda m: 14 <= len(digits(m)) <= 19 and pii_crf.luhn(digits(m))),
             (PHONE, lambda m: 10 <= len(digits(m)) <= 15)]
    found = [(m.start(), m.end(), kind) for kind, (p, test) in enumerate(tests) for m in re.finditer(p, text) if test(m)]
    return sorted(found, key=lambda s: (s[0], s[2]))


@pytest.mark.parametrize("letters", ["a@.-1 ", "01. 2+(-)", "a@b.c@ 1-", "9.+@a "])
def test_personal_data_equals_the_plain_patterns(letters):
    rng = random.Random(letters)
    for _ in range(5000):
        text = "".join(rng.choice(letters) for _ in range(rng.randint(1, 40)))
        assert pii_crf.pattern_spans(text) == plain_spans(text)


def test_personal_data_in_long_runs_takes_seconds():
    field, n = pii_crf.train_field(pii_crf.labelled_lines()), 1_000_000
    for text, least in (("0" * n + ".1.1.1", 1), ("a" * n + " @", 0), ("1" * n, 0), ("a@" * n, 0), ("1." * n, n // 4)):
        start = time.time()
        assert len(pii_crf.find_spans([text], field)[0]) >= least
        assert time.time() - start < 30


def test_tokens_of_long_blanks(spark):
    """Counts of texts with long white space, cut and uncut; then one that only works when cut."""
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    texts = [a + gap * 30_001 + b for gap in (" ", "\n", " \t") for a, b in (("", ""), ("x", " y"), ("1", "2"), ("x ", "\n"))]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    cut = {r.i: r.tokens for r in token_rollup.count_tokens(docs, ranks).collect()}
    normal, token_rollup.BLANKS = token_rollup.BLANKS, 10**9
    try:
        assert {r.i: r.tokens for r in token_rollup.count_tokens(docs, ranks).collect()} == cut
    finally:
        token_rollup.BLANKS = normal
    huge = spark.createDataFrame([("a" + " " * 1_000_000 + "b",)], "text string")
    assert token_rollup.count_tokens(huge, ranks).first().tokens > 2


def test_kernel_equals_all_subsequences_written_out():
    def weights(word: str) -> Counter:
        out: Counter = Counter()
        for places in combinations(range(len(word) + 2), 3):
            marked = f"^{word}$"
            out["".join(marked[i] for i in places)] += 0.5 ** (places[2] - places[0] + 1)
        return out

    rng = random.Random(4)
    words = ["".join(rng.choice("abcd") for _ in range(rng.randint(1, 8))) for _ in range(12)] + ["идиот", "и.д", "a"]
    got = toxicity_svm.kernel(words, words)
    for i, a in enumerate(map(weights, words)):
        for j, b in enumerate(map(weights, words)):
            norm = np.sqrt(sum(v * v for v in a.values()) * sum(v * v for v in b.values()))
            assert got[i, j] == pytest.approx(sum(a[k] * b[k] for k in a) / norm, abs=1e-4)


def test_toxicity_table_stays_small_with_a_large_alphabet(monkeypatch):
    """Made-up words of thousands of different characters; margins equal those of the full table."""
    rng = random.Random(1)
    letters = [chr(c) for c in range(0x4E00, 0x4E00 + 90)]
    words = ["".join(rng.choice(letters) for _ in range(8)) for _ in range(20)]
    model = toxicity_svm.ToxicityModel.folded(words, np.linspace(-1, 1, 20), 0.1)
    full = model.margins(words + ["abc", ""])
    monkeypatch.setattr(toxicity_svm, "DENSE_CELLS", 10)
    assert np.allclose(model.margins(words + ["abc", ""]), full)
    wide = ["".join(chr(0x4E00 + rng.randrange(20_000)) for _ in range(24)) for _ in range(64)]
    assert len(toxicity_svm.ToxicityModel.folded(wide, np.ones(64), 0).keys) <= 64 * 2600


def test_models_work_where_the_package_is_missing(tmp_path):
    model = quality_cnn.train(["good text here"] * 4 + ["#### $$$$"] * 4, np.repeat([1, 0], 4).astype(np.float32), 0.5)
    packed = tmp_path / "model"
    packed.write_bytes(cloudpickle.dumps(model))
    code = ("import importlib.util, pickle; assert not importlib.util.find_spec('tablepack'); "
            f"print(type(pickle.load(open({str(packed)!r}, 'rb'))).__name__)")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    assert subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env, capture_output=True, text=True,
                          check=True).stdout.strip() == "QualityModel"


def test_mix_takes_rows_without_or_with_repeated_ids(spark):
    """Twice the whole corpus: every row with words comes twice, whatever its id."""
    rows = [(1, "a b", "x", 5), (1, "a b", "x", 5), (1, "c", "x", 5), (None, "d e", "x", 6), (None, "d e", "x", 6), (None, "f", None, 7),
            (2, "", "x", 8), (3, None, "x", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    got = mixing.mixed_documents(docs, share=2.0)
    assert got.columns == docs.columns
    assert Counter(map(tuple, got.collect())) == Counter({r: 2 * n for r, n in Counter(rows[:6]).items()})


def test_long_texts_without_an_id_are_encoded(spark):
    model = vocabulary("piece_bpe_32k.model")
    rows = [(None, "some words " * 60), (None, "short"), (4, "other words " * 60)]
    encoded = pieces.encode_texts(spark.createDataFrame(rows, "doc_id long, text string"), model, chunk_chars=200)
    assert sorted((r.text for r in pieces.decode_texts(encoded, model).collect())) == sorted(t for _, t in rows)
