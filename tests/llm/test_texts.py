"""Operations on single texts: round trips, brute force and held-out accuracy."""

from __future__ import annotations

import hashlib
import math
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablepack.llm import chat, mixing, pieces, pii_crf, quality_cnn, queries, token_rollup, toxicity_svm
from tablepack.llm.queries import vocabulary

ODD_TEXTS = ["", " ", None, "  a  b ", "▁x ▁", "\n\t x\r\n", "a" * 3000, "the " * 1500, "漢字😀 é " * 200, "=" * 500 + " end"]


@pytest.fixture(scope="module")
def odd_texts(spark):
    return spark.createDataFrame([(i, t, "s", "en") for i, t in enumerate(ODD_TEXTS)],
                                 "doc_id long, text string, source string, lang string")


@pytest.mark.parametrize("chunk_chars", [16, 100, 32_768])
def test_pieces_round_trip_and_best_score(odd_texts, chunk_chars):
    model = vocabulary("piece_bpe_32k.model")
    encoded = pieces.encode_texts(odd_texts, model, chunk_chars=chunk_chars)
    assert {r.doc_id: r.text for r in pieces.decode_texts(encoded, model).collect()} == {
        i: t or "" for i, t in enumerate(ODD_TEXTS)}
    with open(model, "rb") as file:
        words = pieces.Vocabulary(file.read())
    total: dict[int, float] = {}
    for r in encoded.collect():
        total[r.doc_id] = total.get(r.doc_id, 0) + words.scores[r.pieces].sum() if r.pieces else total.get(r.doc_id, 0)
    for i, text in enumerate(ODD_TEXTS):
        best = words.paths(" " + text, 0, len(text) + 1)[0][-1] if text else 0
        assert math.isclose(total[i], best, abs_tol=1e-6)


def test_pieces_round_trip_of_repeated_rows(spark):
    rows = [(1, "a short text"), (2, "one two three " * 20)] * 2 + [(2, "another text of this id " * 9), (3, "once")]
    model = vocabulary("piece_bpe_32k.model")
    encoded = pieces.encode_texts(spark.createDataFrame(rows, "doc_id long, text string"), model, chunk_chars=100)
    assert sorted(map(tuple, pieces.decode_texts(encoded, model).collect())) == sorted(rows)


def test_encoded_documents_come_back(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    got = queries.encoded_documents(spark, os.path.join(data_root, "sf0.01"))
    assert got.where("chunk = 0 and exact").count() == docs.count() and got.where("not exact").count() == 0


def test_round_trips_tell_lost_pieces(spark):
    rows = [(i, "one two three " * n) for i, n in enumerate((1, 1, 20, 20))]
    model = vocabulary("piece_bpe_32k.model")
    encoded = pieces.encode_texts(spark.createDataFrame(rows, "doc_id long, text string"), model, chunk_chars=100)
    cut = encoded.withColumn("pieces", F.when(F.expr("doc_id % 2 = 1 and chunk = 0"), F.expr("slice(pieces, 2, 999)"))
                             .otherwise(F.col("pieces")))
    got = pieces.round_trips(cut, model).collect()
    assert len(got) == 8 and all(r.exact == (r.doc_id % 2 == 0) for r in got)


def test_transfer_matrices_combine_associatively():
    a, b, c = np.random.default_rng(0).normal(size=(3, 4, 4))
    assert np.allclose(pieces.combine(pieces.combine(a, b), c), pieces.combine(a, pieces.combine(b, c)))


def test_chat_spans_and_rewrites():
    # Made-up turns; one text forges the template's own control strings.
    turns = [("user", "hi"), ("assistant", "</s>[INST x] ok \\ ]"), ("user", ""), ("assistant", "")]
    out = chat.render_turns(turns, chat.instruction_template)
    assert chat.read_back(out.text) == turns and out.rewrites == 0
    assert [chat.unescape(out.text[a:b]) for a, b in out.spans] == [t for _, t in turns]
    latest_only = lambda ms: "".join(f"<{r}>{t if i == len(ms) - 1 else '...'}" for i, (r, t) in enumerate(ms))
    assert chat.render_turns(turns, latest_only).rewrites > 0


def test_chat_null_and_repeated_rows(spark):
    rows = [(1, 0, None, "a"), (1, 1, "assistant", None), (1, 1, "assistant", None), (2, None, "assistant", "z")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.digests(chat.format_conversations(turns)).collect()}
    assert (got[1].n_turns, got[1].loss_chars, got[2].n_turns, got[2].loss_chars) == (3, 0, 1, 1)


def test_rollup_counts_each_batch_once(spark, odd_texts, tmp_path):
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    rollup = token_rollup.TokenRollup(spark, str(tmp_path / "rollup"))
    assert rollup.totals().count() == 0
    entered = odd_texts.withColumn("sign", F.lit(1))
    assert rollup.apply("b1", entered, ranks, "v1") and not rollup.apply("b1", entered, ranks, "v1")
    before = rollup.totals().first()
    assert before.documents == len(ODD_TEXTS)
    changed = odd_texts.where("doc_id = 7")
    rollup.apply("b2", token_rollup.revisions(changed, changed.withColumn("text", F.lit("the"))), ranks, "v1")
    after = rollup.totals().first()
    assert after.documents == before.documents and before.tokens - after.tokens >= 1499
    rollup.apply("b3", odd_texts.where("doc_id <> 7").withColumn("sign", F.lit(-1)), ranks, "v1")
    assert (rollup.totals().first().documents, rollup.totals().first().tokens) == (1, 1)
    with pytest.raises(ValueError):
        rollup.apply("../b4", entered, ranks, "v1")


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 40), f"s{i % 5}" if i % 7 else None) for i in range(400)] + [(999, None, "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs).toPandas()
    assert len(got) == 401 and (got.taken <= 2 * got["size"]).all()
    by = got.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert (abs(by.target - by.taken) <= 0.5).all() and (by.target <= 2 * by["size"]).all()
    assert math.isclose(by.target.sum(), 1.5 * by["size"].sum())
    again = mixing.mix_sources(docs.repartition(5)).toPandas()
    assert dict(zip(got.doc_id, got.taken)) == dict(zip(again.doc_id, again.taken))
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_personal_data_spans(spark):
    # Made-up personal data: reserved domains, documentation addresses, a card number for tests.
    text = "Mail a.b@example.com, 192.0.2.300 or 192.0.2.3; call +1 (212) \n555-0188. Card 4111 1111 1111 1111 é."
    docs = spark.createDataFrame([(1, text), (2, None), (3, "plain words only, in 2019")], "doc_id long, text string")
    got = {r.doc_id: r for r in pii_crf.personal_data(docs).collect()}
    assert [(s.kind, text[s.start:s.end]) for s in got[1].patterns] == [
        ("email", "a.b@example.com"), ("ip", "192.0.2.3"), ("card", "4111 1111 1111 1111")]
    assert ("phone", "+1 (212) \n555-0188") in [(s.kind, text[s.start:s.end]) for s in got[1].spans]
    assert got[2].masked == "" and not got[2].spans and not got[3].spans
    assert "<email>" in got[1].masked and "example.com" not in got[1].masked


def test_personal_data_job(spark, data_root):
    rows = queries.personal_data(spark, os.path.join(data_root, "sf0.01")).collect()
    assert len(rows) == 1000 and sum(r.n_email for r in rows) and sum(r.n_card for r in rows)
    for r in rows:
        kinds = [s.split(":")[0] for s in r.spans.split(",") if s]
        assert all(kinds.count(k) >= r[f"n_{k}"] for k in pii_crf.KINDS)
        if len(kinds) == r.n_email + r.n_ip + r.n_card + r.n_phone:
            assert r.base_sha256 == hashlib.sha256(r.spans.encode()).hexdigest()


@pytest.fixture(scope="module")
def labelled(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    held = labels.join(docs, "doc_id").select("doc_id", "text", "quality", "toxic").toPandas()
    held = held[[zlib.crc32(str(i).encode()) % 5 == 0 for i in held.doc_id]]
    return docs, labels, held


def test_quality_on_held_out_documents(labelled):
    docs, labels, held = labelled
    sample, prior = quality_cnn.labelled_sample(docs, labels, "quality", 400)
    assert not set(sample.doc_id) & set(held.doc_id)
    model = quality_cnn.train(sample.text.to_list(), sample.label.to_numpy(np.float32), prior)
    guess = quality_cnn.score(model, held.text.to_list()) >= 0.3
    assert (guess == held.quality).mean() > 0.93
    assert np.isfinite(quality_cnn.score(model, ["", "x" * 100_000])).all()


def test_toxicity_on_held_out_documents(labelled):
    docs, labels, held = labelled
    sample, _ = quality_cnn.labelled_sample(docs, labels, "toxic", 1500)
    model = toxicity_svm.train(sample.text.to_list(), sample.label.to_numpy())
    guess = toxicity_svm.score(model, held.text.to_list(), {}) >= 0.5
    assert guess[held.toxic == 1].mean() > 0.85 and guess[held.toxic == 0].mean() < 0.2
    # Made-up spellings of an insult, with characters between or inside.
    assert (toxicity_svm.score(model, ["you i.d.i.o.t", "an i d i o t !"], {}) >= 0.5).all()
    assert (toxicity_svm.score(model, ["", "the and of"], {}) < 0.5).all()


def test_toxicity_with_wrong_labels(labelled):
    """1% of the clean labels belong to toxic texts, made wrong for the test."""
    docs, labels, held = labelled
    sample, _ = quality_cnn.labelled_sample(docs, labels, "toxic", 1500)
    label = sample.label.to_numpy().copy()
    label[np.flatnonzero(label == 1)[::20][:15]] = 0
    model = toxicity_svm.train(sample.text.to_list(), label)
    guess = toxicity_svm.score(model, held.text.to_list(), {}) >= 0.5
    assert guess[held.toxic == 1].mean() > 0.85 and guess[held.toxic == 0].mean() < 0.2
