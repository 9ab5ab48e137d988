"""Document quality from raw bytes: a small convolutional network in numpy.

A text's bytes are cut into chunks that overlap by one filter width, so every
stretch of the whole text passes under the filters. Each filter keeps its
strongest response per chunk; the strongest, the mean and the weakest of these
over all chunks give one probability. The weakest response tells stretches in
which little is said, such as one word repeated, the strongest odd symbols.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablepack.llm.common import bound_batches, in_slices, label_fold, share

CHUNK, WIDTH, STRIDE, DEPTH, FILTERS = 512, 8, 2, 8, 32
# Labelled documents learned from, at most, of each class.
SAMPLE_PER_CLASS = 800


@dataclass
class QualityModel:
    """Byte vectors, filters with their thresholds, and the final weights."""

    bytes: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    @classmethod
    def fresh(cls, seed: int = 0) -> QualityModel:
        rng = np.random.default_rng(seed)
        made = (rng.normal(0, 0.5, (256, DEPTH)), rng.normal(0, 0.2, (WIDTH * DEPTH, FILTERS)), np.zeros(FILTERS),
                np.zeros(3 * FILTERS), np.zeros(1))
        return cls(*(x.astype(np.float32) for x in made))

    def parts(self) -> list[np.ndarray]:
        return [self.bytes, self.filters, self.bias, self.weights, self.offset]


def chunks(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping byte chunks of all texts, zero-filled, and the first chunk of each text (an empty one has one)."""
    raw = [t.encode("utf-8", "replace") for t in texts]
    counts = np.array([max(1, -(-len(r) // CHUNK)) for r in raw])
    flat = np.frombuffer(b"".join(r.ljust(n * CHUNK, b"\0") for r, n in zip(raw, counts, strict=True)) + bytes(CHUNK),
                         np.uint8).reshape(-1, CHUNK)
    out = np.concatenate((flat[:-1], flat[1:, :WIDTH]), axis=1)
    last = np.cumsum(counts) - 1
    out[last, CHUNK:] = 0
    return out, last - counts + 1


def respond(model: QualityModel, pieces: np.ndarray, locate: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Each filter's strongest response in every chunk and, if asked for, the byte at which it begins."""
    best, where = [], []
    for at in range(0, len(pieces), 64):
        x = model.bytes[pieces[at:at + 64]].reshape(-1, (CHUNK + WIDTH) * DEPTH)
        windows = np.lib.stride_tricks.sliding_window_view(x, WIDTH * DEPTH, axis=1)[:, :CHUNK * DEPTH:STRIDE * DEPTH]
        strength = windows.reshape(-1, WIDTH * DEPTH) @ model.filters
        strength = strength.reshape(len(x), -1, FILTERS)
        best.append(strength.max(axis=1))
        if locate:
            where.append(strength.argmax(axis=1) * STRIDE)
    return np.maximum(np.concatenate(best) + model.bias, 0), np.concatenate(where) if locate else None


def pool(held: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Strongest, mean and weakest response over the chunks of each text."""
    counts = np.diff(np.append(first, len(held)))[:, None]
    return np.concatenate((np.maximum.reduceat(held, first), np.add.reduceat(held, first) / counts,
                           np.minimum.reduceat(held, first)), axis=1)


def score(model: QualityModel, texts: list[str]) -> np.ndarray:
    """Probability of good quality for each whole text."""
    pieces, first = chunks(texts)
    held, _ = respond(model, pieces)
    return 1 / (1 + np.exp(-(pool(held, first) @ model.weights + model.offset)))


def train(texts: list[str], good: np.ndarray, prior: float, epochs: int = 12, batch: int = 32,
          seed: int = 0) -> QualityModel:
    """Fit the network by Adam on whole texts; ``prior`` is the share of good documents where it will be used."""
    model, rng = QualityModel.fresh(seed), np.random.default_rng(seed)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in model.parts()]
    # Weights make the classes count as they occur, whatever the sample holds of each.
    share = min(max(good.mean(), 1e-6), 1 - 1e-6) if len(good) else 0.5
    weight = np.where(good > 0, prior / share, (1 - prior) / (1 - share)).astype(np.float32)
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            pieces, first = chunks([texts[i] for i in chosen])
            held, where = respond(model, pieces, locate=True)
            pooled = pool(held, first)
            guess = 1 / (1 + np.exp(-(pooled @ model.weights + model.offset)))
            error = (guess - good[chosen]) * weight[chosen] / len(chosen)
            counts = np.diff(np.append(first, len(held)))
            high, mean, low = np.split(np.repeat(error[:, None] * model.weights, counts, axis=0), 3, axis=1)
            tops, _, bottoms = np.split(np.repeat(pooled, counts, axis=0), 3, axis=1)
            back = (high * (held == tops) + mean / np.repeat(counts, counts)[:, None] + low * (held == bottoms)) * (held > 0)
            seen = pieces[np.arange(len(pieces))[:, None, None], where[:, :, None] + np.arange(WIDTH)]
            shaped = model.filters.reshape(WIDTH, DEPTH, FILTERS)
            to_filters = np.einsum("mf,mfwd->wdf", back, model.bytes[seen], optimize=True).reshape(model.filters.shape)
            pull, seen = (back[:, :, None, None] * shaped.transpose(2, 0, 1)).reshape(-1, DEPTH), seen.ravel()
            to_bytes = np.stack([np.bincount(seen, pull[:, d], 256) for d in range(DEPTH)], axis=1).astype(np.float32)
            grads = (to_bytes, to_filters, back.sum(axis=0), pooled.T @ error + 1e-4 * model.weights, error.sum(keepdims=True))
            step += 1
            rate = 0.01 * min(1, 2 * (1 - epoch / epochs))
            for part, grad, (m, v) in zip(model.parts(), grads, moments, strict=True):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad * grad - v)
                part -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[pd.DataFrame, float]:
    """Texts and labels of up to ``per_class`` documents of each class, and the share of label 1.

    Only documents outside fold 0 are used. They are chosen by a hash of their
    id, so reruns agree, and the ids are few enough to send to every task.
    """
    known = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & (label_fold() != 0))
             .groupBy("doc_id").agg(F.max(label).alias("label")))
    counts = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    chosen = None
    for value in (0, 1):
        some = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        chosen = some if chosen is None else chosen.unionByName(some)
    sample = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
              .join(F.broadcast(chosen), "doc_id").toPandas().sort_values("doc_id", ignore_index=True))
    return sample, counts.get(1, 0) / max(1, sum(counts.values()))


def quality_scores(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """``docs`` with the columns held_out, score and predicted in place of its text.

    The score is the probability that a document is good, from its whole text
    alone; null counts as empty, which has a score too. held_out marks the
    documents of fold 0, which no model here learns from.
    """
    kept = [c for c in docs.columns if c not in ("text", "score", "held_out", "predicted")]
    bound_batches(docs.sparkSession)
    shared = share(docs.sparkSession, model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = [score(shared(), part) for _, part in in_slices(batch.text)]
            yield batch[kept].assign(score=np.concatenate(scores or [[]]).astype(float))

    schema = docs.select(kept).withColumn("score", F.lit(0.0)).schema
    return docs.select(*kept, "text").mapInPandas(run, schema).select(
        *kept, (label_fold() == 0).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs``, as they are, whose text scores at least ``threshold``."""
    bound_batches(docs.sparkSession)
    shared = share(docs.sparkSession, model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = [score(shared(), part) for _, part in in_slices(batch.text)]
            yield batch[np.concatenate(scores or [[]]) >= threshold]

    return docs.mapInPandas(run, docs.schema)
