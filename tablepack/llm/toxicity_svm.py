"""Toxic language by a subsequence string kernel and a support vector machine.

Two words are alike as far as they share subsequences of three characters, each
gap making a shared one count less. An insult with characters put between or
into it ("i.d.i.o.t", "idxiot", "i d i o t") so stays close to the plain one.
The kernel's space is spanned by a few landmark words (the Nyström method), in
which the machine is linear. A sentence, and a document, is as toxic as its most
toxic word, so labelled texts are enough to learn from.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablepack.llm.common import in_slices, label_fold, share

DECAY = np.float32(0.5)
LANDMARKS = 64
# Longer strings are taken in pieces of this length that overlap by half.
PIECE = 24
# Labelled documents learned from, at most, of each class, and distinct words of the clean ones among them.
SAMPLE_PER_CLASS, CLEAN_WORDS = 1500, 40_000
# Most frequent toxic words among which the landmarks are chosen; all of them are learned from.
TELLING_WORDS = 600
# Share of different toxic texts in which a word must occur to be learned as toxic.
TELLING_SHARE = 0.012
# How many times as common such a word must be in toxic texts as in clean ones. Of 10 to 200, this found most toxic
# texts and flagged fewest clean ones when each fold that is learned from was held back in turn.
TELLING_RATIO = 60
# How fast probability rises with the margin.
SLOPE = 4.0
# Largest table of three-character subsequences that is laid out in full (16 MB).
DENSE_CELLS = 1 << 22
_NOISE = re.compile(r"[\W\d_]+")


def _pieces(word: str) -> list[str]:
    return [word[i:i + PIECE] for i in range(0, max(1, len(word) - PIECE // 2), PIECE // 2)]


def words_of(text: str) -> list[str]:
    """The letters of each blank-separated word, in lower case; single letters in a row are read as one word."""
    out, single = [], []
    for word in text.lower().split():
        if not word.isalpha():
            word = _NOISE.sub("", word)
        if len(word) == 1:
            single.append(word)
            continue
        if single:
            out.extend(_pieces("".join(single)))
            single = []
        if len(word) <= PIECE:
            out.append(word)
        else:
            out.extend(_pieces(word))
    if single:
        out.extend(_pieces("".join(single)))
    return out


def _codes(words: list[str]) -> np.ndarray:
    """Code points between two marks for the word's ends, one row per word, filled up with zeros."""
    width = max(map(len, words), default=0) + 2
    return np.array([f"^{w}$" for w in words], f"U{width}").view(np.uint32).reshape(len(words), -1)


def _subsequences(match, n: int, shape: tuple[int, ...]) -> np.ndarray:
    """Weighted number of shared three-character subsequences.

    ``match(i)`` tells where the first strings' character i equals the second
    strings' characters (first axis), as DECAY squared or 0. ``one`` and
    ``two`` hold what shared beginnings of one and two characters weigh, up to
    each character of the second strings.
    """
    one, two = np.zeros(shape, np.float32), np.zeros(shape, np.float32)
    total, run = np.zeros(shape[1:], np.float32), np.empty(shape[1:], np.float32)
    for i in range(n):
        same = match(i)
        total += np.einsum("m...,m...->...", same[1:], two[:-1])
        for held, ended in ((two[1:], same[1:] * one[:-1]), (one, same)):
            held *= DECAY
            run[...] = 0
            for j in range(len(held)):
                run *= DECAY
                run += ended[j]
                held[j] += run
    return total


def kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Likeness from 0 to 1 of every word with every landmark."""
    a, b = _codes(words), _codes(landmarks)
    alphabet = np.unique(b[b > 0])
    table = ((np.append(alphabet, 0)[None, :, None] == b.T[:, None, :]) & (b.T[:, None, :] > 0)) * DECAY**2
    place = np.minimum(np.searchsorted(alphabet, a), len(alphabet) - 1)
    place = np.where(alphabet[place] == a, place, len(alphabet))
    shared = _subsequences(lambda i: table.take(place[:, i], axis=1), a.shape[1], (b.shape[1], len(a), len(b)))
    return shared / np.sqrt(np.maximum(_own(a)[:, None] * _own(b), 1e-12))


def _own(codes: np.ndarray) -> np.ndarray:
    """The kernel of each word with itself."""
    across = np.ascontiguousarray(codes.T)
    return _subsequences(lambda i: ((across == across[i]) & (across > 0)) * DECAY**2, len(across), across.shape)


def _different(bags: list[list[str]]) -> list[int]:
    """Positions of word lists that share less than a third of the shorter one's words with any kept before."""
    where: dict[str, list[int]] = {}
    kept = []
    for i, bag in enumerate(bags):
        met = Counter(j for w in bag for j in where.get(w, ()))
        if all(3 * n < min(len(bag), len(bags[j])) for j, n in met.items()):
            kept.append(i)
            for w in bag:
                where.setdefault(w, []).append(i)
    return kept


@dataclass
class ToxicityModel:
    """The machine folded into one number per three-character subsequence.

    A decision value is a weighted sum of kernels with the landmarks, each of
    which is a sum over shared subsequences; summed over the landmarks first,
    a word costs the same however many landmarks there are.
    """

    landmarks: list[str]
    alphabet: np.ndarray
    # Only subsequences that occur in landmarks are kept, sorted: their number doesn't grow with the alphabet.
    keys: np.ndarray
    values: np.ndarray
    offset: float

    @classmethod
    def folded(cls, landmarks: list[str], weights: np.ndarray, offset: float) -> ToxicityModel:
        codes = _codes(landmarks)
        alphabet = np.unique(codes[codes > 0])
        size = len(alphabet) + 1
        table: Counter[int] = Counter()
        for row, weight in zip(codes, weights / np.sqrt(_own(codes)), strict=True):
            letters = np.searchsorted(alphabet, row[row > 0]).tolist()
            for i, j, k in combinations(range(len(letters)), 3):
                table[(letters[i] * size + letters[j]) * size + letters[k]] += weight * DECAY ** (k - i + 1)
        keys = np.array(sorted(table), np.int64)
        return cls(landmarks, alphabet, keys, np.array([table[k] for k in keys.tolist()], np.float32), offset)

    def table(self) -> Callable[[np.ndarray], np.ndarray]:
        """What gives the numbers of subsequences: a plain array where the alphabet is small, else a search."""
        cells = (len(self.alphabet) + 1) ** 3
        if cells <= DENSE_CELLS:
            dense = np.zeros(cells, np.float32)
            dense[self.keys] = self.values
            return dense.take

        def found(keys: np.ndarray) -> np.ndarray:
            place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            return np.where(self.keys[place] == keys, self.values[place], np.float32(0))

        return found

    def margins(self, words: list[str]) -> np.ndarray:
        """The machine's decision value for each word; words are taken in order of length to save work."""
        out = np.full(len(words), self.offset, np.float32)
        order = np.argsort([len(w) for w in words], kind="stable")
        size, weights = len(self.alphabet) + 1, self.table()
        for at in range(0, len(order), 1024):
            part = order[at:at + 1024]
            codes = _codes([words[i] for i in part])
            letters = np.minimum(np.searchsorted(self.alphabet, codes), size - 2)
            letters = np.where(self.alphabet[letters] == codes, letters, size - 1)
            width, total = letters.shape[1], np.zeros(len(part), np.float32)
            for i in range(width - 2):
                for j in range(i + 1, width - 1):
                    pair = (letters[:, i] * size + letters[:, j]) * size
                    fade = DECAY ** np.arange(j - i + 2, width - i + 1, dtype=np.float32)
                    total += weights(pair[:, None] + letters[:, j + 1:]) @ fade
            out[part] += total / np.sqrt(np.maximum(_own(codes), 1e-12))
        return out

    def probability(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(SLOPE * margin, -30, 30)))


def _separate(x: np.ndarray, y: np.ndarray, weight: np.ndarray, cost: float = 100.0) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps that never raise the loss."""
    def loss(w):
        return w @ w / cost + (weight * np.maximum(0, 1 - y * (x @ w)) ** 2).sum()

    w = np.zeros(x.shape[1])
    for _ in range(60):
        inside = y * (x @ w) < 1
        weighted = x[inside] * weight[inside, None]
        step = np.linalg.solve(np.eye(len(w)) / cost + weighted.T @ x[inside], weighted.T @ y[inside]) - w
        size = 1.0
        while size > 1e-4 and loss(w + size * step) > loss(w):
            size /= 2
        w = w + size * step
        if size <= 1e-4 or np.abs(size * step).max() < 1e-6:
            break
    return w


def train(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Learn from labelled texts. Where they tell no toxic word, every word stays on the clean side.

    Labels belong to whole texts and hold errors. So a text labelled toxic is
    stood for by its telling words: those of several different toxic texts that
    are far more common there than in clean ones, so that a few wrongly labelled
    texts hide none. Every other word of the clean texts counts as clean.
    """
    bags = [sorted(set(words_of(t))) for t in texts]
    clean = Counter(w for bag, t in zip(bags, toxic, strict=True) if not t for w in bag)
    held = [bag for bag, t in zip(bags, toxic, strict=True) if t]
    n_clean = len(bags) - len(held)

    def marks(counts: Counter[str], n: int, seen: float) -> set[str]:
        """Words that are TELLING_RATIO times as common in n toxic texts as in the clean ones, each seen so often more."""
        return {w for w, c in counts.items() if (c + seen) * (n_clean + 1) >= TELLING_RATIO * (clean[w] + seen) * (n + 1)}

    # Copies of one toxic text must not make all its words look toxic.
    own = marks(Counter(w for bag in held for w in bag), len(held), 0)
    held = [held[i] for i in _different([[w for w in bag if w in own] for bag in held])]
    bad = Counter(w for bag in held for w in bag)
    least = max(4, TELLING_SHARE * len(held))
    telling = sorted((w for w in marks(bad, len(held), 0.5) if bad[w] >= least), key=lambda w: (-bad[w], w))
    others = sorted(clean.keys() - set(telling), key=lambda w: (-clean[w], w))[:CLEAN_WORDS]
    if not telling or not others:
        return ToxicityModel.folded(["none"], np.zeros(1), -1.0)
    alike = kernel(telling[:TELLING_WORDS], telling[:TELLING_WORDS])
    chosen: list[int] = []
    for i in range(len(alike)):
        if len(chosen) < LANDMARKS * 3 // 4 and (alike[i, chosen] < 0.6).all():
            chosen.append(i)
    landmarks = [telling[i] for i in chosen]
    landmarks += others[:LANDMARKS - len(landmarks)]
    values, vectors = np.linalg.eigh(kernel(landmarks, landmarks).astype(float))
    spread = vectors / np.sqrt(np.maximum(values, 1e-3))
    words = telling + others
    raw = np.concatenate([kernel(words[i:i + 512], landmarks) for i in range(0, len(words), 512)])
    weight = np.repeat([max(1, len(others) / 500), 1.0], [len(telling), len(others)])
    w = _separate(np.column_stack((raw @ spread, np.ones(len(raw)))), np.repeat([1.0, -1.0], [len(telling), len(others)]),
                  weight)
    return ToxicityModel.folded(landmarks, spread @ w[:-1], float(w[-1]))


def score(model: ToxicityModel, texts: list[str], known: dict[str, float]) -> np.ndarray:
    """Probability that each whole text is toxic; ``known`` keeps the margins of words between calls."""
    bags = [set(words_of(t)) for t in texts]
    new = [w for w in set().union(*bags) if w not in known]
    if len(known) + len(new) > 1_000_000:
        known.clear()
        new = list(set().union(*bags))
    known.update(zip(new, model.margins(new).tolist(), strict=True))
    return model.probability(np.array([max(map(known.__getitem__, bag), default=model.offset) for bag in bags]))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``docs`` with the columns held_out, score and predicted in place of its text.

    The score is the probability that a document is toxic, from its whole text
    alone; null counts as empty, which has a score too. held_out marks the
    documents of fold 0, which no model here learns from.
    """
    kept = [c for c in docs.columns if c not in ("text", "score", "held_out", "predicted")]
    shared = share(docs.sparkSession, model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, float] = {}
        for batch in batches:
            scores = [score(shared(), part, known) for _, part in in_slices(batch.text)]
            yield batch[kept].assign(score=np.concatenate(scores or [[]]).astype(float))

    schema = docs.select(kept).withColumn("score", F.lit(0.0)).schema
    return docs.select(*kept, "text").mapInPandas(run, schema).select(
        *kept, (label_fold() == 0).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
