"""Grouping spelling variants: rare words that are one edit away from a far more frequent one.

Pairs of near words come from composing finite-state machines: an acceptor of
the vocabulary, a transducer that makes exactly one edit, and the acceptor
again. The edit lies either in the first or in the second half of a word, so
the words of a pair share the other half. That half is the initial state the
composition starts from, and each initial state is worked through on its own:
an acceptor is built, minimised, for the middles of its words only.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablepack.llm.common import staged

# An initial state with more words than this is split by further letters.
STATE_WORDS = 20_000
# Rows that one Python call gets together, about.
BUCKET_ROWS = 100_000

_STATE = ["shorter", "ahead", "shared"]


class Acceptor:
    """Minimised acceptors of word lists: equal remainders are one state. Built from sorted words, letter by letter."""

    def __init__(self):
        self.known: dict[tuple, int] = {}
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []

    def _state(self, final: bool, arcs: list[tuple[str, int]]) -> int:
        key = (final, *arcs)
        if key not in self.known:
            self.known[key] = len(self.arcs)
            self.arcs.append(dict(arcs))
            self.final.append(final)
        return self.known[key]

    def add(self, words: Iterable[str]) -> int:
        """The initial state from which exactly these words are accepted."""
        path: list[list] = [[False, []]]
        last = ""
        for word in sorted(words):
            same = 0
            while same < min(len(last), len(word)) and last[same] == word[same]:
                same += 1
            self._close(path, last, same)
            path.extend([False, []] for _ in range(len(word) - same))
            path[-1][0] = True
            last = word
        self._close(path, last, 0)
        return self._state(*path[0])

    def _close(self, path: list[list], word: str, upto: int) -> None:
        while len(path) > upto + 1:
            state = self._state(*path.pop())
            path[-1][1].append((word[len(path) - 1], state))


def _read(path: tuple | None) -> str:
    letters = []
    while path:
        path, letter = path
        letters.append(letter)
    return "".join(reversed(letters))


def one_edit_pairs(short: Iterable[str], long: Iterable[str], ends: int) -> Iterator[tuple[str, str]]:
    """All pairs one edit apart: two of ``short``, or one of ``short`` and one of ``long``, which are a letter longer.

    Only edits at a position below ``ends`` count, the position being where
    the two words first differ. Each pair comes once.
    """
    machine = Acceptor()
    first, other = machine.add(short), machine.add(long)
    arcs, final = machine.arcs, machine.final

    def alike(p: int, q: int, start: tuple | None, barred: str = "") -> Iterator[tuple | None]:
        """Paths of every remainder that both states accept and that doesn't begin with ``barred``."""
        todo = [(p, q, start)]
        while todo:
            p, q, path = todo.pop()
            if final[p] and final[q]:
                yield path
            for letter, to in arcs[p].items():
                if letter != barred and letter in arcs[q]:
                    todo.append((to, arcs[q][letter], (path, letter)))
            barred = ""

    walk: list[tuple[int, int | None, int, tuple | None]] = [(first, other, 0, None)]
    while walk:
        p, q, at, path = walk.pop()
        if at >= ends:
            continue
        here = sorted(arcs[p].items())
        for i, (letter, to) in enumerate(here):
            for letter2, to2 in here[i + 1:]:
                for rest in alike(to, to2, None):
                    begin, tail = _read(path), _read(rest)
                    yield begin + letter + tail, begin + letter2 + tail
        for letter, to in arcs[q].items() if q is not None else ():
            # Inserting a letter before its like would give the same word as inserting it after.
            for rest in alike(p, to, None, letter):
                begin, tail = _read(path), _read(rest)
                yield begin + tail, begin + letter + tail
        for letter, to in here:
            walk.append((to, arcs[q].get(letter) if q is not None else None, at + 1, (path, letter)))


def _halved(rows: DataFrame) -> DataFrame:
    """Each row twice: with the first and with the second half of its middle moved to the shared letters.

    ``shorter`` is the length of the shorter word of the pairs looked for,
    ``ahead`` the number of shared letters before the middle.
    """
    left = F.col("shorter") - F.length("shared")
    half = F.floor(left / 2).cast("int")
    before, after = F.substring("shared", F.lit(1), F.col("ahead")), F.col("ahead") + 1
    behind = F.substring("shared", after, F.length("shared"))
    cut = F.length("middle") - (left - half)
    sides = F.array(
        F.struct((F.col("ahead") + half).alias("ahead"),
                 F.concat(before, F.substring("middle", F.lit(1), half), behind).alias("shared"),
                 F.substring("middle", half + 1, F.length("middle")).alias("middle")),
        F.struct(F.col("ahead").alias("ahead"),
                 F.concat(before, F.substring("middle", cut + 1, F.length("middle")), behind).alias("shared"),
                 F.substring("middle", F.lit(1), cut).alias("middle")))
    return rows.select("n", "shorter", F.explode(sides).alias("side")).select("n", "shorter", "side.*")


def initial_states(vocabulary: DataFrame) -> DataFrame:
    """Rows (n, shorter, ahead, shared, middle): every word under each initial state that it belongs to.

    States holding very many words are halved again, until they are small or
    their middles are one or two letters long.
    """
    length = F.length("word")
    whole = vocabulary.select("n", F.col("word").alias("middle"), F.explode(F.array(length, length - 1)).alias("shorter"),
                              F.lit(0).alias("ahead"), F.lit("").alias("shared"))
    ready, rows = None, _halved(whole.where("shorter > 0"))
    while True:
        large = staged(rows.where(F.col("shorter") - F.length("shared") > 1).groupBy(*_STATE).count()
                       .where(F.col("count") > STATE_WORDS).drop("count"), "large-states")
        if large.isEmpty():
            return rows if ready is None else ready.unionByName(rows)
        small = rows.join(large, _STATE, "left_anti")
        ready = small if ready is None else ready.unionByName(small)
        rows = staged(_halved(rows.join(large, _STATE, "left_semi")), "halved-states")


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of words of a vocabulary (word, n) that are exactly one inserted, deleted or replaced letter apart.

    Columns a, b, n_a, n_b; each pair once, in either order.
    """
    rows = initial_states(vocabulary)
    buckets = F.lit(1 + 4 * vocabulary.count() // BUCKET_ROWS)
    dealt = rows.withColumn("bucket", F.pmod(F.xxhash64(*_STATE), buckets))

    def compose(pdf: pd.DataFrame) -> pd.DataFrame:
        states: dict[tuple, list] = defaultdict(list)
        for *state, middle, n in zip(pdf.shorter, pdf.ahead, pdf.shared, pdf.middle, pdf.n, strict=True):
            states[tuple(state)].append((middle, n))
        out = []
        for (shorter, ahead, shared), words in states.items():
            left = shorter - len(shared)
            count = dict(words)
            short = [w for w in count if len(w) == left]
            if len(count) < 2 or not short:
                continue
            before, behind = shared[:ahead], shared[ahead:]
            # An edit at the very end of the middle belongs to the state that shares what stands before it.
            for a, b in one_edit_pairs(short, [w for w in count if len(w) > left], left if behind else left + 1):
                out.append((before + a + behind, before + b + behind, count[a], count[b]))
        return pd.DataFrame(out, columns=["a", "b", "n_a", "n_b"])

    return dealt.groupBy("bucket").applyInPandas(compose, "a string, b string, n_a long, n_b long")


def _roots(links: DataFrame) -> DataFrame:
    """Where each word ends up by following (word, form) to the last form: columns word, root.

    Every step reaches twice as far, so a few steps do.
    """
    now = staged(links.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = staged(now.join(ahead, "root", "left"), "roots")
        if moved.where(F.col("next").isNotNull()).isEmpty():
            return now
        now = moved.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10,
                      column: str = "word") -> DataFrame:
    """Each word of a table of occurrences with the usual form it is a variant of.

    ``words`` has one row for each occurrence; nulls don't count. Words of at
    least ``min_length`` characters and ``min_count`` occurrences (``n``) are
    compared. ``n_near`` counts the words one edit away. Of these the most
    frequent (ties: first in code-point order) is the ``form`` if it occurs at
    least ``ratio`` times as often, else form and ``form_n`` are null. ``root``
    is the last form reached by following forms, or the word itself.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variants: ratio must be 2 or more")
    word = F.col(column).alias("word")
    vocabulary = staged(words.select(word).where(F.length("word") >= min_length).groupBy("word")
                        .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count), "vocabulary")
    sides = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")),
                    F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("near_n")))
    near = near_words(vocabulary).select(F.explode(sides).alias("side")).select("side.*")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                    F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= ratio * F.col("n")
    found = staged(vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")),
        "variants")
    roots = _roots(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
