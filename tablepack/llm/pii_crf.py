"""Personal data in texts: fixed patterns, and a linear-chain conditional random field for what they miss.

The patterns find well-formed e-mail and IP addresses, card and phone numbers.
The field labels tokens by the shape of a word and of its neighbours, so it also
finds numbers that a line break or unusual spacing has torn apart. It is trained
on the small table of labelled lines below and decodes many short sequences at
once. A word without digits or "@" between others like it is never personal data
to it (this is checked when it is trained), so only the surroundings of other
words are decoded, in texts of any length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablepack.llm.common import share

KINDS = ("email", "ip", "card", "phone")
LABELS = ("O", *(f"{p}-{k}" for k in KINDS for p in "BI"))

# Made-up lines; {kind:...} marks personal data. Numbers and addresses belong to nobody.
LABELLED_LINES = """
please write to {email:jo.doe@mail.example.org} before noon
contact {email:info@example.com} or call {phone:+1 (212) 555-0188} today
my number is {phone:(415) 555-0132} and I am home after six
ring {phone:+1 (305) 555-0101} , ask for the office
the desk answers at {phone:+44 20 7946 0018} on weekdays
call {phone:212-555-0147} now
call the shop {phone:+1 (718) 555-0119} the day after
words before {phone:+1 (990) 555-3436} words after it
paid with {card:4111111111111111} last week
card {card:4111 1111 1111 1111} expires soon
the card {card:5500 0000 0000 0004} was declined
number {card:55000000 00000004} on the slip
they charged {card:41111111 11111111} twice and said sorry
and then {card:5105105105105100} was used again
words {card:30569309 02590004} words
login from {ip:192.0.2.17} failed
the server {ip:198.51.100.4} is down since {ip:203.0.113.9} was moved
blocked {ip:203.0.113.77} for an hour
send it to {email:ann_lee@test.example.net} please
mail {email:kim@example.org} and {email:lou@example.org} both
in 2019 there were 1200 visitors and 35 guides
the year 1998 was better than 2003 they said
it cost 3.50 in May and 4.25 in June
version 2.10.3 fixes 14 bugs of version 2.9
page 12 of 340 is missing
order 48213377 was shipped on 12.05.2021 from hall 7
invoice 20210733 and invoice 20210734 are open
token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b" in the file
key = "5e884898da28047151d0e56f8dc6292773603d0d" was found
commit 3c9909afec25354d551dae21590bb26e38d53f21 broke it
the ISBN 978-3-16-148410-0 is on the back
room 101 at 10:30 on 2021-07-14 with 8 people
Version 2.0 of the license applies to 100 files
we counted 1000000 stars and 25 moons
the id 7351908264410057 is not a card
serial 1234567890123456 on the box
@ home we say 5 @ 2 each
section 4.2.1.3 explains figure 9
between 10 and 20 and 30 and 40 people came
words and words and more words follow here
The End of the story . It was good .
"""

# An e-mail address from its "@" on, and what may stand before.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)+")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
# No match can begin within a run of digits that doesn't begin with its first one; so long runs are read once.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# A stretch in which any match of the three number patterns lies whole.
_NUMBERS = re.compile(r"[0-9+][0-9\x20().+-]*")
_MARKED = re.compile(r"[0-9@]")
_WORD = re.compile(r"\S+")
# Words of sequences, padding included, that are decoded at once.
CELLS = 16_384
_EDGES = "\"'.,;:!?"

Span = tuple[int, int, int]  # start, end, position of the kind in KINDS


def luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _is_ip(text: str) -> bool:
    return all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in text.split(".")))


_CHECKS = ((1, _IP, _is_ip),
           (2, _CARD, lambda t: 14 <= len(d := _digits(t)) <= 19 and luhn(d)),
           (3, _PHONE, lambda t: 10 <= len(_digits(t)) <= 15))


def _emails(text: str) -> Iterator[Span]:
    """E-mail addresses, found from one "@" to the next; each reaches back no further than the one before."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            yield start, end, 0
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[Span]:
    """Well-formed personal data: each pattern's leftmost matches that pass its check."""
    found = list(_emails(text))
    for zone in _NUMBERS.finditer(text):
        if zone.end() - zone.start() > 6:
            for kind, pattern, check in _CHECKS:
                found += [(m.start(), m.end(), kind) for m in pattern.finditer(text, *zone.span()) if check(m[0])]
    return sorted(found, key=lambda s: (s[0], s[2]))


def shape(word: str) -> str:
    """What a word looks like: runs of letters as ``a``, digits by their number, other characters as they are."""
    word = word.strip(_EDGES)
    if word.isalpha() or not word:
        return "a"
    digits = _digits(word)
    if len(word) > 24 and len(digits) != len(word):
        return "long"
    if digits == word and len(word) > 4:
        return f"9x{len(word)}{'+' if luhn(word) else '-'}" if len(word) >= 14 else f"9x{len(word)}"
    return re.sub(r"[^\W\d_]+", "a", word).translate(str.maketrans("0123456789", "9" * 10))


def features(before: str, here: str, after: str) -> list[str]:
    """Features of a word from its own shape and its neighbours'."""
    kind = "@" if re.search(r"\w@\w", here) else "9" if "9" in here else "a"
    return ["", f"is {here}", f"kind {kind}", f"{before} | {here}", f"{here} | {after}"]


@dataclass
class TokenField:
    """Weights of the conditional random field, by feature and between neighbouring labels."""

    weights: dict[str, np.ndarray]
    steps: np.ndarray

    def emissions(self, shapes: list[str]) -> np.ndarray:
        none = np.zeros(len(LABELS))
        around = ["", *shapes, ""]
        return np.array([sum((self.weights.get(f, none) for f in features(*around[i:i + 3])), none)
                         for i in range(len(shapes))])

    def decode(self, sequences: list[list[str]]) -> list[list[int]]:
        """The best labels of many sequences of word shapes, by Viterbi over all of them at once."""
        out: list[list[int]] = [[] for _ in sequences]
        order = sorted(range(len(sequences)), key=lambda i: len(sequences[i]))
        while order:
            # As many as fill CELLS when padded to the longest, which stands last.
            part = order[-max(1, CELLS // max(1, len(sequences[order[-1]]))):]
            del order[-len(part):]
            scores, lengths = _padded([self.emissions(sequences[i]) for i in part])
            best, back = scores[:, 0], []
            for t in range(1, scores.shape[1]):
                ways = best[:, :, None] + self.steps
                back.append(ways.argmax(axis=1))
                best = np.where((t < lengths)[:, None], ways.max(axis=1) + scores[:, t], best)
            label = best.argmax(axis=1)
            path = np.zeros(scores.shape[:2], int)
            for t in range(scores.shape[1] - 1, -1, -1):
                path[:, t] = label
                if t:
                    label = np.where(t < lengths, back[t - 1][np.arange(len(part)), label], label)
            for i, row, n in zip(part, path, lengths, strict=True):
                out[i] = row[:n].tolist()
        return out


def _padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(r) for r in rows])
    out = np.zeros((len(rows), lengths.max(), len(LABELS)))
    for i, r in enumerate(rows):
        out[i, :len(r)] = r
    return out, lengths


def labelled_lines(lines: str = LABELLED_LINES) -> list[tuple[list[str], list[int]]]:
    """Word shapes and labels of each line."""
    out = []
    for line in lines.strip().splitlines():
        shapes, labels = [], []
        for part in re.split(r"(\{\w+:[^}]*\})", line):
            kind, _, inside = part[1:-1].partition(":") if part.startswith("{") else ("", "", part)
            for i, word in enumerate(inside.split()):
                shapes.append(shape(word))
                labels.append(LABELS.index(f"{'I' if i else 'B'}-{kind}") if kind else 0)
        out.append((shapes, labels))
    return out


def train_field(rows: list[tuple[list[str], list[int]]], rounds: int = 300, rate: float = 0.2,
                keep: float = 0.002) -> TokenField:
    """Maximum likelihood with a quadratic penalty, by gradient ascent with forward and backward sums."""
    names = sorted({f for shapes, _ in rows for i in range(len(shapes))
                    for f in features(*["", *shapes, ""][i:i + 3])})
    at = {f: i for i, f in enumerate(names)}
    width = max(len(s) for s, _ in rows)
    active = np.zeros((len(rows), width, len(names)))
    truth, mask = np.zeros((len(rows), width, len(LABELS))), np.zeros((len(rows), width))
    for r, (shapes, labels) in enumerate(rows):
        around = ["", *shapes, ""]
        for t, label in enumerate(labels):
            active[r, t, [at[f] for f in features(*around[t:t + 3])]] = 1
            truth[r, t, label], mask[r, t] = 1, 1
    weights, steps = np.zeros((len(names), len(LABELS))), np.zeros((len(LABELS), len(LABELS)))
    pairs = np.einsum("rti,rtj->ij", truth[:, :-1], truth[:, 1:])
    for _ in range(rounds):
        scores = np.exp(active @ weights)
        scores[mask == 0] = 1
        move = np.exp(steps)
        ahead, behind = np.zeros_like(scores), np.ones_like(scores)
        ahead[:, 0] = scores[:, 0] / scores[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, width):
            now = (ahead[:, t - 1] @ move) * scores[:, t]
            ahead[:, t] = now / now.sum(axis=1, keepdims=True)
        for t in range(width - 2, -1, -1):
            now = (behind[:, t + 1] * scores[:, t + 1]) @ move.T
            behind[:, t] = np.where(mask[:, t + 1:t + 2] > 0, now / now.sum(axis=1, keepdims=True), 1)
        share = ahead * behind
        share /= share.sum(axis=2, keepdims=True)
        both = ahead[:, :-1, :, None] * move * (scores * behind)[:, 1:, None, :]
        both = both / both.sum(axis=(2, 3), keepdims=True) * mask[:, 1:, None, None]
        weights += rate * (np.einsum("rtf,rtl->fl", active, (truth - share) * mask[:, :, None]) - keep * weights)
        steps += rate / 4 * (pairs - both.sum(axis=(0, 1)) - keep * steps)
    field = TokenField(dict(zip(names, weights, strict=True)), steps)
    plain = field.emissions(["a"] * 5)[2]
    if plain[0] - plain[1:].max() < 2 * (np.ptp(steps, axis=0).max()) and any(map(any, field.decode([["a"] * 9]))):
        raise ValueError("the labelled lines do not teach that plain words are no personal data")
    return field


def find_spans(texts: list[str], field: TokenField) -> list[list[Span]]:
    """All personal data of each text in order: the patterns' spans, and the field's where they touch none of those."""
    fixed = [pattern_spans(t) for t in texts]
    places, sequences = [], []
    for n, text in enumerate(texts):
        end = 0
        for mark in _MARKED.finditer(text):
            if mark.start() < end:
                continue
            # The marked word, and all that follow until two plain words in a row.
            start = mark.start()
            while start > end and not text[start - 1].isspace():
                start -= 1
            words, plain = [], 0
            for word in _WORD.finditer(text, start):
                words.append(word)
                plain = 0 if _MARKED.search(word[0]) else plain + 1
                if plain == 2:
                    break
            before = text[max(0, start - 64):start].split()[-1:]
            places.append((n, [None] * len(before) + words))
            sequences.append([shape(w) for w in before] + [shape(w[0]) for w in words])
            end = words[-1].end()
    # For each text with findings, which characters belong to some span.
    taken: dict[int, bytearray] = {}
    for (n, words), labels in zip(places, field.decode(sequences), strict=True):
        open_span: list[int] | None = None
        for word, label in [*zip(words, labels, strict=True), (None, 0)]:
            if open_span and not (word and label and label % 2 == 0 and (label - 1) // 2 == open_span[2]):
                if n not in taken:
                    taken[n] = bytearray(len(texts[n]))
                    for start, stop, _ in fixed[n]:
                        taken[n][start:stop] = b"\1" * (stop - start)
                _add(fixed[n], taken[n], texts[n], *open_span)
                open_span = None
            if word and label:
                open_span = [open_span[0] if open_span else word.start(), word.end(), (label - 1) // 2]
    return [sorted(spans, key=lambda s: (s[0], s[2])) for spans in fixed]


def _add(spans: list[Span], taken: bytearray, text: str, start: int, end: int, kind: int) -> None:
    """Add a span of the field, without the punctuation around it, unless it touches one that is there."""
    while start < end and text[start] in _EDGES:
        start += 1
    while start < end and text[end - 1] in _EDGES:
        end -= 1
    if start < end and taken.find(1, start, end) < 0:
        spans.append((start, end, kind))
        taken[start:end] = b"\1" * (end - start)


def personal_data(docs: DataFrame, field: TokenField | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, patterns, spans, masked.

    ``patterns`` and ``spans`` list (start, end, kind) in characters, end
    exclusive, sorted by start: what the fixed patterns find, and everything.
    ``masked`` is the text with each span replaced by its kind in angle
    brackets. Null texts count as empty.
    """
    shared = share(docs.sparkSession, field or train_field(labelled_lines()))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch.text]
            every = find_spans(texts, shared())
            yield pd.DataFrame({
                "doc_id": batch.doc_id, "masked": [mask(t, s) for t, s in zip(texts, every, strict=True)],
                "patterns": [_rows(pattern_spans(t)) if s else [] for t, s in zip(texts, every, strict=True)],
                "spans": [_rows(s) for s in every]})

    span = "array<struct<start:int,end:int,kind:string>>"
    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInPandas(run, f"doc_id long, masked string, patterns {span}, spans {span}"))


def masked_documents(docs: DataFrame, field: TokenField | None = None) -> DataFrame:
    """The rows of ``docs`` with the personal data in ``text`` replaced by its kind; null texts stay null."""
    shared = share(docs.sparkSession, field or train_field(labelled_lines()))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = find_spans([t or "" for t in batch.text], shared())
            yield batch.assign(text=[t and mask(t, s) for t, s in zip(batch.text, spans, strict=True)])

    return docs.mapInPandas(run, docs.schema)


def _rows(spans: list[Span]) -> list[dict]:
    return [{"start": s, "end": e, "kind": KINDS[k]} for s, e, k in spans]


def mask(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind; overlapping spans become one."""
    out, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            out += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text
