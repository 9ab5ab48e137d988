"""Encoding whole texts into the pieces of a SentencePiece vocabulary, and back.

A text is cut into the pieces with the greatest total score. Giant texts are
worked on in chunks, in parallel: each chunk yields a matrix of the best scores
from every way a piece can reach into it to every way one can reach out of it.
These matrices combine associatively (sums along a path, the maximum over
paths), which gives the best state at every chunk border; then each chunk finds
its own pieces, independently of the others.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablepack.llm.common import bound_batches, in_slices, share

CHUNK_CHARS = 32_768
# Characters that a task cuts into pieces at a time.
SLICE_CHARS = 500_000
# Distinct words whose pieces a task keeps at hand.
KNOWN_WORDS = 100_000
# No piece goes on from another character to a space, so the best cut of a text is that of its words.
_UNIT = r" *[^ {0}]+| +{1}"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BREAK = re.compile(r"(?<=[^ ]) ")


class Vocabulary:
    """Pieces with their ids and scores; a space stands for the vocabulary's space mark.

    A vocabulary of merges has ranks instead of scores. A piece of rank r then
    scores -log(r + 2), as frequencies fall by Zipf's law. Characters without a
    piece are spelled in bytes.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = source.vocab_size()
        names = [source.id_to_piece(i) for i in range(size)]
        self.bytes = {int(names[i][3:5], 16): i for i in range(size) if source.is_byte(i)}
        plain = [i for i in range(size)
                 if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i) or source.is_unused(i))]
        scores = [source.get_score(i) for i in plain]
        if all(float(s).is_integer() for s in scores):
            scores = [-math.log(2 - s) for s in scores]
        self.pieces = {names[i].replace("▁", " "): (i, s) for i, s in zip(plain, scores, strict=True)}
        self.texts = {i: p.encode() for p, (i, _) in self.pieces.items()} | {i: bytes([b]) for b, i in self.bytes.items()}
        self.longest = max(map(len, self.pieces))
        # Every beginning of a piece is a key, too, so that a search can end early.
        self.starts = {p[:n]: None for p in self.pieces for n in range(1, len(p))} | self.pieces
        self.scores, self.lengths = np.zeros(size), np.zeros(size, np.int64)
        for piece, (i, score) in self.pieces.items():
            self.scores[i], self.lengths[i] = score, len(piece)
        self.hashed = [self._by_hash(n) for n in range(1, self.longest + 1)]
        self.byte_score = min(scores) - 10
        self.scores[list(self.bytes.values())] = self.byte_score
        # Nor, in most vocabularies, does any piece hold a line feed.
        self.unit = re.compile(_UNIT.format(*(("", "") if any("\n" in p for p in self.pieces) else ("\n", "|\n"))))
        self.known: dict[str, bytes] = {}

    def _by_hash(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Sorted hashes of all n-character beginnings of pieces, and the piece's id where one is whole, else -1."""
        some = [(p, v[0] if v else -1) for p, v in self.starts.items() if len(p) == n]
        hashes = np.zeros(len(some), np.uint64)
        for column in np.array([p for p, _ in some]).view(np.uint32).reshape(len(some), n).T:
            hashes = hashes * _BASE + column.astype(np.uint64)
        order = np.argsort(hashes)
        return hashes[order], np.array([i for _, i in some], np.int32)[order]

    def paths(self, text: str, start: int, stop: int) -> tuple[list[float], list[int]]:
        """Best scores of reaching each position from ``start`` by pieces that begin before ``stop``, and the piece's length."""
        score, length = [-math.inf] * (len(text) + 1), [0] * (len(text) + 1)
        score[start] = 0.0
        starts, limit = self.starts, len(text) + 1
        for i in range(start, stop):
            here = score[i]
            if here == -math.inf:
                continue
            if text[i] not in self.pieces:
                spelled = here + self.byte_score * len(text[i].encode())
                if spelled > score[i + 1]:
                    score[i + 1], length[i + 1] = spelled, 1
            for end in range(i + 1, limit):
                part = text[i:end]
                if part not in starts:
                    break
                piece = starts[part]
                if piece and here + piece[1] > score[end]:
                    score[end], length[end] = here + piece[1], end - i
        return score, length

    def walk(self, text: str, length: list[int], start: int, end: int) -> list[int]:
        """The pieces' ids on the best path between two positions."""
        out: list[list[int]] = []
        while end > start:
            piece = text[end - length[end]:end]
            found = self.pieces.get(piece)
            out.append([found[0]] if found else [self.bytes[b] for b in piece.encode()])
            end -= length[end]
        return [i for ids in reversed(out) for i in ids]

    def units(self, texts: list[str]) -> list[list[bytes]]:
        """The ids of the best pieces, as bytes of int32, of each word of each text; a word takes the spaces before it."""
        units = [self.unit.findall(t) for t in texts]
        new = {u for one in units for u in one if u not in self.known}
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known.clear()
            new = {u for one in units for u in one}
        in_order = sorted(new, key=len)
        short = bisect_right(in_order, 4 * self.longest, key=len)
        for at in range(0, short, 8192):
            self._learn(in_order[at:min(at + 8192, short)])
        for unit in in_order[short:]:
            self._learn_alone(unit)
        return [[self.known[u] for u in one] for one in units]

    def _learn_alone(self, unit: str) -> None:
        self.known[unit] = np.array(self.walk(unit, self.paths(unit, 0, len(unit))[1], 0, len(unit)), np.int32).tobytes()

    def _learn(self, units: list[str]) -> None:
        """Find the best pieces of many words at once, and keep them in ``known``.

        Does for all words what ``paths`` and ``walk`` do for one. Pieces are
        looked up by a hash of their characters, longer and longer ones only
        where a piece goes on.
        """
        sizes = np.array([len(u) for u in units])
        width = int(sizes[-1])
        codes = np.array(units).view(np.uint32).reshape(len(units), width).astype(np.uint64)
        row, at = np.nonzero(np.arange(width) < sizes[:, None])
        hashes, found = np.zeros(len(row), np.uint64), []
        for n, (keys, ids) in enumerate(self.hashed, 1):
            fits = at + n <= sizes[row]
            row, at = row[fits], at[fits]
            hashes = hashes[fits] * _BASE + codes[row, at + n - 1]
            place = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
            fits = keys[place] == hashes
            row, at, hashes, place = row[fits], at[fits], hashes[fits], place[fits]
            whole = ids[place] >= 0
            found.append((row[whole], at[whole] + n, np.full(whole.sum(), n), ids[place[whole]]))
        row, end, length, name = map(np.concatenate, zip(*found, strict=True))
        # By end, longer pieces first, as of equally good cuts the one with the longer last piece counts.
        order = np.argsort((end * 32 - length).astype(np.int16), kind="stable")
        row, end, length, name = row[order], end[order], length[order], name[order]
        groups = np.flatnonzero(np.diff(end * 32 - length, prepend=-99))
        score, last = np.full((width + 1, len(units)), -np.inf), np.full((width + 1, len(units)), -1, np.int32)
        score[0] = 0
        for a, b in zip(groups, np.append(groups[1:], len(end)), strict=True):
            r, e = row[a:b], end[a]
            total = score[e - length[a], r] + self.scores[name[a:b]]
            better = total > score[e, r]
            score[e, r[better]], last[e, r[better]] = total[better], name[a:b][better]
        every = np.arange(len(units))
        whole = np.isfinite(score[sizes, every])
        left, steps = np.where(whole, sizes, 0), []
        while left.any():
            steps.append(np.where(left > 0, last[left, every], -1))
            left = left - np.where(left > 0, self.lengths[steps[-1]], 0)
        pieces = np.array(steps[::-1], np.int32).reshape(len(steps), len(units)).T
        held = pieces >= 0
        flat, ends = pieces[held].tobytes(), (4 * np.cumsum(held.sum(axis=1))).tolist()
        begin = 0
        for unit, stop in zip(units, ends, strict=True):
            self.known[unit] = flat[begin:stop]
            begin = stop
        for i in np.flatnonzero(~whole):  # words with a character to be spelled in bytes
            self._learn_alone(units[i])

    def breaks(self, text: str, size: int) -> tuple[int, int] | None:
        """The first and last place in a chunk where every cut has a piece end, whatever reaches into it."""
        first = _BREAK.search(text, self.longest, size)
        if not first:
            return None
        last = size
        while not (text[last - 1] != " " and text[last:last + 1] == " "):
            last -= 1
        return first.start(), last

    def transfer(self, text: str, size: int) -> np.ndarray:
        """Best score from each entry to each exit of a chunk of ``size`` characters.

        Entry s: a piece from before covers the first s characters. Exit e: the
        last piece covers e characters beyond the chunk, of which ``text`` holds
        enough.
        """
        out = np.full((self.longest, self.longest), -math.inf)
        ends = range(size, min(size + self.longest, len(text) + 1))
        places = self.breaks(text, size)
        if places:
            first, last = places
            middle = self.scores[self.encode_all([text[first:last]])[0]].sum()
            tail, _ = self.paths(text[last:], 0, size - last)
            for s in range(self.longest):
                head = self.paths(text[s:first], 0, first - s)[0][-1]
                out[s, :len(ends)] = [head + middle + tail[e - last] for e in ends]
        else:
            for s in range(min(self.longest, size + 1)):
                score, _ = self.paths(text, s, size)
                out[s, :len(ends)] = [score[e] for e in ends]
        return out

    def encode(self, text: str, size: int, enter: int = 0, leave: int = 0) -> np.ndarray:
        """Ids of the pieces that begin in a chunk, given how far pieces reach into and out of it."""
        if not enter and not leave:
            return self.encode_all([text[:size]])[0]
        places = self.breaks(text, size)
        if not places:
            return np.array(self.walk(text, self.paths(text, enter, size)[1], enter, size + leave), np.int32)
        first, last = places
        rest = text[last:]
        head = self.encode(text[enter:first], first - enter)
        tail = self.walk(rest, self.paths(rest, 0, size - last)[1], 0, size - last + leave)
        return np.concatenate((head, self.encode(text[first:last], last - first), np.array(tail, np.int32)))

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of the pieces of many whole texts."""
        return [np.frombuffer(b"".join(words), np.int32) for words in self.units(texts)]

    def spelling(self) -> list[bytes]:
        """What each id spells; nothing for control pieces."""
        return [self.texts.get(i, b"") for i in range(len(self.scores))]


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The transfer matrix of two neighbouring stretches of text from those of each (associative)."""
    return (a[:, :, None] + b[None]).max(axis=1)


def border_states(matrices: list[np.ndarray]) -> list[int]:
    """How far a piece reaches over each border on the best path, text ends included."""
    ahead = [np.where(np.arange(len(matrices[0])) == 0, 0.0, -np.inf)[None]]
    reduce(lambda done, m: ahead.append(combine(done, m)) or ahead[-1], matrices, ahead[0])
    states = [0]
    for before, matrix in zip(ahead[-2::-1], reversed(matrices), strict=True):
        states.append(int((before[0] + matrix[:, states[-1]]).argmax()))
    return states[::-1]


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                 chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Rows doc_id, key, chunks, chunk, n_pieces, pieces: the ids of all pieces of every text, in chunks of long texts.

    A text's pieces are those of its chunks in order; ``key`` is a hash of the
    whole text and ``chunks`` their number. As is usual, a text is read with one
    space before it. Null and empty texts have one row without pieces. A row
    that comes twice is encoded twice. ``model_file`` is read once
    and sent to the tasks.
    """
    bound_batches(docs.sparkSession)
    with open(model_file, "rb") as file:
        model = file.read()
    vocabulary = share(docs.sparkSession, model, Vocabulary)
    longest = Vocabulary(model).longest
    text = F.when(F.length(text_col) > 0, F.concat(F.lit(" "), text_col)).otherwise("")
    rows = (docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))
            .withColumn("key", F.xxhash64("text"))
            .withColumn("chunks", F.greatest(F.lit(1), F.ceil(F.length("text") / chunk_chars)).cast("int")))
    # Each chunk brings as much of the next one as a piece can reach into.
    giants = (rows.where("chunks > 1").withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
              .select("doc_id", "key", "chunks", "chunk", F.substring("text", F.col("chunk") * chunk_chars + 1,
                                                               F.lit(chunk_chars + longest - 1)).alias("text"))
              .repartition("doc_id", "key", "chunk"))

    def transfer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            matrices = [vocabulary().transfer(t, min(len(t), chunk_chars)).ravel() for t in batch.text]
            yield batch[["doc_id", "key", "chunk"]].assign(matrix=matrices)

    def borders(one: pd.DataFrame) -> pd.DataFrame:
        one = one.sort_values("chunk")
        states = border_states([m.reshape(longest, longest) for m in one.matrix])
        return one[["doc_id", "key", "chunk"]].assign(enter=states[:-1], leave=states[1:])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary()
        for batch in batches:
            enter, leave = (batch.column(c).to_numpy() for c in ("enter", "leave"))
            for first, part in in_slices(batch.column("text").to_pylist(), SLICE_CHARS):
                reach = enter[first:first + len(part)] + leave[first:first + len(part)]
                words = known.units(["" if r else t[:chunk_chars] for t, r in zip(part, reach, strict=True)])
                for i in np.flatnonzero(reach):
                    size = min(len(part[i]), chunk_chars)
                    words[i] = [known.encode(part[i], size, int(enter[first + i]), int(leave[first + i])).tobytes()]
                counts = np.array([sum(map(len, one)) // 4 for one in words])
                pieces = np.frombuffer(b"".join(chain.from_iterable(words)), np.int32)
                lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), pieces)
                same = [batch.column(c).slice(first, len(part)) for c in ("doc_id", "key", "chunks", "chunk")]
                yield pa.RecordBatch.from_arrays([*same, pa.array(counts), lists], names)

    names = ["doc_id", "key", "chunks", "chunk", "n_pieces", "pieces"]
    keys = "doc_id long, key long, chunk int"
    states = (giants.dropDuplicates(["doc_id", "key", "chunk"]).mapInPandas(transfer, f"{keys}, matrix array<double>")
              .groupBy("doc_id", "key").applyInPandas(borders, f"{keys}, enter int, leave int"))
    short = rows.where("chunks = 1").select("doc_id", "key", "chunks", F.lit(0).alias("chunk"), "text",
                                            F.lit(0).alias("enter"), F.lit(0).alias("leave"))
    g, s = giants.alias("g"), states.alias("s")
    same = F.col("g.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.col("g.key") == F.col("s.key"))
    long = g.join(s, same & (F.col("g.chunk") == F.col("s.chunk"))).select("g.*", "enter", "leave")
    return (short.unionByName(long)
            .mapInArrow(encode, "doc_id long, key long, chunks int, chunk int, n_pieces long, pieces array<int>"))


def _spelling(encoded: DataFrame, model_file: str):
    """What each id of the vocabulary spells, sent to the tasks."""
    bound_batches(encoded.sparkSession)
    with open(model_file, "rb") as file:
        return share(encoded.sparkSession, Vocabulary(file.read()).spelling())


def _spelled(batch: pa.RecordBatch, spelling: list[bytes]) -> Iterator[bytes]:
    """The bytes that each row's pieces spell."""
    lists = batch.column("pieces")
    ids, ends = lists.values.to_numpy(), lists.offsets.to_numpy().tolist()
    for start, end in zip(ends, ends[1:]):
        yield b"".join(map(spelling.__getitem__, ids[start:end].tolist()))


def _with_text(encoded: DataFrame, spelling) -> DataFrame:
    """``encoded`` with the text that each row's pieces spell in place of the pieces."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([t.decode("utf-8", "replace") for t in _spelled(batch, spelling())], pa.string())
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), texts], [*kept, "text"])

    kept = [c for c in encoded.columns if c != "pieces"]
    return encoded.mapInArrow(decode, encoded.select(kept).withColumn("text", F.lit("")).schema)


def _joined(encoded: DataFrame, spelling) -> DataFrame:
    """Rows doc_id, key, copies, text: each long text once, put together from its chunks."""
    parts = _with_text(encoded.where("chunks > 1").select("doc_id", "key", "chunk", "pieces"), spelling)
    text = F.array_join(F.transform(F.sort_array(F.collect_set(F.struct("chunk", "text"))), lambda p: p["text"]), "")
    return parts.groupBy("doc_id", "key").agg(F.count_if(F.col("chunk") == 0).cast("int").alias("copies"), text.alias("text"))


def decode_texts(encoded: DataFrame, model_file: str) -> DataFrame:
    """Rows doc_id, text from the rows of :func:`encode_texts`, exactly as they were; null texts come back empty.

    A text comes back as often as it was encoded. ``encoded`` is read twice, so it had better come from files.
    """
    spelling = _spelling(encoded, model_file)
    short = _with_text(encoded.where("chunks = 1").select("doc_id", "pieces"), spelling)
    long = _joined(encoded, spelling).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return short.select("doc_id", "text").unionByName(long.select("doc_id", "text")).select(
        "doc_id", F.substring("text", 2, 2_147_483_647).alias("text"))


def round_trips(encoded: DataFrame, model_file: str) -> DataFrame:
    """The rows of :func:`encode_texts` with a column exact: whether the pieces give the row's whole text back.

    Texts are compared by their 64-bit hash, so only long ones have to be put
    together. ``encoded`` is read several times, so it had better come from files.
    """
    spelling = _spelling(encoded, model_file)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        for batch in batches:
            # The same hash, with the same seed, as the column function's that made the key.
            hashes = np.array([xxh64_intdigest(t, 42) for t in _spelled(batch, spelling())], np.uint64).view(np.int64)
            exact = pa.array(hashes == batch.column("key").to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns, exact], [*batch.schema.names, "exact"])

    short = encoded.where("chunks = 1").mapInArrow(check, encoded.withColumn("exact", F.lit(True)).schema)
    back = _joined(encoded, spelling).select("doc_id", "key", (F.xxhash64("text") == F.col("key")).alias("exact")).alias("b")
    long = encoded.where("chunks > 1").alias("e").join(
        back, F.col("e.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.col("e.key") == F.col("b.key")))
    return short.unionByName(long.select("e.*", "exact"))
