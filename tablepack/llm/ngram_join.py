"""Groups of documents whose word n-gram sets have a high Jaccard similarity.

The links are found by T-occurrence search with the DivideSkip method: for a
document with inverted lists of its shingles, a linked document must occur on
at least T of them; the short lists are merged and counted, and only documents
frequent enough there are looked up in the few long lists by binary search.

An index over the whole corpus would not fit one task, so documents are first
parted so that no link crosses parts. Linked sets differ in at most H shingles.
Shingles are dealt by hash into more than H bins; some bins of two linked
documents are then equal, and documents sharing an equal bin go to one part.
Shingles that very many documents share (licence lines, boilerplate) are left
out of the bins, which loses no link: removing the same shingles from both
sides never adds a difference. Documents that would have too many empty bins
also deal out all their shingles, and as a last resort meet by size alone.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablepack.llm.common import bound_batches, mix64, staged
from tablepack.llm.components import components
from tablepack.llm.shingles import shingle_sets
from tablepack.operators.joins import join_small

# A shingle found this often among this many consecutive documents counts as common.
COMMON_IN, COMMON_OF = 8, 4000
# Most shingles of one part that are indexed together; larger parts are searched block against block.
BLOCK_SHINGLES = 1_000_000
# Shingles whose documents' signatures are sorted by one task.
SORTED_SHINGLES = 4_000_000


@lru_cache(maxsize=64)
def _classes(num: int, den: int, top: int) -> tuple[list[int], list[tuple[int, int]]]:
    """Size classes up to a set size: their lower bounds, and each one's number of bins and of spare bins.

    Linked sets lie in the same or in neighbouring classes. A smaller set of
    size m differs from a linked one in at most m * (den - num) / num shingles.
    """
    bounds, bins = [1], []
    while bounds[-1] <= top:
        low = bounds[-1]
        bounds.append(low * den // num + 1)
        most = (bounds[-1] - 1) * (den - num) // num
        spare = 0
        for _ in range(6):
            empty = (most + 1 + spare) * math.exp(-low / (most + 1 + spare))
            spare = math.ceil(empty + 2.6 * math.sqrt(empty)) if most else 0
        bins.append((most + 1 + spare, spare))
    return bounds, bins


def _signatures(hashes: np.ndarray, common: np.ndarray, num: int, den: int) -> np.ndarray:
    """Values of which two linked documents share at least one."""
    bounds, bins = _classes(num, den, 1 << (len(hashes) * 2).bit_length())
    own = bisect_right(bounds, len(hashes)) - 1
    at = np.minimum(np.searchsorted(common, hashes), max(0, len(common) - 1))
    rare = hashes[common[at] != hashes] if len(common) else hashes
    out = []
    for level in range(max(0, own - 1), own + 1):
        n, spare = bins[level]
        for variant, kept in enumerate((rare, hashes)):
            held, sums = kept % np.uint64(n), np.zeros(n, np.uint64)
            np.add.at(sums, held, mix64(kept + np.uint64(level)))
            full = np.flatnonzero(np.bincount(held, minlength=n))
            out.append(mix64(sums[full] + full.astype(np.uint64) * np.uint64(4096) + np.uint64(2 * level + variant)))
            if n - len(full) <= spare:
                break
        else:
            out.append(mix64(np.array([level], np.uint64)))
    return np.concatenate(out).view(np.int64)


def _linked(shared, sizes, size: int, num: int, den: int):
    """Whether overlaps reach the similarity, in whole numbers."""
    return den * shared >= num * (sizes + size - shared)


class _Index:
    """Inverted lists over some documents' shingle sets."""

    def __init__(self, sets: list[np.ndarray], members: np.ndarray):
        self.members = members
        self.sizes = np.array([len(sets[m]) for m in members])
        tokens = np.concatenate([sets[m] for m in members])
        order = np.argsort(tokens, kind="stable")
        self.docs = np.repeat(np.arange(len(members)), self.sizes)[order]
        self.tokens, first = np.unique(tokens[order], return_index=True)
        self.first = np.append(first, len(tokens))

    def search(self, query: np.ndarray, num: int, den: int) -> np.ndarray:
        """Positions of all indexed documents linked with ``query`` (DivideSkip)."""
        at = np.minimum(np.searchsorted(self.tokens, query), len(self.tokens) - 1)
        at = at[self.tokens[at] == query]
        need = -(-num * len(query) // den)
        if len(at) < need:
            return at[:0]
        begin, length = self.first[at], self.first[at + 1] - self.first[at]
        order = np.argsort(length, kind="stable")
        begin, length = begin[order], length[order]
        # More long lists are set apart the longer they are; at least one short list must stay decisive.
        n_long = min(need - 1, int(need / (0.01 * math.log2(length[-1] + 1) + 1)))
        short = len(at) - n_long
        offsets = np.cumsum(length[:short]) - length[:short]
        merged = self.docs[np.arange(length[:short].sum()) + np.repeat(begin[:short] - offsets, length[:short])]
        found, shared = np.unique(merged, return_counts=True)
        keep = shared >= need - n_long
        found, shared = found[keep], shared[keep]
        for i in range(short, len(at)):
            if not len(found):
                break
            docs = self.docs[begin[i]:begin[i] + length[i]]
            shared = shared + (docs[np.minimum(np.searchsorted(docs, found), len(docs) - 1)] == found)
            keep = shared >= need - (len(at) - 1 - i)
            found, shared = found[keep], shared[keep]
        return found[_linked(shared, self.sizes[found], len(query), num, den)]


def link_sets(ids: np.ndarray, sets: list[np.ndarray], num: int, den: int) -> Iterator[tuple[int, int]]:
    """Links (id, id) that join each group of linked sets, one fewer than its members.

    Each document found is searched for in turn, but only among documents not
    found yet, so a group of near copies costs about one pass over its lists.
    """
    left = np.ones(len(ids), bool)
    index = _Index(sets, np.arange(len(ids)))
    live = len(ids)
    for seed in range(len(ids)):
        if not left[seed]:
            continue
        left[seed] = False
        live -= 1
        stack = [seed]
        while stack and live:
            if live < len(index.members) // 2:
                index = _Index(sets, np.flatnonzero(left))
            found = index.members[index.search(sets[stack.pop()], num, den)]
            found = found[left[found]]
            left[found] = False
            live -= len(found)
            stack.extend(found)
            for doc in found:
                yield int(ids[seed]), int(ids[doc])


def _set_value(hashes: np.ndarray) -> int | None:
    """One number for a whole shingle set; none for an empty one."""
    return int(mix64(hashes).sum(dtype=np.uint64).view(np.int64)) if len(hashes) else None


def _common(sets: list[np.ndarray]) -> pd.DataFrame:
    """The shingles that occur in at least COMMON_IN of the sets, with their counts."""
    tokens, counts = np.unique(np.concatenate(sets or [np.empty(0, np.uint64)]), return_counts=True)
    often = counts >= COMMON_IN
    return pd.DataFrame({"doc_id": pd.array([None] * int(often.sum()), "Int64"), "n_shingles": counts[often],
                         "value": tokens[often].view(np.int64), "common": True})


def ngram_groups(docs: DataFrame, k: int = 5, similarity: tuple[int, int] = (4, 5),
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Two documents link when their sets of distinct k-word shingles have a
    Jaccard similarity of at least ``similarity`` (numerator, denominator);
    component_id is the smallest id reachable by links. A text with fewer than
    k words counts as one shingle. Null, empty and wordless texts have none and
    link with nothing. Rows repeating an id are kept; other columns are
    ignored. An empty table gives an empty result.
    """
    num, den = similarity
    bound_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def prints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, load = [], 0
        for batch in batches:
            sizes, values = [], []
            for hashes in shingle_sets(batch.text, k):
                sizes.append(len(hashes))
                values.append(_set_value(hashes))
                held.append(hashes)
                load += len(hashes)
                if len(held) == COMMON_OF or load > 4 * BLOCK_SHINGLES:
                    yield _common(held)
                    held, load = [], 0
            yield pd.DataFrame({"doc_id": batch.doc_id.astype("Int64"), "n_shingles": sizes,
                                "value": pd.array(values, "Int64"), "common": False})
        yield _common(held)

    read = staged(rows.mapInPandas(prints, "doc_id long, n_shingles long, value long, common boolean"), "prints")
    sets = read.where("not common").select("doc_id", "n_shingles", "value")
    # Bounded whatever the corpus size: few shingles can be this frequent, and 2^18 of them are kept.
    # Which ones are kept decides how documents are parted, never which links are found.
    common = (read.where("common").groupBy("value").agg(F.sum("n_shingles").alias("n"))
              .orderBy(F.desc("n"), "value").limit(1 << 18).select("value").toPandas().value.to_numpy(np.int64))
    shared = docs.sparkSession.sparkContext.broadcast(np.sort(common.view(np.uint64)))

    def signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values, out = [], []
            for hashes in shingle_sets(batch.text, k):
                values.append(_set_value(hashes))
                out.append(_signatures(hashes, shared.value, num, den) if len(hashes) else None)
            yield pd.DataFrame({"doc_id": batch.doc_id.astype("Int64"), "value": pd.array(values, "Int64"),
                                "signatures": out})

    # Documents with equal sets are one from here on. Which ones are later copies is known from the small table of sets,
    # so the signatures, together as large as the texts, are shuffled once and never stored.
    known = sets.where("value is not null and doc_id is not null")
    classes = staged(known.groupBy("value").agg(F.min("doc_id").alias("doc_id")), "classes")
    later = staged(known.join(classes.withColumnRenamed("doc_id", "first"), "value").where("doc_id > first")
                   .select("doc_id", "value").distinct(), "later")
    # Enough parts to sort each one in memory; a document has fewer signatures than twice its shingles.
    n_shingles = known.agg(F.sum("n_shingles")).first()[0] or 0
    n_parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_shingles // SORTED_SHINGLES)
    signed = rows.mapInPandas(signatures, "doc_id long, value long, signatures array<long>").where(
        "value is not null and doc_id is not null")
    met = (join_small(signed, later, ["doc_id", "value"], "left_anti")
           .select("doc_id", F.explode("signatures").alias("signature")).repartition(n_parts, "signature")
           .withColumn("other", F.min("doc_id").over(Window.partitionBy("signature").orderBy("doc_id")))
           .where("other < doc_id").select(F.col("doc_id").alias("a"), F.col("other").alias("b")))
    parts = components(met).withColumnRenamed("id", "doc_id")

    # A part is cut into blocks by its number of shingles; each pair of its blocks is searched in one cell.
    sized = parts.join(sets.groupBy("doc_id").agg(F.max("n_shingles").alias("n")), "doc_id")
    blocks = sized.groupBy("root").agg(F.sum("n").alias("load"))
    total = blocks.agg(F.sum("load")).first()[0] or 0
    plan = staged(parts.join(blocks, "root").select(
        "doc_id", F.pmod(F.xxhash64("root"), F.lit(1 + total // (BLOCK_SHINGLES // 4))).alias("bin"),
        F.ceil(F.col("load") / BLOCK_SHINGLES).cast("int").alias("blocks")), "parts")

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="text").assign(hashes=[h.view(np.int64) for h in shingle_sets(batch.text, k)])

    def search(cell: pd.DataFrame) -> pd.DataFrame:
        found = link_sets(cell.doc_id.to_numpy(), [h.view(np.uint64) for h in cell.hashes], num, den)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    own = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("blocks"))
    links = (join_small(rows, plan, "doc_id").select("doc_id", "text", "bin", "blocks")
             .mapInPandas(hashed, "doc_id long, bin long, blocks int, hashes array<long>")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .groupBy("bin", F.least(own, "other").alias("i"), F.greatest(own, "other").alias("j"))
             .applyInPandas(search, "a long, b long"))
    roots = components(links).withColumnRenamed("id", "first")
    groups = (classes.select("value", F.col("doc_id").alias("first")).join(roots, "first", "left")
              .select("value", F.coalesce("root", "first").alias("component_id")))
    return (sets.join(groups, "value", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def without_copies(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each linked group, the one with the smallest id.

    Options are those of :func:`ngram_groups`. Rows without an id all stay.
    """
    id_col = options.get("id_col", "doc_id")
    later = staged(ngram_groups(docs, **options).where("component_id < doc_id")
                   .select(F.col("doc_id").alias(id_col)).distinct(), "copies")
    return join_small(docs, later, id_col, "left_anti")
