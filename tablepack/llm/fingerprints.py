"""Document fingerprints: the smallest hashes of a text's word shingles.

A fingerprint is a sorted array of the at most ``size`` smallest distinct
64-bit hashes. Fingerprints of the parts of a text collection merge into that
of the whole, and two of them estimate how many shingles two texts share.
All of it is column expressions; compare fingerprints of one size and one
shingle length only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIZE = 128
SHINGLE_WORDS = 5

# Hashes are spread over this many values.
_RANGE = float(1 << 64)


def fingerprint(text: Column, size: int = SIZE, words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a whole text, as array<bigint>.

    Words are runs of characters other than space and the control characters
    9-13, in lower case. A text of fewer than ``words`` words has one shingle,
    its whole word sequence; a null or wordless text has an empty fingerprint.
    """
    # Trimmed, a text begins with a word unless it holds none: then it splits into one empty string.
    found = F.split(F.lower(F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))), r"[\x20\x09-\x0D]+")
    hashes = F.transform(found, lambda word: F.xxhash64(word))
    shingles = _with(hashes, lambda w: F.when(F.get(w, 0) != F.xxhash64(F.lit("")), _shingles(w, words)))
    # Outside the lambda functions, so that these run as compiled code.
    smallest = F.slice(F.sort_array(F.array_distinct(shingles)), 1, size)
    return F.coalesce(smallest, F.array().cast("array<bigint>"))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _shingles(hashes: Column, words: int) -> Column:
    """The shingle hashes of a text with these word hashes (at least one)."""
    def shingle(w: Column, i: Column) -> Column:
        return F.xxhash64(w, *[F.get(hashes, i + j) for j in range(1, words)])

    return F.transform(F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (words - 1), F.lit(1))), shingle)


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """The fingerprint of two texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def merged(parts: DataFrame, by: list[str], column: str = "fingerprint", size: int = SIZE) -> DataFrame:
    """One fingerprint for each group of rows, of all its shingles together: columns ``by`` and ``column``.

    Each task keeps at most ``size`` hashes of a group before anything is
    shuffled, so a group may hold any number of rows. Null keys form a group.
    A null fingerprint counts as empty; a group of empty ones gets an empty one.
    """
    keys = [F.col(name).alias(f"_key{i}") for i, name in enumerate(by)]
    names = [f"_key{i}" for i in range(len(by))]
    hashes = parts.select(*keys, F.explode_outer(column).alias("_hash"))
    place = Window.partitionBy(*names).orderBy(F.asc_nulls_last("_hash"))
    # Equal hashes share a rank, and the first ``size`` ranks are the ``size`` smallest distinct hashes.
    kept = hashes.distinct().withColumn("_rank", F.row_number().over(place)).where(F.col("_rank") <= size)
    return kept.groupBy(*names).agg(F.sort_array(F.collect_list("_hash")).alias(column)).select(
        *[F.col(name).alias(to) for name, to in zip(names, by, strict=True)], column)


def n_shingles(fingerprint: Column, size: int = SIZE) -> Column:
    """How many distinct shingles there are: exact below ``size``, else judged by how close the smallest ones lie."""
    reach = (F.element_at(fingerprint, -1).cast("double") + F.lit(_RANGE / 2) + 1) / F.lit(_RANGE)
    return F.when(F.size(fingerprint) < size, F.size(fingerprint).cast("double")).otherwise((size - 1) / reach)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of all shingles of both texts that both hold, 0 to 1; two empty fingerprints are alike (1)."""
    def alike(both: Column) -> Column:
        shared = F.size(F.array_intersect(F.array_intersect(both, a), b))
        return F.coalesce(F.try_divide(shared, F.size(both)), F.lit(1.0))

    return _with(merge(a, b, size), alike)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` holds too, 0 to 1; an empty ``a`` is contained in anything."""
    shared = resemblance(a, b, size) * n_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(shared / n_shingles(a, size), F.lit(1.0)))


def written(fingerprint: Column) -> Column:
    """A fingerprint as text: 16 hex digits for each hash."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.hex(h), 16, "0")), "")
