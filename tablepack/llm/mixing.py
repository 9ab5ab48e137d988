"""Mixing document sources to target weights.

Every source gets a share of the mix by its weight, but no more than a maximum
number of passes over its documents; what a capped source cannot take goes to
the others by weight, as water fills vessels of different heights. Documents
are then taken in whole passes, and the last, partial pass takes them in a
seeded random order until the target is met.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablepack.llm.common import staged

# Slices of a source's random order; only the slice in which its last pass ends is summed row by row.
SLICES = 4096


def word_count(text):
    """Number of words (runs other than space and the control characters 9-13) of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, epochs: float) -> DataFrame:
    """Rows (source, source_size, target) for a table (source, source_size) with one row per source.

    Sources are ordered by name, null last, and take ``weights`` in turn.
    Sources that reach their cap are those with the lowest cap per weight; the
    water level is the highest that any order of filling would give.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(by_name) - 1) % len(weights) + 1)
    capped = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(epochs)))
    everything = Window.partitionBy()
    before = (Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
              .rowsBetween(Window.unboundedPreceding, -1))
    from_here = (Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
                 .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = capped.withColumn("level", left / F.sum("weight").over(from_here))
    return level.select("source", "source_size",
                        F.least("cap", F.col("weight") * F.max("level").over(everything)).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, epochs: float = 2.0,
                seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """How much of each document a mix of sources takes: doc_id, size, source, source_size, target, taken.

    ``size`` is the document's number of words and ``taken`` how many of them
    the mix holds, repeated passes counted. A source's taken words add up to its
    target, rounded; so at most one document per source is taken in part in its
    last pass. Null texts have size 0; documents without a source form a source
    of their own. Reruns with one ``seed`` agree. Rows repeating an id are
    taken each on its own. An empty table gives an empty result.
    """
    order = F.xxhash64(F.col("doc_id"), F.lit(seed))
    sized = staged(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                               word_count(F.col(text_col)).alias("size"))
                   .withColumn("slice", F.pmod(F.shiftright(order, 20), F.lit(SLICES)).cast("int")), "sizes")
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")),
                             weights, share, epochs)
    # Whole passes over the source, and the words its last pass still takes.
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("passes", passes).withColumn(
        "rest", F.round(F.col("target")).cast("long") - F.col("passes") * F.col("source_size"))
    named = [F.coalesce(F.col("source"), F.lit("")), F.col("source").isNull()]
    so_far = Window.partitionBy(*named).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("earlier", F.coalesce(F.sum("slice_size").over(so_far), F.lit(0)))

    t, s = targets.alias("t"), slices.alias("s")
    plan = s.join(t, F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        "s.source", "slice", "source_size", "target", "passes", (F.col("rest") - F.col("earlier")).alias("rest"))
    within = (Window.partitionBy(*named, "slice").orderBy(order, "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    d = sized.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0))).alias("d")
    p = plan.alias("p")
    last = F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("before")))
    return (d.join(p, F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.slice") == F.col("p.slice")))
            .select("doc_id", "size", "d.source", "source_size", "target",
                    (F.col("size") * F.col("passes") + last).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``: each as often as it is taken, rounded to whole texts.

    Options are those of :func:`mix_sources`. A document without words is left
    out. Rows without an id go by a hash of their text. Rows that share an id
    are taken each on its own.
    """
    id_col, text_col = options.pop("id_col", "doc_id"), options.get("text_col", "text")
    known = docs.withColumn("_id", F.coalesce(F.col(id_col).cast("long"), F.xxhash64(text_col)))
    one = F.struct("doc_id", F.round(F.try_divide("taken", "size")).cast("int").alias("copies"))
    taken = mix_sources(known, id_col="_id", **options).select(one.alias("one")).groupBy(F.col("one.doc_id").alias("_id")).agg(
        F.sort_array(F.collect_list("one.copies"), asc=False).alias("_copies"))
    # Nearly always the only one; rows that share an id are told apart by their order.
    place = F.row_number().over(Window.partitionBy("_id").orderBy(F.xxhash64(text_col)))
    copies = F.coalesce(F.get("_copies", F.col("_place") - 1), F.lit(0))
    return (known.withColumn("_place", place).join(taken, "_id").withColumn("_copies", copies).where("_copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns))
