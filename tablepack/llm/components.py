"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablepack.llm.common import staged


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """One star step over rows (a, b) with a > b.

    The large step hangs every larger neighbour of a node, the small step every
    smaller one, under the node's smallest neighbour (or itself).
    """
    if larger:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # Aggregated before the shuffle and joined back: a hub's edges never have to meet in one task.
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").withColumn("low", F.least("a", "low"))
    if larger:
        out = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = (moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
               .unionByName(moved.select("a", F.col("low").alias("b"))))
    return out.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge: rows (id, root), root being the smallest id.

    ``edges`` has two bigint columns a and b, in any order, repeats and loops
    allowed. Alternates the large-star and small-star steps until nothing
    moves; each round is written to the shared folder, and no edge or component
    ever reaches the driver. An edgeless input gives an empty table.
    """
    now = staged(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .where("a > b").distinct(), "edges")
    seen = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen:
            break
        seen = mark
        now = staged(_star(_star(now, True), False), "edges")
    return now.select(F.col("a").alias("id"), F.col("b").alias("root")).unionByName(
        now.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct())
