"""Joins with small planning tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Planning tables (per partition, per bucket, per group) up to this many rows
# are broadcast; larger ones are joined by a shuffle.
BROADCAST_MAX_ROWS = 2_000_000


def join_small(big: DataFrame, small: DataFrame, on: str | Sequence[str], how: str = "inner",
               rows: int | None = None, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``small`` to ``big``, broadcasting it only within a checked size.

    ``rows`` is the known row count (or bound) of ``small``; without it the
    rows are counted. Above ``max_rows`` Spark plans the join itself.
    """
    n = rows if rows is not None else small.count()
    return big.join(F.broadcast(small) if n <= max_rows else small, on, how)
