"""Reading the parquet tables an export estate consists of."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Tables that stored payload SQL may name.
PAYLOAD_TABLES = ("user_day", "usage_detail", "area_dim")
# The columns by which payloads pick a period's rows of the large tables.
PERIOD_COLUMNS = {"user_day": ["stat_date"], "usage_detail": ["stat_month", "stat_date"]}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a folder of ``{name}.parquet`` tables."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def register_tables(spark: SparkSession, root: str, names: Iterable[str] = PAYLOAD_TABLES) -> None:
    """Expose tables as temporary views so stored payload SQL can name them."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)


def register_by_period(spark: SparkSession, root: str, folder: str) -> None:
    """Expose the large payload tables as copies under ``folder`` that are parted by period.

    A payload then reads its own period's files only, so many periods together
    read a table about once. A table that has rows without a period stays as it
    is: folders cannot tell an empty text from NULL.
    """
    for name, columns in PERIOD_COLUMNS.items():
        table = read_table(spark, root, name)
        missing = [F.coalesce(F.col(c), F.lit("")) == "" for c in columns]
        if table.where(reduce(Column.__or__, missing)).isEmpty():
            # Rebalancing splits a period that holds very many rows and joins small ones.
            table.hint("rebalance", *columns).write.partitionBy(*columns).parquet(f"{folder}/{name}")
            copy = spark.read.schema(table.schema).parquet(f"{folder}/{name}")
            copy.select(*table.columns).createOrReplaceTempView(name)
