"""Upserting micro-batch results into a partitioned parquet table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablepack.session import shared_dir
from tablepack.sources.fs import HadoopFS

# Folders of a table: their number stays the same however many values the partition column has.
GROUP, GROUPS = "_group", 16


def upsert(spark: SparkSession, table_path: str, changed: DataFrame, keys: Sequence[str], partition_col: str,
           schema: T.StructType) -> None:
    """Replace the rows of ``changed``'s keys in the table at ``table_path``.

    The values of ``partition_col`` are dealt into GROUPS folders, and only the
    folders that ``changed`` touches are rewritten. Rows are never removed: a row that no longer counts says so
    in a column. Re-running a batch gives the same table, so a micro-batch
    retried after a failure does no harm.
    """
    # Worked out once, though read several times; a reliable checkpoint in the session's checkpoint folder also fixes
    # the merged rows, since the table is read and rewritten in the same batch.
    shared_dir(spark)
    group = F.pmod(F.xxhash64(partition_col), F.lit(GROUPS)).cast("int").alias(GROUP)
    cols = [f.name for f in schema.fields]
    changed = changed.select(*cols, group).checkpoint(eager=True)
    merged = changed
    if HadoopFS(spark).exists(table_path):
        touched = [r[0] for r in changed.select(GROUP).distinct().collect()]
        current = spark.read.schema(T.StructType([*schema.fields, T.StructField(GROUP, T.IntegerType())])).parquet(table_path)
        kept = current.where(F.col(GROUP).isin(touched)).join(changed.select(*keys), list(keys), "left_anti")
        merged = kept.select(*cols, GROUP).unionByName(changed).checkpoint(eager=True)
    (merged.hint("rebalance", GROUP).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(GROUP).parquet(table_path))
