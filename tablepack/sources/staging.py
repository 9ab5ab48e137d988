"""Staging intermediate rows as a bucketed table in the shared folder.

A staged table fixes a set of rows once (later passes read exactly the same
rows, also when tasks are re-run on other executors) and is bucketed by a
partition column, so a window or aggregate over that column reads each
partition without a shuffle. Rows are tagged with the partition (or segment
of a partition) they were written from, so every writing task holds few
values and the write itself needs no shuffle either.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tablepack.session import new_work_dir


def stage_by_partition(df: DataFrame, part_col: str, path: str | None = None,
                       buckets: int | None = None) -> DataFrame:
    """Write ``df`` bucketed by ``part_col`` and return the staged table.

    Each partition of ``df`` should hold few values of ``part_col`` (for
    example ``spark_partition_id()``, or segments of a partition), so the write
    needs no shuffle. The table lives under ``path`` (a new folder under the
    session's checkpoint folder by default); its catalog entry is removed once
    the returned DataFrame is resolved. ``buckets`` defaults to one per
    partition of ``df``.
    """
    spark: SparkSession = df.sparkSession
    folder = path or new_work_dir(spark, "staged")
    # Up to Spark's bucket limit; beyond it several values share a bucket,
    # which still keeps the rows of each value together.
    limit = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets", "100000"))
    buckets = max(1, min(buckets or df.rdd.getNumPartitions(), limit))
    table = f"tablepack_staged_{uuid.uuid4().hex}"
    # Staged rows are nearly all distinct: dictionary pages would only cost time.
    (df.write.format("parquet").bucketBy(buckets, part_col)
     .option("parquet.enable.dictionary", "false")
     .option("path", folder).mode("errorifexists").saveAsTable(table))
    staged = spark.table(table)
    staged.schema  # resolve before the catalog entry goes
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    return staged
