"""Keeping the status of every interface and period current from the run log.

Run log rows stream in, in any order and batching, possibly twice. State per
(interface_name, data_date) holds the distinct run uuids and the best run so
far: the highest numeric retry, then the latest end time, then the greatest
uuid. Every micro-batch upserts the pairs it changed into a status table, which
therefore always equals the run that counts for each pair. Each batch rewrites
only the parts of the table whose interfaces it touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablepack.operators.audit import logged_time, retry_number
from tablepack.streaming.upsert import upsert

STATUS_SCHEMA = T.StructType([
    T.StructField("interface_name", T.StringType()),
    T.StructField("data_date", T.StringType()),
    T.StructField("retry", T.IntegerType()),
    T.StructField("uuid", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("data_row_count", T.LongType()),
    T.StructField("n_runs", T.LongType()),
])


def status_updates(run_log_stream: DataFrame) -> DataFrame:
    """A stream of changed status rows (update mode), one per touched pair."""
    runs = run_log_stream.select(
        "interface_name", "data_date", "uuid", "status", F.col("data_row_count").cast("bigint"),
        retry_number(F.col("repeat_no")).alias("retry"), logged_time(F.col("end_time")).alias("end"),
    ).where(F.col("retry").isNotNull())
    # Streams cannot count distinct values, but they can collect them.
    best = F.max(F.struct("retry", "end", "uuid", "status", "data_row_count")).alias("best")
    return runs.groupBy("interface_name", "data_date").agg(best, F.collect_set("uuid").alias("uuids")).select(
        "interface_name", "data_date", F.col("best.retry").cast("int").alias("retry"), "best.uuid", "best.status",
        "best.data_row_count", F.size("uuids").cast("bigint").alias("n_runs"))


def upsert_status(spark: SparkSession, table_path: str, changed: DataFrame) -> None:
    """Replace the changed pairs in the status table, rewriting only the
    parts that hold their interfaces."""
    upsert(spark, table_path, changed, ["interface_name", "data_date"], "interface_name", STATUS_SCHEMA)


def start_status(run_log_stream: DataFrame, table_path: str, checkpoint_path: str, trigger_once: bool = False):
    """Start the status stream; each micro-batch upserts the table."""
    spark = run_log_stream.sparkSession

    def batch(changed: DataFrame, batch_id: int) -> None:
        upsert_status(spark, table_path, changed)

    writer = (
        status_updates(run_log_stream).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path).foreachBatch(batch)
    )
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_status(spark: SparkSession, table_path: str) -> DataFrame:
    """The status table in its column order."""
    return spark.read.parquet(table_path).select(*[f.name for f in STATUS_SCHEMA.fields])
