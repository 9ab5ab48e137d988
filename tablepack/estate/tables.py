"""Exports of whole tables: in files of equal size, change by change, with repaired rows, and how fast the writer is."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablepack.estate.exports import created_for, package_files_read_back
from tablepack.estate.layout import usage_record_columns
from tablepack.estate.quality import USER_EXPORT_COLUMNS
from tablepack.functions.render import drop_meta_columns, is_accepted
from tablepack.plans.changes import export_changes, period_changes
from tablepack.plans.quarantine import Quarantine
from tablepack.plans.sink import record_frame, staging_tasks, write_in_order, write_package
from tablepack.session import new_work_dir
from tablepack.sources.package import data_file_counts, package_scan
from tablepack.sources.tables import read_table


def export_balanced_files(spark: SparkSession, root: str, period: str = "202412", least_files: int = 16) -> DataFrame:
    """The usage table as files of nearly equal size in account order: which accounts each file holds, read from disk.

    Receivers can load such files in parallel, and find an account by the
    first and last user of each file.
    """
    usage = usage_record_columns(read_table(spark, root, "usage_detail"))
    result = write_in_order(usage, ["user_id", "record_id"], new_work_dir(spark, "balanced"), "T", period, 0,
                            least_files=least_files, on_delimiter="space")
    users = package_scan(spark, result.data_paths, usage.schema).groupBy(F.col("file_name").alias("data_name")).agg(
        F.min("user_id").alias("first_user"), F.max("user_id").alias("last_user"))
    return package_files_read_back(spark, result).join(users, "data_name", "left").select(
        "file_id", "first_user", "last_user", "n_rows", "n_bytes", "val_ok")


THROUGHPUT_SCHEMA = ("table_name string, n_rows bigint, n_bytes bigint, export_seconds double, plain_seconds double, "
                     "rows_per_second double, mb_per_second double, ratio double")


def export_throughput(spark: SparkSession, root: str, tables: tuple[str, ...] = ("user_day", "usage_detail")) -> DataFrame:
    """How fast whole tables are written as packages, beside a plain gzip text write of the same records.

    Columns whose type a package cannot carry are left out. Both writes read
    the stored table and use the same number of tasks.
    """
    rows = []
    for name in tables:
        work = new_work_dir(spark, f"throughput-{name}")

        def payload() -> DataFrame:
            table = drop_meta_columns(read_table(spark, root, name))
            return table.select(*[F.col(f"`{f.name}`") for f in table.schema.fields if is_accepted(f.dataType)])

        begin = time.perf_counter()
        result = write_package(payload(), f"{work}/package", name, "202412", 0, on_delimiter="space")
        exported = time.perf_counter()
        (record_frame(payload().repartition(staging_tasks(spark)), "space").select(F.col("body").cast("string"))
         .write.option("compression", "gzip").option("lineSep", "\r\n").text(f"{work}/plain"))
        export_s, plain_s = exported - begin, time.perf_counter() - exported
        n_rows, n_bytes = data_file_counts(spark, result.directory, [f.data_name for f in result.files]).agg(
            F.sum("n_rows"), F.sum("n_bytes")).first()
        rows.append((name, n_rows, n_bytes, export_s, plain_s, n_rows / export_s, n_bytes / 1e6 / export_s, export_s / plain_s))
    return spark.createDataFrame(rows, THROUGHPUT_SCHEMA)


CUSTOMER_COLUMNS = ("user_id", "acc_nbr", "cust_name", "area_code", "product_name", "user_status")


def export_daily_changes(spark: SparkSession, root: str) -> DataFrame:
    """Customers added, changed or removed since the day before, one package a day, read back from disk."""
    users = read_table(spark, root, "user_day")
    work = new_work_dir(spark, "daily-changes")
    period_changes(users, "stat_date", "user_id", ["_hoodie_commit_time", "_hoodie_commit_seqno"], CUSTOMER_COLUMNS) \
        .hint("rebalance", "period").write.partitionBy("period").parquet(f"{work}/changes")
    changes = spark.read.schema("key long, change string, body binary, period string").parquet(f"{work}/changes")
    periods = sorted(r[0] for r in users.select("stat_date").distinct().collect())
    results = export_changes(changes, periods, f"{work}/outbox", "T", created_for)
    schema = T.StructType([T.StructField("change", T.StringType()), *users.select(*CUSTOMER_COLUMNS).schema.fields])
    # File names are {interface}.{created}.{period}. ...
    return package_scan(spark, [path for r in results for path in r.data_paths], schema).select(
        F.split_part("file_name", F.lit("."), F.lit(3)).alias("period"), "change", *CUSTOMER_COLUMNS)


def export_quarantine_replay(spark: SparkSession, root: str) -> DataFrame:
    """Each day's clean user rows exported at once, then days with quarantined rows again, whole and repaired."""
    work = new_work_dir(spark, "replay")
    quarantine = Quarantine(spark, f"{work}/quarantine", f"{work}/outbox", "T", created_for)
    quarantine.export(read_table(spark, root, "user_day").select(*USER_EXPORT_COLUMNS), "stat_date")
    quarantine.replay()
    names = [e.name for e in quarantine.fs.list(quarantine.outbox) if ".DATA" in e.name]
    part = [F.split_part("file_name", F.lit("."), F.lit(i)) for i in (3, 4)]
    first, again = part[1] == "00", part[1] == "01"
    sizes = data_file_counts(spark, quarantine.outbox, names).groupBy(part[0].alias("period")).agg(
        F.sum(F.when(first, F.col("n_rows"))).alias("first_rows"), F.sum(F.when(again, F.col("n_rows"))).alias("n_rows"),
        F.sum(F.when(again, F.col("n_bytes"))).alias("n_bytes"))
    held = quarantine.rows().groupBy(F.col("_period").alias("period")).agg(F.count(F.lit(1)).alias("n_quarantined"))
    return held.join(sizes, "period").select("period", "n_quarantined", "first_rows", "n_rows", "n_bytes")
