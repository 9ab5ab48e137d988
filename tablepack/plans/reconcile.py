"""Reconciling a written package against its expected row count."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablepack.functions.names import run_of
from tablepack.operators.outbox import newest_packages, package_files
from tablepack.plans.export import (
    ExportJob, ReconciliationError, check_row, expected_rows, written_rows,
)
from tablepack.plans.sink import PackageResult
from tablepack.plans.store import AuditStore
from tablepack.sources.package import data_lines

RESULT_SCHEMA = (
    "interface_name string, data_date string, serial_num int, repeat_no string, source_rows bigint, "
    "written_rows bigint, ok boolean"
)


def reconcile_counts(expected: DataFrame, scanned: DataFrame, keys: list[str]) -> DataFrame:
    """Expected counts (``source_rows``) against lines read back (``written_rows``)
    per run key; a run with nothing read back counts 0 (empty files give no lines)."""
    return expected.join(scanned, keys, "left").select(
        *keys, "source_rows", F.coalesce("written_rows", F.lit(0)).cast("bigint").alias("written_rows"),
    ).withColumn("ok", F.col("source_rows") == F.col("written_rows"))


def reconcile_export(spark: SparkSession, job: ExportJob, result: PackageResult, payload: DataFrame,
                     store: AuditStore, basis: str = "payload", raise_on_mismatch: bool = True) -> DataFrame:
    """Read this run's DATA files back by name, compare their line count with the
    expected count, append the check_log row, and fail after logging on a
    mismatch. Returns the one-row result."""
    source = expected_rows(spark, job, payload, basis)
    written = written_rows(spark, result)
    row = check_row(job.table_name, result.run.period, result.run.retry, source, written)
    store.append_rows("check_log", [row])
    ok = source == written
    if not ok and raise_on_mismatch:
        raise ReconciliationError(
            f"{job.table_name} {result.run.period} retry {result.run.retry:02d}: expected {source}, read back {written}"
        )
    return spark.createDataFrame([row + (ok,)], RESULT_SCHEMA)


def _newest_files(spark: SparkSession, listing: DataFrame) -> tuple[DataFrame, DataFrame, list[str]]:
    """The newest package of each period, its DATA files with what their VALs state, and these files' paths.

    Packages have a column ``run``, which with ``dir`` leads to their files.
    """
    newest = newest_packages(listing, complete=False).withColumn(
        "run", F.concat_ws(".", "interface", "created", "period", "retry"))
    files = package_files(listing).withColumn("run", run_of(F.col("stem"))).join(newest.select("dir", "run"), ["dir", "run"])
    found = files.where("kind <> 'CHECK'").groupBy("dir", "run", "stem").agg(
        *[F.max(F.when(F.col("kind") == kind, F.col(c))).alias(name)
          for kind, c, name in (("DATA", "path", "path"), ("DATA", "file_name", "file_name"), ("VAL", "content", "val"))])
    rows = [tuple(r) for r in found.where("path IS NOT NULL").select("dir", "run", "file_name", "val", "path").collect()]
    table = spark.createDataFrame(rows, "dir string, run string, file_name string, val string, path string")
    return newest, table, [r[-1] for r in rows]


def newest_read_back(spark: SparkSession, listing: DataFrame) -> DataFrame:
    """What the newest package of each period holds on disk: interface, period, retry, n_rows, n_bytes, complete.

    ``listing`` describes files that can be read at their paths. Rows are the
    lines of the DATA files and bytes their decompressed size.
    """
    newest, files, paths = _newest_files(spark, listing)
    lines = data_lines(spark, paths).groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"), F.sum("n_bytes").alias("bytes"))
    totals = files.join(lines, "file_name").groupBy("dir", "run").agg(
        F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes"))
    return newest.join(totals, ["dir", "run"], "left").select(
        "interface", "period", F.col("retry").cast("int").alias("retry"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("bytes", F.lit(0)).cast("long").alias("n_bytes"), "complete")


def content_sums(record: str) -> dict[str, Column]:
    """Aggregates that tell which records a group holds and how often each, whatever their order.

    Their number and the sums of two 64-bit hashes. Sums add up over tasks and
    files, and unlike an exclusive or they notice records that come twice. Each
    hash is summed in three parts, which stay whole numbers of 64 bits for up
    to 2^41 records.
    """
    parts = [F.shiftrightunsigned(h, at).bitwiseAND(F.lit((1 << 22) - 1))
             for h in (F.xxhash64(record), F.xxhash64(F.lit("second"), record)) for at in (0, 22, 44)]
    return {"n": F.count(F.lit(1)), **{f"h{i}": F.sum(part) for i, part in enumerate(parts)}}


def reconcile_contents(spark: SparkSession, expected: DataFrame, listing: DataFrame, store: AuditStore) -> DataFrame:
    """Whether each period's newest package holds exactly the expected records, byte by byte.

    ``expected`` has one row per record: ``period`` and ``body``, the encoded
    record, as from ``record_frame``. ``listing`` holds the packages of one
    interface. One row per period of either side: interface_name (NULL without a
    package), period, retry, source_rows, written_rows, val_ok (every DATA file
    has the rows and bytes its VAL states) and content_ok. The rows are also
    appended to the store's content_log, pass or fail.
    """
    newest, files, paths = _newest_files(spark, listing)
    sums = content_sums("body")
    named = [total.alias(name) for name, total in sums.items()]
    per_file = data_lines(spark, paths, skip_corrupt=True).withColumn("body", F.col("value").cast("binary")).groupBy(
        "file_name").agg(*named, F.sum("n_bytes").alias("bytes"))
    stated = F.concat_ws("\t", "file_name", F.coalesce("bytes", F.lit(0)), F.coalesce("n", F.lit(0)))
    agrees = F.coalesce(F.col("val") == F.concat(stated, F.lit("\r\n")), F.lit(False))
    packages = files.join(per_file, "file_name", "left").groupBy("dir", "run").agg(
        F.bool_and(agrees).alias("val_ok"), *[F.sum(c).alias(f"w_{c}") for c in sums])
    written = newest.join(packages, ["dir", "run"], "left")
    source = expected.groupBy("period").agg(*named)
    same = [F.coalesce(F.col(c), F.lit(0)) == F.coalesce(F.col(f"w_{c}"), F.lit(0)) for c in sums]
    result = source.join(written, "period", "full").select(
        F.col("interface").alias("interface_name"), "period", F.col("retry").cast("int").alias("retry"),
        F.coalesce("n", F.lit(0)).alias("source_rows"), F.coalesce("w_n", F.lit(0)).alias("written_rows"),
        F.coalesce("val_ok", F.lit(False)).alias("val_ok"),
        reduce(Column.__and__, same, F.col("interface").isNotNull()).alias("content_ok"))
    # One row for each period: worked out once, logged, and returned.
    rows = [tuple(r) for r in result.collect()]
    checked = spark.createDataFrame(rows, result.schema)
    store.append("content_log", checked)
    return checked
