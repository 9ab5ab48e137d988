"""Streaming jobs against their batch results, across restarts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tablepack.operators.audit import latest_run_per_period
from tablepack.operators.outbox import package_completeness
from tablepack.sources.tables import read_table
from tablepack.streaming import outbox_watch, run_status


def _land(df, folder, n):
    rows = df.collect()
    step = max(1, (len(rows) + n - 1) // n)
    for k in range(n):
        chunk = rows[k * step:(k + 1) * step]
        df.sparkSession.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(os.path.join(folder, f"{k:03d}"))


def _stream(spark, schema, folder):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


def test_run_status_equals_batch_after_restart(spark, scratch, odd):
    run_log = read_table(spark, odd, "run_log")
    # every row twice, in a scrambled order
    doubled = run_log.unionByName(run_log).orderBy(F.xxhash64("uuid", "end_time", "repeat_no"))
    landing, table, ckpt = (os.path.join(scratch, x) for x in ("landing", "status", "ckpt"))
    _land(doubled, landing, 3)
    run_status.start_status(_stream(spark, run_log.schema, landing), table, ckpt, trigger_once=True).awaitTermination()
    first = run_status.read_status(spark, table).count()
    _land(doubled.limit(50), os.path.join(landing, "more"), 1)
    run_status.start_status(_stream(spark, run_log.schema, landing), table, ckpt, trigger_once=True).awaitTermination()
    got = run_status.read_status(spark, table)
    want = latest_run_per_period(run_log)
    assert got.count() == first
    assert got.exceptAll(want.select(*got.columns)).count() == 0 and want.select(*got.columns).exceptAll(got).count() == 0


def test_outbox_watch_announces_once(spark, scratch, odd):
    listing = read_table(spark, odd, "outbox_files")
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "out", "ckpt"))
    _land(listing.orderBy("modification_time", "path"), landing, 3)
    outbox_watch.start_watch(_stream(spark, listing.schema, landing), out, ckpt, trigger_once=True).awaitTermination()
    _land(listing.limit(20), os.path.join(landing, "again"), 1)
    outbox_watch.start_watch(_stream(spark, listing.schema, landing), out, ckpt, trigger_once=True).awaitTermination()
    announced = outbox_watch.read_announced(spark, out)
    assert announced.count() == announced.select("dir", "check_name").distinct().count()
    complete = package_completeness(listing).where("complete").count()
    assert outbox_watch.read_ready(spark, out).count() == complete == announced.count()


def test_package_that_becomes_incomplete_is_no_longer_ready(spark, scratch):
    schema = "path string, length long, modification_time timestamp_ntz, content string"
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "out", "ckpt"))

    def arrive(batch, hour, *names):
        rows = [(f"/out/p/P.20241202.20241201.00.{n}", 9, dt.datetime(2024, 12, 2, hour), None) for n in names]
        _land(spark.createDataFrame(rows, schema), os.path.join(landing, batch), 1)
        stream = _stream(spark, spark.createDataFrame([], schema).schema, landing)
        outbox_watch.start_watch(stream, out, ckpt, trigger_once=True).awaitTermination()
        return [tuple(r) for r in outbox_watch.read_ready(spark, out).collect()]

    check = "P.20241202.20241201.00.000.000.841.CHECK"
    assert arrive("a", 1, "001.001.841.DATA.gz", "001.001.841.VAL", "000.000.841.CHECK") == [
        ("/out/p", check, 1, dt.datetime(2024, 12, 2, 1))]
    assert arrive("b", 2, "001.002.841.DATA.gz") == []
    assert arrive("c", 3, "001.002.841.VAL") == [("/out/p", check, 2, dt.datetime(2024, 12, 2, 3))]
    assert outbox_watch.read_announced(spark, out).count() == 1


def test_many_interfaces_share_few_files(spark, scratch):
    rows = spark.range(300).selectExpr("concat('I', id) AS interface_name", "'20250101' AS data_date", "0 AS retry",
                                       "'u' AS uuid", "'1' AS status", "id AS data_row_count", "1L AS n_runs")
    table = os.path.join(scratch, "status")
    run_status.upsert_status(spark, table, rows)
    run_status.upsert_status(spark, table, rows.where("data_row_count < 5").withColumn("retry", F.lit(1)))
    assert sum(f.endswith(".parquet") for _, _, files in os.walk(table) for f in files) <= 32
    got = {r.interface_name: r.retry for r in run_status.read_status(spark, table).collect()}
    assert got == {f"I{i}": int(i < 5) for i in range(300)}
