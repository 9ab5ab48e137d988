"""Export runs: retries, audit rows, reconciliation and failures."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tablepack.estate import exports
from tablepack.operators.outbox import list_outbox, package_completeness
from tablepack.plans import export as ex
from tablepack.sources.tables import register_by_period, register_tables

JOB = ex.ExportJob(7, "WTX_T_D_07", "SELECT stat_date, user_id, acc_nbr, arpu FROM user_day WHERE stat_date = ?",
                   "append", "/out/wtx_t_d_07", 2, 1, "user_day")


def _clock():
    times = iter([dt.datetime(2024, 12, 2, 1, 0, 0), dt.datetime(2024, 12, 2, 1, 0, 7, 250000)] * 10)
    return lambda: next(times)


def test_failed_periods(spark):
    """One period logged in three ways, of which the highest retry counts; a repeated check that differs once."""
    checks = [("A", "20240101", None, 5, 4), ("A", "2024-01-01", "00", 5, 5), ("A", " 20240101 ", "01", 5, 4),
              ("B", "20240101", None, 5, 4), ("B", "20240101", "00", 5, 5),
              ("C", "202401", "09", 5, 5), ("C", "202401", "09", 5, 6), ("C", "202401", "2", 5, 5)]
    log = spark.createDataFrame(checks, "interface_name string, data_date string, repeat_no string, source_rows long, written_rows long")
    assert {tuple(r) for r in exports.failed_periods(log).collect()} == {("A", "20240101", 2), ("C", "202401", 10)}


def test_reruns_all_stand(spark, sf001):
    """Every rerun that got a number has a complete package afterwards, whatever its job's save mode."""
    seen = []
    original = exports.Estate.__init__

    def watched(self, *args, **kwargs):
        original(self, *args, **kwargs)
        seen.append(self)

    exports.Estate.__init__ = watched
    try:
        runs = [r for r in exports.rerun_failed_exports(spark, sf001).collect() if r.retry is not None]
    finally:
        exports.Estate.__init__ = original
    standing = package_completeness(list_outbox(spark, seen[0].outbox)).where("complete").collect()
    assert runs and {(r.interface_name, r.period, r.retry) for r in runs} == {
        (p.interface, p.period, int(p.retry)) for p in standing}


def test_late_periods(spark):
    def run(uuid, name, day, retry, begin, status="1"):
        return (uuid, name, day, retry, begin, begin, status, 1)

    log = spark.createDataFrame([
        run("a", "X", "20240101", "00", "2024-01-02 01:00:00"), run("b", "X", "20240101", "01", "2024-01-03 01:00:00.500"),
        run("b", "X", "20240101", "01", "2024-01-05 01:00:00"), run("c", "X", "20240102", "00", "2024-01-03 01:00:00", "0"),
        run("d", "Y", "20240101", "00", "2024-01-09 01:00:00"), run("e", "Z", "20240101", "00", "2024-01-01 01:00:00"),
    ], "uuid string, interface_name string, data_date string, repeat_no string, begin_time string, end_time string, "
       "status string, data_row_count long")
    jobs = spark.createDataFrame([(1, "X", "user_day"), (2, "X", "user_day"), (3, "Y", "user_day"), (4, "Z", "other")],
                                 "id long, table_name string, source_table string")
    rows = spark.createDataFrame([("20240101", "20240103010000499"), ("20240101", "20240103010000501"),
                                  ("20240101", "20240103010000501"), ("20240102", "20240109000000000")],
                                 "stat_date string, _hoodie_commit_time string")
    assert [tuple(r) for r in exports.late_periods(log, jobs, rows).collect()] == [(2, "X", "20240101", 1, 2)]


def test_grouped_runs_keep_group_order():
    order = []
    tasks = [("a", lambda i=i: order.append(("a", i)) or i) for i in range(5)] + [("b", lambda: "b")]
    assert ex.run_grouped(tasks, workers=3) == [0, 1, 2, 3, 4, "b"]
    assert [i for g, i in order if g == "a"] == [0, 1, 2, 3, 4]


def test_payloads_of_many_periods_read_their_own_rows_only(spark, scratch, capsys):
    days = spark.range(60).selectExpr("id", "concat('2025010', id % 3) AS stat_date", "'202501' AS stat_month")
    days.write.parquet(f"{scratch}/user_day.parquet")
    days.withColumn("stat_date", F.expr("nullif(stat_date, '20250101')")).write.parquet(f"{scratch}/usage_detail.parquet")
    register_tables(spark, scratch, ["user_day", "usage_detail"])
    register_by_period(spark, scratch, f"{scratch}/copies")
    day = spark.sql("SELECT * FROM user_day WHERE stat_date = 20250102")
    assert day.columns == days.columns and sorted(r.id for r in day.collect()) == list(range(2, 60, 3))
    day.explain()
    assert "20250102" in capsys.readouterr().out.split("PartitionFilters: ")[1].split("]")[0]
    # A table with rows of no period keeps them.
    assert spark.table("usage_detail").where("stat_date IS NULL").count() == 20
