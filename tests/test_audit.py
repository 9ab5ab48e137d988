"""Retry numbering, runs that count, failed checks, labels and names."""

from __future__ import annotations

from pyspark.sql import functions as F
from tablepack.operators import audit

RUN_COLS = ("uuid string, interface_name string, data_date string, repeat_no string, end_time string, "
            "status string, data_row_count long")


def _runs(spark, rows):
    return spark.createDataFrame(rows, RUN_COLS)


def test_next_retry_counts_numbers_not_text(spark):
    runs = _runs(spark, [
        ("u1", "A", "20240101", "00", "2024-01-02 00:00:00", "1", 5),
        ("u2", "A", "20240101", "01", "2024-01-02 01:00:00", "1", 5),
        ("u3", "B", "20240101", "99", "2024-01-02 00:00:00", "1", 5),
        ("u4", "B", "20240101", "100", "2024-01-02 00:00:00", "1", 5),
        ("u5", "B", "20240101", None, "2024-01-02 00:00:00", "1", 5),
        ("u6", "B", "20240101", "x1", "2024-01-02 00:00:00", "1", 5),
    ])
    requests = spark.createDataFrame([("A", "20240101"), ("B", "20240101"), ("C", "20240101"), ("A", "2024-01-01")],
                                     "interface_name string, data_date string")
    got = {(r.interface_name, r.data_date): (r.max_retry, r.next_retry) for r in audit.next_retry(requests, runs).collect()}
    assert got == {("A", "20240101"): (1, 2), ("B", "20240101"): (100, 101), ("C", "20240101"): (None, 0),
                   ("A", "2024-01-01"): (None, 0)}


def test_latest_run_ties(spark):
    runs = _runs(spark, [
        ("a", "A", "d", "02", "2024-01-02 00:00:00", "0", 1),
        ("b", "A", "d", "2", "2024-01-02 00:00:00.5", "1", 2),
        ("c", "A", "d", "01", "2024-01-03 00:00:00", "1", 3),
        ("c", "A", "d", "01", "2024-01-03 00:00:00", "1", 3),
        ("z", "A", "d", "bad", "2024-01-09 00:00:00", "1", 9),
    ])
    row = audit.latest_run_per_period(runs).first()
    assert (row.retry, row.uuid, row.status, row.data_row_count, row.n_runs) == (2, "b", "1", 2, 3)


def test_failed_checks_name_the_checked_retry(spark):
    checks = spark.createDataFrame(
        [("A", "d", None, 5, 4), ("A", "d", None, 5, 4), ("A", "d", "00", 5, 5), ("A", "d", "01", 9, 3)],
        "interface_name string, data_date string, repeat_no string, source_rows long, written_rows long",
    )
    got = sorted(tuple(r) for r in audit.failed_checks(checks).collect())
    assert got == [("A", "d", 0, 5, 4, 1), ("A", "d", 2, 9, 3, 6)]


def test_orphans_on_both_sides(spark):
    files = spark.createDataFrame([("u1", "A"), ("u2", "B"), ("u2", "A")], "uuid string, interface_name string")
    runs = spark.createDataFrame([("u1", "A"), ("u3", "C")], "uuid string, interface_name string")
    got = sorted(tuple(r) for r in audit.orphan_file_log(files, runs).collect())
    assert got == [("u2", "file_log_only", "A", 2), ("u3", "run_log_only", "C", 1)]


def test_dedupe_treats_nulls_as_equal(spark, odd):
    from tablepack.sources.tables import read_table
    run_log = read_table(spark, odd, "run_log")
    out = audit.dedupe_run_log(run_log)
    assert out.agg(F.sum("copies")).first()[0] == run_log.count()
    assert out.count() == run_log.distinct().count()
