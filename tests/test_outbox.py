"""Outbox checks over a small made-up listing with broken packages."""

from __future__ import annotations

import datetime as dt

import pytest

from tablepack.operators import outbox

T0 = dt.datetime(2024, 12, 1, 1, 0, 0)


def _listing(spark):
    d = "/out/a"
    rows = [
        # complete package, retry 00, one DATA listed twice
        (f"{d}/A.20241201.20241130.00.001.001.841.DATA.gz", 10, T0, None),
        (f"{d}/A.20241201.20241130.00.001.001.841.DATA.gz", 11, T0 + dt.timedelta(minutes=5), None),
        (f"{d}/A.20241201.20241130.00.001.001.841.VAL", 50, T0, "A.20241201.20241130.00.001.001.841.DATA.gz\t100\t3\r\n"),
        (f"{d}/A.20241201.20241130.00.000.000.841.CHECK", 3, T0, "A\r\n"),
        # complete package, retry 01 (supersedes 00)
        (f"{d}/A.20241201.20241130.01.001.001.841.DATA.gz", 10, T0, None),
        (f"{d}/A.20241201.20241130.01.001.001.841.VAL", 50, T0, "A.20241201.20241130.01.001.001.841.DATA.gz\t90\t2\r\n"),
        (f"{d}/A.20241201.20241130.01.000.000.841.CHECK", 3, T0, "A\n"),
        # no CHECK
        (f"{d}/A.20241201.20241129.00.001.001.841.DATA.gz", 10, T0, None),
        (f"{d}/A.20241201.20241129.00.001.001.841.VAL", 50, T0, "A.20241201.20241129.00.001.001.841.DATA.gz\t9\t1\r\n"),
        # gap in ids, zero-length DATA, VAL naming another file
        (f"{d}/A.20241201.20241128.00.001.001.841.DATA.gz", 0, T0, None),
        (f"{d}/A.20241201.20241128.00.001.001.841.VAL", 50, T0, "other.DATA.gz\t9\t1\r\n"),
        (f"{d}/A.20241201.20241128.00.001.003.841.DATA.gz", 10, T0, None),
        (f"{d}/A.20241201.20241128.00.001.003.841.VAL", 50, T0, "A.20241201.20241128.00.001.003.841.DATA.gz\tx\t1\r\n"),
        (f"{d}/A.20241201.20241128.00.000.000.841.CHECK", 3, T0, "A\r\n"),
        # not package files
        (f"{d}/.A.20241201.20241130.00.001.001.841.DATA.gz.crc", 8, T0, None),
        (f"{d}/part-00000.tmp", 8, T0, None),
    ]
    return spark.createDataFrame(rows, "path string, length long, modification_time timestamp_ntz, content string")


def test_listing_orders_and_dedupes(spark):
    rows = outbox.package_listing(_listing(spark)).collect()
    assert len(rows) == 13
    assert {r.kind: r.phase for r in rows} == {"DATA": 1, "VAL": 2, "CHECK": 3}
    dup = [r for r in rows if r.path.endswith("20241130.00.001.001.841.DATA.gz")]
    assert len(dup) == 1 and dup[0].length == 11


def test_completeness(spark):
    got = {(r.period, r.retry): (r.n_data, r.n_val, r.has_check, r.complete)
           for r in outbox.package_completeness(_listing(spark)).collect()}
    assert got == {
        ("20241130", "00"): (1, 1, True, True),
        ("20241130", "01"): (1, 1, True, True),
        ("20241129", "00"): (1, 1, False, False),
        ("20241128", "00"): (2, 2, True, False),
    }


def test_stale_packages(spark):
    got = sorted(tuple(r) for r in outbox.stale_packages(_listing(spark)).collect())
    assert [g[1:] for g in got] == [(0, 1)] * 3


def test_val_and_check_problems(spark):
    vals = {r.path.rsplit("/", 1)[1]: r.problem for r in outbox.verify_val_contents(_listing(spark)).collect()}
    assert vals["A.20241201.20241128.00.001.001.841.VAL"] == "name"
    assert vals["A.20241201.20241128.00.001.003.841.VAL"] == "format"
    assert vals["A.20241201.20241130.00.001.001.841.VAL"] is None
    checks = {r.path.rsplit("/", 1)[1]: r.ok for r in outbox.verify_check_markers(_listing(spark)).collect()}
    assert checks["A.20241201.20241130.01.000.000.841.CHECK"] is False
    assert checks["A.20241201.20241130.00.000.000.841.CHECK"] is True


def test_totals_from_sidecars(spark):
    got = {r.check_name: (r.n_files, r.n_rows, r.n_bytes) for r in outbox.package_totals_from_sidecars(_listing(spark)).collect()}
    assert got["A.20241201.20241130.00.000.000.841.CHECK"] == (1, 3, 100)
    assert got["A.20241201.20241128.00.000.000.841.CHECK"] == (1, 1, 9)


@pytest.mark.parametrize("content, n", [("x\t5\t1\r\n", 5), ("x\t5\t1", 5), ("x\t5\t1\n", None), (None, None)])
def test_size_label_parsing(spark, content, n):
    df = spark.createDataFrame([("/d/x.VAL", 1, T0, content)], "path string, length long, modification_time timestamp_ntz, content string")
    assert outbox.size_labels(df).first().n_bytes == n


def test_listing_a_written_outbox(spark, scratch):
    import os
    from tablepack.plans.sink import write_package
    df = spark.range(0, 3000).selectExpr("id", "concat('row-', id) AS v")
    folder = os.path.join(scratch, "out", "wtx_a")
    write_package(df, folder, "WTX_A", "20240101", 0, created="20240102", cap=8000)
    write_package(df.limit(10), folder, "WTX_A", "20240102", 0, created="20240103", mode="append")
    listing = outbox.list_outbox(spark, os.path.join(scratch, "out"))
    packages = outbox.package_completeness(listing).collect()
    assert len(packages) == 2 and all(p.complete for p in packages)
    totals = {r.check_name: r.n_rows for r in outbox.package_totals_from_sidecars(listing).collect()}
    assert sorted(totals.values()) == [10, 3000]
    assert all(r.ok for r in outbox.verify_check_markers(listing).collect())
