"""Writing packages: exact bytes, save modes, failed writes and properties."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from tablepack.plans import sink
from tablepack.plans.sink import write_package
from tablepack.sources.package import data_file_counts, data_lines, package_scan

FIVE = [(1, "zhangsan"), (2, "lisi"), (3, "zhangsan"), (4, "zhangsan"), (2, "zhangsan")]
NAMES = (
    "ccc.20220714.20220713.00.001.001.841.DATA.gz",
    "ccc.20220714.20220713.00.001.001.841.VAL",
    "ccc.20220714.20220713.00.000.000.841.CHECK",
)


def _files(folder):
    return sorted(n for n in os.listdir(folder) if not n.startswith((".", "_")))


def _read(folder, name):
    with open(os.path.join(folder, name), "rb") as f:
        return f.read()


def test_five_rows_byte_exact(spark, scratch):
    df = spark.createDataFrame(FIVE, "id int, name string")
    result = write_package(df, scratch, "ccc", "20220713", "00", created="20220714", mode="overwrite")
    assert _files(scratch) == sorted(NAMES)
    data = gzip.decompress(_read(scratch, NAMES[0]))
    assert len(data) == 56 and data.count(b"\r\n") == 5
    assert sorted(data.split(b"\r\n")[:-1]) == sorted(f"{i}\t{n}".encode() for i, n in FIVE)
    assert _read(scratch, NAMES[1]) == f"{NAMES[0]}\t56\t5\r\n".encode()
    assert _read(scratch, NAMES[2]) == b"ccc\r\n"
    assert result.n_rows == 5 and result.n_bytes == 56


def test_empty_payload_still_writes_a_package(spark, scratch):
    df = spark.createDataFrame(FIVE, "id int, name string").where("id > 100")
    write_package(df, scratch, "ccc", "20220713", 0, created="20220714", mode="overwrite")
    assert _files(scratch) == sorted(NAMES)
    assert gzip.decompress(_read(scratch, NAMES[0])) == b""
    assert _read(scratch, NAMES[1]) == f"{NAMES[0]}\t0\t0\r\n".encode()
    assert _read(scratch, NAMES[2]) == b"ccc\r\n"


@pytest.mark.parametrize("field", ["interface", "period", "retry"])
def test_blank_options_fail_before_writing(spark, scratch, field):
    args = {"interface": "ccc", "period": "20220713", "retry": 0}
    args[field] = " " if field != "retry" else ""
    df = spark.createDataFrame(FIVE, "id int, name string")
    with pytest.raises(ValueError):
        write_package(df, os.path.join(scratch, "out"), args["interface"], args["period"], args["retry"])
    assert not os.path.exists(os.path.join(scratch, "out"))


def test_unsupported_column_fails_before_writing(spark, scratch):
    df = spark.range(3).selectExpr("id", "current_date() AS d")
    with pytest.raises(ValueError, match="d"):
        write_package(df, os.path.join(scratch, "out"), "ccc", "20220713", 0)
    assert not os.path.exists(os.path.join(scratch, "out"))


@pytest.mark.parametrize("mode, second_fails, expect", [
    ("overwrite", False, {"01"}),
    ("Append", False, {"00", "01"}),
    ("ignore", False, {"00"}),
    ("errorifexists", True, {"00"}),
    ("error", True, {"00"}),
])
def test_save_modes(spark, scratch, mode, second_fails, expect):
    df = spark.createDataFrame(FIVE, "id int, name string")
    write_package(df, scratch, "T", "20241203", 0, created="20241204", mode=mode)
    failed = False
    try:
        write_package(df.where("id = 2"), scratch, "T", "20241204", 1, created="20241205", mode=mode)
    except FileExistsError:
        failed = True
    assert failed == second_fails
    retries = {n.split(".")[3] for n in _files(scratch)}
    assert retries == expect
    checks = [n for n in _files(scratch) if n.endswith(".CHECK")]
    assert len(checks) == len(expect)
    if mode == "overwrite":
        # the first run's files are kept aside, not deleted
        kept = [n for _, _, names in os.walk(os.path.join(scratch, "_superseded")) for n in names
                if not n.startswith(".")]
        assert sorted(kept) == sorted(n.replace("20241205.20241204.01", "20241204.20241203.00") for n in _files(scratch))


def test_failed_write_leaves_no_check(spark, scratch):
    # A value that fails the strict delimiter rule aborts the job mid-write.
    df = spark.createDataFrame([(1, "ok"), (2, "bad\tvalue")], "id int, v string")
    with pytest.raises(Exception):
        write_package(df, scratch, "X", "20240101", 0, on_delimiter="fail")
    assert not [n for n in os.listdir(scratch) if n.endswith(".CHECK")]
    assert not [n for n in os.listdir(scratch) if n.endswith(".DATA.gz")]


def test_restarted_run_replaces_partial_files(spark, scratch):
    # Files a stopped attempt of the same run left behind, before any VAL or CHECK.
    for i in (1, 2, 3):
        with open(os.path.join(scratch, f"R.20240102.20240101.00.001.{i:03d}.841.DATA.gz"), "wb") as f:
            f.write(b"partial")
    df = spark.createDataFrame(FIVE, "id int, name string")
    write_package(df, scratch, "R", "20240101", 0, created="20240102", mode="append")
    names = _files(scratch)
    assert len([n for n in names if n.endswith(".DATA.gz")]) == 1
    assert gzip.decompress(_read(scratch, "R.20240102.20240101.00.001.001.841.DATA.gz")).count(b"\r\n") == 5


def test_many_files_every_row_once(spark, scratch):
    df = spark.range(0, 5000, numPartitions=7).select(
        "id", F.concat(F.lit("name-"), F.col("id").cast("string"), F.repeat(F.lit("x"), (F.col("id") % 13).cast("int"))).alias("v")
    )
    result = write_package(df, scratch, "M", "20240101", 3, created="20240102", cap=4000)
    ids = [f.file_id for f in result.files]
    assert ids == list(range(1, len(ids) + 1)) and len(ids) > 10
    largest = max(len(f"{i}\tname-{i}" + "x" * (i % 13)) + 2 for i in range(5000))
    for f in result.files[:-1]:
        assert 4000 - largest < f.n_bytes < 4000 + largest
    counts = {r.file_name: (r.n_bytes, r.n_rows) for r in data_file_counts(spark, scratch, [f.data_name for f in result.files]).collect()}
    for f in result.files:
        assert counts[f.data_name] == (f.n_bytes, f.n_rows)
        assert _read(scratch, f.val_name) == f"{f.data_name}\t{f.n_bytes}\t{f.n_rows}\r\n".encode()
    back = package_scan(spark, result.data_paths, df.schema).select("id", "v")
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_records_larger_than_the_cap(spark, scratch):
    rows = [(i, "y" * (50 if i % 4 == 0 else 3)) for i in range(40)]
    df = spark.createDataFrame(rows, "id int, v string").repartition(3)
    result = write_package(df, scratch, "B", "20240101", 0, created="20240102", cap=20)
    ids = [f.file_id for f in result.files]
    assert ids == list(range(1, len(ids) + 1))
    assert sum(f.n_rows for f in result.files) == 40


def test_odd_user_rows_round_trip(spark, scratch, odd):
    from tablepack.sources.tables import read_table
    users = read_table(spark, odd, "user_day").select("stat_date", "user_id", "acc_nbr", "cust_name", "arpu", "flow_mb")
    result = write_package(users, scratch, "U", "20241201", 0, created="20241202", cap=64 << 10, on_delimiter="space")
    back = package_scan(spark, result.data_paths, users.schema).drop("file_name")
    assert back.count() == users.count()
    # flow_mb, including NaN and Infinity, reads back exactly
    assert sorted(str(r[0]) for r in back.select("flow_mb").collect()) == sorted(str(r[0]) for r in users.select("flow_mb").collect())


def test_more_partitions_than_buckets(spark, scratch):
    spark.conf.set("spark.sql.sources.bucketing.maxBuckets", "3")
    try:
        df = spark.range(0, 20000, numPartitions=11).select("id", F.concat(F.lit("v"), F.col("id").cast("string")).alias("v"))
        result = write_package(df, scratch, "B", "20240101", 0, cap=20000)
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.maxBuckets")
    ids = [f.file_id for f in result.files]
    assert ids == list(range(1, len(ids) + 1)) and sum(f.n_rows for f in result.files) == 20000
    back = package_scan(spark, result.data_paths, df.schema).select("id", "v")
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_run_totals_and_codecs(spark, scratch):
    from tablepack.operators.layout import run_totals
    df = spark.createDataFrame(FIVE, "id int, name string")
    result = write_package(df, os.path.join(scratch, "a"), "ccc", "20220713", 0, created="20220714", cap=20)
    row = run_totals(result.manifest(spark)).first()
    assert (row.n_rows, row.n_bytes) == (5, 56) and row.files == sorted(f.data_name for f in result.files)
    with pytest.raises(ValueError):
        write_package(df, os.path.join(scratch, "b"), "ccc", "20220713", 0, codec="zstd")
    plain = write_package(df, os.path.join(scratch, "c"), "ccc", "20220713", 0, codec="NONE")
    assert plain.files[0].data_name.endswith(".DATA")
    assert _read(os.path.join(scratch, "c"), plain.files[0].data_name).count(b"\r\n") == 5


def test_reconcile_counts(spark):
    from tablepack.plans.reconcile import reconcile_counts
    expected = spark.createDataFrame([("A", "d", 5), ("B", "d", 0), ("C", "d", 3)], "i string, p string, source_rows long")
    scanned = spark.createDataFrame([("A", "d", 5), ("C", "d", 2)], "i string, p string, written_rows long")
    got = {r.i: (r.written_rows, r.ok) for r in reconcile_counts(expected, scanned, ["i", "p"]).collect()}
    assert got == {"A": (5, True), "B": (0, True), "C": (2, False)}


def test_one_oversized_partition_is_cut_in_segments(spark, scratch, monkeypatch):
    from tablepack.plans import sink
    monkeypatch.setattr(sink, "SEGMENT_BITS", 6)
    # one partition holds nearly all rows; the rest are spread thin
    hot = spark.range(0, 3000, numPartitions=1).select("id", F.lit("hot").alias("v"))
    cold = spark.range(3000, 3040, numPartitions=4).select("id", F.lit("cold").alias("v"))
    df = hot.union(cold)
    result = write_package(df, scratch, "H", "20240101", 0, created="20240102", cap=3000)
    ids = [f.file_id for f in result.files]
    assert ids == list(range(1, len(ids) + 1)) and sum(f.n_rows for f in result.files) == 3040
    largest = max(len(f"{i}\thot") + 2 for i in range(3040))
    for f in result.files[:-1]:
        assert 3000 - largest < f.n_bytes < 3000 + largest
    back = package_scan(spark, result.data_paths, df.schema).select("id", "v")
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_scan_without_schema_returns_decoded_lines(spark, scratch):
    # Chinese text is made up for the test; it encodes to two bytes per character in GBK.
    df = spark.createDataFrame([(1, "中文"), (2, "abc")], "id int, v string")
    result = write_package(df, scratch, "S", "20240101", 0, created="20240102")
    lines = sorted(r.line for r in package_scan(spark, result.data_paths).collect())
    assert lines == ["1\t中文", "2\tabc"]


def test_append_never_replaces_a_finished_package(spark, scratch):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "n int, t string")
    write_package(rows, scratch, "IF_A", "20240101", 0, mode="append")
    with pytest.raises(FileExistsError):
        write_package(rows, scratch, "IF_A", "20240101", 0, mode="append")


def test_repeated_column_names_export(spark, scratch):
    rows = spark.range(5).select("id", F.lit("x").alias("id"))
    assert sum(f.n_rows for f in write_package(rows, scratch, "IF_B", "20240101", 0).files) == 5


def test_overwrite_clears_every_codec(spark, scratch):
    rows = spark.createDataFrame([(1, "a")], "n int, t string")
    write_package(rows, scratch, "IF_C", "20240101", 0, codec="bzip2")
    write_package(rows, scratch, "IF_C", "20240101", 1, mode="overwrite")
    assert not [n for n in os.listdir(scratch) if n.endswith(".bz2")]


def test_records_pass_straight_into_their_files(spark, scratch, monkeypatch):
    """Writing in folders by file would make each task sort its records first, and hold a whole file in memory."""
    from pyspark.sql import DataFrameWriter

    def sorts(*columns):
        raise AssertionError("records are sorted by file")

    monkeypatch.setattr(DataFrameWriter, "partitionBy", sorts)
    result = write_package(spark.range(500).selectExpr("id"), f"{scratch}/p", "T", "20250101", 0, cap=400)
    lines = spark.read.option("lineSep", "\r\n").text(result.data_paths)
    assert len(result.files) > 3 and sorted(int(r.value) for r in lines.collect()) == list(range(500))


def test_packages_of_one_file_each_need_no_layout(spark, scratch, monkeypatch):
    monkeypatch.setattr(sink, "floor_div", lambda *args: pytest.fail("records were placed one by one"))
    result = write_package(spark.range(500), scratch, "T", "20250101", 0, created="20250102", write_tasks=4)
    assert [(f.file_id, f.n_rows, f.n_bytes) for f in result.files] == [(1, 500, 10 * 3 + 90 * 4 + 400 * 5)]
    assert sorted(int(r.value) for r in data_lines(spark, result.data_paths).collect()) == list(range(500))
