"""Packages in key order with files of equal size, and the export of whole tables."""

from __future__ import annotations

import gzip

import pytest
from pyspark.sql import functions as F

from tablepack.estate.tables import export_balanced_files, export_throughput
from tablepack.plans.sink import write_in_order


def lines(path: str) -> list[bytes]:
    with open(path, "rb") as f:
        return gzip.decompress(f.read()).split(b"\r\n")[:-1]


@pytest.mark.parametrize(("cap", "least", "n_files"), [(1 << 30, 5, 5), (6000, 2, None)])
def test_equal_files_in_key_order(spark, scratch, cap, least, n_files):
    """A third of all rows share one key, some records are long, and keys come in no order."""
    rows = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, 500).otherwise(F.pmod(F.xxhash64("id"), F.lit(1000))).alias("key"), "id",
        F.repeat(F.lit("x"), F.when(F.col("id") % 50 == 0, 90).otherwise(F.pmod("id", F.lit(7))).cast("int")).alias("text"))
    result = write_in_order(rows, ["key"], scratch, "T", "20250101", 0, least_files=least, cap=cap)
    files = [[line.split(b"\t") for line in lines(path)] for path in result.data_paths]
    total = result.n_bytes
    assert [f.file_id for f in result.files] == list(range(1, len(files) + 1))
    assert len(files) == (n_files or -(-total // cap))
    keys = [int(line[0]) for one in files for line in one]
    assert keys == sorted(keys)
    assert sorted((int(a), int(b), c.decode()) for one in files for a, b, c in one) == sorted(map(tuple, rows.collect()))
    sizes = [f.n_bytes for f in result.files]
    assert max(sizes) - min(sizes) <= 2 * 110 + len(files)


def test_few_and_no_rows(spark, scratch):
    three = spark.createDataFrame([(2, "b"), (None, None), (1, "a")], "key int, text string")
    result = write_in_order(three, ["key"], f"{scratch}/three", "T", "20250101", 0)
    assert [line for path in result.data_paths for line in lines(path)] == [b"null\tnull", b"1\ta", b"2\tb"]
    result = write_in_order(three.where("key > 5"), ["key"], f"{scratch}/none", "T", "20250101", 0)
    assert [lines(path) for path in result.data_paths] == [[]]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_usage_table_in_balanced_files(spark, request, folder):
    root = request.getfixturevalue(folder)
    files = sorted(export_balanced_files(spark, root).collect())
    assert [f.file_id for f in files] == list(range(1, 17)) and all(f.val_ok for f in files)
    assert sum(f.n_rows for f in files) == spark.read.parquet(f"{root}/usage_detail.parquet").count()
    assert all(a.last_user <= b.first_user for a, b in zip(files, files[1:]))
    sizes = [f.n_bytes for f in files]
    assert max(sizes) <= 1.05 * min(sizes) + 400


def test_throughput_covers_whole_tables(spark, sf0001):
    for row in export_throughput(spark, sf0001).collect():
        assert row.n_rows == spark.read.parquet(f"{sf0001}/{row.table_name}.parquet").count()
        assert row.export_seconds > 0 and row.ratio == pytest.approx(row.export_seconds / row.plain_seconds)
