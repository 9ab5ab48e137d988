"""Package names built from their fields."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablepack.functions import names


def test_run_names():
    run = names.RunName("ccc", "20220714", "20220713", 0)
    assert run.data_name(1) == "ccc.20220714.20220713.00.001.001.841.DATA.gz"
    assert run.val_name(1) == "ccc.20220714.20220713.00.001.001.841.VAL"
    assert run.check_name == "ccc.20220714.20220713.00.000.000.841.CHECK"
    wide = names.RunName("ccc", "20220714", "20220713", 100)
    assert wide.data_name(1234) == "ccc.20220714.20220713.100.001.1234.841.DATA.gz"


def test_name_columns_pad_without_truncating_and_keep_nulls(spark):
    df = spark.createDataFrame([("A", "20240102", "20240101", 7, 3), ("A", "20240102", "20240101", 123, 1234),
                                ("A", "20240102", "20240101", None, None)],
                               "i string, c string, p string, r int, f int")
    rows = df.select(
        names.check_name_col(F.col("i"), F.col("c"), F.col("p"), F.col("r")).alias("check"),
        names.data_name_col(F.col("i"), F.col("c"), F.col("p"), F.col("r"), F.col("f")).alias("data"),
    ).collect()
    assert rows[0].check == "A.20240102.20240101.07.000.000.841.CHECK"
    assert rows[0].data == "A.20240102.20240101.07.001.003.841.DATA.gz"
    assert rows[1].check == "A.20240102.20240101.123.000.000.841.CHECK"
    assert rows[1].data == "A.20240102.20240101.123.001.1234.841.DATA.gz"
    assert rows[2].check is None and rows[2].data is None


def test_stem_fields_allow_dots_in_interface(spark):
    df = spark.createDataFrame([("A.B.20240102.20240101.00.001.002.841",), ("short.name",)], "s string")
    got = df.select(*[v.alias(k) for k, v in names.stem_fields(F.col("s")).items()]).collect()
    assert (got[0].interface, got[0].retry, got[0].file_id) == ("A.B", "00", "002")
    assert got[1].interface is None
