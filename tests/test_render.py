"""Field text, record lines and GBK encoding."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablepack.functions import render as rn


def _texts(spark, schema, rows):
    return [tuple(r) for r in rn.render_fields(spark.createDataFrame(rows, schema)).collect()]


def test_strings_nulls_and_booleans(spark):
    schema = "b boolean, x string"
    rows = _texts(spark, schema, [(None, None), (True, ""), (False, ' a"b ')])
    assert rows == [("null", "null"), ("true", ""), ("false", ' a"b ')]


def test_numbers_print_as_java_does(spark):
    schema = T.StructType([T.StructField("t", T.ByteType()), T.StructField("s", T.ShortType()),
                           T.StructField("l", T.LongType()), T.StructField("f", T.FloatType()),
                           T.StructField("d", T.DoubleType())])
    rows = _texts(spark, schema, [(-1, 300, 2**40, 0.1, 100.0), (0, 0, 0, 1.5, 1e7), (1, 1, 1, 0.5, 1e-4),
                                  (1, 1, 1, 0.5, float("nan")), (1, 1, 1, 0.5, float("inf")),
                                  (1, 1, 1, 0.5, float("-inf"))])
    assert rows[0] == ("-1", "300", str(2**40), "0.1", "100.0")
    assert [r[4] for r in rows[1:]] == ["1.0E7", "1.0E-4", "NaN", "Infinity", "-Infinity"]


def test_decimals_keep_their_scale(spark):
    df = spark.createDataFrame([(Decimal("1.5"), Decimal("0"), Decimal("0.00000012"), Decimal("-12.3"))],
                               "a decimal(5,2), b decimal(20,10), c decimal(10,8), d decimal(5,2)")
    assert tuple(rn.render_fields(df).first()) == ("1.50", "0E-10", "1.2E-7", "-12.30")


def test_void_column_is_null_text(spark):
    df = spark.range(1).select(F.lit(None).alias("z"))
    assert rn.render_fields(df).first()[0] == "null"


@pytest.mark.parametrize("expr", ["current_date()", "current_timestamp()", "array(1)", "map(1, 2)",
                                  "named_struct('a', 1)", "cast('x' as binary)"])
def test_unsupported_types_are_rejected_by_name(spark, expr):
    df = spark.range(1).selectExpr("id", f"{expr} AS bad_col")
    with pytest.raises(ValueError, match="bad_col"):
        rn.render_fields(df)


def test_only_two_lake_columns_are_dropped(spark):
    meta = ["_hoodie_commit_time", "_hoodie_commit_seqno", "_hoodie_record_key", "_hoodie_partition_path",
            "_hoodie_file_name", "_hoodie_operation", "_hoodie_is_deleted"]
    df = spark.range(1).select(*[F.lit("v").alias(c) for c in meta], "id")
    assert rn.drop_meta_columns(df).columns == meta[2:] + ["id"]
    plain = spark.range(1)
    assert rn.drop_meta_columns(plain).columns == ["id"]


def test_repeated_payload_names_render_by_position(spark):
    df = spark.sql("SELECT 1 AS a, 'x' AS a")
    assert rn.render_fields(df).columns == ["a", "a"]
    assert tuple(rn.render_fields(df).first()) == ("1", "x")


def test_delimiter_treatments(spark):
    df = spark.createDataFrame([("x\ty", "a\r\nb")], "p string, q string")
    rendered = rn.render_fields(df)
    assert rn.delimited_records(rendered, on_delimiter="space").first()[0] == "x y\ta  b"
    assert rn.delimited_records(rendered, on_delimiter="keep").first()[0] == "x\ty\ta\r\nb"
    with pytest.raises(Exception, match="TAB, CR or LF"):
        rn.delimited_records(rendered, on_delimiter="fail").collect()
    with pytest.raises(ValueError):
        rn.delimited_records(rendered, on_delimiter="drop")


def test_gbk_bytes_and_sizes(spark):
    # Characters GBK maps to two bytes, and ones it cannot map at all.
    lines = spark.createDataFrame([("中文",), ("é",), ("€",), ("a😀ß",), ("é",)], "line string")
    rows = rn.encode_records(lines).collect()
    got = [(bytes(r["record"]).hex().upper(), r["n_bytes"]) for r in rows]
    assert got[0] == ("D6D0CEC40D0A", 6)
    assert got[1] == ("A8A60D0A", 4)
    assert got[2] == ("A2E30D0A", 4)
    assert got[3] == ("613F3F0D0A", 5)
    # e plus a combining acute accent stays two code points
    assert got[4][1] >= 4


def test_gbk_loss_counts_code_points(spark):
    from tablepack.operators.quality import gbk_unmappable_values
    # Made-up values: emoji and ß have no GBK code, € and é do, and real
    # question marks must not be counted as losses.
    df = spark.createDataFrame([("a😀ß",), ("a😀ß",), ("€é",), ("why?😀",), ("plain?",), (None,)], "v string")
    got = {r.value: (r.n_lost, r.n_rows) for r in gbk_unmappable_values(df).collect()}
    assert got == {"a😀ß": (2, 2), "why?😀": (1, 1)}


def test_decimals_of_up_to_six_places_read_the_same_by_cast_and_by_format(spark):
    rows = spark.sql("SELECT CAST(v AS DECIMAL(12, 6)) AS v FROM VALUES (0), (0.000001), (-0.5), (123456.7) AS t(v)")
    text = [tuple(r) for r in rows.select(rn.field_text(F.col("v"), rows.schema["v"].dataType), F.format_string("%s", "v")).collect()]
    assert len(text) == 4 and all(a == b for a, b in text)
