"""Reading written packages back from disk."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablepack.session import enable_java_charsets


def data_lines(spark: SparkSession, paths: Sequence[str], skip_corrupt: bool = False) -> DataFrame:
    """Every CR LF-ended line of the given DATA files: ``file_name``, ``value``
    (the raw encoded bytes as a string) and ``n_bytes`` (including CR LF).

    Files are named explicitly, so VAL, CHECK, temporary files and other runs'
    files in the same folder are never read. With ``skip_corrupt``, a damaged
    file gives the lines before the damage instead of an error.
    """
    if not paths:
        return spark.createDataFrame([], "file_name string, value string, n_bytes bigint")
    return (
        spark.read.option("lineSep", "\r\n").option("ignoreCorruptFiles", skip_corrupt).text(list(paths))
        .select(
            F.col("_metadata.file_name").alias("file_name"),
            F.col("value"),
            (F.octet_length("value") + 2).cast("bigint").alias("n_bytes"),
        )
    )


def data_file_counts(spark: SparkSession, directory: str, names: Sequence[str]) -> DataFrame:
    """Lines and decompressed bytes per named DATA file; an empty file gives 0."""
    directory = directory.rstrip("/")
    listed = spark.createDataFrame([(n,) for n in names], "file_name string")
    counts = data_lines(spark, [f"{directory}/{n}" for n in names]).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("n_bytes").alias("n_bytes")
    )
    return listed.join(counts, "file_name", "left").select(
        "file_name",
        F.coalesce("n_bytes", F.lit(0)).cast("bigint").alias("n_bytes"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
    )


def small_file_texts(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Whole text of small files (VAL, CHECK): ``file_name``, ``text``."""
    if not paths:
        return spark.createDataFrame([], "file_name string, text string")
    return spark.read.text(list(paths), wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("text")
    )


def package_scan(spark: SparkSession, paths: Sequence[str], schema: T.StructType | None = None,
                 charset: str = "GBK", null_text: str = "null") -> DataFrame:
    """DATA files read back: ``file_name`` plus ``schema``'s columns.

    Each CR LF-ended line is decoded, split on TAB and cast field by field; the
    text ``null`` reads back as NULL. Without a schema, each line comes back
    decoded as one ``line`` column.
    """
    return typed_lines(data_lines(spark, paths), schema, charset, null_text).drop("n_bytes")


def typed_lines(lines: DataFrame, schema: T.StructType | None = None, charset: str = "GBK",
                null_text: str = "null") -> DataFrame:
    """The fields of :func:`data_lines` as in :func:`package_scan`, between ``file_name`` and each line's ``n_bytes``."""
    enable_java_charsets(lines.sparkSession)
    text = F.decode(F.col("value").cast("binary"), charset)
    if schema is None:
        return lines.select("file_name", text.alias("line"), "n_bytes")
    split = lines.select("file_name", "n_bytes", F.split(text, "\t", -1).alias("_fields"))
    cols = []
    for i, f in enumerate(schema.fields):
        raw = F.element_at(F.col("_fields"), i + 1)
        value = F.when(raw == F.lit(null_text), F.lit(None)).otherwise(raw)
        if isinstance(f.dataType, T.StringType):
            typed = value
        else:
            typed = value.try_cast(f.dataType)
        cols.append(typed.alias(f.name))
    return split.select("file_name", *cols, "n_bytes")
