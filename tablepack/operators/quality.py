"""Data-quality reports on payload tables, before they are exported.

The package format has three blind spots: TAB, CR and LF inside values break
records; characters GBK cannot map become ``?``; and NULL is written as the
text ``null``. These reports find the rows and values concerned, and the lake
snapshot reads a lake table the way its writers meant it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablepack.session import enable_java_charsets


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def embedded_delimiter_rows(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Rows whose string columns hold TAB, CR or LF, with the offending columns."""
    names = string_columns(df)
    bad = F.concat_ws(",", *[F.when(F.col(c).rlike("[\\t\\r\\n]"), F.lit(c)) for c in names])
    return df.select(*key_cols, bad.alias("bad_columns")).where(F.col("bad_columns") != "")


def split_offending(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(offending rows, clean rows) by TAB, CR or LF in any string column."""
    names = string_columns(df)
    hit = F.lit(False)
    for c in names:
        hit = hit | F.coalesce(F.col(c).rlike("[\\t\\r\\n]"), F.lit(False))
    return df.where(hit), df.where(~hit)


def _melt_strings(df: DataFrame) -> DataFrame:
    """(column_name, value) for every non-NULL string field of every row."""
    names = string_columns(df)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in names])
    return df.select(F.explode(pairs).alias("_p")).select("_p.column_name", "_p.value").where(F.col("value").isNotNull())


def gbk_unmappable_values(df: DataFrame, charset: str = "GBK") -> DataFrame:
    """Distinct string values that lose characters in ``charset``, with counts.

    Unmappable code points become the byte ``?`` in the JVM's encoder, and no
    two-byte GBK character contains that byte, so the code points lost are the
    ``?`` bytes of the encoding minus the ``?`` characters of the value. Only
    non-ASCII values are encoded, once per distinct value.
    """
    enable_java_charsets(df.sparkSession)
    melted = _melt_strings(df).where(F.col("value").rlike("[^\\x00-\\x7F]"))
    counted = melted.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    encoded = F.encode(F.col("value"), charset)
    q_bytes = F.octet_length(encoded) - F.octet_length(F.replace(encoded.cast("string"), F.lit("?"), F.lit("")))
    q_chars = F.length("value") - F.length(F.replace(F.col("value"), F.lit("?"), F.lit("")))
    return counted.select(
        "column_name", "value", (q_bytes - q_chars).cast("int").alias("n_lost"), "n_rows"
    ).where(F.col("n_lost") > 0)


def literal_null_ambiguity(df: DataFrame) -> DataFrame:
    """Per string column: values that are exactly ``null``, and real NULLs."""
    names = string_columns(df)
    aggs = []
    for c in names:
        aggs.append(F.sum(F.when(F.col(c) == "null", 1).otherwise(0)).alias(f"l_{c}"))
        aggs.append(F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).alias(f"n_{c}"))
    totals = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(f"l_{c}"), F.lit(0)).cast("bigint").alias("n_literal"),
                 F.coalesce(F.col(f"n_{c}"), F.lit(0)).cast("bigint").alias("n_null"))
        for c in names
    ])
    return totals.select(F.explode(rows).alias("_r")).select("_r.*")


def lake_snapshot(df: DataFrame, partition_col: str = "_hoodie_partition_path",
                  key_col: str = "_hoodie_record_key", time_col: str = "_hoodie_commit_time",
                  seq_col: str = "_hoodie_commit_seqno") -> DataFrame:
    """The latest committed version of each record of each partition.

    A partial + final ``max_by`` keeps one row per key in the aggregation
    buffer, so a record with many versions never gathers them in one place.
    """
    cols = df.columns
    latest = F.max_by(F.struct(*cols), F.struct(time_col, seq_col)).alias("_row")
    return df.groupBy(partition_col, key_col).agg(latest).select("_row.*").select(*cols)


LAKE_SNAPSHOT_SQL = """
SELECT _hoodie_commit_time, _hoodie_commit_seqno, _hoodie_record_key, _hoodie_partition_path, _hoodie_file_name,
       stat_date, user_id, acc_nbr, cust_name, area_code, product_name, user_status, is_5g, online_months, arpu,
       flow_mb, score, open_date, last_active_at, remark, tags
FROM (SELECT *, row_number() OVER (PARTITION BY _hoodie_partition_path, _hoodie_record_key
                                   ORDER BY _hoodie_commit_time DESC, _hoodie_commit_seqno DESC) AS rn
      FROM user_day)
WHERE rn = 1
"""

# String columns of the daily user table, in table order.
USER_DAY_STRING_COLUMNS = (
    "_hoodie_commit_time", "_hoodie_commit_seqno", "_hoodie_record_key", "_hoodie_partition_path",
    "_hoodie_file_name", "stat_date", "acc_nbr", "cust_name", "area_code", "product_name", "remark",
)

LITERAL_NULL_AMBIGUITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} = 'null') AS BIGINT) AS n_literal, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_null FROM user_day"
    for c in USER_DAY_STRING_COLUMNS
)
