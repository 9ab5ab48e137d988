"""Turning payload rows into package records.

A package record is every field's text joined by TAB, ended by CR LF and
encoded in GBK. Field text follows the JVM's own ``toString`` of the value:
``null`` for NULL, ``true``/``false``, plain digits for integers, Java's double
and float text (``1.0E7``, ``NaN``), decimals with their scale kept
(``1.50``, ``1.2E-7``), and strings verbatim. Dates, timestamps, binary and
nested types are rejected: the payload must format them itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablepack.session import enable_java_charsets

ACCEPTED_TYPES = (
    T.BooleanType,
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DecimalType,
    T.StringType,
    T.NullType,
)

# Lake metadata columns that never travel in a package; the other lake
# columns (record key, partition path, file name) are kept.
META_COLUMNS = ("_hoodie_commit_time", "_hoodie_commit_seqno")

DELIMITER_CHARS = "\t\r\n"
ON_DELIMITER = ("fail", "space", "keep")


def is_accepted(data_type: T.DataType) -> bool:
    """Whether a column of this type can be written into a package."""
    if isinstance(data_type, T.StringType):
        # Collated strings are still strings.
        return True
    return isinstance(data_type, ACCEPTED_TYPES)


def unsupported_columns(df: DataFrame) -> list[tuple[int, str, str]]:
    """(1-based position, name, type) of each column a package cannot carry."""
    return [
        (i + 1, f.name, f.dataType.simpleString())
        for i, f in enumerate(df.schema.fields)
        if not is_accepted(f.dataType)
    ]


def check_supported(df: DataFrame) -> None:
    """Fail, naming the columns, when the payload has unsupported types."""
    bad = unsupported_columns(df)
    if bad:
        listed = ", ".join(f"{name} ({dtype})" for _, name, dtype in bad)
        raise ValueError(f"column types not supported in a package: {listed}")


def drop_meta_columns(df: DataFrame) -> DataFrame:
    """Drop the lake commit-time and commit-sequence columns when present."""
    present = [c for c in META_COLUMNS if c in df.columns]
    return df.drop(*present) if present else df


def field_text(col: Column, data_type: T.DataType, null_text: str = "null") -> Column:
    """The package text of one field."""
    if isinstance(data_type, T.DecimalType) and data_type.scale > 6:
        # Java's BigDecimal text: keeps the scale, and uses an exponent for
        # tiny values, which an ANSI cast to string would not do. With up to
        # six decimal places both are the same, and the cast is faster.
        text = F.format_string("%s", col)
    elif isinstance(data_type, T.StringType):
        text = col
    elif isinstance(data_type, T.NullType):
        text = F.lit(None).cast("string")
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(null_text))


def render_fields(df: DataFrame, null_text: str = "null") -> DataFrame:
    """Every column as its package text, in the same order and names.

    Columns are addressed by position, since payload names may repeat.
    """
    check_supported(df)
    names = df.columns
    fields = df.schema.fields
    positional = df.toDF(*[f"_f{i}" for i in range(len(names))])
    return positional.select(
        *[
            field_text(F.col(f"_f{i}"), fields[i].dataType, null_text).alias(names[i])
            for i in range(len(names))
        ]
    )


def _treat_delimiters(col: Column, on_delimiter: str) -> Column:
    if on_delimiter == "space":
        # Looking for the characters is far faster than translating, and few texts hold them.
        found = reduce(Column.__or__, [F.contains(col, F.lit(c)) for c in DELIMITER_CHARS])
        return F.when(found, F.translate(col, DELIMITER_CHARS, "   ")).otherwise(col)
    return col


def delimited_line(fields: list[Column], sep: str = "\t", on_delimiter: str = "fail",
                   text_fields: list[bool] | None = None) -> Column:
    """One record line from already rendered (all-string, non-NULL) fields.

    ``fail`` raises when a value holds TAB, CR or LF, ``space`` turns each such
    character into one space, ``keep`` writes values as they are. Only fields
    flagged in ``text_fields`` (all, when not given) can hold such characters;
    numbers and booleans are passed through untouched.
    """
    if on_delimiter not in ON_DELIMITER:
        raise ValueError(f"on_delimiter must be one of {ON_DELIMITER}, got {on_delimiter!r}")
    flags = text_fields if text_fields is not None else [True] * len(fields)
    line = F.concat_ws(sep, *[_treat_delimiters(c, on_delimiter) if t else c for c, t in zip(fields, flags)])
    texts = [c for c, t in zip(fields, flags) if t]
    if on_delimiter == "fail" and texts:
        offending = F.lit(False)
        for c in texts:
            offending = offending | c.rlike("[\\t\\r\\n]")
        line = F.when(
            offending,
            F.raise_error(F.lit("a value holds TAB, CR or LF; export it with on_delimiter space or keep")),
        ).otherwise(line)
    return line


def text_flags(schema: T.StructType) -> list[bool]:
    """Which columns are text (and so may hold TAB, CR or LF)."""
    return [isinstance(f.dataType, (T.StringType, T.NullType)) for f in schema.fields]


def delimited_records(df: DataFrame, sep: str = "\t", on_delimiter: str = "fail") -> DataFrame:
    """``line``: the rendered fields of each row joined by ``sep``, no terminator."""
    positional = df.toDF(*[f"_f{i}" for i in range(len(df.columns))])
    fields = [F.col(c) for c in positional.columns]
    return positional.select(delimited_line(fields, sep, on_delimiter).alias("line"))


def record_lines(payload: DataFrame, on_delimiter: str = "fail", null_text: str = "null") -> DataFrame:
    """Payload rows as record lines: meta columns dropped, fields rendered, joined."""
    rendered = render_fields(drop_meta_columns(payload), null_text)
    return delimited_records(rendered, on_delimiter=on_delimiter)


def encode_records(lines: DataFrame, charset: str = "GBK", line_col: str = "line") -> DataFrame:
    """``record``: the line plus CR LF in ``charset``; ``n_bytes``: its length.

    Encoding runs in the JVM, so the bytes are exactly what the JVM's charset
    gives; characters it cannot map become ``?``.
    """
    enable_java_charsets(lines.sparkSession)
    record = F.encode(F.concat(F.col(line_col), F.lit("\r\n")), charset)
    return lines.select(record.alias("record")).withColumn("n_bytes", F.octet_length("record").cast("bigint"))


def encoded_body(line: Column, charset: str = "GBK") -> Column:
    """The encoded record without its CR LF, which the text writer appends.

    GBK (like the other ASCII-compatible charsets used for packages) encodes
    ASCII text byte for byte, so a line whose byte length equals its character
    length is taken as it is, and only other lines go through the encoder.
    """
    if charset.upper() not in ASCII_COMPATIBLE:
        return F.encode(line, charset)
    return F.when(F.octet_length(line) == F.length(line), line.cast("binary")).otherwise(F.encode(line, charset))


# Charsets that encode the 128 ASCII characters as the same single bytes.
ASCII_COMPATIBLE = ("GBK", "GB18030", "GB2312", "UTF-8", "UTF8", "ISO-8859-1", "US-ASCII")
