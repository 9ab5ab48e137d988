"""Exporting what changed from one period to the next, so that receivers need not load whole tables again."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablepack.functions.render import delimited_line, encoded_body, field_text, text_flags
from tablepack.plans.export import run_grouped
from tablepack.plans.sink import PackageResult, write_records
from tablepack.session import enable_java_charsets


def period_changes(rows: DataFrame, period_col: str, key: str, version: Sequence[str], columns: Sequence[str],
                   charset: str = "GBK") -> DataFrame:
    """Each key's changes from period to period: columns period, key, change, body (the encoded record).

    A key's record in a period is that of the row with the greatest ``version``
    columns, then the greatest record in byte order. ``change`` is added,
    changed (body: the new record) or removed (body: the old one). Periods are
    those that occur, in text order; in the first, all keys are added.
    """
    enable_java_charsets(rows.sparkSession)
    schema = rows.select(*columns).schema
    body = encoded_body(delimited_line([field_text(F.col(f"`{f.name}`"), f.dataType) for f in schema.fields],
                                       on_delimiter="space", text_fields=text_flags(schema)), charset)
    last = F.max(F.struct(*version, body.alias("body")))["body"]
    held = rows.groupBy(F.col(period_col).alias("period"), F.col(key).alias("key")).agg(last.alias("body"))
    periods = sorted(r[0] for r in rows.select(period_col).distinct().collect())
    # Periods are few: a map gives each its number, and each number its period.
    held = held.withColumn("at", F.array_position(F.lit(periods), F.col("period")).cast("int"))
    by_key = Window.partitionBy("key").orderBy("at")
    seen = (held.withColumn("before", F.lag("at").over(by_key)).withColumn("old", F.lag("body").over(by_key))
            .withColumn("after", F.lead("at").over(by_key)))
    stayed = F.coalesce(F.col("before") == F.col("at") - 1, F.lit(False))
    now = F.when(~stayed, "added").when(F.col("old") != F.col("body"), "changed")
    gone = F.when((F.col("at") < len(periods)) & ~F.coalesce(F.col("after") == F.col("at") + 1, F.lit(False)), "removed")
    both = F.array(F.struct(F.col("at").alias("at"), now.alias("change")), F.struct((F.col("at") + 1).alias("at"), gone.alias("change")))
    return (seen.select("key", "body", F.explode(both).alias("c")).where("c.change is not null")
            .select(F.get(F.lit(periods), F.col("c.at") - 1).alias("period"), "key", "c.change", "body"))


def export_changes(changes: DataFrame, periods: Sequence[str], outbox: str, interface: str,
                   created: Callable[[str], str]) -> list[PackageResult]:
    """Write one package for each period, whose records begin with the change; a period without changes gets an empty one.

    ``changes`` comes from :func:`period_changes` and is read once for each
    period, so it had better be stored by period.
    """
    body = F.concat(F.concat("change", F.lit("\t")).cast("binary"), "body")
    records = changes.select("period", body.alias("body")).withColumn("n_bytes", F.octet_length("body").cast("long") + 2)

    def task(period: str):
        return lambda: write_records(records.where(F.col("period") == period).drop("period"), outbox, interface, period, 0,
                                     created=created(period), mode="append")

    return run_grouped([(period, task(period)) for period in periods])
