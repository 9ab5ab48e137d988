"""Loading received packages, and checking contents: order, repeats, damage and late CHECK files."""

from __future__ import annotations

import gzip
import os
from collections import Counter

import pytest
from pyspark.sql import types as T

from tablepack.operators.outbox import list_outbox
from tablepack.plans.load import ReceivedTable
from tablepack.plans.sink import write_package
from tablepack.sources.fs import HadoopFS
from tablepack.sources.payload import tables_read

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])


def package(spark, landing, period, retry, rows, cap=1 << 30):
    return write_package(spark.createDataFrame(rows, SCHEMA), landing, "T", period, retry, created="20250101",
                         mode="append", cap=cap)


def rewrite(spark, path, change):
    """Change a DATA file through the file system, which keeps its own check sums right."""
    fs = HadoopFS(spark)
    body = gzip.compress(change(gzip.decompress(fs.read_bytes(path))))
    fs.write_text(path, body.decode("latin-1"), overwrite=True, encoding="latin-1")


def held(table) -> Counter:
    return Counter(tuple(r) for r in table.rows().collect())


def test_highest_good_retry_is_shown(spark, scratch):
    landing = os.path.join(scratch, "landing")
    old, new = [(1, "a"), (1, "a"), (2, None)], [(1, "a"), (3, "中文")]
    package(spark, landing, "20250101", 0, old)
    package(spark, landing, "20250101", 2, new)
    package(spark, landing, "20250102", 0, old)
    unfinished = package(spark, landing, "20250102", 1, new)
    package(spark, landing, "20250103", 0, old)
    damaged = package(spark, landing, "20250103", 1, new)
    package(spark, landing, "20250104", 0, [])
    check = os.path.join(landing, unfinished.check_name)
    os.rename(check, check + ".late")
    data = os.path.join(landing, damaged.files[0].data_name)
    body = open(data, "rb").read()
    with open(data, "wb") as f:
        f.write(body[:len(body) // 2])

    table = ReceivedTable(spark, os.path.join(scratch, "table"), "T", SCHEMA)
    report = {(r.period, r.retry): r.status for r in table.load(list_outbox(spark, landing)).collect()}
    assert report == {("20250101", 2): "loaded", ("20250102", 0): "loaded", ("20250102", 1): "incomplete",
                      ("20250103", 1): "damaged", ("20250103", 0): "loaded", ("20250104", 0): "loaded"}
    first = held(table)
    assert first == Counter([("20250101", 2, *r) for r in new] + [("20250102", 0, *r) for r in old]
                            + [("20250103", 0, *r) for r in old])
    # Loading again changes nothing; a CHECK that arrives later and a mended file replace their periods.
    table.load(list_outbox(spark, landing))
    assert held(table) == first
    os.rename(check + ".late", check)
    with open(data, "wb") as f:
        f.write(body)
    again = ReceivedTable(spark, table.path, "T", SCHEMA)
    assert {r.status for r in again.load(list_outbox(spark, landing)).collect()} == {"loaded"}
    assert held(again) == Counter([(p, r, *row) for p, r in (("20250101", 2), ("20250102", 1), ("20250103", 1)) for row in new])


def test_order_of_arrival_does_not_matter(spark, scratch):
    """The newer package is loaded first; the older one, landing later, stays out."""
    landing, later = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    package(spark, landing, "20250101", 1, [(1, "new")])
    package(spark, later, "20250101", 0, [(1, "old")])
    table = ReceivedTable(spark, os.path.join(scratch, "table"), "T", SCHEMA)
    table.load(list_outbox(spark, landing))
    assert table.load(list_outbox(spark, later)).count() == 0
    assert held(table) == Counter([("20250101", 1, 1, "new")])


def test_changed_bytes_fail_the_sidecar(spark, scratch):
    """Same number of rows, one character more: several files, of which one was written anew."""
    landing = os.path.join(scratch, "landing")
    result = package(spark, landing, "20250101", 0, [(i, "x" * 50) for i in range(40)], cap=500)
    assert len(result.files) > 2
    rewrite(spark, result.data_paths[1], lambda text: text.replace(b"\r\n", b"y\r\n", 1))
    table = ReceivedTable(spark, os.path.join(scratch, "table"), "T", SCHEMA)
    assert [r.status for r in table.load(list_outbox(spark, landing)).collect()] == ["damaged"]
    assert table.rows().count() == 0


def test_own_columns_cannot_be_added_twice(spark, scratch):
    with pytest.raises(ValueError, match="retry"):
        ReceivedTable(spark, scratch, "T", T.StructType([T.StructField("Retry", T.LongType())]))


@pytest.mark.parametrize(("sql", "tables"), [
    ("SELECT * FROM User_Day u JOIN `db_dim`.Area_Dim a ON u.x = a.x WHERE y IN (SELECT y FROM c)", {"user_day", "db_dim.area_dim", "c"}),
    ("WITH t AS (SELECT * FROM a), u AS (SELECT * FROM t JOIN b) SELECT (SELECT max(x) FROM d) FROM u, T UNION SELECT * FROM e",
     {"a", "b", "d", "e"}),
    ("WITH a AS (SELECT * FROM a) SELECT * FROM a", {"a"}),
    ("SELECT 'x FROM hidden' -- FROM other\n FROM a WHERE EXISTS (WITH q AS (SELECT 1) SELECT * FROM q, r)", {"a", "r"}),
    ("SELECT * FROM a WHERE day = :period", {"a"}), ("SELECT 1", set()), ("SELECT * FROM", None)])
def test_tables_that_a_query_reads(spark, sql, tables):
    assert tables_read(spark, sql) == tables
