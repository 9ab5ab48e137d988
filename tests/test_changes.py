"""Changes between periods, and quarantined rows that are sent again."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tablepack.plans.changes import export_changes, period_changes
from tablepack.plans.quarantine import Quarantine
from tablepack.sources.package import data_lines, package_scan


def created(period: str) -> str:
    return "20250109"


def test_changes_rebuild_every_period(spark, scratch):
    """Customers come, change, go and return; versions tie; one row repeats; the third day changes nothing."""
    rows = [("20250101", 1, "1", "a"), ("20250101", 1, "2", "b"), ("20250101", 2, "1", "x"), ("20250101", 2, "1", "y"),
            ("20250102", 1, "1", "b"), ("20250102", 3, "1", None), ("20250102", 3, "1", None),
            ("20250103", 1, "1", "b"), ("20250103", 3, "1", None),
            ("20250105", 1, "1", "中"), ("20250105", 2, "1", "y")]
    table = spark.createDataFrame(rows, "day string, id long, version string, name string")
    changes = period_changes(table, "day", "id", ["version"], ["id", "name"])
    periods = ["20250101", "20250102", "20250103", "20250105"]
    results = export_changes(changes, periods, scratch, "T", created)
    schema = table.select(F.lit("").alias("change"), "id", "name").schema
    held: dict[int, str | None] = {}
    days = []
    for result in results:
        sent = [tuple(r)[1:] for r in package_scan(spark, result.data_paths, schema).collect()]
        for change, key, name in sent:
            assert (key in held) == (change != "added")
            if change == "removed":
                assert held.pop(key) == name
            else:
                held[key] = name
        days.append((len(sent), dict(held)))
    assert days == [(2, {1: "b", 2: "y"}), (2, {1: "b", 3: None}), (0, {1: "b", 3: None}), (3, {1: "中", 2: "y"})]


def test_quarantined_rows_are_sent_again_once(spark, scratch):
    """Rows with line breaks, one twice; a day of bad rows only; a clean day. The breaks are made up for the test."""
    rows = [("20250101", "a\tb\r\n"), ("20250101", "a\tb\r\n"), ("20250101", "中"), ("20250102", "\n"), ("20250103", "c"),
            ("20250103", None)]
    table = spark.createDataFrame(rows, "day string, text string")
    quarantine = Quarantine(spark, f"{scratch}/quarantine", f"{scratch}/outbox", "T", created)
    first = {r.run.period: r.n_rows for r in quarantine.export(table, "day")}
    assert first == {"20250101": 1, "20250102": 0, "20250103": 2}
    assert quarantine.replay() == ["20250101", "20250102"] and quarantine.replay() == []
    assert Counter((r.text, r._replayed) for r in quarantine.rows().collect()) == {("a\tb\r\n", True): 2, ("\n", True): 1}
    paths = [f"{quarantine.outbox}/{e.name}" for e in quarantine.fs.list(quarantine.outbox) if ".01.001." in e.name and "DATA" in e.name]
    lines = data_lines(spark, paths).select(F.decode(F.col("value").cast("binary"), "GBK")).collect()
    assert Counter(r[0] for r in lines) == {"20250101\ta b  ": 2, "20250101\t中": 1, "20250102\t ": 1}


def test_nothing_to_quarantine(spark, scratch):
    quarantine = Quarantine(spark, f"{scratch}/quarantine", f"{scratch}/outbox", "T", created)
    quarantine.export(spark.createDataFrame([("20250101", "a")], "day string, text string"), "day")
    assert quarantine.replay() == [] and quarantine.rows().count() == 0
