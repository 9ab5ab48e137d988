"""Exporting from a stream: stops, repeated batches and late rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tablepack.operators.outbox import list_outbox
from tablepack.plans.reconcile import newest_read_back
from tablepack.streaming import period_export
from tablepack.streaming.period_export import PeriodExport, start_period_export

SCHEMA = "day string, id long"


def held(spark, outbox) -> dict:
    rows = newest_read_back(spark, list_outbox(spark, outbox)).collect()
    assert all(r.complete for r in rows)
    return {r.period: r.n_rows for r in rows}


def test_every_batching_ends_the_same(spark, scratch):
    rows = spark.range(600).select(F.concat(F.lit("2025010"), (F.col("id") % 3).cast("string")).alias("day"), "id")
    landing = os.path.join(scratch, "in")
    rows.unionByName(rows.where("id < 50")).repartition(5, F.xxhash64("id")).write.parquet(landing)
    for files in (1, 5):
        work = os.path.join(scratch, str(files))
        export = PeriodExport(spark, f"{work}/state", f"{work}/out", "T", "day")
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", files).parquet(landing)
        start_period_export(stream, export, f"{work}/checkpoint", trigger_once=True).awaitTermination()
        export.flush()
        assert held(spark, f"{work}/out") == {"20250100": 217, "20250101": 217, "20250102": 216}


def test_stops_lose_and_double_nothing(spark, scratch, monkeypatch):
    """Stopped before a package is written, and again when it stands but nothing else is known of it."""
    state, outbox = os.path.join(scratch, "state"), os.path.join(scratch, "out")
    batches = [spark.createDataFrame([("20250101", i) for i in range(n)] + [(None, 1)], SCHEMA) for n in (5, 3, 1)]
    new = lambda: PeriodExport(spark, state, outbox, "T", "day", patience=2)
    real = period_export.write_package

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(period_export, "write_package", stopped)
    with pytest.raises(RuntimeError):
        new().take(batches[0], 0)
    monkeypatch.setattr(period_export, "write_package", lambda *a, **k: real(*a, **k) and stopped())
    with pytest.raises(RuntimeError):
        new().take(batches[0], 0)
    monkeypatch.setattr(period_export, "write_package", real)
    export = new()
    export.take(batches[0], 0)
    assert held(spark, outbox) == {"20250101": 5} and export.sent == {"20250101": (0, 5)}
    # Fewer rows than were sent wait for the next ones, but not for ever.
    export.take(batches[1], 1)
    assert held(spark, outbox) == {"20250101": 5}
    export = new()
    export.take(batches[1], 1)
    export.take(batches[2].limit(0), 2)
    assert held(spark, outbox) == {"20250101": 5}
    export.take(batches[2].limit(0), 3)
    assert held(spark, outbox) == {"20250101": 8} and export.sent == {"20250101": (1, 8)}
    export.flush()
    assert export.sent == {"20250101": (1, 8)}


def test_periods_are_sent_together(spark, scratch, monkeypatch):
    real, calls = period_export.write_package, []
    monkeypatch.setattr(period_export, "write_package", lambda *a, **k: calls.append(1) or real(*a, **k))
    export = PeriodExport(spark, os.path.join(scratch, "state"), os.path.join(scratch, "out"), "T", "day")
    export.take(spark.createDataFrame([(f"2025010{i % 5}", i) for i in range(20)], SCHEMA), 0)
    assert len(calls) == 1 and held(spark, os.path.join(scratch, "out")) == {f"2025010{i}": 4 for i in range(5)}
