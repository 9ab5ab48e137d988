"""Exporting clean rows at once, and the rest after repair.

Rows whose text holds TAB, CR or LF would break records. They are set aside as
they are, and the period's first package holds all other rows. Replaying sends
each such period whole once more, under the next retry: the first package's
own records and the repaired rows, in which each such character is a space.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablepack.functions.names import RunName
from tablepack.operators.quality import split_offending
from tablepack.plans.export import run_grouped
from tablepack.plans.sink import PackageResult, record_frame, write_package, write_records
from tablepack.sources.fs import HadoopFS
from tablepack.sources.package import data_lines


class Quarantine:
    """One interface's quarantined rows under ``path``, and its packages in ``outbox``.

    ``created`` gives the creation date that a period's packages carry.
    """

    def __init__(self, spark: SparkSession, path: str, outbox: str, interface: str, created: Callable[[str], str]):
        self.spark, self.path, self.outbox = spark, path.rstrip("/"), outbox.rstrip("/")
        self.interface, self.created = interface, created
        self.fs = HadoopFS(spark)

    def export(self, rows: DataFrame, period_col: str) -> list[PackageResult]:
        """Set bad rows aside and write one package of clean rows for each period, as retry 0.

        A period with bad rows only gets an empty package. Every row needs a
        period. A quarantine takes one table; another export fails.
        """
        periods = [r[0] for r in rows.select(period_col).distinct().collect()]
        if None in periods:
            raise ValueError(f"rows without a {period_col} belong to no package")
        bad, clean = split_offending(rows)
        # Set aside first: whatever stops the run, no row is in neither place.
        bad.withColumn("_period", F.col(period_col).cast("string")).sortWithinPartitions("_period").write.parquet(f"{self.path}/rows")

        def task(period: str):
            return lambda: write_package(clean.where(F.col(period_col) == period), self.outbox, self.interface, period, 0,
                                         created=self.created(period), mode="append")

        return run_grouped([(period, task(period)) for period in sorted(periods)])

    def rows(self) -> DataFrame:
        """The quarantined rows as they came, with their ``_period`` and whether it was ``_replayed``."""
        done = [e.name for e in self.fs.list(f"{self.path}/replayed")]
        return self.spark.read.parquet(f"{self.path}/rows").withColumn("_replayed", F.col("_period").isin(done))

    def replay(self) -> list[str]:
        """Send each period with quarantined rows whole, as retry 1; returns the periods sent. Replaying again sends nothing.

        A replay that stopped goes on where it was: a finished package isn't sent twice.
        """
        waiting = self.rows().where("not _replayed")
        periods = sorted(r[0] for r in waiting.select("_period").distinct().collect())
        names = [e.name for e in self.fs.list(self.outbox)]

        def task(period: str):
            def run() -> bool:
                first, again = (RunName(self.interface, self.created(period), period, retry) for retry in (0, 1))
                sent = again.check_name not in names
                if sent:
                    stem = f"{first.run_stem}."
                    paths = [f"{self.outbox}/{n}" for n in names if n.startswith(stem) and ".DATA" in n]
                    before = data_lines(self.spark, paths).select(F.col("value").cast("binary").alias("body"), "n_bytes")
                    repaired = record_frame(waiting.where(F.col("_period") == period).drop("_period", "_replayed"), "space")
                    write_records(before.unionByName(repaired), self.outbox, self.interface, period, 1,
                                  created=self.created(period), mode="append")
                self.fs.write_text(f"{self.path}/replayed/{period}", again.check_name, overwrite=True)
                return sent
            return run

        sent = run_grouped([(period, task(period)) for period in periods])
        return [period for period, new in zip(periods, sent, strict=True) if new]
