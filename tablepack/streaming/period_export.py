"""Exporting rows from a stream, one package for each period and sending.

A receiver takes the package with the highest retry, so every package holds
all rows of its period that have come so far. Each micro-batch is first kept
under the state folder, by period, and entered in a ledger; a batch that Spark
repeats after a stop finds its entry and is not kept twice. What the ledger
holds beyond the rows of a period's newest finished package is waiting. A
period is sent again under the next retry once as many rows wait as ``growth``
times those sent, or once rows have waited for ``patience`` batches, so the
work of sending stays in proportion to the rows. :meth:`PeriodExport.flush`
sends whatever waits, for the end of a day or of the stream.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablepack.functions.names import CHECK_BATCH_FILE, CHECK_SUFFIX, REGION, RunName, folder_text, folder_text_col
from tablepack.operators.layout import GIB
from tablepack.operators.outbox import list_outbox, newest_packages, package_totals_from_sidecars
from tablepack.plans.sink import Target, record_frame, runs_by_period, write_packages as write_package
from tablepack.sources.fs import HadoopFS

LEDGER_SCHEMA = "batch long, folder string, period string, n_rows long"


class PeriodExport:
    """Packages of one interface in ``outbox``, fed batch by batch; ``state`` keeps the rows and the ledger.

    ``render`` turns stored rows into the payload to export, which keeps ``period_col``. ``created`` gives
    a period's creation date; by default packages carry the day they are
    written. Rows without a period are kept, but belong to no package. The
    outbox must keep each period's newest package, and have one writer.
    """

    def __init__(self, spark: SparkSession, state: str, outbox: str, interface: str, period_col: str,
                 render: Callable[[DataFrame], DataFrame] = lambda rows: rows, growth: float = 1.0, patience: int = 24,
                 cap: int = GIB, created: Callable[[str], str] | None = None):
        self.spark, self.state, self.outbox = spark, state.rstrip("/"), outbox.rstrip("/")
        self.interface, self.period_col, self.render = interface, period_col, render
        self.growth, self.patience, self.cap, self.created = growth, patience, cap, created
        self._fs = HadoopFS(spark)
        self.kept: set[int] = set()
        # Of each period: batch, folder and rows of every batch that brought some.
        self.arrivals: dict[str, list[tuple[int, str, int]]] = defaultdict(list)
        if self._fs.exists(f"{self.state}/ledger"):
            for r in spark.read.schema(LEDGER_SCHEMA).json(f"{self.state}/ledger").orderBy("batch").collect():
                self._enter(r["batch"], r["folder"], r["period"], r["n_rows"])
        self.sent = self._finished()

    def _enter(self, batch: int, folder: str, period: str | None, n_rows: int) -> None:
        self.kept.add(batch)
        if period is not None:
            self.arrivals[period].append((batch, folder, n_rows))

    def _finished(self) -> dict[str, tuple[int, int]]:
        """Retry and rows of each period's newest finished package, from the outbox itself."""
        if not self._fs.exists(self.outbox):
            return {}
        listing = list_outbox(self.spark, self.outbox)
        newest = newest_packages(listing).where(F.col("interface") == self.interface)
        totals = package_totals_from_sidecars(listing).select("dir", "check_name", "n_rows")
        named = newest.withColumn("check_name", F.concat_ws(
            ".", "interface", "created", "period", "retry", F.lit(CHECK_BATCH_FILE), F.lit(REGION + CHECK_SUFFIX)))
        return {r["period"]: (int(r["retry"]), int(r["n_rows"]))
                for r in named.join(totals, ["dir", "check_name"]).collect()}

    def take(self, rows: DataFrame, batch_id: int) -> None:
        """Keep a micro-batch and send the periods that are due; made for ``foreachBatch``."""
        if batch_id not in self.kept:
            self._keep(rows, batch_id)
        self._send([p for p in self.arrivals if self._due(p, batch_id)])

    def flush(self) -> None:
        """Send every period for which rows wait."""
        self._send([p for p in self.arrivals if self._waiting(p)])

    def _keep(self, rows: DataFrame, batch_id: int) -> None:
        folder = f"rows/{batch_id}-{uuid.uuid4().hex}"
        period = F.col(self.period_col).cast("string")
        rows.withColumn("_period", folder_text_col(period)).write.partitionBy("_period").parquet(f"{self.state}/{folder}")
        counts = []
        if any("=" in e.name for e in self._fs.list(f"{self.state}/{folder}")):
            stored = self.spark.read.schema(rows.schema).parquet(f"{self.state}/{folder}")
            counts = stored.groupBy(period.alias("period")).count().collect()
        entries = [(r["period"], r["count"]) for r in counts] or [(None, 0)]
        self._fs.commit_text(f"{self.state}/ledger/{batch_id:012d}.json", "".join(
            json.dumps({"batch": batch_id, "folder": folder, "period": p, "n_rows": n}) + "\n" for p, n in entries))
        for p, n in entries:
            self._enter(batch_id, folder, p, n)

    def _waiting(self, period: str) -> int:
        return sum(n for _, _, n in self.arrivals[period]) - self.sent.get(period, (0, 0))[1]

    def _due(self, period: str, batch_id: int) -> bool:
        waiting, (_, sent) = self._waiting(period), self.sent.get(period, (0, 0))
        if not waiting:
            return False
        total = 0
        for batch, _, n in self.arrivals[period]:
            total += n
            if total > sent:
                return waiting >= self.growth * sent or batch_id - batch >= self.patience
        return False

    def _send(self, periods: list[str]) -> None:
        """Write the packages of ``periods`` together, from what is kept of each."""
        if not periods:
            return
        periods = sorted(periods)
        rows = self.spark.read.parquet(*[f"{self.state}/{folder}/_period={folder_text(p)}"
                                         for p in periods for _, folder, _ in self.arrivals[p]])
        records = record_frame(self.render(rows), "space", period_col=self.period_col)
        today = _dt.date.today().strftime("%Y%m%d")
        # An unfinished package of this retry, left by a stop, is replaced.
        targets = [Target(self.outbox, RunName(self.interface, self.created(p) if self.created else today, p,
                                               self.sent[p][0] + 1 if p in self.sent else 0)) for p in periods]
        for p, result in zip(periods, write_package(runs_by_period(records, periods), targets, self.cap), strict=True):
            self.sent[p] = (result.run.retry, result.n_rows)


def start_period_export(stream: DataFrame, export: PeriodExport, checkpoint_path: str, trigger_once: bool = False):
    """Start feeding a stream to ``export``; restart with the same checkpoint, state and outbox folders."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(export.take)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()
