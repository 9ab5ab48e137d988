"""Loading received packages into a table by period.

Of each period the table shows the complete package with the highest retry
whose DATA files agree with their VAL sidecars. Rows are written to a new
folder first; a small commit file then makes a period's new rows visible and
its old ones invisible in one step. Loading again, or loading packages in
another order, ends with the same table. Nothing that was loaded is deleted:
rows of replaced packages stay in their folders, unread.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablepack.functions.names import folder_text, folder_text_col, run_of
from tablepack.operators.outbox import PACKAGE_KEY, VAL_PATTERN, package_completeness, package_files
from tablepack.sources.fs import HadoopFS
from tablepack.sources.package import data_lines, typed_lines

COMMIT_SCHEMA = "period string, retry int, created string, folder string, n_rows long"
REPORT_SCHEMA = "interface string, period string, retry int, created string, status string, n_rows bigint"


class ReceivedTable:
    """The rows of one interface's packages by period, kept under ``path``.

    ``schema`` names and types the fields of a record; it can't have columns
    called period or retry, which the table adds.
    """

    def __init__(self, spark: SparkSession, path: str, interface: str, schema: T.StructType):
        taken = {"period", "retry", "file_name", "n_bytes"} & {name.lower() for name in schema.names}
        if taken:
            raise ValueError(f"columns {', '.join(sorted(taken))} are added by the table itself")
        self.spark, self.path, self.interface, self.schema = spark, path.rstrip("/"), interface, schema
        self._fs = HadoopFS(spark)

    def _current(self) -> DataFrame:
        """The commit that counts for each period: the highest retry."""
        folder = f"{self.path}/commits"
        if not self._fs.exists(folder):
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        latest = F.max(F.struct("retry", "created", "folder", "n_rows")).alias("latest")
        return self.spark.read.schema(COMMIT_SCHEMA).json(folder).groupBy("period").agg(latest).select("period", "latest.*")

    def rows(self) -> DataFrame:
        """All rows that count: period, retry and the record's own columns."""
        folders = [r["folder"] for r in self._current().where("n_rows > 0").collect()]
        whole = T.StructType([T.StructField("period", T.StringType()), T.StructField("retry", T.IntegerType()),
                              *self.schema.fields])
        if not folders:
            return self.spark.createDataFrame([], whole)
        return self.spark.read.schema(whole).parquet(*[f"{self.path}/{f}" for f in folders])

    def load(self, listing: DataFrame) -> DataFrame:
        """Take in what a landing folder holds, given its listing, and report on each package looked at.

        Status: ``loaded``; ``damaged`` when rows or bytes of a DATA file
        differ from its VAL, in which case the next lower retry is tried; or
        ``incomplete``. Packages no newer than what the table shows are left
        alone and not reported.
        """
        listing = listing.where(F.col("path").isNotNull())
        current = self._current().select("period", F.struct("retry", "created").alias("shown"))
        age = F.struct(F.col("retry").try_cast("int").alias("retry"), "created")
        newer = package_completeness(listing).join(current, "period", "left").where(F.col("shown").isNull() | (age > F.col("shown")))
        found = newer.select(*PACKAGE_KEY, F.col("retry").try_cast("int").alias("number"), "complete").collect()
        waiting = [p for p in found if p["interface"] == self.interface and p["number"] is not None]
        report = [(p["interface"], p["period"], p["number"], p["created"], "incomplete", None)
                  for p in waiting if not p["complete"]]
        todo: dict[str, list] = {}
        for p in sorted((p for p in waiting if p["complete"]), key=lambda p: (p["number"], p["created"])):
            todo.setdefault(p["period"], []).append(p)
        while todo:
            # The newest package of every period at once; where it is damaged, the one before it comes next.
            batch = [packages.pop() for packages in todo.values()]
            good = self._take(listing, batch)
            for p in batch:
                n = good.get((p["dir"], p["created"], p["period"], p["retry"]))
                report.append((p["interface"], p["period"], p["number"], p["created"],
                               "damaged" if n is None else "loaded", n))
                if n is not None or not todo[p["period"]]:
                    del todo[p["period"]]
        return self.spark.createDataFrame(report, REPORT_SCHEMA)

    def _take(self, listing: DataFrame, packages: list) -> dict[tuple, int]:
        """Write the packages' rows, at most one package for each period, and commit those that agree with
        their VALs; returns the rows of each committed package."""
        spark = self.spark
        runs = {(p["dir"], ".".join(p[k] for k in PACKAGE_KEY[1:])): p for p in packages}
        wanted = spark.createDataFrame(list(runs), "dir string, run string")
        files = package_files(listing).withColumn("run", run_of(F.col("stem"))).join(F.broadcast(wanted), ["dir", "run"])
        vals = files.where("kind = 'VAL'").select(
            "stem", *[F.regexp_extract("content", VAL_PATTERN, i + 1).alias(f"val{i}") for i in range(3)])
        stated = files.where("kind = 'DATA'").join(vals, "stem").select(
            "dir", "run", "path", "file_name", (F.col("val0") == F.col("file_name")).alias("named"),
            F.col("val1").try_cast("long").alias("val_bytes"), F.col("val2").try_cast("long").alias("val_rows")).collect()

        run = uuid.uuid4().hex
        target = f"{self.path}/rows/{run}"
        owner = {f["file_name"]: runs[f["dir"], f["run"]] for f in stated}
        names = spark.createDataFrame([(name, p["period"], p["number"]) for name, p in owner.items()],
                                      "file_name string, period string, retry int")
        typed = typed_lines(data_lines(spark, [f["path"] for f in stated], skip_corrupt=True), self.schema)
        # One row for each DATA file, so this side is small beside the records.
        placed = typed.join(F.broadcast(names), "file_name")
        placed.withColumn("part", folder_text_col(F.col("period"))).write.partitionBy("part").parquet(target)
        written = spark.read.schema("file_name string, n_bytes long").parquet(target)
        found = {r["file_name"]: (r["b"], r["r"]) for r in written.groupBy("file_name").agg(
            F.sum("n_bytes").alias("b"), F.count(F.lit(1)).alias("r")).collect()}

        folders = {e.name for e in self._fs.list(target)}
        good = {}
        for (folder, run_name), p in runs.items():
            own = [f for f in stated if (f["dir"], f["run"]) == (folder, run_name)]
            if not all(f["named"] and found.get(f["file_name"], (0, 0)) == (f["val_bytes"], f["val_rows"]) for f in own):
                continue
            n = sum(f["val_rows"] for f in own)
            part = f"part={folder_text(p['period'])}"
            rows = f"rows/{run}/{part}" if part in folders else None
            self._fs.commit_text(f"{self.path}/commits/{run}-{part}.json", json.dumps(
                {"period": p["period"], "retry": p["number"], "created": p["created"], "folder": rows, "n_rows": n}))
            good[(p["dir"], p["created"], p["period"], p["retry"])] = n
        return good
