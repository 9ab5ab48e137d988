"""Announcing packages as their files arrive in the outbox.

The input is a stream of listing rows (``path``, ``length``,
``modification_time``, ``content``), for instance files of a listing landing
in a folder. State is kept per package: the latest entry of each of its files.
A package is complete when it has its CHECK, DATA ids 1..n without gaps, every
DATA paired with a VAL of the same stem and vice versa, and no empty DATA.

Two outputs are kept:

* the announcement log, where a package appears once, in the batch in which
  it first became complete -- entries that arrive again never announce it
  twice, also across restarts from the checkpoint;
* the package table, upserted every batch: one row per package seen so far, with
  the time of its latest file and whether it is complete over all arrivals.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from tablepack.functions.names import dir_of, file_name_of, kind_of, stem_fields, stem_of
from tablepack.operators.outbox import PACKAGE_COMPLETENESS_SQL, _FILES_SQL
from tablepack.session import ship_with_tasks
from tablepack.streaming.upsert import upsert

ship_with_tasks(__name__)

PACKAGE_KEY = ["dir", "interface", "created", "period", "retry"]

ANNOUNCE_SCHEMA = T.StructType([
    T.StructField("dir", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("n_data", T.LongType()),
    T.StructField("ready_at", T.TimestampNTZType()),
])

UPDATE_SCHEMA = T.StructType([
    T.StructField("package", T.StringType()),
    *ANNOUNCE_SCHEMA.fields,
    T.StructField("complete", T.BooleanType()),
    T.StructField("first_time", T.BooleanType()),
])

STATE_SCHEMA = T.StructType([
    T.StructField("paths", T.ArrayType(T.StringType())),
    T.StructField("kinds", T.ArrayType(T.StringType())),
    T.StructField("stems", T.ArrayType(T.StringType())),
    T.StructField("file_ids", T.ArrayType(T.StringType())),
    T.StructField("lengths", T.ArrayType(T.LongType())),
    T.StructField("times", T.ArrayType(T.LongType())),
    T.StructField("announced", T.BooleanType()),
])


def package_arrivals(listing: DataFrame) -> DataFrame:
    """Listing rows of package files with their package key and name fields."""
    files = listing.withColumn("file_name", file_name_of(F.col("path")))
    files = files.withColumn("kind", kind_of(F.col("file_name"))).where(F.col("kind").isNotNull())
    files = files.withColumn("dir", dir_of(F.col("path"))).withColumn("stem", stem_of(F.col("file_name"), F.col("kind")))
    fields = stem_fields(F.col("stem"))
    # Local date-times are counted as if in UTC, whatever the session's time zone.
    as_utc = F.convert_timezone(F.lit("UTC"), F.current_timezone(), F.col("modification_time")).cast("timestamp")
    files = files.select(
        "path", "kind", "stem", "length", F.unix_micros(as_utc).alias("t_us"),
        "dir", *[fields[k].alias(k) for k in ("interface", "created", "period", "retry", "file_id")],
    )
    return files.where(F.col("interface").isNotNull())


def _complete(entries: dict) -> tuple[bool, int, int]:
    """(complete, n_data, latest arrival in microseconds) of a package's files."""
    data = {s: (fid, ln) for p, (k, s, fid, ln, t) in entries.items() if k == "DATA"}
    vals = {s for p, (k, s, fid, ln, t) in entries.items() if k == "VAL"}
    has_check = any(k == "CHECK" for (k, s, fid, ln, t) in entries.values())
    ids = set()
    for fid, _ in data.values():
        ids.add(int(fid) if fid is not None and fid.isdigit() else -1)
    n = len(data)
    ok = (
        has_check and n >= 1 and ids == set(range(1, n + 1)) and set(data) == vals
        and all(ln is not None and ln > 0 for _, ln in data.values())
    )
    latest = max(t for (k, s, fid, ln, t) in entries.values())
    return ok, n, latest


def _watch(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    d, interface, created, period, retry = key
    entries: dict[str, tuple] = {}
    announced = False
    if state.exists:
        (paths, kinds, stems, fids, lengths, times, announced) = state.get
        for p, k, s, f, ln, t in zip(paths, kinds, stems, fids, lengths, times):
            entries[p] = (k, s, f, ln, t)
    for pdf in batches:
        for r in pdf.itertuples(index=False):
            old = entries.get(r.path)
            if old is None or r.t_us >= old[4]:
                entries[r.path] = (r.kind, r.stem, r.file_id, int(r.length), int(r.t_us))
    ok, n_data, latest = _complete(entries)
    checks = [p for p, e in entries.items() if e[0] == "CHECK"]
    check = checks[0].rsplit("/", 1)[-1] if checks else f"{interface}.{created}.{period}.{retry}.000.000.841.CHECK"
    first_time = ok and not announced
    announced = announced or ok
    package = "/".join([d, interface, created, period, retry])
    out = [(package, d, check, n_data, pd.Timestamp(latest, unit="us"), ok, first_time)]
    items = list(entries.items())
    state.update((
        [p for p, _ in items], [e[0] for _, e in items], [e[1] for _, e in items], [e[2] for _, e in items],
        [e[3] for _, e in items], [e[4] for _, e in items], announced,
    ))
    yield pd.DataFrame(out, columns=[f.name for f in UPDATE_SCHEMA.fields])


def package_updates(listing_stream: DataFrame) -> DataFrame:
    """A stream of the current state of every package touched by a batch (update mode)."""
    return package_arrivals(listing_stream).groupBy(*PACKAGE_KEY).applyInPandasWithState(
        _watch, UPDATE_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )


READY_SCHEMA = T.StructType(UPDATE_SCHEMA.fields[:-1])


def start_watch(listing_stream: DataFrame, output_dir: str, checkpoint_path: str, trigger_once: bool = False):
    """Start the watch: announcements go to ``{output_dir}/announced`` (one
    folder per batch, rewritten if the batch is retried), the package table to
    ``{output_dir}/ready``."""
    spark = listing_stream.sparkSession
    out = output_dir.rstrip("/")

    def batch(updates: DataFrame, batch_id: int) -> None:
        updates = updates.cache()
        (updates.where("first_time").select(*[f.name for f in ANNOUNCE_SCHEMA.fields])
         .write.mode("overwrite").parquet(f"{out}/announced/batch={batch_id}"))
        upsert(spark, f"{out}/ready", updates.select(*READY_SCHEMA.names), ["package"], "dir", READY_SCHEMA)
        updates.unpersist()

    writer = (
        package_updates(listing_stream).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path).foreachBatch(batch)
    )
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_ready(spark, output_dir: str) -> DataFrame:
    """Packages complete over everything that has arrived."""
    return spark.read.schema(READY_SCHEMA).parquet(f"{output_dir.rstrip('/')}/ready").where("complete").select(
        *[f.name for f in ANNOUNCE_SCHEMA.fields]
    )


def read_announced(spark, output_dir: str) -> DataFrame:
    """The announcement log: each package once, when it first became complete."""
    return spark.read.parquet(f"{output_dir.rstrip('/')}/announced").select(*[f.name for f in ANNOUNCE_SCHEMA.fields])


# DuckDB SQL over the whole listing stating the packages a watch ends with.
ANNOUNCED_PACKAGES_SQL = "WITH pk AS (" + PACKAGE_COMPLETENESS_SQL + "), " + _FILES_SQL.replace(
    "arg_max(content, modification_time) AS content",
    "arg_max(content, modification_time) AS content, max(modification_time) AS mtime",
).replace("SELECT path, length, content, regexp_extract", "SELECT path, length, content, mtime, regexp_extract").replace(
    "SELECT path, dir, file_name, kind, length, content, stem,",
    "SELECT path, dir, file_name, kind, length, content, stem, mtime,",
) + """
SELECT pk.dir, c.file_name AS check_name, pk.n_data, max(f.mtime) AS ready_at
FROM pk JOIN files f USING (dir, interface, created, period, retry)
JOIN files c ON c.kind = 'CHECK' AND c.dir = pk.dir AND c.interface = pk.interface AND c.created = pk.created
            AND c.period = pk.period AND c.retry = pk.retry
WHERE pk.complete
GROUP BY pk.dir, c.file_name, pk.n_data
"""
