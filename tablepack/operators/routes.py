"""Stored export jobs: their receivers, delivery routes and validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablepack.operators.outbox import PACKAGE_LISTING_SQL, package_listing

JOB_COLUMNS = ("id", "table_name", "payload", "mode", "location", "coalesce", "ftp_id", "source_table")
VALID_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")


def job_config_scan(jobs: DataFrame, job_ids: Sequence[int]) -> DataFrame:
    """The stored rows of the requested jobs, unchanged; fails on an unknown id.

    The check runs eagerly on the (small) set of requested ids, so nothing
    downstream starts for a request naming a job that does not exist.
    """
    wanted = sorted(set(int(i) for i in job_ids))
    found = {r["id"] for r in jobs.where(F.col("id").isin(wanted)).select("id").distinct().collect()}
    missing = [i for i in wanted if i not in found]
    if missing:
        raise LookupError(f"no export job with id {', '.join(map(str, missing))}")
    return jobs.where(F.col("id").isin(wanted)).select(*JOB_COLUMNS).dropDuplicates(["id"])


def source_dir(location: Column) -> Column:
    """A job's output folder without trailing slashes."""
    return F.regexp_replace(location, "/+$", "")


def target_address(hostname: Column, port: Column, location: Column) -> Column:
    """``ftp://host[:port][/location]``; never holds a user name or password."""
    port_part = F.when(port.isNotNull() & (F.trim(port) != ""), F.concat(F.lit(":"), port)).otherwise(F.lit(""))
    loc = F.regexp_replace(location, "^/+|/+$", "")
    loc_part = F.when(loc.isNotNull() & (loc != ""), F.concat(F.lit("/"), loc)).otherwise(F.lit(""))
    return F.concat(F.lit("ftp://"), F.trim(hostname), port_part, loc_part)


def delivery_routes(jobs: DataFrame, targets: DataFrame, job_ids: Sequence[int] | None = None) -> DataFrame:
    """Per requested job: source folder, receiver and target address (NULL when
    the job has no receiver). Only the requested jobs appear."""
    chosen = jobs if job_ids is None else jobs.where(F.col("id").isin([int(i) for i in job_ids]))
    t = targets.select(
        F.col("id").alias("receiver_id"), F.col("hostname").alias("_h"), F.col("port").alias("_p"),
        F.col("location").alias("_l"),
    )
    routed = chosen.join(t, chosen["ftp_id"] == t["receiver_id"], "left")
    return routed.select(
        F.col("id").alias("job_id"), F.col("table_name").alias("interface_name"),
        source_dir(F.col("location")).alias("source_dir"), "receiver_id",
        F.when(F.col("receiver_id").isNotNull(), target_address(F.col("_h"), F.col("_p"), F.col("_l"))).alias("target"),
    )


DELIVERY_ROUTES_SQL = """
SELECT j.id AS job_id, j.table_name AS interface_name, regexp_replace(j.location, '/+$', '') AS source_dir,
       t.id AS receiver_id,
       CASE WHEN t.id IS NOT NULL THEN
         'ftp://' || trim(t.hostname)
         || CASE WHEN t.port IS NOT NULL AND trim(t.port) <> '' THEN ':' || t.port ELSE '' END
         || CASE WHEN regexp_replace(t.location, '^/+|/+$', '', 'g') <> '' THEN '/' || regexp_replace(t.location, '^/+|/+$', '', 'g') ELSE '' END
       END AS target
FROM export_jobs j LEFT JOIN ftp_targets t ON j.ftp_id = t.id
"""


def quoted_placeholder(payload: Column) -> Column:
    """Whether a ``?`` stands inside a single-quoted literal of the SQL text."""
    pieces = F.split(payload, "'", -1)
    return F.exists(F.filter(pieces, lambda x, i: (i % 2 == 1) & x.contains("?")), lambda x: F.lit(True))


def job_definition_lint(jobs: DataFrame, targets: DataFrame) -> DataFrame:
    """Jobs that would fail or misbehave in a batch, with their problems in order:
    mode, coalesce, receiver, duplicate_name, quoted_placeholder."""
    ids = targets.select(F.col("id").alias("_tid")).distinct()
    names = jobs.groupBy("table_name").agg(F.count(F.lit(1)).alias("_same_name"))
    j = jobs.join(ids, jobs["ftp_id"] == ids["_tid"], "left").join(names, "table_name", "left")
    problems = F.concat_ws(
        ",",
        F.when(F.col("mode").isNull() | ~F.lower("mode").isin(*VALID_MODES), F.lit("mode")),
        F.when(F.col("coalesce").isNull() | (F.col("coalesce") < 1), F.lit("coalesce")),
        F.when(F.col("ftp_id").isNull() | F.col("_tid").isNull(), F.lit("receiver")),
        F.when(F.col("_same_name") > 1, F.lit("duplicate_name")),
        F.when(quoted_placeholder(F.col("payload")), F.lit("quoted_placeholder")),
    )
    return j.select(F.col("id").alias("job_id"), "table_name", problems.alias("problems")).where(
        F.col("problems") != ""
    )


JOB_DEFINITION_LINT_SQL = """
WITH j AS (
  SELECT e.*, t.id AS tid, count(*) OVER (PARTITION BY e.table_name) AS same_name
  FROM export_jobs e LEFT JOIN ftp_targets t ON e.ftp_id = t.id
), p AS (
  SELECT id AS job_id, table_name, concat_ws(',',
    CASE WHEN mode IS NULL OR lower(mode) NOT IN ('overwrite','append','ignore','error','errorifexists') THEN 'mode' END,
    CASE WHEN coalesce IS NULL OR coalesce < 1 THEN 'coalesce' END,
    CASE WHEN ftp_id IS NULL OR tid IS NULL THEN 'receiver' END,
    CASE WHEN same_name > 1 THEN 'duplicate_name' END,
    CASE WHEN len(list_filter(list_zip(string_split(payload, ''''), range(len(string_split(payload, '''')))),
                              lambda x: x[2] % 2 = 1 AND contains(x[1], '?'))) > 0 THEN 'quoted_placeholder' END
  ) AS problems FROM j
)
SELECT * FROM p WHERE problems <> ''
"""


def delivery_plan(listing: DataFrame, jobs: DataFrame, targets: DataFrame) -> DataFrame:
    """Every package file with each job whose folder holds it, its phase and its
    target path (NULL when the job has no receiver)."""
    files = package_listing(listing)
    routes = delivery_routes(jobs, targets)
    return files.join(routes, files["dir"] == routes["source_dir"]).select(
        "path", "job_id", "phase",
        F.when(F.col("target").isNotNull(), F.concat(F.col("target"), F.lit("/"), F.col("file_name"))).alias("target"),
    )


DELIVERY_PLAN_SQL = "WITH files AS (" + PACKAGE_LISTING_SQL + "), routes AS (" + DELIVERY_ROUTES_SQL + """)
SELECT f.path, r.job_id, f.phase, CASE WHEN r.target IS NOT NULL THEN r.target || '/' || f.file_name END AS target
FROM files f JOIN routes r ON f.dir = r.source_dir
"""
