"""Export jobs: single runs, batches, backfills, reruns and package checks.

Packages are written under ``outbox_root`` (a new folder under the session's
shared folder unless given), at each job's stored location below it. Audit
rows are appended to a store whose reads include the estate's own logs.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt
import logging
import uuid as _uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablepack.estate.layout import ACCOUNT_DETAIL_JOB, LAYOUT_PERIOD
from tablepack.functions.names import CHECK_SUFFIX, DATA_SUFFIX, VAL_SUFFIX, kind_of
from tablepack.operators.audit import checked_retry, latest_run_per_period, logged_time
from tablepack.plans import export as ex
from tablepack.plans.reconcile import reconcile_export as reconcile
from tablepack.plans.sink import PackageResult, normalize_mode, write_package as write
from tablepack.plans.store import AuditStore
from tablepack.session import new_work_dir
from tablepack.sources.fs import HadoopFS
from tablepack.sources.package import data_file_counts, package_scan as scan, small_file_texts
from tablepack.sources.payload import fill_placeholders, payload_query, period_for, tables_read, try_payload_query
from tablepack.sources.tables import read_table, register_by_period, register_tables

log = logging.getLogger(__name__)

RUN_NAMESPACE = _uuid.UUID("6f1c2a4e-5b7d-4c3e-9a8f-0d1e2f3a4b5c")

RESULT_COLUMNS = ["interface_name", "period", "retry", "check_name", "n_files", "n_rows", "n_bytes",
                  "source_rows", "ok"]


def run_uuid_for(job_id: int, period: str, attempt: int = 0) -> str:
    """A stable run id for a job, period and attempt (dashless, lower case)."""
    return _uuid.uuid5(RUN_NAMESPACE, f"{job_id}:{period}:{attempt}").hex


def created_for(period: str) -> str:
    """The creation date a run of a period gets in these jobs: the next day
    (the first day of the next month for monthly periods)."""
    if len(period) == 6:
        y, m = int(period[:4]), int(period[4:])
        return f"{y + m // 12}{m % 12 + 1:02d}01"
    day = _dt.datetime.strptime(period, "%Y%m%d").date() + _dt.timedelta(days=1)
    return day.strftime("%Y%m%d")


class Estate:
    """The session, tables, audit store and outbox folder of a run of jobs."""

    def __init__(self, spark: SparkSession, root: str, work_dir: str | None = None, label: str = "exports"):
        self.spark = spark
        self.root = root
        self.work = (work_dir or new_work_dir(spark, label)).rstrip("/")
        register_tables(spark, root)
        self.jobs_df = read_table(spark, root, "export_jobs")
        self.store = AuditStore(spark, f"{self.work}/audit", {
            name: read_table(spark, root, name) for name in ("run_log", "file_log", "check_log")
        })
        self.outbox = f"{self.work}/outbox"
        self.jobs = {j.id: j for j in ex.load_jobs(self.jobs_df)}
        self.retries: ex.RetryBook | None = None

    def job(self, job_id: int) -> ex.ExportJob:
        if int(job_id) not in self.jobs:
            raise LookupError(f"no export job with id {job_id}")
        return self.jobs[int(job_id)]

    def plan(self, pairs) -> None:
        """Read the retries of a batch's (interface, period) pairs at once."""
        self.retries = ex.RetryBook(self.store, pairs)

    def run(self, job_id: int, period: str, mode: str | None = None, **kwargs) -> ex.RunOutcome:
        job = self.job(job_id)
        if mode:
            job = dataclasses.replace(job, mode=mode)
        kwargs.setdefault("created", created_for(period))
        kwargs.setdefault("run_uuid", run_uuid_for(job_id, period))
        kwargs.setdefault("retries", self.retries)
        return ex.export_job(self.spark, job, period, self.store, outbox_root=self.outbox, **kwargs)


def _outcomes(spark: SparkSession, outcomes) -> DataFrame:
    return ex.outcomes_frame(spark, outcomes)


def export_job(spark: SparkSession, root: str, job_id: int = 1001, period: str = "20241206") -> DataFrame:
    """Run one stored job for one period; one result row."""
    estate = Estate(spark, root, label="export-job")
    return _outcomes(spark, [estate.run(job_id, period)])


def _fixed_clock(begin: _dt.datetime, seconds: float):
    times = iter([begin, begin + _dt.timedelta(seconds=seconds)])
    return lambda: next(times)


def run_log_entry(spark: SparkSession, root: str, job_id: int = 1001, period: str = "20241206") -> DataFrame:
    """The run_log row a finished run appends, read back from the audit store."""
    estate = Estate(spark, root, label="run-log-entry")
    run_uuid = run_uuid_for(job_id, period)
    clock = _fixed_clock(_dt.datetime(2024, 12, 7, 2, 0, 0), 95.5)
    estate.run(job_id, period, run_uuid=run_uuid, clock=clock)
    return estate.store.appended("run_log").where(F.col("uuid") == run_uuid)


def file_log_entries(spark: SparkSession, root: str, job_id: int = ACCOUNT_DETAIL_JOB,
                     period: str = LAYOUT_PERIOD, cap: int = 1 << 20) -> DataFrame:
    """The file_log rows of a multi-file run, read back from the audit store."""
    estate = Estate(spark, root, label="file-log-entries")
    run_uuid = run_uuid_for(job_id, period)
    estate.run(job_id, period, run_uuid=run_uuid, cap=cap)
    return estate.store.appended("file_log").where(F.col("uuid") == run_uuid)


def package_files_read_back(spark: SparkSession, result: PackageResult) -> DataFrame:
    """Per DATA file of a written package, read from disk: name, id, bytes, lines,
    and whether its VAL holds exactly the name, bytes and lines found."""
    ids = spark.createDataFrame([(f.data_name, f.file_id, f.val_name) for f in result.files],
                                "data_name string, file_id int, val_name string")
    counts = data_file_counts(spark, result.directory, [f.data_name for f in result.files]).withColumnRenamed(
        "file_name", "data_name"
    )
    vals = small_file_texts(spark, result.val_paths).withColumnRenamed("file_name", "val_name")
    expected_val = F.concat_ws("\t", "data_name", F.col("n_bytes").cast("string"), F.col("n_rows").cast("string"))
    return ids.join(counts, "data_name").join(vals, "val_name", "left").select(
        "data_name", "file_id", "n_bytes", "n_rows",
        F.coalesce(F.col("text") == F.concat(expected_val, F.lit("\r\n")), F.lit(False)).alias("val_ok"),
    )


def export_usage_day_capped(spark: SparkSession, root: str, period: str = LAYOUT_PERIOD,
                            cap: int = 1 << 20) -> DataFrame:
    """One day of the skewed usage table as a multi-file package under a 1 MiB cap."""
    register_tables(spark, root)
    job = ex.load_job(read_table(spark, root, "export_jobs"), ACCOUNT_DETAIL_JOB)
    out = new_work_dir(spark, "usage-day")
    result = write(payload_query(spark, job.payload, period), out, job.table_name, period, 0,
                   created=created_for(period), mode="errorifexists", cap=cap, on_delimiter="space")
    return package_files_read_back(spark, result)


def write_package(spark: SparkSession, root: str, day: str = "20241203", interface: str = "WTX_USER_D_00") -> DataFrame:
    """One day of the user table written as a package, as read back from disk."""
    from tablepack.estate.quality import USER_EXPORT_COLUMNS
    rows = read_table(spark, root, "user_day").where(F.col("stat_date") == day).select(*USER_EXPORT_COLUMNS)
    result = write(rows, new_work_dir(spark, "write-package"), interface, day, 0, created=created_for(day),
                   mode="overwrite", on_delimiter="space")
    return package_files_read_back(spark, result)


def _folder_report(spark: SparkSession, directory: str) -> DataFrame:
    """Every package file of a folder: name, kind, size (decompressed for DATA), text."""
    fs = HadoopFS(spark)
    entries = [e for e in fs.list(directory) if not e.is_dir and not e.name.startswith((".", "_"))]
    data = [e.name for e in entries if e.name.endswith(DATA_SUFFIX)]
    texts = [e.path for e in entries if e.name.endswith((VAL_SUFFIX, CHECK_SUFFIX))]
    sizes = data_file_counts(spark, directory, data).select(
        "file_name", F.lit("DATA").alias("kind"), "n_bytes", F.lit(None).cast("string").alias("text")
    )
    small = small_file_texts(spark, texts).select(
        "file_name", kind_of(F.col("file_name")).alias("kind"),
        F.octet_length("text").cast("bigint").alias("n_bytes"), "text",
    )
    return sizes.unionByName(small)


def export_empty_period(spark: SparkSession, root: str, job_id: int = 1042, period: str = "20241205") -> DataFrame:
    """A period whose payload has no rows still gets a valid package."""
    estate = Estate(spark, root, label="empty-period")
    outcome = estate.run(job_id, period)
    return _folder_report(spark, outcome.directory)


def export_save_modes(spark: SparkSession, root: str, first_day: str = "20241203",
                      second_day: str = "20241204") -> DataFrame:
    """What a folder holds after two runs under each save mode."""
    from tablepack.estate.quality import USER_EXPORT_COLUMNS
    users = read_table(spark, root, "user_day").select(*USER_EXPORT_COLUMNS)
    work = new_work_dir(spark, "save-modes")
    fs = HadoopFS(spark)
    rows = []
    for mode in ("overwrite", "append", "ignore", "errorifexists"):
        folder = f"{work}/{mode}"
        write(users.where(F.col("stat_date") == first_day), folder, "T", first_day, 0,
              created=created_for(first_day), mode=mode, on_delimiter="space")
        failed = False
        try:
            write(users.where(F.col("stat_date") == second_day), folder, "T", second_day, 1,
                  created=created_for(second_day), mode=mode, on_delimiter="space")
        except FileExistsError:
            failed = True
        for e in fs.list(folder):
            if not e.is_dir and not e.name.startswith((".", "_")):
                rows.append((mode, failed, e.name))
    return spark.createDataFrame(rows, "mode string, second_failed boolean, file_name string")


def _read_back_payload(spark: SparkSession, estate: Estate, job_id: int, period: str) -> DataFrame:
    outcome = estate.run(job_id, period)
    job = estate.job(job_id)
    schema = payload_query(spark, job.payload, period).schema
    return scan(spark, outcome.package.data_paths, schema).drop("file_name")


def export_monthly_usage(spark: SparkSession, root: str, job_id: int = 1004, period: str = "202412") -> DataFrame:
    """The monthly per-account usage summary exported and read back, typed."""
    return _read_back_payload(spark, Estate(spark, root, label="monthly-usage"), job_id, period)


def export_joined_wide_table(spark: SparkSession, root: str, job_id: int = 1003, period: str = "20241210") -> DataFrame:
    """One day of users joined to area names, exported and read back, typed."""
    return _read_back_payload(spark, Estate(spark, root, label="joined-wide"), job_id, period)


BATCH_SCHEMA = "job_id bigint, interface_name string, status string, retry int, n_rows bigint, ok boolean"


def nightly_export_batch(spark: SparkSession, root: str, period: str = "20241215", workers: int = 8) -> DataFrame:
    """Every stored job for one night; a failure never stops the rest.

    A job whose mode is ``ignore`` and whose folder holds a package already is
    reported as skipped.

    Jobs writing to the same folder run in id order, so two ids sharing an
    interface get consecutive retries; other jobs run concurrently.
    """
    estate = Estate(spark, root, label="nightly")

    def task(job: ex.ExportJob):
        def run():
            try:
                o = estate.run(job.id, period_for(job.table_name, period), raise_on_mismatch=False)
                if not o.written:
                    return (job.id, job.table_name, "skipped", None, None, None)
                return (job.id, job.table_name, "written", o.retry, o.n_rows, o.ok)
            except Exception as exc:
                log.warning("export job %s failed: %s", job.id, exc)
                return (job.id, job.table_name, "failed", None, None, None)
        return run

    jobs = sorted(estate.jobs.values(), key=lambda j: j.id)
    estate.plan([(j.table_name, period_for(j.table_name, period)) for j in jobs])
    rows = ex.run_grouped([(ex.rebase(j.location, estate.outbox), task(j)) for j in jobs], workers)
    return spark.createDataFrame(rows, BATCH_SCHEMA)


def periods_between(first: str, last: str) -> list[str]:
    """Every day (yyyyMMdd) or month (yyyyMM) from ``first`` to ``last``."""
    if len(first) == 6:
        y, m = int(first[:4]), int(first[4:])
        out = []
        while f"{y}{m:02d}" <= last:
            out.append(f"{y}{m:02d}")
            y, m = (y + 1, 1) if m == 12 else (y, m + 1)
        return out
    d = _dt.datetime.strptime(first, "%Y%m%d").date()
    end = _dt.datetime.strptime(last, "%Y%m%d").date()
    out = []
    while d <= end:
        out.append(d.strftime("%Y%m%d"))
        d += _dt.timedelta(days=1)
    return out


def backfill_export_range(spark: SparkSession, root: str, job_id: int = 1001, first: str = "20241229",
                          last: str = "20250102") -> DataFrame:
    """One numbered run per period of a range, each with its own package and audit rows."""
    estate = Estate(spark, root, label="backfill")
    periods = periods_between(first, last)
    estate.plan([(estate.job(job_id).table_name, p) for p in periods])
    # A job that overwrites clears the folder once, at the start of the range.
    later = "append" if normalize_mode(estate.job(job_id).mode) == "overwrite" else None
    return _outcomes(spark, [estate.run(job_id, p, mode=later if i else None, raise_on_mismatch=False)
                             for i, p in enumerate(periods)])


RERUN_SCHEMA = "interface_name string, period string, {last} int, {more}retry int, n_rows bigint, ok boolean"


def export_again(estate: Estate, todo: DataFrame, columns: list[str]) -> list[tuple]:
    """Run a job again for each row of ``todo``: job_id, interface_name, period and ``columns``.

    Returns interface_name, period, the columns, and the new run's retry,
    n_rows and ok; a run that fails gives None, None and False. ``todo`` has
    one row for each run to start. Packages are appended, whatever the jobs'
    own modes, so that no run removes, skips or blocks another's.
    """
    runs = todo.orderBy("interface_name", "period").collect()
    register_by_period(estate.spark, estate.root, f"{estate.work}/by-period")
    estate.plan([(t["interface_name"], t["period"]) for t in runs])
    heads = [(t["interface_name"], t["period"], *[t[c] for c in columns]) for t in runs]
    rows: list[tuple] = [(*head, None, None, False) for head in heads]
    started = []
    for i, t in enumerate(runs):
        try:
            job = dataclasses.replace(estate.job(t["job_id"]), mode="append")
            started.append((i, (job, t["period"], created_for(t["period"]), run_uuid_for(job.id, t["period"]))))
        except Exception as exc:
            log.warning("exporting %s %s again failed: %s", t["interface_name"], t["period"], exc)
    outcomes = ex.export_jobs(estate.spark, [run for _, run in started], estate.store, estate.retries, estate.outbox)
    for (i, _), o in zip(started, outcomes, strict=True):
        if isinstance(o, Exception):
            log.warning("exporting %s %s again failed: %s", *heads[i][:2], o)
        else:
            rows[i] = (*heads[i], o.retry, o.n_rows, o.ok)
    return rows


def failed_periods(checks: DataFrame) -> DataFrame:
    """Interface periods whose latest check has differing counts: interface_name, period, failed_retry.

    A period may be logged as yyyyMMdd or yyyy-MM-dd, with spaces around it.
    """
    period = F.regexp_replace(F.trim("data_date"), "^([0-9]{4})-([0-9]{2})-([0-9]{2})$", "$1$2$3")
    found = checks.select("interface_name", period.alias("period"), checked_retry(F.col("repeat_no")).alias("retry"),
                          (F.col("source_rows") != F.col("written_rows")).alias("differ"))
    # The highest retry and, among its checks, one that differs.
    last = found.groupBy("interface_name", "period").agg(F.max(F.struct("retry", "differ")).alias("last"))
    return last.where("last.differ").select("interface_name", "period", F.col("last.retry").cast("int").alias("failed_retry"))


def rerun_failed_exports(spark: SparkSession, root: str) -> DataFrame:
    """Export again every period whose latest reconciliation failed."""
    estate = Estate(spark, root, label="rerun")
    owners = estate.jobs_df.groupBy(F.col("table_name").alias("interface_name")).agg(F.max("id").alias("job_id"))
    todo = failed_periods(read_table(spark, root, "check_log")).join(owners, "interface_name")
    return spark.createDataFrame(export_again(estate, todo, ["failed_retry"]),
                                 RERUN_SCHEMA.format(last="failed_retry", more=""))


# The audit log writes the run's begin as local date and time, the lake its commits as yyyyMMddHHmmssSSS.
COMMIT_TIME = "yyyyMMddHHmmssSSS"


def late_periods(run_log: DataFrame, jobs: DataFrame, rows: DataFrame, source_table: str = "user_day",
                 day: str = "stat_date", committed: str = "_hoodie_commit_time") -> DataFrame:
    """Exported days whose source rows changed after their last good run began.

    The run that counts for a period must have succeeded and belong to a job
    reading ``source_table``. Columns: job_id, interface_name, period,
    last_retry, n_late (rows committed later than the run's begin, repeats
    counted). A run logged more than once began when its earliest row says.
    """
    owners = jobs.where(F.col("source_table") == source_table).groupBy(
        F.col("table_name").alias("interface_name")).agg(F.max("id").alias("job_id"))
    begun = run_log.groupBy("uuid").agg(F.min(logged_time(F.col("begin_time"))).alias("begun"))
    runs = (latest_run_per_period(run_log).where(F.col("status") == "1").join(owners, "interface_name")
            .join(begun, "uuid").withColumn("begun", F.date_format("begun", COMMIT_TIME)))
    # Counted by day and commit first: a lake has few commits, and only their totals meet the runs.
    commits = rows.groupBy(F.col(day).alias("data_date"), F.col(committed).alias("committed")).agg(
        F.count(F.lit(1)).alias("n"))
    late = runs.join(commits, "data_date").where(F.col("committed") > F.col("begun"))
    return late.groupBy("job_id", "interface_name", F.col("data_date").alias("period"),
                        F.col("retry").cast("int").alias("last_retry")).agg(F.sum("n").alias("n_late"))


def reexport_late_data(spark: SparkSession, root: str) -> DataFrame:
    """Export again every day whose user rows changed after its last good run began."""
    estate = Estate(spark, root, label="late-data")
    todo = late_periods(read_table(spark, root, "run_log"), estate.jobs_df, read_table(spark, root, "user_day"))
    return spark.createDataFrame(export_again(estate, todo, ["last_retry", "n_late"]),
                                 RERUN_SCHEMA.format(last="last_retry", more="n_late bigint, "))


def reconcile_export(spark: SparkSession, root: str, job_id: int = ACCOUNT_DETAIL_JOB,
                     period: str = LAYOUT_PERIOD, basis: str = "payload") -> DataFrame:
    """Reconcile one run's package beside packages of other retries."""
    estate = Estate(spark, root, label="reconcile")
    job = estate.job(job_id)
    first = estate.run(job_id, period, run_uuid=run_uuid_for(job_id, period, 0))
    estate.run(job_id, period, run_uuid=run_uuid_for(job_id, period, 1))
    payload = payload_query(spark, job.payload, period)
    return reconcile(spark, job, first.package, payload, estate.store, basis=basis)


SOURCE_COUNT_SCHEMA = "job_id bigint, period string, payload_rows bigint, table_rows bigint"


def source_count(spark: SparkSession, root: str, period: str = "20241215") -> DataFrame:
    """Per stored job: the payload's row count and its source table's row count.

    Jobs often share a payload: each distinct payload (after the period is put
    in) and each source table is counted once, all in one Spark job, and the
    counts are joined back to the jobs.
    """
    register_tables(spark, root)
    tables = {t.name for t in spark.catalog.listTables()}
    jobs = sorted(ex.load_jobs(read_table(spark, root, "export_jobs")), key=lambda j: j.id)
    sql_keys: dict[tuple[str, str], int] = {}
    table_keys: dict[str, int] = {}
    rows, parts = [], []
    for job in jobs:
        p = period_for(job.table_name, period)
        key = (job.payload, p)
        if key not in sql_keys:
            sql_keys[key] = len(sql_keys)
            payload = try_payload_query(spark, job.payload, p)
            n = payload.select(F.count(F.lit(1))).scalar() if payload is not None else F.lit(None)
            parts.append(spark.range(1).select(F.lit(f"q{sql_keys[key]}").alias("key"), n.cast("bigint").alias("n")))
        table_key = None
        if job.source_table and job.source_table in tables:
            if job.source_table not in table_keys:
                table_keys[job.source_table] = len(table_keys)
                n = spark.table(job.source_table).select(F.count(F.lit(1))).scalar()
                parts.append(spark.range(1).select(F.lit(f"t{table_keys[job.source_table]}").alias("key"),
                                                   n.cast("bigint").alias("n")))
            table_key = f"t{table_keys[job.source_table]}"
        rows.append((job.id, p, f"q{sql_keys[key]}", table_key))
    counts = parts[0]
    for part in parts[1:]:
        counts = counts.unionByName(part)
    wanted = spark.createDataFrame(rows, "job_id bigint, period string, payload_key string, table_key string")
    payload_counts = counts.select(F.col("key").alias("payload_key"), F.col("n").alias("payload_rows"))
    table_counts = counts.select(F.col("key").alias("table_key"), F.col("n").alias("table_rows"))
    return wanted.join(payload_counts, "payload_key", "left").join(table_counts, "table_key", "left").select(
        "job_id", "period", "payload_rows", "table_rows"
    )


SOURCE_TABLES_SCHEMA = "job_id bigint, interface_name string, source string, found boolean, declared boolean"


def job_source_tables(spark: SparkSession, root: str, period: str = "20241201") -> DataFrame:
    """Every table that each stored job's payload reads: whether it exists, and whether the job names it as its source.

    A payload that isn't valid SQL gives one row without a table.
    """
    register_tables(spark, root)
    rows = []
    for job in ex.load_jobs(read_table(spark, root, "export_jobs")):
        tables = tables_read(spark, fill_placeholders(job.payload, period_for(job.table_name, period)))
        for name in sorted(tables) if tables is not None else [None]:
            rows.append((job.id, job.table_name, name, name is not None and spark.catalog.tableExists(name),
                         name is not None and (job.source_table or "").lower() == name))
    return spark.createDataFrame(rows, SOURCE_TABLES_SCHEMA)


def run_payload_query(spark: SparkSession, root: str, job_id: int = 1003, period: str = "20241210") -> DataFrame:
    """A stored job's payload for one period, over the estate's tables."""
    register_tables(spark, root)
    job = ex.load_job(read_table(spark, root, "export_jobs"), job_id)
    return payload_query(spark, job.payload, period)


SCAN_COLUMNS = ("stat_date", "user_id", "acc_nbr", "cust_name", "arpu", "flow_mb")


def package_scan(spark: SparkSession, root: str, day: str = "20241202", other_day: str = "20241201") -> DataFrame:
    """A package read back as typed rows, from a folder that also holds another run."""
    users = read_table(spark, root, "user_day").select(*SCAN_COLUMNS)
    folder = new_work_dir(spark, "package-scan")
    write(users.where(F.col("stat_date") == other_day), folder, "WTX_SCAN_D", other_day, 0,
          created=created_for(other_day), mode="append", on_delimiter="space")
    result = write(users.where(F.col("stat_date") == day), folder, "WTX_SCAN_D", day, 0,
                   created=created_for(day), mode="append", on_delimiter="space")
    return scan(spark, result.data_paths, users.schema)


# DuckDB SQL stating what the export jobs above return with their default parameters.
RUN_PAYLOAD_QUERY_SQL = """
SELECT u.stat_date, u.user_id, u.acc_nbr, u.area_code, a.area_name, u.arpu
FROM user_day u LEFT JOIN area_dim a ON u.area_code = a.area_code AND a.stat_month = '202412'
WHERE u.stat_date = '20241210'
"""

EXPORT_JOINED_WIDE_TABLE_SQL = RUN_PAYLOAD_QUERY_SQL

EXPORT_MONTHLY_USAGE_SQL = """
SELECT stat_month, user_id, acc_nbr, CAST(count(*) AS BIGINT) AS n_records,
       CAST(sum(up_bytes + down_bytes) AS BIGINT) AS total_bytes, CAST(sum(fee) AS DECIMAL(22, 4)) AS total_fee
FROM usage_detail WHERE stat_month = '202412' GROUP BY stat_month, user_id, acc_nbr
"""

EXPORT_EMPTY_PERIOD_SQL = """
WITH j AS (SELECT table_name AS i FROM export_jobs WHERE id = 1042),
n AS (SELECT i, i || '.20241206.20241205.00.001.001.841.DATA.gz' AS d, i || '.20241206.20241205.00.001.001.841.VAL' AS v,
             i || '.20241206.20241205.00.000.000.841.CHECK' AS c FROM j)
SELECT d AS file_name, 'DATA' AS kind, CAST(0 AS BIGINT) AS n_bytes, CAST(NULL AS VARCHAR) AS text FROM n
UNION ALL
SELECT v, 'VAL', CAST(strlen(d) + 6 AS BIGINT), d || chr(9) || '0' || chr(9) || '0' || chr(13) || chr(10) FROM n
UNION ALL
SELECT c, 'CHECK', CAST(strlen(i) + 2 AS BIGINT), i || chr(13) || chr(10) FROM n
"""
