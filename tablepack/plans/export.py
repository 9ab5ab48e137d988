"""Export runs: one stored job, one period, one numbered package.

An export run looks up the job, numbers the retry from the run log, runs the
payload SQL with the period put in, writes the package, appends one file_log
row per DATA file, reads the package back to reconcile its line count with the
expected count, appends the check_log row and then the run_log row, and fails
after logging when the counts differ.
"""

from __future__ import annotations

import datetime as _dt
import uuid as _uuid
from collections import defaultdict
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablepack.functions.labels import size_label_text
from tablepack.functions.names import RunName
from tablepack.functions.render import check_supported, drop_meta_columns
from tablepack.operators.audit import next_retry
from tablepack.operators.layout import GIB
from tablepack.operators.routes import VALID_MODES
from tablepack.plans.sink import PackageResult, Target, normalize_mode, record_frame, write_package, write_packages
from tablepack.plans.store import AuditStore
from tablepack.sources.package import data_file_counts, data_lines
from tablepack.sources.payload import fill_placeholders, try_payload_query


class ReconciliationError(RuntimeError):
    """The lines read back from a package differ from the expected row count."""


@dataclass(frozen=True)
class ExportJob:
    id: int
    table_name: str
    payload: str
    mode: str | None
    location: str
    coalesce: int | None
    ftp_id: int | None
    source_table: str | None

    @classmethod
    def from_row(cls, row) -> "ExportJob":
        d = row.asDict()
        return cls(int(d["id"]), d["table_name"], d["payload"], d["mode"], d["location"], d["coalesce"],
                   d["ftp_id"], d["source_table"])


@dataclass
class RunOutcome:
    interface_name: str
    period: str
    retry: int
    check_name: str
    n_files: int
    n_rows: int
    n_bytes: int
    source_rows: int
    ok: bool
    uuid: str
    directory: str
    written: bool = True
    package: PackageResult | None = None


def load_job(jobs: DataFrame, job_id: int) -> ExportJob:
    """The stored job with this id; fails before anything is written when absent."""
    rows = jobs.where(F.col("id") == int(job_id)).limit(1).collect()
    if not rows:
        raise LookupError(f"no export job with id {job_id}")
    return ExportJob.from_row(rows[0])


def load_jobs(jobs: DataFrame) -> list[ExportJob]:
    """All stored jobs in ascending id order (a small configuration table)."""
    return [ExportJob.from_row(r) for r in jobs.orderBy("id").collect()]


def rebase(location: str, outbox_root: str | None) -> str:
    """A job's output folder, optionally placed under another root folder."""
    loc = location.rstrip("/")
    if not outbox_root:
        return loc
    return outbox_root.rstrip("/") + "/" + loc.lstrip("/")


def validate_job(job: ExportJob) -> None:
    """Fail on settings a run cannot honour: unknown mode or parallelism below 1."""
    if job.mode is None or job.mode.strip().lower() not in VALID_MODES:
        raise ValueError(f"job {job.id}: unknown save mode {job.mode!r}")
    if job.coalesce is None or int(job.coalesce) < 1:
        raise ValueError(f"job {job.id}: parallelism must be at least 1, got {job.coalesce!r}")


def retry_for(store: AuditStore, interface: str, period: str) -> int:
    """The next retry of one (interface, period), from the store's run log."""
    spark = store.spark
    request = spark.createDataFrame([(interface, period)], "interface_name string, data_date string")
    return int(next_retry(request, store.table("run_log")).collect()[0]["next_retry"])


class RetryBook:
    """Retry numbers for a batch of runs, read from the run log once.

    The highest logged retry of every requested (interface, period) is loaded
    with one query; the runs of the batch then record their own numbers as
    they log them. Runs of one pair must not overlap (they share a folder, so
    batches run them one after another).
    """

    def __init__(self, store: AuditStore, pairs: Iterable[tuple[str, str]]):
        spark = store.spark
        wanted = sorted(set(pairs))
        self._next: dict[tuple[str, str], int] = {}
        if wanted:
            requests = spark.createDataFrame(wanted, "interface_name string, data_date string")
            for r in next_retry(requests, store.table("run_log")).collect():
                self._next[(r["interface_name"], r["data_date"])] = int(r["next_retry"])

    def next(self, interface: str, period: str) -> int | None:
        return self._next.get((interface, period))

    def logged(self, interface: str, period: str, retry: int) -> None:
        key = (interface, period)
        self._next[key] = max(self._next.get(key, 0), retry + 1)


def format_log_time(ts: _dt.datetime) -> str:
    """``yyyy-MM-dd HH:mm:ss``, with milliseconds only when they are non-zero."""
    text = ts.strftime("%Y-%m-%d %H:%M:%S")
    if ts.microsecond:
        text += f".{ts.microsecond // 1000:03d}"
    return text


def expected_rows(spark: SparkSession, job: ExportJob, payload: DataFrame, basis: str = "payload") -> int:
    """The count a package is reconciled against: the payload's own row count,
    or with ``basis='table'`` every row of the job's source table."""
    if basis == "payload":
        return int(payload.count())
    if basis == "table":
        if not job.source_table:
            raise ValueError(f"job {job.id} names no source table to count")
        return int(spark.table(job.source_table).count())
    raise ValueError(f"basis must be 'payload' or 'table', got {basis!r}")


def written_rows(spark: SparkSession, result: PackageResult) -> int:
    """CR LF-ended lines in this run's DATA files, found by name."""
    counts = data_file_counts(spark, result.directory, [f.data_name for f in result.files])
    return int(counts.agg(F.sum("n_rows")).collect()[0][0] or 0)


def check_row(interface: str, period: str, retry: int, source_rows: int, written: int) -> tuple:
    """The check_log row of a run. Its repeat_no is the highest retry before this run: the previous one, or none."""
    before = f"{retry - 1:02d}" if retry else None
    return (interface, period, 1, before, int(source_rows), int(written))


def run_row(run_uuid: str, job: ExportJob, period: str, result: PackageResult, begin: _dt.datetime,
            end: _dt.datetime, ok: bool) -> tuple:
    """The 25-column run_log row of a finished run."""
    check_bytes = len(f"{job.table_name}\r\n".encode("utf-8"))
    return (
        run_uuid, job.table_name, period, "1", f"{result.run.retry:02d}",
        format_log_time(begin), format_log_time(end), int((end - begin).total_seconds()),
        job.location, "0", None, None, size_label_text(result.n_bytes), f"{check_bytes}B", None,
        "1" if ok else "0", None, result.check_name, int(result.n_rows), "0", None, "1", "0", None, None,
    )


def export_job(spark: SparkSession, job: ExportJob, period: str, store: AuditStore,
               outbox_root: str | None = None, created: str | None = None, run_uuid: str | None = None,
               cap: int = GIB, basis: str = "payload", on_delimiter: str = "space",
               clock: Callable[[], _dt.datetime] | None = None, raise_on_mismatch: bool = True,
               retries: RetryBook | None = None) -> RunOutcome:
    """Run one stored export job for one period (see the module docstring).

    ``retries`` lets a batch number its runs from one read of the run log.
    """
    clock = clock or _dt.datetime.now
    begin = clock()
    validate_job(job)
    fill_placeholders(job.payload, period)
    run_uuid = (run_uuid or _uuid.uuid4().hex).replace("-", "").lower()
    booked = retries.next(job.table_name, period) if retries is not None else None
    retry = booked if booked is not None else retry_for(store, job.table_name, period)
    found = try_payload_query(spark, job.payload, period)
    if found is None:
        raise ValueError(f"job {job.id}: its payload does not analyse (unknown table or column)")
    payload = drop_meta_columns(found)
    check_supported(payload)
    directory = rebase(job.location, outbox_root)
    result = write_package(payload, directory, job.table_name, period, retry, created=created,
                           mode=normalize_mode(job.mode), cap=cap, on_delimiter=on_delimiter,
                           write_tasks=int(job.coalesce))
    if not result.written:
        return RunOutcome(job.table_name, period, retry, result.check_name, 0, 0, 0, 0, True, run_uuid,
                          directory, written=False, package=result)
    store.append_rows("file_log", [(run_uuid, job.table_name, f.data_name, "1") for f in result.files])
    # The payload's rows were counted as they were staged, so the query does
    # not run a second time; the table basis counts its table.
    source = result.staged_rows if basis == "payload" else expected_rows(spark, job, payload, basis)
    written = written_rows(spark, result)
    ok = source == written
    store.append_rows("check_log", [check_row(job.table_name, period, retry, source, written)])
    end = clock()
    store.append_rows("run_log", [run_row(run_uuid, job, period, result, begin, end, ok)])
    if retries is not None:
        retries.logged(job.table_name, period, retry)
    outcome = RunOutcome(job.table_name, period, retry, result.check_name, len(result.files), result.n_rows,
                         result.n_bytes, source, ok, run_uuid, directory, package=result)
    if not ok and raise_on_mismatch:
        raise ReconciliationError(
            f"{job.table_name} {period} retry {retry:02d}: expected {source} rows, read back {written}"
        )
    return outcome


# Payloads written together: enough to share the cost of a job, few enough to plan quickly.
TOGETHER = 64


def export_jobs(spark: SparkSession, runs: list[tuple[ExportJob, str, str, str]], store: AuditStore, retries: RetryBook,
                outbox_root: str | None = None, cap: int = GIB, on_delimiter: str = "space") -> list[RunOutcome | Exception]:
    """Run many stored jobs at once, each as :func:`export_job` does in mode ``append``; failures stand in their places.

    ``runs`` are (job, period, creation date, run id), with no interface and
    period twice. Their packages are written, read back and logged in shared
    Spark jobs, so the time depends on the rows more than on the number of runs.
    """
    if len({(job.table_name, period) for job, period, *_ in runs}) < len(runs):
        raise ValueError("an interface and period must not come twice in one batch")
    results: list[RunOutcome | Exception | None] = [None] * len(runs)
    payloads: dict[int, DataFrame] = {}

    def prepare(i: int) -> None:
        job, period, *_ = runs[i]
        try:
            validate_job(job)
            fill_placeholders(job.payload, period)
            payload = try_payload_query(spark, job.payload, period)
            if payload is None:
                raise ValueError(f"job {job.id}: its payload does not analyse (unknown table or column)")
            payload = drop_meta_columns(payload)
            check_supported(payload)
            payloads[i] = payload.toDF(*[f"_f{n}" for n in range(len(payload.columns))])
        except Exception as exc:
            results[i] = exc

    def records(part: list[int]) -> DataFrame:
        """The records of these runs. Payloads with equal column types are encoded as one."""
        alike = defaultdict(list)
        for k, i in enumerate(part):
            alike[tuple(f.dataType for f in payloads[i].schema)].append(payloads[i].withColumn("run", F.lit(k)))
        return reduce(DataFrame.unionByName, [
            record_frame(reduce(DataFrame.union, rows), on_delimiter, run_col="run") for rows in alike.values()])

    def write(part: list[int]) -> None:
        begin = _dt.datetime.now()
        targets = [Target(rebase(job.location, outbox_root),
                          RunName(job.table_name, created, period, retries.next(job.table_name, period)), int(job.coalesce))
                   for job, period, created, _ in (runs[i] for i in part)]
        try:
            packages = write_packages(records(part), targets, cap, keep_errors=True)
        except Exception as exc:
            # Nothing was published. One payload's error must not stop the others: halves are tried until it stands alone.
            if len(part) == 1:
                results[part[0]] = exc
            else:
                write(part[:len(part) // 2])
                write(part[len(part) // 2:])
            return
        done = []
        for i, package in zip(part, packages, strict=True):
            if isinstance(package, Exception):
                results[i] = package
            else:
                done.append((i, package))
        store.append_rows("file_log", [(runs[i][3], runs[i][0].table_name, f.data_name, "1") for i, p in done for f in p.files])
        counts = data_lines(spark, [path for _, p in done for path in p.data_paths]).groupBy("file_name").count().collect()
        lines = {r["file_name"]: r["count"] for r in counts}
        checks, logged = [], []
        for i, p in done:
            job, period, _, run_uuid = runs[i]
            written = sum(lines.get(f.data_name, 0) for f in p.files)
            ok = p.staged_rows == written
            checks.append(check_row(job.table_name, period, p.run.retry, p.staged_rows, written))
            logged.append(run_row(run_uuid, job, period, p, begin, _dt.datetime.now(), ok))
            retries.logged(job.table_name, period, p.run.retry)
            results[i] = RunOutcome(job.table_name, period, p.run.retry, p.check_name, len(p.files), p.n_rows, p.n_bytes,
                                    p.staged_rows, ok, run_uuid, p.directory, package=p)
        store.append_rows("check_log", checks)
        store.append_rows("run_log", logged)

    run_grouped([(str(i), lambda i=i: prepare(i)) for i in range(len(runs))])
    todo = sorted(payloads)
    run_grouped([(str(at), lambda at=at: write(todo[at:at + TOGETHER])) for at in range(0, len(todo), TOGETHER)])
    return results


def outcomes_frame(spark: SparkSession, outcomes: Iterable[RunOutcome]) -> DataFrame:
    """Run outcomes in the export result layout."""
    rows = [(o.interface_name, o.period, o.retry, o.check_name, o.n_files, o.n_rows, o.n_bytes, o.source_rows, o.ok)
            for o in outcomes]
    return spark.createDataFrame(
        rows,
        "interface_name string, period string, retry int, check_name string, n_files int, n_rows bigint, "
        "n_bytes bigint, source_rows bigint, ok boolean",
    )


def run_grouped(tasks: list[tuple[str, Callable[[], object]]], workers: int = 8) -> list[object]:
    """Run ``(group, task)`` pairs: groups concurrently, each group's tasks in
    the given order. Returns results in the order of ``tasks``.

    Export runs that share an output folder must see each other's audit rows
    and files, so callers group them by folder; independent runs then keep
    the cluster busy as concurrent Spark jobs.
    """
    by_group: dict[str, list[int]] = defaultdict(list)
    for i, (group, _) in enumerate(tasks):
        by_group[group].append(i)
    results: list[object] = [None] * len(tasks)

    def run_group(indexes: list[int]) -> None:
        for i in indexes:
            results[i] = tasks[i][1]()

    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        for future in [pool.submit(run_group, idx) for idx in by_group.values()]:
            future.result()
    return results
