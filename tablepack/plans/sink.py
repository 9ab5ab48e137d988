"""Writing a DataFrame as a package.

The package of one run is written into one folder: gzip DATA files of GBK
records, each closing near ``cap`` uncompressed bytes (the offset rule of
``tablepack.operators.layout``), one VAL sidecar per DATA file, and one CHECK
marker written last. CHECK is the only sign that a package is complete.

How it runs:

1. The payload is checked (unsupported column types fail before anything is
   written), rendered and encoded in the JVM.
2. The encoded records are written once as a bucketed table under a staging
   folder, tagged with their position and their segment (up to 2^20
   consecutive rows of one source partition). This cuts the lineage, so
   re-executed tasks see identical rows, and the bucketing lets the
   running-sum window read each segment without a shuffle; an oversized
   source partition is spread over many segments and tasks.
3. A package that fits one file needs no layout. Otherwise per-segment byte
   totals (one row per segment) give each segment's first
   byte offset; a running sum inside each segment gives every record's global
   offset, hence its file id.
4. The records are shuffled once by file, so every file is written by
   exactly one task, as one part file.
5. Staged part files are renamed to package names, then VALs, then CHECK.
   The save mode is applied only after staging succeeded.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablepack.functions.names import CODEC_SUFFIX, RunName
from tablepack.functions.render import (
    check_supported, delimited_line, drop_meta_columns, encoded_body, field_text, text_flags,
)
from tablepack.operators.joins import join_small
from tablepack.operators.layout import GIB, floor_div
from tablepack.session import enable_java_charsets
from tablepack.sources.fs import HadoopFS
from tablepack.sources.staging import stage_by_partition

SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")
RENAME_THREADS = 16
# Folder, inside a package folder, that keeps the files a later run replaced.
SUPERSEDED_DIR = "_superseded"
PACKAGE_SUFFIXES = (".VAL", ".CHECK", *(f".DATA{suffix}" for suffix in CODEC_SUFFIX.values()))


@dataclass
class ManifestEntry:
    file_id: int
    data_name: str
    val_name: str
    n_bytes: int
    n_rows: int


@dataclass
class PackageResult:
    """What a package write did; ``written`` is False when ``ignore`` skipped it."""

    directory: str
    run: RunName
    written: bool
    files: list[ManifestEntry] = field(default_factory=list)
    # Rows of the payload, counted where they were staged and not from the files planned afterwards.
    staged_rows: int = 0

    @property
    def check_name(self) -> str:
        return self.run.check_name

    @property
    def n_rows(self) -> int:
        return sum(f.n_rows for f in self.files)

    @property
    def n_bytes(self) -> int:
        return sum(f.n_bytes for f in self.files)

    def manifest(self, spark: SparkSession) -> DataFrame:
        """The DATA files of this run: file_id, data_name, val_name, n_bytes, n_rows."""
        return spark.createDataFrame(
            [(f.file_id, f.data_name, f.val_name, f.n_bytes, f.n_rows) for f in self.files],
            "file_id int, data_name string, val_name string, n_bytes long, n_rows long",
        )

    @property
    def data_paths(self) -> list[str]:
        return [f"{self.directory}/{f.data_name}" for f in self.files]

    @property
    def val_paths(self) -> list[str]:
        return [f"{self.directory}/{f.val_name}" for f in self.files]


def normalize_mode(mode: str | None) -> str:
    """A save mode in lower case; anything else fails."""
    m = (mode or "").strip().lower()
    if m not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; use one of {', '.join(SAVE_MODES)}")
    return "errorifexists" if m == "error" else m


def _require(value, name: str) -> str:
    if value is None or str(value).strip() == "":
        raise ValueError(f"option {name!r} must not be blank")
    return str(value)


def is_package_file(name: str) -> bool:
    return name.endswith(PACKAGE_SUFFIXES)


def record_frame(payload: DataFrame, on_delimiter: str = "fail", null_text: str = "null",
                 charset: str = "GBK", sep: str = "\t", period_col: str | None = None, run_col: str | None = None) -> DataFrame:
    """``body`` (encoded record without CR LF) and ``n_bytes`` (with CR LF), and ``period`` from a column, if named.

    The column ``run_col`` names each row's package: it is kept as ``run`` and no part of the record.
    """
    enable_java_charsets(payload.sparkSession)
    payload = drop_meta_columns(payload)
    names = payload.columns
    positional = payload.toDF(*[f"_f{i}" for i in range(len(names))])
    kept = [F.col(f"_f{names.index(c)}").cast(kind).alias(name)
            for c, kind, name in ((run_col, "int", "run"), (period_col, "string", "period")) if c]
    rows = payload.drop(run_col) if run_col else payload
    check_supported(rows)
    fields = [(F.col(f"_f{i}"), f.dataType) for i, f in enumerate(payload.schema.fields) if f.name != run_col]
    texts = [field_text(column, data_type, null_text) for column, data_type in fields]
    body = encoded_body(delimited_line(texts, sep, on_delimiter, text_flags(rows.schema)), charset)
    return positional.select(*kept, body.alias("body")).withColumn(
        "n_bytes", (F.octet_length("body") + F.lit(2)).cast("bigint")
    )


# Records are staged and placed in segments of this many consecutive rows of a
# source partition (2^SEGMENT_BITS), so an oversized partition is spread over
# many tasks instead of one.
SEGMENT_BITS = 20


def staging_tasks(spark: SparkSession) -> int:
    """Tasks that render, encode and stage a payload: the session's shuffle partitions, at least one per core."""
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _materialize(spark: SparkSession, records: DataFrame, path: str) -> DataFrame:
    """Write records once, bucketed by segment, and read them back.

    ``_pos`` is the row's position (partition in the high bits, row index in
    the low bits); ``_part`` is its segment, ``_pos`` without the low
    ``SEGMENT_BITS`` bits, so segments follow the order of positions.
    """
    tagged = records.select("run", "body", "n_bytes", F.monotonically_increasing_id().alias("_pos")).withColumn(
        "_part", F.shiftright("_pos", SEGMENT_BITS)
    )
    return stage_by_partition(tagged, "_part", path, buckets=staging_tasks(spark))


def _file_ids(mat: DataFrame, starts: DataFrame | None, cap: int, oversized: bool,
              skip_starts: DataFrame | None, n_parts: int) -> DataFrame:
    """Attach offset in its package, raw file id and final file id to every record.

    ``starts`` and ``skip_starts`` have one row per package and staged segment
    (``n_parts`` of them). Without ``starts``, each package is one file.
    """
    if starts is None:
        return mat.withColumn("file_id", F.lit(1))
    before = Window.partitionBy("run", "_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    placed = join_small(mat, starts, ["run", "_part"], rows=n_parts).withColumn(
        "_o", (F.col("_start") + F.coalesce(F.sum("n_bytes").over(before), F.lit(0))).cast("bigint")
    )
    placed = placed.withColumn("_raw", (floor_div(F.col("_o"), cap) + 1).cast("bigint"))
    if oversized and skip_starts is not None:
        n, o = F.col("n_bytes"), F.col("_o")
        skip = F.when(n >= cap, floor_div(o + n, cap) - floor_div(o, cap) - 1).otherwise(F.lit(0))
        placed = (
            placed.withColumn("_skip", skip.cast("bigint"))
            .withColumn("_sb", F.coalesce(F.sum("_skip").over(before), F.lit(0)))
            .transform(lambda df: join_small(df, skip_starts, ["run", "_part"], rows=n_parts))
            .withColumn("file_id", (F.col("_raw") - F.col("_skip_start") - F.col("_sb")).cast("int"))
        )
    else:
        placed = placed.withColumn("file_id", F.col("_raw").cast("int"))
    return placed


def write_package(payload: DataFrame, directory: str, interface: str, period: str, retry,
                  created: str | None = None, mode: str = "errorifexists", cap: int = GIB,
                  on_delimiter: str = "fail", codec: str = "gzip", charset: str = "GBK",
                  null_text: str = "null", write_tasks: int | None = None) -> PackageResult:
    """Write ``payload`` as the package of one run into ``directory``.

    ``interface``, ``period`` and ``retry`` must be non-blank and ``retry`` an
    integer. ``created`` defaults to today's local date. Modes: ``overwrite``
    replaces the folder's earlier package files once this run is staged,
    ``append`` adds files beside them, ``ignore`` writes nothing when package
    files exist, ``errorifexists`` fails then. A run re-using the name of an
    earlier attempt that never finished (same interface, period and retry)
    replaces that attempt's files; a finished run of that name is never appended
    to. ``write_tasks`` limits how many tasks write DATA files. Replaced files are moved into
    ``_superseded/`` inside the folder, not deleted.
    """
    # Dealt out evenly whatever the payload's size, column names or repeated rows.
    dealt = drop_meta_columns(payload).repartition(staging_tasks(payload.sparkSession))
    return write_records(record_frame(dealt, on_delimiter, null_text, charset), directory, interface, period, retry,
                         created, mode, cap, codec, write_tasks)


def write_in_order(payload: DataFrame, key: Sequence[str], directory: str, interface: str, period: str, retry,
                   least_files: int = 16, on_delimiter: str = "fail", charset: str = "GBK", null_text: str = "null",
                   **options) -> PackageResult:
    """Write ``payload`` as DATA files of nearly equal size, in the order of the ``key`` columns.

    No record has a lower key than any record of an earlier file, and records
    are in order within a file. There are as few files as ``cap`` allows, but
    at least ``least_files``; fewer only where single records are larger than
    an even share. Records with equal keys, however many, may go to several
    neighbouring files. File sizes differ by less than two records and one
    byte a file. Other options are those of :func:`write_records`.
    """
    # The row number deals out a key that holds many rows; it ends the order, so it never mixes keys.
    order = [*map(F.col, key), F.monotonically_increasing_id()]
    dealt = payload.repartitionByRange(staging_tasks(payload.sparkSession), *order).sortWithinPartitions(*key)
    return write_records(record_frame(dealt, on_delimiter, null_text, charset), directory, interface, period, retry,
                         even_files=least_files, **options)


def write_records(records: DataFrame, directory: str, interface: str, period: str, retry, created: str | None = None,
                  mode: str = "errorifexists", cap: int = GIB, codec: str = "gzip",
                  write_tasks: int | None = None, even_files: int | None = None) -> PackageResult:
    """:func:`write_package` for records that are encoded already: ``body`` and ``n_bytes`` as in :func:`record_frame`.

    With ``even_files``, all DATA files get nearly the same size and keep the
    order of ``records``: at least so many files, more where ``cap`` asks for it.
    """
    spark = records.sparkSession
    interface = _require(interface, "table")
    period = _require(period, "date")
    retry_s = _require(retry, "retry")
    try:
        retry_n = int(retry_s)
    except ValueError as exc:
        raise ValueError(f"option 'retry' must be an integer, got {retry_s!r}") from exc
    save_mode = normalize_mode(mode)
    if codec.lower() not in CODEC_SUFFIX:
        raise ValueError(f"unknown codec {codec!r}")
    codec = codec.lower()
    created = created or _dt.date.today().strftime("%Y%m%d")
    run = RunName(interface, created, period, retry_n)
    directory = directory.rstrip("/")

    fs = HadoopFS(spark)
    existing = [e for e in fs.list(directory) if not e.is_dir and is_package_file(e.name)]
    if existing and save_mode == "errorifexists":
        raise FileExistsError(f"{directory} already holds package files")
    if existing and save_mode == "ignore":
        return PackageResult(directory, run, written=False)

    finished = [e.name for e in existing if e.name.endswith(".CHECK") and _same_run(e.name, run)]
    if finished and save_mode == "append":
        raise FileExistsError(f"{directory} already holds the finished package {finished[0]}")

    staging = f"{directory}/_staging-{uuid.uuid4().hex}"
    try:
        mat = _materialize(spark, records.withColumn("run", F.lit(0)), f"{staging}/records")
        staged, = _stage_files(spark, mat, [run], staging, cap, codec, [write_tasks], even_files)
        _publish(fs, directory, run, staged, existing, save_mode)
    finally:
        if fs.exists(staging):
            fs.delete(staging, recursive=True)
    return PackageResult(directory, run, written=True, files=staged.entries, staged_rows=staged.rows)


@dataclass(frozen=True)
class Target:
    """Folder and name of one of several packages; ``write_tasks`` as in :func:`write_package`."""

    directory: str
    run: RunName
    write_tasks: int | None = None


def write_packages(records: DataFrame, targets: Sequence[Target], cap: int = GIB, codec: str = "gzip",
                   keep_errors: bool = False) -> list[PackageResult]:
    """Write many packages in the few Spark jobs that one takes, each appended to its folder.

    ``records`` are those of :func:`record_frame` with ``run``, the position of
    their package in ``targets``; a target without records gets an empty
    package. All folders must lie in one file system. A package that cannot be
    published does not stop the others: its error is raised afterwards or, with
    ``keep_errors``, returned in its place.
    """
    if not targets:
        return []
    spark, fs = records.sparkSession, HadoopFS(records.sparkSession)
    staging = f"{targets[0].directory.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    listed = {d: [e for e in fs.list(d) if not e.is_dir and is_package_file(e.name)] for d in {t.directory for t in targets}}

    def publish(target: Target, staged: StagedPackage) -> PackageResult:
        own = [e for e in listed[target.directory] if _same_run(e.name, target.run)]
        finished = [e.name for e in own if e.name.endswith(".CHECK")]
        if finished:
            raise FileExistsError(f"{target.directory} already holds the finished package {finished[0]}")
        _publish(fs, target.directory.rstrip("/"), target.run, staged, own, "append")
        return PackageResult(target.directory.rstrip("/"), target.run, True, staged.entries, staged.rows)

    try:
        mat = _materialize(spark, records, f"{staging}/records")
        staged = _stage_files(spark, mat, [t.run for t in targets], staging, cap, codec, [t.write_tasks for t in targets])
        with ThreadPoolExecutor(max_workers=RENAME_THREADS) as pool:
            done = [pool.submit(publish, *pair) for pair in zip(targets, staged, strict=True)]
    finally:
        if fs.exists(staging):
            fs.delete(staging, recursive=True)
    return [f.exception() or f.result() if keep_errors else f.result() for f in done]


def runs_by_period(records: DataFrame, periods: Sequence[str]) -> DataFrame:
    """``records`` with a ``period``, as :func:`write_packages` takes them: ``run`` is the period's position in ``periods``."""
    runs = records.sparkSession.createDataFrame([(p, i) for i, p in enumerate(periods)], "period string, run int")
    return join_small(records, runs, "period", rows=len(periods)).select("run", "body", "n_bytes")


@dataclass
class StagedPackage:
    """A package's files before they are published: entries, the paths of their DATA and VAL files, and staged records."""

    entries: list[ManifestEntry]
    data: dict[int, str]
    vals: dict[int, str]
    rows: int


def _stage_files(spark: SparkSession, mat: DataFrame, runs: list[RunName], staging: str, cap: int, codec: str,
                 write_tasks: list[int | None], even_files: int | None = None) -> list[StagedPackage]:
    """Write the DATA and VAL files of all ``runs`` under ``staging``; ``even_files`` is for a single run."""
    fs = HadoopFS(spark)
    stats = mat.groupBy("run", "_part").agg(
        F.sum("n_bytes").alias("b"), F.count(F.lit(1)).alias("r"), F.max("n_bytes").alias("m")
    ).collect()
    files: dict[int, list[ManifestEntry]] = {i: [] for i in range(len(runs))}
    paths: dict[tuple[int, int], str] = {}
    if stats:
        starts, total = _running(stats, "b")
        if even_files:
            cap = -(-total[0] // max(even_files, -(-total[0] // cap)))
        # Where every package fits one file, no record's offset matters.
        one_file = max(total.values()) <= cap and not even_files
        starts = None if one_file else spark.createDataFrame(starts, "run int, _part long, _start long")
        oversized = not one_file and max(int(r["m"]) for r in stats) >= cap

        skip_starts = None
        if oversized:
            slim = _file_ids(mat.select("run", "_part", "_pos", "n_bytes"), starts, cap, False, None, len(stats))
            n, o = F.col("n_bytes"), F.col("_o")
            per_part = slim.groupBy("run", "_part").agg(
                F.sum(F.when(n >= cap, floor_div(o + n, cap) - floor_div(o, cap) - 1).otherwise(0)).alias("s")
            ).collect()
            skip_starts = spark.createDataFrame(_running(per_part, "s")[0], "run int, _part long, _skip_start long")

        # Manifest: a pass over the small columns only.
        slim = _file_ids(mat.select("run", "_part", "_pos", "n_bytes"), starts, cap, oversized, skip_starts, len(stats))
        for r in slim.groupBy("run", "file_id").agg(
                F.sum("n_bytes").alias("n_bytes"), F.count(F.lit(1)).alias("n_rows")).orderBy("run", "file_id").collect():
            run, file_id = runs[r["run"]], int(r["file_id"])
            files[r["run"]].append(ManifestEntry(file_id, run.data_name(file_id, codec), run.val_name(file_id),
                                                 int(r["n_bytes"]), int(r["n_rows"])))
        planned = _file_ids(mat, starts, cap, oversized, skip_starts, len(stats))
        paths = _write_data(spark, fs, planned, files, write_tasks, f"{staging}/data", codec, bool(even_files))

    empty = None
    for i, entries in files.items():
        if not entries:
            if empty is None:
                (spark.createDataFrame([], "value string").coalesce(1).write
                 .option("compression", codec).option("lineSep", "\r\n").text(f"{staging}/empty"))
                empty = fs.read_bytes(_single_part(fs, f"{staging}/empty")).decode("latin-1")
            paths[i, 1] = f"{staging}/no-rows/{i}"
            fs.write_text(paths[i, 1], empty, encoding="latin-1")
            entries.append(ManifestEntry(1, runs[i].data_name(1, codec), runs[i].val_name(1), 0, 0))
    rows = dict.fromkeys(files, 0)
    for r in stats:
        rows[r["run"]] += int(r["r"])
    vals = {(i, e.file_id): (f"{staging}/val/{i}/{e.val_name}", f"{e.data_name}\t{e.n_bytes}\t{e.n_rows}\r\n")
            for i, entries in files.items() for e in entries}
    with ThreadPoolExecutor(max_workers=RENAME_THREADS) as pool:
        list(pool.map(lambda v: fs.write_text(*v), vals.values()))
    return [StagedPackage(entries, {e.file_id: paths[i, e.file_id] for e in entries},
                          {e.file_id: vals[i, e.file_id][0] for e in entries}, rows[i]) for i, entries in files.items()]


def _running(stats: list, column: str) -> tuple[list[tuple[int, int, int]], dict[int, int]]:
    """Of each run's segments in order, the sum of ``column`` over those before; and each run's total."""
    rows, total = [], {}
    for r in sorted(stats, key=lambda r: (r["run"], r["_part"])):
        rows.append((r["run"], int(r["_part"]), total.get(r["run"], 0)))
        total[r["run"]] = rows[-1][2] + int(r[column])
    return rows, total


def _write_data(spark: SparkSession, fs: HadoopFS, planned: DataFrame, files: dict[int, list[ManifestEntry]],
                write_tasks: list[int | None], data_dir: str, codec: str, in_order: bool) -> dict[tuple[int, int], str]:
    """Write all DATA files; returns the path of each (run, file id).

    A task writes one file and passes its records straight through. Only where
    ``write_tasks`` allows fewer tasks than files are records sorted by file.
    """
    first, tasks, n = [], {}, 0
    for i, entries in files.items():
        if entries:
            last = entries[-1].file_id
            tasks[i] = min(write_tasks[i] or last, last)
            first.append((i, n, tasks[i]))
            n += tasks[i]
    dealt = join_small(planned, spark.createDataFrame(first, "run int, _first int, _tasks int"), "run", rows=len(first))
    slot = (F.col("_first") + F.pmod(F.col("file_id") - 1, F.col("_tasks"))).cast("int")
    dealt = dealt.repartitionById(n, slot)
    if in_order:
        dealt = dealt.sortWithinPartitions("file_id", "_pos")
    shared = any(entries and tasks[i] < entries[-1].file_id for i, entries in files.items())
    value = F.col("body").cast("string").alias("value")
    out = dealt.select("run", "file_id", value).write.partitionBy("run", "file_id") if shared else dealt.select(value).write
    out.option("compression", codec).option("lineSep", "\r\n").option("maxRecordsPerFile", 0).text(data_dir)
    if shared:
        return {(i, e.file_id): _single_part(fs, f"{data_dir}/run={i}/file_id={e.file_id}")
                for i, entries in files.items() for e in entries}
    # Part files carry the number of the task that wrote them.
    parts = {int(e.name.split("-")[1]): e.path for e in fs.list(data_dir) if e.name.startswith("part-")}
    return {(i, e.file_id): parts[start + e.file_id - 1] for i, start, _ in first for e in files[i]}


def _single_part(fs: HadoopFS, folder: str) -> str:
    parts = [e for e in fs.list(folder) if not e.is_dir and not e.name.startswith((".", "_"))]
    if len(parts) != 1:
        raise RuntimeError(f"expected one staged file in {folder}, found {len(parts)}")
    return parts[0].path


def _publish(fs: HadoopFS, directory: str, run: RunName, staged: StagedPackage, existing, save_mode: str) -> None:
    """Move staged files to their package names: DATA, then VAL, then CHECK."""
    fs.mkdirs(directory)
    # Earlier package files this run replaces -- all of them under overwrite,
    # and an unfinished earlier attempt of this same run otherwise -- are moved
    # into a per-run folder under _superseded/, never deleted.
    replaced = [e for e in existing if save_mode == "overwrite" or _same_run(e.name, run)]
    if replaced:
        aside = f"{directory}/{SUPERSEDED_DIR}/{run.run_stem}-{uuid.uuid4().hex[:8]}"
        fs.mkdirs(aside)
        # The CHECK goes first: it must never stand beside an incomplete package.
        for entry in sorted(replaced, key=lambda e: not e.name.endswith(".CHECK")):
            fs.rename(entry.path, f"{aside}/{entry.name}")
    # Renames are metadata calls; run them concurrently, all DATA before any VAL.
    with ThreadPoolExecutor(max_workers=RENAME_THREADS) as pool:
        list(pool.map(lambda e: fs.rename(staged.data[e.file_id], f"{directory}/{e.data_name}"), staged.entries))
        list(pool.map(lambda e: fs.rename(staged.vals[e.file_id], f"{directory}/{e.val_name}"), staged.entries))
    fs.write_text(f"{directory}/{run.check_name}", f"{run.interface}\r\n", overwrite=False)


def _same_run(name: str, run: RunName) -> bool:
    """A package file of the same interface, period and retry (any creation date)."""
    parts = name.split(".")
    parts = parts[:parts.index("DATA")] if "DATA" in parts else parts[:-1]
    if len(parts) < 7:
        return False
    interface = ".".join(parts[:-6])
    period, retry = parts[-5], parts[-4]
    return interface == run.interface and period == run.period and retry.isdigit() and int(retry) == run.retry
