"""Checks over a listing of the outbox folders that packages are written to.

A listing has one row per file: ``path``, ``length``, ``modification_time`` and,
for small text files, ``content``. It can come from a stored listing table or
from ``list_outbox`` (Spark's ``binaryFile`` source). A path listed more than
once counts once, with its latest modification time.

A package is identified by (dir, interface, created, period, retry): the
folder and the name fields shared by its DATA, VAL and CHECK files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablepack.functions.labels import size_label
from tablepack.functions.names import dir_of, file_name_of, kind_of, phase_of, stem_fields, stem_of

PACKAGE_KEY = ["dir", "interface", "created", "period", "retry"]

# VAL layout: DATA name, TAB, decimal bytes, TAB, decimal rows, CR LF.
VAL_PATTERN = r"^([^\t]*)\t([0-9]+)\t([0-9]+)\r\n\z"
VAL_PATTERN_LOOSE = r"^([^\t\r\n]*)\t([0-9]+)\t([0-9]+)(\r\n)?\z"


def list_outbox(spark: SparkSession, root: str) -> DataFrame:
    """A listing of every file under ``root``, read with the ``binaryFile`` source.

    Text content is kept for VAL and CHECK files only; DATA files contribute
    their length. Zero-length files do not appear in this source.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    small = F.col("path").endswith(".VAL") | F.col("path").endswith(".CHECK")
    facts = [F.regexp_replace("path", "^file:", "").alias("path"), "length",
             F.col("modificationTime").cast("timestamp_ntz").alias("modification_time")]
    # The content column is asked for in one branch only, whose glob keeps DATA files from being opened.
    texts = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.{VAL,CHECK}").schema(files.schema).load(root))
    return (texts.select(*facts, F.col("content").cast("string").alias("content"))
            .unionByName(files.where(~small).select(*facts, F.lit(None).cast("string").alias("content"))))


def latest_listing(listing: DataFrame) -> DataFrame:
    """One row per distinct path, taken from its latest modification time; one without a time counts as oldest."""
    cols = ["length", "modification_time", "content"]
    latest = F.max_by(F.struct(*cols), F.coalesce("modification_time", F.lit("0001-01-01").cast("timestamp_ntz"))).alias("_l")
    return listing.groupBy("path").agg(latest).select("path", *[F.col(f"_l.{c}").alias(c) for c in cols])


def package_files(listing: DataFrame) -> DataFrame:
    """DATA, VAL and CHECK files with their folder, name, stem and name fields."""
    files = latest_listing(listing).withColumn("file_name", file_name_of(F.col("path")))
    files = files.withColumn("kind", kind_of(F.col("file_name"))).where(F.col("kind").isNotNull())
    files = files.withColumn("dir", dir_of(F.col("path"))).withColumn("stem", stem_of(F.col("file_name"), F.col("kind")))
    fields = stem_fields(F.col("stem"))
    return files.select(
        "path", "dir", "file_name", "kind", phase_of(F.col("kind")).alias("phase"), "length",
        "modification_time", "content", "stem", *[v.alias(k) for k, v in fields.items()],
    )


def package_listing(listing: DataFrame) -> DataFrame:
    """Package files in delivery order DATA, VAL, CHECK; every other file ignored."""
    return package_files(listing).select("path", "dir", "file_name", "kind", "phase", "length")


PACKAGE_LISTING_SQL = """
WITH l AS (SELECT path, arg_max(length, modification_time) AS length FROM outbox_files GROUP BY path),
f AS (SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS dir, regexp_extract(path, '([^/]*)$', 1) AS file_name,
             length FROM l)
SELECT path, dir, file_name,
       CASE WHEN ends_with(file_name, '.DATA.gz') THEN 'DATA' WHEN ends_with(file_name, '.VAL') THEN 'VAL' ELSE 'CHECK' END AS kind,
       CAST(CASE WHEN ends_with(file_name, '.DATA.gz') THEN 1 WHEN ends_with(file_name, '.VAL') THEN 2 ELSE 3 END AS INTEGER) AS phase,
       length
FROM f WHERE ends_with(file_name, '.DATA.gz') OR ends_with(file_name, '.VAL') OR ends_with(file_name, '.CHECK')
"""


def package_completeness(listing: DataFrame) -> DataFrame:
    """Per package: DATA and VAL counts, whether CHECK exists, and whether it is
    complete: CHECK present, DATA ids 1..n without gaps, every DATA paired with a
    VAL of the same stem and vice versa, and no empty DATA file."""
    files = package_files(listing).where(F.col("interface").isNotNull())
    is_data = F.col("kind") == "DATA"
    stems = files.groupBy(*PACKAGE_KEY, "stem").agg(
        F.count_if(is_data).alias("data"), F.count_if(F.col("kind") == "VAL").alias("val"),
        F.count_if(F.col("kind") == "CHECK").alias("check"),
        F.max(F.when(is_data, F.col("file_id").try_cast("bigint"))).alias("id"),
        F.count_if(is_data & (F.col("length") == 0)).alias("empty"),
    )
    packages = stems.groupBy(*PACKAGE_KEY).agg(
        F.sum("data").alias("n_data"), F.sum("val").alias("n_val"), (F.sum("check") > 0).alias("has_check"),
        F.count_if((F.col("data") > 0) != (F.col("val") > 0)).alias("unpaired"), F.sum("empty").alias("empty"),
        F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.count_distinct("id").alias("ids"),
    )
    complete = F.expr("has_check AND n_data >= 1 AND first_id = 1 AND last_id = n_data AND ids = n_data"
                      " AND unpaired = 0 AND empty = 0")
    return packages.select(*PACKAGE_KEY, "n_data", "n_val", "has_check",
                           F.coalesce(complete, F.lit(False)).alias("complete"))


def newest_packages(listing: DataFrame, complete: bool = True) -> DataFrame:
    """Per folder, interface and period the package of the highest retry, as a number: PACKAGE_KEY and complete.

    By default only complete packages count. Of equal retries the latest created one counts.
    A retry that is no number doesn't.
    """
    packages = package_completeness(listing).withColumn("_r", F.col("retry").try_cast("bigint"))
    if complete:
        packages = packages.where("complete")
    # Every column comes out of the aggregate: filters on them then stay above the parsing of file names.
    best = F.max(F.struct("_r", *PACKAGE_KEY, "complete")).alias("best")
    return packages.groupBy("dir", "interface", "period").agg(best).where("best._r IS NOT NULL").select(
        *[F.col(f"best.{c}").alias(c) for c in (*PACKAGE_KEY, "complete")])


_FILES_SQL = """
l AS (SELECT path, arg_max(length, modification_time) AS length, arg_max(content, modification_time) AS content
      FROM outbox_files GROUP BY path),
f0 AS (SELECT path, length, content, regexp_extract(path, '^(.*)/[^/]*$', 1) AS dir,
              regexp_extract(path, '([^/]*)$', 1) AS file_name FROM l),
f1 AS (SELECT *, CASE WHEN ends_with(file_name, '.DATA.gz') THEN 'DATA' WHEN ends_with(file_name, '.VAL') THEN 'VAL'
                      WHEN ends_with(file_name, '.CHECK') THEN 'CHECK' END AS kind FROM f0),
f2 AS (SELECT *, CASE kind WHEN 'DATA' THEN regexp_replace(file_name, '\\.DATA\\.gz$', '')
                           WHEN 'VAL' THEN regexp_replace(file_name, '\\.VAL$', '')
                           ELSE regexp_replace(file_name, '\\.CHECK$', '') END AS stem
       FROM f1 WHERE kind IS NOT NULL),
f3 AS (SELECT *, string_split(stem, '.') AS parts FROM f2),
files AS (
  SELECT path, dir, file_name, kind, length, content, stem,
         CASE WHEN len(parts) >= 7 THEN array_to_string(parts[1:len(parts) - 6], '.') END AS interface,
         CASE WHEN len(parts) >= 7 THEN parts[len(parts) - 5] END AS created,
         CASE WHEN len(parts) >= 7 THEN parts[len(parts) - 4] END AS period,
         CASE WHEN len(parts) >= 7 THEN parts[len(parts) - 3] END AS retry,
         CASE WHEN len(parts) >= 7 THEN parts[len(parts) - 1] END AS file_id
  FROM f3
)"""

PACKAGE_COMPLETENESS_SQL = "WITH " + _FILES_SQL + """,
pf AS (SELECT * FROM files WHERE interface IS NOT NULL),
d AS (SELECT dir, interface, created, period, retry, stem, file_id, length FROM pf WHERE kind = 'DATA'),
v AS (SELECT dir, interface, created, period, retry, stem FROM pf WHERE kind = 'VAL'),
p AS (
  SELECT coalesce(d.dir, v.dir) AS dir, coalesce(d.interface, v.interface) AS interface,
         coalesce(d.created, v.created) AS created, coalesce(d.period, v.period) AS period,
         coalesce(d.retry, v.retry) AS retry, d.stem AS dstem, v.stem AS vstem, d.file_id, d.length
  FROM d FULL OUTER JOIN v ON d.dir = v.dir AND d.interface = v.interface AND d.created = v.created
       AND d.period = v.period AND d.retry = v.retry AND d.stem = v.stem
),
agg AS (
  SELECT dir, interface, created, period, retry, count(dstem) AS n_data, count(vstem) AS n_val,
         sum(CASE WHEN dstem IS NULL OR vstem IS NULL THEN 1 ELSE 0 END) AS unpaired,
         min(TRY_CAST(file_id AS BIGINT)) AS min_id, max(TRY_CAST(file_id AS BIGINT)) AS max_id,
         count(DISTINCT TRY_CAST(file_id AS BIGINT)) AS ids, sum(CASE WHEN length = 0 THEN 1 ELSE 0 END) AS empty
  FROM p GROUP BY ALL
),
c AS (SELECT DISTINCT dir, interface, created, period, retry FROM pf WHERE kind = 'CHECK'),
k AS (SELECT DISTINCT dir, interface, created, period, retry FROM pf)
SELECT k.dir, k.interface, k.created, k.period, k.retry,
       CAST(coalesce(n_data, 0) AS BIGINT) AS n_data, CAST(coalesce(n_val, 0) AS BIGINT) AS n_val,
       c.dir IS NOT NULL AS has_check,
       coalesce(c.dir IS NOT NULL AND coalesce(n_data, 0) >= 1 AND min_id = 1 AND max_id = n_data AND ids = n_data
                AND coalesce(unpaired, 0) = 0 AND coalesce(empty, 0) = 0, false) AS complete
FROM k LEFT JOIN agg USING (dir, interface, created, period, retry)
       LEFT JOIN c USING (dir, interface, created, period, retry)
"""


def stale_packages(listing: DataFrame) -> DataFrame:
    """Files of packages superseded by a complete package of a higher retry."""
    pkgs = package_completeness(listing).withColumn("_r", F.col("retry").try_cast("bigint"))
    best = pkgs.where("complete").groupBy("dir", "interface", "period").agg(F.max("_r").alias("superseded_by"))
    stale = pkgs.join(best, ["dir", "interface", "period"]).where(F.col("_r") < F.col("superseded_by"))
    files = package_files(listing).where(F.col("interface").isNotNull())
    return files.join(stale.select(*PACKAGE_KEY, "_r", "superseded_by"), PACKAGE_KEY).select(
        "path", F.col("_r").cast("int").alias("retry"), F.col("superseded_by").cast("int")
    ).distinct()


STALE_PACKAGES_SQL = "WITH pk AS (" + PACKAGE_COMPLETENESS_SQL + "), " + _FILES_SQL + """,
pr AS (SELECT *, TRY_CAST(retry AS BIGINT) AS r FROM pk),
best AS (SELECT dir, interface, period, max(r) AS sup FROM pr WHERE complete GROUP BY ALL),
st AS (SELECT pr.*, best.sup FROM pr JOIN best USING (dir, interface, period) WHERE pr.r < best.sup)
SELECT DISTINCT files.path, CAST(st.r AS INTEGER) AS retry, CAST(st.sup AS INTEGER) AS superseded_by
FROM files JOIN st USING (dir, interface, created, period, retry)
"""


def verify_val_contents(listing: DataFrame) -> DataFrame:
    """Per VAL: the first problem of format, name and no_data, and its counts."""
    files = package_files(listing)
    vals = files.where(F.col("kind") == "VAL")
    content = F.col("content")
    fmt_ok = content.isNotNull() & content.rlike(VAL_PATTERN)
    named = F.regexp_extract(content, VAL_PATTERN, 1)
    own_data = F.concat(F.col("stem"), F.lit(".DATA.gz"))
    listed = latest_listing(listing).select(F.col("path").alias("_listed"))
    checked = vals.withColumn("_fmt", fmt_ok).withColumn("_named", F.when(F.col("_fmt"), named)).join(
        listed, F.concat(F.col("dir"), F.lit("/"), F.col("_named")) == F.col("_listed"), "left"
    )
    problem = (
        F.when(~F.col("_fmt"), F.lit("format"))
        .when(F.col("_named") != own_data, F.lit("name"))
        .when(F.col("_listed").isNull(), F.lit("no_data"))
    )
    return checked.select(
        "path", problem.alias("problem"),
        F.when(F.col("_fmt"), F.regexp_extract(content, VAL_PATTERN, 2).try_cast("bigint")).alias("n_bytes"),
        F.when(F.col("_fmt"), F.regexp_extract(content, VAL_PATTERN, 3).try_cast("bigint")).alias("n_rows"),
    )


VERIFY_VAL_CONTENTS_SQL = "WITH " + _FILES_SQL + """,
v AS (
  SELECT path, dir, stem, content,
         coalesce(regexp_full_match(content, '([^\\t]*)\\t([0-9]+)\\t([0-9]+)\\r\\n'), false) AS fmt
  FROM files WHERE kind = 'VAL'
),
v2 AS (SELECT *, CASE WHEN fmt THEN regexp_extract(content, '^([^\\t]*)\\t', 1) END AS named FROM v)
SELECT path,
       CASE WHEN NOT fmt THEN 'format'
            WHEN named <> stem || '.DATA.gz' THEN 'name'
            WHEN NOT EXISTS (SELECT 1 FROM outbox_files o WHERE o.path = v2.dir || '/' || v2.named) THEN 'no_data'
       END AS problem,
       CASE WHEN fmt THEN CAST(regexp_extract(content, '^[^\\t]*\\t([0-9]+)\\t', 1) AS BIGINT) END AS n_bytes,
       CASE WHEN fmt THEN CAST(regexp_extract(content, '\\t([0-9]+)\\r\\n$', 1) AS BIGINT) END AS n_rows
FROM v2
"""


def verify_check_markers(listing: DataFrame) -> DataFrame:
    """Per CHECK: whether it holds exactly its interface name and CR LF."""
    checks = package_files(listing).where(F.col("kind") == "CHECK")
    ok = F.coalesce(F.col("content") == F.concat(F.col("interface"), F.lit("\r\n")), F.lit(False))
    return checks.select("path", "interface", ok.alias("ok"))


VERIFY_CHECK_MARKERS_SQL = "WITH " + _FILES_SQL + """
SELECT path, interface, coalesce(content = interface || chr(13) || chr(10), false) AS ok
FROM files WHERE kind = 'CHECK'
"""


def package_totals_from_sidecars(listing: DataFrame) -> DataFrame:
    """Per package with a CHECK: VALs counted, row and byte sums, and DATA names."""
    files = package_files(listing).where(F.col("interface").isNotNull())
    checked = verify_val_contents(listing).where(
        F.col("problem").isNull() | (F.col("problem") != "format")
    )
    vals = files.where(F.col("kind") == "VAL").join(checked.select("path", "n_bytes", "n_rows"), "path").withColumn(
        "_data_name", F.regexp_extract(F.col("content"), VAL_PATTERN, 1)
    )
    per_pkg = vals.groupBy(*PACKAGE_KEY).agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("n_rows").alias("n_rows"), F.sum("n_bytes").alias("n_bytes"),
        F.sort_array(F.collect_list("_data_name")).alias("files"),
    )
    checks = files.where(F.col("kind") == "CHECK").select(*PACKAGE_KEY, F.col("file_name").alias("check_name"))
    return checks.join(per_pkg, PACKAGE_KEY, "left").select(
        "dir", "check_name",
        F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_bytes", F.lit(0)).cast("bigint").alias("n_bytes"),
        F.coalesce("files", F.array().cast("array<string>")).alias("files"),
    )


def sidecar_vs_run_log(run_log: DataFrame, listing: DataFrame) -> DataFrame:
    """Logged row counts of runs against the VAL row counts of their packages."""
    runs = run_log.select(
        F.regexp_replace("local_path", "/+$", "").alias("dir"), "check_file_name",
        F.col("data_row_count").alias("logged_rows"),
    ).distinct()
    totals = package_totals_from_sidecars(listing).select(
        "dir", F.col("check_name").alias("check_file_name"), F.col("n_rows").alias("val_rows")
    )
    return runs.join(totals, ["dir", "check_file_name"]).select(
        "dir", "check_file_name", F.col("logged_rows").cast("bigint"), "val_rows",
        (F.col("logged_rows") == F.col("val_rows")).alias("ok"),
    )


def compression_ratio_by_interface(listing: DataFrame) -> DataFrame:
    """Per interface: gzip bytes on disk against the uncompressed bytes in VALs."""
    files = package_files(listing)
    data = files.where((F.col("kind") == "DATA") & (F.col("length") > 0)).select(
        "dir", "stem", "interface", F.col("length").alias("disk")
    )
    good = verify_val_contents(listing).where(F.col("problem").isNull())
    vals = files.where(F.col("kind") == "VAL").select("path", "dir", "stem").join(good, "path")
    pairs = data.join(vals.select("dir", "stem", F.col("n_bytes").alias("raw")), ["dir", "stem"])
    return pairs.groupBy("interface").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_files"),
        F.sum("disk").cast("bigint").alias("disk_bytes"),
        F.sum("raw").cast("bigint").alias("raw_bytes"),
    ).withColumn(
        "ratio", F.when(F.col("raw_bytes") == 0, F.lit(None)).otherwise(F.col("disk_bytes") / F.col("raw_bytes"))
    )


def size_labels(listing: DataFrame) -> DataFrame:
    """Per VAL: its byte count and the size label in both unit styles."""
    vals = latest_listing(listing).where(F.col("path").endswith(".VAL"))
    n = F.when(F.col("content").rlike(VAL_PATTERN_LOOSE),
               F.regexp_extract("content", VAL_PATTERN_LOOSE, 2).try_cast("bigint"))
    return vals.select("path", n.alias("n_bytes")).select(
        "path", "n_bytes", size_label(F.col("n_bytes")).alias("label"),
        size_label(F.col("n_bytes"), legacy=True).alias("legacy_label"),
    )


SIZE_LABELS_SQL = """
WITH v AS (SELECT path, arg_max(content, modification_time) AS content FROM outbox_files
           WHERE ends_with(path, '.VAL') GROUP BY path),
n AS (SELECT path, CASE WHEN regexp_full_match(content, '[^\\t\\r\\n]*\\t([0-9]+)\\t([0-9]+)(\\r\\n)?')
                        THEN TRY_CAST(regexp_extract(content, '^[^\\t]*\\t([0-9]+)\\t', 1) AS BIGINT) END AS n_bytes FROM v)
SELECT path, n_bytes,
       CASE WHEN n_bytes > 1073741824 THEN CAST(n_bytes >> 30 AS VARCHAR) || 'GB'
            WHEN n_bytes < 1048576 THEN CAST(n_bytes >> 10 AS VARCHAR) || 'KB'
            ELSE CAST(n_bytes >> 20 AS VARCHAR) || 'MB' END AS label,
       CASE WHEN n_bytes > 1073741824 THEN CAST(n_bytes >> 30 AS VARCHAR) || 'GB'
            WHEN n_bytes < 1048576 THEN CAST(n_bytes >> 10 AS VARCHAR) || 'B'
            ELSE CAST(n_bytes >> 20 AS VARCHAR) || 'KB' END AS legacy_label
FROM n
"""


_VALS_CHECKED_SQL = "WITH " + _FILES_SQL + """,
v AS (
  SELECT path, dir, stem, interface, created, period, retry, content,
         coalesce(regexp_full_match(content, '([^\\t]*)\\t([0-9]+)\\t([0-9]+)\\r\\n'), false) AS fmt
  FROM files WHERE kind = 'VAL'
),
vals AS (
  SELECT *, regexp_extract(content, '^([^\\t]*)\\t', 1) AS named,
         CAST(regexp_extract(content, '^[^\\t]*\\t([0-9]+)\\t', 1) AS BIGINT) AS n_bytes,
         CAST(regexp_extract(content, '\\t([0-9]+)\\r\\n$', 1) AS BIGINT) AS n_rows
  FROM v WHERE fmt
)"""

PACKAGE_TOTALS_FROM_SIDECARS_SQL = _VALS_CHECKED_SQL + """,
checks AS (SELECT dir, interface, created, period, retry, file_name AS check_name FROM files
           WHERE kind = 'CHECK' AND interface IS NOT NULL),
per AS (SELECT dir, interface, created, period, retry, count(*) AS n_files, sum(n_rows) AS n_rows,
               sum(n_bytes) AS n_bytes, list_sort(list(named)) AS files
        FROM vals WHERE interface IS NOT NULL GROUP BY ALL)
SELECT c.dir, c.check_name, CAST(coalesce(p.n_files, 0) AS BIGINT) AS n_files,
       CAST(coalesce(p.n_rows, 0) AS BIGINT) AS n_rows, CAST(coalesce(p.n_bytes, 0) AS BIGINT) AS n_bytes,
       coalesce(p.files, []) AS files
FROM checks c LEFT JOIN per p USING (dir, interface, created, period, retry)
"""

SIDECAR_VS_RUN_LOG_SQL = "WITH totals AS (" + PACKAGE_TOTALS_FROM_SIDECARS_SQL + """),
runs AS (SELECT DISTINCT regexp_replace(local_path, '/+$', '') AS dir, check_file_name, data_row_count FROM run_log)
SELECT r.dir, r.check_file_name, CAST(r.data_row_count AS BIGINT) AS logged_rows, t.n_rows AS val_rows,
       r.data_row_count = t.n_rows AS ok
FROM runs r JOIN totals t ON t.dir = r.dir AND t.check_name = r.check_file_name
"""

COMPRESSION_RATIO_BY_INTERFACE_SQL = "WITH vv AS (" + VERIFY_VAL_CONTENTS_SQL + "), " + _FILES_SQL + """,
good AS (SELECT f.dir, f.stem, vv.n_bytes FROM vv JOIN files f USING (path) WHERE vv.problem IS NULL),
pairs AS (SELECT d.interface, d.length, g.n_bytes FROM files d JOIN good g ON g.dir = d.dir AND g.stem = d.stem
          WHERE d.kind = 'DATA' AND d.length > 0)
SELECT interface, CAST(count(*) AS BIGINT) AS n_files, CAST(sum(length) AS BIGINT) AS disk_bytes,
       CAST(sum(n_bytes) AS BIGINT) AS raw_bytes,
       CASE WHEN sum(n_bytes) = 0 THEN NULL ELSE CAST(sum(length) AS DOUBLE) / sum(n_bytes) END AS ratio
FROM pairs GROUP BY interface
"""


def file_log_vs_outbox(run_log: DataFrame, file_log: DataFrame, listing: DataFrame) -> DataFrame:
    """Successful runs whose logged DATA files and the DATA files of their
    package on disk disagree.

    A run's package is found by its folder (``local_path`` without trailing
    slashes) and the stem of its CHECK name. Per run: files logged, files on
    disk, logged but missing on disk, on disk but not logged.
    """
    runs = run_log.where(F.col("status") == "1").select(
        "uuid", F.regexp_replace("local_path", "/+$", "").alias("dir"),
        F.regexp_replace("check_file_name", r"\.000\.000\.[^.]*\.CHECK$", "").alias("run_stem"),
    ).distinct()
    logged = file_log.select("uuid", F.col("file_name").alias("name")).distinct()
    data = package_files(listing).where(F.col("kind") == "DATA").select(
        "dir", F.col("file_name").alias("name"),
        F.regexp_replace("stem", r"\.[^.]+\.[^.]+\.[^.]+$", "").alias("run_stem"),
    )
    on_disk = runs.join(data, ["dir", "run_stem"]).select("uuid", "name")
    both = logged.join(runs.select("uuid").distinct(), "uuid").withColumn("_l", F.lit(1)).join(
        on_disk.withColumn("_d", F.lit(1)), ["uuid", "name"], "full_outer"
    )
    per_run = both.groupBy("uuid").agg(
        F.count("_l").cast("bigint").alias("n_logged"),
        F.count("_d").cast("bigint").alias("n_on_disk"),
        F.sum(F.when(F.col("_d").isNull(), 1).otherwise(0)).cast("bigint").alias("missing_on_disk"),
        F.sum(F.when(F.col("_l").isNull(), 1).otherwise(0)).cast("bigint").alias("unlogged_on_disk"),
    )
    return runs.join(per_run, "uuid").where(
        (F.col("missing_on_disk") > 0) | (F.col("unlogged_on_disk") > 0)
    ).select("uuid", "dir", "n_logged", "n_on_disk", "missing_on_disk", "unlogged_on_disk")


FILE_LOG_VS_OUTBOX_SQL = "WITH " + _FILES_SQL + """,
runs AS (SELECT DISTINCT uuid, regexp_replace(local_path, '/+$', '') AS dir,
                regexp_replace(check_file_name, '\\.000\\.000\\.[^.]*\\.CHECK$', '') AS run_stem
         FROM run_log WHERE status = '1'),
logged AS (SELECT DISTINCT f.uuid, f.file_name AS name FROM file_log f JOIN (SELECT DISTINCT uuid FROM runs) r USING (uuid)),
data AS (SELECT dir, file_name AS name, regexp_replace(stem, '\\.[^.]+\\.[^.]+\\.[^.]+$', '') AS run_stem
         FROM files WHERE kind = 'DATA'),
on_disk AS (SELECT r.uuid, d.name FROM runs r JOIN data d USING (dir, run_stem)),
both_ AS (SELECT coalesce(l.uuid, o.uuid) AS uuid, l.name AS ln, o.name AS dn
          FROM logged l FULL OUTER JOIN on_disk o ON l.uuid = o.uuid AND l.name = o.name),
per AS (SELECT uuid, count(ln) AS n_logged, count(dn) AS n_on_disk,
               sum(CASE WHEN dn IS NULL THEN 1 ELSE 0 END) AS missing_on_disk,
               sum(CASE WHEN ln IS NULL THEN 1 ELSE 0 END) AS unlogged_on_disk
        FROM both_ GROUP BY uuid)
SELECT r.uuid, r.dir, CAST(p.n_logged AS BIGINT) AS n_logged, CAST(p.n_on_disk AS BIGINT) AS n_on_disk,
       CAST(p.missing_on_disk AS BIGINT) AS missing_on_disk, CAST(p.unlogged_on_disk AS BIGINT) AS unlogged_on_disk
FROM runs r JOIN per p USING (uuid)
WHERE p.missing_on_disk > 0 OR p.unlogged_on_disk > 0
"""
