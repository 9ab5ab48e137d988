"""Analytics over the audit tables that export runs append to.

``run_log`` has one row per logged run, ``file_log`` one row per DATA file a run
reported and ``check_log`` one row per reconciliation. All of them are
append-only and dirty: rows appended twice, retries logged as text, periods in
more than one spelling. Periods and interface names are compared as exact
text throughout, so ``20240611`` and ``2024-06-11`` are different periods.

Each operator takes DataFrames and returns a lazy DataFrame. SQL constants
beside them state the same result for DuckDB over the same tables; the tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUN_LOG_COLUMNS = (
    "uuid", "interface_name", "data_date", "serial_num", "repeat_no", "begin_time", "end_time",
    "take_time", "local_path", "upload_status", "upload_begin_time", "upload_end_time",
    "data_file_num", "check_file_num", "upload_path", "status", "data_file_name", "check_file_name",
    "data_row_count", "receipt_status", "receipt_msg", "build_file_status", "send_smg_status",
    "receipt_host", "receipt_time",
)

PAIR = ["interface_name", "data_date"]


def retry_number(text: Column) -> Column:
    """A logged retry read as a whole number; NULL for NULL, empty or non-digit text and for one beyond an int."""
    return F.when(text.rlike("^[0-9]+$"), text.try_cast("int"))


def logged_time(text: Column) -> Column:
    """A logged ``yyyy-MM-dd HH:mm:ss[.fff]`` time as a local date-time."""
    return text.try_cast("timestamp_ntz")


def next_retry(requests: DataFrame, run_log: DataFrame) -> DataFrame:
    """Per requested (interface_name, data_date): highest logged retry and the next one."""
    highest = (
        run_log.select(*PAIR, retry_number(F.col("repeat_no")).alias("r"))
        .where(F.col("r").isNotNull())
        .groupBy(*PAIR).agg(F.max("r").alias("max_retry"))
    )
    return requests.select(*PAIR).distinct().join(highest, PAIR, "left").select(
        *PAIR,
        F.col("max_retry").cast("int"),
        F.coalesce(F.col("max_retry") + 1, F.lit(0)).cast("int").alias("next_retry"),
    )


def logged_periods(run_log: DataFrame, check_log: DataFrame) -> DataFrame:
    """Every (interface_name, data_date) that either log mentions."""
    return run_log.select(*PAIR).unionByName(check_log.select(*PAIR)).distinct()


NEXT_RETRY_SQL = """
WITH req AS (
  SELECT interface_name, data_date FROM run_log
  UNION SELECT interface_name, data_date FROM check_log
), m AS (
  SELECT interface_name, data_date, max(CAST(repeat_no AS BIGINT)) AS max_retry
  FROM run_log WHERE regexp_full_match(repeat_no, '[0-9]+')
  GROUP BY 1, 2
)
SELECT req.interface_name, req.data_date, CAST(m.max_retry AS INTEGER) AS max_retry,
       CAST(coalesce(m.max_retry + 1, 0) AS INTEGER) AS next_retry
FROM req LEFT JOIN m USING (interface_name, data_date)
"""


def latest_run_per_period(run_log: DataFrame) -> DataFrame:
    """The run that counts for each (interface_name, data_date).

    The highest numeric retry wins; ties go to the latest end time, then the
    greatest uuid. ``n_runs`` counts the distinct uuids of the pair.
    """
    runs = run_log.select(
        *PAIR, "uuid", "status", "data_row_count",
        retry_number(F.col("repeat_no")).alias("retry"),
        logged_time(F.col("end_time")).alias("_end"),
    ).where(F.col("retry").isNotNull())
    best = F.max(F.struct("retry", "_end", "uuid", "status", "data_row_count")).alias("best")
    return runs.groupBy(*PAIR).agg(best, F.count_distinct("uuid").alias("n_runs")).select(
        *PAIR,
        F.col("best.retry").cast("int").alias("retry"),
        F.col("best.uuid").alias("uuid"),
        F.col("best.status").alias("status"),
        F.col("best.data_row_count").cast("bigint").alias("data_row_count"),
        F.col("n_runs").cast("bigint"),
    )


LATEST_RUN_PER_PERIOD_SQL = """
WITH r AS (
  SELECT interface_name, data_date, uuid, status, data_row_count,
         CAST(repeat_no AS BIGINT) AS retry, TRY_CAST(end_time AS TIMESTAMP) AS e
  FROM run_log WHERE regexp_full_match(repeat_no, '[0-9]+')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY interface_name, data_date
                               ORDER BY retry DESC, e DESC NULLS LAST, uuid DESC, status DESC,
                                        data_row_count DESC) AS rn,
         count(DISTINCT uuid) OVER (PARTITION BY interface_name, data_date) AS n_runs
  FROM r
)
SELECT interface_name, data_date, CAST(retry AS INTEGER) AS retry, uuid, status,
       CAST(data_row_count AS BIGINT) AS data_row_count, CAST(n_runs AS BIGINT) AS n_runs
FROM ranked WHERE rn = 1
"""


def checked_retry(repeat_no: Column) -> Column:
    """The retry a check_log row checked: its repeat_no holds the previous one."""
    return F.when(repeat_no.isNull(), F.lit(0)).otherwise(repeat_no.try_cast("bigint") + 1).cast("int")


def failed_checks(check_log: DataFrame) -> DataFrame:
    """Reconciliations whose expected and written counts differ, once each."""
    return (
        check_log.where(F.col("source_rows") != F.col("written_rows"))
        .select(*PAIR, checked_retry(F.col("repeat_no")).alias("retry"), "source_rows", "written_rows")
        .distinct()
        .withColumn("diff", (F.col("source_rows") - F.col("written_rows")).cast("bigint"))
    )


FAILED_CHECKS_SQL = """
SELECT DISTINCT interface_name, data_date,
       CAST(CASE WHEN repeat_no IS NULL THEN 0 ELSE TRY_CAST(repeat_no AS BIGINT) + 1 END AS INTEGER) AS retry,
       source_rows, written_rows, source_rows - written_rows AS diff
FROM check_log WHERE source_rows <> written_rows
"""


def periods_of_year(monthly: Column, year: int) -> Column:
    """All periods of a year: ``yyyyMM`` months for monthly jobs, else ``yyyyMMdd`` days."""
    days = F.transform(
        F.sequence(F.make_date(F.lit(year), F.lit(1), F.lit(1)), F.make_date(F.lit(year), F.lit(12), F.lit(31))),
        lambda d: F.date_format(d, "yyyyMMdd"),
    )
    months = F.transform(F.sequence(F.lit(1), F.lit(12)), lambda m: F.format_string(f"{year}%02d", m))
    return F.when(monthly, months).otherwise(days)


def is_monthly(name: Column) -> Column:
    return name.contains("_M_")


def missing_exports(jobs: DataFrame, run_log: DataFrame, year: int = 2024) -> DataFrame:
    """Interface and period pairs of a year without any successful run."""
    pairs = (
        jobs.select(F.col("table_name").alias("interface_name")).distinct()
        .withColumn("period", F.explode(periods_of_year(is_monthly(F.col("interface_name")), year)))
    )
    logged = run_log.groupBy(F.col("interface_name"), F.col("data_date").alias("period")).agg(
        F.max((F.col("status") == "1").cast("int")).alias("_done"),
        F.sum((F.col("status") != "1").cast("int")).alias("_failed"),
    )
    return (
        pairs.join(logged, ["interface_name", "period"], "left")
        .where(F.coalesce(F.col("_done"), F.lit(0)) == 0)
        .select("interface_name", "period", F.coalesce(F.col("_failed"), F.lit(0)).cast("bigint").alias("n_failed"))
    )


MISSING_EXPORTS_SQL = """
WITH names AS (SELECT DISTINCT table_name AS interface_name FROM export_jobs),
days AS (SELECT strftime(d, '%Y%m%d') AS period FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)),
months AS (SELECT strftime(d, '%Y%m') AS period FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(d)),
pairs AS (
  SELECT interface_name, period FROM names, days WHERE NOT contains(interface_name, '_M_')
  UNION ALL
  SELECT interface_name, period FROM names, months WHERE contains(interface_name, '_M_')
)
SELECT p.interface_name, p.period,
       CAST(count(r.status) FILTER (WHERE r.status <> '1') AS BIGINT) AS n_failed
FROM pairs p LEFT JOIN run_log r ON r.interface_name = p.interface_name AND r.data_date = p.period
GROUP BY p.interface_name, p.period
HAVING count(*) FILTER (WHERE r.status = '1') = 0
"""


def orphan_file_log(file_log: DataFrame, run_log: DataFrame) -> DataFrame:
    """Runs found in only one of the two logs, matched on uuid."""
    def per_uuid(df: DataFrame) -> DataFrame:
        return df.groupBy("uuid").agg(
            F.min("interface_name").alias("interface_name"), F.count(F.lit(1)).cast("bigint").alias("n_rows")
        )
    files, runs = per_uuid(file_log), per_uuid(run_log)
    only_files = files.join(runs.select("uuid"), "uuid", "left_anti").withColumn("side", F.lit("file_log_only"))
    only_runs = runs.join(files.select("uuid"), "uuid", "left_anti").withColumn("side", F.lit("run_log_only"))
    cols = ["uuid", "side", "interface_name", "n_rows"]
    return only_files.select(*cols).unionByName(only_runs.select(*cols))


ORPHAN_FILE_LOG_SQL = """
WITH f AS (SELECT uuid, min(interface_name) AS interface_name, count(*) AS n_rows FROM file_log GROUP BY uuid),
r AS (SELECT uuid, min(interface_name) AS interface_name, count(*) AS n_rows FROM run_log GROUP BY uuid)
SELECT uuid, 'file_log_only' AS side, interface_name, CAST(n_rows AS BIGINT) AS n_rows
FROM f WHERE uuid NOT IN (SELECT uuid FROM r)
UNION ALL
SELECT uuid, 'run_log_only' AS side, interface_name, CAST(n_rows AS BIGINT) AS n_rows
FROM r WHERE uuid NOT IN (SELECT uuid FROM f)
"""


def dedupe_run_log(run_log: DataFrame) -> DataFrame:
    """One row per distinct run_log row, with its copy count and whether its
    uuid is shared with another distinct row (grouping treats NULLs as equal)."""
    cols = list(RUN_LOG_COLUMNS)
    distinct = run_log.groupBy(*cols).agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
    per_uuid = distinct.groupBy("uuid").agg(F.count(F.lit(1)).alias("_variants"))
    return distinct.join(per_uuid, "uuid").select(
        *cols, "copies", (F.col("_variants") > 1).alias("shared_uuid")
    )


DEDUPE_RUN_LOG_SQL = """
WITH d AS (
  SELECT uuid, interface_name, data_date, serial_num, repeat_no, begin_time, end_time, take_time,
         local_path, upload_status, upload_begin_time, upload_end_time, data_file_num, check_file_num,
         upload_path, status, data_file_name, check_file_name, data_row_count, receipt_status, receipt_msg,
         build_file_status, send_smg_status, receipt_host, receipt_time, CAST(count(*) AS BIGINT) AS copies
  FROM run_log GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY uuid) > 1 AS shared_uuid FROM d
"""


def retry_rate_by_interface(run_log: DataFrame) -> DataFrame:
    """Per interface: periods, runs, periods needing more than one run, and the most runs."""
    per_period = run_log.groupBy(*PAIR).agg(F.count_distinct("uuid").alias("_runs"))
    periods = per_period.groupBy("interface_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_periods"),
        F.sum((F.col("_runs") > 1).cast("bigint")).alias("n_retried"),
        F.max("_runs").cast("bigint").alias("max_runs"),
    )
    runs = run_log.groupBy("interface_name").agg(F.count_distinct("uuid").cast("bigint").alias("n_runs"))
    return periods.join(runs, "interface_name").select(
        "interface_name", "n_periods", "n_runs", "n_retried",
        (F.col("n_retried") / F.col("n_periods")).cast("double").alias("retry_share"), "max_runs",
    )


RETRY_RATE_BY_INTERFACE_SQL = """
WITH p AS (SELECT interface_name, data_date, count(DISTINCT uuid) AS runs FROM run_log GROUP BY 1, 2),
i AS (SELECT interface_name, count(DISTINCT uuid) AS n_runs FROM run_log GROUP BY 1)
SELECT p.interface_name, CAST(count(*) AS BIGINT) AS n_periods, CAST(any_value(i.n_runs) AS BIGINT) AS n_runs,
       CAST(count(*) FILTER (WHERE runs > 1) AS BIGINT) AS n_retried,
       CAST(count(*) FILTER (WHERE runs > 1) AS DOUBLE) / count(*) AS retry_share,
       CAST(max(runs) AS BIGINT) AS max_runs
FROM p JOIN i USING (interface_name) GROUP BY p.interface_name
"""


def daily_export_summary(jobs: DataFrame, run_log: DataFrame, year: int = 2024) -> DataFrame:
    """Per day of a year: daily interfaces that succeeded, failed only, or never ran."""
    daily = jobs.select(F.col("table_name").alias("interface_name")).distinct().where(
        ~is_monthly(F.col("interface_name"))
    )
    n_daily = daily.select(F.count(F.lit(1))).scalar()
    days = jobs.sparkSession.range(1).select(F.explode(periods_of_year(F.lit(False), year)).alias("period"))
    logged = run_log.join(daily, "interface_name", "left_semi").withColumnRenamed("data_date", "period")
    states = logged.groupBy("interface_name", "period").agg(
        F.max((F.col("status") == "1").cast("int")).alias("_ok")
    ).groupBy("period").agg(
        F.sum("_ok").alias("n_ok"), F.sum(1 - F.col("_ok")).alias("n_failed")
    )
    runs = logged.groupBy("period").agg(F.count_distinct("uuid").alias("n_runs"))
    return (
        days.join(states, "period", "left").join(runs, "period", "left")
        .select(
            "period",
            F.coalesce("n_ok", F.lit(0)).cast("bigint").alias("n_ok"),
            F.coalesce("n_failed", F.lit(0)).cast("bigint").alias("n_failed"),
            (n_daily - F.coalesce("n_ok", F.lit(0)) - F.coalesce("n_failed", F.lit(0))).cast("bigint").alias("n_missing"),
            F.coalesce("n_runs", F.lit(0)).cast("bigint").alias("n_runs"),
        )
    )


DAILY_EXPORT_SUMMARY_SQL = """
WITH daily AS (SELECT DISTINCT table_name AS interface_name FROM export_jobs WHERE NOT contains(table_name, '_M_')),
days AS (SELECT strftime(d, '%Y%m%d') AS period FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)),
logged AS (SELECT r.* FROM run_log r JOIN daily USING (interface_name)),
st AS (SELECT interface_name, data_date AS period, max(CASE WHEN status = '1' THEN 1 ELSE 0 END) AS ok
       FROM logged GROUP BY 1, 2),
agg AS (SELECT period, sum(ok) AS n_ok, sum(1 - ok) AS n_failed FROM st GROUP BY 1),
runs AS (SELECT data_date AS period, count(DISTINCT uuid) AS n_runs FROM logged GROUP BY 1)
SELECT d.period, CAST(coalesce(n_ok, 0) AS BIGINT) AS n_ok, CAST(coalesce(n_failed, 0) AS BIGINT) AS n_failed,
       CAST((SELECT count(*) FROM daily) - coalesce(n_ok, 0) - coalesce(n_failed, 0) AS BIGINT) AS n_missing,
       CAST(coalesce(n_runs, 0) AS BIGINT) AS n_runs
FROM days d LEFT JOIN agg USING (period) LEFT JOIN runs USING (period)
"""


def interface_volume_trend(run_log: DataFrame) -> DataFrame:
    """Exported rows per successful daily period, against the previous exported day."""
    latest = latest_run_per_period(run_log).where(
        (F.col("status") == "1") & F.col("data_date").rlike("^[0-9]{8}$")
    )
    w = Window.partitionBy("interface_name").orderBy("data_date")
    return latest.select(
        "interface_name", "data_date", F.col("data_row_count").alias("n_rows"),
        F.lag("data_date").over(w).alias("prev_date"),
        F.lag("data_row_count").over(w).alias("prev_rows"),
    ).withColumn(
        "change",
        F.when(F.col("prev_rows").isNull() | (F.col("prev_rows") == 0), F.lit(None).cast("double"))
        .otherwise(F.col("n_rows") / F.col("prev_rows") - 1),
    )


INTERFACE_VOLUME_TREND_SQL = """
WITH latest AS (""" + LATEST_RUN_PER_PERIOD_SQL + """),
ok AS (SELECT interface_name, data_date, data_row_count AS n_rows FROM latest
       WHERE status = '1' AND regexp_full_match(data_date, '[0-9]{8}'))
SELECT interface_name, data_date, n_rows,
       lag(data_date) OVER w AS prev_date, lag(n_rows) OVER w AS prev_rows,
       CASE WHEN lag(n_rows) OVER w IS NULL OR lag(n_rows) OVER w = 0 THEN NULL
            ELSE n_rows / lag(n_rows) OVER w - 1 END AS change
FROM ok WINDOW w AS (PARTITION BY interface_name ORDER BY data_date)
"""


def run_duration_stats(run_log: DataFrame) -> DataFrame:
    """Per interface: runs, mean and longest duration in seconds, rows written."""
    runs = run_log.groupBy("interface_name", "uuid").agg(
        F.min(logged_time(F.col("begin_time"))).alias("_b"),
        F.max(logged_time(F.col("end_time"))).alias("_e"),
        F.max("data_row_count").alias("_rows"),
    ).withColumn("_secs", F.expr("timestampdiff(MICROSECOND, _b, _e)") / F.lit(1_000_000.0))
    return runs.groupBy("interface_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_runs"),
        F.avg("_secs").alias("avg_seconds"),
        F.max("_secs").alias("max_seconds"),
        F.sum("_rows").cast("bigint").alias("total_rows"),
    )


RUN_DURATION_STATS_SQL = """
WITH r AS (
  SELECT interface_name, uuid, min(TRY_CAST(begin_time AS TIMESTAMP)) AS b,
         max(TRY_CAST(end_time AS TIMESTAMP)) AS e, max(data_row_count) AS rows_
  FROM run_log GROUP BY 1, 2
)
SELECT interface_name, CAST(count(*) AS BIGINT) AS n_runs,
       avg(date_diff('microsecond', b, e) / 1e6) AS avg_seconds,
       max(date_diff('microsecond', b, e) / 1e6) AS max_seconds,
       CAST(sum(rows_) AS BIGINT) AS total_rows
FROM r GROUP BY 1
"""


def period_end(data_date: Column) -> Column:
    """The first moment after a period: the next day for ``yyyyMMdd``, the
    first day of the next month for ``yyyyMM``; NULL for other spellings."""
    day = F.to_date(data_date, "yyyyMMdd")
    month = F.to_date(F.concat(data_date, F.lit("01")), "yyyyMMdd")
    return (
        F.when(data_date.rlike("^[0-9]{8}$"), F.date_add(day, 1))
        .when(data_date.rlike("^[0-9]{6}$"), F.add_months(month, 1))
        .cast("timestamp_ntz")
    )


def export_lag_by_interface(run_log: DataFrame) -> DataFrame:
    """Per interface: how many hours after the end of its period the run that
    counts finished, over periods whose run that counts succeeded."""
    latest = latest_run_per_period(run_log).where(F.col("status") == "1")
    ends = run_log.select("uuid", logged_time(F.col("end_time")).alias("_end")).groupBy("uuid").agg(
        F.max("_end").alias("_end")
    )
    timed = latest.join(ends, "uuid").withColumn("_pe", period_end(F.col("data_date"))).where(
        F.col("_pe").isNotNull() & F.col("_end").isNotNull()
    ).withColumn("lag_hours", F.expr("timestampdiff(SECOND, _pe, _end)") / F.lit(3600.0))
    return timed.groupBy("interface_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_periods"),
        F.avg("lag_hours").alias("avg_lag_hours"),
        F.max("lag_hours").alias("max_lag_hours"),
        F.sum(F.when(F.col("lag_hours") > 24, 1).otherwise(0)).cast("bigint").alias("n_over_day"),
    )


EXPORT_LAG_BY_INTERFACE_SQL = "WITH latest AS (" + LATEST_RUN_PER_PERIOD_SQL + """),
ends AS (SELECT uuid, max(TRY_CAST(end_time AS TIMESTAMP)) AS e FROM run_log GROUP BY uuid),
t AS (
  SELECT l.interface_name,
         CASE WHEN regexp_full_match(l.data_date, '[0-9]{8}') THEN strptime(l.data_date, '%Y%m%d') + INTERVAL 1 DAY
              WHEN regexp_full_match(l.data_date, '[0-9]{6}') THEN strptime(l.data_date || '01', '%Y%m%d') + INTERVAL 1 MONTH
         END AS pe, ends.e
  FROM latest l JOIN ends USING (uuid) WHERE l.status = '1'
),
h AS (SELECT interface_name, date_diff('second', pe, e) / 3600.0 AS lag_hours FROM t WHERE pe IS NOT NULL AND e IS NOT NULL)
SELECT interface_name, CAST(count(*) AS BIGINT) AS n_periods, avg(lag_hours) AS avg_lag_hours,
       max(lag_hours) AS max_lag_hours, CAST(count(*) FILTER (WHERE lag_hours > 24) AS BIGINT) AS n_over_day
FROM h GROUP BY interface_name
"""
