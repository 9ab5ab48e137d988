"""Outbox jobs over the stored listing of package folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablepack.operators import outbox as ops
from tablepack.operators import routes
from tablepack.sources.tables import read_table


def _listing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "outbox_files")


def package_listing(spark: SparkSession, root: str) -> DataFrame:
    """Package files of the outbox in delivery order."""
    return ops.package_listing(_listing(spark, root))


def package_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Whether each package in the outbox is complete and safe to deliver."""
    return ops.package_completeness(_listing(spark, root))


def stale_packages(spark: SparkSession, root: str) -> DataFrame:
    """Files of packages superseded by a complete package of a higher retry."""
    return ops.stale_packages(_listing(spark, root))


def verify_val_contents(spark: SparkSession, root: str) -> DataFrame:
    """Problems of each VAL sidecar: layout, own name, DATA beside it."""
    return ops.verify_val_contents(_listing(spark, root))


def verify_check_markers(spark: SparkSession, root: str) -> DataFrame:
    """Whether each CHECK marker holds exactly its interface and CR LF."""
    return ops.verify_check_markers(_listing(spark, root))


def package_totals_from_sidecars(spark: SparkSession, root: str) -> DataFrame:
    """Rows, bytes and DATA names of each finished package, from its VALs."""
    return ops.package_totals_from_sidecars(_listing(spark, root))


def sidecar_vs_run_log(spark: SparkSession, root: str) -> DataFrame:
    """Logged row counts against the VAL row counts on disk."""
    return ops.sidecar_vs_run_log(read_table(spark, root, "run_log"), _listing(spark, root))


def file_log_vs_outbox(spark: SparkSession, root: str) -> DataFrame:
    """Successful runs whose logged DATA files disagree with their package on disk."""
    return ops.file_log_vs_outbox(read_table(spark, root, "run_log"), read_table(spark, root, "file_log"),
                                  _listing(spark, root))


def compression_ratio_by_interface(spark: SparkSession, root: str) -> DataFrame:
    """How much gzip shrinks each interface's DATA files."""
    return ops.compression_ratio_by_interface(_listing(spark, root))


def size_labels(spark: SparkSession, root: str) -> DataFrame:
    """Size labels of every VAL's byte count, corrected and original."""
    return ops.size_labels(_listing(spark, root))


def delivery_routes(spark: SparkSession, root: str, job_ids=None) -> DataFrame:
    """Source folder and target address of the requested jobs (all by default)."""
    jobs = read_table(spark, root, "export_jobs")
    ids = job_ids if job_ids is not None else [r["id"] for r in jobs.select("id").collect()]
    return routes.delivery_routes(jobs, read_table(spark, root, "ftp_targets"), ids)


def delivery_plan(spark: SparkSession, root: str) -> DataFrame:
    """Every outbox package file with its job, phase and target."""
    return routes.delivery_plan(
        _listing(spark, root), read_table(spark, root, "export_jobs"), read_table(spark, root, "ftp_targets")
    )


def job_definition_lint(spark: SparkSession, root: str) -> DataFrame:
    """Stored jobs that would fail or misbehave, with their problems."""
    return routes.job_definition_lint(read_table(spark, root, "export_jobs"), read_table(spark, root, "ftp_targets"))


def job_config_scan(spark: SparkSession, root: str, job_ids=(1001, 1007, 1041, 1043)) -> DataFrame:
    """Stored definitions of the requested jobs; fails on an unknown id."""
    return routes.job_config_scan(read_table(spark, root, "export_jobs"), job_ids)


JOB_CONFIG_SCAN_SQL = """
SELECT id, table_name, payload, mode, location, coalesce, ftp_id, source_table
FROM export_jobs WHERE id IN (1001, 1007, 1041, 1043)
"""
