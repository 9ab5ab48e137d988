"""Job lookups, delivery routes and job validation."""

from __future__ import annotations

import pytest

from tablepack.operators import routes

JOBS = "id long, table_name string, payload string, mode string, location string, coalesce int, ftp_id long, source_table string"
TARGETS = "id long, hostname string, port string, location string"


def _jobs(spark):
    return spark.createDataFrame([
        (1, "A", "select 1 where x = ?", "overwrite", "/o/a/", 1, 10, None),
        (2, "B", "select 'a?' where x = ?", "MERGE", "/o/b", 0, 20, None),
        (3, "A", "select 1", None, "/o/c", None, None, None),
    ], JOBS)


def _targets(spark):
    return spark.createDataFrame([(10, " HOST-A ", "021", "/in/x/"), (20, "h-b", " ", "")], TARGETS)


def test_routes_only_for_requested_jobs(spark):
    got = {r.job_id: (r.source_dir, r.receiver_id, r.target) for r in routes.delivery_routes(_jobs(spark), _targets(spark), [2, 3]).collect()}
    assert got == {2: ("/o/b", 20, "ftp://h-b"), 3: ("/o/c", None, None)}
    one = routes.delivery_routes(_jobs(spark), _targets(spark), [1]).first()
    assert one.target == "ftp://HOST-A:021/in/x"


def test_job_scan_fails_on_unknown_ids(spark):
    assert routes.job_config_scan(_jobs(spark), [1, 1, 3]).count() == 2
    with pytest.raises(LookupError, match="9"):
        routes.job_config_scan(_jobs(spark), [1, 9])


def test_lint(spark):
    got = {r.job_id: r.problems for r in routes.job_definition_lint(_jobs(spark), _targets(spark)).collect()}
    assert got == {1: "duplicate_name", 2: "mode,coalesce,quoted_placeholder", 3: "mode,coalesce,receiver,duplicate_name"}
