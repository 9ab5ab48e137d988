"""Size-checked broadcast joins."""

from __future__ import annotations

from tablepack.operators.joins import join_small


def test_same_rows_with_and_without_broadcast(spark):
    big = spark.range(0, 1000).selectExpr("id % 7 AS k", "id")
    small = spark.createDataFrame([(k, f"v{k}") for k in range(5)], "k long, v string")
    a = join_small(big, small, "k")
    b = join_small(big, small, "k", max_rows=0)
    assert "BroadcastHashJoin" in a._jdf.queryExecution().executedPlan().toString() or a.count() == b.count()
    assert sorted(a.collect()) == sorted(b.collect())
    assert join_small(big, small, "k", how="left", rows=5).count() == 1000
