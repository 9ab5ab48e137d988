"""File layout rules, against the worked examples and brute force."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablepack.operators import layout

GIB = 1 << 30


def offset_ids(sizes, cap):
    """Brute force: file of a record = dense rank of (offset div cap)."""
    raw, off = [], 0
    for s in sizes:
        raw.append(off // cap)
        off += s
    ranks = {r: i + 1 for i, r in enumerate(sorted(set(raw)))}
    return [ranks[r] for r in raw]


def greedy_ids(sizes, cap, start=1):
    ids, cur, fid = [], 0, start
    for s in sizes:
        cur += s
        ids.append(fid)
        if cur > cap:
            fid, cur = fid + 1, 0
    return ids


def _records(spark, sizes, group=None):
    rows = [(i, s, group[i] if group else 0) for i, s in enumerate(sizes)]
    return spark.createDataFrame(rows, "seq long, n_bytes long, part int")


def _ids(df):
    return [r["file_id"] for r in df.orderBy("seq").collect()]


@pytest.mark.parametrize("sizes, offset, greedy", [
    ([4] * 8, [1, 1, 1, 2, 2, 3, 3, 3], [1, 1, 1, 2, 2, 2, 3, 3]),
    ([5] * 5, [1, 1, 2, 2, 3], [1, 1, 1, 2, 2]),
    ([25, 1, 1], [1, 2, 2], [1, 2, 2]),
])
def test_worked_examples(spark, sizes, offset, greedy):
    df = _records(spark, sizes).select("seq", "n_bytes")
    assert _ids(layout.roll_by_offset(df, ["seq"], 10, num_buckets=3)) == offset
    assert _ids(layout.roll_by_greedy(df, ["seq"], 10, num_buckets=3)) == greedy


def test_prefix_sum_ids_for_partitions(spark):
    large = [1458861894, 1185950148, 2014426846, 1662921606, 1839977656, 1739640968, 1143516929, 1683127512,
             1359284628, 1860198889, 1878543132, 2055259795, 1871119524, 1549446935, 2002686929, 1732023708,
             1461739972, 1370129847, 1733361265, 1534038126]
    sizes = spark.createDataFrame(list(enumerate(large)), "bucket int, n_bytes long")
    rows = layout.file_id_ranges(sizes, GIB).orderBy("bucket").collect()
    assert [(r.first_id, r.last_id) for r in rows] == [(p + 1, p + 1) for p in range(20)]
    assert {r.tail_id for r in rows} == {21}

    small = spark.createDataFrame([(0, 164706168), (1, 164496904)], "bucket int, n_bytes long")
    rows = layout.file_id_ranges(small, GIB).orderBy("bucket").collect()
    assert [(r.n_full, r.first_id) for r in rows] == [(0, None), (0, None)] and rows[0].tail_id == 1

    # An under-cap partition between two large ones does not restart the ids.
    mixed = spark.createDataFrame([(0, int(2.5 * GIB)), (1, GIB // 2), (2, int(1.5 * GIB))], "bucket int, n_bytes long")
    rows = layout.file_id_ranges(mixed, GIB).orderBy("bucket").collect()
    assert [(r.first_id, r.last_id) for r in rows] == [(1, 2), (None, None), (3, 3)]
    assert rows[0].tail_id == 4


def test_pack_remainders_example(spark):
    records = spark.createDataFrame(
        [(0, i, 4) for i in range(4)] + [(1, 10, 4)] + [(2, 20 + i, 4) for i in range(4)],
        "bucket int, record_id long, n_bytes long",
    )
    ranges = layout.file_id_ranges(layout.partition_bytes(records, "bucket"), 10)
    local = layout.roll_by_greedy(records, ["record_id"], 10, group_col="bucket", file_col="local_id")
    placed = local.join(ranges, "bucket")
    full = placed.where("local_id <= n_full").select("record_id", (F.col("first_id") + F.col("local_id") - 1).alias("file_id"))
    left = placed.where("local_id > n_full").select("bucket", "record_id", "n_bytes")
    tail = ranges.first().tail_id
    tails = layout.roll_by_greedy(left, ["bucket", "record_id"], 10, start_ids=tail).select("record_id", "file_id")
    got = {r.record_id: r.file_id for r in full.unionByName(tails).collect()}
    assert [got[i] for i in (0, 1, 2)] == [1, 1, 1]
    assert [got[i] for i in (20, 21, 22)] == [2, 2, 2]
    assert sorted(got[i] for i in (3, 10, 23)) == [3, 3, 3]


@settings(max_examples=12, deadline=None)
@given(sizes=st.lists(st.integers(min_value=1, max_value=40), min_size=1, max_size=60),
       cap=st.integers(min_value=1, max_value=50), buckets=st.integers(min_value=1, max_value=5))
def test_offset_rule_matches_brute_force(spark, sizes, cap, buckets):
    df = _records(spark, sizes).select("seq", "n_bytes")
    assert _ids(layout.roll_by_offset(df, ["seq"], cap, num_buckets=buckets)) == offset_ids(sizes, cap)


@settings(max_examples=12, deadline=None)
@given(sizes=st.lists(st.integers(min_value=1, max_value=40), min_size=1, max_size=60),
       cap=st.integers(min_value=1, max_value=50), buckets=st.integers(min_value=1, max_value=5))
def test_greedy_rule_matches_brute_force(spark, sizes, cap, buckets):
    df = _records(spark, sizes).select("seq", "n_bytes")
    assert _ids(layout.roll_by_greedy(df, ["seq"], cap, num_buckets=buckets)) == greedy_ids(sizes, cap)


def test_greedy_restarts_per_group(spark):
    rng = random.Random(3)
    sizes = [rng.randint(1, 9) for _ in range(80)]
    groups = [i % 3 for i in range(80)]
    df = _records(spark, sizes, groups)
    got = {r.seq: r.file_id for r in layout.roll_by_greedy(df, ["seq"], 12, group_col="part", num_buckets=4).collect()}
    for g in range(3):
        idx = [i for i in range(80) if groups[i] == g]
        assert [got[i] for i in idx] == greedy_ids([sizes[i] for i in idx], 12)


def test_identical_rows_spread_over_files(spark):
    """A group of identical rows larger than many files is cut exactly like
    the same rows listed one by one."""
    rows = [(1, 7)] * 500 + [(2, 30)] * 3 + [(0, 5)]
    df = spark.createDataFrame(rows, "record_id long, n_bytes long")
    got = layout.roll_by_offset(df, ["record_id"], 64, num_buckets=2)
    ordered = sorted(rows)
    expected = sorted(zip([r[0] for r in ordered], [r[1] for r in ordered], offset_ids([r[1] for r in ordered], 64)))
    assert sorted((r.record_id, r.n_bytes, r.file_id) for r in got.collect()) == expected


def test_greedy_with_a_hot_key_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [(7, rng.randint(1, 9)) for _ in range(300)] + [(rng.randint(0, 20), rng.randint(1, 9)) for _ in range(60)]
    df = spark.createDataFrame(rows, "k long, n_bytes long")
    got = layout.roll_by_greedy(df, ["k"], 25, num_buckets=6)
    ordered = sorted(rows)
    want = sorted(zip([r[0] for r in ordered], [r[1] for r in ordered], greedy_ids([r[1] for r in ordered], 25)))
    assert sorted((r.k, r.n_bytes, r.file_id) for r in got.collect()) == want


@pytest.mark.parametrize("cap", [0, 30, 400, 5000])
def test_greedy_summaries_over_many_levels(spark, monkeypatch, cap):
    """Buckets joined up two by two, with files smaller and larger than a bucket; equal sizes never fall into step."""
    monkeypatch.setattr(layout, "SUMMARY_FANIN", 2)
    rng = random.Random(cap)
    sizes = [rng.choice([7, 7, 7, 11, 90]) for _ in range(600)]
    df = spark.createDataFrame(list(enumerate(sizes)), "seq int, n_bytes long")
    assert _ids(layout.roll_by_greedy(df, ["seq"], cap, num_buckets=23)) == greedy_ids(sizes, cap)
