"""Planning DATA files: which record goes into which file.

Two rules cut an ordered stream of records into files of about ``cap`` bytes:

* **offset** -- a record belongs to file ``offset div cap + 1``, where its offset
  is the total size of all records before it; ids are then renumbered densely,
  closing the gaps that records larger than the cap leave. Every file but the
  last holds more than ``cap - largest`` and less than ``cap + largest`` bytes.
  This rule is a prefix sum, so it runs fully in parallel.
* **greedy** -- the legacy rule: each record joins the current file,
  and a file closes once its bytes have strictly passed the cap.

Both rules work on range partitions of the whole order key (sampled by
Spark's range partitioner), staged or checkpointed so that every later pass
sees the same rows. Per-bucket totals form a small table (one row per bucket)
whose prefix sums are broadcast back, and each bucket is then processed
independently. Rows that are identical in every column
are interchangeable, so the offset rule first collapses them into one row with a
copy count (a partial aggregate that runs before any shuffle): a group of copies
holding a large share of all rows then costs one row, and its copies are spread
out again file by file at the end.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablepack.session import shared_dir, ship_with_tasks
from tablepack.operators.joins import join_small
from tablepack.sources.staging import stage_by_partition

ship_with_tasks(__name__)

GIB = 1 << 30

_UNBOUNDED = Window.unboundedPreceding


def floor_div(a: Column, b) -> Column:
    """Integral division of a non-negative long, exact at any offset."""
    return F.call_function("div", a, b if isinstance(b, Column) else F.lit(b))


def ceil_div(a: Column, b) -> Column:
    """Integral ceiling of a / b for a positive divisor (a may be negative)."""
    b = b if isinstance(b, Column) else F.lit(b)
    # div truncates toward zero, which is the ceiling for negative quotients
    return F.when(a > 0, floor_div(a + b - 1, b)).otherwise(floor_div(a, b))


# Target rows per range bucket: the greedy rule cuts a bucket in one pandas
# frame, the offset rule in a Spark window that can spill.
GREEDY_BUCKET_ROWS = 1_000_000
# Stretches of buckets whose summaries one task joins up.
SUMMARY_FANIN = 4
OFFSET_BUCKET_ROWS = 10_000_000


def bucket_count(df: DataFrame, rows_per_bucket: int) -> int:
    """Range buckets for ``df``: enough that none exceeds ``rows_per_bucket``
    rows (given even quantiles), and at least the shuffle parallelism."""
    floor = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))
    return max(floor, -(-df.count() // rows_per_bucket))


def partition_bytes(records: DataFrame, by: Column | str, size_col: str = "n_bytes",
                    name: str = "bucket") -> DataFrame:
    """Rows and encoded bytes per partition key (``by``); partial + final aggregate."""
    key = F.col(by) if isinstance(by, str) else by
    return (
        records.groupBy(key.alias(name))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(size_col).cast("bigint").alias("n_bytes"))
    )


def file_id_ranges(sizes: DataFrame, cap: int, part_col: str = "bucket",
                   size_col: str = "n_bytes") -> DataFrame:
    """Consecutive full-file ids per partition and the first id for tail files.

    ``sizes`` has one row per partition, so the windows here run over a table
    as small as the partition count. Each partition gets ``n_bytes div cap``
    ids, numbered by a true prefix sum in partition order.
    """
    n_full = floor_div(F.col(size_col), cap).cast("bigint")
    before = Window.orderBy(part_col).rowsBetween(_UNBOUNDED, -1)
    whole = Window.partitionBy(F.lit(1))
    ranged = sizes.select(part_col, n_full.alias("n_full")).withColumn(
        "_before", F.coalesce(F.sum("n_full").over(before), F.lit(0)).cast("bigint")
    )
    return ranged.select(
        part_col,
        "n_full",
        F.when(F.col("n_full") > 0, F.col("_before") + 1).alias("first_id"),
        F.when(F.col("n_full") > 0, F.col("_before") + F.col("n_full")).alias("last_id"),
        (F.sum("n_full").over(whole) + 1).cast("bigint").alias("tail_id"),
    )


def file_stats(planned: DataFrame, file_col: str = "file_id", size_col: str = "n_bytes") -> DataFrame:
    """Rows and uncompressed bytes of each planned file."""
    return planned.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(size_col).cast("bigint").alias("n_bytes")
    )


# --------------------------------------------------------------------------
# offset rule


def roll_by_offset(records: DataFrame, order_cols: Sequence[str], cap: int,
                   size_col: str = "n_bytes", num_buckets: int | None = None,
                   file_col: str = "file_id") -> DataFrame:
    """Every input row with ``file_col`` added, by the offset rule.

    Records are ordered by ``order_cols`` then ``size_col``; rows equal in all
    columns are interchangeable, and ties between different rows are broken by
    their remaining columns.
    """
    if cap <= 0:
        raise ValueError("cap must be positive")
    cols = list(records.columns)
    order = list(order_cols) + [size_col] + [c for c in cols if c not in order_cols and c != size_col]
    # Identical rows collapse into one row with a copy count (a partial
    # aggregate before any shuffle). The grouped rows are read several times,
    # so they are written once to the shared checkpoint folder.
    shared_dir(records.sparkSession)
    groups = records.groupBy(*cols).agg(F.count(F.lit(1)).alias("_w")).checkpoint(eager=True)
    nb = num_buckets or bucket_count(groups, OFFSET_BUCKET_ROWS)
    # Range partitions over the whole order key, staged bucketed by partition
    # id: the running-sum window then reads each range without a shuffle.
    ranged = groups.repartitionByRange(nb, *order).withColumn("_b", F.spark_partition_id())
    groups = stage_by_partition(ranged, "_b")

    n = F.col(size_col)
    w = F.col("_w")
    group_bytes = (n * w).cast("bigint")

    stats = groups.groupBy("_b").agg(F.sum(group_bytes).alias("_bb"))
    stats = stats.withColumn(
        "_bstart", F.coalesce(F.sum("_bb").over(Window.orderBy("_b").rowsBetween(_UNBOUNDED, -1)), F.lit(0))
    ).select("_b", "_bstart")
    within = Window.partitionBy("_b").orderBy(*order).rowsBetween(_UNBOUNDED, -1)
    placed = (
        join_small(groups, stats, "_b", rows=nb)
        .withColumn("_o", (F.col("_bstart") + F.coalesce(F.sum(group_bytes).over(within), F.lit(0))).cast("bigint"))
    )
    # Ids skipped by records of at least cap bytes; telescoping over a group's copies.
    o = F.col("_o")
    skip = F.when(n >= cap, floor_div(o + w * n, cap) - floor_div(o, cap) - w).otherwise(F.lit(0)).cast("bigint")
    placed = placed.withColumn("_skip", skip).withColumn(
        "_skip_before", F.coalesce(F.sum("_skip").over(within), F.lit(0)).cast("bigint")
    ).checkpoint(eager=True)
    skip_stats = placed.groupBy("_b").agg(F.sum("_skip").alias("_bs"))
    skip_stats = skip_stats.withColumn(
        "_bskip", F.coalesce(F.sum("_bs").over(Window.orderBy("_b").rowsBetween(_UNBOUNDED, -1)), F.lit(0))
    ).select("_b", "_bskip")
    placed = join_small(placed, skip_stats, "_b", rows=nb).withColumn(
        "_base", (F.col("_bskip") + F.col("_skip_before")).cast("bigint")
    )
    return _expand_offset_groups(placed, cols, cap, size_col, file_col)


def _expand_offset_groups(placed: DataFrame, cols: list[str], cap: int, size_col: str,
                          file_col: str) -> DataFrame:
    """Turn (group, copies, offset) rows back into one row per record.

    A group first becomes one row per file it touches with the number of its
    copies in that file; only then are copies repeated, so a huge group of
    copies is spread over many rows before any row is multiplied.
    """
    n = F.col(size_col)
    w = F.col("_w")
    o = F.col("_o")
    first_raw = floor_div(o, cap) + 1
    last_raw = floor_div(o + (w - 1) * n, cap) + 1
    # Small records: one piece per raw file, copies whose start lies in it.
    f = F.col("_f")
    j_lo = F.greatest(F.lit(0), ceil_div((f - 1) * cap - o, n))
    j_hi = F.least(w - 1, ceil_div(f * cap - o, n) - 1)
    small = (
        placed.where(n < cap)
        .withColumn("_f", F.explode(F.sequence(first_raw.cast("bigint"), last_raw.cast("bigint"))))
        .withColumn("_k", (j_hi - j_lo + 1).cast("bigint"))
        .withColumn(file_col, (f - F.col("_base")).cast("int"))
    )
    # Records of at least cap bytes: every copy opens its own file.
    large = (
        placed.where(n >= cap)
        .withColumn("_j", F.explode(F.sequence(F.lit(0).cast("bigint"), (w - 1).cast("bigint"))))
        .withColumn("_k", F.lit(1).cast("bigint"))
        .withColumn(file_col, (first_raw + F.col("_j") - F.col("_base")).cast("int"))
    )
    pieces = small.select(*cols, file_col, "_k").unionByName(large.select(*cols, file_col, "_k"))
    single = pieces.where(F.col("_k") == 1)
    multi = (
        pieces.where(F.col("_k") > 1)
        .withColumn("_r", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_k"))))
    )
    return single.select(*cols, file_col).unionByName(multi.select(*cols, file_col))


# --------------------------------------------------------------------------
# greedy rule


_PIECE_SCHEMA = T.StructType([
    T.StructField("_g", T.StringType()),
    T.StructField("_b", T.IntegerType()),
    T.StructField("c_lo", T.LongType()),    # carry-in range, exclusive
    T.StructField("c_hi", T.LongType()),    # carry-in range, inclusive
    T.StructField("linear", T.BooleanType()),
    T.StructField("closed", T.LongType()),  # files closed inside the bucket
    T.StructField("carry", T.LongType()),   # bytes of the open file after the bucket
    T.StructField("total", T.LongType()),
])


def _greedy_tables(sizes: np.ndarray, cap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For a fresh file starting at each record index a (0..m): bytes left open
    at the end and files closed, by the greedy rule; plus prefix sums."""
    m = len(sizes)
    prefix = np.zeros(m + 1, dtype=np.int64)
    np.cumsum(sizes, out=prefix[1:])
    closing = np.searchsorted(prefix, prefix + cap, side="right")  # first i with P[i] > P[a] + cap
    start = np.where(closing <= m, closing, np.arange(m + 1))
    closed = (closing <= m).astype(np.int64)
    # From file start to file start, twice as far each time.
    while True:
        further = closed[start]
        if not further.any():
            return prefix, prefix[m] - prefix[start], closed
        closed, start = closed + further, start[start]


def _as_pieces(g: str, b: int, lo, hi, linear, closed, carry, total) -> pd.DataFrame:
    """Carry-in ranges in rising order; neighbours with one fixed outcome become one."""
    order = np.argsort(hi, kind="stable")
    lo, hi, linear, closed, carry, total = (np.asarray(x)[order] for x in (lo, hi, linear, closed, carry, total))
    new = np.ones(len(hi), bool)
    new[1:] = linear[1:] | linear[:-1] | (closed[1:] != closed[:-1]) | (carry[1:] != carry[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(hi)) - 1
    return pd.DataFrame({"_g": g, "_b": b, "c_lo": lo[first], "c_hi": hi[last], "linear": linear[first],
                         "closed": closed[first], "carry": carry[first], "total": total[first]})


def _bucket_pieces(pdf: pd.DataFrame, cap: int, order: list[str], size_col: str) -> pd.DataFrame:
    """A bucket's effect as a function of the bytes already open when it starts."""
    pdf = pdf.sort_values(order, kind="mergesort", na_position="first")
    prefix, carry, closed = _greedy_tables(pdf[size_col].to_numpy(dtype=np.int64), cap)
    total = int(prefix[-1])
    # The carried file closes at the first i with P[i] > cap - c, i.e. c in (cap - P[i], cap - P[i-1]].
    i = np.arange(1, min(int(np.searchsorted(prefix, cap, side="right")), len(prefix) - 1) + 1)
    lo, hi = np.maximum(cap - prefix[i], -1), cap - prefix[i - 1]
    linear = np.zeros(len(i), bool)
    done, left = closed[i] + 1, carry[i]
    if total <= cap:
        # No record closes the carried file: c in [0, cap - total].
        lo, hi, linear = np.append(lo, -1), np.append(hi, cap - total), np.append(linear, True)
        done, left = np.append(done, 0), np.append(left, 0)
    return _as_pieces(str(pdf["_g"].iloc[0]), int(pdf["_b"].iloc[0]), lo, hi, linear, done, left, np.full(len(lo), total))


def _after(pieces: pd.DataFrame, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Files closed, and bytes open, after buckets with these pieces are entered with ``c`` bytes open."""
    hit = pieces.iloc[np.searchsorted(pieces["c_hi"].to_numpy(), c, side="left")]
    linear = hit["linear"].to_numpy()
    return np.where(linear, 0, hit["closed"]), np.where(linear, c + hit["total"].to_numpy(), hit["carry"])


def _composed(first: pd.DataFrame, then: pd.DataFrame) -> pd.DataFrame:
    """The pieces of two neighbouring stretches of buckets taken as one."""
    fixed = first[~first["linear"]]
    closed, carry = _after(then, fixed["carry"].to_numpy())
    parts = [fixed.assign(closed=fixed["closed"].to_numpy() + closed, carry=carry)]
    for whole in first[first["linear"]].itertuples(index=False):
        # Carry-ins that close no file in the first stretch meet the second one larger by its bytes.
        moved = then.assign(c_lo=np.maximum(then["c_lo"] - whole.total, -1), c_hi=then["c_hi"] - whole.total,
                            total=then["total"] + whole.total)
        parts.append(moved[moved["c_hi"] >= 0])
    every = pd.concat(parts)
    return _as_pieces(first["_g"].iloc[0], 0, *[every[c] for c in ("c_lo", "c_hi", "linear", "closed", "carry", "total")])


def _by_bucket(pdf: pd.DataFrame) -> list[tuple[int, pd.DataFrame]]:
    return [(int(b), part.sort_values("c_hi")) for b, part in pdf.groupby("_b", sort=True)]


def _join_up(pdf: pd.DataFrame) -> pd.DataFrame:
    """Pieces of up to SUMMARY_FANIN neighbouring stretches as those of one."""
    buckets = _by_bucket(pdf)
    return reduce(_composed, (part for _, part in buckets)).assign(_b=buckets[0][0] // SUMMARY_FANIN)


def _hand_down(pdf: pd.DataFrame) -> pd.DataFrame:
    """The bytes open, and the open file's id, at the start of each of some neighbouring stretches, from those of the first."""
    c, open_id, out = int(pdf["_carry_in"].iloc[0]), int(pdf["_open_id"].iloc[0]), []
    for b, part in _by_bucket(pdf):
        out.append((pdf["_g"].iloc[0], b, c, open_id))
        closed, carry = _after(part, np.array([c]))
        c, open_id = int(carry[0]), open_id + int(closed[0])
    return pd.DataFrame(out, columns=["_g", "_b", "_carry_in", "_open_id"])


def _bucket_starts(pieces: DataFrame, starts: DataFrame, num_buckets: int) -> DataFrame:
    """Rows _g, _b, _carry_in, _open_id: how each bucket begins, from the buckets' pieces and each group's first file id.

    Neighbouring buckets are joined up level by level until few are left; then
    each level's starts are handed down to the one below. All of it happens in
    Spark tasks that hold SUMMARY_FANIN stretches' pieces at most.
    """
    above = F.floor(F.col("_b") / SUMMARY_FANIN).cast("int").alias("_above")
    levels = [pieces]
    while num_buckets > SUMMARY_FANIN:
        levels.append(levels[-1].groupBy("_g", above).applyInPandas(
            lambda pdf: _join_up(pdf), schema=_PIECE_SCHEMA).checkpoint(eager=True))
        num_buckets = -(-num_buckets // SUMMARY_FANIN)
    begun = starts.select("_g", F.lit(0).alias("_above"), F.lit(0).cast("long").alias("_carry_in"),
                          F.col("start_id").cast("long").alias("_open_id"))
    for level in reversed(levels):
        below = level.withColumn("_above", above).join(begun, ["_g", "_above"]).groupBy("_g", "_above").applyInPandas(
            lambda pdf: _hand_down(pdf), schema="_g string, _b int, _carry_in long, _open_id long").checkpoint(eager=True)
        begun = below.select("_g", F.col("_b").alias("_above"), "_carry_in", "_open_id")
    return below


def roll_by_greedy(records: DataFrame, order_cols: Sequence[str], cap: int, size_col: str = "n_bytes",
                   group_col: str | None = None, start_ids: DataFrame | int = 1,
                   num_buckets: int | None = None, file_col: str = "file_id") -> DataFrame:
    """Every input row with ``file_col``, by the greedy rule, per group.

    Records of a group (all records when ``group_col`` is None) are walked in
    ``order_cols`` then ``size_col`` order. Each group's first file gets the
    group's start id (``start_ids``: an int, or a DataFrame of ``group_col``,
    ``start_id``).

    The walk is sequential by nature, so it is split into range buckets: each
    bucket is summarised as a function of the bytes already open when it starts
    (a table of carry-in ranges), these functions are composed in Spark, and
    each bucket is then cut independently from its known carry-in.
    """
    spark = records.sparkSession
    order = list(order_cols) + [size_col]
    g_expr = F.col(group_col).cast("string") if group_col else F.lit("")
    # The walk reads the records three times (summaries, cuts and the count
    # below): write them once to the shared checkpoint folder. Once written,
    # a row's position is fixed, so it breaks ties between rows equal on the
    # order key (such rows are interchangeable), and range partitions over
    # (group, order, position) split even a key that holds most rows.
    shared_dir(spark)
    base = records.withColumn("_g", g_expr).checkpoint(eager=True)
    nb = num_buckets or bucket_count(base, GREEDY_BUCKET_ROWS)
    ranged = base.withColumn("_t", F.monotonically_increasing_id()).repartitionByRange(nb, "_g", *order, "_t")
    keyed = ranged.withColumn("_b", F.spark_partition_id()).checkpoint(eager=True)
    order = order + ["_t"]
    slim = keyed.select("_g", "_b", *[c for c in order if c not in ("_g", "_b")])

    pieces = slim.groupBy("_g", "_b").applyInPandas(
        lambda pdf: _bucket_pieces(pdf, cap, order, size_col), schema=_PIECE_SCHEMA
    ).checkpoint(eager=True)
    groups = pieces.select("_g").distinct()
    if isinstance(start_ids, DataFrame):
        given = start_ids.select(F.col(group_col).cast("string").alias("_g"), "start_id")
        starts = groups.join(given, "_g", "left").select("_g", F.coalesce("start_id", F.lit(1)).alias("start_id"))
    else:
        starts = groups.withColumn("start_id", F.lit(int(start_ids)))
    chain_df = _bucket_starts(pieces, starts, nb)

    cols = list(records.columns)
    in_schema = keyed.join(chain_df, ["_g", "_b"]).schema
    out_schema = T.StructType(in_schema.fields + [T.StructField(file_col, T.LongType())])

    def cut(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort", na_position="first")
        sizes = pdf[size_col].to_numpy(dtype=np.int64)
        c = int(pdf["_carry_in"].iloc[0])
        fid = int(pdf["_open_id"].iloc[0])
        ends = np.cumsum(sizes)
        ids = np.empty(len(sizes), dtype=np.int64)
        at, before = 0, -c
        while at < len(sizes):
            # Up to and with the first record that takes the file past its cap.
            stop = int(np.searchsorted(ends, before + cap, side="right")) + 1
            ids[at:stop] = fid
            at, fid = stop, fid + 1
            before = int(ends[min(stop, len(ends)) - 1])
        pdf[file_col] = ids
        return pdf

    joined = join_small(keyed, chain_df, ["_g", "_b"], rows=chain_df.count())
    return joined.groupBy("_g", "_b").applyInPandas(cut, schema=out_schema).select(*cols, file_col)


# --------------------------------------------------------------------------
# full files per partition, pooled tail files


def pack_remainders(records: DataFrame, part_col: str, order_cols: Sequence[str], cap: int,
                    size_col: str = "n_bytes", file_col: str = "file_id") -> DataFrame:
    """Full files per partition, with every partition's leftovers pooled.

    Each partition fills its own consecutive full-file ids (``file_id_ranges``)
    by the greedy rule; records after its last full file, and all records of
    partitions smaller than ``cap``, are pooled in (partition, order) order and
    cut into tail files from the first tail id, again by the greedy rule.
    """
    shared_dir(records.sparkSession)
    records = records.checkpoint(eager=True)
    ranges = file_id_ranges(partition_bytes(records, part_col, size_col, name=part_col), cap,
                            part_col=part_col, size_col=size_col)
    local = roll_by_greedy(records, order_cols, cap, size_col=size_col, group_col=part_col, file_col="_local")
    placed = join_small(local, ranges, part_col).checkpoint(eager=True)
    cols = list(records.columns)
    full = placed.where(F.col("_local") <= F.col("n_full")).select(
        *cols, (F.col("first_id") + F.col("_local") - 1).cast("bigint").alias(file_col)
    )
    leftovers = placed.where(F.col("_local") > F.col("n_full")).select(*cols)
    tail_rows = ranges.select("tail_id").limit(1).collect()
    tail_id = int(tail_rows[0]["tail_id"]) if tail_rows else 1
    tails = roll_by_greedy(leftovers, [part_col, *order_cols], cap, size_col=size_col, start_ids=tail_id,
                           file_col=file_col)
    return full.unionByName(tails.select(*cols, F.col(file_col).cast("bigint")))


def run_totals(manifest: DataFrame) -> DataFrame:
    """Rows, bytes and sorted DATA names of a whole run, from its manifest."""
    return manifest.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum("n_bytes"), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.sort_array(F.collect_list("data_name")).alias("files"),
    )
