"""Helpers shared by the corpus operations."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablepack.session import new_work_dir


BATCH_BYTES = 8 << 20


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once into the cluster's shared folder and read it back.

    Later steps then start from files every executor can read, so a lost
    executor costs its own tasks only.
    """
    spark: SparkSession = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bound_batches(spark: SparkSession) -> None:
    """Hand rows to Python workers at most BATCH_BYTES at a time, unless the session sets less.

    Spark's own bound is 10,000 rows or 64 MB, and a worker holds a batch of texts several times over.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    size = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(key))
    if not 0 < size <= BATCH_BYTES:
        spark.conf.set(key, str(BATCH_BYTES))


def share(spark: SparkSession, value, build: Callable = lambda value: value) -> Callable:
    """Send ``value`` to the tasks; the returned function gives ``build(value)`` there.

    The value travels with the code of its class, so executors need no copy of
    this package. A worker unpacks a broadcast value once: what is built from
    it is put beside it and serves all later tasks of that worker.
    """
    shared = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def get():
        held = shared.value
        if "built" not in held:
            held["built"] = build(pickle.loads(held["packed"]))
        return held["built"]

    return get


def label_fold(doc_id: str = "doc_id", folds: int = 5):
    """Fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def in_slices(texts: Iterable[str | None], size: int = 2_000_000) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts (null as empty) of about ``size`` characters, with the first one's position.

    A text longer than ``size`` is a slice of its own.
    """
    first, held, total = 0, [], 0
    for text in texts:
        text = text or ""
        if held and total + len(text) > size:
            yield first, held
            first, held, total = first + len(held), [], 0
        held.append(text)
        total += len(text)
    if held:
        yield first, held


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
