"""Session settings and shared folders used by the jobs."""

from __future__ import annotations

import sys
import tempfile
import uuid

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Spark 4 only accepts a short list of charsets in encode/decode; GBK needs
# the Java charset table, and unmappable characters must become '?' rather
# than fail the task.
CHARSET_CONF = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}


def enable_java_charsets(spark: SparkSession) -> None:
    """Let encode/decode use any JVM charset, replacing unmappable characters."""
    for key, value in CHARSET_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables and staged output.

    This is the folder the cluster names in ``spark.checkpoint.dir``. Only when
    the session has none (a local test session) is a fresh temporary folder
    created and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        configured = tempfile.mkdtemp(prefix="tablepack-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run's files."""
    return f"{shared_dir(spark)}/tablepack/{label}-{uuid.uuid4().hex}"


def ship_with_tasks(module_name: str) -> None:
    """Send a module's functions to Python workers by value.

    Pandas UDFs defined in this package then run on executors whether or not
    the package is installed there.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
