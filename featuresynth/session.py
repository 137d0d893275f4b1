"""Session settings and shared working folders."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution with skew-join splitting,
# and Arrow for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "featuresynth",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Run the actions of a ``with`` block with one session setting changed."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is the session's checkpoint folder (``spark.checkpoint.dir``). Only when none is set,
    as in a local test, a fresh local folder is created and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = tempfile.mkdtemp(prefix="featuresynth-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run of the job ``name``."""
    return f"{shared_dir(spark)}/featuresynth/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def create_file(spark: SparkSession, path: str, text: str) -> bool:
    """Write a new text file; False, without any change, if ``path`` exists already."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(hpath.getParent())
    try:
        out = fs.create(hpath, False)
    except Py4JJavaError:
        if fs.exists(hpath):
            return False
        raise
    out.write(bytearray(text.encode()))
    out.close()
    return True


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over the cluster's cores before CPU-heavy per-row work.

    A table stored as a few large row groups is scanned by a few tasks, and regular
    expressions or parsing then run on only those cores. When the input has fewer partitions
    than the session's default parallelism, rows are redistributed round-robin; a large
    multi-file input is returned unchanged. Streams are returned unchanged.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    The rows are cached while the checkpoint is written, so the plan runs once rather than
    once for the count and again for the write; the cache is released afterwards. The copy
    survives the loss of executors, unlike a cached or locally checkpointed result.
    """
    shared_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    written = cached.checkpoint(eager=True)
    cached.unpersist()
    return written


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and continue from the written copy.

    For large tables that are read many times: each pass reads only the columns it needs, where a
    checkpoint is read row by row and takes far more space.
    """
    path = run_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


MOST_PARTITIONS = (1 << 31) - 1


def compiled_apart(df: DataFrame) -> DataFrame:
    """``df`` as it is, with what follows compiled on its own.

    Spark turns a chain of steps into one Java method, and the JVM only interprets a method that is very
    long, at a tenth of the speed. A ``coalesce`` to more partitions than there are moves no
    row but ends the method.
    """
    return df.coalesce(MOST_PARTITIONS)
