"""Run-keyed datasets: derive object keys from run ids, publish, replace and copy datasets."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import path_exists
from .csv import read_csv_text, write_csv

KEY_UNSAFE = r"[^A-Za-z0-9._-]"
FEATURES_SUFFIX = "_booking_features.csv"
SYNTHETIC_SUFFIX = "_booking_features_synthetic.csv"


def sanitize_run_id(run_id: str) -> str:
    """``run_id`` with every character outside ``A-Za-z0-9._-`` replaced by ``_``."""
    return re.sub(KEY_UNSAFE, "_", run_id)


def sanitize_run_id_col(run_id: Column | str) -> Column:
    """Column version of :func:`sanitize_run_id`."""
    c = F.col(run_id) if isinstance(run_id, str) else run_id
    return F.regexp_replace(c, KEY_UNSAFE, "_")


def run_key(run_id: str, suffix: str) -> str:
    return sanitize_run_id(run_id) + suffix


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a data set folder was fully written (its job committed a ``_SUCCESS`` marker)."""
    return path_exists(spark, f"{path}/_SUCCESS")


def publish_run_keyed(df: DataFrame, base: str, run_id: str, suffix: str) -> str:
    """Write ``df`` as CSV under ``{base}/{sanitized run_id}{suffix}``; refuse an existing key."""
    key = run_key(run_id, suffix)
    write_csv(df, f"{base.rstrip('/')}/{key}", mode="errorifexists")
    return key


def publish_replacing(spark: SparkSession, df: DataFrame, base: str, key: str) -> str:
    """Write ``df`` under ``key`` so that an existing dataset is replaced only by a complete one.

    The rows go to a hidden sibling folder first; once that write has committed, an earlier
    dataset at ``key`` is moved aside (kept as ``{key}.replaced-…``) and the new one renamed in.
    """
    base = base.rstrip("/")
    token = uuid.uuid4().hex[:12]
    staged = f"{base}/.{key}.{token}.tmp"
    write_csv(df, staged, mode="errorifexists")
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(f"{base}/{key}")
    fs = target.getFileSystem(conf)
    if fs.exists(target):
        fs.rename(target, jvm.org.apache.hadoop.fs.Path(f"{base}/{key}.replaced-{token}"))
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staged), target):
        raise OSError(f"could not move {staged} to {base}/{key}")
    return key


def publish_once(spark: SparkSession, df: DataFrame, base: str, key: str) -> str:
    """Publish under ``key`` unless a complete dataset is already there (a repeatable re-run)."""
    if is_complete(spark, f"{base.rstrip('/')}/{key}"):
        return key
    return publish_replacing(spark, df, base, key)


def copy_artifact(spark: SparkSession, source: str, base: str, run_id: str,
                  suffix: str = SYNTHETIC_SUFFIX) -> str:
    """Copy a CSV dataset from ``source`` to the run's key, every column as text.

    Text is copied as read, so NULL and the empty string stay apart and non-ASCII text is
    unchanged. An existing destination key is refused.
    """
    return publish_run_keyed(read_csv_text(spark, source), base, run_id, suffix)
