"""Run a stored SELECT against named tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_text_file(spark: SparkSession, path: str) -> str:
    """The whole text of one file: a local path, or a URI on any Hadoop-compatible file system."""
    if "://" not in path and not path.startswith("file:"):
        with open(path, encoding="utf-8") as fh:
            return fh.read()
    return spark.read.text(path, wholetext=True).first()[0]


def run_sql_file(spark: SparkSession, path: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Register each table as a temporary view under its name, then run the file's query."""
    query = read_text_file(spark, path).strip().rstrip(";")
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
