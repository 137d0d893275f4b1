"""CSV readers and writers that keep NULL and the empty string apart.

Written files follow RFC 4180: a header line, fields quoted when needed, quotes doubled, a
NULL as an empty field and an empty string as ``""``; leading and trailing spaces are kept.
Readers bind columns by position to a declared schema (the header line is skipped, its names
are not used) or take names and types from the file.

``multi_line`` allows line ends inside quoted fields; it stops Spark from splitting a single
file between tasks, so large inputs should arrive as many files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators.typing import type_table
from ..tables import ColumnSpec

# A value no real field holds, so only an unquoted empty field reads as NULL.
NULL_SENTINEL = "\u0001"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
}


def read_options(multi_line: bool = True) -> dict[str, str]:
    return {
        "header": "true",
        "quote": '"',
        "escape": '"',
        "nullValue": NULL_SENTINEL,
        "multiLine": "true" if multi_line else "false",
        "mode": "FAILFAST",
        "encoding": "UTF-8",
    }


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as one CSV data set (a folder of part files) with a header line."""
    df.write.options(**WRITE_OPTIONS).mode(mode).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             multi_line: bool = True) -> DataFrame:
    """Read CSV with a header into ``schema``, binding columns by position."""
    return (spark.read.options(**read_options(multi_line))
            .option("enforceSchema", "true").schema(schema).csv(path))


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
                  multi_line: bool = True) -> DataFrame:
    """Every column as text; names from ``columns`` by position, else from the header line."""
    reader = spark.read.options(**read_options(multi_line)).option("inferSchema", "false")
    if columns is not None:
        schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
        return reader.option("enforceSchema", "true").schema(schema).csv(path)
    return reader.csv(path)


def read_csv_inferred(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read CSV from any location without a declared schema, inferring the column types."""
    return (spark.read.options(**read_options(multi_line))
            .option("inferSchema", "true").csv(path))


def read_csv_typed(spark: SparkSession, path: str, specs: Sequence[ColumnSpec],
                   multi_line: bool = True, with_failures: bool = False) -> DataFrame:
    """Load text CSV into declared types; values that do not convert become NULL.

    Columns bind by position, so the header's names do not matter. With ``with_failures`` a
    ``bad_columns`` array lists the columns whose non-NULL text failed to convert.
    """
    text = read_csv_text(spark, path, [s.name for s in specs], multi_line)
    typed = type_table(text, specs)
    return typed if with_failures else typed.drop("bad_columns")
