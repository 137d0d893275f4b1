"""Typing of delivered text tables against their declared column specs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import failed_parse, parse_as
from ..tables import SESSIONS_COLUMNS, USERS_COLUMNS, ColumnSpec


def typed_columns(specs: Sequence[ColumnSpec]) -> list:
    """Column expressions converting each text column to its declared type, keeping its name."""
    return [parse_as(s.kind, s.name).alias(s.name) for s in specs]


def bad_columns(specs: Sequence[ColumnSpec]):
    """Array of the names, in column order, of columns whose non-NULL text failed to convert."""
    flags = [F.when(failed_parse(s.kind, s.name), F.lit(s.name)) for s in specs if s.kind != "text"]
    return F.array_compact(F.array(*flags)) if flags else F.array().cast("array<string>")


def type_table(df: DataFrame, specs: Sequence[ColumnSpec]) -> DataFrame:
    """Every line with typed columns and ``bad_columns``; failing values become NULL."""
    return df.select(*typed_columns(specs), bad_columns(specs).alias("bad_columns"))


def users_typed(users: DataFrame) -> DataFrame:
    """Users lines with dates, booking timestamp and age typed; ``bad_columns`` lists failures."""
    return type_table(users, USERS_COLUMNS)


def sessions_typed(sessions: DataFrame) -> DataFrame:
    """Sessions lines with ``secs_elapsed`` as decimal(18,6); ``bad_secs`` marks failed values."""
    return sessions.select(
        *typed_columns(SESSIONS_COLUMNS),
        failed_parse("number", "secs_elapsed").alias("bad_secs"))
