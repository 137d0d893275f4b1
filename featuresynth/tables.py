"""Declared shapes of the delivered tables and how to read them.

Users and sessions arrive as text, one column per CSV field. Their declared target types
below drive typing, length checks and the seed load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class ColumnSpec:
    """One declared column: its name, target kind and maximum text length (None: unbounded)."""

    name: str
    kind: str  # "text", "date", "timestamp" or "number"
    max_length: int | None = None


# users: one row per user; id is the primary key. Lengths follow the declared varchar sizes.
USERS_COLUMNS = (
    ColumnSpec("id", "text", 10),
    ColumnSpec("date_account_created", "date"),
    ColumnSpec("timestamp_first_active", "text", 255),
    ColumnSpec("date_first_booking", "timestamp"),
    ColumnSpec("gender", "text", 32),
    ColumnSpec("age", "number"),
    ColumnSpec("signup_method", "text", 255),
    ColumnSpec("signup_flow", "text", 255),
    ColumnSpec("language", "text", 255),
    ColumnSpec("affiliate_channel", "text", 255),
    ColumnSpec("affiliate_provider", "text", 255),
    ColumnSpec("first_affiliate_tracked", "text", 255),
    ColumnSpec("signup_app", "text", 255),
    ColumnSpec("first_device_type", "text", 255),
    ColumnSpec("first_browser", "text", 255),
)

# sessions: one row per user action; user_id refers to users.id.
SESSIONS_COLUMNS = (
    ColumnSpec("user_id", "text", 10),
    ColumnSpec("action", "text", 255),
    ColumnSpec("action_type", "text", 255),
    ColumnSpec("action_detail", "text", 255),
    ColumnSpec("device_type", "text", 255),
    ColumnSpec("secs_elapsed", "number"),
)

USERS_TEXT_SCHEMA = T.StructType([T.StructField(c.name, T.StringType()) for c in USERS_COLUMNS])
SESSIONS_TEXT_SCHEMA = T.StructType([T.StructField(c.name, T.StringType()) for c in SESSIONS_COLUMNS])

NUMBER_TYPE = T.DecimalType(18, 6)
_TARGET = {"text": T.StringType(), "date": T.DateType(), "timestamp": T.TimestampNTZType(),
           "number": NUMBER_TYPE}

USERS_TYPED_SCHEMA = T.StructType([T.StructField(c.name, _TARGET[c.kind]) for c in USERS_COLUMNS])
SESSIONS_TYPED_SCHEMA = T.StructType([T.StructField(c.name, _TARGET[c.kind]) for c in SESSIONS_COLUMNS])

FEATURE_COLUMNS = (
    "user_id", "gender", "age", "language", "signup_method", "date_account_created",
    "number_of_actions_taken", "number_of_unique_actions", "avg_session_time_seconds",
    "min_session_time_seconds", "max_session_time_seconds",
)

FEATURES_SCHEMA = T.StructType(
    [T.StructField("user_id", T.StringType())]
    + [USERS_TYPED_SCHEMA[c] for c in ("gender", "age", "language", "signup_method",
                                       "date_account_created")]
    + [T.StructField(c, T.LongType()) for c in FEATURE_COLUMNS[6:]])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``{tables_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_stream_path(tables_dir: str, name: str) -> str:
    """A path a file stream source accepts for the table ``name``.

    A stream source lists a folder or a glob, not a single file; the bracket makes the table's
    one file a glob that matches only itself (a folder of files works the same way).
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"
