"""Feature extracts, CSV round trips and the stored feature query file."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..operators import constraints as C
from ..operators import features as FE
from ..plans.export import export_features
from ..session import run_dir
from ..sources.csv import read_csv, read_csv_inferred, write_csv
from ..sources.sqlfile import run_sql_file
from ..tables import read_table

# A run id as the scheduler writes it, with colons and a plus sign.
DEFAULT_RUN_ID = "manual__2021-09-13T06:12:00.105099+00:00"

FEATURE_QUERY_FILE = os.path.join(os.path.dirname(os.path.dirname(__file__)), "sql",
                                  "user_activity_rollup.sql")


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.user_session_features(read_table(spark, tables_dir, "sessions"),
                                    read_table(spark, tables_dir, "users"))


def booking_features_export(spark: SparkSession, tables_dir: str,
                            run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """At most 5000 feature rows written as ``{run_id}_booking_features.csv``; the rows written."""
    return export_features(spark, _features(spark, tables_dir), run_dir(spark, "export"), run_id)


def booking_features_export_ordered(spark: SparkSession, tables_dir: str,
                                    run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """The 5000 feature rows with the smallest user ids, written repeatably under the run key."""
    return export_features(spark, _features(spark, tables_dir), run_dir(spark, "export"),
                           run_id, ordered=True)


def sql_file_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored feature query file run against the loaded users and sessions tables."""
    users = read_table(spark, tables_dir, "users")
    accepted = C.accepted_users(users)
    kept = C.kept_sessions(read_table(spark, tables_dir, "sessions"), accepted)
    return run_sql_file(spark, FEATURE_QUERY_FILE, {"users": accepted, "sessions": kept})


def csv_export_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People written as CSV with a header and read back with the same column types."""
    people = read_table(spark, tables_dir, "people")
    path = run_dir(spark, "csv_roundtrip") + "/people.csv"
    write_csv(people, path)
    return read_csv(spark, path, people.schema)


def people_csv_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The people CSV read back from a location without a schema, types inferred."""
    people = read_table(spark, tables_dir, "people")
    path = run_dir(spark, "csv_inferred") + "/people.csv"
    write_csv(people, path)
    return read_csv_inferred(spark, path)
