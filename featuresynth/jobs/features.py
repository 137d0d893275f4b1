"""The per-user feature table and the booking counts derived from the same activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import constraints as C
from ..operators import features as FE
from ..tables import read_table
from .load import LOAD_CTES_SQL


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "sessions"), read_table(spark, tables_dir, "users")


def user_session_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user activity rollup over the loaded data, joined to user attributes; no row cap."""
    sessions, users = _inputs(spark, tables_dir)
    return FE.user_session_features(sessions, users)


def features_with_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table with each user's booking-request count as a twelfth column."""
    sessions, users = _inputs(spark, tables_dir)
    return FE.user_session_features(sessions, users, with_bookings=True)


def bookings_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking requests per user over the kept lines, zero when none."""
    sessions, users = _inputs(spark, tables_dir)
    return FE.bookings_per_known_user(sessions, users)


def total_bookings_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The booking count as the original query computes it: one table-wide count on every row."""
    sessions, users = _inputs(spark, tables_dir)
    kept = C.kept_sessions(sessions, C.accepted_users(users))
    return FE.total_bookings_as_written(FE.user_session_features(sessions, users), kept)


def features_without_load_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature query over all delivered sessions lines, unknown and NULL users included."""
    sessions, users = _inputs(spark, tables_dir)
    return FE.features_without_load_filter(sessions, users)


# --- the same results as DuckDB SQL, used by the tests to cross-check the Spark plans ------------

_ROLLUP = """
SELECT user_id, count(*) AS n, count(DISTINCT action_type) AS u,
       sum(secs_elapsed) AS s, count(secs_elapsed) AS c,
       min(secs_elapsed) AS mn, max(secs_elapsed) AS mx,
       count(*) FILTER (WHERE action_type = 'booking_request') AS b
FROM {src} GROUP BY user_id
"""
_FEATURE_SELECT = """
SELECT a.id AS user_id, a.gender, a.age, a.language, a.signup_method, a.date_account_created,
       r.n AS number_of_actions_taken, r.u AS number_of_unique_actions,
       CAST(round(r.s / r.c) AS BIGINT) AS avg_session_time_seconds,
       CAST(round(r.mn) AS BIGINT) AS min_session_time_seconds,
       CAST(round(r.mx) AS BIGINT) AS max_session_time_seconds{extra}
FROM rollup r {join} JOIN accepted a ON a.id = r.user_id
"""

USER_SESSION_FEATURES_SQL = (f"WITH {LOAD_CTES_SQL}, rollup AS ({_ROLLUP.format(src='kept')})"
                             + _FEATURE_SELECT.format(extra="", join=""))

FEATURES_WITH_BOOKINGS_SQL = (f"WITH {LOAD_CTES_SQL}, rollup AS ({_ROLLUP.format(src='kept')})"
                              + _FEATURE_SELECT.format(extra=", r.b AS total_bookings", join=""))

BOOKINGS_PER_USER_SQL = (f"WITH {LOAD_CTES_SQL} SELECT user_id, count(*) FILTER "
                         "(WHERE action_type = 'booking_request') AS total_bookings "
                         "FROM kept GROUP BY user_id")

TOTAL_BOOKINGS_AS_WRITTEN_SQL = (
    f"WITH {LOAD_CTES_SQL}, rollup AS ({_ROLLUP.format(src='kept')}) "
    "SELECT r.user_id, (SELECT count(*) FROM kept s WHERE s.user_id = s.user_id "
    "AND s.action_type = 'booking_request') AS total_bookings "
    "FROM rollup r JOIN accepted a ON a.id = r.user_id")

FEATURES_WITHOUT_LOAD_FILTER_SQL = (
    f"WITH {LOAD_CTES_SQL}, typed AS (SELECT user_id, action_type, "
    "CASE WHEN regexp_full_match(secs_elapsed, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
    "THEN TRY_CAST(trim(secs_elapsed) AS DECIMAL(18,6)) END AS secs_elapsed FROM sessions), "
    f"rollup AS ({_ROLLUP.format(src='typed')})" + _FEATURE_SELECT.format(extra="", join="LEFT"))
