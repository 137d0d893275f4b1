"""Typing, integrity checks and quarantine lists of the delivered users and sessions lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.parsing import parse_compact_timestamp
from ..operators import constraints as C
from ..operators import typing as TY
from ..tables import SESSIONS_COLUMNS, USERS_COLUMNS, read_table


def users_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every users line converted to the declared types, with the names of failed columns."""
    return TY.users_typed(read_table(spark, tables_dir, "users"))


def sessions_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sessions line with its seconds as decimal(18,6) and a failed-conversion flag."""
    return TY.sessions_typed(read_table(spark, tables_dir, "sessions"))


def first_active_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The users' compact first-active text parsed into a timestamp without time zone."""
    users = read_table(spark, tables_dir, "users")
    return users.select("id", "timestamp_first_active",
                        parse_compact_timestamp("timestamp_first_active").alias("first_active_at"))


def users_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users ids that are NULL or on several lines, with their number of lines."""
    return C.check_primary_key(read_table(spark, tables_dir, "users"), "id")


def session_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions lines whose non-NULL user_id equals no id of any users line."""
    return C.check_foreign_key(read_table(spark, tables_dir, "sessions"),
                               read_table(spark, tables_dir, "users"), "user_id", "id")


def known_user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions lines whose user_id equals the id of some users line; repeats kept."""
    return C.semi_join_known_keys(read_table(spark, tables_dir, "sessions"),
                                  read_table(spark, tables_dir, "users"), "user_id", "id")


def users_type_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of users lines too long for, or not converting to, their declared type."""
    return C.check_column_types(read_table(spark, tables_dir, "users"), USERS_COLUMNS)


def sessions_type_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of sessions lines too long for, or not converting to, their declared type."""
    return C.check_column_types(read_table(spark, tables_dir, "sessions"), SESSIONS_COLUMNS)


def load_violation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every integrity and type problem of both tables, counted by table, column and reason."""
    return C.load_violation_report(read_table(spark, tables_dir, "users"),
                                   read_table(spark, tables_dir, "sessions"))


def users_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users lines the seed load rejects, with the reason."""
    return C.users_quarantine(read_table(spark, tables_dir, "users"))


def sessions_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of accepted users that the seed load cannot type, with the reason."""
    users = read_table(spark, tables_dir, "users")
    return C.sessions_quarantine(read_table(spark, tables_dir, "sessions"), C.accepted_users(users))


# --- the same results as DuckDB SQL over views named after the tables, used by the tests ------

# Shape checks shared by the statements below.
_NUM = r"regexp_full_match({c}, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')"
_DAY = r"regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
_TS = r"regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?')"


def _num(c: str) -> str:
    return f"CASE WHEN {_NUM.format(c=c)} THEN TRY_CAST(trim({c}) AS DECIMAL(18,6)) END"


def _day(c: str) -> str:
    return f"CASE WHEN {_DAY.format(c=c)} THEN TRY_CAST({c} AS DATE) END"


def _ts(c: str) -> str:
    return f"CASE WHEN {_TS.format(c=c)} THEN TRY_CAST({c} AS TIMESTAMP) END"


_USER_TEXT = ["date_account_created", "date_first_booking", "age", "timestamp_first_active", "signup_method", "signup_flow", "language",
              "affiliate_channel", "affiliate_provider", "first_affiliate_tracked", "signup_app",
              "first_device_type", "first_browser"]
_USER_LONG = " OR ".join([f"coalesce(length({c}) > 255, false)" for c in _USER_TEXT]
                         + ["coalesce(length(gender) > 32, false)", "length(id) > 10"])
_USER_BAD = (f"(date_account_created IS NOT NULL AND ({_day('date_account_created')}) IS NULL) OR "
             f"(date_first_booking IS NOT NULL AND ({_ts('date_first_booking')}) IS NULL) OR "
             f"(age IS NOT NULL AND ({_num('age')}) IS NULL)")
_SESSION_LONG = " OR ".join(f"coalesce(length({c}) > {n}, false)" for c, n in
                            [("user_id", 10), ("action", 255), ("action_type", 255),
                             ("action_detail", 255), ("device_type", 255)])
_SESSION_BAD = f"(secs_elapsed IS NOT NULL AND ({_num('secs_elapsed')}) IS NULL)"

# CTEs: classified distinct users lines, accepted typed users, kept typed sessions.
LOAD_CTES_SQL = f"""
user_lines AS (SELECT DISTINCT * FROM users),
user_ids AS (SELECT id, count(*) AS n FROM user_lines WHERE id IS NOT NULL GROUP BY id),
user_class AS (
  SELECT l.*, CASE
    WHEN l.id IS NULL OR length(l.id) = 0 THEN 'null_key'
    WHEN {_USER_LONG} THEN 'too_long'
    WHEN {_USER_BAD} THEN 'bad_value'
    WHEN (SELECT i.n FROM user_ids i WHERE i.id = l.id) > 1 THEN 'duplicate_key' END AS reason
  FROM user_lines l),
accepted AS (
  SELECT id, {_day('date_account_created')} AS date_account_created, timestamp_first_active,
         {_ts('date_first_booking')} AS date_first_booking, gender, {_num('age')} AS age,
         signup_method, signup_flow, language, affiliate_channel, affiliate_provider,
         first_affiliate_tracked, signup_app, first_device_type, first_browser
  FROM user_class WHERE reason IS NULL),
kept AS (
  SELECT user_id, action, action_type, action_detail, device_type,
         {_num('secs_elapsed')} AS secs_elapsed
  FROM sessions
  WHERE user_id IN (SELECT id FROM accepted) AND NOT ({_SESSION_LONG}) AND NOT {_SESSION_BAD})
"""

USERS_QUARANTINE_SQL = f"WITH {LOAD_CTES_SQL} SELECT * FROM user_class WHERE reason IS NOT NULL"

SESSIONS_QUARANTINE_SQL = f"""
SELECT *, CASE WHEN {_SESSION_LONG} THEN 'too_long' ELSE 'bad_value' END AS reason
FROM sessions
WHERE user_id IN (WITH {LOAD_CTES_SQL} SELECT id FROM accepted)
  AND (({_SESSION_LONG}) OR {_SESSION_BAD})
"""

SESSIONS_TYPED_SQL = f"""
SELECT user_id, action, action_type, action_detail, device_type,
       {_num('secs_elapsed')} AS secs_elapsed, {_SESSION_BAD} AS bad_secs
FROM sessions
"""

FIRST_ACTIVE_PARSED_SQL = r"""
SELECT id, timestamp_first_active,
       CASE WHEN regexp_full_match(timestamp_first_active, '[0-9]{14}')
            THEN TRY_STRPTIME(timestamp_first_active, '%Y%m%d%H%M%S') END AS first_active_at
FROM users
"""

USERS_KEY_VIOLATIONS_SQL = """
SELECT id, count(*) AS n_rows, CASE WHEN id IS NULL THEN 'null' ELSE 'duplicate' END AS reason
FROM users GROUP BY id HAVING id IS NULL OR count(*) > 1
"""

SESSION_ORPHANS_SQL = """
SELECT * FROM sessions s
WHERE s.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = s.user_id)
"""

KNOWN_USER_SESSIONS_SQL = "SELECT * FROM sessions WHERE user_id IN (SELECT id FROM users)"

_TYPED_USERS_COLUMNS = ", ".join(
    {"date_account_created": f"{_day('date_account_created')} AS date_account_created",
     "date_first_booking": f"{_ts('date_first_booking')} AS date_first_booking",
     "age": f"{_num('age')} AS age"}.get(c.name, c.name) for c in USERS_COLUMNS)
_BAD = {"date_account_created": _day, "date_first_booking": _ts, "age": _num}

USERS_TYPED_SQL = (
    f"SELECT {_TYPED_USERS_COLUMNS}, list_filter(["
    + ", ".join(f"CASE WHEN {c} IS NOT NULL AND ({f(c)}) IS NULL THEN '{c}' END" for c, f in _BAD.items())
    + "], lambda x: x IS NOT NULL) AS bad_columns FROM users")


def _violation_counts(table: str, specs, reasons: dict[str, str]) -> list[str]:
    parts = []
    for s in specs:
        if s.max_length is not None:
            parts.append(f"SELECT '{s.name}' AS column_name, 'too_long' AS reason, "
                         f"count(*) FILTER (WHERE length({s.name}) > {s.max_length}) AS n FROM {table}")
        if s.kind != "text":
            check = {"date": _day, "timestamp": _ts, "number": _num}[s.kind](s.name)
            parts.append(f"SELECT '{s.name}', '{reasons[s.kind]}', count(*) FILTER "
                         f"(WHERE {s.name} IS NOT NULL AND ({check}) IS NULL) FROM {table}")
    return parts


_BAD_VALUE = {"date": "bad_value", "timestamp": "bad_value", "number": "bad_value"}
USERS_TYPE_VIOLATIONS_SQL = ("SELECT column_name, reason, n AS n_rows FROM ("
                             + " UNION ALL ".join(_violation_counts("users", USERS_COLUMNS, _BAD_VALUE))
                             + ") WHERE n > 0")
SESSIONS_TYPE_VIOLATIONS_SQL = ("SELECT column_name, reason, n AS n_rows FROM ("
                                + " UNION ALL ".join(_violation_counts("sessions", SESSIONS_COLUMNS, _BAD_VALUE))
                                + ") WHERE n > 0")

_REPORT = {"date": "not_a_date", "timestamp": "not_a_timestamp", "number": "not_a_number"}
LOAD_VIOLATION_REPORT_SQL = (
    f"WITH {LOAD_CTES_SQL}, parts AS ("
    + " UNION ALL ".join(
        ["SELECT 'users' AS table_name, 'id' AS column_name, 'null_key' AS reason, "
         "count(*) FILTER (WHERE id IS NULL) AS n FROM users",
         "SELECT 'users', 'id', 'duplicate_key', count(*) FROM users WHERE id IN "
         "(SELECT id FROM (SELECT DISTINCT * FROM users) GROUP BY id HAVING count(*) > 1)",
         "SELECT 'sessions', 'user_id', 'orphan', count(*) FROM sessions WHERE user_id IS NOT NULL "
         "AND user_id NOT IN (SELECT id FROM accepted)"]
        + [f"SELECT 'users', {p[len('SELECT '):]}" for p in _violation_counts("users", USERS_COLUMNS, _REPORT)]
        + [f"SELECT 'sessions', {p[len('SELECT '):]}" for p in _violation_counts("sessions", SESSIONS_COLUMNS, _REPORT)])
    + ") SELECT table_name, column_name, reason, n AS n_lines FROM parts WHERE n > 0")
