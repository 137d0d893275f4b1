"""Typing, integrity checks and quarantine lists agree with independent DuckDB SQL and with each other."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from featuresynth.jobs import load
from featuresynth.operators import constraints as C
from featuresynth.session import setting
from featuresynth.tables import read_table

from .oracle import assert_same_rows

CASES = [
    (load.users_typed, load.USERS_TYPED_SQL),
    (load.users_type_violations, load.USERS_TYPE_VIOLATIONS_SQL),
    (load.sessions_type_violations, load.SESSIONS_TYPE_VIOLATIONS_SQL),
    (load.load_violation_report, load.LOAD_VIOLATION_REPORT_SQL),
    (load.sessions_typed, load.SESSIONS_TYPED_SQL),
    (load.first_active_parsed, load.FIRST_ACTIVE_PARSED_SQL),
    (load.users_key_violations, load.USERS_KEY_VIOLATIONS_SQL),
    (load.session_orphans, load.SESSION_ORPHANS_SQL),
    (load.known_user_sessions, load.KNOWN_USER_SESSIONS_SQL),
    (load.users_quarantine, load.USERS_QUARANTINE_SQL),
    (load.sessions_quarantine, load.SESSIONS_QUARANTINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, mid_tables_dir, job, sql):
    assert_same_rows(job(spark, mid_tables_dir), mid_tables_dir, sql)


def test_orphans_known_and_null_partition_sessions(spark, mid_tables_dir):
    sessions = read_table(spark, mid_tables_dir, "sessions")
    total = sessions.count()
    known = load.known_user_sessions(spark, mid_tables_dir).count()
    orphans = load.session_orphans(spark, mid_tables_dir).count()
    nulls = sessions.filter(F.col("user_id").isNull()).count()
    assert known + orphans + nulls == total


def test_quarantine_and_accepted_cover_distinct_users_lines(spark, mid_tables_dir):
    users = read_table(spark, mid_tables_dir, "users")
    accepted = C.accepted_users(users).count()
    rejected = C.users_quarantine(users).count()
    assert accepted + rejected == users.dropDuplicates().count()
    assert C.accepted_users(users).groupBy("id").count().filter("count > 1").count() == 0


@pytest.mark.parametrize("limit", [1 << 20, 0])
def test_lines_of_known_keys_are_found_without_sorting_them(spark, monkeypatch, limit):
    monkeypatch.setattr(C, "BROADCAST_BYTES", limit)
    lines = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), ("x", 3), (None, 4)], "k string, v int")
    known = spark.createDataFrame([("a",), ("a",), ("b",), ("c",), (None,)], "id string")
    # As with a large table of keys, which Spark doesn't broadcast by itself.
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        found = C.semi_join_known_keys(lines, known, "k", "id")
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, found.collect())) == [("a", 1), ("a", 1), ("b", 2)]
