"""Edge cases of loading and the feature table on small invented rows."""

from __future__ import annotations

import pytest

from featuresynth.operators import constraints as C
from featuresynth.operators import features as FE
from featuresynth.tables import SESSIONS_TEXT_SCHEMA, USERS_TEXT_SCHEMA

# Invented users and sessions lines for the test (text as delivered).
USERS = [
    ("u01", "2020-03-01", "20200301081500", "2020-03-05 10:00:00", "FEMALE", "35.0", "basic", "0",
     "en", "direct", "direct", "none", "web", "desktop", "alpha"),
    ("u02", "2020-03-02", "20200302235959", None, None, None, "social", "1", "fr", "search",
     "other", None, "mobile", "phone", None),
    ("u03", "2020-03-03", "unknown", "2020-03-09", "MALE", "41.5", "basic", "0", "de", "direct",
     "direct", "none", "web", "desktop", 'beta, "dev"'),
    ("u04", "2020-03-04", "20200304000000", None, "OTHER", "29", "basic", "2", "es", "direct",
     "direct", "none", "web", "tablet", "alpha"),
]
SESSIONS = [
    ("u01", "post", "view", "list", "desktop", "2"),
    ("u01", "post", "click", "list", "desktop", "3"),
    ("u01", "booking", "booking_request", "form", "desktop", None),
    ("u02", "post", None, None, "phone", None),
    ("u02", "post", None, None, "phone", None),
    ("u03", "booking", "booking_request", "form", "desktop", "0.5"),
    ("u03", "booking", "booking_request", "form", "desktop", "10.4"),
    ("u03", "post", "", "list", "desktop", "1.5"),
    ("ghost", "booking", "booking_request", "form", "phone", "7"),
    (None, "post", "view", "list", "phone", "9"),
]


@pytest.fixture(scope="module")
def users(spark):
    return spark.createDataFrame(USERS, USERS_TEXT_SCHEMA)


@pytest.fixture(scope="module")
def sessions(spark):
    return spark.createDataFrame(SESSIONS, SESSIONS_TEXT_SCHEMA)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple("" if v is None else str(v) for v in t))


def test_features_golden(users, sessions):
    got = {r.user_id: (r.number_of_actions_taken, r.number_of_unique_actions,
                       r.avg_session_time_seconds, r.min_session_time_seconds,
                       r.max_session_time_seconds, r.gender, str(r.age) if r.age is not None else None)
           for r in FE.user_session_features(sessions, users).collect()}
    assert got == {
        "u01": (3, 3, 3, 2, 3, "FEMALE", "35.000000"),
        "u02": (2, 0, None, None, None, None, None),
        "u03": (3, 2, 4, 1, 10, "MALE", "41.500000"),
    }


def test_semi_join_and_orphans(users, sessions):
    accepted = C.accepted_users(users)
    assert C.kept_sessions(sessions, accepted).count() == 8
    assert [r.user_id for r in C.check_foreign_key(sessions, users, "user_id", "id").collect()] == ["ghost"]


def test_booking_counts(users, sessions):
    kept = C.kept_sessions(sessions, C.accepted_users(users))
    per_user = {r.user_id: r.total_bookings for r in FE.bookings_per_user(kept).collect()}
    assert per_user == {"u01": 1, "u02": 0, "u03": 2}
    written = FE.total_bookings_as_written(FE.user_session_features(sessions, users), kept)
    assert {r.total_bookings for r in written.collect()} == {3}


def test_without_load_filter_shows_unknown_groups(users, sessions):
    rows = FE.features_without_load_filter(sessions, users).collect()
    assert len(rows) == 5
    assert sum(1 for r in rows if r.user_id is None) == 2


def test_ordered_limit(users, sessions):
    top = FE.limit_rows(FE.user_session_features(sessions, users), 2, "user_id")
    assert [r.user_id for r in top.collect()] == ["u01", "u02"]


@pytest.mark.parametrize("index,value,reason", [
    (0, "u0123456789", "too_long"),
    (1, "2020-02-30", "bad_value"),
    (5, "forty", "bad_value"),
    (0, None, "null_key"),
])
def test_rejected_lines(spark, index, value, reason):
    changed = list(USERS[0])
    changed[index] = value
    df = spark.createDataFrame([tuple(changed)] + USERS[1:], USERS_TEXT_SCHEMA)
    rejected = C.users_quarantine(df).collect()
    assert [r.reason for r in rejected] == [reason]


def test_repeated_line_counts_once_but_conflicting_lines_reject(spark):
    repeated = spark.createDataFrame(USERS + [USERS[0]], USERS_TEXT_SCHEMA)
    assert C.users_quarantine(repeated).count() == 0
    conflicting = list(USERS[0])
    conflicting[4] = "MALE"
    df = spark.createDataFrame(USERS + [tuple(conflicting)], USERS_TEXT_SCHEMA)
    assert sorted(r.reason for r in C.users_quarantine(df).collect()) == ["duplicate_key"] * 2
    assert C.check_primary_key(df, "id").collect()[0].n_rows == 2
