"""The feature table and booking counts agree with independent DuckDB SQL."""

from __future__ import annotations

import pytest

from featuresynth.jobs import features

from .oracle import assert_same_rows

CASES = [
    (features.user_session_features, features.USER_SESSION_FEATURES_SQL),
    (features.features_with_bookings, features.FEATURES_WITH_BOOKINGS_SQL),
    (features.bookings_per_user, features.BOOKINGS_PER_USER_SQL),
    (features.total_bookings_as_written, features.TOTAL_BOOKINGS_AS_WRITTEN_SQL),
    (features.features_without_load_filter, features.FEATURES_WITHOUT_LOAD_FILTER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, mid_tables_dir, job, sql):
    assert_same_rows(job(spark, mid_tables_dir), mid_tables_dir, sql)
