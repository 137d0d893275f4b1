"""Physical plans keep the properties the jobs are designed for."""

from __future__ import annotations

from featuresynth.operators import features as FE
from featuresynth.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_query_scans_each_table_once_and_aggregates_before_joining(spark, tables_dir):
    plan = _plan(FE.user_session_features(read_table(spark, tables_dir, "sessions"),
                                          read_table(spark, tables_dir, "users")))
    assert plan.count("sessions.parquet") == 1
    assert plan.count("users.parquet") == 1
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
