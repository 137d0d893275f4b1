"""Approximate activity summaries over the sessions lines the seed load keeps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import constraints as C
from ..operators import features as FE
from ..operators import sketches as SK
from ..tables import read_table

FEATURE_NUMBERS = ("number_of_actions_taken", "number_of_unique_actions",
                   "avg_session_time_seconds", "min_session_time_seconds",
                   "max_session_time_seconds", "age")


def _kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    users = read_table(spark, tables_dir, "users")
    return C.kept_sessions(read_table(spark, tables_dir, "sessions"), C.accepted_users(users))


def approx_distinct_users_per_action_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per action type, in one pass over the kept lines."""
    return SK.approx_distinct_per_group(_kept(spark, tables_dir), "action_type", "user_id",
                                        "estimated_users")


def approx_unique_actions_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct action types of every user.

    Lines are combined per user before unknown users are dropped, so the join sees one row per
    user however many lines a user has.
    """
    per_user = SK.approx_distinct_per_key(C.valid_sessions(read_table(spark, tables_dir, "sessions")),
                                          "user_id", "action_type", "estimated_unique_actions")
    accepted = C.accepted_users(read_table(spark, tables_dir, "users"))
    return C.semi_join_known_keys(per_user, accepted, "user_id", "id")


def approx_secs_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of seconds per action type."""
    return SK.approx_quantiles(_kept(spark, tables_dir), "action_type", "secs_elapsed",
                               [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def approx_top_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most frequent actions with their counts (a heavy-hitter summary)."""
    return SK.top_values(_kept(spark, tables_dir), "action", 20)


def approx_feature_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen-bin quantile edges of each numeric feature column."""
    features = FE.user_session_features(read_table(spark, tables_dir, "sessions"),
                                        read_table(spark, tables_dir, "users"))
    return SK.quantile_edges(features, FEATURE_NUMBERS)
