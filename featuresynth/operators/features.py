"""Per-user activity rollup joined to user attributes, and the booking counts around it.

The rollup groups sessions by user: number of actions, distinct action types (exact,
NULL ignored, case and spaces significant), and the mean, minimum and maximum seconds, each
rounded to a whole number with halves away from zero. It is computed *before* the join to
users, so the join handles one row per user instead of every action, and the group-by uses
map-side partial aggregation, so one user with a large share of all actions is pre-combined
on every map task rather than shipped whole to one reducer.

Restricting sessions to known users is a per-user condition, so it commutes with the per-user
aggregation: aggregating valid lines first and inner-joining the accepted users gives exactly
the rollup of the lines the seed load keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import parse_number
from ..functions.rounding import round_half_away, rounded_mean
from ..tables import FEATURE_COLUMNS
from .constraints import accepted_users, sessions_line_reason

BOOKING_ACTION_TYPE = "booking_request"
USER_ATTRIBUTES = ("gender", "age", "language", "signup_method", "date_account_created")
ROLLUP_COLUMNS = ("number_of_actions_taken", "number_of_unique_actions",
                  "avg_session_time_seconds", "min_session_time_seconds",
                  "max_session_time_seconds")


def is_booking(action_type: str = "action_type") -> F.Column:
    """True where the action type is exactly ``booking_request`` (case and spaces count)."""
    return F.coalesce(F.col(action_type) == F.lit(BOOKING_ACTION_TYPE), F.lit(False))


def activity_rollup(sessions: DataFrame, key: str = "user_id",
                    with_bookings: bool = False) -> DataFrame:
    """One row per ``key`` value (NULL forms one group) with the five activity measures.

    ``sessions`` needs ``action_type`` and a decimal ``secs_elapsed``. With ``with_bookings``
    the same aggregation also counts booking requests as ``total_bookings``.
    """
    secs = F.col("secs_elapsed")
    measures = [
        F.count(F.lit(1)).alias("number_of_actions_taken"),
        F.count_distinct("action_type").alias("number_of_unique_actions"),
        F.sum(secs).alias("_secs_sum"),
        F.count(secs).alias("_secs_n"),
        F.min(secs).alias("_secs_min"),
        F.max(secs).alias("_secs_max"),
    ]
    if with_bookings:
        measures.append(F.count_if(is_booking()).alias("total_bookings"))
    out = sessions.groupBy(key).agg(*measures)
    return out.select(
        key, "number_of_actions_taken", "number_of_unique_actions",
        rounded_mean("_secs_sum", "_secs_n").alias("avg_session_time_seconds"),
        round_half_away("_secs_min").alias("min_session_time_seconds"),
        round_half_away("_secs_max").alias("max_session_time_seconds"),
        *(["total_bookings"] if with_bookings else []))


def valid_session_lines(sessions: DataFrame) -> DataFrame:
    """Sessions lines that can be typed (lengths fit, seconds NULL or a number), typed."""
    return (sessions.filter(sessions_line_reason().isNull())
            .select("user_id", "action_type", parse_number("secs_elapsed").alias("secs_elapsed")))


def enrich_with_users(rollup: DataFrame, users: DataFrame, how: str = "inner") -> DataFrame:
    """Join the rollup to typed users on ``user_id = id``; user_id and attributes come from users."""
    u = users.select(F.col("id").alias("_uid"), *USER_ATTRIBUTES)
    joined = rollup.join(u, rollup["user_id"] == u["_uid"], how)
    extra = [c for c in rollup.columns if c not in ROLLUP_COLUMNS and c != "user_id"]
    return joined.select(F.col("_uid").alias("user_id"), *USER_ATTRIBUTES, *ROLLUP_COLUMNS, *extra)


def user_session_features(sessions: DataFrame, users: DataFrame,
                          with_bookings: bool = False) -> DataFrame:
    """The per-user feature table over the lines the seed load keeps (no row cap).

    ``sessions`` and ``users`` are the delivered text tables. One row per user with at least one
    kept line; users without activity have no row.
    """
    rollup = activity_rollup(valid_session_lines(sessions), with_bookings=with_bookings)
    return enrich_with_users(rollup, accepted_users(users), "inner")


def features_from_loaded(sessions: DataFrame, users: DataFrame,
                         with_bookings: bool = False) -> DataFrame:
    """The feature table from already loaded, typed ``sessions`` and ``users`` tables."""
    return enrich_with_users(activity_rollup(sessions, with_bookings=with_bookings), users, "inner")


def features_without_load_filter(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """The feature query over every delivered sessions line, unknown and NULL users included.

    Seconds that do not parse count as NULL. Groups whose user_id matches no accepted user,
    including the NULL group, show NULL for user_id and the five attributes.
    """
    typed = sessions.select("user_id", "action_type",
                            parse_number("secs_elapsed").alias("secs_elapsed"))
    return enrich_with_users(activity_rollup(typed), accepted_users(users), "left")


def bookings_per_user(kept_sessions: DataFrame) -> DataFrame:
    """Booking requests per user over kept lines: ``(user_id, total_bookings)``, 0 when none."""
    return kept_sessions.groupBy("user_id").agg(
        F.count_if(is_booking()).alias("total_bookings"))


def bookings_per_known_user(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """``bookings_per_user`` over the lines the seed load keeps, aggregated before the join."""
    counts = (sessions.filter(sessions_line_reason().isNull())
              .groupBy("user_id").agg(F.count_if(is_booking()).alias("total_bookings")))
    ids = accepted_users(users).select(F.col("id").alias("user_id"))
    return counts.join(ids, "user_id", "left_semi")


def total_bookings_as_written(features: DataFrame, kept_sessions: DataFrame) -> DataFrame:
    """Every feature row with one table-wide count of booking requests of non-NULL users.

    This is what an uncorrelated scalar subquery computes: the inner condition compares a
    column with itself, so the count is the same on every row. It runs as a scalar subquery.
    """
    count = (kept_sessions.filter(F.col("user_id").isNotNull() & is_booking())
             .agg(F.count(F.lit(1))))
    return features.select("user_id", count.scalar().alias("total_bookings"))


def limit_rows(df: DataFrame, n: int | None, order_by: str | None = None) -> DataFrame:
    """At most ``n`` rows; ordered by ``order_by`` first so the same rows come back each run."""
    if n is None:
        return df
    if order_by is not None:
        df = df.orderBy(F.col(order_by).asc_nulls_last())
    return df.limit(n)


def feature_columns(df: DataFrame) -> DataFrame:
    """Project the eleven feature columns in their published order."""
    return df.select(*FEATURE_COLUMNS)
