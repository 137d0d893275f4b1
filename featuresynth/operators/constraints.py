"""Integrity checks and the load rules for delivered users and sessions lines.

Spark tables cannot enforce a primary or foreign key, so each declared constraint is an
operator that returns its violations. The same rules decide which lines the seed load accepts
and which it quarantines:

- a users line is accepted when its id is non-NULL with 1 to 10 characters, its texts fit their
  declared lengths, its dates, booking time and age parse, and no other *different* line carries
  the same id (identical repeated lines count once);
- a sessions line is kept when its user_id equals an accepted id exactly, its texts fit and its
  seconds are NULL or a number.

All checks are aggregations with map-side partial aggregation, so a key that holds a large
share of the lines never lands whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import failed_parse
from ..session import materialize
from ..tables import SESSIONS_COLUMNS, USERS_COLUMNS, ColumnSpec
from .typing import typed_columns

# Tables of keys whose measured size is below this are broadcast.
BROADCAST_BYTES = 32 << 20


def _names(specs: Sequence[ColumnSpec]) -> list[str]:
    return [s.name for s in specs]


def line_fingerprint(columns: Sequence[str]) -> Column:
    """Text that is equal for two lines exactly when all their values are equal (NULL-aware)."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]))


def too_long(spec: ColumnSpec) -> Column:
    """True where the text has more characters than the column's declared length."""
    if spec.max_length is None:
        return F.lit(False)
    return F.coalesce(F.length(spec.name) > spec.max_length, F.lit(False))


# --- key constraints -------------------------------------------------------------------------

def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or on more than one line: ``(key, n_rows, reason)``.

    Lines are counted as delivered, repeats included; reason is ``null`` or ``duplicate``.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    return (counts
            .filter(F.col(key).isNull() | (F.col("n_rows") > 1))
            .select(key, "n_rows",
                    F.when(F.col(key).isNull(), "null").otherwise("duplicate").alias("reason")))


def check_foreign_key(child: DataFrame, parent: DataFrame, child_key: str,
                      parent_key: str) -> DataFrame:
    """Child lines whose non-NULL key equals no parent key (NULL keys are not orphans)."""
    parent_keys = parent.select(F.col(parent_key).alias(child_key))
    return child.filter(F.col(child_key).isNotNull()).join(parent_keys, child_key, "left_anti")


def semi_join_known_keys(facts: DataFrame, dim: DataFrame, fact_key: str,
                         dim_key: str) -> DataFrame:
    """Fact lines whose key equals a dimension key; NULL keys drop, repeated lines stay.

    Each line appears once however many dimension lines share its key. Most lines have a known key,
    so the distinct unknown keys are found first and, being few, sent to the lines: no line is
    shuffled or sorted, however many belong to one key. Where unknown keys are too many for that,
    and on streams, the lines meet hashed dimension keys and are not sorted either.
    """
    keys = dim.select(F.col(dim_key).alias(fact_key))
    if facts.isStreaming:
        small = _fits_broadcast(keys, fact_key)
        return facts.join(F.broadcast(keys) if small else keys.hint("shuffle_hash"), fact_key, "left_semi")
    known = facts.filter(F.col(fact_key).isNotNull())
    unknown = materialize(known.select(fact_key).distinct().join(keys, fact_key, "left_anti"))
    if _fits_broadcast(unknown, fact_key):
        return known.join(F.broadcast(unknown), fact_key, "left_anti")
    return facts.join(keys.hint("shuffle_hash"), fact_key, "left_semi")


def _fits_broadcast(keys: DataFrame, key: str) -> bool:
    size = keys.agg(F.sum(F.octet_length(F.col(key).cast("string")) + 64)).first()[0] or 0
    return size <= BROADCAST_BYTES


# --- type and length checks ------------------------------------------------------------------

def check_column_types(df: DataFrame, specs: Sequence[ColumnSpec],
                       bad_value_reasons: dict[str, str] | None = None) -> DataFrame:
    """``(column_name, reason, n_rows)`` for lines too long for, or not parsing as, their type.

    ``bad_value_reasons`` names the reason per kind (default ``bad_value`` for all). One
    aggregation computes every count; rows with a zero count are left out.
    """
    reasons = bad_value_reasons or {}
    measures = []
    for s in specs:
        if s.max_length is not None:
            measures.append((s.name, "too_long", too_long(s)))
        if s.kind != "text":
            measures.append((s.name, reasons.get(s.kind, "bad_value"), failed_parse(s.kind, s.name)))
    counts = df.agg(*[F.count_if(flag).alias(f"m{i}") for i, (_, _, flag) in enumerate(measures)])
    rows = F.array(*[F.struct(F.lit(name).alias("column_name"), F.lit(reason).alias("reason"),
                              F.col(f"m{i}").alias("n_rows"))
                     for i, (name, reason, _) in enumerate(measures)])
    return (counts.select(F.inline(rows))
            .filter(F.col("n_rows") > 0))


# --- users load rules ------------------------------------------------------------------------

# A users line is too long when any field exceeds its declared length, or this one where the
# column is no text and declares none.
FIELD_LENGTH = 255

USER_COLUMN_NAMES = _names(USERS_COLUMNS)
SESSION_COLUMN_NAMES = _names(SESSIONS_COLUMNS)


def users_line_reason(specs: Sequence[ColumnSpec] = USERS_COLUMNS) -> Column:
    """Reason a single users line is unacceptable on its own, else NULL.

    In order: ``null_key`` (id NULL or empty), ``too_long``, ``bad_value``. Duplicate keys need
    the other lines and are judged by :func:`classify_users`.
    """
    long_any = F.lit(False)
    bad_any = F.lit(False)
    for s in specs:
        long_any = long_any | too_long(replace(s, max_length=s.max_length or FIELD_LENGTH))
        bad_any = bad_any | failed_parse(s.kind, s.name)
    return (F.when(F.col("id").isNull() | (F.length("id") == 0), "null_key")
            .when(long_any, "too_long")
            .when(bad_any, "bad_value"))


def classify_users(users: DataFrame) -> DataFrame:
    """Distinct users lines, as text, with ``reason`` (NULL when the seed load accepts the line).

    Identical lines count once. An id carried by several different lines rejects all of them
    with ``duplicate_key`` unless an earlier reason applies.
    """
    lines = users.select(*USER_COLUMN_NAMES).dropDuplicates()
    lines_per_id = (lines.filter(F.col("id").isNotNull())
                    .groupBy("id").agg(F.count(F.lit(1)).alias("_lines_with_id")))
    own_reason = users_line_reason()
    return (lines.join(lines_per_id, "id", "left")
            .select(*USER_COLUMN_NAMES,
                    F.coalesce(own_reason,
                               F.when(F.col("_lines_with_id") > 1, F.lit("duplicate_key")))
                    .alias("reason")))


def accepted_users(users: DataFrame) -> DataFrame:
    """Typed users lines the seed load accepts; ``id`` is unique and non-NULL.

    An id is accepted only when all of its lines are identical and that line is valid, so a
    single group-by on id decides it: the smallest and largest line fingerprints agree exactly
    when the id has one distinct line, and the smallest line is that line. Both are mergeable,
    so lines of one id are combined on the map side (one shuffle instead of a distinct, a
    count and a join).
    """
    fingerprint = line_fingerprint(USER_COLUMN_NAMES)
    per_id = (users.filter(F.col("id").isNotNull())
              .groupBy("id")
              .agg(F.min(fingerprint).alias("_lo"), F.max(fingerprint).alias("_hi"),
                   F.min(F.struct(*[F.col(c) for c in USER_COLUMN_NAMES])).alias("_line")))
    single = per_id.filter(F.col("_lo") == F.col("_hi")).select("_line.*")
    return single.filter(users_line_reason().isNull()).select(*typed_columns(USERS_COLUMNS))


def users_quarantine(users: DataFrame) -> DataFrame:
    """Distinct users lines the seed load rejects, as delivered text, with the first reason."""
    return classify_users(users).filter(F.col("reason").isNotNull())


# --- sessions load rules ---------------------------------------------------------------------

def sessions_line_reason(specs: Sequence[ColumnSpec] = SESSIONS_COLUMNS) -> Column:
    """``too_long`` or ``bad_value`` for a sessions line that cannot be typed, else NULL."""
    long_any = F.lit(False)
    bad_any = F.lit(False)
    for s in specs:
        long_any = long_any | too_long(s)
        bad_any = bad_any | failed_parse(s.kind, s.name)
    return F.when(long_any, "too_long").when(bad_any, "bad_value")


def known_sessions(sessions: DataFrame, accepted: DataFrame) -> DataFrame:
    """Sessions lines of accepted users, as text, with ``reason`` (NULL when kept)."""
    return (semi_join_known_keys(sessions.select(*SESSION_COLUMN_NAMES), accepted, "user_id", "id")
            .withColumn("reason", sessions_line_reason()))


def valid_sessions(sessions: DataFrame) -> DataFrame:
    """Typed sessions lines that fit their declared types, of known users or not."""
    valid = sessions.select(*SESSION_COLUMN_NAMES).filter(sessions_line_reason().isNull())
    return valid.select(*typed_columns(SESSIONS_COLUMNS))


def kept_sessions(sessions: DataFrame, accepted: DataFrame) -> DataFrame:
    """Typed sessions lines the seed load keeps; repeats stay."""
    return valid_sessions(semi_join_known_keys(sessions.select(*SESSION_COLUMN_NAMES), accepted, "user_id", "id"))


def sessions_quarantine(sessions: DataFrame, accepted: DataFrame) -> DataFrame:
    """Lines of accepted users that cannot be typed, as text, with their reason."""
    return known_sessions(sessions, accepted).filter(F.col("reason").isNotNull())


# --- one report of every problem -------------------------------------------------------------

_REPORT_REASON = {"date": "not_a_date", "timestamp": "not_a_timestamp", "number": "not_a_number"}


def _report_row(table: str, column: str, reason: str, n: Column) -> Column:
    return F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    F.lit(reason).alias("reason"), n.cast("long").alias("n_lines"))


def load_violation_report(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every integrity and type problem of delivered lines: ``(table_name, column_name, reason, n_lines)``.

    Lines are counted as delivered, repeats included; only positive counts are reported. Both
    tables are first aggregated per key (map-side partial aggregation), so the orphan and
    duplicate-key checks join one row per key rather than every line.
    """
    user_measures = [("id", "null_key", F.col("id").isNull())]
    for s in USERS_COLUMNS:
        if s.max_length is not None:
            user_measures.append((s.name, "too_long", too_long(s)))
        if s.kind != "text":
            user_measures.append((s.name, _REPORT_REASON[s.kind], failed_parse(s.kind, s.name)))
    per_user = users.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"),
        (F.min(line_fingerprint(USER_COLUMN_NAMES)) != F.max(line_fingerprint(USER_COLUMN_NAMES)))
        .alias("several_lines"),
        *[F.count_if(flag).alias(f"u{i}") for i, (_, _, flag) in enumerate(user_measures)])
    user_totals = per_user.agg(
        F.sum(F.when(F.col("id").isNotNull() & F.col("several_lines"), F.col("n")).otherwise(0))
        .alias("dup"),
        *[F.sum(f"u{i}").alias(f"u{i}") for i in range(len(user_measures))])
    user_rows = [_report_row("users", "id", "duplicate_key", F.col("dup"))]
    user_rows += [_report_row("users", c, r, F.col(f"u{i}"))
                  for i, (c, r, _) in enumerate(user_measures)]

    session_measures = []
    for s in SESSIONS_COLUMNS:
        if s.max_length is not None:
            session_measures.append((s.name, "too_long", too_long(s)))
        if s.kind != "text":
            session_measures.append((s.name, _REPORT_REASON[s.kind], failed_parse(s.kind, s.name)))
    per_session_user = sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(flag).alias(f"s{i}") for i, (_, _, flag) in enumerate(session_measures)])
    accepted_ids = (accepted_users(users).select(F.col("id").alias("user_id"))
                    .withColumn("_accepted", F.lit(True)))
    session_totals = (per_session_user.join(accepted_ids, "user_id", "left").agg(
        F.sum(F.when(F.col("user_id").isNotNull() & F.col("_accepted").isNull(), F.col("n"))
              .otherwise(0)).alias("orphan"),
        *[F.sum(f"s{i}").alias(f"s{i}") for i in range(len(session_measures))]))
    session_rows = [_report_row("sessions", "user_id", "orphan", F.col("orphan"))]
    session_rows += [_report_row("sessions", c, r, F.col(f"s{i}"))
                     for i, (c, r, _) in enumerate(session_measures)]

    users_part = user_totals.select(F.inline(F.array(*user_rows)))
    sessions_part = session_totals.select(F.inline(F.array(*session_rows)))
    return (users_part.unionByName(sessions_part)
            .select("table_name", "column_name", "reason",
                    F.coalesce(F.col("n_lines"), F.lit(0)).cast("long").alias("n_lines"))
            .filter(F.col("n_lines") > 0))
