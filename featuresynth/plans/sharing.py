"""Loaded activity for people outside: pseudonyms for users, no personal data in texts.

Pseudonyms are keyed hashes (HMAC-SHA-256), the same for a user in every table and run with
the same secret. The secret travels inside a function, never as a value of the query, so that plans
and event logs don't show it. No table with real ids is written, not even an intermediate one.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import parse_number
from ..operators import constraints as C
from ..operators import redaction as RD


class PseudonymClash(RuntimeError):
    """Two users share a pseudonym, or a pseudonym is a real id."""


def pseudonym(user_id: Column, secret: bytes) -> Column:
    """A name of 32 hexadecimal digits that depends on the id and the secret."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield pa.array([None if i is None else hmac.new(secret, i.encode(), hashlib.sha256).hexdigest()[:32]
                            for i in ids.to_pylist()], pa.string())

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "string")(user_id)


def share_activity(spark: SparkSession, users: DataFrame, sessions: DataFrame, rules: Sequence[RD.Rule],
                   secret: bytes, base: str) -> tuple[DataFrame, DataFrame]:
    """Write shareable users and sessions tables under ``base`` and return both.

    ``users`` and ``sessions`` are delivered text; the lines that a load accepts and keeps are shared.
    Session texts are redacted by the policy fitted on all sessions lines, user texts by the
    pattern rules. Only the numbers, dates and attributes that features need stay as they are.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    accepted = C.accepted_users(users)
    # Columns within a struct are left alone by the rules.
    key = F.struct(pseudonym(F.col("id"), secret).alias("id")).alias("_key")
    rest = [c for c in accepted.columns if c != "id"]
    own = RD.apply_policy(accepted.select(key, *rest), {}, rules)
    own.select("_key.id", *rest).write.parquet(f"{base}/users")

    cells = RD.cell_entities(RD.fit_policy(sessions, rules))
    texts = ["action", "action_type", "action_detail", "device_type"]
    kept = (sessions.filter(C.sessions_line_reason().isNull())
            .select("user_id", *texts, parse_number("secs_elapsed").alias("secs_elapsed"))
            .join(accepted.select(F.col("id").alias("user_id"), key), "user_id")
            .drop("user_id"))
    # The seconds are a number by now, which a policy for texts would not touch.
    redacted = RD.apply_policy(kept, {c: e for c, e in cells.items() if c in texts}, rules)
    redacted.select(F.col("_key.id").alias("user_id"), *texts, "secs_elapsed").write.parquet(f"{base}/sessions")

    shared = spark.read.parquet(f"{base}/users")
    clash = C.check_primary_key(shared, "id").select("id").union(
        shared.select("id").join(users.select("id"), "id", "left_semi"))
    if not clash.isEmpty():
        raise PseudonymClash("pseudonyms are not unique; use another secret")
    return shared, spark.read.parquet(f"{base}/sessions")
