"""The seed load and the staging-table append."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..functions.parsing import parse_number
from ..operators import constraints as C
from ..plans import seed as S
from ..session import run_dir, spread
from ..tables import read_table


def seed_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load users and sessions into typed tables; the typed sessions table left behind."""
    base = run_dir(spark, "seed")
    S.seed_tables(spark, read_table(spark, tables_dir, "users"),
                  spread(read_table(spark, tables_dir, "sessions")), base)
    S.register_tables(spark, base, f"userbookings_{uuid.uuid4().hex[:8]}")
    return S.read_sessions(spark, base)


def sessions_staging_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed, then stage the typable sessions lines and append those of known users by position."""
    base = run_dir(spark, "staging")
    users = read_table(spark, tables_dir, "users")
    sessions = spread(read_table(spark, tables_dir, "sessions"))
    S.seed_tables(spark, users, sessions, base + "/seed")
    db = f"userbookings_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    S.read_sessions(spark, base + "/seed").write.mode("errorifexists").parquet(base + "/target")
    spark.sql(f"CREATE TABLE {db}.sessions USING parquet LOCATION '{base}/target'")
    staging = S.staging_clone(spark, f"{db}.sessions", f"{db}.sessions_staging", base + "/staging")
    if staging.count() != 0 or staging.columns != spark.table(f"{db}.sessions").columns:
        raise RuntimeError("staging table is not an empty clone of the target")
    typable = (sessions.filter(C.sessions_line_reason().isNull())
               .select("user_id", "action", "action_type", "action_detail", "device_type",
                       parse_number("secs_elapsed").alias("secs_elapsed")))
    S.insert_select(typable, f"{db}.sessions_staging")
    S.insert_select(C.semi_join_known_keys(spark.table(f"{db}.sessions_staging"), S.read_users(spark, base + "/seed"),
                                           "user_id", "id"), f"{db}.sessions")
    return spark.table(f"{db}.sessions")
