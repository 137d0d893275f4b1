"""The seed load: delivered users and sessions lines into typed, keyed tables.

Each run writes a complete new *version* under ``{base}/versions/{version}/`` and only then
appends one commit record to ``{base}/_commits``. Readers always use the newest committed
version, so

- a run stopped at any point leaves nothing visible (its version has no commit record),
- a rerun writes a fresh version and replaces the tables in one step, and
- a run that fails a check never commits, leaving the earlier tables intact, and
- of two runs that started from the same version, only the first to finish commits.

Commits are numbered from 1, one file each, so the number is taken by creating the file.

Layout of one version:

- ``users``: accepted users lines, typed (one row per distinct accepted line);
- ``users_quarantine``: rejected distinct users lines as text with a reason;
- ``sessions/load_status=kept``: kept sessions lines, typed; other ``load_status`` partitions
  hold the lines of known users that could not be typed (``too_long``, ``bad_value``), with their
  seconds text, so both outputs come from one pass over the sessions lines.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import parse_number
from ..operators import constraints as C
from ..operators.typing import typed_columns
from ..session import create_file, list_dir, path_exists, run_dir, setting
from ..sources.csv import read_csv_text
from ..sources.zipcsv import read_zipped_csv
from ..tables import SESSIONS_COLUMNS, SESSIONS_TYPED_SCHEMA, USERS_COLUMNS

KEPT = "kept"


class SeedCheckFailed(RuntimeError):
    """A load check failed; no table was replaced."""


class SeedConflict(RuntimeError):
    """Another load committed while this one ran; no table was replaced."""


@dataclass(frozen=True)
class SeedVersion:
    """Paths of one committed (or in-progress) version of the seeded tables."""

    base: str
    version: str

    @property
    def root(self) -> str:
        return f"{self.base}/versions/{self.version}"

    @property
    def users(self) -> str:
        return f"{self.root}/users"

    @property
    def users_quarantine(self) -> str:
        return f"{self.root}/users_quarantine"

    @property
    def users_classified(self) -> str:
        return f"{self.root}/_users_classified"

    @property
    def sessions_all(self) -> str:
        return f"{self.root}/sessions"

    @property
    def sessions(self) -> str:
        return f"{self.root}/sessions/load_status={KEPT}"


def _new_version() -> str:
    # Sortable by time; the suffix keeps two runs in the same microsecond apart.
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


class SeedRun:
    """One run of the seed load, as separate steps; :func:`seed_tables` runs them all."""

    def __init__(self, spark: SparkSession, users: DataFrame, sessions: DataFrame, base: str,
                 max_rejected_users_share: float | None = None):
        self.spark = spark
        self.users_text = users
        self.sessions_text = sessions
        self.target = SeedVersion(base.rstrip("/"), _new_version())
        self.max_rejected_users_share = max_rejected_users_share
        self.number = _last_number(spark, self.target.base) + 1

    def write_users(self) -> None:
        """Classify the distinct users lines once, then split them into the two users tables."""
        t = self.target
        C.classify_users(self.users_text).write.mode("errorifexists").parquet(t.users_classified)
        classified = self.spark.read.parquet(t.users_classified)
        (classified.filter(F.col("reason").isNull()).select(*typed_columns(USERS_COLUMNS))
         .write.mode("errorifexists").parquet(t.users))
        (classified.filter(F.col("reason").isNotNull())
         .write.mode("errorifexists").parquet(t.users_quarantine))

    def write_sessions(self) -> None:
        """Keep or quarantine every line of an accepted user, in one pass and one write."""
        t = self.target
        accepted = self.spark.read.parquet(t.users)
        known = C.known_sessions(self.sessions_text, accepted)
        is_kept = F.col("reason").isNull()
        lines = known.select(
            "user_id", "action", "action_type", "action_detail", "device_type",
            F.when(is_kept, parse_number("secs_elapsed")).alias("secs_elapsed"),
            F.when(~is_kept, F.col("secs_elapsed")).alias("secs_elapsed_text"),
            F.coalesce(F.col("reason"), F.lit(KEPT)).alias("load_status"))
        # With a file open for each of the three statuses, no task has to sort its lines by status.
        with setting(self.spark, "spark.sql.maxConcurrentOutputFileWriters", "3"):
            lines.write.mode("errorifexists").partitionBy("load_status").parquet(t.sessions_all)

    def check(self) -> dict[str, int]:
        """Check the written version and count its lines.

        Ids must be unique and non-NULL, and every line of an accepted user must be either kept or
        quarantined; a share of rejected users lines can be limited as well.
        """
        t = self.target
        read = self.spark.read.parquet
        counts = {
            "users": read(t.users).count(),
            "users_rejected": read(t.users_quarantine).count(),
            "sessions": read(t.sessions).count() if path_exists(self.spark, t.sessions) else 0,
        }
        counts["sessions_quarantined"] = (
            read(t.sessions_all).filter(F.col("load_status") != KEPT).count())
        if not C.check_primary_key(read(t.users), "id").isEmpty():
            raise SeedCheckFailed("written users ids are not unique and non-NULL")
        delivered = (self.sessions_text.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
                     .join(read(t.users), F.col("user_id") == F.col("id"), "left_semi")
                     .agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])
        written = counts["sessions"] + counts["sessions_quarantined"]
        if written != delivered:
            raise SeedCheckFailed(f"{written} of {delivered} sessions lines of accepted users written")
        if self.max_rejected_users_share is not None:
            total = counts["users"] + counts["users_rejected"]
            if total and counts["users_rejected"] / total > self.max_rejected_users_share:
                raise SeedCheckFailed(
                    f"{counts['users_rejected']} of {total} distinct users lines rejected")
        return counts

    def commit(self, counts: dict[str, int]) -> SeedVersion:
        """Make this version the current one by writing its commit record."""
        record = {"number": self.number, "version": self.target.version,
                  "committed_at": dt.datetime.now(dt.timezone.utc).isoformat(), **counts}
        if not create_file(self.spark, f"{self.target.base}/_commits/{self.number:010d}.json", json.dumps(record)):
            raise SeedConflict(f"version {self.number} of {self.target.base} was committed by another load")
        return self.target

    def run(self) -> SeedVersion:
        self.write_users()
        self.write_sessions()
        return self.commit(self.check())


def seed_tables(spark: SparkSession, users: DataFrame, sessions: DataFrame, base: str,
                max_rejected_users_share: float | None = None) -> SeedVersion:
    """Load delivered users and sessions text into a new committed version under ``base``."""
    return SeedRun(spark, users, sessions, base, max_rejected_users_share).run()


def _last_number(spark: SparkSession, base: str) -> int:
    return max((int(name.split(".")[0]) for name in list_dir(spark, f"{base}/_commits") if name[0].isdigit()),
               default=0)


COMMIT_SCHEMA = ("number long, version string, committed_at timestamp, users long, users_rejected long, "
                 "sessions long, sessions_quarantined long")


def _commits(spark: SparkSession, base: str) -> DataFrame:
    if not _last_number(spark, base):
        return spark.createDataFrame([], COMMIT_SCHEMA)
    return spark.read.schema(COMMIT_SCHEMA).json(f"{base}/_commits")


def current_version(spark: SparkSession, base: str) -> SeedVersion | None:
    """The newest committed version under ``base``, or None before the first commit."""
    base = base.rstrip("/")
    newest = _commits(spark, base).agg(F.max_by("version", "number")).first()[0]
    return SeedVersion(base, newest) if newest else None


def commit_log(spark: SparkSession, base: str) -> DataFrame:
    """Each committed version's tables with their loaded and quarantined lines, for audits.

    Columns ``version`` (from 1), ``table_name``, ``n_rows``, ``n_quarantined``, ``is_current`` and
    ``committed_at``. Stopped and failed loads have no rows.
    """
    base = base.rstrip("/")
    tables = F.array(*[
        F.struct(F.lit(name).alias("table_name"), F.col(name).alias("n_rows"), F.col(rejected).alias("n_quarantined"))
        for name, rejected in (("users", "users_rejected"), ("sessions", "sessions_quarantined"))])
    return (_commits(spark, base)
            .select(F.col("number").alias("version"), "committed_at", F.inline(tables))
            .select("version", "table_name", "n_rows", "n_quarantined",
                    (F.col("version") == _last_number(spark, base)).alias("is_current"), "committed_at"))


def _require(spark: SparkSession, base: str) -> SeedVersion:
    version = current_version(spark, base)
    if version is None:
        raise FileNotFoundError(f"no committed seed load under {base}")
    return version


def read_users(spark: SparkSession, base: str) -> DataFrame:
    """The current typed users table."""
    return spark.read.parquet(_require(spark, base).users)


def read_sessions(spark: SparkSession, base: str) -> DataFrame:
    """The current typed sessions table."""
    version = _require(spark, base)
    if not path_exists(spark, version.sessions):
        return spark.createDataFrame([], SESSIONS_TYPED_SCHEMA)
    return spark.read.parquet(version.sessions).select(
        "user_id", "action", "action_type", "action_detail", "device_type", "secs_elapsed")


def read_users_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """The current quarantine of rejected users lines."""
    return spark.read.parquet(_require(spark, base).users_quarantine)


def read_sessions_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """The current quarantine of sessions lines of known users that could not be typed."""
    return (spark.read.parquet(_require(spark, base).sessions_all)
            .filter(F.col("load_status") != KEPT)
            .select("user_id", "action", "action_type", "action_detail", "device_type",
                    F.col("secs_elapsed_text").alias("secs_elapsed"),
                    F.col("load_status").alias("reason")))


def register_tables(spark: SparkSession, base: str, database: str) -> None:
    """Create ``database`` and its tables if missing and point them at the current version."""
    version = _require(spark, base)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, path in (("users", version.users), ("sessions", version.sessions),
                       ("users_quarantine", version.users_quarantine)):
        table = f"{database}.{name}"
        if spark.catalog.tableExists(table):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            spark.sql(f"REFRESH TABLE {table}")
        else:
            # The sessions files also hold the text of rejected lines, which is no table column.
            columns = (SESSIONS_TYPED_SCHEMA if name == "sessions" else spark.read.parquet(path).schema)
            spec = ", ".join(f"`{c.name}` {c.dataType.simpleString()}" for c in columns)
            spark.sql(f"CREATE TABLE {table} ({spec}) USING parquet LOCATION '{path}'")


# --- staging and append by position ----------------------------------------------------------

def staging_clone(spark: SparkSession, table: str, staging: str, location: str) -> DataFrame:
    """Create the empty table ``staging`` at ``location`` with the columns of ``table``."""
    schema = spark.table(table).schema
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(location)
    spark.sql(f"CREATE TABLE {staging} USING parquet LOCATION '{location}'")
    return spark.table(staging)


def insert_select(df: DataFrame, target: str) -> None:
    """Append the rows of ``df`` to the table ``target``, binding columns by position."""
    df.write.insertInto(target, overwrite=False)


def seed_from_files(spark: SparkSession, users_path: str, sessions_path: str, base: str,
                    max_rejected_users_share: float | None = None) -> SeedVersion:
    """Seed from delivered CSV files: zip archives (``*.zip``) or plain or gzipped CSV.

    All archives are read to their end before any table is written, so a damaged one stops the load
    with the earlier tables in place.
    """
    delivered = run_dir(spark, "delivered")

    def load(path: str, name: str, columns: list[str]) -> DataFrame:
        if path.endswith(".zip"):
            # Parquet takes a small part of the space of a checkpoint's rows.
            read_zipped_csv(spark, path, columns).write.parquet(f"{delivered}/{name}")
            return spark.read.parquet(f"{delivered}/{name}")
        return read_csv_text(spark, path, columns)

    users = load(users_path, "users", [c.name for c in USERS_COLUMNS])
    sessions = load(sessions_path, "sessions", [c.name for c in SESSIONS_COLUMNS])
    return seed_tables(spark, users, sessions, base, max_rejected_users_share)
