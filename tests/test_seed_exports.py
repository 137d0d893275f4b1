"""Seed load commits, exports and CSV round trips."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from featuresynth.operators import constraints as C
from featuresynth.operators import features as FE
from featuresynth.plans import seed as S
from featuresynth.plans.export import export_features
from featuresynth.sources.csv import read_csv, read_csv_text, write_csv
from featuresynth.sources.publish import publish_replacing, run_key, sanitize_run_id
from featuresynth.tables import read_table

RUN_ID = "manual__2021-09-13T06:12:00.105099+00:00"


def test_seed_commits_and_failed_check_keeps_old_tables(spark, tables_dir, tmp_path):
    users = read_table(spark, tables_dir, "users")
    sessions = read_table(spark, tables_dir, "sessions")
    base = str(tmp_path / "seed")
    first = S.seed_tables(spark, users, sessions, base)
    kept = C.kept_sessions(sessions, C.accepted_users(users))
    assert S.read_sessions(spark, base).exceptAll(kept).count() == 0
    assert kept.exceptAll(S.read_sessions(spark, base)).count() == 0
    with pytest.raises(S.SeedCheckFailed):
        S.seed_tables(spark, users, sessions, base, max_rejected_users_share=0.0)
    assert S.current_version(spark, base).version == first.version
    stopped = S.SeedRun(spark, users, sessions, base)
    stopped.write_users()
    assert S.current_version(spark, base).version == first.version


def test_quarantine_and_kept_hold_every_known_line(spark, tables_dir, tmp_path):
    users = read_table(spark, tables_dir, "users")
    sessions = read_table(spark, tables_dir, "sessions")
    base = str(tmp_path / "seed")
    S.seed_tables(spark, users, sessions, base)
    known = C.semi_join_known_keys(sessions, C.accepted_users(users), "user_id", "id").count()
    assert (S.read_sessions(spark, base).count()
            + S.read_sessions_quarantine(spark, base).count()) == known
    assert S.read_users_quarantine(spark, base).count() == C.users_quarantine(users).count()


def test_export_refuses_existing_key_and_ordered_rerun_is_stable(spark, tables_dir, tmp_path):
    features = FE.user_session_features(read_table(spark, tables_dir, "sessions"),
                                        read_table(spark, tables_dir, "users"))
    base = str(tmp_path / "bucket")
    out = export_features(spark, features, base, RUN_ID, limit=10)
    assert out.count() == 10
    assert out.exceptAll(features).count() == 0
    with pytest.raises(Exception):
        export_features(spark, features, base, RUN_ID, limit=10)
    other = str(tmp_path / "bucket2")
    first = export_features(spark, features, other, RUN_ID, limit=5, ordered=True)
    key = f"{other}/{run_key(RUN_ID, '_booking_features.csv')}"
    files = sorted(f for f in os.listdir(key) if f.endswith(".csv"))
    before = b"".join(open(os.path.join(key, f), "rb").read() for f in files)
    second = export_features(spark, features, other, RUN_ID, limit=5, ordered=True)
    after = b"".join(open(os.path.join(key, f), "rb").read() for f in sorted(
        f for f in os.listdir(key) if f.endswith(".csv")))
    assert before == after
    assert [r.user_id for r in first.collect()] == sorted(r.user_id for r in second.collect())


def test_replacing_publish_swaps_in_complete_data(spark, tmp_path):
    base = str(tmp_path / "bucket")
    df1 = spark.createDataFrame([("a",)], "v string")
    df2 = spark.createDataFrame([("b",), ("c",)], "v string")
    publish_replacing(spark, df1, base, "k.csv")
    publish_replacing(spark, df2, base, "k.csv")
    assert sorted(r.v for r in read_csv_text(spark, f"{base}/k.csv").collect()) == ["b", "c"]


def test_run_key_sanitizing():
    assert sanitize_run_id(RUN_ID) == "manual__2021-09-13T06_12_00.105099_00_00"


def test_csv_round_trip_keeps_text(spark, tmp_path):
    # Made-up values for the test: spaces, commas, quotes, line ends, Unicode, NULL and empty.
    rows = [(1, None, "  lead and trail  "), (2, "", 'he said "hi", twice'), (3, "x\ny", "ünï,code"),
            (9007199254740993, "NULL", "")]
    df = spark.createDataFrame(rows, "id long, a string, b string")
    path = str(tmp_path / "t.csv")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_people_round_trip(spark, tables_dir, tmp_path):
    people = read_table(spark, tables_dir, "people")
    path = str(tmp_path / "people.csv")
    write_csv(people, path)
    back = read_csv(spark, path, people.schema)
    assert back.exceptAll(people).count() == 0 and people.exceptAll(back).count() == 0


def test_seed_from_csv_files_and_redact_csv(spark, tables_dir, tmp_path):
    from featuresynth.plans import redact as RP

    users = read_table(spark, tables_dir, "users")
    sessions = read_table(spark, tables_dir, "sessions")
    write_csv(users, str(tmp_path / "users.csv"))
    write_csv(sessions, str(tmp_path / "sessions.csv"))
    base = str(tmp_path / "seed")
    S.seed_from_files(spark, str(tmp_path / "users.csv"), str(tmp_path / "sessions.csv"), base)
    kept = C.kept_sessions(sessions, C.accepted_users(users))
    assert S.read_sessions(spark, base).exceptAll(kept).count() == 0
    people = read_table(spark, tables_dir, "people")
    write_csv(people, str(tmp_path / "people.csv"))
    out = RP.redact_csv(spark, str(tmp_path / "people.csv"), read_table(spark, tables_dir, "pii_rules"),
                        str(tmp_path / "project"), str(tmp_path / "people_redacted.csv"))
    assert out.count() == people.count()
    assert out.filter(F.col("email").isNotNull() & (F.col("email") != "[EMAIL]")).count() == 0


def test_lost_sessions_lines_stop_the_load(spark, tables_dir, tmp_path):
    users, sessions = (read_table(spark, tables_dir, name) for name in ("users", "sessions"))
    base = str(tmp_path / "seed")
    first = S.seed_tables(spark, users, sessions, base)
    run = S.SeedRun(spark, users, sessions, base)
    run.write_users()
    run.sessions_text = sessions.limit(10)
    run.write_sessions()
    run.sessions_text = sessions
    with pytest.raises(S.SeedCheckFailed):
        run.commit(run.check())
    assert S.current_version(spark, base).version == first.version


def test_sessions_are_written_with_a_file_open_for_each_status(spark, tables_dir, tmp_path, monkeypatch):
    """Otherwise every task sorts its lines by status, in memory that grows with the table."""
    users, sessions = (read_table(spark, tables_dir, name) for name in ("users", "sessions"))
    writer, open_files = type(users.write), {}
    write = writer.parquet

    def recorded(self, path, *args, **kwargs):
        open_files[path] = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        write(self, path, *args, **kwargs)

    monkeypatch.setattr(writer, "parquet", recorded)
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    version = S.seed_tables(spark, users, sessions, str(tmp_path / "seed"))
    assert int(open_files[version.sessions_all]) >= 3
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
