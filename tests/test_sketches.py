"""Sketch estimates stay within their stated error of exact brute-force answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from featuresynth.jobs import sketches
from featuresynth.operators import constraints as C
from featuresynth.operators import features as FE
from featuresynth.operators import sketches as SK
from featuresynth.tables import read_table


def _kept(spark, d):
    return C.kept_sessions(read_table(spark, d, "sessions"),
                           C.accepted_users(read_table(spark, d, "users")))


def test_distinct_users_per_action_type(spark, mid_tables_dir):
    exact = {r[0]: r[1] for r in _kept(spark, mid_tables_dir).filter("action_type is not null")
             .groupBy("action_type").agg(F.count_distinct("user_id")).collect()}
    got = {r[0]: r[1] for r in
           sketches.approx_distinct_users_per_action_type(spark, mid_tables_dir).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


def test_unique_actions_per_user(spark, mid_tables_dir):
    exact = {r[0]: r[1] for r in _kept(spark, mid_tables_dir).groupBy("user_id")
             .agg(F.count_distinct("action_type")).collect()}
    got = {r[0]: r[1] for r in
           sketches.approx_unique_actions_per_user(spark, mid_tables_dir).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        tolerance = 1 if v < 20 else 0.05 * v
        assert abs(got[k] - v) <= tolerance and (v != 0 or got[k] == 0), (k, got[k], v)


def _rank_ok(sorted_values, value, q, slack_share=0.01):
    n = len(sorted_values)
    target = math.ceil(q * n)
    slack = max(1, slack_share * n)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(r - target) <= slack for r in ranks)


def test_secs_quantiles_by_rank(spark, mid_tables_dir):
    kept = _kept(spark, mid_tables_dir).filter("action_type is not null and secs_elapsed is not null")
    groups = {r[0]: sorted(float(x) for x in r[1]) for r in
              kept.groupBy("action_type").agg(F.collect_list("secs_elapsed")).collect()}
    rows = sketches.approx_secs_quantiles(spark, mid_tables_dir).collect()
    assert {r.action_type for r in rows} == set(groups)
    for r in rows:
        values = groups[r.action_type]
        assert r.n_values == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, v, q), (r.action_type, q, v)


def test_top_actions(spark, mid_tables_dir):
    kept = _kept(spark, mid_tables_dir)
    n = kept.count()
    exact = {r[0]: r[1] for r in kept.filter("action is not null").groupBy("action").count().collect()}
    got = {r[0]: r[1] for r in sketches.approx_top_actions(spark, mid_tables_dir).collect()}
    assert len(got) <= 20
    twentieth = sorted(exact.values(), reverse=True)[19]
    for action, count in exact.items():
        if count > twentieth + 0.001 * n:
            assert action in got
    for action, estimate in got.items():
        assert exact[action] >= twentieth - 0.001 * n
        assert abs(estimate - exact[action]) <= 0.001 * n


def test_feature_bins_by_rank(spark, mid_tables_dir):
    features = FE.user_session_features(read_table(spark, mid_tables_dir, "sessions"),
                                        read_table(spark, mid_tables_dir, "users")).cache()
    rows = sketches.approx_feature_bins(spark, mid_tables_dir).collect()
    for column in sketches.FEATURE_NUMBERS:
        values = sorted(float(r[0]) for r in features.select(column).dropna().collect())
        mine = {r.k: r.edge for r in rows if r.column_name == column}
        if not values:
            assert not mine
            continue
        assert sorted(mine) == list(range(1, 16))
        for k, edge in mine.items():
            assert _rank_ok(values, edge, k / 16), (column, k, edge)


def test_sketches_of_keys_grow_with_their_values(spark, capsys):
    rows = [("few", str(i % 15)) for i in range(60)] + [("many", str(i)) for i in range(5000)] + [("none", None)]
    found = SK.approx_distinct_per_key(spark.createDataFrame(rows, "k string, v string"), "k", "v", "n")
    got = dict(map(tuple, found.collect()))
    assert abs(got["few"] - 15) < 0.5 and abs(got["many"] - 5000) < 250 and got["none"] == 0
    found.explain()
    # Registers of a fixed number would be columns MS[0], MS[1] and so on of every key.
    assert "MS[" not in capsys.readouterr().out
