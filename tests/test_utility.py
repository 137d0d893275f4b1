"""The predictor of synthetic training utility and the exact quality of a score."""

from __future__ import annotations

import random

from featuresynth.operators import utility as U


def test_rank_quality_equals_all_pairs(spark):
    rng = random.Random(1)
    rows = [(rng.randint(0, 9) / 10, rng.random() < 0.4) for _ in range(300)]
    yes, no = [s for s, y in rows if y], [s for s, y in rows if not y]
    wanted = sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))
    df = spark.createDataFrame(rows, "score double, y boolean")
    assert abs(U.rank_quality(df, "score", "y") - wanted) < 1e-12
    assert U.rank_quality(df.filter("y"), "score", "y") is None


def test_predictor_learns_and_scores_missing_and_unseen_values(spark):
    rng = random.Random(2)
    rows = [(n, rng.choice(["a", "b", None]), n > 50) for n in (rng.randint(0, 100) for _ in range(500))]
    df = spark.createDataFrame(rows, "n int, kind string, y boolean")
    model = U.train_predictor(df, "y", ["n", "kind"])
    new = spark.createDataFrame([(5, "a"), (95, "never seen"), (None, None)], "n int, kind string")
    low, high, unknown = [r.p for r in U.predicted(model, new, ["n", "kind"], "p").collect()]
    assert low < 0.2 < 0.8 < high and 0 <= unknown <= 1
    assert U.rank_quality(U.predicted(model, df, ["n", "kind"], "p"), "p", "y") > 0.98
