"""The learned weights single out planted words, also on texts not seen in training."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from featuresynth.llm import toxicity


def examples(spark, n=1200, seed=1):
    """Made-up word salad in which two words, or one pair of words, mark the label."""
    draw = random.Random(seed)
    plain = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(n):
        words = draw.choices(plain, k=draw.randrange(3, 80))
        label = int(draw.random() < 0.2)
        if label:
            words.insert(draw.randrange(len(words)), draw.choice(["Nasty!", "vile,", "very bad"]))
        rows.append((i, " ".join(words), label))
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


def test_held_out_accuracy(spark):
    weights = toxicity.train(examples(spark))
    assert 1 < len(weights) < 5_000
    fresh = examples(spark, 600, seed=2).withColumn("score", toxicity.score(weights, F.col("text")))
    rows = fresh.collect()
    right = sum((r.score >= 0.3) == r.label for r in rows)
    assert right / len(rows) > 0.97


def test_odd_rows_have_scores(spark):
    weights = toxicity.train(examples(spark))
    texts = [None, "", " .,! ", "vile " * 50_000, "漢字"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    scores = [r[0] for r in rows.select(toxicity.score(weights, F.col("text"))).collect()]
    assert scores[0] == scores[1] == scores[2] and scores[3] > 0.5
    assert all(0 <= s <= 1 for s in scores)


def test_no_labels_give_an_even_score(spark):
    none = examples(spark, 5).withColumn("label", F.lit(None).cast("int"))
    weights = toxicity.train(none)
    rows = examples(spark, 5).select(toxicity.score(weights, F.col("text"))).collect()
    assert {r[0] for r in rows} == {0.5}
