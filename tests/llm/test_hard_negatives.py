"""Hard negatives against a search that compares every anchor with every row."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from featuresynth.llm import hard_negatives as hn


def plain_negatives(rows, anchors, scale, n_positives, n_negatives):
    whole = [(i, label, [math.floor(scale * x) for x in v]) for i, label, v in rows]
    found = []
    for anchor, own, a in sorted({(i, label, tuple(v)) for i, label, v in whole if i in anchors}):
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, label) for i, label, v in whole)
        positives = [(i, -s) for s, i, label in scored if label == own and i != anchor][:n_positives]
        for positive, score in positives:
            fit = [(i, -s) for s, i, label in scored
                   if label != own and 30 * score <= -100 * s <= 90 * score][:n_negatives]
            found += [(anchor, positive, r, i, score, s) for r, (i, s) in enumerate(fit, 1)]
    return sorted(found)


@pytest.mark.parametrize("size", [1.0, 1e6])
def test_equals_the_plain_search(spark, monkeypatch, size):
    monkeypatch.setattr(hn, "ANCHOR_BLOCK", 8)
    rng = random.Random(5)
    middles = [[rng.gauss(0, 0.3) for _ in range(10)] for _ in range(4)]
    rows = [(i, rng.randint(0, 3), [size * (m + rng.gauss(0, 0.2)) for m in rng.choice(middles)])
            for i in range(400)]
    rows += [(400 + i, i % 3, rows[1][2]) for i in range(60)] + [(0, *rows[0][1:])] * 2
    df = spark.createDataFrame(rows, "id long, label int, vector array<double>").repartition(3)
    found = hn.hard_negatives(df, F.col("id") % 20 == 0, n_positives=3, n_negatives=4, scale=16)
    anchors = {i for i, _, _ in rows if i % 20 == 0}
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, anchors, 16, 3, 4)


def test_bit_planes_hold_the_numbers_and_lookups_the_products():
    rng = np.random.default_rng(1)
    rows, anchors = rng.integers(-500, 500, (50, 16)), rng.integers(-500, 500, (7, 16))
    planes = hn.bit_planes(rows, 10)
    assert (hn.components_of(planes) == rows).all()
    assert (hn.scores(planes, hn.subset_sums(anchors)) == rows @ anchors.T).all()


def test_unusable_rows_take_no_part(spark):
    rows = [(0, 1, [1.0, 0.0]), (1, 1, [1.0]), (2, 2, [0.5, 9.0]), (3, 2, [float("nan"), 1.0]), (4, 2, None),
            (5, None, [0.5, 0.0]), (None, 2, [0.5, 0.0]), (6, 2, [0.5, None]), (7, 2, [])]
    df = spark.createDataFrame(rows, "score long, rank int, id array<double>")
    found = hn.hard_negatives(df, F.col("id") == 0, "score", "rank", "id").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 65536, 32768)]
    assert hn.hard_negatives(df, F.col("id") == 99, "score", "rank", "id").count() == 0
    assert hn.hard_negatives(df.filter("score > 99"), F.lit(True), "score", "rank", "id").count() == 0
