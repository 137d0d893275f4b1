"""The mix keeps its promises about targets, blocks and repeats."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from featuresynth.llm.mixing import apportion, mix_documents, mix_plan

SCHEMA = "doc_id long, text string, source string, size string, target string"


def documents(spark, partitions=3):
    draw = random.Random(3)
    rows = []
    for i in range(400):
        source = draw.choice(["a", "a", "a", "a", "b", "B", "é", None])
        rows.append((i, "w " * draw.randrange(0, 300), source, "clash", None))
    rows += [(900, None, "a", None, None), (901, "", None, None, None), (902, " \n", "empty", None, None)]
    rows += [(903, "same row here", "b", None, None)] * 4
    rows.append((904, "word " * 20_000, "B", None, None))
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions)


def water_level(sizes, weights, share, repeats):
    """Targets by sharing the excess again until none is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free, left = {}, set(order), share * sum(sizes.values())
    while free:
        unit = left / sum(weight[s] for s in free)
        over = {s for s in free if unit * weight[s] >= repeats * sizes[s]}
        if not over:
            return target | {s: unit * weight[s] for s in free}
        for s in over:
            target[s] = repeats * sizes[s]
            left -= target[s]
        free -= over
    return target


def test_targets_blocks_and_limits(spark):
    plan = mix_plan(documents(spark), shard_words=5_000)
    text = {r.doc_id: (r.source, len((r.text or "").split())) for r in documents(spark).collect()}
    rows = plan.collect()
    assert len(rows) == documents(spark).count()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        source, size = text[r.id]
        assert r.size == size and 0 <= r.taken <= 2 * size
        sizes[source] += size
        taken[source] += r.taken
        target[source] = r.target
    wanted = water_level(sizes, (3, 1, 2), 1.5, 2)
    for source in sizes:
        assert abs(target[source] - wanted[source]) < 1e-3
        assert abs(taken[source] - wanted[source]) <= 128 * 2


def test_same_plan_in_any_partitioning(spark):
    first, second = (mix_plan(documents(spark, n), shard_words=5_000).select("id", "taken").collect()
                     for n in (2, 7))
    assert sorted(first) == sorted(second)
    other = mix_plan(documents(spark), shard_words=5_000, seed=99).select("id", "taken").collect()
    assert sorted(other) != sorted(first)


def test_quotas_follow_the_highest_quotients(spark):
    draw = random.Random(8)
    groups = {g: [draw.randrange(0, 2_000) for _ in range(draw.randrange(1, 30))] for g in range(12)}
    seats = {g: draw.randrange(0, 90) for g in groups}
    cells = spark.createDataFrame([(g, i, v, seats[g]) for g, votes in groups.items()
                                   for i, v in enumerate(votes)], "g int, i int, v long, n long")
    got = defaultdict(dict)
    for r in apportion(cells, [F.col("g")], "v", F.col("n"), [F.col("i")]).collect():
        got[r.g][r.i] = r.quota
    for g, votes in groups.items():
        ranked = sorted(((-v / (2 * k + 1), i, k) for i, v in enumerate(votes) for k in range(90)))
        want = defaultdict(int)
        for _, i, _ in ranked[:seats[g]]:
            want[i] += 1
        assert got[g] == {i: want[i] for i in range(len(votes))}


def test_mixed_documents_repeat_whole_rows(spark):
    docs = documents(spark)
    mixed = mix_documents(docs, shard_words=5_000)
    assert mixed.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert max(n for i, n in counts.items() if i != 903) <= 2 and 900 not in counts


def test_empty_table(spark):
    assert mix_plan(documents(spark).limit(0)).count() == 0
