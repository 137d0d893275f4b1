"""Fingerprints keep equal texts equal, edited ones near and others far."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
from pyspark.sql import functions as F

from featuresynth.llm import fingerprints as P
from featuresynth.llm.neighbours import edited_by_next, in_ranges, packed, with_next

LETTERS = "etaoinshrdlu cmfwypvbgkjqxz,. éß漢"


def passage(seed, n=3_000):
    draw = random.Random(seed)
    return "".join(draw.choices(LETTERS, k=n))


def documents(spark):
    """Made-up texts with odd cases: NULL, empty, tiny, repeated and very long ones."""
    base = passage(1)
    texts = {1: base, 2: base, 3: base[:2_000] + "inserted words " + base[2_000:], 4: passage(2),
             5: None, 6: "", 7: "short", 8: "short", 9: passage(3, 200_000), 10: "ab" * 5_000,
             -4: "below zero", 70: passage(4, 40), 71: passage(5, 16), 72: passage(6, 100)}
    return texts, spark.createDataFrame(list(texts.items()), "doc_id long, text string")


def test_likeness(spark):
    _, docs = documents(spark)
    surprise = P.byte_surprise(docs)
    assert surprise.shape == (65_536,)
    prints = dict(docs.select("doc_id", P.fingerprint(F.col("text"), surprise)).collect())
    assert prints[1] == prints[2] and prints[5] == prints[6] == "" and prints[7] == prints[8] != ""
    assert P.likeness_of(prints[1], prints[2]) == P.likeness_of("", None) == 1
    assert P.likeness_of(prints[1], prints[3]) > 0.8
    assert P.likeness_of(prints[1], prints[4]) < 0.15 and P.likeness_of(prints[1], "") == 0
    pairs = docs.alias("a").join(docs.alias("b"), F.expr("a.doc_id = 1 AND b.doc_id = 3"))
    near = pairs.select(P.likeness(P.fingerprint(F.col("a.text"), surprise),
                                   P.fingerprint(F.col("b.text"), surprise))).first()[0]
    assert near == P.likeness_of(prints[1], prints[3])


def test_fingerprint_ignores_the_other_texts_of_a_batch(spark):
    texts, docs = documents(spark)
    surprise = P.byte_surprise(docs)
    together = P.fingerprint_texts(pa.array(list(texts.values())), surprise)
    alone = [P.fingerprint_texts(pa.array([t], pa.string()), surprise)[0] for t in texts.values()]
    assert together == alone


def test_edited_copy_uses_the_next_document(spark):
    texts, docs = documents(spark)
    surprise = P.byte_surprise(docs)
    own = in_ranges(docs.repartition(3), "doc_id", "text").select(
        "doc_id", "at", "tie", "range", "guest", F.char_length("text").alias("n_chars"),
        P.fingerprint(F.col("text"), surprise).alias("fingerprint"), packed(F.col("text")).alias("packed"))
    rows = edited_by_next(with_next(own, ["packed", "fingerprint"]), surprise).collect()
    assert len(rows) == len(texts)
    order = sorted(texts, reverse=True)
    following = dict(zip(order, order[1:] + order[:1]))
    for row in rows:
        text, after = texts[row.doc_id] or "", texts[following[row.doc_id]] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= row.near_next <= 1 and (row.near_edited > 0.3 or len(text) < 60)


def test_empty_table(spark):
    _, docs = documents(spark)
    none = docs.limit(0)
    assert P.byte_surprise(none).shape == (65_536,)
    assert in_ranges(none, "doc_id", "text").count() == 0
