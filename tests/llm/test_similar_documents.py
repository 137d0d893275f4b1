"""Components equal those of a comparison of all pairs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from featuresynth.llm.components import connected_components
from featuresynth.llm.similar_documents import keep_one_of_each, similar_components

SPACE = " \t\n\x0b\x0c\r"


def texts():
    """Made-up documents: copies, chains of edits, shared passages, short and odd ones."""
    draw = random.Random(6)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = draw.choices(vocabulary, k=30)
    out = [None, "", " \n ", "One two", "one  TWO", "one two three", "É a", "é a", "a b c d e", "A B c d e"]
    for _ in range(12):
        words = draw.choices(vocabulary, k=draw.randrange(20, 120))
        if draw.random() < 0.6:
            words[5:5] = passage
        for _ in range(draw.randrange(1, 9)):
            out.append(" ".join(words))
            words = list(words)
            for _ in range(draw.randrange(0, 3)):
                words[draw.randrange(len(words))] = draw.choice(vocabulary)
    base = draw.choices(vocabulary, k=80)
    for _ in range(60):
        copy = list(base)
        copy[draw.randrange(80)] = "changed"
        copy[draw.randrange(80)] = draw.choice(vocabulary)
        out.append(" ".join(copy))
    return out


def shingle_set(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    for c in SPACE[1:]:
        lower = lower.replace(c, " ")
    words = [w for w in lower.split(" ") if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {i: shingle_set(t) for i, t in rows}
    label = {i: i for i in sets}
    for _ in sets:
        before = dict(label)
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if a < b and sets[a] and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                    label[a] = label[b] = min(label[a], label[b])
        if label == before:
            break
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_equals_all_pairs(spark):
    rows = list(enumerate(texts(), start=-3))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n", F.lit("clash"))
    got = {r.id: (r.n_shingles, r.component_id) for r in similar_components(docs).collect()}
    want = brute_force(rows)
    assert got == want
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, c in want.values()})


def test_links_inside_groups_of_equal_prefixes(spark):
    """Of three texts, two differ in the last word only; the third differs in the first word."""
    rows = []
    for i in range(3000):
        middle = " ".join(f"m{i}.{k}" for k in range(10))
        rows += [(3 * i, f"other {middle} end"), (3 * i + 1, f"one {middle} x"), (3 * i + 2, f"one {middle} y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.id: r.component_id for r in similar_components(docs).collect()}
    assert got == {n: n - (n % 3 == 2) for n, _ in rows}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100 + i, 100) for i in range(1, 30)] + [(7, 7)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert similar_components(docs).count() == 0


def test_rows_without_an_id_stay_and_copies_go(spark):
    text = "one two three four five six seven eight"
    docs = spark.createDataFrame([(2, text, "a"), (1, text, "b"), (None, text, "c"), (None, None, "d"), (3, None, "e")],
                                 "doc_id long, text string, component_id string")
    assert sorted(r.component_id for r in keep_one_of_each(docs).collect()) == ["b", "c", "d", "e"]


def test_documents_without_copies_are_not_shuffled(spark, tmp_path):
    rows = [(i, f"text{i} of its own kind number{i} here") for i in range(200)] + [(900, "text1 of its own kind number1 here")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/docs")
    kept = keep_one_of_each(spark.read.parquet(f"{tmp_path}/docs"))
    # A row that has been through a shuffle no longer knows its file.
    files = kept.select("doc_id", F.input_file_name().alias("file")).collect()
    assert sorted(r.doc_id for r in files) == list(range(200)) and all(r.file for r in files)
