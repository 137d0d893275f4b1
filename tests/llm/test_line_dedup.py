"""Common lines are dropped exactly as a plain count over all documents says."""

from __future__ import annotations

from collections import Counter

from featuresynth.llm.line_dedup import LINE_WHITESPACE, LOWER, UPPER, drop_common_lines

TEXTS = [None, "", "Keep me\nShared line \nend", "\tshared LINE\nother", "shared line",
         "shared line\nshared line\nonly here", "É common\né common", "é common", "É common\n",
         "\n\n\n", "x" * 50_000 + "\nShared line", " shared line", "a\r\nShared line\r\n"]


def expected(texts, min_docs, min_chars=1):
    table = str.maketrans(UPPER, LOWER)
    split = [(t or "").split("\n") for t in texts]
    keys = [[line.strip(LINE_WHITESPACE).translate(table) for line in lines] for lines in split]
    seen = Counter(k for own in keys for k in set(own))
    out = []
    for lines, own in zip(split, keys):
        kept = [x for x, k in zip(lines, own) if len(k) < min_chars or seen[k] < min_docs]
        out.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def run(spark, texts, **options):
    rows = [(i, t, "made up", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines string, dropped long")
    found = drop_common_lines(docs, **options).orderBy("row.doc_id").collect()
    assert [r.row.doc_id for r in found] == list(range(len(texts)))
    return [(r.n_lines, r.n_dropped, r.kept_text) for r in found]


def test_matches_a_plain_count(spark):
    for min_docs in (2, 3, 5):
        assert run(spark, TEXTS, min_docs=min_docs) == expected(TEXTS, min_docs)


def test_short_keys_stay(spark):
    assert run(spark, TEXTS, min_docs=2, min_chars=9) == expected(TEXTS, 2, 9)


def test_repeated_rows_count_as_documents(spark):
    docs = spark.createDataFrame([(1, "twice\nx")] * 3 + [(2, "y")], "doc_id long, text string")
    found = drop_common_lines(docs, min_docs=3).collect()
    assert sorted(r.kept_text for r in found) == ["", "", "", "y"]


def test_empty_table(spark):
    assert run(spark, []) == []
