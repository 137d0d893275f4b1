"""Base spans equal those of the plain patterns; the labelers add likely ones.

All personal data here is made up for the test.
"""

from __future__ import annotations

import random
import re

from featuresynth.llm.personal_data import KINDS, personal_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CARD, MISTYPED = "4111 1111 1111 1111", "4111111111111112"


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def passes(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
            "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]


def plain_spans(text):
    return sorted((m.start(), i, m.end()) for i, kind in enumerate(KINDS)
                  for m in re.finditer(PLAIN[kind], text) if passes(kind, m[0]))


def found(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, start string")
    rows = {r.id: r.found for r in personal_spans(docs).collect()}
    assert len(rows) == len(texts)
    return [rows[i] for i in range(len(texts))]


TEXTS = [
    None, "", "plain words", "é🙂 mail a.b@c.de_f@g.h.i now", f"card {CARD}, +1 (900) 555-2077",
    "1.2.3.4.5.6.7.8 and 300.1.1.1 and 0001.02.3.255", "x@y z@ @q.r a@b.c@d.e", "9" * 50_000,
    "1 2-3 4" * 5_000, "a" * 50_000, "a@b" + ".c" * 20_000, "+1" + " " * 20_000 + "+" * 500,
    "12 - 34 1234567890123 4", "+49 (0) 30.123-4567-", "a@b.co " * 2_000,
]


def test_base_spans_equal_the_plain_patterns(spark):
    draw = random.Random(9)
    bits = ["1", "23", "4111111111111111", ".", " ", "-", "+", "(", ")", "a@b.c", "@", "x", "é", "\n", "255", "_"]
    texts = TEXTS + ["".join(draw.choices(bits, k=draw.randrange(5, 60))) for _ in range(400)]
    for text, spans in zip(texts, found(spark, texts)):
        got = [(s.start, s.order - 1, s.end) for s in spans if s.base]
        assert got == plain_spans(text or ""), text[:200]


def test_labelers_add_a_mistyped_card(spark):
    texts = [f"please charge my card {MISTYPED} today"] * 20 + [f"paid by card {CARD} there"] * 20
    spans = found(spark, texts)
    assert all([s.kind for s in own] == ["card"] for own in spans)
    assert [s.base for own in spans for s in own] == [False] * 20 + [True] * 20


def test_empty_table(spark):
    assert found(spark, []) == []
