"""Fixed formats are found as plain patterns find them; other secrets by their novelty.

All credentials here are made up for the test.
"""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from featuresynth.llm.secrets import Novelty, find_secrets, secret_spans

ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def fixed_spans(text):
    spans = [(m.start(), 0, m.end()) for m in re.finditer(ASSIGN, text, re.I | re.A) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(spans)


TEXTS = [
    None, "", "nothing to see", "PassWord = 'hunter2-long'", "secret:token:abcdefgh", "toKen=abc",
    "é🙂 token = \"" + digest("a")[:40] + "\" and after", "AKIA" + "Q7" * 8, "AKIA123 AKIA" + "A" * 40,
    digest("b") + digest("c"), "api_key=api_key=abcdef", "apikey ' = x", "a" * 100_000,
    "token=abcdef " * 3_000, "K" + "password: Kelvin",
]


def test_fixed_formats(spark):
    draw = random.Random(4)
    bits = ["token", "=", ":", " ", "'", "secret", "abcdef", "AKIA", "0123456789abcdef", "XY", "é", "\n", "."]
    texts = TEXTS + ["".join(draw.choices(bits, k=60)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    order = {"assign": 0, "access": 1, "hex": 2}
    for row in docs.select("text", secret_spans(F.col("text")).alias("found")).collect():
        got = [(s.start, order[s.kind], s.end) for s in row.found if s.kind in order]
        assert got == fixed_spans(row.text or "")


def test_novel_strings_need_a_sensitive_context():
    key = "Zk3vQ9xT7pLw2RbN8sYd5HcM"
    found = find_secrets(f"private credential {key} here", Novelty())
    assert [(s["kind"], s["start"], s["end"]) for s in found] == [("novel", 19, 19 + len(key))]
    assert find_secrets(f"the part number {key} here", Novelty()) == []
    assert find_secrets("credential client_session_identifier_0123456789 x", Novelty()) == []


def test_copies_nearby_are_no_news():
    key = "Zk3vQ9xT7pLw2RbN8sYd5HcM"
    assert find_secrets(f"bearer {key} bearer {key}", Novelty()) == []
