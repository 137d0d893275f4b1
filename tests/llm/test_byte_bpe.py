"""Encoding equals the reference tokenizer library on every text, and decoding inverts it."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from featuresynth.llm import byte_bpe

TEXTS = [None, "", " ", "\n\n  \n", "That it's 12345 things.", "Füße, ça va? 漢字かな 🙂🙂 \u0000▁<unk>",
         "a\r\nb c‍", "same row", "same row", "x" * 30_000, "ab" * 20_000 + " end",
         "   leading and trailing   "]


@pytest.fixture(scope="module")
def encoding():
    ranks = {t: i for i, t in enumerate(byte_bpe.read_ranks(byte_bpe.default_rank_path()))}
    return tiktoken.Encoding("test", pat_str=byte_bpe.PRETOKEN_PATTERN, mergeable_ranks=ranks,
                             special_tokens={})


def coded(spark, texts):
    bpe = byte_bpe.ByteBpe(spark)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ids = rows.select("doc_id", "text", bpe.encode(F.col("text")).alias("ids"))
    return ids.select("*", bpe.decode(F.col("ids")).alias("decoded"))


def test_equals_tiktoken_and_round_trips(spark, encoding):
    draw = random.Random(5)
    letters = "abcdefgh ABC éß漢🙂.,!0123456789\n\t'"
    noise = ["".join(draw.choices(letters, k=draw.randrange(1, 400))) for _ in range(200)]
    rows = coded(spark, TEXTS + noise).collect()
    assert len(rows) == len(TEXTS) + len(noise)
    for row in rows:
        assert row.ids == encoding.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_large_batches_are_encoded_in_slices(encoding):
    encoder = byte_bpe.Encoder(byte_bpe.serialize_model(byte_bpe.read_ranks(byte_bpe.default_rank_path())))
    texts = [f"text number {i}" if i % 7 else None for i in range(2_500)]
    parts = list(byte_bpe.encoded_slices(encoder, iter([pa.array(texts), pa.array([], pa.string())])))
    assert [len(p) for p in parts] == [1_000, 1_000, 500]
    assert [ids for p in parts for ids in p.to_pylist()] == [encoding.encode_ordinary(t or "") for t in texts]


def test_empty_table(spark):
    assert coded(spark, []).count() == 0


def test_a_gap_in_the_ranks_is_an_error(tmp_path):
    (tmp_path / "bad").write_text("YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError):
        byte_bpe.read_ranks(str(tmp_path / "bad"))
