"""Byte-level BPE encoding and decoding with a sentencepiece model built from a rank file.

A rank file lists byte strings and their merge ranks. The model is written directly from it:
every byte string becomes a piece whose characters stand for its bytes, scored by its negative
rank, so that the best-scored merge is always the lowest-ranked one. The text is cut into
pre-tokens first and each is encoded on its own; decoding maps ids back to bytes.
"""

from __future__ import annotations

import base64
import functools
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from featuresynth.llm.words import release_memory

# The split pattern published with the rank files.
PRETOKEN_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                    r"""|\s+(?!\S)|\s+""")

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
CACHED_PRETOKENS = 100_000
CACHED_LENGTH = 64
TEXTS_AT_ONCE = 1_000

# Byte b is written as the character U+0100 + b: always a letter, never white space.
BYTE_TO_CHAR = {b: 0x100 + b for b in range(256)}


def default_rank_path() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def read_ranks(path: str) -> list[bytes]:
    """The vocabulary of a rank file; the position of a byte string is its rank and id."""
    ranks = {}
    with open(path, "rb") as lines:
        for line in lines:
            if line.strip():
                token, rank = line.split()
                ranks[int(rank)] = base64.b64decode(token)
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"{path}: ranks are not 0 to {len(ranks) - 1}")
    return [ranks[i] for i in range(len(ranks))]


def as_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(BYTE_TO_CHAR)


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    out.append(n)
    return bytes(out)


def _message(field: int, body: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(body)) + body


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def serialize_model(vocabulary: list[bytes]) -> bytes:
    """A sentencepiece BPE model (protocol buffer bytes) of the vocabulary.

    Piece i is vocabulary entry i with score -i. One unknown piece, which the format requires,
    follows at the end; it never occurs because every byte is in the vocabulary.
    """
    normal, unknown, bpe = 1, 2, 2
    pieces = [_message(1, as_piece(token).encode()) + b"\x15" + struct.pack("<f", -rank)
              + _number(3, normal) for rank, token in enumerate(vocabulary)]
    pieces.append(_message(1, b"<unk>") + b"\x15" + struct.pack("<f", 0) + _number(3, unknown))
    trainer = _number(3, bpe) + _number(4, len(pieces)) + _number(40, len(vocabulary))
    normalizer = _message(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return b"".join(_message(1, p) for p in pieces) + _message(2, trainer) + _message(3, normalizer)


class Encoder:
    """Encodes texts to ids, remembering short pre-tokens already seen (bounded)."""

    def __init__(self, model: bytes):
        import regex
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_proto=model)
        self._split = regex.compile(PRETOKEN_PATTERN).findall
        size = self._model.get_piece_size() - 1
        self._whole = {self._model.id_to_piece(i): i for i in range(size)}
        self._seen: dict[str, bytes] = {}

    def ids(self, text: str) -> bytes:
        """The ids of a text as consecutive 32-bit integers."""
        tokens = self._split(text)
        new = [t for t in set(tokens) if t not in self._seen]
        if len(self._seen) > CACHED_PRETOKENS:
            self._seen = {}
            new = list(set(tokens))
        pieces = [as_piece(t.encode()) for t in new]
        coded = self._model.encode(pieces, out_type=int, num_threads=1) if pieces else []
        for token, piece, ids in zip(new, pieces, coded):
            # An entry of the vocabulary is one token even where no merges lead to it.
            ids = [self._whole[piece]] if piece in self._whole else ids
            self._seen[token] = np.array(ids, np.int32).tobytes()
        out = b"".join(map(self._seen.__getitem__, tokens))
        for token in new:
            if len(token) > CACHED_LENGTH:
                del self._seen[token]
        return out


def encoded_slices(encoder: Encoder, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The ids of all texts in order, as lists; NULL counts as the empty text.

    Ids take more memory than their texts, so only those of ``TEXTS_AT_ONCE`` texts are held at a time.
    """
    for texts in (b.slice(i, TEXTS_AT_ONCE) for b in batches for i in range(0, len(b), TEXTS_AT_ONCE)):
        coded = [encoder.ids(t) if t else b"" for t in map(pa.StringScalar.as_py, texts)]
        ends = np.cumsum([0, *(len(c) // 4 for c in coded)])
        yield pa.ListArray.from_arrays(
            pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(coded), np.int32)))
        del coded
        release_memory()


@functools.lru_cache(maxsize=2)
def _encoder(model: bytes) -> Encoder:
    return Encoder(model)


@functools.lru_cache(maxsize=2)
def _byte_table(model: bytes) -> list[bytes]:
    """The byte string of each id, from the model's pieces by the inverse byte mapping."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    back = {0x100 + b: b for b in range(256)}
    return [pieces.id_to_piece(i).translate(back).encode("latin-1")
            for i in range(pieces.get_piece_size() - 1)]


class ByteBpe:
    """Column functions that encode texts and decode ids by one rank file.

    The model (about as large as the rank file) is broadcast once to the executors.
    """

    def __init__(self, spark: SparkSession, rank_path: str | None = None):
        vocabulary = read_ranks(rank_path or default_rank_path())
        self._model = spark.sparkContext.broadcast(serialize_model(vocabulary))

    def encode(self, text: Column) -> Column:
        """The ids of a text as an array of integers; NULL and empty texts give an empty array."""
        model = self._model

        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return encoded_slices(_encoder(model.value), batches)

        return F.arrow_udf(_typed(run), "array<int>")(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that an array of ids stands for; NULL gives no bytes."""
        model = self._model

        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            table = _byte_table(model.value)
            for lists in batches:
                counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
                flat = lists.flatten().to_numpy(zero_copy_only=False)
                ends = np.cumsum(counts)
                yield pa.array([b"".join(map(table.__getitem__, flat[end - n:end].tolist()))
                                for n, end in zip(counts, ends)], pa.binary())

        return F.arrow_udf(_typed(run), "binary")(ids)


def _typed(run):
    """Give the function the resolved type hints by which Spark picks the iterator form."""
    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return run
