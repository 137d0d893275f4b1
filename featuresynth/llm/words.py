"""Vectorized word hashing for Arrow text columns.

Tasks that compare documents need a 64-bit hash per word, not the words themselves. The
functions here compute all word hashes of a batch with a handful of numpy passes over its bytes,
so no Python object is made per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\x0b\x0c\r"
CHUNK_BYTES = 1 << 19
SLICE_ROWS = 1_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_power_cache: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd constant and of its inverse, modulo 2**64."""
    if len(_power_cache.get("up", ())) < n:
        size = max(n, CHUNK_BYTES + 1)
        for name, base in (("up", _ODD), ("down", _ODD_INVERSE)):
            row = np.full(size, base, np.uint64)
            row[0] = 1
            _power_cache[name] = np.multiply.accumulate(row)
    return _power_cache["up"][:n], _power_cache["down"][:n]


def byte_codes(fold_case: bool) -> np.ndarray:
    """A random-looking 64-bit code per byte; with ``fold_case`` A-Z share the codes of a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


class RangeHash:
    """Hashes of any byte ranges of one buffer, each in constant time, from running sums."""

    def __init__(self, data: np.ndarray, codes: np.ndarray):
        up, self._down = _powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * up[:len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


@dataclass
class Words:
    """Words of consecutive documents.

    ``hashes[i]`` is the hash of word i, which covers the bytes ``starts[i]`` to ``ends[i]`` of
    the chunk; document d holds words ``bounds[d]`` to ``bounds[d + 1]``; ``first`` is the
    batch position of document 0.
    """

    first: int
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def docs(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def release_memory() -> None:
    """Give freed memory back to the system: Python workers live on between tasks.

    ``malloc_trim`` exists only in the GNU C library; elsewhere the allocator decides.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a text column into (first row, UTF-8 bytes, row offsets) of about CHUNK_BYTES.

    A longer text makes a chunk of its own; NULL counts as the empty text.
    """
    for begin in range(0, len(texts), SLICE_ROWS):
        some = pc.fill_null(texts.slice(begin, SLICE_ROWS).cast(pa.large_string()), "")
        if isinstance(some, pa.ChunkedArray):
            some = some.combine_chunks()
        _, offsets, data = some.buffers()
        bounds = np.frombuffer(offsets, np.int64)[some.offset:some.offset + len(some) + 1]
        raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        row = 0
        while row < len(some):
            stop = int(np.searchsorted(bounds, bounds[row] + CHUNK_BYTES, side="right")) - 1
            stop = min(max(stop, row + 1), len(some))
            yield begin + row, raw[bounds[row]:bounds[stop]], bounds[row:stop + 1] - bounds[row]
            row = stop
    release_memory()


def hashed_words(texts: pa.Array, separators: bytes = WHITESPACE,
                 fold_case: bool = True) -> Iterator[Words]:
    """Hash every word, a maximal run of bytes other than ``separators``, chunk by chunk."""
    gap = np.zeros(256, bool)
    gap[list(separators)] = True
    codes = byte_codes(fold_case)
    for first, data, offsets in text_chunks(texts):
        inside = ~gap[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        heads = offsets[:-1][np.diff(offsets) > 0]
        begins[heads] = inside[heads]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:]
        tails = offsets[1:][np.diff(offsets) > 0] - 1
        closes[tails] = inside[tails]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
        hashes = RangeHash(data, codes)(starts, ends)
        yield Words(first, hashes, starts, ends, np.searchsorted(starts, offsets), data, offsets)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words and the document of each.

    A document with fewer words gives its whole word sequence as one shingle; one without
    words gives none.
    """
    counts, hashes = words.counts, words.hashes
    longest = len(hashes) - size + 1
    runs = np.zeros(max(longest, 0), np.uint64)
    for i in range(size):
        runs = mix(runs + _ODD) + hashes[i:i + len(runs)] if len(runs) else runs
    docs = words.docs
    whole = docs[:len(runs)] == docs[size - 1:size - 1 + len(runs)] if len(runs) else np.zeros(0, bool)
    found, owners = mix(runs[whole]), docs[:len(runs)][whole]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        state = np.zeros(len(short), np.uint64)
        for i in range(size - 1):
            has = counts[short] > i
            at = words.bounds[short[has]] + i
            state[has] = mix(state[has] + _ODD) + hashes[at]
        found = np.concatenate([found, mix(state ^ (counts[short].astype(np.uint64) << np.uint64(56)))])
        owners = np.concatenate([owners, short])
    return found, owners
