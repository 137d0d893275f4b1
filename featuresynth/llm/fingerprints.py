"""Document fingerprints from statistically improbable byte windows.

A text is represented by those of its byte windows that are the rarest of their neighbourhood.
Rarity is a window's cross-entropy under the corpus's byte statistics: the bits it takes to
predict each byte from the one before. Because the choice depends on nearby bytes only, an edit
changes only the features around it. The features fill a chain of Bloom filters, and two
fingerprints are compared by the bits they share beyond chance.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuresynth.llm.words import RangeHash, byte_codes, text_chunks

WINDOW = 16            # bytes of a feature; neighbourhoods reach WINDOW - 1 bytes either way
FILTER_BITS = 2048     # of one Bloom filter
FILTER_FEATURES = 160  # features that one filter takes before the next one is chained
BITS_PER_FEATURE = 5


def byte_surprise(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Thousandths of bits needed for each byte after each other byte, over all texts.

    The result is always 65,536 numbers, entry 256 * a + b for b after a. Whole numbers make a
    window's sum the same wherever it stands.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for _, data, offsets in text_chunks(batch.column(0)):
                pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
                total += np.bincount(np.delete(pairs, offsets[1:-1][offsets[1:-1] < len(data)] - 1)
                                     if len(data) else pairs, minlength=1 << 16)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"pair": seen.astype(np.int64), "n": total[seen]})

    rows = (docs.select(text_col).mapInArrow(count, "pair long, n long")
            .groupBy("pair").agg(F.sum("n").alias("n")).collect())
    counts = np.ones((256, 256))
    for row in rows:
        counts[row.pair >> 8, row.pair & 255] += row.n
    return np.rint(-1000 * np.log2(counts / counts.sum(1, keepdims=True))).astype(np.int64).ravel()


def _widest(values: np.ndarray, reach: int) -> np.ndarray:
    """The maximum of each value's neighbourhood of ``reach`` places either way."""
    span = 2 * reach + 1
    padded = np.full(len(values) + 2 * reach, -1, values.dtype)
    padded[reach:reach + len(values)] = values
    step = 1
    while 2 * step <= span:
        padded = np.maximum(padded[:-step], padded[step:])
        step *= 2
    return np.maximum(padded[:len(values)], padded[span - step:span - step + len(values)])


def rare_features(data: np.ndarray, offsets: np.ndarray,
                  surprise: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the selected windows, in text order, and the document of each.

    A document shorter than a window is one feature as a whole; an empty one has none.
    """
    sizes = np.diff(offsets)
    hashes, owners = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    ranges = RangeHash(data, byte_codes(fold_case=False))
    if len(data) >= WINDOW:
        bits = np.zeros(len(data) + 1, np.int64)
        np.cumsum(surprise[data[:-1].astype(np.uint16) << 8 | data[1:]], out=bits[2:])
        starts = np.arange(len(data) - WINDOW + 1)
        every = ranges(starts, starts + WINDOW)
        # Ties in rarity are broken by the window's hash.
        rank = (bits[WINDOW:] - bits[1:len(starts) + 1]) << 24 | (every >> np.uint64(40)).astype(np.int64)
        docs = np.repeat(np.arange(len(sizes)), sizes)[:len(starts)]
        rank[starts + WINDOW > offsets[1:][docs]] = -1
        chosen = np.flatnonzero((rank == _widest(rank, WINDOW - 1)) & (rank >= 0))
        hashes, owners = every[chosen], docs[chosen]
    short = np.flatnonzero((sizes > 0) & (sizes < WINDOW))
    return (np.concatenate([hashes, ranges(offsets[short], offsets[short + 1])]),
            np.concatenate([owners, short]))


def bloom_chain(features: np.ndarray) -> bytes:
    """Fill Bloom filters with the distinct features in order of first occurrence."""
    _, first = np.unique(features, return_index=True)
    distinct = features[np.sort(first)]
    filters = np.zeros((-(-len(distinct) // FILTER_FEATURES), FILTER_BITS), np.uint8)
    place = np.arange(len(distinct)) // FILTER_FEATURES
    for i in range(BITS_PER_FEATURE):
        filters[place, (distinct >> np.uint64(11 * i)).astype(np.int64) % FILTER_BITS] = 1
    return np.packbits(filters, axis=1).tobytes()


def fingerprint_texts(texts: pa.Array, surprise: np.ndarray) -> list[str]:
    """The fingerprint of each text: its filter chain in base 64, empty for NULL or no text."""
    out = [""] * len(texts)
    for first, data, offsets in text_chunks(texts):
        hashes, owners = rare_features(data, offsets, surprise)
        order = np.argsort(owners, kind="stable")
        bounds = np.searchsorted(owners[order], np.arange(len(offsets)))
        for d in np.flatnonzero(np.diff(bounds)):
            own = hashes[order[bounds[d]:bounds[d + 1]]]
            out[first + d] = base64.b64encode(bloom_chain(own)).decode()
    return out


def likeness_of(a: str | None, b: str | None) -> float:
    """From 0 to 1: the bits two fingerprints share beyond chance, relative to the most possible.

    Each filter of the shorter chain is set against the best fitting one of the other, and the
    results are averaged by the bits the filters hold. Equal fingerprints give 1, also two empty
    ones; an empty and a non-empty one give 0.
    """
    a, b = a or "", b or ""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    one, other = sorted((np.unpackbits(np.frombuffer(base64.b64decode(x), np.uint8)
                                       .reshape(-1, FILTER_BITS // 8), axis=1).astype(np.float32)
                         for x in (a, b)), key=len)
    m, n = one.sum(1)[:, None], other.sum(1)[None, :]
    chance = m * n / FILTER_BITS
    most = np.minimum(m, n)
    fit = np.clip((one @ other.T - chance) / np.maximum(most - chance, 1e-6), 0, 1).max(1)
    return float((fit * m[:, 0]).sum() / m.sum())


def fingerprint(text: Column, surprise: np.ndarray) -> Column:
    """Column of fingerprints; equal texts have equal ones."""
    def run(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprint_texts(texts, surprise), pa.string())

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "string")(text)


def likeness(a: Column, b: Column) -> Column:
    """Column of likenesses of two fingerprint columns."""
    def run(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([likeness_of(x.as_py(), y.as_py()) for x, y in zip(left, right)], pa.float64())

    run.__annotations__ = {"left": pa.Array, "right": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "double")(a, b)
