"""Toxicity scores: logistic regression on hashed word n-grams, trained by FTRL-proximal."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuresynth.llm.words import Words, hashed_words, mix

# Everything in ASCII that is neither a letter nor a digit separates words.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())

# Features of a document: single words, pairs of neighbours, and pairs around one skipped word.
GAPS = (0, 1, 2)
HASH_BITS = 20


def document_features(words: Words, bits: int = HASH_BITS) -> tuple[np.ndarray, np.ndarray]:
    """The document and hashed feature of every n-gram and skip-gram, repeats included."""
    docs, hashes = words.docs, words.hashes
    owners, features = [], []
    for gap in GAPS:
        n = len(hashes) - gap
        if n <= 0:
            break
        same = docs[:n] == docs[gap:]
        value = hashes[:n] if not gap else mix(hashes[:n] + np.uint64(gap)) ^ hashes[gap:]
        owners.append(docs[:n][same])
        features.append((mix(value[same]) >> np.uint64(64 - bits)).astype(np.int64))
    if not owners:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(owners), np.concatenate(features)


class FtrlProximal:
    """Per-coordinate FTRL-proximal for logistic loss with L1 and L2 terms.

    ``z`` and ``n`` are the sums of adjusted gradients and of squared gradients; a weight stays
    exactly zero until its ``z`` exceeds ``l1``. The last coordinate is the intercept.
    """

    def __init__(self, size: int, alpha: float = 0.3, beta: float = 1.0, l1: float = 2.0,
                 l2: float = 0.5):
        self.z, self.n = np.zeros(size + 1), np.zeros(size + 1)
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.free = size

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        w = -(z - np.sign(z) * self.l1) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        return np.where(np.abs(z) <= self.l1, 0.0, w)

    def intercept(self) -> float:
        return -self.z[-1] / ((self.beta + np.sqrt(self.n[-1])) / self.alpha)

    def learn(self, features: np.ndarray, label: float) -> None:
        """One step on a document given by its distinct features."""
        w, b = self.weights(features), self.intercept()
        error = 1 / (1 + np.exp(-np.clip(w.sum() + b, -35, 35))) - label
        at = np.append(features, self.free)
        grown = self.n[at] + error * error
        self.z[at] += error - (np.sqrt(grown) - np.sqrt(self.n[at])) / self.alpha * np.append(w, b)
        self.n[at] = grown


def train(examples: DataFrame, text_col: str = "text", label_col: str = "label",
          id_col: str = "doc_id", max_examples: int = 20_000, epochs: int = 4,
          bits: int = HASH_BITS) -> pd.DataFrame:
    """Learn the nonzero weights (``feature``, ``weight``; feature -1 is the intercept).

    FTRL is sequential, so one task learns, from ``max_examples`` examples in expectation at
    most: of a larger set, those with the lowest hashes of id and text. Rows with a NULL label
    are ignored. Without examples the result is an intercept of 0, a score of one half.
    """
    labeled = examples.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                              F.col(label_col).cast("double").alias("label")).dropna(subset=["label"])
    share = min(1.0, max_examples / max(1, labeled.count()))
    draw = F.pmod(F.xxhash64("id", "text"), F.lit(1 << 30))
    # A fixed order makes the outcome independent of how the input is partitioned.
    chosen = (labeled.filter(draw < int(share * (1 << 30))).repartition(1)
              .sortWithinPartitions(F.xxhash64(F.lit(1), "id", "text"), "label")
              .select("text", "label"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: list[tuple[np.ndarray, float]] = []
        for batch in batches:
            labels = batch.column("label").to_numpy()
            for words in hashed_words(batch.column("text"), SEPARATORS):
                owners, features = document_features(words, bits)
                order = np.argsort(owners, kind="stable")
                cuts = np.searchsorted(owners[order], np.arange(1, len(words.bounds) - 1))
                for d, own in enumerate(np.split(features[order], cuts)):
                    seen.append((np.unique(own).astype(np.int32), labels[words.first + d]))
        model = FtrlProximal(1 << bits)
        for _ in range(epochs):
            for features, label in seen:
                model.learn(features, label)
        weights = model.weights(slice(0, 1 << bits))
        kept = np.flatnonzero(weights)
        yield pa.RecordBatch.from_pydict({"feature": np.append(kept, -1).astype(np.int64),
                                          "weight": np.append(weights[kept], model.intercept())})

    return chosen.mapInArrow(fit, "feature long, weight double").toPandas()


def score(weights: pd.DataFrame, text: Column, bits: int = HASH_BITS) -> Column:
    """The probability that a text is toxic; each feature counts once however often it occurs.

    NULL and texts without words get the score of the intercept alone.
    """
    kept = weights[weights.feature >= 0]
    at, values = kept.feature.to_numpy(), kept.weight.to_numpy()
    intercept = float(weights.weight[weights.feature < 0].sum())

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = np.zeros(1 << bits)
        table[at] = values
        for texts in batches:
            sums = np.full(len(texts), intercept)
            for words in hashed_words(texts, SEPARATORS):
                owners, features = document_features(words, bits)
                hit = table[features] != 0
                pairs = np.unique(owners[hit] << bits | features[hit])
                n = len(words.bounds) - 1
                sums[words.first:words.first + n] += np.bincount(
                    pairs >> bits, table[pairs & (1 << bits) - 1], n)
            yield pa.array(1 / (1 + np.exp(-np.clip(sums, -35, 35))))

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "double")(text)
