"""Hard negatives: rows of another label that score nearly as high as a positive of an anchor.

Scores are exact integer inner products, computed by table lookups. A candidate's components are
stored as bit planes, one byte per plane and eight dimensions. For each anchor and eight
dimensions a table holds the sums of all 256 subsets of its components, so that a candidate's
byte looks up what its plane adds; the planes are shifted and added from the highest down.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featuresynth.llm.vectors import LARGEST, scaled, usable
from featuresynth.session import materialize, run_dir

# Anchors sent out together, those whose tables fit in a processor's cache, and rows scored at once.
ANCHOR_BLOCK = 8_192
TABLE_ANCHORS = 256
SCORED_ROWS = 1_024

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max


def bit_planes(components: np.ndarray, n_planes: int) -> np.ndarray:
    """Bytes of rows by planes, lowest first, by groups of eight dimensions; the last plane is the sign."""
    bits = (components[:, None] >> np.arange(n_planes)[:, None]) & 1
    return np.packbits(bits.astype(bool), axis=2, bitorder="little")


def components_of(planes: np.ndarray) -> np.ndarray:
    """The numbers that bit planes stand for."""
    bits = np.unpackbits(planes, axis=2, bitorder="little").astype(np.int64)
    weight = 1 << np.arange(planes.shape[1], dtype=np.int64)
    weight[-1] *= -1
    return np.einsum("rpd,p->rd", bits, weight)


def subset_sums(components: np.ndarray) -> np.ndarray:
    """Sums of all subsets of each eight components: by group, subset and anchor."""
    by_group = components.T.reshape(-1, 8, len(components))
    table = np.zeros((len(by_group), 256, len(components)), components.dtype)
    for i in range(8):
        table[:, 1 << i:2 << i] = table[:, :1 << i] + by_group[:, i, None]
    return table


def scores(planes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Inner products of rows, given as bit planes, with the anchors of a table."""
    total = np.zeros((len(planes), table.shape[2]), table.dtype)
    looked_up = np.empty_like(total)
    for plane in range(planes.shape[1])[::-1]:
        total += total
        for group in range(planes.shape[2]):
            np.take(table[group], planes[:, plane, group], axis=0, out=looked_up, mode="clip")
            if plane == planes.shape[1] - 1:
                total -= looked_up
            else:
                total += looked_up
    return total


class Contest:
    """The best rows for each of some anchors' questions.

    A question asks for the ``k`` highest scores from ``low`` to ``high`` among rows of the
    anchor's own label (itself left out) or of all others.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, components: np.ndarray, low: np.ndarray,
                 high: np.ndarray, same_label: bool, k: int):
        self.ids, self.labels, self.components = ids, labels, components
        self.low, self.high, self.same_label, self.k = low.copy(), high, same_label, k
        empty = np.zeros(0, np.int64)
        self.best = (empty, empty, empty)  # question, score, id

    def see(self, ids: np.ndarray, labels: np.ndarray, planes: np.ndarray) -> None:
        """Let some rows take part."""
        table = subset_sums(self.components)
        for at in range(0, len(ids), SCORED_ROWS):
            some = slice(at, at + SCORED_ROWS)
            score = scores(planes[some], table)
            fits = (labels[some][:, None] == self.labels) == self.same_label
            if self.same_label:
                fits &= ids[some][:, None] != self.ids
            for slot in range(self.low.shape[1]):
                good = fits & (score >= self.low[:, slot]) & (score <= self.high[:, slot])
                if good.sum() > 4 * self.k * len(self.ids):
                    least = np.partition(np.where(good, score, np.iinfo(score.dtype).min), -self.k, axis=0)
                    good &= score >= least[-self.k]
                row, anchor = np.nonzero(good)
                if len(row):
                    self._add(anchor * self.low.shape[1] + slot, score[row, anchor], ids[some][row])

    def _add(self, question: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        question, score, ids = map(np.concatenate, zip(self.best, (question, score.astype(np.int64), ids)))
        order = np.lexsort((ids, -score, question))
        question, score, ids = question[order], score[order], ids[order]
        rank = np.arange(len(question)) - np.searchsorted(question, question)
        kept = rank < self.k
        self.best = question[kept], score[kept], ids[kept]
        # Later rows must reach the last place of a full list.
        full = rank == self.k - 1
        self.low.ravel()[question[full]] = score[full]


def _ranked(df: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return df.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _search(rows: DataFrame, anchors: dict[str, np.ndarray], low: np.ndarray, high: np.ndarray,
            same_label: bool, k: int, shape: tuple[int, int]) -> DataFrame:
    """The ``k`` best rows of every question: anchor, slot, rank, id and score."""
    sent = rows.sparkSession.sparkContext.broadcast((anchors, low, high))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, low, high = sent.value
        blocks = [slice(at, at + TABLE_ANCHORS) for at in range(0, len(low), TABLE_ANCHORS)]
        contests = [Contest(*(anchors[c][b] for c in ("id", "label", "components")), low[b], high[b],
                            same_label, k) for b in blocks]
        for batch in batches:
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            labels = batch.column("label").to_numpy(zero_copy_only=False)
            planes = np.frombuffer(b"".join(batch.column("planes").to_pylist()), np.uint8)
            for contest in contests:
                contest.see(ids, labels, planes.reshape(-1, *shape))
        for at, contest in zip(blocks, contests):
            question, score, ids = contest.best
            yield pa.RecordBatch.from_pydict({
                "anchor": anchors["id"][at][question // low.shape[1]], "slot": question % low.shape[1],
                "id": ids, "score": score})

    return _ranked(rows.mapInArrow(run, "anchor long, slot long, id long, score long"), k)


def _stored_planes(df: DataFrame, id_col: str, label_col: str, vector_col: str,
                   scale: int) -> tuple[DataFrame, tuple[int, int], int]:
    """Id, label and bit planes of all usable rows, the planes' shape, and the largest component."""
    vector = F.col(vector_col)
    rows = (df.filter(usable(vector)).select(F.col(id_col).cast("long").alias("id"),
                                             F.col(label_col).alias("label"), vector.alias("vector"))
            .filter("id IS NOT NULL AND label IS NOT NULL"))
    dims, largest = rows.agg(F.max(F.size("vector")), F.max(F.array_max(F.transform(
        "vector", lambda x: F.abs(x.cast("double")))))).first()
    dims = -(-(dims or 1) // 8) * 8
    most = min(math.ceil(scale * (largest or 0)), LARGEST)
    n_planes = most.bit_length() + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            planes = bit_planes(scaled(batch.column("vector"), scale, dims), n_planes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array(map(np.ndarray.tobytes, planes), pa.binary())],
                ["id", "label", "planes"])

    schema = T.StructType([rows.schema["id"], rows.schema["label"]]).add("planes", "binary")
    return materialize(rows.mapInArrow(pack, schema)), (n_planes, dims // 8), most


def hard_negatives(df: DataFrame, is_anchor: Column, id_col: str = "id", label_col: str = "label",
                   vector_col: str = "vector", n_positives: int = 5, n_negatives: int = 10,
                   from_percent: int = 30, to_percent: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels within limits.

    Components become ``floor(scale * x)``, within +-2**27; a score is the integer inner product
    with the anchor, and of equal scores the smaller id comes first. An anchor's positives are the
    first ``n_positives`` other rows of its label. Negatives score from ``from_percent`` to
    ``to_percent`` of the positive; the first ``n_negatives`` are returned: ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``, ``negative_score``.

    ``is_anchor`` is a condition on the columns ``id`` and ``label``. Rows with a NULL id or label, or
    whose vector is NULL or holds NULL or non-finite components, take no part; shorter vectors end
    in zeros. A repeated row counts each time as a positive or negative, but once as an anchor; rows
    with an anchor's id are never its positives. Anchors go out in blocks of about 8,192, each in
    two passes over all rows.
    """
    rows, shape, most = _stored_planes(df, id_col, label_col, vector_col, scale)
    # Narrow numbers where no sum can exceed them.
    kind = np.int32 if 8 * shape[1] * (most + 1) ** 2 < 2 ** 30 else np.int64
    anchors = materialize(rows.filter(is_anchor).groupBy("id")
                          .agg(F.min(F.struct("label", "planes")).alias("row")).select("id", "row.*"))
    n_blocks = -(-anchors.count() // ANCHOR_BLOCK)
    folder = run_dir(df.sparkSession, "negatives")
    for block in range(n_blocks):
        some = anchors.filter(F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == block).toArrow()
        planes = np.frombuffer(b"".join(some.column("planes").to_pylist()), np.uint8)
        asked = {"id": some.column("id").to_numpy(), "label": some.column("label").to_numpy(),
                 "components": components_of(planes.reshape(-1, *shape)).astype(kind)}
        everything = np.full((some.num_rows, 1), LOWEST), np.full((some.num_rows, 1), HIGHEST)
        found = _search(rows, asked, *everything, True, n_positives, shape).toArrow()

        low = np.full((some.num_rows, n_positives), HIGHEST)
        high = np.full((some.num_rows, n_positives), LOWEST)
        order = np.argsort(asked["id"])
        place = order[np.searchsorted(asked["id"], found.column("anchor").to_numpy(), sorter=order)]
        slot, score = found.column("rank").to_numpy() - 1, found.column("score").to_numpy()
        low[place, slot] = -(-from_percent * score // 100)
        high[place, slot] = to_percent * score // 100
        positives = df.sparkSession.createDataFrame(pa.table({
            "anchor": found.column("anchor"), "slot": pa.array(slot.astype(np.int64)),
            "positive_id": found.column("id"), "positive_score": found.column("score")}))
        negatives = _search(rows, asked, low, high, False, n_negatives, shape)
        (negatives.join(positives, ["anchor", "slot"])
         .select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
                 "positive_score", F.col("score").alias("negative_score"))
         .write.mode("append").parquet(folder))
    schema = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
              "negative_score long")
    return (df.sparkSession.read.schema(schema).parquet(folder) if n_blocks
            else df.sparkSession.createDataFrame([], schema))
