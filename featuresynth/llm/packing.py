"""Packing documents into as few token sequences of one size as possible.

Documents are dealt over groups of bounded size, and each group packs its own by best-fit
decreasing. Lower bounds from dual-feasible functions tell how many sequences a group needs at
least. Groups that use more give up all sequences with free places, the others only their
emptiest one; the documents of these sequences are dealt and packed again. This ends when
the number of all sequences meets the lower bound of all documents, or no longer falls.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featuresynth.llm.byte_bpe import read_ranks
from featuresynth.llm.fast_bpe import WordwiseEncoder
from featuresynth.session import materialize

GROUP_ROWS = 16_384
MOST_ROUNDS = 8


def token_bytes(df: DataFrame, rank_path: str) -> Callable[[Column], Column]:
    """A column function: ids of a text as unsigned little-endian 32-bit integers in one binary.

    Ids follow the rank file; special tokens are never added, and their names in a text are
    ordinary text. NULL and empty texts give no bytes.
    """
    sent = df.sparkSession.sparkContext.broadcast(read_ranks(rank_path))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = WordwiseEncoder(sent.value)
        for texts in batches:
            yield pa.array((ids.astype("<u4").tobytes() for ids in encoder(texts)), pa.binary())

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "binary")


def cut_pieces(docs: DataFrame, ids_col: str, size: int = 2048) -> DataFrame:
    """Cut documents longer than ``size`` tokens, from the end, into pieces of ``size``.

    ``ids_col`` holds ids in binary, 4 bytes each. One row per piece: ``row`` (all columns of the
    document but ``ids_col``), ``piece`` from 0, ``start`` (ids before it), ``length`` and ``ids``.
    Only the first piece can be shorter. A document without ids, NULL included, gives no row.
    """
    rest = [c for c in docs.columns if c != ids_col]
    n = F.ceil(F.length("ids") / (4 * size))
    first = F.length("ids") / 4 - (n - 1) * size

    def piece(i: Column) -> Column:
        start = F.when(i == 0, 0).otherwise(first + (i - 1) * size).cast("int")
        length = F.when(i == 0, first).otherwise(size).cast("int")
        return F.struct(i.cast("int").alias("piece"), start.cast("long").alias("start"),
                        length.cast("long").alias("length"),
                        F.substr("ids", 4 * start + 1, 4 * length).alias("ids"))

    packed = docs.select(F.struct(*rest).alias("row"), F.col(ids_col).alias("ids"))
    return (packed.filter(F.length("ids") > 0)
            .select("row", F.inline(F.transform(F.sequence(F.lit(0), n - 1), piece))))


def fewest_sequences(counts: np.ndarray, size: int) -> int:
    """A lower bound for the sequences that hold ``counts[i]`` documents of i tokens, for all i.

    Dual-feasible functions map lengths so that whatever fits in a sequence still fits; the mapped
    total is then a bound. One family rounds long lengths up and drops short ones, the other
    rounds to multiples of 1/k.
    """
    lengths = np.arange(size + 1)
    best = -(-int(counts @ lengths) // size)
    for least in range(1, size // 2 + 1):
        mapped = np.where(lengths > size - least, size, np.where(lengths < least, 0, lengths))
        best = max(best, -(-int(counts @ mapped) // size))
    for k in range(1, 33):
        # Mapped values times k * size, so that all numbers are whole.
        mapped = np.where(lengths * (k + 1) % size == 0, lengths * k, lengths * (k + 1) // size * size)
        best = max(best, -(-int(counts @ mapped) // (k * size)))
    return best


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sequence and offset of each document, and the free places of each sequence.

    The longest documents come first, each into the fullest sequence that still has room.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free: list[int] = []
    with_free: list[list[int]] = [[] for _ in range(size + 1)]
    some = 0  # bit i is set if a sequence has i free places
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = some >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = with_free[room].pop()
            if not with_free[room]:
                some ^= 1 << room
        else:
            room, at = size, len(free)
            free.append(size)
        sequence[i], offset[i] = at, size - room
        free[at] = room - length
        with_free[free[at]].append(at)
        some |= 1 << free[at]
    return sequence, offset, np.array(free, np.int64)


def _pack_once(rows: DataFrame, n_groups: int, size: int, number: int) -> DataFrame:
    """Deal the rows anew and pack each group; ``open`` marks rows of sequences to be given up."""
    def run(group: pa.Table) -> pa.Table:
        lengths = group.column("length").to_numpy()
        at, offset, free = best_fit_decreasing(lengths, size)
        if len(free) > fewest_sequences(np.bincount(lengths, minlength=size + 1), size):
            given_up = free > 0
        else:
            given_up = (np.arange(len(free)) == free.argmax()) & (free > 0)
        first = (number << 56) + (group.column("dealt")[0].as_py() << 24)
        return pa.table([group.column("row"), group.column("length"), pa.array(first + at),
                         pa.array(offset), pa.array(given_up[at])],
                        ["row", "length", "sequence_id", "offset", "open"])

    # The rows are stored, so their numbers are the same however often a task runs.
    dealt = F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit(number)), F.lit(n_groups))
    schema = T.StructType([rows.schema["row"]])
    for name, kind in (("length", "long"), ("sequence_id", "long"), ("offset", "long"), ("open", "boolean")):
        schema.add(name, kind)
    return materialize(rows.select("row", "length", dealt.alias("dealt")).groupBy("dealt")
                       .applyInArrow(run, schema))


def _n_sequences(packed: DataFrame) -> int:
    return packed.filter(F.col("offset") == 0).count()


def pack(pieces: DataFrame, length_col: str = "length", size: int = 2048,
         group_rows: int = GROUP_ROWS) -> DataFrame:
    """Place every row in a sequence of at most ``size`` tokens, with few sequences in all.

    ``length_col`` holds whole numbers of tokens from 1 to ``size``; a row with another length,
    NULL included, takes no part. Returns ``row`` (all columns of ``pieces``), ``sequence_id`` (any
    numbers) and ``offset``, the tokens before it in the sequence, without gaps. Repeated rows are
    packed as often as they occur. At most about ``group_rows`` rows meet in a task.
    """
    length = F.col(length_col).cast("long")
    rows = materialize(pieces.select(F.struct(*pieces.columns).alias("row"), length.alias("length"))
                       .filter(F.col("length").between(1, size)))
    counts = np.zeros(size + 1, np.int64)
    for row in rows.groupBy("length").count().toLocalIterator():
        counts[row[0]] = row[1]
    least = fewest_sequences(counts, size)

    current = _pack_once(rows, max(1, -(-int(counts.sum()) // group_rows)), size, 0)
    done, n_done = [], 0
    n_current = _n_sequences(current)
    for number in range(1, MOST_ROUNDS):
        if n_done + n_current <= least:
            break
        left = materialize(current.filter("open"))
        n_left = left.count()
        again = _pack_once(left, max(1, -(-n_left // group_rows)), size, number)
        saved = _n_sequences(left) - _n_sequences(again)
        if saved <= 0:
            break
        done.append(current.filter("NOT open"))
        n_done += _n_sequences(done[-1])
        current, n_current = again, _n_sequences(again)
    for part in done:
        current = current.unionByName(part)
    return current.select("row", "sequence_id", "offset")


def sequences(packed: DataFrame, ids: Column) -> DataFrame:
    """The token ids of each packed sequence: ``sequence_id``, ``ids`` (binary, 4 bytes an id)."""
    parts = packed.select("sequence_id", F.struct("offset", ids.alias("ids")).alias("part"))
    whole = F.aggregate(F.array_sort(F.collect_list("part")), F.lit(b""),
                        lambda so_far, part: F.concat(so_far, part["ids"]))
    return parts.groupBy("sequence_id").agg(whole.alias("ids"))
