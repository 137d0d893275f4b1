"""Selected documents, or hashes of them, without a shuffle of all texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TABLE_BITS = 1 << 23

# Yields (first row, number of rows, row of each hash, hashes), the rows ascending.
Hashes = Iterator[tuple[int, int, np.ndarray, np.ndarray]]


def _place(member: Column) -> Column:
    return F.pmod(F.xxhash64(member), F.lit(TABLE_BITS))


def _bit_table(members: DataFrame) -> DataFrame:
    """A table of fixed size, as ``word`` and ``bits``, with a bit set for every ``member``."""
    place = _place(F.col("member"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    return members.groupBy(F.floor(place / 64).alias("word")).agg(F.bit_or(bit).alias("bits"))


def without_members(docs: DataFrame, id_col: str, gone: DataFrame) -> DataFrame:
    """The documents whose id is no ``member`` of ``gone``; those without an id stay.

    Most documents are told by a bit table where they are read. Only those that share a bit with a
    member are shuffled, for an exact join.
    """
    place = _place(F.col(id_col))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("member"),
                       F.floor(place / 64).alias("word"), (place % 64).cast("int").alias("at"))
    told = rows.join(F.broadcast(_bit_table(gone)), "word", "left")
    may_go = F.coalesce(F.getbit("bits", "at") == 1, F.lit(False))
    return (told.filter(~may_go).select("row.*")
            .union(told.filter(may_go).join(gone, "member", "left_anti").select("row.*")))


def hashes_of(texts: DataFrame, wanted: DataFrame, extract: Callable[[pa.Array], Hashes],
              name: str, bits: int = 64) -> DataFrame:
    """What ``extract`` makes of the texts whose ``member`` is in ``wanted``, as an array column.

    With 32 ``bits`` the lower half of each hash is kept.

    A bit table of fixed size first rules out most other texts where they are read, so they are
    neither hashed nor shuffled; the join that follows is exact. Texts without hashes are left
    out, and of rows with equal ``member`` one stays.
    """
    place = _place(F.col("member"))
    table = np.zeros(TABLE_BITS // 64, np.int64)
    for row in _bit_table(wanted).collect():
        table[row.word] = row.bits
    sent = texts.sparkSession.sparkContext.broadcast(table)
    hashes = "array<int>" if bits == 32 else "array<long>"

    def run(texts: pa.Array, places: pa.Array) -> pa.Array:
        at = places.to_numpy()
        chosen = (sent.value[at >> 6] >> (at & 63) & 1).astype(bool)
        some = texts.filter(pa.array(chosen))
        sizes, parts = np.zeros(len(some), np.int64), [np.zeros(0, np.uint64)]
        for first, n_rows, owners, found in extract(some):
            sizes[first:first + n_rows] = np.bincount(owners, minlength=n_rows)
            parts.append(found)
        counts = np.zeros(len(texts), np.int64)
        counts[chosen] = sizes
        ends = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
        return pa.ListArray.from_arrays(ends, pa.array(np.concatenate(parts).view(np.int64).astype(f"int{bits}")))

    run.__annotations__ = {"texts": pa.Array, "places": pa.Array, "return": pa.Array}
    found = texts.select("member", F.arrow_udf(run, hashes)("text", place).alias(name))
    return found.filter(F.size(name) > 0).join(wanted, "member", "left_semi").dropDuplicates(["member"])
