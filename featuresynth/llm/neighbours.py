"""Each document next to its successor in id order, to try fingerprints on edited texts."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featuresynth.llm.fingerprints import fingerprint_texts, likeness_of


def packed(text: Column) -> Column:
    """The text compressed, for a shuffle in which most of the bytes would be text."""
    def run(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(level=3).compress
        return pa.array([compress((t.as_py() or "").encode()) for t in texts], pa.binary())

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "binary")(text)


def in_ranges(rows: DataFrame, id_col: str, tie_col: str) -> DataFrame:
    """Deal rows to ranges of ids, one per shuffle partition, so that neighbours meet.

    Adds ``at`` (the id as a number), ``tie``, ``range`` and ``guest``. In descending order of
    ids, the first row of each range is repeated as a guest in the range before it, and the very
    first row in the last range. Equal ids are ordered by a hash of ``tie_col``; NULL ids come last.
    """
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = rows.withColumns({
        "at": F.coalesce(F.col(id_col).cast("double"), F.lit(float("-inf"))),
        "tie": F.xxhash64(tie_col)})
    cuts = placed.approxQuantile("at", [i / parts for i in range(1, parts)], 0.1 / parts)
    inner = sorted({c for c in cuts if math.isfinite(c)})
    if inner:
        splits = [float("-inf"), *inner, float("inf")]
        placed = Bucketizer(splits=splits, inputCol="at", outputCol="range").transform(placed)
    else:
        placed = placed.withColumn("range", F.lit(0.0))

    # One row per range: its first in descending order, and the range that precedes it.
    heads = sorted(placed.groupBy("range").agg(F.max(F.struct("at", "tie")).alias("head")).collect())
    before = [(row["head"]["at"], row["head"]["tie"], heads[(i + 1) % len(heads)]["range"])
              for i, row in enumerate(heads)]
    table = spark.createDataFrame(before, "head_at double, head_tie long, host double")
    own = F.struct(F.col("range"), F.lit(False).alias("guest"))
    visit = F.struct(F.col("host").alias("range"), F.lit(True).alias("guest"))
    return (placed.join(F.broadcast(table), (F.col("at") == F.col("head_at"))
                        & (F.col("tie") == F.col("head_tie")), "left")
            .withColumn("place", F.explode(F.when(F.col("host").isNull(), F.array(own))
                                           .otherwise(F.array(own, visit))))
            .select(*rows.columns, "at", "tie", "place.range", "place.guest"))


def with_next(dealt: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the row that follows in descending order of ids.

    ``dealt`` has the columns that ``in_ranges`` added. The first row follows the last.
    """
    down = Window.partitionBy("range").orderBy("guest", F.col("at").desc(), F.col("tie").desc())
    paired = dealt.select("*", *(F.lead(c).over(down).alias(f"next_{c}") for c in columns))
    return paired.filter(~F.col("guest")).drop("at", "tie", "range", "guest")


def edited_by_next(rows: DataFrame, surprise: np.ndarray) -> DataFrame:
    """Replace the second half of each text by the start of the next one and compare prints.

    ``rows`` has ``doc_id``, ``n_chars``, ``fingerprint``, ``packed`` and the ``next_`` columns
    of the last two.
    """
    def run(own: pa.Array, following: pa.Array, own_print: pa.Array, next_print: pa.Array) -> pa.Array:
        unpack = zstandard.ZstdDecompressor().decompress
        edited = []
        for a, b in zip(own, following):
            text, other = unpack(a.as_py()).decode(), unpack(b.as_py()).decode()
            half = len(text) // 2
            edited.append(text[:len(text) - half] + other[:half])
        prints = fingerprint_texts(pa.array(edited, pa.large_string()), surprise)
        mine, theirs = own_print.to_pylist(), next_print.to_pylist()
        return pa.StructArray.from_arrays([
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            pa.array(prints, pa.string()),
            pa.array([likeness_of(a, b) for a, b in zip(mine, prints)], pa.float64()),
            pa.array([likeness_of(a, b) for a, b in zip(mine, theirs)], pa.float64()),
        ], ["edited_sha256", "edited_fingerprint", "near_edited", "near_next"])

    run.__annotations__ = dict.fromkeys(("own", "following", "own_print", "next_print", "return"), pa.Array)
    edit = F.arrow_udf(run, "edited_sha256 string, edited_fingerprint string, near_edited double, "
                            "near_next double")
    compared = rows.select("doc_id", "n_chars", "fingerprint",
                           edit("packed", "next_packed", "fingerprint", "next_fingerprint").alias("edit"))
    return compared.select("doc_id", "n_chars", "edit.edited_sha256", "fingerprint",
                           "edit.edited_fingerprint", "edit.near_edited", "edit.near_next")
