"""Removal of lines that many documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuresynth.session import materialize

LINE_WHITESPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without outer white space, A-Z in lower case.

    ``lower`` also changes other alphabets, so it serves only lines that are pure ASCII.
    """
    trimmed = F.btrim(line, F.lit(LINE_WHITESPACE))
    return (F.when(F.octet_length(trimmed) == F.char_length(trimmed), F.lower(trimmed))
            .otherwise(F.translate(trimmed, UPPER, LOWER)))


def row_key(*columns: Column) -> Column:
    """A 128-bit fingerprint of a row's values: equal rows have equal keys, NULL included."""
    return F.struct(F.xxhash64(F.lit(1), *columns).alias("a"),
                    F.xxhash64(F.lit(2), *columns).alias("b"))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def drop_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """Drop the lines whose key occurs in ``min_docs`` documents or more, in every document.

    Returns ``row`` (the input row as a struct, so that no column name can clash), ``n_lines``,
    ``n_dropped`` and ``kept_text``, the other lines joined in their order. A NULL or empty text
    is one empty line; keys shorter than ``min_chars`` are never dropped. Every row counts as a
    document of its own, repeated rows too. A text of which all lines go becomes empty.

    Only line hashes are counted and joined; each text is shuffled once, to meet the positions
    of its dropped lines.
    """
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.col(text_col).alias("text"),
                        row_key(F.col(id_col), F.col(text_col)).alias("key"))
    short = F.char_length("line_key") >= min_chars
    hashed = row_key(F.col("line_key"))

    per_document = keyed.select(F.explode(F.array_distinct(
        F.transform(_lines(F.col("text")), line_key))).alias("line_key"))
    # Written out, the common lines no longer share the partitioning of their count, and the
    # join below can split a line that a large part of the documents has.
    common = materialize(per_document.filter(short).groupBy(hashed.alias("line_hash"))
                         .agg(F.count("*").alias("n_docs")).filter(F.col("n_docs") >= min_docs)
                         .select("line_hash"))

    at = (keyed.select("key", F.posexplode(_lines(F.col("text"))).alias("position", "line"))
          .select("key", "position", line_key(F.col("line")).alias("line_key"))
          .filter(short).select("key", "position", hashed.alias("line_hash")))
    dropped = (at.join(common, "line_hash").groupBy("key")
               .agg(F.collect_set("position").alias("dropped")))

    joined = (keyed.withColumn("lines", _lines(F.col("text"))).drop("text")
              .join(dropped, "key", "left")
              .withColumn("dropped", F.coalesce("dropped", F.array().cast("array<int>"))))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    return joined.select(
        "row", F.size("lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
        F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n").alias("kept_text"))
