"""Mixing of sources to target weights by Sainte-Laguë apportionment of equal-size word blocks.

The mix is planned in three steps: each source gets a target in words, the targets become whole
blocks by highest quotients, and each source's blocks are dealt to its shards in the same way.
Within a shard the documents lie in a seeded order, and the shard's blocks are taken from there.
Only document sizes are shuffled for the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featuresynth.llm.line_dedup import row_key
from featuresynth.session import materialize

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], budget_share: float,
                   max_repeats: int) -> DataFrame:
    """Each source's target in words; ``sizes`` has ``source`` and ``source_size``.

    Sources in code point order, NULL last, take the weights in turn and share
    ``budget_share`` times all words by them. No target exceeds ``max_repeats`` times its
    source's size: what is above is shared anew by weight. The final level L, with target
    = min(cap, L * weight), follows from running sums over the sources by cap / weight: a source
    is capped if the level reached with all lower ones capped is not below its own ratio.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights) + 1
    weighted = (sizes.withColumn("weight", F.element_at(F.lit([float(w) for w in weights]), turn))
                .withColumn("cap", F.lit(float(max_repeats)) * F.col("source_size"))
                .withColumn("ratio", F.col("cap") / F.col("weight")))
    everything = Window.partitionBy()
    below = (Window.orderBy("ratio", F.col("source").asc_nulls_last())
             .rowsBetween(Window.unboundedPreceding, -1))
    budget = F.lit(budget_share) * F.sum("source_size").over(everything)
    level = ((budget - F.coalesce(F.sum("cap").over(below), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(below), F.lit(0.0))))
    leveled = weighted.withColumn("level", level)
    final = F.max(F.when(F.col("level") < F.col("ratio"), F.col("level"))).over(everything)
    return (leveled.withColumn("target", F.least("cap", F.coalesce(final * F.col("weight"), "cap")))
            .select("source", "source_size", "target"))


def apportion(cells: DataFrame, group: list[Column], votes: str, seats: Column,
              order: list[Column]) -> DataFrame:
    """Add ``quota``: the whole seats each cell gets of its group's ``seats``, by Sainte-Laguë.

    A cell with v votes has the quotients v/1, v/3, v/5, ...; the group's seats go to the
    highest ones, ties by ``order``. With n cells, the divisor lies between V/(seats + n/2) and
    V/(seats - n/2) for V votes in all, so all seats but about two per cell are known at once
    and only the quotients in between are ranked.
    """
    whole = Window.partitionBy(*group)
    total, n = F.sum(votes).over(whole), F.count("*").over(whole)

    def seats_at(divided: Column) -> Column:
        return F.when(total > 0, F.floor(F.col(votes) * divided / total + 0.5)).otherwise(0)

    bounded = (cells.withColumn("seats", seats)
               .withColumn("sure", F.greatest(F.lit(0), seats_at(F.col("seats") - n / 2) - 1))
               .withColumn("most", seats_at(F.col("seats") + n / 2) + 1)
               .withColumn("open", F.col("seats") - F.sum("sure").over(whole)))
    quotients = bounded.withColumn("seat", F.explode(F.sequence("sure", "most")))
    by_quotient = Window.partitionBy(*group).orderBy(
        (F.col(votes) / (2 * F.col("seat") + 1)).desc(), *order, F.col("seat"))
    ranked = quotients.withColumn("won", (F.row_number().over(by_quotient) <= F.col("open")))
    return (ranked.groupBy(*cells.columns, "sure").agg(F.sum(F.col("won").cast("long")).alias("won"))
            .select(*cells.columns, (F.col("sure") + F.col("won")).alias("quota")))


def mix_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source", weights: tuple[float, ...] = (3, 1, 2),
             budget_share: float = 1.5, max_repeats: int = 2, block_words: int = 128,
             shard_words: int = 200_000, seed: int = 17) -> DataFrame:
    """How many words of each document the mix takes.

    One row per input row: ``id``, ``key`` (``row_key`` of id, text and source), ``size`` in
    words (0 for NULL), ``source_size``, ``target`` (its source's, in words), ``taken`` (words
    taken, repeats counted, never over ``max_repeats`` times the size) and ``copies`` (the whole
    number of copies nearest to that). NULL is a source of its own. Repeated rows share what
    their words get equally. The same rows and seed give the same plan in any partitioning.

    A source has one shard per ``shard_words`` words, so no task holds a large source whole. A
    block may end inside a document, which is then taken in part.
    """
    key = row_key(F.col(id_col), F.col(text_col), F.col(source_col))
    sized = materialize(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), key.alias("key"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, budget_share, max_repeats)
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long")
    quotas = apportion(sources, [F.lit(0)], "target", blocks, [F.col("source").asc_nulls_last()])
    quotas = (quotas.withColumnRenamed("quota", "source_quota")
              .withColumn("n_shards", F.ceil((F.col("source_size") + 1) / shard_words)))
    quotas = materialize(quotas)

    entries = sized.groupBy("key", "source", "size").agg(F.count("*").alias("n_rows"))
    order = F.xxhash64(F.lit(seed), "key")
    placed = (entries.join(quotas.withColumnRenamed("source", "quota_source"),
                           F.col("source").eqNullSafe(F.col("quota_source")))
              .withColumn("order", order)
              .withColumn("shard", F.pmod(F.xxhash64(F.lit(seed + 1), "key"), F.col("n_shards")))
              .withColumn("words", F.col("size") * F.col("n_rows")))
    shards = (placed.groupBy("source", "shard", "source_quota")
              .agg(F.sum("words").alias("shard_size")))
    shards = apportion(shards, [F.col("source")], "shard_size", F.col("source_quota"),
                       [F.col("shard")])

    along = (Window.partitionBy("source", "shard").orderBy("order", "key")
             .rowsBetween(Window.unboundedPreceding, 0))
    shard = shards.select(F.col("source").alias("s"), F.col("shard").alias("h"), "shard_size", "quota")
    laid = (placed.withColumn("end", F.sum("words").over(along))
            .join(shard, F.col("source").eqNullSafe(F.col("s")) & (F.col("shard") == F.col("h"))))
    quota_words = F.least(F.col("quota") * block_words, F.col("shard_size") * max_repeats)
    rounds = F.when(F.col("shard_size") > 0, F.floor(quota_words / F.col("shard_size"))).otherwise(0)
    rest = quota_words - rounds * F.col("shard_size")
    partly = F.greatest(F.lit(0), F.least("end", rest) - (F.col("end") - F.col("words")))
    taken = F.floor((rounds * F.col("words") + partly) / F.col("n_rows"))
    plan = laid.select("key", "source_size", "target", taken.cast("long").alias("taken"))
    return (sized.join(plan, "key")
            .withColumn("copies", F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size")))
                        .otherwise(0).cast("int"))
            .select("id", "key", "size", "source_size", "target", "taken", "copies"))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  source_col: str = "source", **options) -> DataFrame:
    """The mixed corpus: every input row as many times as ``mix_plan`` takes it whole.

    Columns are those of ``docs``. Rows without words are in no block and therefore left out.
    """
    plan = (mix_plan(docs, id_col, text_col, source_col, **options)
            .filter(F.col("copies") > 0).select("key", "copies").distinct())
    keyed = docs.select(F.struct(*docs.columns).alias("row"),
                        row_key(F.col(id_col), F.col(text_col), F.col(source_col)).alias("key"))
    return (keyed.join(plan, "key")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("row.*"))
