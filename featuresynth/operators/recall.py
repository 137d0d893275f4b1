"""How well pattern rules find personal data that reviewers marked in free text.

Marks and matches of one text are compared within its row: their number is bounded by the text's
length, so only per-entity counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .redaction import Rule, pattern_rules


def match_spans(text: Column, rule: Rule) -> Column:
    """Where the rule matches: an array of (entity, start_pos, end_pos), positions in characters from 0.

    Splitting the text at the matches and extracting them go over the same matches, so the lengths of
    the pieces in between give the positions.
    """
    found = F.regexp_extract_all(text, F.lit(rule.expression), 0)
    steps = F.zip_with(F.slice(F.split(text, rule.expression, -1), 1, F.greatest(F.size(found), F.lit(0))), found,
                       lambda gap, match: F.struct(F.char_length(gap).alias("gap"), F.char_length(match).alias("n")))
    none = F.array().cast("array<struct<entity:string,start_pos:int,end_pos:int>>")

    def add(spans: Column, step: Column) -> Column:
        start = F.coalesce(F.try_element_at(spans, F.lit(-1))["end_pos"], F.lit(0)) + step["gap"]
        return F.concat(spans, F.array(F.struct(F.lit(rule.entity).alias("entity"), start.alias("start_pos"),
                                                (start + step["n"]).alias("end_pos"))))

    return F.aggregate(steps, none, add)


def _inside(inner: Column, outer: Column) -> Column:
    return ((inner["entity"] == outer["entity"]) & (outer["start_pos"] <= inner["start_pos"])
            & (inner["end_pos"] <= outer["end_pos"]))


def rule_recall(texts: DataFrame, marks: DataFrame, rules: Sequence[Rule], text_col: str = "text",
                spans_col: str = "spans", key: str = "id", marks_key: str = "id") -> DataFrame:
    """Per entity, the share of marked spans that the rules find and of matches that hold a mark.

    ``texts`` may repeat rows, which count once per key; ``marks`` has one row per key with a list of
    (``entity``, ``start_pos``, ``end_pos``), of which repeats and those with a NULL part don't count.
    Texts that are NULL or have no row in ``marks`` are left out. A mark is found if one match of its
    entity holds all of it, and a match is right if it holds all of a mark.
    """
    once = texts.select(F.col(key).alias("key"), F.col(text_col).alias("text")).dropDuplicates(["key"])
    marked = marks.select(F.col(marks_key).alias("key"), F.array_distinct(F.transform(
        F.filter(spans_col, lambda s: s["entity"].isNotNull() & s["start_pos"].isNotNull() & s["end_pos"].isNotNull()),
        lambda s: F.struct(s["entity"].alias("entity"), s["start_pos"].cast("int").alias("start_pos"),
                           s["end_pos"].cast("int").alias("end_pos")))).alias("planted"))
    matches = [match_spans(F.col("text"), rule) for rule in pattern_rules(rules)]
    none = F.array().cast("array<struct<entity:string,start_pos:int,end_pos:int>>")
    both = (once.filter("text IS NOT NULL").join(marked, "key")
            .select(F.coalesce("planted", none).alias("planted"),
                    F.array_distinct(F.concat(none, *matches)).alias("matches")))

    def counted(spans: str, others: str, is_good, first: str, second: str) -> Column:
        zero = F.lit(0)
        names = ("n_planted", "n_found", "n_matches", "n_right")
        return F.transform(spans, lambda s: F.struct(s["entity"].alias("entity"), *[
            (F.lit(1) if name == first else F.exists(others, lambda o: is_good(s, o)).cast("int")
             if name == second else zero).alias(name) for name in names]))

    cells = F.concat(counted("planted", "matches", _inside, "n_planted", "n_found"),
                     counted("matches", "planted", lambda m, p: _inside(p, m), "n_matches", "n_right"))
    totals = both.select(F.inline(cells)).groupBy("entity").agg(
        *[F.sum(n).alias(n) for n in ("n_planted", "n_found", "n_matches", "n_right")])
    return totals.select("entity", "n_planted", "n_found", F.try_divide("n_found", "n_planted").alias("recall"),
                         "n_matches", "n_right", F.try_divide("n_right", "n_matches").alias("precision"))
