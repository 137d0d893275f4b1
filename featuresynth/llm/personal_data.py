"""Personal data in free text, found by patterns and by weakly supervised labelers.

Strict patterns give spans that always count. Looser ones add candidates. Labelers (the format, a
gazetteer of known codes, the words around, the layout) vote on every candidate or abstain;
expectation-maximisation estimates from their agreement how reliable each is, and the resulting
soft labels train a classifier on the candidate's shape and surroundings, which has the last word
on the looser candidates. Everything is DataFrame work; the votes are reduced to one row per
distinct profile before any iteration.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featuresynth.llm.line_dedup import row_key
from featuresynth.session import materialize

KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers and look-behinds keep the matcher linear and its stack flat on very
# long texts; they match what the plain forms with + would. A card match has 14 to 19 digits.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9+.-])(?<!\+[0-9]{1,3}[ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-])",
}

# Gazetteer: common top-level domains.
DOMAINS = ("com", "org", "net", "edu", "gov", "info", "io", "co", "uk", "de", "fr", "es", "it", "eu")
# Words that speak for or against personal data when they stand just before it.
FOR_WORDS = r"(?i)\b(e-?mail|mail|contact|write|phone|tel|call|mobile|fax|card|visa|credit|payment|ip|address|from)\W*$"
AGAINST_WORDS = r"(?i)\b(version|release|build|order|invoice|isbn|item|section|serial|id|no|ref)\W*$"

VOTES = ("format_vote", "known_vote", "context_vote", "layout_vote")
TRAITS = ("shape", "n_digits", "left_char", "right_char")
ROUNDS = 8


def find_pattern(docs: DataFrame, kind: str, pattern: str, strict: bool) -> DataFrame:
    """Every match of a pattern with its position in code points and the text next to it.

    ``docs`` has ``key`` and ``text``. The gaps between the matches give the positions, by a
    running sum over the matches of a row.
    """
    hits = (docs.filter(F.col("text").rlike(pattern))
            .select("key", F.monotonically_increasing_id().alias("row"),
                    F.split("text", pattern, -1).alias("gaps"),
                    F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("values")))
    each = (hits.select("key", "row", F.posexplode(F.arrays_zip(
                F.col("gaps").alias("gap"), F.col("values").alias("value"),
                F.slice("gaps", 2, F.size("gaps")).alias("after"))).alias("i", "m"))
            .filter(F.col("m.value").isNotNull())
            .select("key", "row", "i", F.col("m.value").alias("value"),
                    F.char_length("m.value").alias("length"), F.char_length("m.gap").alias("gap"),
                    F.substring("m.gap", -32, 32).alias("before"),
                    F.substring("m.after", 1, 1).alias("right_char")))
    so_far = Window.partitionBy("row").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("length")).over(so_far)
    return (each.withColumn("end", end).withColumn("start", F.col("end") - F.col("length"))
            .select("key", F.lit(kind).alias("kind"), F.lit(strict).alias("strict"), "start", "end",
                    "value", "before", "right_char"))


def _when_kind(cases: dict[str, Column], default: Column) -> Column:
    return reduce(lambda rest, kind: F.when(F.col("kind") == kind, cases[kind]).otherwise(rest),
                  cases, default)


def candidates(docs: DataFrame) -> DataFrame:
    """All candidate spans with ``base`` (a strict match that passes its checks), votes and traits."""
    found = [find_pattern(docs, kind, pattern, True) for kind, pattern in STRICT.items()]
    found += [find_pattern(docs, kind, pattern, False) for kind, pattern in LOOSE.items()]
    spans = reduce(DataFrame.unionByName, found)
    digits = F.regexp_replace("value", "[^0-9]", "")
    octets = F.transform(F.split("value", r"\."), lambda part: F.ltrim(part, F.lit("0")))
    small = F.forall(octets, lambda o: (F.length(o) < 3) | ((F.length(o) == 3) & (o <= "255")))
    passes = _when_kind({"ip": small, "card": F.call_function("luhn_check", digits),
                         "phone": F.length(digits).between(10, 15)}, F.lit(True))
    spans = spans.withColumn("base", F.col("strict") & passes)
    # Mistyped cards are personal data too, other strict matches that fail their checks are not.
    spans = spans.filter(F.col("base") | ~F.col("strict") | (F.col("kind") == "card"))
    known = _when_kind({
        "email": F.lower(F.substring_index("value", ".", -1)).isin(*DOMAINS),
        "ip": F.element_at(octets, 1).rlike(r"^([1-9][0-9]?|1[0-9][0-9]|2[01][0-9]|22[0-3])$"),
        "card": digits.rlike("^[2-6]"),
        "phone": digits.rlike("^[1-9]")}, F.lit(None))
    context = (F.when(F.col("before").rlike(FOR_WORDS), 1).when(F.col("before").rlike(AGAINST_WORDS), 0))
    layout = _when_kind({
        "email": F.col("value").rlike(r"^[A-Za-z0-9]"),
        "ip": ~F.col("value").rlike(r"(^|\.)0[0-9]"),
        "card": F.col("value").rlike(r"^([0-9]+|[0-9]{4}([ -][0-9]{4}){2,3}([ -][0-9]+)?)$"),
        "phone": F.col("value").rlike(r"^(\+[0-9]{1,3} ?)?\(?[0-9]{2,4}\)?[ .-]?[0-9]")}, F.lit(None))
    shape = F.regexp_replace(F.regexp_replace("value", "[A-Za-z]+", "a"), "[0-9]+", "9")
    return spans.select(
        "key", "kind", "start", "end", "base",
        F.when(F.col("base"), 1).alias("format_vote"), known.cast("int").alias("known_vote"),
        context.alias("context_vote"), layout.cast("int").alias("layout_vote"),
        F.substring(shape, 1, 24).alias("shape"), F.length(digits).alias("n_digits"),
        F.substring("before", -1, 1).alias("left_char"), "right_char")


def judge(profiles: DataFrame) -> DataFrame:
    """Add ``personal``, the classifier's verdict, to the distinct profiles of votes and traits.

    ``n`` counts a profile's candidates. Each round of expectation-maximisation is a set of sums
    over a kind's profiles: how often every labeler says yes on likely and on unlikely ones. The
    start is the share of yes votes, and small prior counts hold each labeler to be right more
    often than not.
    """
    kind = Window.partitionBy("kind")
    votes = [F.col(v) for v in VOTES]
    cast = sum((F.when(v.isNotNull(), 1).otherwise(0) for v in votes), F.lit(0))
    yes = sum((F.coalesce(v, F.lit(0)) for v in votes), F.lit(0))
    rated = profiles.withColumn("p", (yes + 1.0) / (cast + 2.0))

    def sums(of: Column, over) -> tuple[Column, Column]:
        likely = F.col("n") * F.col("p")
        return F.sum(F.when(of, likely).otherwise(0.0)).over(over), \
            F.sum(F.when(of, F.col("n") - likely).otherwise(0.0)).over(over)

    for _ in range(ROUNDS):
        good, bad = sums(F.lit(True), kind)
        logit = F.log((good + 1) / (bad + 1))
        for v in votes:
            (good_yes, bad_yes), (good_cast, bad_cast) = sums(v == 1, kind), sums(v.isNotNull(), kind)
            hit, slip = (good_yes + 4) / (good_cast + 5), (bad_yes + 1) / (bad_cast + 5)
            logit += (F.when(v == 1, F.log(hit / slip)).when(v == 0, F.log((1 - hit) / (1 - slip)))
                      .otherwise(0.0))
        rated = rated.withColumn("p", 1 / (1 + F.exp(-logit)))

    good, bad = sums(F.lit(True), kind)
    rated = rated.withColumn("logit", F.log((good + 1) / (bad + 1))).withColumns({"good": good, "bad": bad})
    for trait in TRAITS:
        alike = Window.partitionBy("kind", trait)
        good, bad = sums(F.lit(True), alike)
        rated = rated.withColumn("logit", F.col("logit") + F.log((good + 0.5) / (F.col("good") + 1))
                                 - F.log((bad + 0.5) / (F.col("bad") + 1)))
    return rated.withColumn("personal", F.col("logit") > 0)


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in every text.

    Returns ``id`` and ``found``, an array of (start, order, kind, end, base) sorted by start and
    kind; positions are code points, the end exclusive. A NULL or empty text has an empty array.
    Repeated rows have equal results. Spans of different kinds may overlap.
    """
    keyed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        row_key(F.col(id_col), F.col(text_col)).alias("key"))
    profile = ["kind", *VOTES, *TRAITS]
    spans = materialize(candidates(keyed).withColumn("profile", F.xxhash64(*profile)))
    profiles = spans.groupBy("profile", *profile).agg(F.count("*").alias("n"))
    verdicts = materialize(judge(profiles).filter("personal").select("profile", "personal"))
    kept = (spans.join(verdicts, "profile", "left")
            .filter(F.col("base") | F.coalesce("personal", F.lit(False))))
    order = F.array_position(F.lit(list(KINDS)), F.col("kind")).cast("int")
    listed = kept.groupBy("key").agg(F.sort_array(F.collect_set(F.struct(
        F.col("start").cast("int").alias("start"), order.alias("order"), "kind",
        F.col("end").cast("int").alias("end"), "base"))).alias("found"))
    none = F.filter(F.array(F.struct(F.lit(0).alias("start"), F.lit(0).alias("order"), F.lit("").alias("kind"),
                                     F.lit(0).alias("end"), F.lit(False).alias("base"))), lambda s: s["base"])
    return (keyed.select("id", "key").join(listed, "key", "left")
            .select("id", F.coalesce("found", none).alias("found")))
