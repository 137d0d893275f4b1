"""Exact Jaccard join of documents on word shingles, by a grouped prefix filter.

Two sets that are similar enough share an element among the first few of each in any common
order. Putting frequent shingles last makes those prefixes rare, and few documents meet. Documents
with the same prefix and size form one group that is indexed once; where groups meet, their
members are expanded and verified.

Groups of near copies would still give pairs without end. So the members that share a prefix
element are first compared with a pivot, and found links merge them into components. Then only
members of different components are compared; where many meet, the join itself drops the pairs
whose parity bits rule out a link. The components are those of all links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featuresynth.llm.components import connected_components
from featuresynth.llm.selected import hashes_of, without_members
from featuresynth.llm.words import hashed_words, mix, shingles
from featuresynth.session import materialize

PIVOTS = 4
LONG_LIST = 64
PARITY_BITS = 1024


def document_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Distinct shingles by document: (first row, rows, documents, shingles), sorted by both."""
    for words in hashed_words(texts):
        found, owners = shingles(words, size)
        order = np.lexsort((found, owners))
        found, owners = found[order], owners[order]
        new = np.ones(len(found), bool)
        new[1:] = (found[1:] != found[:-1]) | (owners[1:] != owners[:-1])
        yield words.first, len(words.bounds) - 1, owners[new], found[new]


def common_shingles(docs: DataFrame, text_col: str, size: int, at_most: int) -> tuple:
    """The shingles met most often, ascending, and how often: an order for the prefixes.

    Every few thousand documents count their own shingles and report those in two documents or more.
    Any order gives the same join, so a count that misses scattered ones only costs time.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 4_000) for b in batches for i in range(0, b.num_rows, 4_000)):
            parts = [found for *_, found in document_sets(batch.column(0), size)]
            values, n = np.unique(np.concatenate(parts or [np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_pydict({"shingle": values[n > 1].view(np.int64),
                                              "n": n[n > 1].astype(np.int64)})

    rows = (docs.select(text_col).mapInArrow(count, "shingle long, n long").groupBy("shingle")
            .agg(F.sum("n").alias("n")).filter("n > 10").orderBy(F.desc("n"), "shingle").limit(at_most)
            .toPandas())
    values, n = rows.shingle.to_numpy(np.int64).view(np.uint64), rows.n.to_numpy(np.int64)
    order = np.argsort(values)
    return values[order], n[order]


def shingle_prefixes(text: Column, common: Broadcast, size: int, percent: int) -> Column:
    """Size, fingerprint, parity bits and prefix of a text's shingle set.

    Parity bit i tells whether an odd number of shingles fall on i. Two sets differ in at least
    as many shingles as parity bits, which rules out most pairs without their sets.
    """
    def run(texts: pa.Array) -> pa.Array:
        frequent, n_frequent = common.value
        totals = {k: np.zeros(len(texts), np.int64) for k in ("n", "sum_a", "sum_b")}
        prefixes, lengths = [], np.zeros(len(texts), np.int64)
        parity = np.zeros((len(texts), PARITY_BITS // 8), np.uint8)
        for first, rows, owners, found in document_sets(texts, size):
            n = np.bincount(owners, minlength=rows)
            here = slice(first, first + rows)
            totals["n"][here] = n
            filled = np.flatnonzero(n)
            starts = np.concatenate([[0], np.cumsum(n)])
            for k, salt in (("sum_a", 1), ("sum_b", 2)):
                if len(filled):
                    sums = np.add.reduceat(mix(found + np.uint64(salt)), starts[filled])
                    totals[k][first + filled] = sums.view(np.int64)
            bit = (mix(found) % np.uint64(PARITY_BITS)).astype(np.int64)
            odd = np.bincount(owners * PARITY_BITS + bit, minlength=rows * PARITY_BITS) & 1
            parity[here] = np.packbits(odd.reshape(rows, -1).astype(np.uint8), axis=1)
            often = np.zeros(len(found), np.int64)
            if len(frequent):
                at = np.minimum(np.searchsorted(frequent, found), len(frequent) - 1)
                often = np.where(frequent[at] == found, n_frequent[at], 0)
            order = np.lexsort((found, often, owners))
            length = np.where(n > 0, n - -(-percent * n // 100) + 1, 0)
            place = np.arange(len(found)) - starts[owners]
            prefixes.append(found[order][place < length[owners]])
            lengths[here] = length
        flat = np.concatenate(prefixes or [np.zeros(0, np.uint64)]).view(np.int64)
        ends = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
        words = PARITY_BITS // 64
        signs = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * words, pa.int32()),
                                         pa.array(parity.view(np.int64).ravel()))
        return pa.StructArray.from_arrays(
            [*map(pa.array, totals.values()), signs, pa.ListArray.from_arrays(ends, pa.array(flat))],
            [*totals, "parity", "prefix"])

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "n long, sum_a long, sum_b long, parity array<long>, "
                            "prefix array<long>")(text)


def shingle_sets(texts: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """The distinct shingles (``shingles``) of the texts whose ``member`` is in ``wanted``."""
    return hashes_of(texts, wanted, lambda some: document_sets(some, size), "shingles")


def _may_link(a: Column, b: Column, percent: int) -> Column:
    """Whether sizes ``n`` and ``parity`` bits allow two sets to be similar enough."""
    differ = F.lit(0)
    for i in range(PARITY_BITS // 64):
        differ += F.bit_count(a["parity"][i].bitwiseXOR(b["parity"][i]))
    # With s shingles in both sets and d in one only, 100 s >= percent (s + d) bounds d.
    return (100 + percent) * differ <= (100 - percent) * (a["n"] + b["n"])


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    left = sets.select(F.col("member").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("member").alias("b"), F.col("shingles").alias("set_b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - shared
    return (pairs.join(left, "a").join(right, "b").filter(100 * shared >= percent * union)
            .select("a", "b"))


def _labels(members: DataFrame, links: DataFrame) -> DataFrame:
    """The component of every member, its own number where it has no link."""
    joined = connected_components(links).withColumnRenamed("node", "member")
    return materialize(members.join(joined, "member", "left")
                       .select("member", F.coalesce("component", "member").alias("component")))


def similar_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = 5, percent: int = 75,
                       max_common: int = 200_000) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    One row per input row: ``id``, ``n_shingles`` and ``component_id``, the smallest id that links
    reach. Words are runs of non-white-space with A-Z in lower case. A text with fewer than
    ``shingle_words`` words has its whole word sequence as its only shingle; NULL and texts
    without words have none and stay alone. Ids are integers; rows with equal ids form one node.
    """
    common = common_shingles(docs, text_col, shingle_words, max_common)
    shared_order = docs.sparkSession.sparkContext.broadcast(common)
    hashed = docs.select(F.col(id_col).alias("id"),
                         shingle_prefixes(F.col(text_col), shared_order, shingle_words, percent).alias("s"))
    hashed = materialize(hashed.select("id", "s.*"))

    # Equal sets are one member, equal prefixes and sizes one group.
    same_set = ["n", "sum_a", "sum_b"]
    grouped = hashed.filter("n > 0").withColumn("group", F.xxhash64("n", "prefix"))
    members = materialize(grouped.groupBy(*same_set, "group")
                          .agg(F.min("id").alias("member"), F.first("parity").alias("parity")))
    indexed = (grouped.select("group", "prefix").dropDuplicates(["group"])
               .select("group", F.explode(F.array_distinct("prefix")).alias("shingle")))
    meeting = (indexed.withColumn("met", F.count("*").over(Window.partitionBy("shingle")))
               .filter("met > 1").select("group", "shingle"))
    # The members of one group meet under the group's own number.
    crowded = members.groupBy("group").count().filter("count > 1").select("group", F.col("group").alias("shingle"))
    entries = materialize(meeting.withColumn("whole", F.lit(False)).union(crowded.withColumn("whole", F.lit(True)))
                          .join(members.select("group", "member", "n"), "group")
                          .select("shingle", "whole", "member", "n"))
    texts = docs.select(F.col(id_col).alias("member"), F.col(text_col).alias("text"))
    wanted = entries.select("member").distinct()

    sets = members.select("member", F.struct("n", "parity").alias("set"))
    size_fits = percent * F.greatest("n", "other.n") <= 100 * F.least("n", "other.n")
    pair = [F.least("member", "other.member").alias("a"), F.greatest("member", "other.member").alias("b")]

    def verified(likely: DataFrame) -> DataFrame:
        both = likely.select(F.col("a").alias("member")).union(likely.select("b")).distinct()
        return materialize(_verified(likely, shingle_sets(texts, both, shingle_words), percent))

    def possible(pairs: DataFrame) -> DataFrame:
        return materialize(pairs.join(sets.withColumnsRenamed({"member": "a", "set": "set_a"}), "a")
                           .join(sets.withColumnsRenamed({"member": "b", "set": "set_b"}), "b")
                           .filter(_may_link(F.col("set_a"), F.col("set_b"), percent)).select("a", "b"))

    # A pivot may be unlike most others, so the long lists of a group of near copies use several.
    one, several = F.xxhash64("member"), F.xxhash64(F.pmod("shingle", F.lit(PIVOTS)), "member")
    pivots = (entries.groupBy("shingle")
              .agg(F.count("*").alias("length"), F.min_by(F.struct("member", "n"), one).alias("first"),
                   F.min_by(F.struct("member", "n"), several).alias("varied"))
              .select("shingle", F.when(F.col("length") > LONG_LIST, F.col("varied"))
                      .otherwise(F.col("first")).alias("other")))
    met = entries.join(pivots, "shingle").filter(size_fits & (F.col("member") != F.col("other.member")))
    links = verified(possible(met.select(*pair).distinct()))
    labels = _labels(wanted, links)

    labeled = entries.join(labels, "member")
    open_lists = (labeled.groupBy("shingle")
                  .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("length"))
                  .filter("low < high").select("shingle", (F.col("length") > LONG_LIST).alias("long")))
    rest = (labeled.join(open_lists, "shingle").join(sets, "member")
            .select("shingle", "whole", "member", "component", "n", F.when(F.col("long"), F.col("set.parity")).alias("parity")))
    others = rest.select("shingle", F.struct("member", "component", "n", "parity").alias("other"))
    met = rest.join(others, "shingle").filter(
        (F.col("member") < F.col("other.member")) & (F.col("component") != F.col("other.component")) & size_fits
        & F.coalesce(_may_link(F.struct("n", "parity"), F.col("other"), percent), F.lit(True)))
    # Similar sets have several prefix elements in common: all but (size - overlap) of the prefix
    # that ends first. Members of one group share the whole prefix.
    more, fewer = F.max(F.greatest("n", "other.n")), F.max(F.least("n", "other.n"))
    overlap = F.ceil(percent * (more + fewer) / (100 + percent))
    enough = F.max("whole") | (F.count("*") >= overlap - F.ceil(percent * more / 100) + 1)
    likely = possible(met.groupBy(*pair).agg(enough.alias("enough")).filter("enough").select("a", "b"))
    if not likely.isEmpty():
        labels = _labels(wanted, links.union(verified(likely)))

    of_member = members.join(labels, "member", "left").select(
        *same_set, F.coalesce("component", "member").alias("component"))
    return (hashed.join(of_member, same_set, "left")
            .select("id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents without near copies: of each component, the one with the smallest id.

    Rows that share an id stay or go together. A row without an id always stays, as nothing tells
    which of its copies it is.
    """
    found = similar_components(docs.filter(F.col(id_col).isNotNull()), id_col, text_col, **options)
    gone = (found.groupBy(F.col("id").alias("member")).agg(F.max(F.col("id") == F.col("component_id")).alias("kept"))
            .filter(~F.col("kept")).select("member"))
    return without_members(docs, id_col, materialize(gone))
