"""Named queries: each applies one operator of this package to the documents table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featuresynth.llm import fingerprints, toxicity
from featuresynth.llm.byte_bpe import ByteBpe
from featuresynth.llm.line_dedup import drop_common_lines
from featuresynth.llm.mixing import mix_plan
from featuresynth.llm.neighbours import edited_by_next, in_ranges, packed, with_next
from featuresynth.llm.packing import cut_pieces, pack, token_bytes
from featuresynth.llm.part_codes import compress
from featuresynth.llm.personal_data import KINDS, personal_spans
from featuresynth.llm.repeated_passages import repeated_passages
from featuresynth.llm.search import top_documents
from featuresynth.llm.secrets import secret_spans
from featuresynth.llm.similar_documents import similar_components
from featuresynth.tables import read_table

TOXIC_FROM = 0.3


def _sha256(value: Column) -> Column:
    return F.sha2(value, 256)


def encode_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as counts and digests."""
    bpe = ByteBpe(spark)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = docs.select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    decoded = coded.select("doc_id", "ids", bpe.decode(F.col("ids")).alias("decoded"))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        _sha256(F.col("decoded")).alias("decoded_sha256"))


def common_lines_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts and a digest of what is left of each document without the common lines."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = drop_common_lines(docs)
    return kept.select("row.doc_id", "n_lines", "n_dropped", _sha256(F.col("kept_text")).alias("kept_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the weighted mix of sources takes from each document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mix_plan(docs).select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                                 "taken", "copies")


def held_out(doc_id: Column) -> Column:
    """The quarter of documents whose labels serve only to test a score."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def toxicity_weights(spark: SparkSession, tables_dir: str):
    """Weights learned from the labeled documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = (read_table(spark, tables_dir, "labels").filter(~held_out(F.col("doc_id")))
              .select("doc_id", F.col("toxic").alias("label")))
    return toxicity.train(docs.join(labels, "doc_id"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels outside the held-out fold."""
    weights = toxicity_weights(spark, tables_dir)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = docs.select("doc_id", toxicity.score(weights, F.col("text")).alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def span_columns(spans: Column, base: Column, kinds: tuple[str, ...]) -> list[Column]:
    """Counts of the base spans by kind, a digest of them, and the list of all spans."""
    def listed(some: Column) -> Column:
        return F.array_join(F.transform(some, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return [*map(count, kinds),
            _sha256(listed(base)).alias("base_sha256"),
            listed(spans).alias("spans")]


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by format and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", secret_spans(F.col("text")).alias("found"))
    kinds = ("assign", "access", "hex")
    fixed = F.filter("found", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *span_columns(F.col("found"), fixed, kinds))


def personal_data_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    found = personal_spans(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter("found", lambda s: s["base"])
    return found.select(F.col("id").alias("doc_id"), *span_columns(F.col("found"), base, KINDS))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and their likeness.

    In the edited copy the second half is replaced by the beginning of the next document, in
    descending order of ids. It shows that a fingerprint survives an edit of half the text while
    the next document itself stays unlike.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    surprise = fingerprints.byte_surprise(docs)
    own = in_ranges(docs, "doc_id", "text").select(
        "doc_id", "at", "tie", "range", "guest",
        F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        fingerprints.fingerprint(F.col("text"), surprise).alias("fingerprint"),
        packed(F.col("text")).alias("packed"))
    return edited_by_next(with_next(own, ["packed", "fingerprint"]), surprise)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    found = similar_components(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that documents share with a document of smaller id."""
    found = repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.withColumnsRenamed({"id": "doc_id", "first_id": "first_doc_id"})


def documents_like(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for every hundredth document taken as a query, itself included."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = top_documents(docs, docs.filter(F.col("doc_id") % 100 == 0))
    return found.withColumnRenamed("id", "doc_id")


def packed_documents(spark: SparkSession, tables_dir: str, rank_path: str | None = None) -> DataFrame:
    """Place of every document, or piece of a long one, in token sequences of 2,048.

    Id 0 ends each document. The rank file defaults to the 50k vocabulary in TOKENIZER_DIR.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    path = rank_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ids = F.concat(token_bytes(docs, path)(F.col("text")), F.lit(bytes(4)))
    pieces = cut_pieces(docs.select("doc_id", ids.alias("ids")), "ids")
    packed = pack(pieces.select("row.doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return packed.select("row.*", "sequence_id", "offset")


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of eight bytes for every embedding, their errors, and the error of each label."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label")
    codes, codebooks = compress(vectors, "vec_id", "embedding")
    coded = codes.select("row.vec_id", "row.label", F.lower(F.hex("code")).alias("code"), "error")
    by_label = coded.groupBy("label").agg(F.try_sum("error").alias("label_error"))
    entries = ",".join(str(x) for x in codebooks.ravel().tolist())
    return (coded.alias("c").join(by_label.alias("l"), F.col("c.label").eqNullSafe(F.col("l.label")))
            .select("vec_id", "code", "error", "label_error",
                    F.sha2(F.lit(entries).cast("binary"), 256).alias("codebooks_sha256")))
