"""The corpus pipeline: documents in, token ids of the cleaned and mixed corpus out.

Each stage takes the session, the documents its predecessor kept and the folder of the tables,
and returns a DataFrame. Between stages the documents are written as Parquet and read again, so a
lost executor never reaches further back than one stage. All but the last stage return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuresynth.llm import toxicity
from featuresynth.llm.byte_bpe import ByteBpe
from featuresynth.llm.jobs import TOXIC_FROM, toxicity_weights
from featuresynth.llm.line_dedup import drop_common_lines
from featuresynth.llm.mixing import mix_documents
from featuresynth.llm.similar_documents import keep_one_of_each
from featuresynth.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the toxicity classifier rejects."""
    weights = toxicity_weights(spark, tables_dir)
    packed = docs.select(F.struct(*docs.columns).alias("row"),
                         toxicity.score(weights, F.col("text")).alias("score"))
    return packed.filter(F.col("score") < TOXIC_FROM).select("row.*")


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out the lines that ten documents or more share.

    ``n_chars`` is counted anew; a document that consisted of such lines stays with an empty text.
    """
    kept = drop_common_lines(docs).withColumn("n_chars", F.char_length("kept_text").cast("long"))
    new = {"text": "kept_text", "n_chars": "n_chars"}
    return kept.select(*(F.col(new[c]).alias(c) if c in new else F.col("row")[c].alias(c)
                         for c in docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and leave out documents so that the sources reach their target weights."""
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    bpe = ByteBpe(spark)
    coded = docs.select("doc_id", "source", bpe.encode(F.col("text")).alias("ids"))
    return coded.select("doc_id", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    folder = run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{i}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
