"""Whether synthetic feature rows can train a predictor as well as real ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .ordering import with_position

MISSING = "missing"


def _inputs(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, list[str], list[str]]:
    """Predictor inputs without NULL: texts as categories; numbers and dates on a log scale with a flag."""
    numbers, texts, out = [], [], df
    for name in columns:
        kind = df.schema[name].dataType
        if isinstance(kind, T.StringType):
            texts.append(f"_t_{name}")
            # The added letter keeps a real value from passing for a missing one.
            out = out.withColumn(texts[-1], F.coalesce(F.concat(F.lit("v"), name), F.lit(MISSING)))
        else:
            value = F.unix_date(name) if isinstance(kind, T.DateType) else F.col(name)
            value = value.cast("double")
            numbers += [f"_n_{name}", f"_m_{name}"]
            out = (out.withColumn(f"_n_{name}", F.coalesce(F.signum(value) * F.log1p(F.abs(value)), F.lit(0.0)))
                   .withColumn(f"_m_{name}", value.isNull().cast("double")))
    return out, numbers, texts


def train_predictor(df: DataFrame, label: str, columns: Sequence[str]) -> PipelineModel:
    """A logistic regression of the boolean ``label`` on ``columns``."""
    rows, numbers, texts = _inputs(df, columns)
    stages = []
    if texts:
        indexed, coded = [f"{t}_i" for t in texts], [f"{t}_c" for t in texts]
        stages = [StringIndexer(inputCols=texts, outputCols=indexed, handleInvalid="keep"),
                  OneHotEncoder(inputCols=indexed, outputCols=coded, dropLast=False)]
        numbers = numbers + coded
    stages += [VectorAssembler(inputCols=numbers, outputCol="_x"),
               LogisticRegression(featuresCol="_x", labelCol="_y", regParam=0.001, maxIter=50)]
    return Pipeline(stages=stages).fit(rows.withColumn("_y", F.col(label).cast("double")))


def predicted(model: PipelineModel, df: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """``df`` with the probability of the label as ``name``; unseen categories are allowed."""
    rows, _, _ = _inputs(df, columns)
    scored = model.transform(rows).withColumn("_p", vector_to_array("probability"))
    return scored.select(*df.columns, F.coalesce(F.try_element_at("_p", F.lit(2)), F.lit(0.0)).alias(name))


def rank_quality(df: DataFrame, score: str, label: str) -> float | None:
    """The chance that a random row with the label scores above one without, ties counting half.

    Exact, from the counts of each distinct score in order; None if one of the two kinds is missing.
    """
    counts = df.groupBy(score).agg(F.count_if(label).alias("yes"), F.count_if(~F.col(label)).alias("no"))
    ordered = with_position(counts, [F.col(score)], value="no", running="upto")
    above, yes, no = ordered.agg(F.sum(F.col("yes") * (F.col("upto") - F.col("no") / 2)),
                                 F.sum("yes"), F.sum("no")).first()
    return float(above) / (yes * no) if yes and no else None
