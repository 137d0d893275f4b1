"""Saving fitted models under a project and model id, and loading them in a later job.

A model is a few small tables plus metadata. They are stored as Parquet under
``{project}/{model_id}/{table}`` and the metadata is written last, as ``_meta``; a model whose
metadata is missing (a save that was stopped, or an unknown id) cannot be loaded.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ..session import list_dir, path_exists

META = "_meta"


class ModelNotFound(FileNotFoundError):
    """No complete model is stored under the requested project and id."""


def new_model_id() -> str:
    return uuid.uuid4().hex[:24]


def model_path(project: str, model_id: str) -> str:
    return f"{project.rstrip('/')}/{model_id}"


def save_model(spark: SparkSession, project: str, model_id: str, tables: Mapping[str, DataFrame],
               meta: Mapping[str, object]) -> str:
    """Store the model's tables and metadata; an existing model id is refused."""
    root = model_path(project, model_id)
    if path_exists(spark, f"{root}/{META}"):
        raise FileExistsError(f"model {model_id} already exists in {project}")
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{root}/{name}")
    record = {"model_id": model_id, "tables": sorted(tables), "meta": json.dumps(dict(meta))}
    spark.createDataFrame([record]).coalesce(1).write.mode("errorifexists").json(f"{root}/{META}")
    return model_id


def load_model(spark: SparkSession, project: str, model_id: str) -> tuple[dict[str, DataFrame], dict]:
    """The stored tables and metadata of ``model_id``; raises :class:`ModelNotFound` if absent."""
    root = model_path(project, model_id)
    if not path_exists(spark, f"{root}/{META}/_SUCCESS"):
        raise ModelNotFound(f"no model {model_id} in {project}")
    record = spark.read.json(f"{root}/{META}").first()
    tables = {name: spark.read.parquet(f"{root}/{name}") for name in record["tables"]}
    return tables, json.loads(record["meta"])


def list_models(spark: SparkSession, project: str) -> list[str]:
    """Ids of the complete models stored in ``project``."""
    return [m for m in list_dir(spark, project)
            if path_exists(spark, f"{model_path(project, m)}/{META}/_SUCCESS")]
