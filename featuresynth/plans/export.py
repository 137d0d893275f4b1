"""Publishing the feature extract as a run-keyed CSV dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.features import feature_columns, limit_rows
from ..sources.csv import read_csv
from ..sources.publish import FEATURES_SUFFIX, publish_once, publish_run_keyed, run_key
from ..tables import FEATURES_SCHEMA

EXPORT_LIMIT = 5000


def export_features(spark: SparkSession, features: DataFrame, base: str, run_id: str,
                    limit: int | None = EXPORT_LIMIT, ordered: bool = False) -> DataFrame:
    """Write at most ``limit`` feature rows as ``{run_id}_booking_features.csv``; return them.

    Unordered, any rows may be chosen and an existing key is refused. Ordered, the rows with
    the smallest user ids are written, so a re-run writes the same bytes; it replaces only a
    missing or incomplete dataset. The rows returned are read back from what was written.
    """
    rows = feature_columns(limit_rows(features, limit, "user_id" if ordered else None))
    base = base.rstrip("/")
    if ordered:
        key = publish_once(spark, rows, base, run_key(run_id, FEATURES_SUFFIX))
    else:
        key = publish_run_keyed(rows, base, run_id, FEATURES_SUFFIX)
    return read_csv(spark, f"{base}/{key}", FEATURES_SCHEMA)
