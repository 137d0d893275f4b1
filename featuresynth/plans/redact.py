"""The redaction job: fit a policy on records, store it, reload it and apply it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import redaction as RD
from ..sources.csv import read_csv_text, write_csv
from . import models


@dataclass(frozen=True)
class FittedPolicy:
    """A stored redaction policy: its location, whole-cell decisions and rules."""

    project: str
    model_id: str
    cells: dict[str, str]
    rules: list[RD.Rule]


def fit_and_save(spark: SparkSession, records: DataFrame, rules: DataFrame, project: str,
                 model_id: str | None = None) -> tuple[str, DataFrame]:
    """Fit a policy on ``records`` and store it (policy and rules) under ``project``."""
    enabled = RD.enabled_rules(rules)
    policy = RD.fit_policy(records, enabled)
    model_id = model_id or models.new_model_id()
    models.save_model(spark, project, model_id,
                      {"policy": policy, "rules": RD.rules_frame(spark, enabled)},
                      {"kind": "redaction_policy", "columns": records.columns})
    return model_id, policy


def load_policy(spark: SparkSession, project: str, model_id: str) -> FittedPolicy:
    """Reload a stored policy; its small tables are read on the driver."""
    tables, _ = models.load_model(spark, project, model_id)
    return FittedPolicy(project, model_id, RD.cell_entities(tables["policy"]),
                        RD.enabled_rules(tables["rules"]))


def apply_policy(records: DataFrame, policy: FittedPolicy, check_cards: bool = False) -> DataFrame:
    """Redact ``records`` with a reloaded policy."""
    return RD.apply_policy(records, policy.cells, policy.rules, check_cards)


def redact(spark: SparkSession, records: DataFrame, rules: DataFrame, project: str,
           check_cards: bool = False) -> DataFrame:
    """Fit on ``records``, store the policy, reload it and apply the reloaded policy."""
    model_id, _ = fit_and_save(spark, records, rules, project)
    return apply_policy(records, load_policy(spark, project, model_id), check_cards)


# A number as a program writes it; 007 is text.
PLAIN_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?\z"


def number_columns(records: DataFrame) -> list[str]:
    """Text columns that hold nothing but plain numbers and NULL, and at least one number."""
    counts = records.agg(*[F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(records.columns)],
                         *[F.count_if(F.col(c).rlike(PLAIN_NUMBER)).alias(f"m{i}")
                           for i, c in enumerate(records.columns)]).first()
    return [c for i, c in enumerate(records.columns) if counts[f"n{i}"] and counts[f"n{i}"] == counts[f"m{i}"]]


def redact_csv(spark: SparkSession, source: str, rules: DataFrame, project: str,
               destination: str | None = None, check_cards: bool = False) -> DataFrame:
    """The redaction job on a CSV file without a schema: read, fit, store, reload, apply.

    Values stay the text they are in the file, so codes such as ``007`` and dates come back unchanged.
    Columns of plain numbers are not searched for patterns; a whole-cell entity makes them NULL. The
    redacted records are written as CSV to ``destination`` when one is given.
    """
    records = read_csv_text(spark, source)
    model_id, _ = fit_and_save(spark, records, rules, project)
    policy = load_policy(spark, project, model_id)
    numbers = number_columns(records)
    texts = [c for c in records.columns if c not in numbers]
    # Columns within a struct are left alone by the rules.
    out = apply_policy(records.select(*texts, F.struct(F.lit(0), *numbers).alias("_numbers")), policy, check_cards)
    out = out.select(*[F.col(c) if c in texts else
                       (F.lit(None).cast("string") if c in policy.cells else F.col("_numbers")[c]).alias(c)
                       for c in records.columns])
    if destination is not None:
        write_csv(out, destination)
    return out
