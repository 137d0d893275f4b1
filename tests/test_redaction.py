"""Redaction policy fit and apply on small invented records, plus the laws it must keep."""

from __future__ import annotations

import os

import pytest
from featuresynth.plans import models
from featuresynth.plans import redact as RP
from featuresynth.tables import read_table

# Invented personal data for the test: documentation domains, 555 numbers, test card numbers.
PEOPLE = [
    (1, "Person One", "one@example.com", "write to a.b@example.org or c@example.net"),
    (2, "Person Two", "two@example.com", "card 4111 1111 1111 1111 and id 000-12-3456"),
    (3, None, None, "call +1 (202) 555-0100!!"),
    (4, "Person Four", "four@example.com", "connecté192.0.2.7"),
    (5, "Person Five", "five@example.com", "order 12345 of 2020-03-01 uses version 1.2.3"),
]
REDACTED = [
    (1, "[NAME]", "[EMAIL]", "write to [EMAIL] or [EMAIL]"),
    (2, "[NAME]", "[EMAIL]", "card [CARD] and id [SSN]"),
    (3, None, None, "call [PHONE]!!"),
    (4, "[NAME]", "[EMAIL]", "connecté[IP]"),
    (5, "[NAME]", "[EMAIL]", "order 12345 of 2020-03-01 uses version 1.2.3"),
]
SCHEMA = "id long, full_name string, email string, note string"


@pytest.fixture(scope="module")
def people(spark):
    return spark.createDataFrame(PEOPLE, SCHEMA)


def test_golden_redaction_through_saved_policy(spark, people, tmp_path):
    rules_df = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "pii_rules")
    out = RP.redact(spark, people, rules_df, str(tmp_path / "project"))
    assert sorted(tuple(r) for r in out.collect()) == REDACTED


def test_unknown_model_id_fails(spark, tmp_path):
    with pytest.raises(models.ModelNotFound):
        RP.load_policy(spark, str(tmp_path / "none"), "missing")
