"""Run-log states, publish keys and reply fields."""

from __future__ import annotations

import pytest


def test_json_field(spark):
    from featuresynth.functions.json import json_field

    # Made-up reply bodies for the test.
    df = spark.createDataFrame([('{"project": {"_id": "p1"}}',), ('note {"project": {"_id": "p2"}}',),
                                ('{"project": {"_id": "p3"', ), (None,)], "body string")
    assert [r[0] for r in df.select(json_field("body", "$.project._id")).collect()] == ["p1", None, None, None]
