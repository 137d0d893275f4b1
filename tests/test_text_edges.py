"""Text that looks almost like a value, and text that looks like SQL."""

from __future__ import annotations
from featuresynth.functions.parsing import parse_compact_timestamp, parse_date, parse_timestamp
from featuresynth.operators import constraints as C
from featuresynth.tables import USERS_COLUMNS, USERS_TEXT_SCHEMA


def test_a_trailing_line_end_is_no_date(spark):
    rows = spark.createDataFrame([("2021-02-03\n", "20200101000000\n"), ("2021-02-03", "20200101000000")],
                                 "day string, moment string")
    found = rows.select(parse_date("day"), parse_timestamp("day"), parse_compact_timestamp("moment")).collect()
    assert [[v is None for v in row] for row in found] == [[True] * 3, [False] * 3]


def test_fields_over_the_line_length_reject_a_users_line(spark):
    """A padded age still parses, but a line holds at most 255 characters a field."""
    columns = [c.name for c in USERS_COLUMNS]

    def line(**values):
        return tuple(values.get(c) for c in columns)

    users = spark.createDataFrame([line(id="a", age=" " * 300 + "35"), line(id="b", date_account_created="x" * 300),
                                   line(id="c", age="35")], USERS_TEXT_SCHEMA)
    assert {r.id: r.reason for r in C.users_quarantine(users).collect()} == {"a": "too_long", "b": "too_long"}
    assert [r.id for r in C.accepted_users(users).collect()] == ["c"]
