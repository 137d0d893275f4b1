"""Near copies of real records against a comparison of all pairs, and loads that run at once."""

from __future__ import annotations

import random

import pytest
from featuresynth.plans import seed as S
from featuresynth.tables import read_table


def test_of_two_loads_at_once_the_first_wins(spark, tables_dir, tmp_path):
    users, sessions = (read_table(spark, tables_dir, t) for t in ("users", "sessions"))
    base = str(tmp_path / "seed")
    late, early = S.SeedRun(spark, users, sessions, base), S.SeedRun(spark, users, sessions.limit(50), base)
    first = early.run()
    with pytest.raises(S.SeedConflict):
        late.run()
    assert S.current_version(spark, base) == first
    assert S.commit_log(spark, base).count() == 2
