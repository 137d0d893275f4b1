"""Zipped deliveries: odd values arrive unchanged, and damaged archives leave earlier tables alone."""

from __future__ import annotations

import zipfile

import pytest

from featuresynth.plans import seed as S
from featuresynth.sources import zipcsv
from featuresynth.tables import SESSIONS_COLUMNS, USERS_COLUMNS

NAMES = [c.name for c in SESSIONS_COLUMNS]


def archive(path, *members):
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as out:
        for i, text in enumerate(members):
            out.writestr(f"part-{i}.csv", text)


def test_values_arrive_unchanged_in_small_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(zipcsv, "BLOCK_BYTES", 200)
    lines = [f'u{i}," a, b ","x""y","line\nend",é,{i}' for i in range(50)] + ['u99,"",,,,']
    archive(tmp_path / "a.zip", "h1,h2,h3,h4,h5,h6\n" + "\n".join(lines) + "\n", "", "only,a,header,line,is,here\n")
    rows = [tuple(r) for r in zipcsv.read_zipped_csv(spark, f"{tmp_path}/*.zip", NAMES).collect()]
    assert sorted(rows)[:2] == [("u0", " a, b ", 'x"y', "line\nend", "é", "0"), ("u1", " a, b ", 'x"y', "line\nend", "é", "1")]
    assert len(rows) == 51 and ("u99", "", None, None, None, None) in rows


@pytest.mark.parametrize("damage", ["cut", "flipped"])
def test_a_damaged_archive_leaves_the_earlier_load(spark, tmp_path, damage):
    def user(name):
        return ",".join([name, "2020-01-02"] + [""] * (len(USERS_COLUMNS) - 2)) + "\n"

    header = ",".join(c.name for c in USERS_COLUMNS) + "\n"
    archive(tmp_path / "users.zip", header + user("u1") + user("u2"))
    good = tmp_path / "good"
    good.mkdir()
    archive(good / "1.zip", ",".join(NAMES) + "\n" + "u1,a,b,c,d,1.5\n" * 3 + "nobody,a,b,c,d,1\n")
    base = str(tmp_path / "tables")
    S.seed_from_files(spark, str(tmp_path / "users.zip"), f"{good}/*.zip", base)
    before = S.current_version(spark, base)
    assert S.read_sessions(spark, base).count() == 3

    # Made-up text that barely compresses, so that the damage hits a member and not the directory.
    archive(good / "2.zip", ",".join(NAMES) + "\n" + "".join(f"u2,{hash((i, 'x'))},b,c,d,2\n" for i in range(2000)))
    content = bytearray((good / "2.zip").read_bytes())
    if damage == "cut":
        content = content[:len(content) // 2]
    else:
        content[len(content) // 2] ^= 255
    (good / "2.zip").write_bytes(content)
    with pytest.raises(Exception):
        S.seed_from_files(spark, str(tmp_path / "users.zip"), f"{good}/*.zip", base)
    assert S.current_version(spark, base) == before and S.read_sessions(spark, base).count() == 3
