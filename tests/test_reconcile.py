"""Reconciliation jobs against plain dictionaries, and removal of outdated zone tables."""

from __future__ import annotations

import math
import shutil

import pytest

from ludolake.functions.text import clean_company_name, cut_at_marker
from ludolake.plans.zone import Lake


def first_of_each(rows, key: str) -> dict:
    """The first row of each key in the given order."""
    found = {}
    for row in rows:
        found.setdefault(row[key], row)
    return found


def test_outdated_tables_go_on_request(spark, sf0001, tmp_path):
    shutil.copy(f"{sf0001}/studios_raw.parquet", tmp_path / "studios_raw.parquet")
    folder = str(tmp_path)
    before = Lake.of(spark, folder)
    old = before.write(before.raw("studios_raw"), "studios")
    assert Lake.drop_outdated(spark, folder) == 0 and old.count() > 0
    shutil.copy(f"{sf0001}/films_raw.parquet", tmp_path / "films_raw.parquet")
    after = Lake.of(spark, folder)
    new = after.write(after.raw("studios_raw"), "studios")
    assert old.count() == new.count()
    assert Lake.drop_outdated(spark, folder) == 1 and new.count() > 0
    with pytest.raises(Exception, match="(?i)not.*exist"):
        spark.read.parquet(before.path("studios"))
