"""Discovered rules against an exhaustive search of small tables."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from ludolake.operators import rules
from ludolake.plans.quality import discover_data_rules


def plain_rules(rows: list[dict], columns: list[str], most: int):
    def holds(s, target=None):
        seen = {}
        return all(seen.setdefault(tuple(r[c] for c in s), r[target] if target else i) == (r[target] if target else i) for i, r in enumerate(rows))

    def is_key(s):
        return holds(s) and all(r[c] is not None for r in rows for c in s)

    def smaller(s):
        return [part for n in range(len(s)) for part in combinations(s, n)]

    sets = [s for n in range(most + 1) for s in combinations(sorted(columns), n)] if rows else []
    keys = {s for s in sets if is_key(s) and not any(map(is_key, smaller(s)))}
    return keys, {(s, c) for s in sets if not is_key(s) for c in columns if c not in s and holds(s, c) and not any(holds(part, c) for part in smaller(s))}


@pytest.mark.parametrize("tried", [4, 1000])
def test_rules_equal_an_exhaustive_search(spark, monkeypatch, tried):
    monkeypatch.setattr(rules, "TRIED", tried)
    draw = random.Random(tried)
    for n in (0, 1, 12, 30):
        rows = [{"id": i, "half": i // 2, "name": draw.choice(["a", "b", None, ""]), "place": i % 2, "same": "x", "gap": i or None} for i in range(n)]
        for r in rows:
            r["town"] = (r["name"] or "none") + str(r["place"])
        df = spark.createDataFrame(rows, "id long, half long, name string, place int, same string, gap long, town string")
        keys, dependencies = rules.keys_and_dependencies(df)
        assert (set(keys), set(dependencies)) == plain_rules(rows, df.columns, 2)


def test_rules_of_the_model(spark, sf0001):
    found = {tuple(r) for r in discover_data_rules(spark, sf0001).collect()}
    assert {("key", "games", "steam_app_id", None, None), ("key", "games", "title", None, None),
            ("inclusion", "streamed_games", "steam_app_id", "games", "steam_app_id"),
            ("dependency", "streamed_games", "steam_app_id", "streamed_games", "title")} <= found


def test_inclusions_equal_set_comparisons(spark):
    tables = {"one": spark.createDataFrame([(1, "a", None), (2, None, None)], "x long, y string, z string"),
              "two": spark.createDataFrame([(1, "a"), (2, "b"), (3, "1")], "x long, y string")}
    assert rules.inclusions(tables) == [("one", "x", "two", "x"), ("one", "y", "two", "y")]


def test_only_values_that_can_decide_are_compared(spark):
    tables = {"links": spark.range(1, 1001).selectExpr("id", "id + 5000 AS poll"), "games": spark.range(1, 4).selectExpr("id AS game")}
    each = [("bigint", "links", "id"), ("bigint", "links", "poll"), ("bigint", "games", "game")]
    values = rules.compared_values(tables, each, [(1, 1000), (5001, 6000), (1, 3)], {(2, 0)})
    assert {(r["value"], r["in0"]) for r in values.collect()} == {("1", 3), ("2", 3), ("3", 3)}
    assert rules.inclusions(tables) == [("games", "game", "links", "id")]
