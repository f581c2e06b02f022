"""Studio spellings, details at the time of a poll and links of late games, against plain loops."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ludolake.functions.text import clean_company_name, clean_title, cut_at_marker
from ludolake.operators.similarity import character_triples, similar_sets
from ludolake.plans.aliases import find_studio_aliases
from ludolake.plans.model import build_streamed_games
from ludolake.plans.streams import streams_with_details_then
from ludolake.plans.zone import Lake


def triples(text: str) -> frozenset[str]:
    return frozenset(text[i:i + 3] for i in range(len(text) - 2)) or frozenset([text])


def test_studio_aliases_equal_all_pairs(spark, sf001):
    rows = {r.name: r for r in find_studio_aliases(spark, sf001).collect()}
    core = F.lower(F.regexp_replace(clean_company_name(cut_at_marker("name")), r"(?U)\s+", " "))
    cores = dict(spark.createDataFrame([(n,) for n in rows], "name string").select("name", core).collect())
    sets = {c: triples(c) for c in cores.values()}
    group = {c: c for c in sets}

    def root(c: str) -> str:
        while group[c] != c:
            c = group[c]
        return c

    pairs = {(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    for a, b in pairs:
        group[root(a)] = root(b)
    members = defaultdict(list)
    for name, c in cores.items():
        members[root(c)].append(name)
    for names in members.values():
        studio = min(names, key=lambda n: (len(n), n.encode()))
        assert all((rows[n].studio, rows[n].spellings) == (studio, len(names)) for n in names)
    assert {x for r in spark.read.parquet(Lake.of(spark, sf001)._paths["reports/alike_studio_names"]).collect() for x in r[:2]} <= set(rows)
    frame = spark.createDataFrame([(c,) for c in sets], "core string").withColumn("items", character_triples(F.col("core")))
    joined = similar_sets(frame, "core", "items", 0.8, Lake.of(spark, sf001).scratch)
    assert {(r.left, r.right) for r in joined.collect()} == pairs
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


@pytest.mark.parametrize("share", [0.4, 0.5, 0.6, 0.8])
def test_few_sets_meet_without_being_similar(spark, sf001, share):
    """Titles made up for the test from few words, as all titles of a large store are."""
    draw = random.Random(5)
    words = ["amber", "broken", "canyon", "deep", "endless", "falcon", "grand", "hollow", "iron", "jungle", "lost", "mystic", "nomads", "orbit", "quiet", "rebels"]
    titles = sorted({" ".join(draw.choices(words, k=draw.choice([1, 2, 4, 4, 5]))) for _ in range(700)} | {"a", "ab", "amb", "ambe", "amber canyn"})
    sets = {t: triples(t) for t in titles}
    written = {}

    def keep(df, label):
        written[label] = Lake.of(spark, sf001).scratch(df, label)
        return written[label]

    frame = spark.createDataFrame([(t,) for t in titles], "core string").withColumn("items", character_triples(F.col("core")))
    found = {(r.left, r.right): r.share for r in similar_sets(frame, "core", "items", share, keep).collect()}
    shares = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in combinations(titles, 2)}
    assert found == {pair: s for pair, s in shares.items() if s >= share}
    if share >= 0.5:
        assert written["met_sets"].count() <= len(shares) // 20
