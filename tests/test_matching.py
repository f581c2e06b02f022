"""Matching of games without ids, measured against the ids it must not use."""

from __future__ import annotations

from pyspark.sql import functions as F

from ludolake.operators.linkage import learn_weights
from ludolake.plans import cleaned
from ludolake.plans.matching import match_games_without_ids, matched_games_frame
from ludolake.plans.zone import Lake


def test_weights_tell_matches_from_chance():
    patterns = [(3, (1, 1), 900), (3, (1, None), 80), (3, (0, 0), 30), (0, (0, 0), 500), (0, (0, 1), 20)]
    weights = learn_weights(patterns, [0.01, 0.1])
    assert weights[3, 1, 1] > 0.99 and weights[3, 1, None] > 0.95
    assert weights[3, 0, 0] < 0.5 and weights[0, 0, 0] < 0.01 and weights[0, 0, 1] < 0.5


def test_matches_are_right_and_ignore_ids(spark, sf001):
    found = match_games_without_ids(spark, sf001).collect()
    listing, usage = cleaned.clean_store_listing(spark, sf001), cleaned.clean_usage_stats(spark, sf001)
    known = {r[0] for r in usage.select("steam_app_id").collect()}
    matched = {r.steam_app_id: r.matched_app_id for r in found if r.matched_app_id is not None}
    assert len(found) == listing.count() and len(set(matched.values())) == len(matched)
    right = sum(a == b for a, b in matched.items())
    assert right >= 0.97 * len(matched) and right >= 0.95 * sum(r.steam_app_id in known for r in found)

    # Titles misspelled for the test, and other ids on one side.
    other = usage.withColumn("steam_app_id", 10**9 - F.col("steam_app_id")).withColumn(
        "title", F.when(F.length("title") > 12, F.concat(F.substring("title", 1, 5), F.expr("substring(title, 7)"))).otherwise(F.col("title")))
    again = {r.left_key: 10**9 - r.right_key for r in matched_games_frame(listing, other, Lake.of(spark, sf001).scratch).collect()}
    right = sum(a == b for a, b in again.items())
    assert right >= 0.97 * len(again) and right >= 0.9 * len(matched)
