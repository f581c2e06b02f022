"""Jobs for studios that plan a game: streamers to approach, audience per stream, estimated revenue, corrected and refreshed details."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ludolake.operators.cleaning import normalize_nulls
from ludolake.plans import cleaned, model, revenue_model, streams
from ludolake.plans.zone import Lake
from ludolake.schemas import RAW_SCHEMAS
from ludolake.sources import lake as lake_tables


def test_stream_sessions_match_a_plain_loop(spark, sf0001):
    polls = Lake.of(spark, sf0001).raw("stream_polls")
    seen, people = defaultdict(dict), {}
    for r in polls.collect():
        counts = seen[r.id, r.game_id]
        counts[r.snapshot_ts] = max(counts.get(r.snapshot_ts, 0), r.viewer_count)
        first = (r.snapshot_ts, r.user_id)
        people[r.id, r.game_id] = min(people.get((r.id, r.game_id), first), first)
    rows = streams.stream_sessions(spark, sf0001).collect()
    assert len(rows) == len(seen)
    for r in rows:
        counts = seen[r.id, r.game_id]
        assert (r.first_seen, r.last_seen, r.polls, r.peak_viewers, r.user_id) == (
            min(counts), max(counts), len(counts), max(counts.values()), people[r.id, r.game_id][1])
        assert r.hours_watched == pytest.approx(sum(counts.values()) / 6)
        assert r.mean_viewers == pytest.approx(sum(counts.values()) / len(counts))


@pytest.mark.parametrize("k", [1, 10])
def test_streamers_to_approach_match_a_plain_loop(spark, sf001, k):
    games = {r.steam_app_id: r for r in model.build_games(spark, sf001).collect() if r.genre1 is not None}
    by_title = {r.title: r for r in games.values()}
    viewers, own = {}, defaultdict(set)
    for r in Lake.of(spark, sf001).raw("stream_polls").collect():
        if game := by_title.get(r.game_name):
            at = (r.id, game.steam_app_id, r.snapshot_ts, game.genre1, r.user_id)
            viewers[at] = max(viewers.get(at, 0), r.viewer_count)
            own[game.steam_app_id].add(r.user_id)
    reach = defaultdict(lambda: defaultdict(int))
    for (_, _, _, genre, user), n in viewers.items():
        reach[genre][user] += n
    expected = set()
    for game in games.values():
        free = sorted((-n, user) for user, n in reach[game.genre1].items() if user not in own[game.steam_app_id])
        expected |= {(game.steam_app_id, rank, user, -n) for rank, (n, user) in enumerate(free[:k], 1)}
    found = [(r.steam_app_id, r["rank"], r.user_id, r.reach) for r in streams.streamers_to_approach(spark, sf001, k).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_corrections_follow_rules_in_order(spark, sf0001):
    details = cleaned.clean_store_details(spark, sf0001)
    some = details.filter("developer1 is not null and release_date is not null").first()
    rules = [("developer1", some.developer1[:3] + "%", "A\\B"), ("developer1", "A\\_", "C"), ("publisher1", "no such studio", "x")]
    fixed = {r.steam_app_id: r for r in cleaned.correct_store_details(spark, sf0001, rules, [some.steam_app_id]).collect()}
    assert len(fixed) == details.count()
    assert fixed[some.steam_app_id].developer1 == "C" and fixed[some.steam_app_id].release_date is None
    assert fixed[some.steam_app_id].corrected == 2
    for r in details.collect():
        if not (r.developer1 or "").startswith(some.developer1[:3]):
            now = fixed[r.steam_app_id]
            assert now.corrected == 0 and (now.title, now.publisher1, now.release_date) == (r.title, r.publisher1, r.release_date)


def test_correcting_twice_changes_nothing_more(spark, sf001):
    details = cleaned.clean_store_details(spark, sf001)
    once = cleaned.corrected_details_frame(details, cleaned.NAME_CORRECTIONS, cleaned.WRONG_RELEASE_DATES).drop("corrected")
    twice = cleaned.corrected_details_frame(once, cleaned.NAME_CORRECTIONS, cleaned.WRONG_RELEASE_DATES)
    assert twice.filter("corrected > 0").count() == 0


def test_csv_dump_comes_back_character_for_character(spark, sf0001, tmp_path):
    # Texts made up for this test.
    texts = ["a\r\nb", "c\rd", "\te, f ", ' "g" ', "h\\", '\\"i', "<b>日本</b>", "k" * 50_000, "NA", "", None, "na", '"', "l\n"]
    details = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], "ingest_seq long, name string, release_date_date string")
    columns = [tuple(c.strip().split(" ", 1)) for c in RAW_SCHEMAS["store_details_raw"].split(",")]
    details = lake_tables.conform_columns(details, columns)
    (details.repartition(3).write.option("header", True).option("escape", '"').option("emptyValue", "").option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{tmp_path}/dump"))
    loaded = lake_tables.import_csv_dump(spark, sf0001, f"{tmp_path}/dump", "store_details_raw")
    expected = {i: None if t in ("NA", "", None) else t for i, t in enumerate(texts)}
    assert {r.ingest_seq: r.name for r in loaded.collect()} == expected
    assert {r.ingest_seq: r.release_date_date for r in loaded.collect()} == expected
    assert loaded.dtypes == normalize_nulls(details).dtypes


def test_revenue_estimates_do_not_see_held_out_revenue(spark):
    # Games made up for this test: revenue follows the price.
    games = spark.range(3000).select(
        F.col("id").alias("steam_app_id"), F.concat(F.lit("Game "), "id").alias("title"),
        *[F.lit(None).cast("string").alias(c) for c in ["genre2", "genre3", "developer2", "developer3", "tag1", "tag2", "tag3"]],
        F.when(F.col("id") % 2 == 0, "Action").alias("genre1"), F.concat(F.lit("Studio "), F.col("id") % 700).alias("developer1"),
        F.lit("P").alias("publisher1"), F.lit(None).cast("date").alias("release_date"), F.lit(False).alias("is_free"), F.lit(0).alias("required_age"),
        F.when(F.col("id") % 50 != 0, F.col("id") % 60 + 1.0).alias("initial_price"), F.lit(True).alias("action"), F.lit(False).alias("adventure"))
    games = games.withColumn("revenue", (F.coalesce("initial_price", F.lit(5.0)) * 1000 * F.exp(F.sin("steam_app_id"))).cast("double"))
    learned, rest = games.filter("steam_app_id % 5 > 0"), games.filter("steam_app_id % 5 = 0")
    fitted = revenue_model.fit_revenue(learned, "revenue")
    found = revenue_model.estimate_revenue(rest, fitted, 1.0, 1e9).join(rest, "steam_app_id")
    error, spread = found.select(F.avg(F.abs(F.log("revenue") - F.log("estimated_revenue"))), F.avg(F.abs(F.log("revenue") - F.log(F.lit(30_000.0))))).first()
    assert error < 0.9 * spread
    assert found.filter("estimated_revenue > 0 and estimated_revenue < 1e10").count() == rest.count()
