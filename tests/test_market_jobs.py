"""Store history, streamer reach, influence, unusual games and film comparisons against plain versions."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from ludolake.operators.influence import influence_scores
from ludolake.plans.film_effect import comparison_games
from ludolake.plans.history import VALUES, store_details_history
from ludolake.plans.model import build_games
from ludolake.plans.reach import months_and_span, reach_frame, refresh_summaries, streamer_reach
from ludolake.plans.unusual import unusual_games_frame
from ludolake.plans.zone import Lake
from ludolake.sources.tables import read_raw


def test_history_equals_a_plain_loop_after_each_landing(spark, odd_dir, tmp_path):
    rows = read_raw(spark, odd_dir, "store_details_raw")
    middle = rows.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY ingest_seq)")).first()[0]
    # The last landing holds rows from before the second one.
    for seen in ["ingest_seq % 5 <> 0 AND ingest_seq < {0}", "ingest_seq % 5 <> 0 AND ingest_seq >= {0}", "ingest_seq % 5 = 0"]:
        rows.where(seen.format(middle)).write.mode("append").parquet(f"{tmp_path}/store_details_raw.parquet")
        got = {(r.steam_appid, r.version): r for r in store_details_history(spark, str(tmp_path), f"{tmp_path}/history").collect()}
        expected = defaultdict(list)
        for r in spark.read.parquet(f"{tmp_path}/store_details_raw.parquet").orderBy("ingest_seq").collect():
            versions, values = expected[r.steam_appid], [r[c] for c in VALUES.values()]
            if versions and versions[-1][0] == values:
                versions[-1][2] = r.ingest_seq
            else:
                versions.append([values, r.ingest_seq, r.ingest_seq])
        assert len(got) == sum(map(len, expected.values()))
        for app, versions in expected.items():
            for i, (values, first, last) in enumerate(versions):
                row, old = got[app, i + 1], versions[i - 1][0][3] if i else None
                assert ([row[c] for c in VALUES], row.first_seq, row.last_seq, row.is_current) == (values, first, last, i == len(versions) - 1)
                assert row.price_change == (None if old is None or values[3] is None else values[3] - old)


def test_reach_is_close_to_exact_counts(spark, sf001, tmp_path):
    polls = read_raw(spark, sf001, "stream_polls")
    polls.where("ingest_seq % 3 > 0").write.parquet(f"{tmp_path}/stream_polls-1.parquet")
    refresh_summaries(spark, str(tmp_path), f"{tmp_path}/store")
    polls.where("ingest_seq % 3 < 2").write.parquet(f"{tmp_path}/stream_polls-2.parquet")
    both = refresh_summaries(spark, str(tmp_path), f"{tmp_path}/store")
    days = [r[0] for r in polls.select(F.to_date("snapshot_ts")).distinct().collect()]
    ranges = months_and_span(days)
    people = defaultdict(set)
    for r in polls.select(F.to_date("snapshot_ts").alias("day"), "game_id", "user_id").where("game_id <> 0").distinct().collect():
        for first, last in ranges:
            if first <= r.day <= last:
                people[first, last, r.game_id].add(r.user_id)
    for found in (streamer_reach(spark, sf001), reach_frame(both, ranges)):
        counts = {(r.first_date, r.last_date, r.game_id): r.streamers for r in found.collect()}
        assert counts.keys() == people.keys()
        off = [abs(counts[k] - len(p)) <= max(1, 0.05 * len(p)) for k, p in people.items()]
        assert mean(off) >= 0.95


def test_months_and_span():
    assert months_and_span([]) == []
    assert sorted(months_and_span([date(2024, 2, 3), date(2023, 12, 31)])) == [
        (date(2023, 12, 1), date(2023, 12, 31)), (date(2023, 12, 31), date(2024, 2, 3)), (date(2024, 2, 1), date(2024, 2, 29))]


def test_influence_solves_its_equations(spark, sf0001):
    draw = random.Random(2)
    links = {(draw.randrange(30), draw.randrange(8) ** 2 // 8): (draw.randrange(1, 9), draw.choice([0, 0, 5, 70])) for _ in range(70)}
    links[99, 99] = (1, 0)  # a pair without any other link
    frame = spark.createDataFrame([(*k, *map(float, v)) for k, v in links.items()], '`left` long, `right` long, to_right double, to_left double')
    people, games = influence_scores(frame, Lake.of(spark, sf0001).scratch)
    nodes = sorted({("left", a) for a, _ in links} | {("right", b) for _, b in links})
    at, moves = {node: i for i, node in enumerate(nodes)}, np.zeros((len(nodes), len(nodes)))
    for (a, b), (polls, viewers) in links.items():
        moves[at["right", b], at["left", a]] = polls
        moves[at["left", a], at["right", b]] = viewers
    for (side, node), i in at.items():
        if not moves[:, i].any():
            moves[[at["left", a] for a, b in links if b == node and side == "right"], i] = 1
    expected = np.linalg.solve(np.eye(len(nodes)) - 0.85 * moves / moves.sum(0), np.full(len(nodes), 0.15 / len(nodes)))
    got = {("left", r.left): r.score for r in people.collect()} | {("right", r.right): r.score for r in games.collect()}
    assert got.keys() == at.keys() and all(got[n] == pytest.approx(expected[i], rel=1e-8) for n, i in at.items())
    nobody = influence_scores(frame.limit(0), Lake.of(spark, sf0001).scratch)
    assert [side.count() for side in nobody] == [0, 0]


def test_prices_in_the_wrong_unit_are_unusual(spark, sf001):
    """Prices of a few games are multiplied by 100 for the test."""
    games = build_games(spark, sf001)
    wrong = F.coalesce((F.col("initial_price") > 0) & (F.pmod(F.xxhash64("steam_app_id"), F.lit(60)) == 7), F.lit(False))
    scaled = ["initial_price", "current_price", "revenue_boxleiter", "revenue_gameachievements"]
    changed = Lake.of(spark, sf001).scratch(games.withColumns({c: F.when(wrong, F.col(c) * 100).otherwise(F.col(c)) for c in scaled}).withColumn("wrong", wrong), "wrong_prices")
    found = unusual_games_frame(changed, Lake.of(spark, sf001).scratch).join(changed.select("steam_app_id", "wrong"), "steam_app_id").collect()
    assert sorted(r["rank"] for r in found) == list(range(1, games.count() + 1)) and all(0 <= r.unusualness <= 1 for r in found)
    assert sorted(found, key=lambda r: r["rank"]) == sorted(found, key=lambda r: (-r.unusualness, r.steam_app_id))
    assert mean(r["rank"] <= len(found) / 10 for r in found if r.wrong) >= 0.7


def test_similar_games_show_a_planted_effect(spark, sf0001):
    """Made-up games: dear, recent ones earn more and have a film more often, which the plain difference mistakes for the film's effect."""
    draw, rows = random.Random(4), []
    for app in range(3000):
        year, price = draw.randrange(2005, 2025), draw.choice([0.99, 4.99, 9.99, 19.99, 59.99])
        film = draw.random() < (year - 2000) / 60 + price / 150
        rows.append((app, film, app % 3 == 0, False, False, year, price, np.log(price) + year / 5 + 0.5 * film + draw.gauss(0, 0.3)))
    rows.append((3000, True, False, True, False, 2020, 9.99, 1.0))  # no other game has its flags
    games = spark.createDataFrame([(*r[:-1], float(r[-1])) for r in rows],
                                  "steam_app_id long, flag boolean, action boolean, adventure boolean, action_and_adventure boolean, year int, price double, revenue double")
    pairs = comparison_games(games, Lake.of(spark, sf0001).scratch).collect()
    by_app = {r[0]: r for r in rows}
    with_film = [r for r in rows if r[1]]
    assert 0.95 * len(with_film) <= len(pairs) == len({p.steam_app_id for p in pairs}) < len(with_film)
    assert all(by_app[p.steam_app_id][1:5] == (True, *by_app[p.comparison_app_id][2:5]) and not by_app[p.comparison_app_id][1] for p in pairs)
    effect = mean(by_app[p.steam_app_id][-1] - by_app[p.comparison_app_id][-1] for p in pairs)
    plain = mean(r[-1] for r in with_film) - mean(r[-1] for r in rows if not r[1])
    assert abs(effect - 0.5) < 0.1 < abs(plain - 0.5)
    assert comparison_games(games.limit(0), Lake.of(spark, sf0001).scratch).count() == 0
