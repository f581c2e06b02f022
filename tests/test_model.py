"""The integrated model and the warehouse, checked against pandas brute force and key rules."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from ludolake.plans import cleaned, model, quality, warehouse


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def lake_dir(request):
    from conftest import data_root
    path = data_root() / request.param
    if not path.exists():
        pytest.skip(f"no {request.param} tables")
    return str(path)


@pytest.fixture(scope="module")
def frames(spark, lake_dir):
    sf001 = lake_dir
    get = lambda df: df.toPandas()
    return {
        "usage": get(cleaned.usage_stats_table(spark, sf001)),
        "owners": get(cleaned.clean_game_achievements(spark, sf001)),
        "details": get(cleaned.clean_store_details(spark, sf001)),
        "listing": get(cleaned.clean_store_listing(spark, sf001)),
        "games": get(model.build_games(spark, sf001)),
        "devs": get(model.build_developer_dimension(spark, sf001)),
        "links": get(model.build_developed_games(spark, sf001)),
        "streams": get(model.build_streamed_games(spark, sf001)),
        "media": get(model.build_has_same_genre(spark, sf001)),
        "fact": get(warehouse.build_fact_sheet(spark, sf001)),
        "movies": get(cleaned.clean_movies(spark, sf001)),
        "series": get(cleaned.clean_series(spark, sf001)),
    }


def brute_force_games(f) -> pd.DataFrame:
    u, a, d, l_ = f["usage"], f["owners"], f["details"], f["listing"]
    e = (u.merge(a, on="steam_app_id", how="left", suffixes=("", "_a"))
         .merge(d, on="steam_app_id", how="left", suffixes=("", "_d"))
         .merge(l_, on="steam_app_id", how="left", suffixes=("", "_l")))
    e["title"] = e["title"].where(e["title"].notna(), e["title_l"])
    e["total_ratings"] = e["total_ratings"].where(e["total_ratings"].notna(), e["total_nr_recommendations"])
    e["initial_price"] = e["initial_price"]
    e["rank"] = 1
    s = l_[~l_["steam_app_id"].isin(u["steam_app_id"])].copy()
    s["rank"] = 0
    rows = pd.concat([e[["steam_app_id", "title", "initial_price", "total_ratings",
                         "owners_estimation_gameachievements", "rank"]],
                      s[["steam_app_id", "title", "total_ratings", "rank"]]], ignore_index=True)
    rows = rows[rows["title"].notna()]
    rows = rows.sort_values(["rank", "steam_app_id"], ascending=False).drop_duplicates("title")
    rows["revenue_boxleiter"] = rows["initial_price"] * rows["total_ratings"] * 50
    rows["revenue_gameachievements"] = rows["initial_price"] * rows["owners_estimation_gameachievements"]
    return rows


def test_games_match_brute_force(frames):
    want = brute_force_games(frames).set_index("steam_app_id").sort_index()
    got = frames["games"].set_index("steam_app_id").sort_index()
    assert list(got.index) == list(want.index)
    assert (got["title"] == want["title"]).all()
    for c in ["revenue_boxleiter", "revenue_gameachievements", "total_ratings"]:
        np.testing.assert_allclose(got[c].astype(float), want[c].astype(float), rtol=1e-12, equal_nan=True)


def test_model_constraints_hold(spark, lake_dir):
    rows = {r.rule: r.violations for r in quality.check_model_constraints(spark, lake_dir).collect()}
    assert len(rows) == 10 and all(v == 0 for v in rows.values()), rows


def test_dense_ids(frames):
    devs = frames["devs"].sort_values("developer_id")
    assert list(devs["developer_id"]) == list(range(1, len(devs) + 1))
    names = list(devs["developer_name"])
    assert names == sorted(names, key=lambda s: s.encode("utf-8"))
    links = frames["links"].sort_values("developed_games_id")
    assert list(links["developed_games_id"]) == list(range(1, len(links) + 1))
    pairs = list(zip(links["steam_app_id"], links["developer_id"]))
    assert pairs == sorted(pairs)
    first = links.groupby("developer_id")["developed_games_id"].min()
    got = frames["devs"].set_index("developer_id")["developed_games_id"].dropna()
    assert (got.astype(int) == first.reindex(got.index)).all()


def test_links_cover_every_slot_once(frames):
    g = frames["games"]
    want = set()
    for r in g.itertuples():
        for name in {r.developer1, r.developer2, r.developer3} - {None}:
            if isinstance(name, str) and name:
                want.add((r.steam_app_id, name))
    got = set(zip(frames["links"]["steam_app_id"], frames["links"]["developer_name"]))
    assert got == want and len(frames["links"]) == len(want)


def test_has_same_genre_matches_brute_force(frames):
    g, mv, se = frames["games"], frames["movies"], frames["series"]
    rows = []
    for r in g.itertuples():
        month = None if pd.isna(r.release_date) else pd.Timestamp(r.release_date).replace(day=1)
        kinds = []
        for flag in ["action", "adventure", "action_and_adventure"]:
            if getattr(r, flag):
                kinds.append(("movie", mv[mv[flag]]))
        if r.action_and_adventure:
            kinds.append(("series", se[se["action_and_adventure"]]))
        for media, table in kinds:
            m = table[pd.to_datetime(table["release_date"]) == month] if month is not None else table.iloc[0:0]
            va = m["vote_average"].mean() if len(m) else None
            rows.append((r.steam_app_id, media, va, m["vote_count"].sum() if len(m) else None,
                         bool(va is not None and not np.isnan(va) and va > 6.55)))
    want = pd.DataFrame(rows, columns=["steam_app_id", "media", "va", "vc", "ok"]).set_index(["steam_app_id", "media"])
    got = frames["media"].set_index(["steam_app_id", "media"]).sort_index()
    want = want.sort_index()
    assert list(got.index) == list(want.index)
    np.testing.assert_allclose(got["movie_and_series_vote_average"].astype(float), want["va"].astype(float),
                               equal_nan=True)
    assert (got["has_successful_movie_or_serie"].values == want["ok"].values).all()
    order = frames["media"].sort_values("has_same_genre_id")
    keys = list(zip(order["game_title"], order["media"] == "series"))
    assert keys == sorted(keys, key=lambda k: (k[0].encode("utf-8"), k[1]))


def test_fact_fan_out(frames):
    d = frames["links"].groupby("steam_app_id").size()
    s = frames["streams"].groupby("steam_app_id").size()
    g = frames["games"]["steam_app_id"]
    expected = sum(max(d.get(i, 0), 1) * max(s.get(i, 0), 1) for i in g)
    assert len(frames["fact"]) == expected


def test_indie_top_five_counts_each_game_once(spark, lake_dir, frames):
    sf001 = lake_dir
    f = frames["fact"]
    rows = f[(f["developer_type"] == "indie") & f["developer_name"].notna() & f["revenue_boxleiter"].notna()]
    per = rows.drop_duplicates(["developer_name", "steam_app_id"]).groupby("developer_name")["revenue_boxleiter"].sum()
    per = per.reset_index().sort_values(["revenue_boxleiter", "developer_name"], ascending=[False, True]).head(5)
    got = warehouse.top_indie_developers_by_revenue(spark, sf001).orderBy("rank").toPandas()
    assert list(got["developer_name"]) == list(per["developer_name"])
    np.testing.assert_allclose(got["revenue"], per["revenue_boxleiter"], rtol=1e-9)
    assert list(got["rank"]) == list(range(1, len(got) + 1))


def test_views_match_pandas(spark, lake_dir, frames):
    sf001 = lake_dir
    f = frames["fact"]
    top = warehouse.consultant_top_title(spark, sf001).toPandas().set_index("title").sort_index()
    want = f.groupby("title")[["revenue_boxleiter", "viewer_count"]].mean()
    want = want[want["revenue_boxleiter"].notna()].sort_index()
    assert list(top.index) == list(want.index)
    np.testing.assert_allclose(top["viewer_count"].astype(float), want["viewer_count"].astype(float), equal_nan=True)
    viewed = warehouse.top_viewed_games(spark, sf001).toPandas()
    per = f[f["viewer_count"].notna()].drop_duplicates("streamed_games_id")
    want_v = per.groupby(["title", "user_name", "language"], dropna=False)["viewer_count"].sum()
    assert len(viewed) == len(want_v) and abs(viewed["viewers"].sum() - want_v.sum()) < 1e-6
    kpi = warehouse.consultant_general_kpi(spark, sf001).count()
    assert kpi == len(f[["title", "is_free", "developer_type", "revenue_boxleiter"]].drop_duplicates())
    rel = warehouse.genres_by_release(spark, sf001).toPandas()
    assert (pd.to_datetime(rel["release_date"]) > pd.Timestamp("2000-01-01")).all()


def test_streams_match_on_game_name_only(frames, spark, lake_dir):
    sf001 = lake_dir
    polls = cleaned.clean_stream_polls(spark, sf001).toPandas()
    titles = set(frames["games"]["title"])
    assert len(frames["streams"]) == polls["game_name"].isin(titles).sum()
    ids = frames["streams"].sort_values("ingest_seq")["streamed_games_id"]
    assert list(ids) == list(range(1, len(ids) + 1))


def test_metrics_are_published(spark, lake_dir, frames):
    from ludolake.plans.zone import Lake
    cleaned.clean_game_achievements(spark, lake_dir)
    table = {r.metric: r.value for r in Lake.of(spark, lake_dir).metrics_table().collect()}
    assert {"store_details.unparsed_release_texts", "games.duplicate_ids", "games.duplicate_titles",
            "owner_lines.quarantined"} <= set(table)
    assert table["games.duplicate_ids"] == 0 and table["owner_lines.quarantined"] > 0


def test_constraint_rules_catch_violations(spark):
    # Made-up model rows that break one rule each.
    games = spark.createDataFrame([(1, "A"), (1, "B"), (None, "C"), (4, "C")], "steam_app_id bigint, title string")
    devs = spark.createDataFrame([(1, "x" * 300), (1, "Dup"), (3, "Dup")], "developer_id bigint, developer_name string")
    links = spark.createDataFrame([(1, 1), (9, 1), (4, 8)], "steam_app_id bigint, developer_id bigint")
    streams = spark.createDataFrame([(7,)], "steam_app_id bigint")
    media = spark.createDataFrame([(4,), (5,)], "steam_app_id bigint")
    counts = {name: rows.count() for name, rows in quality.constraint_violations(games, devs, links, streams, media)}
    assert counts == {"games_id_not_null": 1, "games_id_unique": 2, "games_title_unique": 2,
                      "developers_id_unique": 2, "developers_name_unique": 2, "developers_name_length": 1,
                      "developed_games_game_fk": 1, "developed_games_developer_fk": 1,
                      "streamed_games_game_fk": 1, "has_same_genre_game_fk": 1}
