"""Warehouse views and research outputs against pandas and NumPy over the same zone tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from helpers import canonical, spark_rows
from ludolake.plans import cleaned, model, research, warehouse


@pytest.fixture(scope="module")
def z(spark, sf001):
    return {
        "fact": warehouse.build_fact_sheet(spark, sf001).toPandas(),
        "frame": model.analysis_frame(spark, sf001).toPandas(),
        "games": model.build_games(spark, sf001).toPandas(),
        "streams": model.build_streamed_games(spark, sf001).toPandas(),
        "devs": cleaned.clean_developers(spark, sf001).toPandas(),
    }


def same(spark_df, pdf, digits=4):
    got = canonical(spark_rows(spark_df), digits)
    want = canonical(pdf[list(spark_df.columns)].astype(object).where(pdf[list(spark_df.columns)].notna(), None), digits)
    assert got == want


def test_line_charts_and_distinct_views(spark, sf001, z):
    f = z["fact"]
    g = f.groupby(["title", "release_date", "developer_type"], dropna=False)
    box = g[["revenue_boxleiter", "average_playtime_forever"]].mean().reset_index()
    box = box.rename(columns={"revenue_boxleiter": "boxleiter_revenue", "average_playtime_forever": "playtime"})
    same(warehouse.consultant_line_chart_boxleiter(spark, sf001), box.dropna(subset=["boxleiter_revenue", "playtime"]))
    own = g[["revenue_gameachievements", "average_playtime_forever"]].mean().reset_index().rename(
        columns={"revenue_gameachievements": "game_achievements_revenue", "average_playtime_forever": "playtime"})
    same(warehouse.consultant_line_chart_owner_revenue(spark, sf001),
         own.dropna(subset=["game_achievements_revenue", "playtime"]))
    same(warehouse.consultant_title(spark, sf001), f[["title"]].drop_duplicates())
    rev = ["revenue_gameachievements", "revenue_gamestats", "revenue_boxleiter"]
    same(warehouse.revenue_by_genre_view(spark, sf001),
         f[f["genre1"].notna() & (f["genre1"] != "NULL")][["title", "genre1", "genre2", *rev]].drop_duplicates())
    tag_cols = ["title", "genre1", "genre2", "tag1", "tag2", "tag3", "total_ratings_steam", *rev]
    same(warehouse.revenue_by_tag_view(spark, sf001),
         f[f["tag1"].notna() & (f["tag1"] != "NULL")][tag_cols].drop_duplicates())
    cols = ["developer_name", "title", "city", "country", "release_date", "revenue_boxleiter", "genre1"]
    rows = f.dropna(subset=["city", "country", "release_date", "revenue_boxleiter", "genre1"])[cols]
    assert warehouse.developer_country_rows(spark, sf001).count() == len(rows)
    same(warehouse.developer_country_rows(spark, sf001), rows)


def test_sums_per_game_views(spark, sf001, z):
    f = z["fact"]
    r = f[(f["developer_type"] == "indie") & f["developer_name"].notna() & f["total_ratings_steam"].notna()]
    per = r.drop_duplicates(["developer_name", "steam_app_id"]).groupby("developer_name")["total_ratings_steam"].sum()
    per = per.reset_index().sort_values(["total_ratings_steam", "developer_name"], ascending=[False, True]).head(5)
    got = warehouse.top_indie_developers_by_rating(spark, sf001).orderBy("rank").toPandas()
    assert list(got["developer_name"]) == list(per["developer_name"])
    c = f[f["country"].notna() & f["genre1"].notna()].drop_duplicates(["country", "genre1", "steam_app_id"])
    want = c.groupby(["country", "genre1"])["revenue_boxleiter"].sum(min_count=1).reset_index().rename(
        columns={"revenue_boxleiter": "boxleiter"})
    same(warehouse.revenue_by_country_genre(spark, sf001), want)


def test_research_questions(spark, sf001, z):
    fr = z["frame"]
    same(research.genre_value_counts(spark, sf001),
         fr[fr["genre1"].notna()].groupby("genre1").size().reset_index(name="games"))
    rows = fr[fr["revenue_boxleiter"].notna() & fr["genre1"].notna()]
    rows = rows[~rows["genre1"].isin(research.EXCLUDED_REVENUE_GENRES)]
    want = rows.groupby("genre1")["revenue_boxleiter"].agg(["count", "sum", "mean", "median", "std"]).reset_index()
    want.columns = ["genre1", "games", "revenue_sum", "revenue_mean", "revenue_median", "revenue_stddev"]
    same(research.revenue_by_genre(spark, sf001), want, digits=2)
    pts = fr[fr["genre1"].notna() & fr["release_date"].notna() & (fr["revenue_boxleiter"] > 0)]
    assert research.revenue_over_time(spark, sf001).count() == len(pts)
    s = z["streams"].groupby("steam_app_id")["viewer_count"].agg(["sum", "count"]).reset_index()
    g = z["games"][z["games"]["revenue_boxleiter"] > 0][["steam_app_id", "title", "revenue_boxleiter", "positivity"]]
    vv = g.merge(s, on="steam_app_id").rename(columns={"sum": "viewers", "count": "polls"})
    same(research.viewers_vs_revenue(spark, sf001), vv)


def media_logs(fr):
    m = fr[fr["revenue_boxleiter"].notna() & fr["has_successful_movie_or_serie"].notna()
           & (fr["revenue_boxleiter"] != 0)].copy()
    whole = np.trunc(m["revenue_boxleiter"])
    m["log"] = np.where(whole > 0, np.log(whole.where(whole > 0, 1)), np.nan)
    return m


def test_media_effect_statistics(spark, sf001, z):
    m = media_logs(z["frame"])
    flag = m["has_successful_movie_or_serie"].astype(bool)
    t, f_ = m[flag], m[~flag]
    s = research.media_effect_summary(spark, sf001).collect()[0]
    assert (s.n_true, s.n_false) == (len(t), len(f_))
    assert s.mean_false == pytest.approx(f_["revenue_boxleiter"].mean(), abs=0.5)
    assert s.median_false == pytest.approx(round(f_["revenue_boxleiter"].median()), abs=0.5)
    lt, lf = t["log"].dropna(), f_["log"].dropna()
    v = research.media_effect_variance_ratio(spark, sf001).collect()[0]
    assert (v.n_true, v.n_false) == (len(lt), len(lf))
    assert v.var_false == pytest.approx(np.var(lf), rel=1e-9)
    hist = research.revenue_histogram(spark, sf001).orderBy("bin").toPandas()
    counts, _ = np.histogram(pd.concat([lt, lf]), bins=50)
    assert list(hist["count"]) == list(counts)
    qq = research.log_revenue_qq_points(spark, sf001).orderBy("i").toPandas()
    np.testing.assert_allclose(qq["sample"], sorted(pd.concat([lt, lf])), rtol=1e-13)
    sw = research.log_revenue_shapiro_wilk(spark, sf001).collect()[0]
    assert sw.n == len(lt) + len(lf) and 0 < sw.w <= 1


def test_profiles(spark, sf001, z):
    g = z["games"]
    prof = {r.column_name: (r.data_type, r.rows, r.nulls) for r in research.games_null_profile(spark, sf001).collect()}
    assert all(prof[c][1] == len(g) and prof[c][2] == int(g[c].isna().sum()) for c in g.columns)
    desc = research.describe_games_numeric(spark, sf001).toPandas().set_index("column_name")
    for c in ["total_ratings", "initial_price", "ccu"]:
        vals = g[c].dropna().astype(float)
        assert desc.loc[c, "count"] == len(vals)
        np.testing.assert_allclose(desc.loc[c, ["q1", "median", "q3"]].astype(float),
                                   np.percentile(vals, [25, 50, 75]), rtol=1e-9)
    text = research.describe_text_columns(spark, sf001).toPandas().set_index(["table_name", "column_name"])
    vc = g["genre1"].dropna().value_counts()
    top = sorted(vc[vc == vc.max()].index)[0]
    assert tuple(text.loc[("games", "genre1"), ["count", "distinct", "top", "freq"]]) == \
        (vc.sum(), len(vc), top, vc.max())
    countries = research.top_developer_countries(spark, sf001).toPandas()
    vc = z["devs"]["country"].dropna().value_counts().reset_index()
    vc.columns = ["value", "count"]
    vc = vc.sort_values(["count", "value"], ascending=[False, True]).head(11)
    got = countries[countries["column"] == "country"].sort_values("rank")
    assert list(got["value"]) == list(vc["value"]) and list(got["count"]) == list(vc["count"])


def test_scatter_bins(spark, sf001, z):
    fr = z["frame"]
    got = research.scatter_matrix_bins(spark, sf001).toPandas()
    x, y = "total_ratings", "positivity"
    both = fr[[x, y]].dropna().astype(float)
    h, _, _ = np.histogram2d(both[x], both[y], bins=10,
                             range=[[fr[x].min(), fr[x].max()], [fr[y].min(), fr[y].max()]])
    cells = got[(got["x_col"] == x) & (got["y_col"] == y)]
    assert cells["count"].sum() == len(both)
    for r in cells.itertuples():
        assert h[r.x_bin - 1, r.y_bin - 1] == r.count
    assert len(got.groupby(["x_col", "y_col"])) == 30 or math.isnan(fr[x].max())


def test_developer_portfolio(spark, sf001, z):
    links = model.build_developed_games(spark, sf001).toPandas()
    rows = links.merge(z["games"][["steam_app_id", "revenue_boxleiter", "positivity"]], on="steam_app_id")
    want = rows.groupby("developer_id").agg(games=("steam_app_id", "size"),
                                            revenue_sum=("revenue_boxleiter", lambda v: v.sum(min_count=1)),
                                            revenue_median=("revenue_boxleiter", "median"),
                                            positivity_mean=("positivity", "mean")).reset_index()
    got = research.developer_portfolio(spark, sf001).select(
        "developer_id", "games", "revenue_sum", "revenue_median", "positivity_mean")
    same(got, want, digits=2)
