"""Cleaned-zone jobs against an independent pandas implementation of their rules.

The Python rules below work token by token rather than with the jobs'
regular expressions, so they check the rules, not a copy of them.
"""

from __future__ import annotations

import ast
import re

import numpy as np
import pandas as pd
import pytest

from ludolake.plans import cleaned

FORMS = {"inc", "ltd", "llc", "gmbh", "co", "s.a.", "sa", "s.l.", "a/s", "s.r.l.", "srl", "gbr"}


def is_form(token: str) -> bool:
    t = token.lower()
    return t in FORMS or (t.endswith(".") and t[:-1] in FORMS)


def name_rule(text):
    if text is None:
        return None
    parts = re.split(r"([\s,]+)", text)  # tokens at even positions, separators at odd ones
    out = []
    for i, part in enumerate(parts):
        if i % 2 == 0 and part and is_form(part):
            # Drop the form and the separator before it, if that is white space and at most one comma.
            if out and out[-1].count(",") <= 1 and out[-1].strip(" \t\n\r\f\v\xa0,") == "":
                out.pop()
            continue
        out.append(part)
    joined = "".join(out)
    joined = joined.replace("™", "").replace("®", "").replace('"', "")
    return joined.strip()


def title_rule(text):
    if text is None:
        return None
    return text.replace("â„¢", "").replace("™", "").replace("®", "").replace("\xa0", " ").strip()


def slot_rule(text, n=3):
    if text is None:
        return [None] * n
    items = []
    for item in name_rule(text).split(","):
        item = item.strip()
        for suffix in ("(Mac/Linux)", "(Mac)", "(Linux)"):
            if item.endswith(suffix):
                item = item[: -len(suffix)].strip()
                break
        items.append(item or None)
    items = items[:n]
    return items + [None] * (n - len(items))


def flags(g1, g2):
    act = "Action" in (g1, g2)
    adv = "Adventure" in (g1, g2)
    return act and not adv, adv and not act, act and adv


def raw(lake_dir, name):
    return pd.read_parquet(f"{lake_dir}/{name}.parquet")


def nan_none(v):
    return None if v is None or (isinstance(v, float) and np.isnan(v)) else v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def lake_dir(request):
    from conftest import data_root
    return str(data_root() / request.param)


def test_name_rule_on_tricky_names():
    assert name_rule("Acme, Inc., Sandbox Ltd.") == "Acme, Sandbox"
    assert name_rule("Co-op Games LLC") == "Co-op Games"
    assert name_rule("Ashhold Software Co., Ltd.") == "Ashhold Software"


def test_clean_developers(spark, lake_dir):
    df = raw(lake_dir, "studios_raw")
    df["developer_name"] = [name_rule(re.split(r"\(", re.split(r"\[", x)[0])[0]) if x is not None else None
                            for x in df["developer_name"]]
    df = df[df["developer_name"].fillna("").str.len() > 0]
    df = df.sort_values("ingest_seq").drop_duplicates("developer_name")
    years = df["established_since"].map(lambda t: (re.search(r"(?<!\d)\d{4}(?!\d)", t or "") or [None])[0])
    countries = {"USA": "United States", "U.S.": "United States", "United States of America": "United States",
                 "UK": "United Kingdom"}
    want = {r.developer_name: (r.city, countries.get(r.country, r.country), None if y is None else int(y),
                               r.developer_type)
            for r, y in zip(df.itertuples(), years)}
    got = {r.developer_name: (r.city, r.country, r.established_since, r.developer_type)
           for r in cleaned.clean_developers(spark, lake_dir).collect()}
    assert got == want


def test_clean_store_listing(spark, lake_dir):
    df = raw(lake_dir, "store_listing_raw")
    df = df[df["title"].notna()].copy()
    df["title"] = df["title"].map(title_rule)
    df["steam_app_id"] = df["link"].map(lambda u: int(m.group(1)) if (m := re.search(r"/app/(\d+)", u)) else None)
    df = df.sort_values("ingest_seq").drop_duplicates("title").drop_duplicates("steam_app_id")
    want = {}
    for r in df.itertuples():
        g = slot_rule(r.genres)
        d = slot_rule(r.developer)
        total = nan_none(r.tot_ratings)
        want[r.steam_app_id] = (r.title, *g, *d, slot_rule(r.publisher)[0], total, nan_none(r.pos_ratings_perc),
                                nan_none(r.revenue), None if total is None else 50 * total, *flags(g[0], g[1]))
    cols = ["title", "genre1", "genre2", "genre3", "developer1", "developer2", "developer3", "publisher1",
            "total_ratings", "positivity", "revenue_gamestats", "revenue_boxleiter", "action", "adventure",
            "action_and_adventure"]
    got = {r.steam_app_id: tuple(r[c] for c in cols) for r in cleaned.clean_store_listing(spark, lake_dir).collect()}
    assert got == want


def test_clean_usage_stats(spark, lake_dir):
    df = raw(lake_dir, "usage_stats_raw").drop(columns=["tags_indie", "tags_action", "tags_singleplayer"])
    data = [c for c in df.columns if c != "ingest_seq"]
    df = df.sort_values("ingest_seq").drop_duplicates(data).drop_duplicates("appid")
    df["title"] = df["name"].map(title_rule)
    df = df.drop_duplicates("title")
    want = {}
    for r in df.itertuples():
        g = slot_rule(r.genre, 2)
        want[r.appid] = (r.title, *g, *slot_rule(r.developer, 2), slot_rule(r.publisher)[0],
                         nan_none(r.price / 100.0), nan_none(r.initialprice / 100.0), *flags(g[0], g[1]))
    cols = ["title", "genre1", "genre2", "developer1", "developer2", "publisher1", "current_price", "initial_price",
            "action", "adventure", "action_and_adventure"]
    got = {r.steam_app_id: tuple(r[c] for c in cols) for r in cleaned.clean_usage_stats(spark, lake_dir).collect()}
    assert got == want


def test_clean_store_details(spark, lake_dir):
    df = raw(lake_dir, "store_details_raw").sort_values("ingest_seq").drop_duplicates("steam_appid")

    def items(text):
        return [] if text is None else [str(x) for x in ast.literal_eval(text)]  # literal lists only, never code

    def descriptions(text):
        return [] if text is None else [e["description"] for e in ast.literal_eval(text)]

    want = {}
    for r in df.itertuples():
        devs = slot_rule(",".join(items(r.developers))) if r.developers is not None else [None] * 3
        pub = slot_rule(",".join(items(r.publishers)))[0] if r.publishers is not None else None
        genres = (descriptions(r.genres) + [None] * 3)[:3]
        tags = (descriptions(r.categories) + [None] * 3)[:3]
        want[r.steam_appid] = (title_rule(r.name), *devs, pub, *genres, *tags, r.dlc is not None, pub is not None,
                                devs[1] is not None, *flags(genres[0], genres[1]))
    cols = ["title", "developer1", "developer2", "developer3", "publisher1", "genre1", "genre2", "genre3", "tag1",
            "tag2", "tag3", "has_dlc", "has_publisher", "has_another_developer", "action", "adventure",
            "action_and_adventure"]
    got = {r.steam_app_id: tuple(r[c] for c in cols) for r in cleaned.clean_store_details(spark, lake_dir).collect()}
    assert got == want
