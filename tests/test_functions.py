"""Column expressions on small hand-made rows, including odd ones (nulls, padding, signs)."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from ludolake.functions import dates, numeric, text
from ludolake.operators import cleaning, dedup


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_cut_at_marker_then_name_rule(spark):
    out = one_col(spark, ["Acme (Europe)[3]", "Oakfire Entertainment[17]", "  Foo Games (Japan) "],
                  lambda c: text.clean_company_name(text.cut_at_marker(c)))
    assert out == ["Acme", "Oakfire Entertainment", "Foo Games"]


def test_name_rule_removes_whole_tokens_only(spark):
    out = one_col(spark, ["Acme, Inc., Sandbox Ltd.", "Ashhold Software Co., Ltd.", "Co-op Games LLC",
                          "Nordic A/S", "Pixel S.r.l.", "Sasquatch SA", "Star™ Forge®", 'Big "Quote" GmbH', None],
                  text.clean_company_name)
    assert out == ["Acme, Sandbox", "Ashhold Software", "Co-op Games", "Nordic", "Pixel", "Sasquatch",
                   "Star Forge", "Big Quote", None]


def test_slots_split_trim_and_platform_suffix(spark):
    df = spark.createDataFrame([("Acme, Inc., Sandbox Ltd.",), ("A, Tuxwell Labs (Mac/Linux), B, C",),
                                ("",), (None,), ("Solo (Linux)",)], "v string")
    rows = df.select(*text.slots("v", "d")).collect()
    assert [tuple(r) for r in rows] == [("Acme", "Sandbox", None), ("A", "Tuxwell Labs", "B"),
                                        (None, None, None), (None, None, None), ("Solo", None, None)]


def test_title_rule(spark):
    out = one_col(spark, ["Bitter™ Witch", "  Hex Beacons®  ", "Forge Saga", "Mojo" + text.TRADEMARK_MOJIBAKE],
                  text.clean_title)
    assert out == ["Bitter Witch", "Hex Beacons", "Forge Saga", "Mojo"]


def test_description_list_and_list_literal(spark):
    assert one_col(spark, ["[{'id': 2, 'description': 'Co-op'}]", "[]", None], text.parse_description_list) == \
        [["Co-op"], [], None]
    assert one_col(spark, ["['A, Inc.', 'B (Mac)']", '["Dev\'s Studio"]', "['']"], text.parse_list_literal) == \
        [["A, Inc.", "B (Mac)"], ["Dev's Studio"], [""]]
    assert one_col(spark, ["[101, 118]", "[]"], lambda c: text.parse_list_literal(c, "int")) == [[101, 118], []]


def test_slugify(spark):
    assert one_col(spark, ["Star Mine™: Go!", "Bob's Farm"], text.slugify_title) == ["star-minetm-go", "bobs-farm"]


def test_release_month(spark):
    texts = ["21 Aug, 2012", "Aug 21, 2012", "Coming soon", "5 апр. 2019", "2019年8月5日", "14. März 2025",
             "11. Mai 2020", "Q3 2026", "", None, "6. Sept. 2023", "31 мая 2022"]
    out = one_col(spark, texts, dates.release_month)
    d = datetime.date
    assert out == [d(2012, 8, 1), d(2012, 8, 1), None, d(2019, 4, 1), d(2019, 8, 1), d(2025, 3, 1),
                   d(2020, 5, 1), None, None, None, d(2023, 9, 1), d(2022, 5, 1)]


def test_boxleiter_and_success_flag(spark):
    from ludolake.plans.model import success_flag
    df = spark.createDataFrame([(10.0, 200.0), (None, 200.0)], "price double, ratings double")
    assert [r[0] for r in df.select(F.col("price") * F.col("ratings") * 50).collect()] == [100000.0, None]
    assert one_col(spark, [6.55, 6.56, None, float("nan")],
                   lambda c: success_flag(cleaning.nan_to_null(c)), "double") == [False, True, False, False]


def test_strip_markup_profiles(spark):
    assert one_col(spark, ['<p>Hi <a href="u">x</a> &amp; y</p>'], text.strip_tags) == ["Hi x &amp; y"]
    assert one_col(spark, ["<li>OS:\r\n Win\t</li>"], text.strip_requirements) == ["OS: Win"]
    assert one_col(spark, ["English<strong>*</strong>, French"], text.strip_languages) == ["English , French"]


def test_exclude_values_keeps_nulls(spark):
    df = spark.createDataFrame([("RPG",), (None,), ("Indie",)], "g string")
    assert [r[0] for r in cleaning.exclude_values(df, "g", ["RPG"]).collect()] == [None, "Indie"]


def test_genre_flags(spark):
    df = spark.createDataFrame([("Action", None), ("Adventure", "Action"), (None, None), ("Adventure", "RPG")],
                               "a string, b string")
    rows = [tuple(r) for r in df.select(*text.genre_flags("a", "b")).collect()]
    assert rows == [(True, False, False), (False, False, True), (False, False, False), (False, True, False)]


def test_keep_first_in_sequence_differs_from_pair(spark):
    df = spark.createDataFrame([(1, "A", 1), (1, "B", 2), (2, "B", 3)], "id int, title string, ingest_seq int")
    by_id_then_title = dedup.keep_first_in_sequence(df, [["id"], ["title"]])
    assert sorted((r.id, r.title) for r in by_id_then_title.collect()) == [(1, "A"), (2, "B")]
    by_title_then_id = dedup.keep_first_in_sequence(df, [["title"], ["id"]])
    assert sorted((r.id, r.title) for r in by_title_then_id.collect()) == [(1, "A")]


def test_keep_first_treats_null_keys_as_one(spark):
    df = spark.createDataFrame([(None, 3), (None, 1), ("x", 2)], "k string, ingest_seq int")
    assert sorted((tuple(r) for r in dedup.keep_first(df, ["k"]).collect()), key=str) == [("x", 2), (None, 1)]


def test_inverse_normal_column_matches_python(spark):
    ps = [1e-10, 0.01, 0.3, 0.5, 0.77, 0.999, 1 - 1e-12]
    got = one_col(spark, ps, numeric.norm_ppf_col, "double")
    assert all(abs(g - numeric.norm_ppf(p)) < 1e-12 for g, p in zip(got, ps))
    assert one_col(spark, [0.0, 1.0, None], numeric.norm_ppf_col, "double") == [None, None, None]


def test_log_of_truncated(spark):
    out = one_col(spark, [0.9, 1.0, 2.7, None, 100.5], numeric.log_of_truncated, "double")
    assert out[:2] == [None, 0.0] and abs(out[2] - 0.6931471805599453) < 1e-15 and out[3] is None


def test_faithful_switches(spark):
    df = spark.createDataFrame([("Acme, Inc., Sandbox Ltd.",)], "v string")
    assert tuple(df.select(*text.slots("v", "d")).first()) == ("Acme", "Sandbox", None)
    assert tuple(df.select(*text.slots("v", "d", faithful=True)).first()) == ("Acme", "ndbox", None)
    d = datetime.date
    assert one_col(spark, ["5 апр. 2019", "21 Aug, 2012"], dates.release_month) == [d(2019, 4, 1), d(2012, 8, 1)]
    assert one_col(spark, ["5 апр. 2019", "Aug 2012 (EU)"], lambda c: dates.release_month(c, faithful=True)) == \
        [d(2019, 3, 1), None]


def test_faithful_usage_genres(spark):
    from ludolake.plans.cleaned import usage_stats_frame
    raw = spark.createDataFrame(
        [(1, "A", "Dev", "Pub", None, 1, 1, 0, "0 .. 20,000", 0, 0, 0, 0, 100, 100, 0, "English", "Action, Adventure",
          5, None, None, None, 1)],
        "appid bigint, name string, developer string, publisher string, score_rank double, positive int, "
        "negative int, userscore int, owners string, average_forever int, average_2weeks int, median_forever int, "
        "median_2weeks int, price bigint, initialprice bigint, discount int, languages string, genre string, ccu int, "
        "tags_indie int, tags_action int, tags_singleplayer int, ingest_seq bigint")
    r = usage_stats_frame(raw).first()
    assert (r.action, r.adventure, r.action_and_adventure) == (False, False, True)
    r = usage_stats_frame(raw, faithful=True).first()
    assert (r.genre2, r.action, r.action_and_adventure) == ("Action", True, False)


def test_faithful_indie_sum_counts_stream_rows(spark):
    from ludolake.plans.warehouse import top_indie_developers
    fact = spark.createDataFrame([("Indie Co", "indie", 7, 100.0, s) for s in (1, 2, 3)],
                                 "developer_name string, developer_type string, steam_app_id bigint, "
                                 "revenue_boxleiter double, streamed_games_id bigint")
    assert top_indie_developers(fact, "revenue_boxleiter", "revenue").first().revenue == 100.0
    assert top_indie_developers(fact, "revenue_boxleiter", "revenue", faithful=True).first().revenue == 300.0


def test_row_operators(spark):
    df = spark.createDataFrame([("Foo Demo", 1), ("Bar", 2), (None, 3)], "t string, k int")
    patched = cleaning.patch_by_pattern(df, "t", [("%Demo", "Foo"), ("Foo", "Baz")])
    assert [r.t for r in patched.orderBy("k").collect()] == ["Baz", "Bar", None]
    blank = cleaning.null_for_keys(df, "t", "k", [2])
    assert [r.t for r in blank.orderBy("k").collect()] == ["Foo Demo", None, None]
    nums = spark.createDataFrame([(0.0,), (1.0,), (5.0,), (9.0,), (None,)], "v double")
    assert sorted(r.v for r in cleaning.trim_outliers(nums, "v", kth_largest=2).collect()) == [1.0]
    renamed = cleaning.select_rename(spark.createDataFrame([(1, 2, 3)], "`a.b` int, c int, d int"), {"a.b": "ab"}, [2])
    assert renamed.columns == ["ab", "c"]


def test_faithful_markup(spark):
    html = '<p>Hi <a href="u">x</a></p>'
    assert one_col(spark, [html], text.strip_tags) == ["Hi x"]
    assert one_col(spark, [html], lambda c: text.strip_tags(c, faithful=True)) == ['Hi "u">x']
    req = '<UL class="bb_ul"><li>OS:\r\n Win<br /></li></ul><em>x</em>'
    assert one_col(spark, [req], lambda c: text.strip_requirements(c, faithful=True)) == ["OS: Win<em>x</em>"]


def test_faithful_fact_names_a_studio_once(spark):
    from ludolake.plans.warehouse import fact_frame
    games = spark.createDataFrame(
        [(1, "A"), (2, "B")], "steam_app_id bigint, title string").select(
        "steam_app_id", "title", *[F.lit(None).cast(t).alias(c) for c, t in [
            ("release_date", "date"), ("genre1", "string"), ("genre2", "string"), ("tag1", "string"),
            ("tag2", "string"), ("tag3", "string"), ("is_free", "boolean"), ("initial_price", "double"),
            ("revenue_gameachievements", "double"), ("revenue_gamestats", "double"), ("revenue_boxleiter", "double"),
            ("total_ratings", "double"), ("positivity", "double"), ("average_playtime_forever", "int")]])
    links = spark.createDataFrame([(1, 1, 7), (2, 2, 7)], "developed_games_id bigint, steam_app_id bigint, developer_id bigint")
    devs = spark.createDataFrame([(7, "Studio", "indie", "X", "Y", 1)],
                                 "developer_id bigint, developer_name string, developer_type string, country string, "
                                 "city string, developed_games_id bigint")
    streams = spark.createDataFrame([], "steam_app_id bigint, streamed_games_id bigint, user_name string, "
                                        "language string, viewer_count bigint")
    media = spark.createDataFrame([], "steam_app_id bigint, has_same_genre_id bigint, movie_and_series_vote_average double, "
                                      "movie_and_series_vote_count double, movie_and_series_popularity double, "
                                      "has_successful_movie_or_serie boolean")
    named = lambda df: sorted((r.title, r.developer_name) for r in df.collect())
    assert named(fact_frame(games, links, devs, streams, media)) == [("A", "Studio"), ("B", "Studio")]
    assert named(fact_frame(games, links, devs, streams, media, faithful=True)) == [("A", "Studio"), ("B", None)]


def test_small_helpers(spark):
    from ludolake.operators import ranking
    df = spark.createDataFrame([("a", 1, 2.5, True), ("b", None, None, False), (None, 3, 1.0, None)],
                               "s string, i int, d double, b boolean")
    assert cleaning.select_numeric(df).columns == ["i", "d"]
    assert cleaning.keep_values(df, "s", ["a"]).count() == 1
    assert cleaning.drop_missing(df, ["i"]).count() == 2 and cleaning.drop_missing(df).count() == 1
    assert sorted(r.i for r in cleaning.fill_missing(df, {"i": 0}).collect()) == [0, 1, 3]
    assert [r.s for r in ranking.preview(df, [("i", False)], 2).collect()] == ["b", None]
    assert [r.value for r in ranking.distinct_values(df, "s").collect()] == ["a", "b", None]
    assert one_col(spark, ["1,234", "56%", "x", None], numeric.parse_number) == [1234.0, 56.0, None, None]
    assert one_col(spark, [1999, None], numeric.cents_to_units, "bigint") == [19.99, None]
    d = spark.createDataFrame([(datetime.date(2019, 4, 1),), (None,)], "d date")
    assert [tuple(r) for r in d.select(*dates.date_parts("d")).collect()] == [(2019, 4), (None, None)]


def test_words_that_begin_like_a_month_are_no_month(spark):
    texts = ["Maybe 2026", "Marketing build 2024", "Decided in 2023", "May 2026", "21 августа 2012", "3. Dezember 2019", "Sept. 2020"]
    got = one_col(spark, texts, dates.release_month)
    assert [str(d) if d else None for d in got] == [None, None, None, "2026-05-01", "2012-08-01", "2019-12-01", "2020-09-01"]
