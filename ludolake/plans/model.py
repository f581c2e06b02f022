"""Cleaned zone to integrated model: games, developers and three link tables.

The graph is acyclic: cleaned tables -> games -> developer dimension and
links -> back-references.  Every table is published once per session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.operators.cleaning import normalize_nulls
from ludolake.operators.dedup import dense_rank_ids, keep_first
from ludolake.plans import cleaned
from ludolake.plans.zone import Lake

GAME_COLUMNS = [
    "steam_app_id", "title", "genre1", "genre2", "genre3", "developer1", "developer2",
    "developer3", "publisher1", "tag1", "tag2", "tag3", "release_date", "is_free",
    "required_age", "has_dlc", "initial_price", "current_price", "total_ratings", "positivity",
    "owners_estimation_gameachievements", "revenue_gamestats", "revenue_boxleiter",
    "revenue_gameachievements", "average_playtime_forever", "median_playtime_forever", "ccu",
    "action", "adventure", "action_and_adventure",
]

FLAGS = ["action", "adventure", "action_and_adventure"]
SLOTS = ["genre1", "genre2", "genre3", "developer1", "developer2", "developer3", "publisher1"]

#: Multiplier of the review-count (Boxleiter) revenue estimate.
BOXLEITER_FACTOR = 50.0

#: A same-month film or series counts as successful above this mean vote.
SUCCESS_THRESHOLD = 6.55


def _prefixed(df: DataFrame, prefix: str, columns: list[str]) -> DataFrame:
    return df.select("steam_app_id", *[F.col(c).alias(prefix + c) for c in columns])


def games_frame(usage: DataFrame, owners: DataFrame, details: DataFrame,
                listing: DataFrame) -> DataFrame:
    """Integrate the four game sources into one row per game and title.

    Enriched rows are usage-statistics apps with the other sources joined on
    the app id; store-only rows are listing apps the usage statistics lack.
    Per title an enriched row beats a store-only row, then the greatest id wins.
    """
    u = _prefixed(usage, "u_", ["title", *SLOTS, "current_price", "initial_price",
                                "average_playtime_forever", "median_playtime_forever", "ccu", *FLAGS])
    a = _prefixed(owners, "a_", ["owners_estimation_gameachievements"])
    d = _prefixed(details, "d_", ["release_date", "is_free", "required_age", "has_dlc", "tag1", "tag2",
                                  "tag3", "total_nr_recommendations"])
    lcols = ["title", *SLOTS, "total_ratings", "positivity", "revenue_gamestats", *FLAGS]
    l_ = _prefixed(listing, "l_", lcols)

    enriched = (u.join(a, "steam_app_id", "left").join(d, "steam_app_id", "left")
                .join(l_, "steam_app_id", "left"))
    enriched = enriched.select(
        "steam_app_id",
        F.coalesce("u_title", "l_title").alias("title"),
        *[F.col("u_" + c).alias(c) for c in SLOTS],
        *[F.col("d_" + c).alias(c) for c in ["tag1", "tag2", "tag3", "release_date", "is_free",
                                              "required_age", "has_dlc"]],
        F.col("u_initial_price").alias("initial_price"),
        F.col("u_current_price").alias("current_price"),
        F.coalesce("l_total_ratings", "d_total_nr_recommendations").alias("total_ratings"),
        F.col("l_positivity").alias("positivity"),
        F.col("a_owners_estimation_gameachievements").alias("owners_estimation_gameachievements"),
        F.col("l_revenue_gamestats").alias("revenue_gamestats"),
        *[F.col("u_" + c).alias(c) for c in ["average_playtime_forever", "median_playtime_forever",
                                              "ccu", *FLAGS]],
        F.lit(1).alias("__enriched"),
    )
    store_only = l_.join(usage.select("steam_app_id"), "steam_app_id", "left_anti").select(
        "steam_app_id", F.col("l_title").alias("title"),
        *[F.col("l_" + c).alias(c) for c in SLOTS],
        F.col("l_total_ratings").alias("total_ratings"),
        F.col("l_positivity").alias("positivity"),
        F.col("l_revenue_gamestats").alias("revenue_gamestats"),
        *[F.col("l_" + c).alias(c) for c in FLAGS],
        F.lit(0).alias("__enriched"),
    )
    rows = enriched.unionByName(store_only, allowMissingColumns=True).filter(F.col("title").isNotNull())
    rows = keep_first(rows, ["title"], ["__enriched", "steam_app_id"], descending=True)
    rows = rows.select(
        "*",
        (F.col("initial_price") * F.col("total_ratings") * F.lit(BOXLEITER_FACTOR)).alias("revenue_boxleiter"),
        (F.col("initial_price") * F.col("owners_estimation_gameachievements")).alias("revenue_gameachievements"),
    )
    return normalize_nulls(rows.select(*GAME_COLUMNS), tokens=())


def build_games(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The integrated games table, one row per game, with three revenue estimates."""
    lake = Lake.of(spark, lake_dir)

    def build() -> DataFrame:
        return games_frame(
            cleaned.usage_stats_table(spark, lake_dir),
            cleaned.clean_game_achievements(spark, lake_dir),
            cleaned.clean_store_details(spark, lake_dir),
            cleaned.clean_store_listing(spark, lake_dir),
        )

    first = not lake.has("games")
    games = lake.table("games", build)
    if first:
        dup = games.groupBy("steam_app_id").count().filter("count > 1").count()
        dup_titles = games.groupBy("title").count().filter("count > 1").count()
        lake.record("games.duplicate_ids", dup)
        lake.record("games.duplicate_titles", dup_titles)
    return games


# --------------------------------------------------------------------------- developers

def developer_slots(games: DataFrame) -> DataFrame:
    """Distinct non-empty studio names in the three developer slots of the games."""
    names = games.select(F.explode(F.array("developer1", "developer2", "developer3")).alias("developer_name"))
    return names.filter(F.length("developer_name") > 0).distinct()


def missing_developers_frame(games: DataFrame, developers: DataFrame) -> DataFrame:
    """Studios named by games that the studio list lacks (exact comparison)."""
    return developer_slots(games).join(developers.select("developer_name"), "developer_name", "left_anti")


def missing_developers(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Studios named by games but absent from the cleaned studio list."""
    return missing_developers_frame(build_games(spark, lake_dir), cleaned.clean_developers(spark, lake_dir))


def _developer_base(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Studio list plus the missing studios, each with a dense id in binary name order."""
    lake = Lake.of(spark, lake_dir)

    def build() -> DataFrame:
        studios = cleaned.clean_developers(spark, lake_dir)
        missing = missing_developers(spark, lake_dir)
        rows = studios.unionByName(missing, allowMissingColumns=True)
        return dense_rank_ids(rows, ["developer_name"], "developer_id", lake.scratch)

    return lake.table("developers_base", build)


def developed_games_frame(games: DataFrame, developers: DataFrame, materialize) -> DataFrame:
    """One link per game and studio named in any of its three slots.

    A join on "name equals slot 1, 2 or 3" would plan as a nested loop; an
    explode of the distinct slot names and an equi-join plans as a hash or
    sort-merge join instead.
    """
    names = F.array_distinct(F.filter(F.array("developer1", "developer2", "developer3"),
                                      lambda x: F.length(x) > 0))
    pairs = games.select("steam_app_id", "title", F.explode(names).alias("developer_name"))
    linked = pairs.join(developers.select("developer_id", "developer_name"), "developer_name")
    linked = linked.select("steam_app_id", "title", "developer_id", "developer_name")
    return dense_rank_ids(linked, ["steam_app_id", "developer_id"], "developed_games_id", materialize)


def build_developed_games(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Links of each game to every studio in its developer slots, with back-references stored."""
    lake = Lake.of(spark, lake_dir)

    def build() -> DataFrame:
        links = developed_games_frame(build_games(spark, lake_dir), _developer_base(spark, lake_dir),
                                      lake.scratch)
        return links.select("developed_games_id", "steam_app_id", "title", "developer_id", "developer_name")

    links = lake.table("developed_games", build)
    lake.table("refs/game_developed_games", lambda: _first_link_per_game(links))
    return links


def _first_link_per_game(links: DataFrame) -> DataFrame:
    return links.groupBy("steam_app_id").agg(F.min("developed_games_id").alias("developed_games_id"))


def game_developer_refs(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The back-reference stored per game: its smallest developed_games_id."""
    links = build_developed_games(spark, lake_dir)
    return Lake.of(spark, lake_dir).table("refs/game_developed_games", lambda: _first_link_per_game(links))


def build_developer_dimension(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The complete developer dimension with dense ids and each studio's first link."""
    lake = Lake.of(spark, lake_dir)

    def build() -> DataFrame:
        base = _developer_base(spark, lake_dir)
        first_link = (build_developed_games(spark, lake_dir).groupBy("developer_id")
                      .agg(F.min("developed_games_id").alias("developed_games_id")))
        return base.join(first_link, "developer_id", "left")

    dim = lake.table("developers", build)
    return dim.select("developer_id", "developer_name", "city", "country", "established_since",
                      "developer_type", "developed_games_id")


# --------------------------------------------------------------------------- films and series

def monthly_media_frame(movies: DataFrame, series: DataFrame) -> DataFrame:
    """Film and series ratings per media, genre flag and release month."""
    def flagged(df: DataFrame, media: str, flags: list[str]) -> DataFrame:
        flag = F.explode(F.array(*[F.when(F.col(f), F.lit(f)) for f in flags])).alias("flag")
        return (df.select(F.lit(media).alias("media"), F.col("release_date").alias("month"),
                          "vote_average", "vote_count", "popularity", flag)
                .filter(F.col("flag").isNotNull() & F.col("month").isNotNull()))

    rows = flagged(movies, "movie", FLAGS).unionByName(flagged(series, "series", ["action_and_adventure"]))
    agg = rows.groupBy("media", "flag", "month").agg(
        F.count(F.lit(1)).alias("titles"),
        F.avg("vote_average").alias("vote_average"),
        F.sum("vote_count").alias("vote_count"),
        F.sum("popularity").alias("popularity"),
    )
    return agg.select("*", success_flag("vote_average").alias("successful"))


def success_flag(c, threshold: float = SUCCESS_THRESHOLD) -> Column:
    """Strictly above the threshold; null gives false."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c > F.lit(threshold), F.lit(False))


def monthly_media_ratings(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Film and series ratings per release month and genre flag."""
    return monthly_media_frame(cleaned.clean_movies(spark, lake_dir), cleaned.clean_series(spark, lake_dir))


def has_same_genre_frame(games: DataFrame, media: DataFrame, materialize) -> DataFrame:
    """Per flagged game and media kind, ratings of same-flag media of the same release month.

    Media are aggregated per (kind, flag, month) first; that table is bounded
    by the calendar (months x four flag kinds), so it is broadcast.
    """
    g = games.select("steam_app_id", "title", F.trunc("release_date", "month").alias("month"), *FLAGS)
    movie_flag = (F.when(F.col("action"), F.lit("action")).when(F.col("adventure"), F.lit("adventure"))
                  .when(F.col("action_and_adventure"), F.lit("action_and_adventure")))
    movie_rows = g.select("steam_app_id", "title", "month", movie_flag.alias("flag"),
                          F.lit("movie").alias("media")).filter(F.col("flag").isNotNull())
    series_rows = g.filter(F.col("action_and_adventure")).select(
        "steam_app_id", "title", "month", F.lit("action_and_adventure").alias("flag"),
        F.lit("series").alias("media"))
    rows = movie_rows.unionByName(series_rows)
    m = F.broadcast(media.select("media", "flag", "month", "vote_average", "vote_count", "popularity"))
    joined = rows.join(m, ["media", "flag", "month"], "left").select(
        "steam_app_id", F.col("title").alias("game_title"), "media",
        F.col("vote_average").alias("movie_and_series_vote_average"),
        F.col("vote_count").cast("double").alias("movie_and_series_vote_count"),
        F.col("popularity").alias("movie_and_series_popularity"),
        success_flag("vote_average").alias("has_successful_movie_or_serie"),
        F.when(F.col("media") == "movie", 0).otherwise(1).alias("__media_order"),
    )
    ranked = dense_rank_ids(joined, ["game_title", "__media_order"], "has_same_genre_id", materialize)
    return ranked.drop("__media_order")


def build_has_same_genre(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Link of each flagged game to same-month films and series of its genre flag."""
    lake = Lake.of(spark, lake_dir)

    def build() -> DataFrame:
        media = lake.scratch(monthly_media_ratings(spark, lake_dir), "monthly_media")
        return has_same_genre_frame(build_games(spark, lake_dir), media, lake.scratch).select(
            "has_same_genre_id", "steam_app_id", "game_title", "media", "movie_and_series_vote_average",
            "movie_and_series_vote_count", "movie_and_series_popularity", "has_successful_movie_or_serie")

    return lake.table("has_same_genre", build)


def first_media_link(has_same_genre: DataFrame) -> DataFrame:
    """Each game's link with the smallest has_same_genre_id (an aggregate, not a correlated subquery)."""
    cols = ["has_same_genre_id", "movie_and_series_vote_average", "movie_and_series_vote_count",
            "movie_and_series_popularity", "has_successful_movie_or_serie"]
    return keep_first(has_same_genre.select("steam_app_id", *cols), ["steam_app_id"], ["has_same_genre_id"])


# --------------------------------------------------------------------------- streams

def streamed_games_frame(polls: DataFrame, games: DataFrame, on: str, materialize) -> DataFrame:
    """Poll rows whose ``on`` column equals a game title exactly, joined to that game.

    The poll side is large and skewed (one game holds a large share of rows);
    the games side has one row per title.  AQE splits skewed partitions of
    the poll side, and broadcasts the games side when its measured size is
    small enough.
    """
    g = games.select("steam_app_id", F.col("title").alias("__title"))
    matched = polls.join(g, polls[on] == g["__title"]).select(
        "ingest_seq", "steam_app_id", F.col("__title").alias("title"), "user_name", "language",
        "viewer_count", "snapshot_ts", "id", "user_id")
    return dense_rank_ids(matched, ["ingest_seq"], "streamed_games_id", materialize, ties=True)


def streamed_games_table(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Stream poll observations linked to games, with the ids of stream (``id``) and streamer (``user_id``)."""
    lake = Lake.of(spark, lake_dir)

    def build() -> DataFrame:
        return streamed_games_frame(cleaned.clean_stream_polls(spark, lake_dir),
                                    build_games(spark, lake_dir), "game_name", lake.scratch)

    return lake.table("streamed_games", build)


def build_streamed_games(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Stream poll observations linked to games by the streamed game's name."""
    return streamed_games_table(spark, lake_dir).select(
        "streamed_games_id", "ingest_seq", "steam_app_id", "title", "user_name", "language",
        "viewer_count", "snapshot_ts")


def streamed_games_by_headline(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Stream polls linked to games by the stream headline (the legacy link rule)."""
    lake = Lake.of(spark, lake_dir)

    def build() -> DataFrame:
        return streamed_games_frame(cleaned.clean_stream_polls(spark, lake_dir),
                                    build_games(spark, lake_dir), "title", lake.scratch)

    return lake.table("streamed_games_by_headline", build).select(
        "streamed_games_id", "ingest_seq", "steam_app_id", "title", "user_name", "language",
        "viewer_count")


# --------------------------------------------------------------------------- analysis frame

def games_with_links(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every game column, its first media link's columns and its first developer's name."""
    lake = Lake.of(spark, lake_dir)

    def build() -> DataFrame:
        games = build_games(spark, lake_dir)
        media = first_media_link(build_has_same_genre(spark, lake_dir))
        links = build_developed_games(spark, lake_dir)
        first_dev = keep_first(links.select("steam_app_id", "developed_games_id", "developer_name"),
                               ["steam_app_id"], ["developed_games_id"])
        return games.join(media, "steam_app_id", "left").join(first_dev, "steam_app_id", "left")

    return lake.table("games_linked", build)


ANALYSIS_COLUMNS = [
    "steam_app_id", "title", "genre1", "genre2", "release_date", "total_ratings", "positivity",
    "revenue_boxleiter", "revenue_gameachievements", "initial_price", "average_playtime_forever",
    "movie_and_series_vote_average", "movie_and_series_vote_count", "has_successful_movie_or_serie",
    "developer_name",
]


def analysis_frame(spark: SparkSession, lake_dir: str) -> DataFrame:
    """One analysis row per game with its first film link and first developer."""
    return games_with_links(spark, lake_dir).select(*ANALYSIS_COLUMNS)
