"""Integrated model to warehouse: the fact table and its reporting views.

The fact table is game x developer link x stream observation.  Views that sum
a per-game measure first reduce the fact to one row per game and group, so a
game's revenue is not counted once per stream row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ludolake.plans import model
from ludolake.plans.zone import Lake

FACT_COLUMNS = [
    "title", "steam_app_id", "release_date", "country", "city", "genre1", "genre2", "tag1", "tag2",
    "tag3", "developer_name", "developer_type", "user_name", "language", "is_free",
    "has_successful_movie_or_serie", "initial_price", "revenue_gameachievements", "revenue_gamestats",
    "revenue_boxleiter", "total_ratings_steam", "positivity_steam", "average_playtime_forever",
    "viewer_count", "streamed_games_id",
]


def game_side_frame(games: DataFrame, links: DataFrame, developers: DataFrame, media: DataFrame, faithful: bool = False) -> DataFrame:
    """Games left-joined to developer links, the dimension and the first media link: all of the fact table but the streams.

    ``faithful=True`` reproduces the legacy join through the stored
    back-references: a game's smallest link id against each studio's smallest
    link id, so a studio with several games is named on only one of them.
    """
    g = games.select(
        "steam_app_id", "title", "release_date", "genre1", "genre2", "tag1", "tag2", "tag3", "is_free",
        "initial_price", "revenue_gameachievements", "revenue_gamestats", "revenue_boxleiter",
        F.col("total_ratings").alias("total_ratings_steam"), F.col("positivity").alias("positivity_steam"),
        F.col("average_playtime_forever").cast("double").alias("average_playtime_forever"))
    dim = developers.select("developer_id", "developer_name", "developer_type", "country", "city")
    first_media = model.first_media_link(media).select("steam_app_id", "has_successful_movie_or_serie")
    if faithful:
        game_refs = links.groupBy("steam_app_id").agg(F.min("developed_games_id").alias("developed_games_id"))
        dev_refs = developers.select("developed_games_id", "developer_name", "developer_type", "country", "city")
        side = (g.join(game_refs, "steam_app_id", "left").join(dev_refs, "developed_games_id", "left")
                .drop("developed_games_id").join(first_media, "steam_app_id", "left"))
    else:
        side = (g.join(links.select("steam_app_id", "developer_id"), "steam_app_id", "left")
                .join(dim, "developer_id", "left")
                .join(first_media, "steam_app_id", "left"))
    return side


def fact_frame(games: DataFrame, links: DataFrame, developers: DataFrame, streams: DataFrame,
               media: DataFrame, faithful: bool = False, materialize=None) -> DataFrame:
    """The game side (see :func:`game_side_frame`) with one row for each stream observation, or one without any.

    The stream fan-out is an inner join plus an anti-join for games without
    streams, so AQE may split the hot game's stream partition on either side
    (an outer join would pin the skewed side).
    """
    side = game_side_frame(games, links, developers, media, faithful)
    if materialize is not None:
        # Both branches of the stream fan-out read the game side; build it once.
        side = materialize(side, "fact_game_side")
    s = streams.select("steam_app_id", "streamed_games_id", "user_name", "language",
                       F.col("viewer_count").cast("double").alias("viewer_count"))
    with_streams = side.join(s, "steam_app_id")
    without = side.join(s.select("steam_app_id").distinct(), "steam_app_id", "left_anti")
    fact = with_streams.unionByName(without, allowMissingColumns=True)
    return fact.select(*FACT_COLUMNS)


VIEW_NAMES = [
    "consultant_top_title", "consultant_line_chart_boxleiter",
    "consultant_line_chart_game_achievements", "consultant_title", "consultant_general_kpi",
    "game_artist_genres_by_release", "game_artist_revenue_by_genre", "game_artist_revenue_by_tag",
    "game_artist_top_indiedeveloper_revenue", "game_artist_top_indiedeveloper_rating",
    "game_artist_revenue_country_genre", "sm_developer_country", "sm_top_viewed_games",
]


def build_fact_sheet(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Publish the warehouse fact table (a full refresh) and register the reporting views."""
    fact = fact_table(spark, lake_dir)
    register_views(fact)
    return fact


def fact_table(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The published fact table, built on first use."""
    lake = Lake.of(spark, lake_dir)

    def build() -> DataFrame:
        return fact_frame(
            model.build_games(spark, lake_dir), model.build_developed_games(spark, lake_dir),
            model.build_developer_dimension(spark, lake_dir), model.build_streamed_games(spark, lake_dir),
            model.build_has_same_genre(spark, lake_dir), materialize=lake.scratch)

    return lake.table("fact_sheet", build)


def register_views(fact: DataFrame) -> None:
    """Register the fact table and its reporting views as temporary views of the session."""
    fact.createOrReplaceTempView("fact_sheet")
    for name, view in zip(VIEW_NAMES, VIEWS):
        view(fact).createOrReplaceTempView(name)


# --------------------------------------------------------------------------- the views

def top_title_view(fact: DataFrame) -> DataFrame:
    """Per title: mean revenues, playtime, positivity and viewers; titles with a review-based revenue."""
    agg = fact.groupBy("title").agg(
        F.avg("revenue_gameachievements").alias("game_achievments_revenue"),
        F.avg("revenue_gamestats").alias("gamestats_revenue"),
        F.avg("revenue_boxleiter").alias("boxleiter_revenue"),
        F.avg("average_playtime_forever").alias("playtime"),
        F.avg("positivity_steam").alias("positivity_steam"),
        F.avg("viewer_count").alias("viewer_count"),
    )
    return agg.filter(F.col("boxleiter_revenue").isNotNull())


def line_chart_view(fact: DataFrame, revenue: str, alias: str) -> DataFrame:
    """Mean revenue and playtime per title, release date and developer type; both present."""
    agg = fact.groupBy("title", "release_date", "developer_type").agg(
        F.avg(revenue).alias(alias), F.avg("average_playtime_forever").alias("playtime"))
    return agg.filter(F.col(alias).isNotNull() & F.col("playtime").isNotNull())


def line_chart_boxleiter_view(fact: DataFrame) -> DataFrame:
    """Mean review-based revenue and playtime per title, release date and developer type."""
    return line_chart_view(fact, "revenue_boxleiter", "boxleiter_revenue")


def line_chart_owner_revenue_view(fact: DataFrame) -> DataFrame:
    """Mean owner-based revenue and playtime per title, release date and developer type."""
    return line_chart_view(fact, "revenue_gameachievements", "game_achievements_revenue")


def titles_view(fact: DataFrame) -> DataFrame:
    """The distinct titles."""
    return fact.select("title").distinct()


def general_kpi_view(fact: DataFrame) -> DataFrame:
    """Distinct title, free flag, developer type and review-based revenue."""
    return fact.select("title", "is_free", "developer_type", "revenue_boxleiter").distinct()


def genres_by_release_view(fact: DataFrame) -> DataFrame:
    """Distinct title, release date and two genres, released strictly after 2000-01-01."""
    return (fact.filter(F.col("release_date") > F.lit("2000-01-01").cast("date"))
            .select("title", "release_date", "genre1", "genre2").distinct())


REVENUES = ["revenue_gameachievements", "revenue_gamestats", "revenue_boxleiter"]


def genre_revenue_rows(fact: DataFrame) -> DataFrame:
    """Distinct title, genres and revenues where the first genre is present (and not the text NULL)."""
    return (fact.filter(F.col("genre1") != "NULL")
            .select("title", "genre1", "genre2", *REVENUES).distinct())


def tag_revenue_rows(fact: DataFrame) -> DataFrame:
    """Distinct title, genres, tags, ratings and revenues where the first tag is present."""
    return (fact.filter(F.col("tag1") != "NULL")
            .select("title", "genre1", "genre2", "tag1", "tag2", "tag3", "total_ratings_steam", *REVENUES)
            .distinct())


def top_indie_developers(fact: DataFrame, measure: str, alias: str, k: int = 5,
                         faithful: bool = False) -> DataFrame:
    """The ``k`` named indie developers with the largest summed per-game ``measure``.

    One row per (developer, game) first, so stream rows do not repeat a game
    (``faithful=True`` sums every fact row, as the legacy view did).
    Ties are broken by name; the top-k is a bounded ``TakeOrderedAndProject``.
    """
    rows = fact.filter((F.col("developer_type") == "indie") & F.col("developer_name").isNotNull()
                       & F.col(measure).isNotNull())
    per_game = (rows.select("developer_name", measure) if faithful else
                rows.groupBy("developer_name", "steam_app_id").agg(F.first(measure).alias(measure)))
    totals = per_game.groupBy("developer_name").agg(F.sum(measure).alias(alias))
    top = totals.orderBy(F.col(alias).desc(), F.col("developer_name").asc()).limit(k)
    ranked = top.select(
        F.row_number().over(Window.orderBy(F.col(alias).desc(), F.col("developer_name").asc()))
        .cast("int").alias("rank"), "developer_name", alias)
    return ranked


def top_indie_revenue_view(fact: DataFrame) -> DataFrame:
    """The five named indie developers with the largest summed review-based revenue."""
    return top_indie_developers(fact, "revenue_boxleiter", "revenue")


def top_indie_rating_view(fact: DataFrame) -> DataFrame:
    """The five named indie developers with the most summed ratings."""
    return top_indie_developers(fact, "total_ratings_steam", "ratings")


def revenue_country_genre_view(fact: DataFrame, faithful: bool = False) -> DataFrame:
    """Summed review-based revenue per developer country and first genre, one row per game first
    (``faithful=True`` sums every fact row)."""
    rows = fact.filter(F.col("country").isNotNull() & F.col("genre1").isNotNull())
    per_game = (rows.select("country", "genre1", "revenue_boxleiter") if faithful else
                rows.groupBy("country", "genre1", "steam_app_id").agg(
                    F.first("revenue_boxleiter", ignorenulls=True).alias("revenue_boxleiter")))
    agg = per_game.groupBy("country", "genre1").agg(F.sum("revenue_boxleiter").alias("boxleiter"))
    return agg.orderBy(F.col("boxleiter").desc_nulls_last(), "country", "genre1")


def developer_country_view(fact: DataFrame) -> DataFrame:
    """Fact rows with complete developer place, release date, revenue and genre; not deduplicated."""
    cols = ["developer_name", "title", "city", "country", "release_date", "revenue_boxleiter", "genre1"]
    return fact.dropna(subset=["city", "country", "release_date", "revenue_boxleiter", "genre1"]).select(*cols)


def top_viewed_view(fact: DataFrame) -> DataFrame:
    """Summed viewers per title, streamer and language; one row per stream observation first."""
    rows = fact.filter(F.col("viewer_count").isNotNull())
    # Developer links repeat a stream observation with identical values.
    per_stream = (rows.select("streamed_games_id", "title", "user_name", "language", "viewer_count")
                  .dropDuplicates(["streamed_games_id"]))
    agg = per_stream.groupBy("title", "user_name", "language").agg(F.sum("viewer_count").alias("viewers"))
    return agg.orderBy(F.col("viewers").desc(), "title", "user_name", "language")


VIEWS = [
    top_title_view, line_chart_boxleiter_view, line_chart_owner_revenue_view, titles_view,
    general_kpi_view, genres_by_release_view, genre_revenue_rows, tag_revenue_rows,
    top_indie_revenue_view, top_indie_rating_view, revenue_country_genre_view, developer_country_view,
    top_viewed_view,
]


def _over_fact(view):
    def job(spark: SparkSession, lake_dir: str) -> DataFrame:
        return view(fact_table(spark, lake_dir))
    job.__name__ = view.__name__
    job.__doc__ = view.__doc__
    return job


consultant_top_title = _over_fact(top_title_view)
consultant_line_chart_boxleiter = _over_fact(line_chart_boxleiter_view)
consultant_line_chart_owner_revenue = _over_fact(line_chart_owner_revenue_view)
consultant_title = _over_fact(titles_view)
consultant_general_kpi = _over_fact(general_kpi_view)
genres_by_release = _over_fact(genres_by_release_view)
revenue_by_genre_view = _over_fact(genre_revenue_rows)
revenue_by_tag_view = _over_fact(tag_revenue_rows)
top_indie_developers_by_revenue = _over_fact(top_indie_revenue_view)
top_indie_developers_by_rating = _over_fact(top_indie_rating_view)
revenue_by_country_genre = _over_fact(revenue_country_genre_view)
developer_country_rows = _over_fact(developer_country_view)


def top_viewed_games(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Summed viewers per title, streamer and language.

    The link table already has one row per stream observation, so the copies
    that the fact table adds per developer need not be removed again.
    """
    streams = model.build_streamed_games(spark, lake_dir)
    return top_viewed_view(streams.withColumn("viewer_count", F.col("viewer_count").cast("double")))
