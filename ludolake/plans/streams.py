"""Stream-poll reports over the raw polls."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.operators.asof import newest_before
from ludolake.operators.ranking import places_in_group, top_k_per_group
from ludolake.plans import model
from ludolake.plans.zone import Lake
from ludolake.sources.payloads import app_detail_routes

#: Streams kept for the most watched game of a poll, and for each of the next ranks.
TOP_GAME_STREAMS = 100
OTHER_GAME_STREAMS = 25
GAMES_PER_POLL = 19


def top_streams_frame(polls: DataFrame, games: int = GAMES_PER_POLL, first: int = TOP_GAME_STREAMS,
                      others: int = OTHER_GAME_STREAMS, materialize=None) -> DataFrame:
    """Per poll, the most watched streams of the most watched games.

    Exact copies are removed once.  Only the four needed columns are kept for
    that, and two hashes of 64 bits stand for the others, texts included, which
    tell rows apart in tables of any size.  With ``materialize``, the result is
    written so both branches read it instead of deduplicating the polls twice.
    Games are ranked per poll by summed viewers (reduced map-side); streams are
    ranked within each game before the two are joined, by a top-k whose partial
    limit runs before the shuffle, so a hot game's streams never reach one task whole.
    """
    needed = ["snapshot_ts", "game_id", "id", "viewer_count"]
    told_apart_by = ["user_id", "user_login", "user_name", "game_name", "type", "title", "started_at", "language", "thumbnail_url", "tag_ids", "is_mature"]
    # Hashes pass over nulls, so where these stand is hashed as well.
    rest = [*[F.col(c).isNull() for c in told_apart_by], *told_apart_by]
    rows = (polls.filter(F.col("game_id") != 0)
            .select(*needed, F.xxhash64(F.lit(0), *rest).alias("rest"), F.xxhash64(F.lit(1), *rest).alias("rest_again")).distinct().select(*needed))
    if materialize is not None:
        rows = materialize(rows, "poll_streams")
    per_game = rows.groupBy("snapshot_ts", "game_id").agg(F.sum("viewer_count").alias("viewers"))
    ranked_games = top_k_per_group(per_game, ["snapshot_ts"], [F.col("viewers").desc(), F.col("game_id").asc()],
                                   games, "game_rank")
    watched = top_k_per_group(rows, ["snapshot_ts", "game_id"], [F.col("viewer_count").desc(), F.col("id").asc()],
                              max(first, others), "stream_rank")
    streams = watched.join(ranked_games.select("snapshot_ts", "game_id", "game_rank"), ["snapshot_ts", "game_id"])
    limit = F.when(F.col("game_rank") == 1, F.lit(first)).otherwise(F.lit(others))
    return streams.filter(F.col("stream_rank") <= limit).select(
        "snapshot_ts", "game_rank", "game_id", "stream_rank", "id", "viewer_count")


def top_streams_per_game(spark: SparkSession, lake_dir: str) -> DataFrame:
    """For each poll, 100 streams of the top game and 25 of each of the next 18."""
    lake = Lake.of(spark, lake_dir)
    return top_streams_frame(lake.raw("stream_polls"), materialize=lake.scratch)


def viewer_trend_frame(master: DataFrame, first: date | None = None, last: date | None = None) -> DataFrame:
    """Viewers, polls and streamers per game and day, for the days from ``first`` to ``last``.

    ``master`` is partitioned by ``poll_date``, so only the requested days are
    read.  A stream counts once per poll and game, with its most viewers.
    """
    if first:
        master = master.filter(F.col("poll_date") >= F.lit(first))
    if last:
        master = master.filter(F.col("poll_date") <= F.lit(last))
    polls = master.filter(F.col("game_id") != 0)
    seen = polls.groupBy("game_id", "poll_date", "snapshot_ts", "id").agg(
        F.max("viewer_count").cast("bigint").alias("viewers"), F.min("game_name").alias("game_name"))
    per_poll = seen.groupBy("game_id", "poll_date", "snapshot_ts").agg(
        F.sum("viewers").alias("viewers"), F.min("game_name").alias("game_name"))
    days = per_poll.groupBy("game_id", "poll_date").agg(
        F.min("game_name").alias("game_name"), F.sum("viewers").alias("viewers"), F.count(F.lit(1)).alias("polls"))
    people = (polls.select("game_id", "poll_date", "user_id").distinct()
              .groupBy("game_id", "poll_date").agg(F.count(F.lit(1)).alias("streamers")))
    return days.join(people, ["game_id", "poll_date"]).select(
        "game_id", "poll_date", "game_name", "viewers", "polls", "streamers")


def stream_viewer_trend(spark: SparkSession, lake_dir: str, first: date | None = None, last: date | None = None) -> DataFrame:
    """Viewers, polls and streamers per game and day from the master poll table; all days by default."""
    from ludolake.sources.lake import stream_master

    return viewer_trend_frame(stream_master(spark, lake_dir), first, last)


def stream_sessions_frame(polls: DataFrame) -> DataFrame:
    """Per stream and game: when it was seen, how many watched, and hours watched at one poll per ten minutes.

    A stream counts once per poll and game, with its most viewers, so rows that
    landed twice add nothing.
    """
    seen = polls.groupBy("id", "game_id", "snapshot_ts").agg(
        F.max("viewer_count").alias("viewers"), F.min("user_id").alias("user_id"))
    return seen.groupBy("id", "game_id").agg(
        F.min(F.struct("snapshot_ts", "user_id"))["user_id"].alias("user_id"),
        F.min("snapshot_ts").alias("first_seen"), F.max("snapshot_ts").alias("last_seen"),
        F.count("snapshot_ts").alias("polls"), F.max("viewers").alias("peak_viewers"),
        F.avg("viewers").alias("mean_viewers"), (F.sum("viewers") / 6).alias("hours_watched"))


def stream_sessions(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How long each stream showed a game, and how large its audience was."""
    return stream_sessions_frame(Lake.of(spark, lake_dir).raw("stream_polls"))


def streamers_to_approach_frame(polls: DataFrame, games: DataFrame, materialize, k: int = 10) -> DataFrame:
    """Per game, the ``k`` streamers with the largest audience in its first genre who have not streamed it.

    Pairing every game with every streamer of its genre would explode.  Instead
    each genre's streamers are ranked once.  Within that ranking, a game's own
    streamers are gaps: its n-th candidate stands at place n plus the number of
    gaps before it, which is then looked up with an equi-join.
    """
    games = games.filter(F.col("genre1").isNotNull()).select("steam_app_id", "title", "genre1")
    streamed = polls.select("id", "user_id", "user_name", "game_name", "viewer_count", "snapshot_ts").join(
        games, F.col("game_name") == F.col("title"))
    seen = streamed.groupBy("steam_app_id", "genre1", "user_id", "id", "snapshot_ts").agg(
        F.max("viewer_count").alias("viewers"), F.min("user_name").alias("user_name"))
    per_game = materialize(seen.groupBy("steam_app_id", "genre1", "user_id").agg(
        F.sum("viewers").alias("reach"), F.min("user_name").alias("user_name")), "streamers_of_games")

    reach = per_game.groupBy("genre1", "user_id").agg(F.sum("reach").alias("reach"), F.min("user_name").alias("user_name"))
    ranked = places_in_group(reach.withColumn("least", -F.col("reach")), "genre1", ["least", "user_id"], "place", materialize)
    ranked = materialize(ranked.select("genre1", "place", "user_id", "user_name", "reach"), "genre_ranking")

    own = per_game.select("steam_app_id", "genre1", "user_id").join(ranked.select("genre1", "user_id", "place"), ["genre1", "user_id"])
    own = places_in_group(own.select("steam_app_id", "place"), "steam_app_id", ["place"], "gap", materialize)
    candidates_before = F.col("place") - F.col("gap")
    gaps = own.filter(candidates_before < k).groupBy("steam_app_id").agg(
        *[F.count_if(candidates_before < n).alias(f"gaps{n}") for n in range(1, k + 1)])
    wanted = games.join(gaps, "steam_app_id", "left").select("steam_app_id", "genre1", F.explode(F.array(*[
        F.struct(F.lit(n).alias("rank"), (F.coalesce(f"gaps{n}", F.lit(0)) + n).alias("place")) for n in range(1, k + 1)])).alias("w"))
    return wanted.select("steam_app_id", "genre1", "w.rank", "w.place").join(ranked, ["genre1", "place"]).select(
        "steam_app_id", "rank", "user_id", "user_name", "reach")


def streamers_to_approach(spark: SparkSession, lake_dir: str, k: int = 10) -> DataFrame:
    """For each game, the streamers with the largest audience in its genre who have not streamed it yet."""
    lake = Lake.of(spark, lake_dir)
    return streamers_to_approach_frame(lake.raw("stream_polls"), model.build_games(spark, lake_dir), lake.scratch, k)


def streams_with_details_then(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every stream observation with what the store said about its game then: the newest successful response before the poll."""
    lake = Lake.of(spark, lake_dir)
    data = F.col("data")
    known = app_detail_routes(lake.raw("api_payloads")).where((F.col("status") == "success") & F.col("app_id").isNotNull()).select(
        F.col("app_id").alias("steam_app_id"), "payload_id", "requested_at", data["is_free"].alias("is_free"),
        data["price_overview"]["initial"].alias("price_initial"), data["price_overview"]["final"].alias("price_final"),
        data["price_overview"]["discount_percent"].alias("discount_percent"))
    streams = model.build_streamed_games(spark, lake_dir).select("ingest_seq", "steam_app_id", "snapshot_ts", "viewer_count")
    return newest_before(streams, known, "steam_app_id", "snapshot_ts", "requested_at", "payload_id")
