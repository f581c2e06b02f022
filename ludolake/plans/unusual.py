"""Games whose figures don't fit together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.operators.dedup import dense_rank_ids
from ludolake.operators.outliers import unusualness
from ludolake.plans import model
from ludolake.plans.zone import Lake

MEASURES = ["initial_price", "current_price", "total_ratings", "positivity", "owners_estimation_gameachievements", "average_playtime_forever",
            "median_playtime_forever", "ccu", "revenue_gamestats", "revenue_boxleiter", "revenue_gameachievements"]


def unusual_games_frame(games: DataFrame, materialize) -> DataFrame:
    judged = games.select("steam_app_id", "title", unusualness(games, MEASURES).alias("unusualness")).withColumn("usual", -F.col("unusualness"))
    return dense_rank_ids(judged, ["usual", "steam_app_id"], "rank", materialize).select("steam_app_id", "title", "unusualness", "rank")


def find_unusual_games(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every game with how unusual its prices, ratings, owners, playtimes and revenues are together, and its rank."""
    return unusual_games_frame(model.build_games(spark, lake_dir), Lake.of(spark, lake_dir).scratch)
