"""Games and streamers ranked by influence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.operators.influence import influence_scores
from ludolake.plans import model
from ludolake.plans.zone import Lake


def influence_links(streams: DataFrame) -> DataFrame:
    """Per streamer (``left``) and game (``right``): polls that showed them, and viewers, each stream once a poll."""
    seen = streams.groupBy("user_id", "steam_app_id", "snapshot_ts", "id").agg(F.greatest(F.max("viewer_count"), F.lit(0)).cast("double").alias("viewers"))
    polls = seen.groupBy("user_id", "steam_app_id", "snapshot_ts").agg(F.sum("viewers").alias("viewers"))
    return polls.groupBy(F.col("user_id").alias("left"), F.col("steam_app_id").alias("right")).agg(F.count("*").alias("to_right"), F.sum("viewers").alias("to_left"))


def rank_games_and_streamers(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Influence of each streamed game and its streamers: streamers count by the games they show, games by their streamers."""
    lake = Lake.of(spark, lake_dir)

    def build() -> DataFrame:
        streams = model.streamed_games_table(spark, lake_dir)
        people, games = influence_scores(influence_links(streams), lake.scratch)
        names = {kind: streams.groupBy(F.col(node).alias("id")).agg(F.min(name).alias("name"))
                 for kind, node, name in (("game", "steam_app_id", "title"), ("streamer", "user_id", "user_name"))}
        return (games.withColumnRenamed("right", "id").join(names["game"], "id").withColumn("kind", F.lit("game"))
                .unionByName(people.withColumnRenamed("left", "id").join(names["streamer"], "id").withColumn("kind", F.lit("streamer")))
                .select("kind", "id", "name", "score"))

    return lake.table("influence", build)
