"""The same game in sources that share no app id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.operators.linkage import agreement, match_records
from ludolake.operators.similarity import character_triples, similar_sets
from ludolake.plans import cleaned
from ludolake.plans.zone import Lake

ATTRIBUTES = ["developer1", "developer2", "publisher1", "genre1", "genre2"]


def matched_games_frame(listing: DataFrame, usage: DataFrame, materialize, share: float = 0.6) -> DataFrame:
    """Matches ``left_key``, ``right_key`` and ``probability`` of games whose titles have ``share`` of their character triples in common.

    ``steam_app_id`` only labels rows: neither the choice nor its ties depend on it.
    """
    core = F.trim(F.regexp_replace(F.lower("title"), r"[^\p{L}\p{N}]+", " "))
    left, right = (df.select("steam_app_id", "title", *ATTRIBUTES, core.alias("core")).where(F.length("core") > 0) for df in (listing, usage))
    cores = materialize(left.select("core").union(right.select("core")).distinct(), "title_cores")
    near = materialize(similar_sets(cores.withColumn("triples", character_triples(F.col("core"))), "core", "triples", share, materialize), "near_titles")
    alike = (near.union(near.select("right", "left", "share")).unionByName(cores.select(F.col("core").alias("left"), F.col("core").alias("right"), F.lit(1.0).alias("share"))))
    level = (F.when(F.col("l.title") == F.col("r.title"), 3).when(F.col("left") == F.col("right"), 2).when(F.col("share") >= 0.8, 1).otherwise(0))
    pairs = (left.alias("l").join(alike, F.col("l.core") == F.col("left")).join(right.alias("r"), F.col("r.core") == F.col("right"))
             .select(F.col("l.steam_app_id").alias("left_key"), F.col("r.steam_app_id").alias("right_key"), level.alias("level"),
                     F.struct("share", F.xxhash64(*[F.col(f"{side}.{c}") for side in "lr" for c in ["title", *ATTRIBUTES]])).alias("tie"),
                     *[agreement(F.col(f"l.{c}"), F.col(f"r.{c}")).alias(c) for c in ATTRIBUTES]))
    return match_records(materialize(pairs, "game_pairs"), left, right, ATTRIBUTES)


def match_games_without_ids(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per row of the store listing, the usage-statistics row of the same game and how likely the match is.

    Precision and recall against the app ids are written beside, as the table
    ``reports/game_match_quality``.
    """
    lake = Lake.of(spark, lake_dir)
    listing, usage = cleaned.clean_store_listing(spark, lake_dir), cleaned.clean_usage_stats(spark, lake_dir)

    def build() -> DataFrame:
        found = matched_games_frame(listing, usage, lake.scratch)
        return listing.select("steam_app_id").join(found.withColumnRenamed("left_key", "steam_app_id"), "steam_app_id", "left").select(
            "steam_app_id", F.col("right_key").alias("matched_app_id"), "probability")

    matches = lake.table("matched_games", build)
    known = usage.select(F.col("steam_app_id").alias("known")).distinct()
    right = F.count(F.when(F.col("steam_app_id") == F.col("matched_app_id"), 1))
    lake.table("reports/game_match_quality", lambda: matches.join(known, F.col("steam_app_id") == F.col("known"), "left").agg(
        (right / F.count("matched_app_id")).alias("precision"), (right / F.count("known")).alias("recall")))
    return matches
