"""Data-quality rules of the integrated model, and source comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.operators.rules import rules_frame
from ludolake.plans import cleaned, model
from ludolake.plans.zone import Lake

#: Longest developer name the model accepts.
MAX_NAME_LENGTH = 255


def _repeated(df: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` occurs more than once (nulls excluded)."""
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    return df.join(counts.filter("__n > 1").select(key), key)


def _orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose ``key`` is absent from the parent (a null key is absent)."""
    return child.join(parent.select(key).distinct(), key, "left_anti")


def constraint_violations(games: DataFrame, developers: DataFrame, links: DataFrame, streams: DataFrame,
                          media: DataFrame) -> list[tuple[str, DataFrame]]:
    """Each rule with the rows that break it, as JSON text beside the rule name."""
    rules = [
        ("games_id_not_null", games.filter(F.col("steam_app_id").isNull())),
        ("games_id_unique", _repeated(games, "steam_app_id")),
        ("games_title_unique", _repeated(games, "title")),
        ("developers_id_unique", _repeated(developers, "developer_id")),
        ("developers_name_unique", _repeated(developers, "developer_name")),
        ("developers_name_length", developers.filter(F.length("developer_name") > MAX_NAME_LENGTH)),
        ("developed_games_game_fk", _orphans(links, games, "steam_app_id")),
        ("developed_games_developer_fk", _orphans(links, developers, "developer_id")),
        ("streamed_games_game_fk", _orphans(streams, games, "steam_app_id")),
        ("has_same_genre_game_fk", _orphans(media, games, "steam_app_id")),
    ]
    return [(name, rows.select(F.lit(name).alias("rule"), F.to_json(F.struct(*rows.columns)).alias("row")))
            for name, rows in rules]


def check_model_constraints(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Violations per key, uniqueness, not-null, length and foreign-key rule; offending rows are written."""
    lake = Lake.of(spark, lake_dir)
    rules = constraint_violations(
        model.build_games(spark, lake_dir), model.build_developer_dimension(spark, lake_dir),
        model.build_developed_games(spark, lake_dir), model.build_streamed_games(spark, lake_dir),
        model.build_has_same_genre(spark, lake_dir))
    offending = rules[0][1]
    for _, rows in rules[1:]:
        offending = offending.unionByName(rows)
    written = lake.write(offending, "quality/violations")
    counts = written.groupBy("rule").agg(F.count(F.lit(1)).alias("violations"))
    names = spark.createDataFrame([(n,) for n, _ in rules], "rule string")
    return names.join(counts, "rule", "left").select(
        "rule", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"))


def compare_rating_sources(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Review counts of the scraped store table beside store-API recommendation counts (full outer join)."""
    left = cleaned.clean_store_listing(spark, lake_dir).select(
        F.col("steam_app_id").alias("l_id"), "total_ratings")
    right = cleaned.clean_store_details(spark, lake_dir).select(
        F.col("steam_app_id").alias("r_id"), "total_nr_recommendations")
    joined = left.join(right, left["l_id"] == right["r_id"], "full")
    return joined.select(F.col("l_id").alias("steam_app_id"), "total_ratings", "total_nr_recommendations")


def discover_data_rules(spark: SparkSession, lake_dir: str, most: int = 2) -> DataFrame:
    """The keys, dependencies and references that hold in the integrated model, with at most ``most`` columns each."""
    lake = Lake.of(spark, lake_dir)
    tables = {"games": model.build_games, "developers": model.build_developer_dimension, "developed_games": model.build_developed_games,
              "streamed_games": model.build_streamed_games, "has_same_genre": model.build_has_same_genre}
    return lake.table(f"data_rules_{most}", lambda: rules_frame({name: build(spark, lake_dir) for name, build in tables.items()}, lake.scratch, most))
