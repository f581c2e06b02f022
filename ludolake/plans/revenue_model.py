"""Revenue of a game estimated from what is known before its release.

A linear model of the logarithm of revenue learns from released games.  Text
features (genres, tags, studios, publisher) are hashed to a fixed number of
columns, so the model does not grow with the number of studios.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.plans import model
from ludolake.plans.zone import Lake

PRIOR_GAMES = 100
NUMBERS = ["log_price", "priced", "required_age", "release_year", "dated", "n_genres", "n_tags", "title_length"]
TEXTS = ["genre1", "genre2", "genre3", "tag1", "tag2", "tag3", "developer1", "developer2", "developer3", "publisher1",
         "free", "action", "adventure", "release_month"]


def planned_features(games: DataFrame) -> DataFrame:
    """The features of planned or released games beside ``steam_app_id``; whatever is missing counts as zero or is left out."""
    price = F.when(F.col("initial_price") >= 0, F.col("initial_price"))
    return games.select(
        "steam_app_id",
        F.coalesce(F.log(price + 0.01), F.lit(0.0)).alias("log_price"),
        F.coalesce((price > 0).cast("double"), F.lit(0.0)).alias("priced"),
        F.coalesce(F.col("required_age") / 18, F.lit(0.0)).alias("required_age"),
        F.coalesce((F.year("release_date") - 2015) / 10, F.lit(0.0)).alias("release_year"),
        F.col("release_date").isNotNull().cast("double").alias("dated"),
        *[F.size(F.array_compact(F.array(*[f"{kind}{i}" for i in (1, 2, 3)]))).cast("double").alias(f"n_{kind}s") for kind in ("genre", "tag")],
        F.coalesce(F.length("title") / 50, F.lit(0.0)).alias("title_length"),
        *[c for c in TEXTS if c[-1].isdigit()], F.col("is_free").cast("string").alias("free"),
        F.col("action").cast("string").alias("action"), F.col("adventure").cast("string").alias("adventure"),
        F.month("release_date").cast("string").alias("release_month"))


def fit_revenue(games: DataFrame, revenue: str) -> PipelineModel:
    """Learn the logarithm of ``revenue``, which must be positive in every row."""
    rows = planned_features(games).join(games.select("steam_app_id", F.log(revenue).alias("label")), "steam_app_id")
    hasher = FeatureHasher(inputCols=NUMBERS + TEXTS, outputCol="features", numFeatures=1 << 13)
    # Most studios have few games: a feature counts for little until about PRIOR_GAMES games show its effect.
    regression = LinearRegression(regParam=PRIOR_GAMES / games.count(), standardization=False, solver="l-bfgs", maxIter=30)
    return Pipeline(stages=[hasher, regression]).fit(rows)


def estimate_revenue(games: DataFrame, fitted: PipelineModel, lowest: float, highest: float) -> DataFrame:
    """``steam_app_id`` and ``estimated_revenue``, held between the lowest and highest revenue learned from."""
    estimate = F.exp(F.least(F.greatest("prediction", F.log(F.lit(lowest))), F.log(F.lit(highest))))
    return fitted.transform(planned_features(games)).select("steam_app_id", estimate.alias("estimated_revenue"))


def estimate_game_revenue(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Estimated beside actual revenue of every game; a fifth of the games with revenue is held out to measure the error.

    The fitted model is kept as ``models/game_revenue`` of the lake's run.  The
    report rows ``game_revenue.*`` hold the mean absolute error of the logarithm
    on held-out games, and that of guessing the median revenue.  Without any
    game to learn from, every estimate is 1.
    """
    lake = Lake.of(spark, lake_dir)

    def build() -> DataFrame:
        known = F.coalesce(F.col("revenue_boxleiter") > 0, F.lit(False))
        games = model.build_games(spark, lake_dir).withColumn("held_out", known & (F.pmod(F.xxhash64("steam_app_id"), F.lit(5)) == 0))
        learned = games.filter(known & ~F.col("held_out"))
        low, high, median = learned.agg(F.min("revenue_boxleiter"), F.max("revenue_boxleiter"),
                                        F.percentile_approx("revenue_boxleiter", 0.5)).first()
        if low is None:
            estimates = games.select("steam_app_id", F.lit(1.0).alias("estimated_revenue"))
        else:
            fitted = fit_revenue(learned, "revenue_boxleiter")
            fitted.save(lake.new_path("models/game_revenue"))
            estimates = estimate_revenue(games, fitted, low, high)
        result = lake.scratch(games.join(estimates, "steam_app_id").select(
            "steam_app_id", "title", F.col("revenue_boxleiter").alias("actual_revenue"), "estimated_revenue", "held_out"), "revenue")
        actual = F.log("actual_revenue")
        error, plain = result.filter("held_out").agg(F.avg(F.abs(actual - F.log("estimated_revenue"))),
                                                     F.avg(F.abs(actual - F.log(F.lit(median))))).first()
        lake.record("game_revenue.held_out_log_error", error)
        lake.record("game_revenue.median_log_error", plain)
        return result

    return lake.table("game_revenue_estimates", build)
