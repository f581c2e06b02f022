"""Games with a well-rated film in their month beside similar games without one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.operators.ranking import places_in_group
from ludolake.plans import model, research
from ludolake.plans.zone import Lake

FLAGS = ["action", "adventure", "action_and_adventure"]
#: How far a comparison game's release year and logarithm of price may be from the game's.
YEARS, PRICE = 2, 0.25


def comparison_games(games: DataFrame, materialize) -> DataFrame:
    """Per game with ``flag``: ``steam_app_id`` and ``comparison_app_id``, a game without it that resembles it.

    Games alike in flags, release year and price form a cell.  Each cell with
    flagged games is paired with the nearest one that has others, the same year
    first; inside, games are dealt in turn, so that no single one stands for many.
    """
    cell = [*FLAGS, "year", "price"]
    placed = games.where(F.col("year").isNotNull() & (F.col("price") > 0)).select(
        "steam_app_id", "flag", *cell, F.to_json(F.struct("flag", *cell)).alias("cell"), F.xxhash64("steam_app_id").alias("draw"))
    placed = materialize(places_in_group(placed, "cell", ["draw", "steam_app_id"], "place", materialize), "film_cells")
    cells = materialize(placed.groupBy("cell", "flag", *cell).agg(F.count("*").alias("games"))
                        .withColumn("band", F.floor(F.log("price") / PRICE)), "film_cell_sizes")

    # Cells meet in neighbouring years and bands of price, not all with all.
    around = cells.where("flag").select(F.col("cell").alias("own"), *FLAGS, F.col("year").alias("own_year"), F.col("price").alias("own_price"),
                                        F.explode(F.sequence(F.col("year") - YEARS, F.col("year") + YEARS)).alias("year"), "band")
    around = around.withColumn("band", F.explode(F.sequence(F.col("band") - 1, F.col("band") + 1)))
    apart = F.abs(F.log("price") - F.log("own_price"))
    near = around.join(cells.where("NOT flag"), [*FLAGS, "year", "band"]).where(apart <= PRICE)
    best = near.groupBy("own").agg(F.min_by(F.struct("cell", "games"), F.struct(F.abs(F.col("year") - F.col("own_year")) + apart / PRICE, "cell")).alias("best"))
    wanted = placed.where("flag").join(best, F.col("cell") == F.col("own")).select(
        "steam_app_id", F.col("best.cell").alias("cell"), (F.pmod(F.col("place") - 1, F.col("best.games")) + 1).alias("place"))
    others = placed.where("NOT flag").select("cell", "place", F.col("steam_app_id").alias("comparison_app_id"))
    return wanted.join(others, ["cell", "place"]).select("steam_app_id", "comparison_app_id")


def balance_frame(games: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per measure, how far apart the groups are before and after the choice, in standard deviations of all games."""
    other = games.select(F.col("steam_app_id").alias("comparison_app_id"), F.col("year").alias("other_year"), F.col("price").alias("other_price"))
    both = pairs.join(games, "steam_app_id").join(other, "comparison_app_id")
    measures = {"release_year": (F.col("year"), F.col("other_year")), "log_price": (F.log("price"), F.log("other_price"))}
    before = games.agg(*[f.alias(f"{name}_{part}") for name, (m, _) in measures.items() for part, f in (
        ("spread", F.stddev_pop(m)), ("before", F.avg(F.when(F.col("flag"), m)) - F.avg(F.when(~F.col("flag"), m))))])
    after = both.agg(*[F.avg(m - o).alias(f"{name}_after") for name, (m, o) in measures.items()])
    # Both sides are one row.
    return before.join(after, F.lit(True)).select(F.explode(F.array(*[F.struct(
        F.lit(name).alias("measure"), *[F.try_divide(f"{name}_{part}", f"{name}_spread").alias(part) for part in ("before", "after")])
        for name in measures])).alias("m")).select("m.*")


def matched_film_effect(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per game with a well-rated film of its genre in its month: a similar game without one, and the difference in log revenue.

    Written beside: the mean effect with its 95 percent interval (report rows
    ``film_effect.*``) and how alike the groups are (``reports/film_effect_balance``).
    """
    lake = Lake.of(spark, lake_dir)

    def build() -> DataFrame:
        known = model.build_games(spark, lake_dir).select("steam_app_id", *FLAGS, F.year("release_date").alias("year"), F.col("initial_price").alias("price"))
        media = research.media_frame(model.analysis_frame(spark, lake_dir)).where("log_revenue IS NOT NULL")
        games = lake.scratch(media.select("steam_app_id", "flag", "log_revenue").join(known, "steam_app_id"), "film_games")
        pairs = lake.scratch(comparison_games(games, lake.scratch), "film_pairs")
        other = games.select(F.col("steam_app_id").alias("comparison_app_id"), F.col("log_revenue").alias("other"))
        effects = lake.scratch(games.where("flag").select("steam_app_id", "log_revenue").join(pairs, "steam_app_id", "left").join(other, "comparison_app_id", "left").select(
            "steam_app_id", "comparison_app_id", "log_revenue", (F.col("log_revenue") - F.col("other")).alias("effect")), "film_effects")

        # Effects that share a comparison game are not independent, so its games count as one draw.
        n, mean = effects.agg(F.count("effect"), F.avg("effect")).first()
        lake.record("film_effect.mean", mean)
        if n:
            draws = effects.where("effect IS NOT NULL").groupBy("comparison_app_id").agg(F.sum(F.col("effect") - mean).alias("off"))
            error = draws.agg(F.sqrt(F.sum(F.col("off") * F.col("off"))) / n).first()[0]
            lake.record("film_effect.low", mean - 1.96 * error)
            lake.record("film_effect.high", mean + 1.96 * error)
        lake.table("reports/film_effect_balance", lambda: balance_frame(games, pairs))
        return effects

    return lake.table("matched_film_effect", build)
