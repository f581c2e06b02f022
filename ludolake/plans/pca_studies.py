"""Principal component studies of game features, labelled by genre, release year
or same-month film success."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.functions.dates import date_parts
from ludolake.operators.pca import PcaFit, finite_columns, fit_pca, impute_median, project, standardize
from ludolake.plans import model
from ludolake.plans.zone import Lake

#: Numeric game features of the studies; booleans count as 1 or 0.
FEATURES = [
    "total_ratings", "positivity", "initial_price", "required_age", "revenue_gamestats",
    "revenue_boxleiter", "revenue_gameachievements", "owners_estimation_gameachievements",
    "average_playtime_forever", "median_playtime_forever", "ccu", "has_dlc",
    "movie_and_series_vote_average", "movie_and_series_vote_count", "movie_and_series_popularity",
    "release_year", "release_month",
]

#: First genres left out of the genre study.
EXCLUDED_STUDY_GENRES = ["Animation & Modeling", "Audio Production", "Design & Illustration", "Utilities",
                         "Gore", "Massively Multiplayer", "Free to Play"]

#: Release years left out of the release-year study.
EXCLUDED_STUDY_YEARS = [1997, 1998, 1999, 2000, 2002, 2003, 2004, 2005]


@dataclass
class Study:
    """Which games a study keeps, which column labels them, and which features it leaves out."""

    name: str
    label: str
    rows: Column | None
    drop_features: list[str] = field(default_factory=list)


def study(name: str) -> Study:
    """The three labelled studies: ``genre``, ``release_year`` and ``film_success``."""
    if name == "genre":
        return Study("genre", "genre1", F.col("genre1").isNotNull()
                     & ~F.col("genre1").isin(*EXCLUDED_STUDY_GENRES))
    if name == "release_year":
        return Study("release_year", "release_year", F.col("release_date").isNotNull()
                     & ~F.year("release_date").isin(*EXCLUDED_STUDY_YEARS), ["release_year"])
    if name == "film_success":
        return Study("film_success", "has_successful_movie_or_serie",
                     F.col("has_successful_movie_or_serie").isNotNull())
    if name == "all":
        return Study("all", "steam_app_id", None)
    raise KeyError(name)


def feature_frame(games_linked: DataFrame) -> DataFrame:
    """Games with their first media link, as the numeric feature columns plus labels."""
    return games_linked.select(
        "steam_app_id", "genre1", "release_date", "has_successful_movie_or_serie",
        F.year("release_date").cast("string").alias("release_label"),
        *[F.col(c).cast("double").alias(c) for c in FEATURES if c not in ("release_year", "release_month")],
        *[part.cast("double").alias(part_name) for part, part_name in
          zip(date_parts("release_date"), ["release_year", "release_month"])],
    )


def standardized_study(spark: SparkSession, lake_dir: str, s: Study) -> tuple[DataFrame, list[str]]:
    """Study rows with median-filled, finite, standardized features; returns the kept features.

    Published once per session and study, so its loadings, variance and scores share it.
    """
    lake = Lake.of(spark, lake_dir)
    features = [f for f in FEATURES if f not in s.drop_features]

    def build() -> DataFrame:
        frame = feature_frame(model.games_with_links(spark, lake_dir))
        if s.rows is not None:
            frame = frame.filter(s.rows)
        filled = lake.scratch(impute_median(frame, features, lake.scratch), f"pca_{s.name}_filled")
        kept = finite_columns(filled, features)
        return standardize(filled.select("steam_app_id", "genre1", "release_label",
                                         "has_successful_movie_or_serie", *kept), kept)

    z = lake.table(f"studies/pca_{s.name}/standardized", build)
    return z, [f for f in features if f in z.columns]


def standardized_feature_matrix(spark: SparkSession, lake_dir: str, study_name: str = "all") -> DataFrame:
    """Median-filled, standardized game features, one value per game and kept feature."""
    z, kept = standardized_study(spark, lake_dir, study(study_name))
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in kept])
    return z.select("steam_app_id", F.inline(pairs))


def _fit(spark: SparkSession, lake_dir: str, study_name: str, k: int = 6) -> tuple[DataFrame, PcaFit | None]:
    """The study's standardized rows and its fit (the fit is kept for the session's later jobs)."""
    lake = Lake.of(spark, lake_dir)
    z, kept = standardized_study(spark, lake_dir, study(study_name))
    key = f"pca.{study_name}.k{k}"
    if key not in lake.results:
        lake.results[key] = fit_pca(z, kept, k)
    return z, lake.results[key]


def loadings_frame(spark: SparkSession, fit: PcaFit | None) -> DataFrame:
    """One row per component and feature with its loading."""
    rows = [] if fit is None else [
        (j + 1, f, float(fit.components[i, j]))
        for j in range(fit.components.shape[1]) for i, f in enumerate(fit.features)]
    return spark.createDataFrame(rows, "component int, feature string, loading double")


def variance_frame(spark: SparkSession, fit: PcaFit | None, k: int = 6) -> DataFrame:
    """Share of total variance per component and its running sum."""
    rows, acc = [], 0.0
    if fit is not None:
        for j in range(min(k, fit.components.shape[1])):
            acc += float(fit.explained[j])
            rows.append((j + 1, float(fit.explained[j]), acc))
    return spark.createDataFrame(rows, "component int, ratio double, cumulative double")


def pca_genre_loadings(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Loadings of six components for games labelled by first genre."""
    return loadings_frame(spark, _fit(spark, lake_dir, "genre")[1])


def pca_genre_explained_variance(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Explained variance of six components in the genre study."""
    return variance_frame(spark, _fit(spark, lake_dir, "genre")[1])


def pca_genre_scores(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Two component scores per genre-study game beside its genre label."""
    z, fit = _fit(spark, lake_dir, "genre")
    if fit is None:
        return z.select("steam_app_id", "genre1", F.lit(None).cast("double").alias("pc1"),
                        F.lit(None).cast("double").alias("pc2"))
    scores = project(z, fit, 2, ["steam_app_id", "genre1"])
    if "pc2" not in scores.columns:
        scores = scores.withColumn("pc2", F.lit(None).cast("double"))
    return scores


def pca_release_year_explained_variance(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Explained variance of six components for games labelled by release year."""
    return variance_frame(spark, _fit(spark, lake_dir, "release_year")[1])


def pca_film_success_explained_variance(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Explained variance of six components for games labelled by same-month film success."""
    return variance_frame(spark, _fit(spark, lake_dir, "film_success")[1])


def pca_study(spark: SparkSession, lake_dir: str, study_name: str = "genre") -> DataFrame:
    """The whole principal-component job for one label.

    Frame, date features, label filters, median fill, scaling, fit; writes the
    loadings, explained variance and labelled scores as tables of the run and
    returns loadings and variance together in long form
    ``(study, component, measure, feature, value)``.
    """
    lake = Lake.of(spark, lake_dir)
    s = study(study_name)
    z, fit = _fit(spark, lake_dir, study_name)
    loadings = lake.write(loadings_frame(spark, fit), f"studies/pca_{study_name}/loadings")
    variance = lake.write(variance_frame(spark, fit), f"studies/pca_{study_name}/explained_variance")
    label = {"genre": "genre1", "release_year": "release_label",
             "film_success": "has_successful_movie_or_serie"}.get(study_name, "steam_app_id")
    if fit is not None:
        lake.write(project(z, fit, 2, ["steam_app_id", F.col(label).cast("string").alias("label")]),
                   f"studies/pca_{study_name}/scores")
    long_load = loadings.select(F.lit(s.name).alias("study"), "component", F.lit("loading").alias("measure"),
                                "feature", F.col("loading").alias("value"))
    long_var = variance.select(F.lit(s.name).alias("study"), "component", F.inline(F.array(
        F.struct(F.lit("ratio").alias("measure"), F.lit(None).cast("string").alias("feature"),
                 F.col("ratio").alias("value")),
        F.struct(F.lit("cumulative").alias("measure"), F.lit(None).cast("string").alias("feature"),
                 F.col("cumulative").alias("value")))))
    return long_load.unionByName(long_var)
