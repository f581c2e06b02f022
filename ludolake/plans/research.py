"""Research questions over the analysis frame: revenue by genre and time,
the effect of a well-rated same-month film, and viewers against revenue.

Every statistic is an aggregate job; only one-row results (moments, counts)
reach the Spark driver, where closed-form p-values are evaluated.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.functions.numeric import log_of_truncated, norm_ppf, norm_ppf_col, norm_sf, t_two_sided_p
from ludolake.operators.cleaning import exclude_values
from ludolake.operators.dedup import dense_rank_ids
from ludolake.operators.stats import (
    bootstrap_mean_ci, describe_numeric, describe_text, equal_bins, exact_quantiles, histogram, null_profile,
    scalar_row, top_values, value_counts,
)
from ludolake.plans import cleaned, model
from ludolake.plans.zone import Lake

#: First genres left out of the revenue-by-genre study.
EXCLUDED_REVENUE_GENRES = ["RPG", "Massively Multiplayer", "Animation & Modeling", "Free to Play", "Utilities"]


# --------------------------------------------------------------------------- RQ1 and RQ2

def genre_value_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How many games have each first genre."""
    return value_counts(model.analysis_frame(spark, lake_dir), "genre1", "games")


def revenue_by_genre_frame(frame: DataFrame, materialize) -> DataFrame:
    """Revenue sum, mean, exact median and sample deviation per first genre."""
    rows = frame.filter(F.col("revenue_boxleiter").isNotNull() & F.col("genre1").isNotNull())
    rows = exclude_values(rows, "genre1", EXCLUDED_REVENUE_GENRES)
    moments = rows.groupBy("genre1").agg(
        F.count(F.lit(1)).alias("games"), F.sum("revenue_boxleiter").alias("revenue_sum"),
        F.avg("revenue_boxleiter").alias("revenue_mean"),
        F.stddev_samp("revenue_boxleiter").alias("revenue_stddev"))
    med = exact_quantiles(rows, ["genre1"], "revenue_boxleiter", [0.5], materialize)
    return moments.join(med.select("genre1", F.col("q_0").alias("revenue_median")), "genre1").select(
        "genre1", "games", "revenue_sum", "revenue_mean", "revenue_median", "revenue_stddev")


def revenue_by_genre(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Research question 1: revenue sum, mean, median and deviation per first genre."""
    lake = Lake.of(spark, lake_dir)
    return revenue_by_genre_frame(model.analysis_frame(spark, lake_dir), lake.scratch)


def revenue_over_time(spark: SparkSession, lake_dir: str, upper: float | None = None) -> DataFrame:
    """Research question 2: positive review-based revenue points by release date and genre."""
    frame = model.analysis_frame(spark, lake_dir)
    keep = (F.col("genre1").isNotNull() & F.col("release_date").isNotNull()
            & (F.col("revenue_boxleiter") > 0))
    if upper is not None:
        keep = keep & (F.col("revenue_boxleiter") < F.lit(upper))
    return frame.filter(keep).select(
        "steam_app_id", "release_date", F.year("release_date").alias("release_year"), "genre1",
        "revenue_boxleiter")


# --------------------------------------------------------------------------- RQ3: media effect

def media_frame(frame: DataFrame, upper: float | None = None) -> DataFrame:
    """Games with a review-based revenue (non-zero, below ``upper``) and a known media-success flag,
    with the log of the truncated revenue (null when the truncation is 0)."""
    keep = (F.col("revenue_boxleiter").isNotNull() & F.col("has_successful_movie_or_serie").isNotNull()
            & (F.col("revenue_boxleiter") != 0))
    if upper is not None:
        keep = keep & (F.col("revenue_boxleiter") < F.lit(upper))
    return frame.filter(keep).select(
        "steam_app_id", "revenue_boxleiter", F.col("has_successful_movie_or_serie").alias("flag"),
        log_of_truncated("revenue_boxleiter").alias("log_revenue"))


def _media(spark: SparkSession, lake_dir: str, upper: float | None) -> DataFrame:
    return media_frame(model.analysis_frame(spark, lake_dir), upper)


def media_effect_summary_frame(media: DataFrame, materialize) -> DataFrame:
    """Rounded means and exact medians of revenue with and without a successful film, and differences.

    Counts and means are one aggregate per flag; medians come from the
    distributed exact quantiles; the two per-flag tables join on the flag and
    fold into one row.
    """
    per_flag = media.groupBy("flag").agg(F.count(F.lit(1)).alias("n"), F.avg("revenue_boxleiter").alias("mean"))
    med = exact_quantiles(media, ["flag"], "revenue_boxleiter", [0.5], materialize).select(
        "flag", F.col("q_0").alias("median"))
    rows = per_flag.join(med, "flag", "left")
    one = rows.agg(
        F.coalesce(F.max(F.when(F.col("flag"), F.col("n"))), F.lit(0)).cast("bigint").alias("n_true"),
        F.coalesce(F.max(F.when(~F.col("flag"), F.col("n"))), F.lit(0)).cast("bigint").alias("n_false"),
        F.max(F.when(F.col("flag"), F.col("mean"))).alias("mean_true"),
        F.max(F.when(~F.col("flag"), F.col("mean"))).alias("mean_false"),
        F.max(F.when(F.col("flag"), F.col("median"))).alias("median_true"),
        F.max(F.when(~F.col("flag"), F.col("median"))).alias("median_false"))
    return one.select(
        "n_true", "n_false", F.bround("mean_true", 0).alias("mean_true"),
        F.bround("mean_false", 0).alias("mean_false"),
        F.bround(F.col("mean_true") - F.col("mean_false"), 0).alias("mean_diff"),
        F.bround("median_true", 0).alias("median_true"), F.bround("median_false", 0).alias("median_false"),
        F.bround(F.col("median_true") - F.col("median_false"), 0).alias("median_diff"))


def media_effect_summary(spark: SparkSession, lake_dir: str, upper: float | None = None) -> DataFrame:
    """Research question 3: mean and median revenue with and without a well-rated same-month film."""
    return media_effect_summary_frame(_media(spark, lake_dir, upper), Lake.of(spark, lake_dir).scratch)


def _log_values(media: DataFrame) -> DataFrame:
    return media.filter(F.col("log_revenue").isNotNull())


def variance_ratio_frame(media: DataFrame) -> DataFrame:
    """Population variance of log revenue per group and their ratio (true over false)."""
    logs = _log_values(media)
    agg = logs.agg(
        F.count_if(F.col("flag")).alias("n_true"), F.count_if(~F.col("flag")).alias("n_false"),
        F.var_pop(F.when(F.col("flag"), F.col("log_revenue"))).alias("var_true"),
        F.var_pop(F.when(~F.col("flag"), F.col("log_revenue"))).alias("var_false"))
    return agg.select("n_true", "n_false", "var_true", "var_false",
                      F.when(F.col("var_false") != 0, F.col("var_true") / F.col("var_false")).alias("ratio"))


def media_effect_variance_ratio(spark: SparkSession, lake_dir: str, upper: float | None = None) -> DataFrame:
    """Population variance of log revenue in each media group, and their ratio."""
    return variance_ratio_frame(_media(spark, lake_dir, upper))


def ttest_frame(media: DataFrame) -> DataFrame:
    """Pooled-variance two-sample t-test of log revenue, without (a) against with (b) a successful film."""
    logs = _log_values(media)
    m = scalar_row(logs.agg(
        F.count_if(~F.col("flag")).alias("na"), F.count_if(F.col("flag")).alias("nb"),
        F.avg(F.when(~F.col("flag"), F.col("log_revenue"))).alias("ma"),
        F.avg(F.when(F.col("flag"), F.col("log_revenue"))).alias("mb"),
        F.var_samp(F.when(~F.col("flag"), F.col("log_revenue"))).alias("va"),
        F.var_samp(F.when(F.col("flag"), F.col("log_revenue"))).alias("vb")))
    na, nb = int(m.get("na") or 0), int(m.get("nb") or 0)
    t = dof = p = None
    if na < 2 or nb < 2:
        na = nb = None
    else:
        dof = float(na + nb - 2)
        sp2 = ((na - 1) * m["va"] + (nb - 1) * m["vb"]) / dof
        denom = math.sqrt(sp2 * (1.0 / na + 1.0 / nb))
        if denom > 0:
            t = (m["ma"] - m["mb"]) / denom
            p = t_two_sided_p(t, dof)
    spark = media.sparkSession
    return spark.createDataFrame([(na, nb, t, dof, p)], "na bigint, nb bigint, t double, dof double, p double")


def media_effect_ttest(spark: SparkSession, lake_dir: str, upper: float | None = None) -> DataFrame:
    """Two-sided pooled-variance t-test of log revenue between the two media groups."""
    return ttest_frame(_media(spark, lake_dir, upper))


# Royston (1992) polynomial coefficients of algorithm AS R94, lowest order first.
SW_C1 = [0.0, 0.221157, -0.147981, -2.07119, 4.434685, -2.706056]
SW_C2 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
SW_C3 = [0.544, -0.39978, 0.025054, -6.714e-4]
SW_C4 = [1.3822, -0.77857, 0.062767, -0.0020322]
SW_C5 = [-1.5861, -0.31082, -0.083751, 0.0038915]
SW_C6 = [-0.4803, -0.082676, 0.0030302]
SW_G = [-2.273, 0.459]

#: Largest sample for which the p-value approximation is calibrated.
SW_MAX_N_FOR_P = 5000


def _poly(coefs, x):
    return sum(c * x ** i for i, c in enumerate(coefs))


def shapiro_wilk_p(w: float, n: int) -> float | None:
    """Royston's p-value for a Shapiro-Wilk statistic ``w`` of a sample of size ``n``."""
    if n < 3 or n > SW_MAX_N_FOR_P:
        return None
    if n == 3:
        p = (6.0 / math.pi) * (math.asin(math.sqrt(w)) - math.pi / 3.0)
        return max(p, 0.0)
    w1 = 1.0 - w
    if w1 <= 0:
        return 1.0
    y = math.log(w1)
    if n <= 11:
        gamma = _poly(SW_G, n)
        if y >= gamma:
            return 1e-99
        y = -math.log(gamma - y)
        mean, sd = _poly(SW_C3, n), math.exp(_poly(SW_C4, n))
    else:
        lx = math.log(n)
        mean, sd = _poly(SW_C5, lx), math.exp(_poly(SW_C6, lx))
    return norm_sf((y - mean) / sd)


def shapiro_wilk_frame(values: DataFrame, column: str, materialize) -> DataFrame:
    """Shapiro-Wilk W (AS R94 coefficients) and Royston's p-value, as distributed aggregates.

    Values are ranked once; the coefficient of the i-th order statistic is a
    column expression of i and n, so W is a weighted aggregate and no sample
    is collected.
    """
    spark = values.sparkSession
    x = values.select(F.col(column).cast("double").alias("x")).filter(F.col("x").isNotNull())
    # Equal values are told apart by row, so that they need not share a partition.
    ranked = dense_rank_ids(x.withColumn("row", F.monotonically_increasing_id()), ["x", "row"], "i", materialize)
    n = int(scalar_row(ranked.agg(F.count(F.lit(1)).alias("n")))["n"])
    schema = "n bigint, w double, p double"
    if n < 3:
        return spark.createDataFrame([(n, None, None)], schema)
    half = n // 2
    # m_k = normal quantile of (k - 3/8) / (n + 1/4) for k = min(i, n + 1 - i), once per row.
    k = F.least(F.col("i"), F.lit(n + 1) - F.col("i"))
    with_m = materialize(ranked.select(
        "i", "x", k.alias("k"),
        norm_ppf_col((k.cast("double") - F.lit(0.375)) / F.lit(n + 0.25)).alias("m")), "sw_quantiles")
    first = scalar_row(with_m.agg(
        F.sum(F.when(F.col("i") <= half, F.col("m") * F.col("m"))).alias("s"),
        F.avg("x").alias("mean_x")))
    if n == 3:
        a_k = F.lit(math.sqrt(0.5))
    else:
        summ2 = 2.0 * first["s"]
        ssumm2 = math.sqrt(summ2)
        rsn = 1.0 / math.sqrt(n)
        m1 = norm_ppf((1 - 0.375) / (n + 0.25))
        a1 = _poly(SW_C1, rsn) - m1 / ssumm2
        if n > 5:
            m2 = norm_ppf((2 - 0.375) / (n + 0.25))
            a2 = -m2 / ssumm2 + _poly(SW_C2, rsn)
            fac = math.sqrt((summ2 - 2 * m1 ** 2 - 2 * m2 ** 2) / (1 - 2 * a1 ** 2 - 2 * a2 ** 2))
            a_k = (F.when(F.col("k") == 1, F.lit(a1)).when(F.col("k") == 2, F.lit(a2))
                   .otherwise(-F.col("m") / F.lit(fac)))
        else:
            fac = math.sqrt((summ2 - 2 * m1 ** 2) / (1 - 2 * a1 ** 2))
            a_k = F.when(F.col("k") == 1, F.lit(a1)).otherwise(-F.col("m") / F.lit(fac))
    mirror = F.lit(n + 1) - F.col("i")
    # Lower half of the order statistics gets -a_k, upper half +a_k, the middle 0.
    coef = F.when(F.col("i") < mirror, -a_k).when(F.col("i") > mirror, a_k).otherwise(F.lit(0.0))
    xc = F.col("x") - F.lit(first["mean_x"])
    sums = scalar_row(with_m.select(coef.alias("c"), xc.alias("xc")).agg(
        F.sum("c").alias("sc"), F.sum(F.col("c") * F.col("c")).alias("scc"),
        F.sum(F.col("xc") * F.col("xc")).alias("sxx"), F.sum(F.col("c") * F.col("xc")).alias("scx")))
    c_mean = sums["sc"] / n
    ssa = sums["scc"] - n * c_mean * c_mean
    ssx = sums["sxx"]
    sax = sums["scx"]
    if ssa <= 0 or ssx <= 0:
        return spark.createDataFrame([(n, None, None)], schema)
    root = math.sqrt(ssa * ssx)
    w = 1.0 - (root - sax) * (root + sax) / (ssa * ssx)
    return spark.createDataFrame([(n, w, shapiro_wilk_p(w, n))], schema)


def log_revenue_shapiro_wilk(spark: SparkSession, lake_dir: str, upper: float | None = None) -> DataFrame:
    """Shapiro-Wilk normality test of the media frame's log revenue."""
    lake = Lake.of(spark, lake_dir)
    return shapiro_wilk_frame(_log_values(_media(spark, lake_dir, upper)), "log_revenue", lake.scratch)


def qq_points_frame(values: DataFrame, column: str, materialize) -> DataFrame:
    """Sorted values against standard normal quantiles at i / (n + 1)."""
    x = values.select(F.col(column).cast("double").alias("sample")).filter(F.col("sample").isNotNull())
    ranked = dense_rank_ids(x.withColumn("row", F.monotonically_increasing_id()), ["sample", "row"], "i", materialize)
    n = int(scalar_row(ranked.agg(F.count(F.lit(1)).alias("n")))["n"])
    return ranked.select("i", "sample", norm_ppf_col(F.col("i") / F.lit(float(n + 1))).alias("theoretical"))


def log_revenue_qq_points(spark: SparkSession, lake_dir: str, upper: float | None = None) -> DataFrame:
    """Normal quantile plot points of the media frame's log revenue."""
    lake = Lake.of(spark, lake_dir)
    return qq_points_frame(_log_values(_media(spark, lake_dir, upper)), "log_revenue", lake.scratch)


def revenue_histogram(spark: SparkSession, lake_dir: str, upper: float | None = None,
                      bins: int = 50) -> DataFrame:
    """Histogram of the media frame's log revenue in equal bins from minimum to maximum."""
    return histogram(_log_values(_media(spark, lake_dir, upper)), "log_revenue", bins)


def media_effect_study(spark: SparkSession, lake_dir: str, upper: float | None = None) -> DataFrame:
    """The whole research-question-3 job.

    Writes the summary, histogram, variance ratio, t-test, normality test and
    quantile points as tables of the run, and returns their headline numbers
    as ``(statistic, value)`` rows.
    """
    lake = Lake.of(spark, lake_dir)
    media = lake.scratch(_media(spark, lake_dir, upper), "media_frame")
    summary = lake.write(media_effect_summary_frame(media, lake.scratch), "studies/media_effect/summary")
    lake.write(histogram(_log_values(media), "log_revenue", 50), "studies/media_effect/histogram")
    ratio = lake.write(variance_ratio_frame(media), "studies/media_effect/variance_ratio")
    ttest = lake.write(ttest_frame(media), "studies/media_effect/ttest")
    sw = lake.write(shapiro_wilk_frame(_log_values(media), "log_revenue", lake.scratch),
                    "studies/media_effect/shapiro_wilk")
    lake.write(qq_points_frame(_log_values(media), "log_revenue", lake.scratch), "studies/media_effect/qq_points")

    def long(df: DataFrame, prefix: str) -> DataFrame:
        cols = df.columns
        pairs = F.array(*[F.struct(F.lit(f"{prefix}.{c}").alias("statistic"),
                                   F.col(c).cast("double").alias("value")) for c in cols])
        return df.select(F.inline(pairs))

    return (long(summary, "summary").unionByName(long(ratio, "variance_ratio"))
            .unionByName(long(ttest, "ttest")).unionByName(long(sw, "shapiro_wilk")))


# --------------------------------------------------------------------------- RQ4: viewers

def viewers_vs_revenue_frame(games: DataFrame, streams: DataFrame) -> DataFrame:
    """Summed viewers and poll count per streamed game, beside its revenue and positivity.

    Streams are aggregated per game before the join, so the hot game is
    reduced map-side rather than joined row by row.
    """
    per_game = streams.groupBy("steam_app_id").agg(
        F.sum("viewer_count").alias("viewers"), F.count(F.lit(1)).alias("polls"))
    g = games.filter(F.col("revenue_boxleiter") > 0).select(
        "steam_app_id", "title", "revenue_boxleiter", "positivity")
    return g.join(per_game, "steam_app_id").select(
        "steam_app_id", "title", "viewers", "polls", "revenue_boxleiter", "positivity")


def viewers_vs_revenue(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Research question 4: viewers against revenue per streamed game."""
    return viewers_vs_revenue_frame(model.build_games(spark, lake_dir), model.build_streamed_games(spark, lake_dir))


def box_stats_frame(df: DataFrame, measures: list[str], materialize) -> DataFrame:
    """Quartiles, whiskers at the last point within 1.5 IQR, and the outlier count per measure."""
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in measures])
    long_df = df.select(F.inline(pairs)).filter(F.col("v").isNotNull())
    q = exact_quantiles(long_df, ["measure"], "v", [0.25, 0.5, 0.75], materialize).select(
        "measure", "n", F.col("q_0").alias("q1"), F.col("q_1").alias("median"), F.col("q_2").alias("q3"))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    # One row per measure, so the quartile table is broadcast.
    j = long_df.join(F.broadcast(q), "measure")
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    w = j.groupBy("measure", "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col("v") >= lo_fence, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= hi_fence, F.col("v"))).alias("upper_whisker"))
    o = j.join(F.broadcast(w.select("measure", "lower_whisker", "upper_whisker")), "measure").groupBy("measure").agg(
        F.count_if((F.col("v") < F.col("lower_whisker")) | (F.col("v") > F.col("upper_whisker"))).alias("outliers"))
    return w.join(o, "measure").select("measure", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker",
                                       F.col("outliers").cast("bigint").alias("outliers"))


def viewers_revenue_box_stats(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Box-plot statistics of viewers and of revenue for streamed games."""
    lake = Lake.of(spark, lake_dir)
    frame = viewers_vs_revenue(spark, lake_dir).select(F.col("viewers").alias("viewers"), "revenue_boxleiter")
    return box_stats_frame(frame, ["viewers", "revenue_boxleiter"], lake.scratch)


def genre_mean_revenue_ci(spark: SparkSession, lake_dir: str, replicates: int = 1000) -> DataFrame:
    """Mean revenue per first genre with a 95 percent percentile-bootstrap interval."""
    frame = model.analysis_frame(spark, lake_dir)
    return bootstrap_mean_ci(frame, "genre1", "revenue_boxleiter", ["steam_app_id"], replicates)


def approx_revenue_quantiles(spark: SparkSession, lake_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of review-based revenue per first genre (bounded memory per group)."""
    frame = model.analysis_frame(spark, lake_dir)
    rows = frame.filter(F.col("revenue_boxleiter").isNotNull() & F.col("genre1").isNotNull())
    q = F.percentile_approx("revenue_boxleiter", [0.25, 0.5, 0.75], accuracy)
    agg = rows.groupBy("genre1").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return agg.select("genre1", "n", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"),
                      F.col("__q")[2].alias("q3"))


# --------------------------------------------------------------------------- profiles

def describe_games_numeric(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Count, mean, deviation, minimum, quartiles and maximum of every numeric game column."""
    lake = Lake.of(spark, lake_dir)
    return describe_numeric(model.build_games(spark, lake_dir), lake.scratch)


def describe_text_columns(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Count, distinct count, most frequent value and its frequency for text columns of games and developers."""
    games = describe_text(model.build_games(spark, lake_dir)).select(F.lit("games").alias("table_name"), "*")
    devs = describe_text(model.build_developer_dimension(spark, lake_dir)).select(
        F.lit("developers").alias("table_name"), "*")
    return games.unionByName(devs)


def games_null_profile(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Row count, type and missing values per column of the games table."""
    return null_profile(model.build_games(spark, lake_dir))


def top_developer_countries(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The ten most frequent developer countries (and cities), and the ten ranked 2 to 11."""
    devs = cleaned.clean_developers(spark, lake_dir)
    parts = []
    for column in ["country", "city"]:
        top = top_values(devs, column, k=11).select(
            F.lit(column).alias("column"), F.col("rank").cast("int").alias("rank"),
            F.col(column).alias("value"), F.col("count").cast("bigint").alias("count"))
        parts.append(top)
    out = parts[0].unionByName(parts[1])
    return out.select("*", (F.col("rank") <= 10).alias("in_top10"), (F.col("rank") >= 2).alias("in_next10"))


def scatter_matrix_bins_frame(frame: DataFrame, columns: list[str], bins: int = 10) -> DataFrame:
    """2-D bin counts for every ordered pair of distinct columns; bins span each column's own range."""
    bounds = scalar_row(frame.agg(*[F.min(c).alias(f"lo_{c}") for c in columns],
                                  *[F.max(c).alias(f"hi_{c}") for c in columns]))
    binned = []
    for c in columns:
        lo, hi = bounds[f"lo_{c}"], bounds[f"hi_{c}"]
        b = equal_bins(F.col(c).cast("double"), float(lo), float(hi), bins) if lo is not None else F.lit(None)
        binned.append(F.when(F.col(c).isNotNull(), b).alias(c))
    b = frame.select(*binned)
    pairs = F.array(*[F.struct(F.lit(x).alias("x_col"), F.lit(y).alias("y_col"),
                               F.col(x).cast("int").alias("x_bin"), F.col(y).cast("int").alias("y_bin"))
                      for x in columns for y in columns if x != y])
    cells = b.select(F.inline(pairs)).filter(F.col("x_bin").isNotNull() & F.col("y_bin").isNotNull())
    return cells.groupBy("x_col", "y_col", "x_bin", "y_bin").agg(F.count(F.lit(1)).alias("count"))


SCATTER_COLUMNS = ["total_ratings", "positivity", "revenue_boxleiter", "revenue_gameachievements",
                   "average_playtime_forever", "movie_and_series_vote_average"]


def scatter_matrix_bins(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Two-dimensional bin counts for every pair of numeric analysis columns."""
    return scatter_matrix_bins_frame(model.analysis_frame(spark, lake_dir), SCATTER_COLUMNS)


def developer_portfolio_frame(games: DataFrame, links: DataFrame, developers: DataFrame, materialize) -> DataFrame:
    """Per studio: games, summed and exact median review-based revenue, mean positivity.

    Built from the link table (one row per game and studio), not from the fact
    table, so stream rows never repeat a game.
    """
    rows = links.select("steam_app_id", "developer_id").join(
        games.select("steam_app_id", "revenue_boxleiter", "positivity"), "steam_app_id")
    moments = rows.groupBy("developer_id").agg(
        F.count(F.lit(1)).alias("games"), F.sum("revenue_boxleiter").alias("revenue_sum"),
        F.avg("positivity").alias("positivity_mean"))
    med = exact_quantiles(rows.filter(F.col("revenue_boxleiter").isNotNull()), ["developer_id"],
                          "revenue_boxleiter", [0.5], materialize).select(
        "developer_id", F.col("q_0").alias("revenue_median"))
    dims = developers.select("developer_id", "developer_name", "developer_type", "country")
    return (dims.join(moments, "developer_id").join(med, "developer_id", "left")
            .select("developer_id", "developer_name", "developer_type", "country", "games", "revenue_sum",
                    "revenue_median", "positivity_mean"))


def developer_portfolio(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per studio with at least one game: its games, summed and median revenue, and mean positivity."""
    return developer_portfolio_frame(model.build_games(spark, lake_dir), model.build_developed_games(spark, lake_dir),
                                     model.build_developer_dimension(spark, lake_dir), Lake.of(spark, lake_dir).scratch)
