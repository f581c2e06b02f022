"""Raw zone to cleaned zone: one typed, deduplicated table per source.

Each ``*_frame`` function is a pure ``DataFrame -> DataFrame`` transform; the
job functions of ``(spark, lake_dir)`` run it over a lake and publish the
result as a zone table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.functions.dates import month_start, release_month
from ludolake.functions.numeric import cents_to_units
from ludolake.functions.text import (
    array_slots, clean_company_name, clean_title, cut_at_marker, exactly_one_is, genre_flags,
    id_after, join_labels, parse_description_list, parse_list_literal, slots, strip_languages,
    strip_requirements, strip_tags, unicode_trim,
)
from ludolake.operators.cleaning import nan_to_null, normalize_nulls, null_for_keys, patch_by_pattern
from ludolake.operators.dedup import duplicate_groups, keep_first, keep_first_in_sequence
from ludolake.plans.zone import Lake

#: Whole-cell spellings of two countries and the name kept for them.
COUNTRY_SPELLINGS = {
    "USA": "United States",
    "U.S.": "United States",
    "United States of America": "United States",
    "UK": "United Kingdom",
}

#: Texts between the double quotes of a misread owner line must be plain digits.
PLAIN_NUMBER = r"^[0-9]+$"


# --------------------------------------------------------------------------- studios

def developers_frame(raw: DataFrame) -> DataFrame:
    """Studio list: clean names, first four-digit founding year, unified countries, one row per name."""
    country_map = F.create_map(*[x for k, v in COUNTRY_SPELLINGS.items() for x in (F.lit(k), F.lit(v))])
    year = F.regexp_extract("established_since", r"(?<!\d)(\d{4})(?!\d)", 1)
    cleaned = raw.select(
        clean_company_name(cut_at_marker("developer_name")).alias("developer_name"),
        "city", "administrative_division",
        F.coalesce(F.try_element_at(country_map, F.col("country")), F.col("country")).alias("country"),
        F.when(F.length(year) == 4, year.cast("int")).alias("established_since"),
        "notable_games", "notes", "developer_type", "ingest_seq",
    ).filter(F.length("developer_name") > 0)
    return keep_first(cleaned, ["developer_name"]).drop("ingest_seq")


def clean_developers(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The cleaned studio list, one row per cleaned studio name."""
    lake = Lake.of(spark, lake_dir)
    return lake.table("developers_clean", lambda: developers_frame(lake.raw("studios_raw")))


# --------------------------------------------------------------------------- owner list

def owner_lines_parsed(raw: DataFrame) -> DataFrame:
    """Split each misread owner line on its double quotes; flag lines that do not parse."""
    parts = F.split(F.col("title"), '"')
    p1, p2, p3 = (F.try_element_at(parts, F.lit(i)) for i in (1, 2, 3))
    owners = F.replace(p2, F.lit(","), F.lit(""))
    app_id = unicode_trim(F.replace(p3, F.lit(","), F.lit("")))
    ok = (F.size(parts) >= 3) & owners.rlike(PLAIN_NUMBER) & app_id.rlike(PLAIN_NUMBER)
    return raw.select(
        "ingest_seq", F.col("title").alias("line"),
        F.coalesce(ok, F.lit(False)).alias("parsed"),
        unicode_trim(F.replace(p1, F.lit(","), F.lit(""))).alias("title"),
        owners.try_cast("double").alias("owners_estimation_gameachievements"),
        app_id.try_cast("bigint").alias("steam_app_id"),
    )


def game_achievements_frame(parsed: DataFrame) -> DataFrame:
    """Parsed owner lines: one row per app id, then per title."""
    rows = parsed.filter("parsed").select(
        "title", "owners_estimation_gameachievements", "steam_app_id", "ingest_seq")
    rows = keep_first_in_sequence(rows, [["steam_app_id"], ["title"]])
    return rows.select("title", "owners_estimation_gameachievements", "steam_app_id")


def clean_game_achievements(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Owner estimates per app from the misread owner list; unparsable lines are quarantined."""
    lake = Lake.of(spark, lake_dir)

    def build() -> DataFrame:
        parsed = lake.scratch(owner_lines_parsed(lake.raw("owner_lines_raw")), "owner_lines")
        quarantined = lake.write(parsed.filter(~F.col("parsed")).select("ingest_seq", "line"),
                                 "quarantine/owner_lines")
        lake.record("owner_lines.quarantined", quarantined.count())
        return game_achievements_frame(parsed)

    return lake.table("game_achievements", build)


# --------------------------------------------------------------------------- scraped store table

def store_listing_frame(raw: DataFrame) -> DataFrame:
    """Scraped store table: ids, titles, slots, flags and the review-based revenue."""
    rows = raw.filter(F.col("title").isNotNull())
    genre = slots("genres", "genre")
    total = nan_to_null("tot_ratings")
    cleaned = rows.select(
        id_after("link").alias("steam_app_id"),
        clean_title("title").alias("title"),
        *genre,
        *slots("developer", "developer"),
        slots("publisher", "publisher", 1)[0],
        total.alias("total_ratings"),
        nan_to_null("pos_ratings_perc").alias("positivity"),
        nan_to_null("revenue").alias("revenue_gamestats"),
        (F.lit(50.0) * total).alias("revenue_boxleiter"),
        "ingest_seq",
    )
    cleaned = cleaned.select("*", *genre_flags("genre1", "genre2"))
    cleaned = keep_first_in_sequence(cleaned, [["title"], ["steam_app_id"]])
    return cleaned.drop("ingest_seq")


def clean_store_listing(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The cleaned scraped store table, one row per app."""
    lake = Lake.of(spark, lake_dir)
    return lake.table("store_listing_clean", lambda: store_listing_frame(lake.raw("store_listing_raw")))


def normalize_missing_values(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The scraped store table with every spelling of missing as SQL null."""
    raw = Lake.of(spark, lake_dir).raw("store_listing_raw")
    return normalize_nulls(raw).select(
        "ingest_seq", "title1", "title", "publisher", "franchise", "tot_ratings",
        "pos_ratings_perc", "revenue")


# --------------------------------------------------------------------------- store API details

STORE_DETAIL_COLUMNS = [
    "steam_app_id", "title", "game_type", "required_age", "is_free", "initial_price",
    "current_price", "discount", "metacritic_score", "total_nr_recommendations", "release_date",
    "developer1", "developer2", "developer3", "publisher1", "genre1", "genre2", "genre3",
    "tag1", "tag2", "tag3", "has_dlc", "has_publisher", "has_another_developer", "action",
    "adventure", "action_and_adventure",
]


def store_details_frame(raw: DataFrame) -> DataFrame:
    """Store-API details: one typed row per app, with markup-free texts kept beside."""
    first = keep_first(raw, ["steam_appid"])
    genres = parse_description_list("genres")
    tags = parse_description_list("categories")
    devs = F.array_join(parse_list_literal("developers"), ",")
    pubs = F.array_join(parse_list_literal("publishers"), ",")
    out = first.select(
        F.col("steam_appid").alias("steam_app_id"),
        clean_title("name").alias("title"),
        F.col("type").alias("game_type"),
        "required_age", "is_free",
        cents_to_units("price_overview_initial").alias("initial_price"),
        cents_to_units("price_overview_final").alias("current_price"),
        F.col("price_overview_discount_percent").cast("double").alias("discount"),
        F.col("metacritic_score").cast("double").alias("metacritic_score"),
        F.col("recommendations_total").cast("double").alias("total_nr_recommendations"),
        F.col("release_date_date").alias("release_text"),
        release_month("release_date_date").alias("release_date"),
        *slots(devs, "developer"),
        slots(pubs, "publisher", 1)[0],
        *array_slots(genres, "genre"),
        *array_slots(tags, "tag"),
        F.col("dlc").isNotNull().alias("has_dlc"),
        strip_tags("detailed_description").alias("description_text"),
        strip_languages("supported_languages").alias("languages_text"),
        strip_requirements("pc_requirements_minimum").alias("requirements_text"),
    )
    return out.select(
        "*",
        F.col("publisher1").isNotNull().alias("has_publisher"),
        F.col("developer2").isNotNull().alias("has_another_developer"),
        *genre_flags("genre1", "genre2"),
    )


def clean_store_details(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The cleaned store-API details, one row per app (markup-free texts are kept in the table)."""
    lake = Lake.of(spark, lake_dir)
    first = not lake.has("store_details")
    full = lake.table("store_details", lambda: store_details_frame(lake.raw("store_details_raw")))
    if first:
        lake.record("store_details.unparsed_release_texts",
                    full.filter(F.col("release_date").isNull() & (F.length("release_text") > 0)).count())
    return full.select(*STORE_DETAIL_COLUMNS)


#: Corrections of store details as (column, pattern, value), applied in this order.
NAME_CORRECTIONS = [(column, "Greenheart Games%", "Greenheart Games")
                    for column in ("developer1", "developer2", "developer3", "publisher1")]

#: Apps whose release date in the store is known to be wrong.
WRONG_RELEASE_DATES = [44350, 33900, 202170, 8980, 224540, 102500, 577800, 237110, 49540, 40960, 63380, 250820, 214560,
                       223850, 226700, 219740, 242050]


def corrected_details_frame(details: DataFrame, rules: Sequence[tuple[str, str, str]], dateless: Sequence[int]) -> DataFrame:
    """Store details with text columns patched by ``rules`` and no release date for the ids in ``dateless``.

    A rule (column, pattern, value) gives the value to whole texts that match
    the SQL pattern.  ``corrected`` counts the listed columns that changed.
    """
    listed = ["title", "developer1", "developer2", "developer3", "publisher1", "release_date"]
    out = details.select("*", *[F.col(c).alias(f"__{c}") for c in listed])
    for column in dict.fromkeys(rule[0] for rule in rules):
        out = patch_by_pattern(out, column, [(pattern, value) for name, pattern, value in rules if name == column])
    out = null_for_keys(out, "release_date", "steam_app_id", dateless)
    changed = [(~F.col(c).eqNullSafe(F.col(f"__{c}"))).cast("int") for c in listed]
    return out.select(*details.columns, reduce(add, changed).alias("corrected"))


def correct_store_details(spark: SparkSession, lake_dir: str, rules: Sequence[tuple[str, str, str]] = NAME_CORRECTIONS,
                          dateless: Sequence[int] = WRONG_RELEASE_DATES) -> DataFrame:
    """Apply configured corrections of names and release dates to the cleaned store details and write the result."""
    corrected = corrected_details_frame(clean_store_details(spark, lake_dir), rules, dateless)
    return Lake.of(spark, lake_dir).write(corrected, "store_details_corrected").select(
        "steam_app_id", "title", "developer1", "developer2", "developer3", "publisher1", "release_date", "corrected")


def strip_description_markup(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Store descriptions, requirements and language lists without markup, per landed row."""
    raw = Lake.of(spark, lake_dir).raw("store_details_raw")
    return raw.select(
        "ingest_seq", "steam_appid",
        strip_tags("detailed_description").alias("description_text"),
        strip_requirements("pc_requirements_minimum").alias("requirements_text"),
        strip_languages("supported_languages").alias("languages_text"),
    )


def parse_release_months(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every distinct release text with the month it parses to and how often it occurs."""
    raw = Lake.of(spark, lake_dir).raw("store_details_raw")
    counts = (raw.filter(F.col("release_date_date").isNotNull())
              .groupBy(F.col("release_date_date").alias("release_text"))
              .agg(F.count(F.lit(1)).alias("rows")))
    return counts.select("release_text", release_month("release_text").alias("release_date"), "rows")


# --------------------------------------------------------------------------- usage statistics

USAGE_COLUMNS = [
    "steam_app_id", "title", "owners_estimation_steamspy", "positive", "negative",
    "average_playtime_forever", "average_playtime_2weeks", "median_playtime_forever",
    "median_playtime_2weeks", "current_price", "initial_price", "discount", "ccu", "genre1",
    "genre2", "developer1", "developer2", "publisher1", "action", "adventure",
    "action_and_adventure",
]


def usage_stats_frame(raw: DataFrame, faithful: bool = False) -> DataFrame:
    """Usage statistics: one row per app and per title, prices in units, slots and flags.

    Keeps three genre and developer slots; the published view shows two.
    ``faithful=True`` reproduces the legacy rule, which overwrote genre2 with
    genre1 (so the action-and-adventure flag is never set).
    """
    record = raw.drop(*[c for c in raw.columns if c.startswith("tags_")])
    record = keep_first(record, ["appid"])
    cleaned = record.select(
        F.col("appid").alias("steam_app_id"),
        clean_title("name").alias("title"),
        F.col("owners").alias("owners_estimation_steamspy"),
        "positive", "negative",
        F.col("average_forever").alias("average_playtime_forever"),
        F.col("average_2weeks").alias("average_playtime_2weeks"),
        F.col("median_forever").alias("median_playtime_forever"),
        F.col("median_2weeks").alias("median_playtime_2weeks"),
        cents_to_units("price").alias("current_price"),
        cents_to_units("initialprice").alias("initial_price"),
        "discount", "ccu",
        *slots("genre", "genre"),
        *slots("developer", "developer"),
        slots("publisher", "publisher", 1)[0],
        "ingest_seq",
    )
    cleaned = keep_first(cleaned, ["title"])
    if faithful:
        cleaned = cleaned.withColumn("genre2", F.col("genre1"))
    return cleaned.select("*", *genre_flags("genre1", "genre2")).drop("ingest_seq")


def usage_stats_table(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The cleaned usage statistics with all three slots (input of the games build)."""
    lake = Lake.of(spark, lake_dir)
    return lake.table("usage_stats_clean", lambda: usage_stats_frame(lake.raw("usage_stats_raw")))


def clean_usage_stats(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The cleaned usage statistics, one row per app."""
    return usage_stats_table(spark, lake_dir).select(*USAGE_COLUMNS)


# --------------------------------------------------------------------------- films and series

def _media_frame(raw: DataFrame, genres: DataFrame, date_col: str, title_col: str) -> DataFrame:
    dated = raw.filter(F.length(F.col(date_col)) > 0)
    first = keep_first(dated, ["id"], ["fetched_at", "index"])
    ids = parse_list_literal("genre_ids", "int")
    typed = first.select(
        "id", F.col(title_col).alias("title"),
        F.try_element_at(ids, F.lit(1)).alias("genre_1"),
        F.try_element_at(ids, F.lit(2)).alias("genre_2"),
        month_start(date_col).alias("release_date"),
        nan_to_null("vote_average").alias("vote_average"), "vote_count", "popularity",
    )
    names = genres.select(F.col("id").alias("gid"), F.col("name"))
    g1 = names.select(F.col("gid").alias("g1"), F.col("name").alias("genre_name1"))
    g2 = names.select(F.col("gid").alias("g2"), F.col("name").alias("genre_name2"))
    named = (typed.join(g1, typed["genre_1"] == g1["g1"], "left")
             .join(g2, typed["genre_2"] == g2["g2"], "left"))
    return named.select(
        "id", "title", "genre_1", "genre_2", "genre_name1", "genre_name2",
        join_labels("genre_name1", "genre_name2").alias("genre_accumulated"),
        "release_date", F.date_format("release_date", "yyyy").alias("release_year"),
        "vote_average", "vote_count", "popularity",
    )


def movies_frame(raw: DataFrame, genres: DataFrame) -> DataFrame:
    """Films: named first two genres, action/adventure flags, month of release; one row per id."""
    media = _media_frame(raw, genres, "release_date", "title")
    return media.select("*", *genre_flags("genre_name1", "genre_name2"))


def series_frame(raw: DataFrame, genres: DataFrame) -> DataFrame:
    """Series: as films, with the combined action-and-adventure genre as the only flag."""
    media = _media_frame(raw, genres, "first_air_date", "name")
    return media.select(
        "*", exactly_one_is("genre_name1", "genre_name2", "Action & Adventure").alias("action_and_adventure"))


def clean_movies(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The cleaned films table."""
    lake = Lake.of(spark, lake_dir)
    return lake.table("movies", lambda: movies_frame(lake.raw("films_raw"), lake.raw("film_genres")))


def clean_series(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The cleaned series table."""
    lake = Lake.of(spark, lake_dir)
    return lake.table("series", lambda: series_frame(lake.raw("shows_raw"), lake.raw("show_genres")))


# --------------------------------------------------------------------------- stream polls

STREAM_DROPPED = ["type", "thumbnail_url", "tag_ids"]
STREAM_COLUMNS = [
    "ingest_seq", "id", "user_id", "user_login", "user_name", "game_id", "game_name", "title",
    "viewer_count", "started_at", "language", "is_mature", "snapshot_ts",
]


def stream_polls_frame(raw: DataFrame) -> DataFrame:
    """Stream polls without their three presentation columns; every row kept."""
    return raw.drop(*STREAM_DROPPED).select(*STREAM_COLUMNS)


def stream_duplicates_frame(raw: DataFrame, materialize=None) -> DataFrame:
    """Groups of exact twin poll rows, compared on every column but ``ingest_seq``."""
    groups = duplicate_groups(raw, materialize=materialize, telling=["id", "snapshot_ts"])
    return groups.select("first_ingest_seq", "id", "snapshot_ts", "game_name", "viewer_count", "copies")


def stream_duplicate_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Stream poll rows that have exact twins, one row per group of copies (a published report)."""
    lake = Lake.of(spark, lake_dir)
    return lake.table("reports/stream_duplicates", lambda: stream_duplicates_frame(lake.raw("stream_polls"), lake.scratch))


def stream_null_profile(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Type, row count, nulls and empty strings per column of the stream polls (a published report)."""
    from ludolake.operators.stats import null_profile
    lake = Lake.of(spark, lake_dir)
    return lake.table("reports/stream_nulls", lambda: null_profile(lake.raw("stream_polls"), count_empty=True))


def clean_stream_polls(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Cleaned stream polls; duplicate and missing-value reports are written beside."""
    lake = Lake.of(spark, lake_dir)

    def build() -> DataFrame:
        stream_duplicate_report(spark, lake_dir)
        stream_null_profile(spark, lake_dir)
        return stream_polls_frame(lake.raw("stream_polls"))

    return lake.table("twitch", build)
