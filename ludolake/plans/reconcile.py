"""Reconciliation of sources that describe the same things twice.

The studio list is landed as a table and also saved as list pages; the store
table is landed as a scrape and can be rebuilt from saved pages.  These jobs
set the two versions side by side per key so a data team sees where the
scrapes drift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.functions.text import clean_company_name, cut_at_marker
from ludolake.operators.cleaning import nan_to_null, recode_values
from ludolake.operators.dedup import keep_first
from ludolake.plans import cleaned, model
from ludolake.plans.zone import Lake
from ludolake.sources import pages


def studio_list_reconciliation(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per cleaned studio name: present in the saved list pages, in the landed list, and whether
    country and developer type agree (countries unified the same way on both sides)."""
    lake = Lake.of(spark, lake_dir)
    from_pages = pages.developer_tables_frame(lake.raw("store_pages")).select(
        clean_company_name(cut_at_marker("developer_name")).alias("developer_name"), "country",
        "developer_type", "page_id", "position").filter(F.length("developer_name") > 0)
    from_pages = recode_values(from_pages, "country", cleaned.COUNTRY_SPELLINGS)
    from_pages = keep_first(from_pages, ["developer_name"], ["page_id", "position"]).select(
        "developer_name", F.col("country").alias("page_country"), F.col("developer_type").alias("page_type"))
    landed = cleaned.clean_developers(spark, lake_dir).select(
        "developer_name", F.col("country").alias("list_country"), F.col("developer_type").alias("list_type"))
    both = from_pages.withColumn("__p", F.lit(True)).join(landed.withColumn("__l", F.lit(True)),
                                                         "developer_name", "full")
    return both.select(
        "developer_name", F.coalesce("__p", F.lit(False)).alias("in_pages"),
        F.coalesce("__l", F.lit(False)).alias("in_list"), "page_country", "list_country",
        F.col("page_country").eqNullSafe(F.col("list_country")).alias("country_agrees"),
        "page_type", "list_type", F.col("page_type").eqNullSafe(F.col("list_type")).alias("type_agrees"))


def store_table_reconciliation(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per store link: the page-built store table beside the landed scrape (first landing per link),
    with review totals and revenue and whether they agree."""
    lake = Lake.of(spark, lake_dir)
    built = keep_first(pages.store_table_frame(lake.raw("store_pages")), ["link"], ["page_id", "position"]).select(
        "link", F.col("title1").alias("title1_pages"), F.col("tot_ratings").alias("tot_ratings_pages"),
        F.col("revenue").alias("revenue_pages"))
    landed = keep_first(lake.raw("store_listing_raw").filter(F.col("title").isNotNull()), ["link"]).select(
        "link", F.col("title1").alias("title1_landed"),
        nan_to_null("tot_ratings").alias("tot_ratings_landed"), nan_to_null("revenue").alias("revenue_landed"))
    both = built.join(landed, "link", "full")
    return both.select(
        "link", "title1_pages", "title1_landed", "tot_ratings_pages", "tot_ratings_landed",
        F.col("tot_ratings_pages").eqNullSafe(F.col("tot_ratings_landed")).alias("ratings_agree"),
        "revenue_pages", "revenue_landed",
        F.col("revenue_pages").eqNullSafe(F.col("revenue_landed")).alias("revenue_agrees"))


def games_with_back_references(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The games table with its two stored back-references: the smallest developer link id and
    the smallest same-genre link id of each game (null when the game has none)."""
    lake = Lake.of(spark, lake_dir)

    def build() -> DataFrame:
        games = model.build_games(spark, lake_dir)
        dev_refs = model.game_developer_refs(spark, lake_dir)
        media_refs = model.build_has_same_genre(spark, lake_dir).groupBy("steam_app_id").agg(
            F.min("has_same_genre_id").alias("has_same_genre_id"))
        return (games.join(dev_refs, "steam_app_id", "left").join(media_refs, "steam_app_id", "left")
                .select(*model.GAME_COLUMNS, "developed_games_id", "has_same_genre_id"))

    return lake.table("games_with_refs", build)
