"""Every version of an app's store details, kept across landings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ludolake.plans.refresh import StoredWarehouse
from ludolake.plans.zone import Lake, landed_files
from ludolake.schemas import RAW_SCHEMAS

#: What makes a version, by its name in the history, and where it comes from.
VALUES = {"name": "name", "is_free": "is_free", "price_initial": "price_overview_initial", "price_final": "price_overview_final",
          "discount_percent": "price_overview_discount_percent", "release_date_text": "release_date_date"}


def versions_frame(details: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Versions of each app in landing order; a row like the one before belongs to the same version.

    ``current`` holds the last known version of apps, which later rows continue.
    """
    rows = details.select("steam_appid", F.lit(None).cast("int").alias("version"), F.col("ingest_seq").alias("first_seq"), F.col("ingest_seq").alias("last_seq"),
                          *[F.col(source).alias(c) for c, source in VALUES.items()], F.lit(None).cast("bigint").alias("price_change"))
    if current is not None:
        rows = current.select(rows.columns).unionByName(rows)
    landed = Window.partitionBy("steam_appid").orderBy("last_seq")
    values = F.struct(*VALUES)
    first = F.row_number().over(landed) == 1
    step = F.when(first, F.coalesce("version", F.lit(1))).otherwise((~values.eqNullSafe(F.lag(values).over(landed))).cast("int"))
    change = F.coalesce("price_change", F.col("price_final") - F.lag("price_final").over(landed))
    numbered = rows.select("steam_appid", "first_seq", "last_seq", *VALUES, step.alias("step"), change.alias("price_change")).withColumn("version", F.sum("step").over(landed).cast("int"))
    versions = numbered.groupBy("steam_appid", "version").agg(
        F.min("first_seq").alias("first_seq"), F.max("last_seq").alias("last_seq"), F.min_by(F.struct(*VALUES, "price_change"), "first_seq").alias("v"))
    newest = F.lead("version").over(Window.partitionBy("steam_appid").orderBy("version")).isNull()
    return versions.select("steam_appid", "version", "first_seq", "last_seq", newest.alias("is_current"), "v.*")


def _history(stored: StoredWarehouse) -> DataFrame:
    """The stored versions; one that a later batch went on with counts as that batch left it."""
    rows = stored.rows("versions")
    columns = [c for c in rows.columns if c not in ("steam_appid", "version", "batch")]
    return rows.groupBy("steam_appid", "version").agg(F.max_by(F.struct(*columns), "batch").alias("v")).select("steam_appid", "version", "v.*")


def store_details_history(spark: SparkSession, lake_dir: str, folder: str | None = None) -> DataFrame:
    """The stored history, after newly landed details have been added to it.

    Only new files are read, and only apps in them get rows.  Rows that landed out
    of order, or changed files, make the history be built anew.
    """
    lake = Lake.of(spark, lake_dir)
    stored = StoredWarehouse(spark, folder or lake.lasting_path("store_details_history"))
    landed = {path: state for path, state in landed_files(spark, lake_dir).items() if "/store_details_raw.parquet" in path}
    files = stored.unread(landed)
    if files or not stored.tables:
        def read(paths: list[str]) -> DataFrame:
            return spark.read.schema(RAW_SCHEMAS["store_details_raw"]).parquet(*paths)

        details, current = read(files), None
        if stored.tables:
            known = _history(stored).where("is_current")
            earliest, latest = details.agg(F.min("ingest_seq")).first()[0], known.agg(F.max("last_seq")).first()[0]
            if earliest is not None and latest is not None and earliest <= latest:
                details, stored.tables = read(list(landed)), {}
            else:
                current = known.join(details.select("steam_appid").distinct(), "steam_appid", "left_semi")
        stored.write(versions_frame(details, current), "versions", stored.batch + 1)
        stored.commit(stored.batch + 1, landed)
    return _history(stored)
