"""How many different streamers showed a game, from small daily summaries.

A summary is a HyperLogLog sketch of the streamers of one game and day.  Sketches
of several days merge without counting anyone twice, so any range of dates is
answered without the polls; rows that landed twice or late change nothing else.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.plans.refresh import StoredWarehouse
from ludolake.plans.zone import Lake, landed_files
from ludolake.schemas import RAW_SCHEMAS

#: Sketches have 2^PRECISION registers: a standard error of about 1.6 percent.
PRECISION = 12


def daily_summaries(polls: DataFrame) -> DataFrame:
    """A sketch of the streamers per game and UTC day, games without a name (0) included."""
    return polls.groupBy(F.to_date("snapshot_ts").alias("poll_date"), "game_id").agg(F.hll_sketch_agg("user_id", PRECISION).alias("people"))


def reach_frame(summaries: DataFrame, ranges: Iterable[tuple[date, date]]) -> DataFrame:
    """Different streamers per game in each range of dates, both ends included."""
    wanted = summaries.sparkSession.createDataFrame(sorted({r for r in ranges if r[0] <= r[1]}), "first_date date, last_date date")
    days = wanted.withColumn("poll_date", F.explode(F.sequence("first_date", "last_date")))
    return (summaries.where("game_id <> 0").join(days, "poll_date").groupBy("first_date", "last_date", "game_id")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("people")).alias("streamers")))


def months_and_span(days: list[date]) -> list[tuple[date, date]]:
    """Each calendar month with one of the days, and the span from the first day to the last."""
    starts = {d.replace(day=1) for d in days}
    months = [(start, (start + timedelta(days=32)).replace(day=1) - timedelta(days=1)) for start in starts]
    return months + ([(min(days), max(days))] if days else [])


def refresh_summaries(spark: SparkSession, lake_dir: str, folder: str | None = None) -> DataFrame:
    """The stored summaries, after those of newly landed polls have been added; only new files are read."""
    stored = StoredWarehouse(spark, folder or Lake.of(spark, lake_dir).lasting_path("streamer_reach"))
    landed = {path: state for path, state in landed_files(spark, lake_dir).items() if "/stream_polls" in path}
    files = stored.unread(landed)
    if files:
        polls = spark.read.schema(RAW_SCHEMAS["stream_polls"]).parquet(*files)
        stored.write(daily_summaries(polls).repartition("poll_date"), "summaries", stored.batch + 1, ["poll_date"])
        stored.commit(stored.batch + 1, landed)
    return stored.rows("summaries")


def streamer_reach(spark: SparkSession, lake_dir: str, ranges: Iterable[tuple[date, date]] | None = None) -> DataFrame:
    """How many different streamers showed each game in the given ranges; by default in each month and over all days."""
    summaries = refresh_summaries(spark, lake_dir)
    if ranges is None:
        ranges = months_and_span([r["poll_date"] for r in summaries.select("poll_date").distinct().collect()])
    return reach_frame(summaries, ranges)
