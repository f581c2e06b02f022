"""Links between streams and games, whichever of the two lands first.

Polls and store responses are read as streams of landed files and joined as
streams.  The join keeps every poll and every game it has seen, so a game links
the polls that came before it, however long ago.  What it keeps lies in RocksDB,
on disk, and its checkpoint lets a stopped query go on without loss or repetition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ludolake.functions.text import clean_title
from ludolake.plans.zone import Lake
from ludolake.schemas import RAW_SCHEMAS
from ludolake.sources.payloads import app_detail_routes
from ludolake.streaming.ingest import landed_poll_files, poll_stream, run_to_sink

#: Parts that the polls of one title are dealt to; each part keeps its own copy of the games.
PARTS = 16
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def known_games(payloads: DataFrame) -> DataFrame:
    """App ids and clean titles of successful responses, each pair once."""
    routes = app_detail_routes(payloads).where((F.col("status") == "success") & F.col("app_id").isNotNull())
    games = routes.select(F.col("app_id").alias("steam_app_id"), clean_title("name").alias("title"))
    return games.where(F.length("title") > 0).dropDuplicates(["steam_app_id", "title"])


def link_late_games_query(spark: SparkSession, polls: str, responses: str, sink: str, checkpoint: str) -> StreamingQuery:
    """Append each link of a poll row and a game of that title to ``sink`` once, when the later of the two has landed."""
    payloads = spark.readStream.schema(RAW_SCHEMAS["api_payloads"]).option("maxFilesPerTrigger", 100).parquet(responses)
    games = known_games(payloads).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    seen = poll_stream(spark, polls).select("ingest_seq", F.col("game_name").alias("title"), "user_name", "language", "viewer_count", "snapshot_ts",
                                            F.pmod(F.xxhash64("ingest_seq"), F.lit(PARTS)).cast("int").alias("part"))
    links = seen.join(games, ["title", "part"]).select("ingest_seq", "steam_app_id", "title", "user_name", "language", "viewer_count", "snapshot_ts")
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        return run_to_sink(links, sink, checkpoint)  # takes its settings now
    finally:
        spark.conf.set(STATE_STORE, before)


def link_polls_to_late_games(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Run the linking stream until it has read all that landed; return the link table."""
    lake = Lake.of(spark, lake_dir)
    sink, checkpoint = lake.lasting_path("late_game_links"), lake.lasting_path("late_game_links_checkpoint")
    link_late_games_query(spark, landed_poll_files(lake_dir), f"{lake_dir.rstrip('/')}/api_payloads*.parquet", sink, checkpoint).awaitTermination()
    return spark.read.parquet(sink)
