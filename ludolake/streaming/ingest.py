"""Incremental jobs as Structured Streaming queries over landed files.

Both jobs read the landed poll files as a file stream, keep their progress in
a checkpoint (the file log plus sink commits), and append to a Parquet sink.
A stopped job restarted on the same checkpoint processes only files it has
not committed, so every row lands exactly once.  No state is kept beyond the
file log, so late rows are appended whenever their file lands; there is no
watermark that could drop them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ludolake.plans import cleaned, model
from ludolake.plans.zone import Lake
from ludolake.schemas import RAW_SCHEMAS

def landed_poll_files(lake_dir: str) -> str:
    """Glob of the landed poll files of a lake folder (``stream_polls*.parquet``)."""
    return f"{lake_dir.rstrip('/')}/stream_polls*.parquet"


MASTER_COLUMNS = ["ingest_seq", "id", "user_id", "game_id", "game_name", "viewer_count", "snapshot_ts"]


def poll_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 100,
                fmt: str = "parquet") -> DataFrame:
    """Landed stream-poll files under ``source`` (Parquet, or headed CSV) as a stream with the declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS["stream_polls"]).option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        reader = reader.option("header", True).option("multiLine", True).option("escape", '"')
    return reader.format(fmt).load(source)


def run_to_sink(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                name: str | None = None) -> StreamingQuery:
    """Append ``stream`` to a Parquet sink; with ``available_now`` process what has landed, then stop."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_snapshots_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                            fmt: str = "parquet") -> StreamingQuery:
    """Append each newly landed poll row to the master table once; resumes from ``checkpoint``."""
    polls = poll_stream(spark, source, fmt=fmt).select(*cleaned.STREAM_COLUMNS)
    return run_to_sink(polls, sink, checkpoint)


def streamed_games_stream_query(spark: SparkSession, source: str, games: DataFrame, sink: str,
                                checkpoint: str) -> StreamingQuery:
    """Clean each newly landed poll and link it to the fixed games table (a stateless stream-static join)."""
    polls = poll_stream(spark, source).select(*cleaned.STREAM_COLUMNS)
    g = games.select("steam_app_id", F.col("title").alias("__title"))
    linked = polls.join(g, polls["game_name"] == g["__title"]).select(
        "ingest_seq", "steam_app_id", F.col("__title").alias("title"), "user_name", "language",
        "viewer_count", "snapshot_ts")
    return run_to_sink(linked, sink, checkpoint)


def ingest_stream_polls_stream(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Run the master-table stream over the landed polls until caught up; return the master table."""
    lake = Lake.of(spark, lake_dir)
    sink, checkpoint = lake.lasting_path("poll_master"), lake.lasting_path("poll_master_checkpoint")
    query = ingest_snapshots_stream(spark, landed_poll_files(lake_dir), sink, checkpoint)
    query.awaitTermination()
    return spark.read.parquet(sink).select(*MASTER_COLUMNS)


def streamed_games_stream(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Run the linking stream until caught up; return the appended link table."""
    lake = Lake.of(spark, lake_dir)
    games = model.build_games(spark, lake_dir)
    sink, checkpoint = lake.lasting_path("streamed_games"), lake.lasting_path("streamed_games_checkpoint")
    query = streamed_games_stream_query(spark, landed_poll_files(lake_dir), games, sink, checkpoint)
    query.awaitTermination()
    return spark.read.parquet(sink)
