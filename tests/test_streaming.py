"""Streams deliver every landed row once across stops, and equal their batch twins."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from ludolake.plans import model
from ludolake.plans.zone import Lake
from ludolake.streaming import ingest


def test_master_stream_survives_restarts(spark, sf0001, tmp_path):
    table = pq.read_table(f"{sf0001}/stream_polls.parquet")
    landing = tmp_path / "landing"
    landing.mkdir()
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), landing / "stream_polls-001.parquet")
    lake = Lake.of(spark, str(tmp_path / "lake"))
    sink, ck = lake.path("master"), lake.path("master_ck")

    ingest.ingest_snapshots_stream(spark, ingest.landed_poll_files(str(landing)), sink, ck).awaitTermination()
    assert spark.read.parquet(sink).count() == half
    # A restart with nothing new lands nothing twice.
    ingest.ingest_snapshots_stream(spark, ingest.landed_poll_files(str(landing)), sink, ck).awaitTermination()
    assert spark.read.parquet(sink).count() == half
    # Late and new rows land in a later file and are appended once.
    pq.write_table(table.slice(half), landing / "stream_polls-002.parquet")
    ingest.ingest_snapshots_stream(spark, ingest.landed_poll_files(str(landing)), sink, ck).awaitTermination()
    got = spark.read.parquet(sink)
    assert got.count() == table.num_rows
    assert got.select("ingest_seq").distinct().count() == table.num_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_linking_stream_equals_batch(spark, folder):
    from conftest import data_root
    lake_dir = str(data_root() / folder)
    streamed = ingest.streamed_games_stream(spark, lake_dir)
    batch = model.build_streamed_games(spark, lake_dir).drop("streamed_games_id")
    assert streamed.exceptAll(batch.select(*streamed.columns)).count() == 0
    assert batch.select(*streamed.columns).exceptAll(streamed).count() == 0
    again = ingest.streamed_games_stream(spark, lake_dir)
    assert again.count() == batch.count()


def test_master_stream_reads_landed_csv(spark, sf0001, tmp_path):
    polls = spark.read.parquet(f"{sf0001}/stream_polls.parquet")
    landing = str(tmp_path / "csv")
    polls.limit(300).write.option("header", True).option("escape", '"').csv(landing)
    lake = Lake.of(spark, str(tmp_path / "lake_csv"))
    q = ingest.ingest_snapshots_stream(spark, landing, lake.path("m"), lake.path("m_ck"), fmt="csv")
    q.awaitTermination()
    assert spark.read.parquet(lake.path("m")).count() == 300


def test_new_polls_reach_batch_jobs_and_streams_resume(spark, sf0001, tmp_path):
    """A second landed file appears in both kinds of result, once, and the earlier result stays readable."""
    from ludolake.plans.streams import stream_viewer_trend

    polls = spark.read.parquet(f"{sf0001}/stream_polls.parquet").limit(400).toPandas()
    polls[:300].to_parquet(tmp_path / "stream_polls.parquet", coerce_timestamps="us")
    first = stream_viewer_trend(spark, str(tmp_path))
    before = sorted(map(tuple, first.collect()))
    assert ingest.ingest_stream_polls_stream(spark, str(tmp_path)).count() == 300
    polls[300:].to_parquet(tmp_path / "stream_polls_2.parquet", coerce_timestamps="us")
    assert ingest.ingest_stream_polls_stream(spark, str(tmp_path)).count() == 400
    own = polls[polls.game_id != 0]
    viewers = own.groupby(["game_id", "snapshot_ts", "id"]).viewer_count.max().sum()
    after = stream_viewer_trend(spark, str(tmp_path))
    assert after.agg({"viewers": "sum"}).first()[0] == viewers
    assert sorted(map(tuple, first.collect())) == before
    day = after.first().poll_date
    one = stream_viewer_trend(spark, str(tmp_path), day, day)
    assert sorted(map(tuple, one.collect())) == sorted(tuple(r) for r in after.collect() if r.poll_date == day)
    assert "PartitionFilters: [isnotnull(poll_date" in one._jdf.queryExecution().executedPlan().toString()
