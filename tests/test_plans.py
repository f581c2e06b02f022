"""Physical plans: native expressions only, equi-joins, pruned and pushed-down scans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ludolake.plans import cleaned, model, streams

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]
LOOP_JOINS = ["BroadcastNestedLoopJoin", "CartesianProduct"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_developer_links_use_an_equi_join(spark, sf001):
    games = model.build_games(spark, sf001)
    devs = cleaned.clean_developers(spark, sf001).select(F.monotonically_increasing_id().alias("developer_id"),
                                                         "developer_name")
    links = model.developed_games_frame(games, devs, lambda df, label: df)
    text = plan_text(links)
    assert "NestedLoop" not in text and ("HashJoin" in text or "SortMergeJoin" in text)


def test_filters_and_columns_reach_the_scan(spark, sf001):
    from ludolake.plans.zone import Lake
    raw = Lake.of(spark, sf001).raw("stream_polls")
    df = raw.filter(F.col("viewer_count") > 100).select("id", "viewer_count")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(viewer_count), GreaterThan(viewer_count,100)]" in text
    assert "ReadSchema: struct<id:bigint,viewer_count:bigint>" in text


def test_top_k_limits_rows_before_the_shuffle(spark, sf001):
    text = plan_text(streams.top_streams_per_game(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_duplicate_report_moves_hashes_not_rows(spark, sf001):
    from ludolake.operators.dedup import duplicate_groups
    from ludolake.plans.zone import Lake
    lake = Lake.of(spark, sf001)
    polls = lake.raw("stream_polls")
    plain, hashed = duplicate_groups(polls), duplicate_groups(polls, materialize=lake.scratch)
    assert "BroadcastHashJoin" in plan_text(hashed)
    assert plain.count() == hashed.count() > 0
    assert plain.exceptAll(hashed).count() == 0


def test_duplicate_report_looks_for_twins_by_few_columns(spark, sf001):
    from ludolake.plans.cleaned import stream_duplicates_frame
    from ludolake.plans.zone import Lake
    lake, looked_at = Lake.of(spark, sf001), []

    def keep(df, label):
        looked_at.append(plan_text(df))
        return lake.scratch(df, label)

    polls = lake.raw("stream_polls")
    found, plain = stream_duplicates_frame(polls, keep), stream_duplicates_frame(polls)
    assert looked_at and not any("thumbnail_url" in plan for plan in looked_at)
    assert found.exceptAll(plain).count() == plain.exceptAll(found).count() == 0 < plain.count()


def test_influence_links_need_no_join_with_the_polls(spark, sf0001):
    from ludolake.plans import influence, model
    assert "Join" not in plan_text(influence.influence_links(model.streamed_games_table(spark, sf0001)))


def test_top_streams_tell_copies_apart_without_moving_texts(spark, sf001):
    from ludolake.plans.zone import Lake
    polls = Lake.of(spark, sf001).raw("stream_polls")
    exchanges = [line for line in plan_text(streams.top_streams_frame(polls)).splitlines() if "HashAggregate" in line or "Exchange" in line]
    assert exchanges and not any("thumbnail_url" in line for line in exchanges)

    # Made up for the test: an exact copy, and a row that differs only in which text is null.
    one = polls.where("game_id <> 0").limit(1).withColumn("type", F.lit("live")).withColumn("title", F.lit(None).cast("string"))
    other = one.withColumn("type", F.lit(None).cast("string")).withColumn("title", F.lit("live"))
    rows = one.unionByName(one.withColumn("ingest_seq", F.col("ingest_seq") + 1)).unionByName(other)
    assert streams.top_streams_frame(rows).count() == 2
