"""Landed-file readers and writers: exact round trips over a real table and odd rows."""

from __future__ import annotations

from datetime import datetime, timezone


from helpers import canonical, spark_rows
from ludolake.operators.cleaning import normalize_nulls
from ludolake.schemas import RAW_SCHEMAS
from ludolake.sources import files, lake, tables


def test_csv_snapshot_round_trip(spark, sf0001, tmp_path):
    studios = tables.read_raw(spark, sf0001, "studios_raw")
    # Made-up odd rows: a quoted field with a line break and comma, a literal NA, empties.
    odd = spark.createDataFrame([('Line "One"\nStudio, Inc.', "NA", None, "", "1999", "a, b", None, "indie", 99)],
                                RAW_SCHEMAS["studios_raw"])
    data = studios.unionByName(odd)
    path = str(tmp_path / "studios")
    lake.write_snapshot(data, path, spark, datetime(2026, 1, 1, tzinfo=timezone.utc), fmt="csv")
    back = files.read_raw_csv(spark, f"{path}/snapshot=20260101T000000", RAW_SCHEMAS["studios_raw"])
    assert canonical(spark_rows(back)) == canonical(spark_rows(normalize_nulls(data)))


def test_latest_snapshot_is_the_greatest(spark, tmp_path):
    path = str(tmp_path / "snaps")
    df1 = spark.createDataFrame([(1,)], "x int")
    df2 = spark.createDataFrame([(2,), (3,)], "x int")
    lake.write_snapshot(df1, path, spark, datetime(2026, 1, 1, tzinfo=timezone.utc))
    lake.write_snapshot(df2, path, spark, datetime(2026, 2, 1, tzinfo=timezone.utc))
    assert sorted(r.x for r in lake.latest_snapshot(spark, path).collect()) == [2, 3]
    # Rewriting one snapshot replaces only that partition.
    lake.write_snapshot(df1, path, spark, datetime(2026, 2, 1, tzinfo=timezone.utc))
    assert spark.read.parquet(path).count() == 2


def test_delimited_and_json_records(spark, tmp_path):
    tsv = tmp_path / "a.tsv"
    tsv.write_bytes("name\tcity\nCaf\xe9 Games\tK\xf6ln\n".encode("latin-1"))
    got = files.read_delimited(spark, str(tsv), "name string, city string", sep="\t", encoding="ISO-8859-1").first()
    assert (got.name, got.city) == ("Café Games", "Köln")
    js = tmp_path / "r.json"
    js.write_text('{"appid": 1, "price_overview": {"initial": 999, "final": 499}, "genres": ["A"]}\n{"appid": 2}\n')
    flat = files.read_json_records(spark, str(js), "appid bigint, price_overview struct<initial:bigint,final:bigint>, "
                                   "genres array<string>")
    assert flat.columns == ["appid", "price_overview.initial", "price_overview.final", "genres"]
    rows = sorted(tuple(r) for r in flat.collect())
    assert rows == [(1, 999, 499, ["A"]), (2, None, None, None)]


def test_read_query(spark, sf0001):
    tables.read_raw(spark, sf0001, "film_genres").createOrReplaceTempView("film_genres_view")
    assert tables.read_query(spark, "film_genres_view").count() == \
        tables.read_query(spark, "SELECT * FROM film_genres_view WHERE id IS NOT NULL").count()


def test_consolidate_snapshots_keeps_every_row_and_its_file(spark, sf0001, tmp_path):
    import pyarrow.parquet as pq
    table = pq.read_table(f"{sf0001}/stream_polls.parquet")
    (tmp_path / "polls" / "day=1").mkdir(parents=True)
    pq.write_table(table.slice(0, 100), tmp_path / "polls" / "day=1" / "a.parquet")
    pq.write_table(table.slice(50, 100), tmp_path / "polls" / "b.parquet")
    df = lake.consolidate_snapshots(spark, str(tmp_path / "polls"), RAW_SCHEMAS["stream_polls"])
    assert df.count() == 200 and df.select("source_file").distinct().count() == 2


def test_union_helpers(spark):
    from ludolake.operators.dedup import append_batches, union_padded
    a = spark.createDataFrame([(1, "x"), (1, "x")], "k int, v string")
    b = spark.createDataFrame([(2,)], "k int")
    assert append_batches([a, b]).count() == 3
    assert sorted((r.k, r.v) for r in union_padded([a, b]).collect()) == [(1, "x"), (2, None)]
