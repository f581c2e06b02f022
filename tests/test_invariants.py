"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import canonical, spark_rows
from ludolake.operators import dedup, stats
from ludolake.plans.research import media_effect_summary_frame
from ludolake.plans.zone import Lake


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up rows: one hot key holding most rows, repeated values, null keys and values.
    data = [(i % 5 if i % 3 else 0, None if i % 11 == 0 else float(i % 17), i) for i in range(2000)]
    data += [(None, 1.0, 5000), (None, 2.0, 5001)]
    return spark.createDataFrame(data, "k int, v double, ingest_seq int")


@pytest.fixture(scope="module")
def scratch(spark, tmp_path_factory):
    return Lake.of(spark, str(tmp_path_factory.mktemp("inv"))).scratch


@pytest.mark.parametrize("parts", [1, 3, 11])
def test_keep_first_and_quantiles_ignore_partitioning(rows, scratch, parts):
    base = rows.repartition(parts)
    first = canonical(spark_rows(dedup.keep_first(base, ["k"])))
    assert first == canonical(spark_rows(dedup.keep_first(rows.repartition(2), ["k"])))
    q = stats.exact_quantiles(base.filter(F.col("v").isNotNull()), ["k"], "v", [0.1, 0.5, 0.9], scratch)
    q2 = stats.exact_quantiles(rows.coalesce(1).filter(F.col("v").isNotNull()), ["k"], "v", [0.1, 0.5, 0.9], scratch)
    assert canonical(spark_rows(q)) == canonical(spark_rows(q2))


@pytest.mark.parametrize("parts", [1, 4, 9])
def test_dense_ids_ignore_partitioning(rows, scratch, parts):
    ids = dedup.dense_rank_ids(rows.repartition(parts), ["ingest_seq"], "id", scratch)
    got = sorted((r.ingest_seq, r.id) for r in ids.collect())
    assert [i for _, i in got] == list(range(1, len(got) + 1))


def test_media_summary_ignores_partitioning(spark, scratch):
    data = [(float(x), x % 3 == 0) for x in range(1, 300)]
    media = spark.createDataFrame(data, "revenue_boxleiter double, flag boolean")
    a = media_effect_summary_frame(media.repartition(1), scratch).collect()[0]
    b = media_effect_summary_frame(media.repartition(7), scratch).collect()[0]
    assert a == b and a.n_true == 99 and a.median_true == 150.0


def test_dense_ids_survive_coalesced_range_shuffle(spark, scratch):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "97")
    try:
        df = spark.range(0, 20000).select(((F.col("id") * 7919) % 20011).alias("x")).repartition(13)
        ranked = dedup.dense_rank_ids(df, ["x"], "i", scratch)
        got = sorted((r.i, r.x) for r in ranked.collect())
        assert [i for i, _ in got] == list(range(1, 20001))
        assert [x for _, x in got] == sorted(x for _, x in got)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_salted_top_k_equals_plain(spark):
    from ludolake.operators.ranking import top_k_per_group
    # Made-up rows: one hot group with most rows, ties in the value broken by id.
    data = [(0 if i % 4 else i % 3 + 1, i, (i * 37) % 101) for i in range(5000)]
    df = spark.createDataFrame(data, "g int, id int, v int").repartition(6)
    order = [F.col("v").desc(), F.col("id").asc()]
    plain = top_k_per_group(df, ["g"], order, 25)
    salted = top_k_per_group(df, ["g"], order, 25, salts=8, salt_key=["id"])
    assert canonical(spark_rows(plain)) == canonical(spark_rows(salted))
    assert plain.filter("g = 0").count() == 25
