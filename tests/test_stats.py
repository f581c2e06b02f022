"""Statistics operators against NumPy and published values, on rows the tests build."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ludolake.operators import stats
from ludolake.operators.dedup import dense_rank_ids
from ludolake.operators.pca import fit_pca, standardize
from ludolake.plans.research import shapiro_wilk_frame, ttest_frame
from ludolake.plans.zone import Lake


@pytest.fixture(scope="module")
def scratch(spark, tmp_path_factory):
    return Lake.of(spark, str(tmp_path_factory.mktemp("lake"))).scratch


@pytest.fixture(scope="module")
def grouped(spark):
    rng = np.random.default_rng(7)
    rows = []
    # One hot group with most rows, several small ones, repeated values and nulls.
    for i in range(3000):
        g = "hot" if i % 3 else f"g{i % 7}"
        v = None if i % 97 == 0 else float(np.round(rng.lognormal(3, 1), 1))
        rows.append((i, g, v))
    rows += [(5000, "single", 4.0), (5001, "pair", 1.0), (5002, "pair", 2.0)]
    return spark.createDataFrame(rows, "k int, g string, v double").repartition(5)


def test_exact_quantiles_match_numpy(grouped, scratch):
    got = stats.exact_quantiles(grouped.filter(F.col("v").isNotNull()), ["g"], "v", [0.25, 0.5, 0.75],
                                scratch).toPandas().set_index("g")
    pdf = grouped.toPandas().dropna()
    for g, part in pdf.groupby("g"):
        want = np.percentile(part["v"], [25, 50, 75])
        np.testing.assert_allclose(got.loc[g, ["q_0", "q_1", "q_2"]].astype(float), want, rtol=1e-12)
        assert got.loc[g, "n"] == len(part)


def test_dense_rank_ids_is_a_global_row_number(spark, scratch):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5003).alias("x")).repartition(7)
    ranked = dense_rank_ids(df, ["x"], "i", scratch).toPandas().sort_values("i")
    assert list(ranked["i"]) == list(range(1, 5001))
    assert list(ranked["x"]) == sorted(ranked["x"])


def test_histogram_matches_numpy(grouped):
    pdf = grouped.toPandas().dropna()
    got = stats.histogram(grouped, "v", 50).orderBy("bin").toPandas()
    counts, edges = np.histogram(pdf["v"], bins=50)
    assert list(got["count"]) == list(counts) and len(got) == 50
    np.testing.assert_allclose(got["lower"], edges[:-1], rtol=1e-9)


def test_histogram_single_value(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    got = stats.histogram(df, "v", 5).orderBy("bin").collect()
    assert [r["count"] for r in got] == [2, 0, 0, 0, 0]


def test_describe_numeric_matches_pandas(grouped, scratch):
    got = stats.describe_numeric(grouped, scratch, ["v", "k"]).toPandas().set_index("column_name")
    pdf = grouped.toPandas()
    d = pdf[["v", "k"]].describe()
    for c in ["v", "k"]:
        np.testing.assert_allclose(got.loc[c, ["mean", "stddev", "min", "q1", "median", "q3", "max"]].astype(float),
                                   d.loc[["mean", "std", "min", "25%", "50%", "75%", "max"], c].astype(float), rtol=1e-9)


def test_quartiles_of_one_to_four(spark, scratch):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "v double")
    r = stats.describe_numeric(df, scratch).collect()[0]
    assert (r.q1, r.median, r.q3, r["count"]) == (1.75, 2.5, 3.25, 4)


def test_shapiro_wilk_published_values(spark, scratch):
    df = spark.createDataFrame([(float(x),) for x in [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]], "v double")
    r = shapiro_wilk_frame(df, "v", scratch).collect()[0]
    assert abs(r.w - 0.7888) < 1e-3 and abs(r.p - 0.0067) < 2e-4
    r3 = shapiro_wilk_frame(spark.createDataFrame([(1.0,), (2.0,), (4.0,)], "v double"), "v", scratch).collect()[0]
    assert abs(r3.w - 27 / 28) < 1e-12 and abs(r3.p - 0.6369) < 1e-4
    r2 = shapiro_wilk_frame(spark.createDataFrame([(1.0,), (2.0,)], "v double"), "v", scratch).collect()[0]
    assert r2.w is None and r2.p is None


def test_ttest_pooled(spark):
    a = [5.1, 4.9, 6.2, 5.8, 6.0, 5.5]
    b = [6.5, 7.1, 6.9, 7.4, 6.6]
    rows = [(False, x) for x in a] + [(True, x) for x in b]
    df = spark.createDataFrame(rows, "flag boolean, log_revenue double")
    r = ttest_frame(df).collect()[0]
    na, nb = len(a), len(b)
    sp2 = ((na - 1) * np.var(a, ddof=1) + (nb - 1) * np.var(b, ddof=1)) / (na + nb - 2)
    t = (np.mean(a) - np.mean(b)) / math.sqrt(sp2 * (1 / na + 1 / nb))
    assert abs(r.t - t) < 1e-12 and r.dof == 9.0 and 0 < r.p < 0.001


def test_bootstrap_interval_is_close_to_normal_theory(grouped):
    got = stats.bootstrap_mean_ci(grouped, "g", "v", ["k"], 1000).toPandas().set_index("g")
    pdf = grouped.toPandas().dropna()
    for g, part in pdf.groupby("g"):
        row = got.loc[g]
        assert row["ci_low"] <= row["mean"] <= row["ci_high"]
        if len(part) >= 30:
            se = part["v"].std(ddof=1) / math.sqrt(len(part))
            assert abs(row["ci_low"] - (row["mean"] - 1.96 * se)) <= 0.5 * se
            assert abs(row["ci_high"] - (row["mean"] + 1.96 * se)) <= 0.5 * se


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 4)) @ np.array([[2, 0, 0, 0], [1, 1, 0, 0], [0, 0, 0.5, 0], [0, 0, 0.2, 0.1]])
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double, d double")
    z = standardize(df, ["a", "b", "c", "d"])
    fit = fit_pca(z, ["a", "b", "c", "d"], 3)
    zn = (x - x.mean(0)) / x.std(0)
    vals, vecs = np.linalg.eigh(np.cov(zn.T))
    order = np.argsort(vals)[::-1]
    np.testing.assert_allclose(fit.explained[:3], (vals / vals.sum())[order][:3], rtol=1e-8)
    for j in range(3):
        v = vecs[:, order[j]]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        np.testing.assert_allclose(fit.components[:, j], v, atol=1e-8)


def test_top_values_ranks(spark):
    df = spark.createDataFrame([(c,) for c in "aabbbcd"] + [(None,)] * 5, "v string")
    got = [(r["rank"], r.v, r["count"]) for r in stats.top_values(df, "v", k=2, skip=1).collect()]
    assert got == [(2, "a", 2), (3, "c", 1)]


def test_quantiles_when_most_values_are_equal(spark, scratch):
    kept = []

    def keep(df, label):
        kept.append(scratch(df, label))
        return kept[-1]

    rows = spark.range(20_000).select(F.lit("a").alias("g"), F.when(F.col("id") % 100 == 0, F.col("id")).otherwise(0).cast("double").alias("v"))
    got = stats.exact_quantiles(rows, ["g"], "v", [0.5, 0.99, 0.995], keep).first()
    values = np.array([i if i % 100 == 0 else 0 for i in range(20_000)], float)
    assert got.n == 20_000
    np.testing.assert_allclose([got.q_0, got.q_1, got.q_2], np.quantile(values, [0.5, 0.99, 0.995]))
    # The frequent value is one row, whatever its count, so no partition is oversized.
    assert kept[0].count() == 200
