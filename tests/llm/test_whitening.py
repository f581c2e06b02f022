"""Whitening against NumPy's eigenvectors, on vectors made for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ludolake.llm.whitening import Spectrum, add_rank_one, whiten

SCHEMA = "vec_id long, embedding array<float>, cells int, record string"


def test_rank_one_updates_keep_the_spectrum():
    draw = np.random.default_rng(5)
    for n in (1, 2, 12):
        values, basis, whole = np.zeros(n), np.eye(n), np.zeros((n, n))
        parts = [*draw.normal(size=(5, n)), np.zeros(n), np.eye(n)[0], np.eye(n)[0] * 1e-9, *draw.normal(size=(20, n)) * 1e3]
        for part in [*parts, parts[0]]:
            values, basis = add_rank_one(values, basis, part)
            whole += np.outer(part, part)
            assert np.allclose(basis @ basis.T, np.eye(n), atol=1e-12)
            assert np.allclose(basis * values @ basis.T, whole, atol=1e-12 * max(1, whole.max()))


def test_spectra_combine():
    draw = np.random.default_rng(6)
    rows = draw.normal(size=(500, 8)) * np.arange(1, 9) + 50
    total = Spectrum.empty(8)
    for part in np.split(rows, [3, 200, 201]):
        own = Spectrum.empty(8)
        own.add_rows(part)
        total.combine(own)
    assert total.n == 500 and np.allclose(total.mean, rows.mean(0))
    assert np.allclose(total.values / 500, np.linalg.eigvalsh(np.cov(rows.T, bias=True)))


def expected(vectors: list[list[float]], most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Whole-number vectors, their whitened values (each component's sign is free), explained shares and distinct count, from NumPy alone."""
    cells = np.floor(np.array(vectors, np.float32).astype(float) * 64).astype(int) + 1_000_000
    fit = np.unique(cells, axis=0)
    values, axes = np.linalg.eigh(np.cov((fit - 1_000_000).T, bias=True))
    values, axes = values[::-1][:most], axes[:, ::-1][:, :most]
    return cells, (cells - fit.mean(0)) @ axes / np.sqrt(values), values / np.trace(np.cov(fit.T, bias=True)), len(fit)


def test_whitened_vectors(spark):
    draw = np.random.default_rng(7)
    long, short = (draw.normal(size=(400, 6)) * [6, 5, 4, 3, 2, 1]).tolist(), draw.normal(size=(50, 2)).tolist()
    long[100:180] = [long[0]] * 80
    odd = [None, [], [None] * 6, [float("nan")] * 6, [float("inf")] * 6]
    rows = [(i, v, 1, "x") for i, v in enumerate(long)] + [(1000 + i, v, 1, "x") for i, v in enumerate(short)] + [(2000 + i, v, 1, "x") for i, v in enumerate(odd)]
    out = whiten(spark.createDataFrame(rows, SCHEMA).repartition(40), "vec_id", "embedding", components=4).toPandas()
    for first, vectors, k in ((0, long, 4), (1000, short, 2)):
        cells, whitened, explained, n = expected(vectors, k)
        sums = np.unique(cells, axis=0).sum(0)
        own = out[out.vec_id.between(first, first + 999)].sort_values(["vec_id", "component"])
        assert len(own) == len(vectors) * k and (own.n == n).all() and (own.identity_error < 1e-8).all()
        assert own.deviation.astype(int).tolist() == np.repeat(((n * cells - sums) ** 2).sum(1), k).tolist()
        found = own.whitened.to_numpy().reshape(-1, k)
        assert np.allclose(found * np.sign(found[1]), whitened * np.sign(whitened[1]), atol=1e-8)
        assert np.allclose(own.explained.to_numpy()[:k], explained)
    assert out.vec_id.max() < 2000


def test_vectors_without_spread(spark):
    rows = [(1, [0.5, 1.0], 1, "x"), (1, [0.5, 1.0], 1, "x"), (None, [0.5, 1.0], 1, "x")]
    same = spark.createDataFrame(rows, SCHEMA)
    assert whiten(same, "vec_id", "embedding").count() == 0
    assert whiten(same.limit(0), "vec_id", "embedding").count() == 0
    line = whiten(same.union(same.withColumn("embedding", F.array(F.lit(3e38).cast("float"), F.lit(1.0).cast("float")))), "vec_id", "embedding").collect()
    assert len(line) == 6 and {abs(round(r.whitened, 9)) for r in line} == {1.0} and {r.component for r in line} == {1}
