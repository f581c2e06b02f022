"""Vector search and vector duplicates against all pairs, on vectors made for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ludolake.llm.components import smallest_reachable
from ludolake.llm.nearest import hilbert_keys, nearest_neighbours
from ludolake.llm.simhash import join_roots
from ludolake.llm.tables import Scratch
from ludolake.llm.vector_duplicates import HALF_WINDOW, count_collisions, link_similar_vectors

SCHEMA = "vec_id long, embedding array<float>, record int, rank int"


@pytest.fixture(scope="module")
def vectors() -> dict[int, list]:
    """Random vectors, near copies, exact copies, and unusable ones from 1000 on."""
    draw = np.random.default_rng(3)
    points = draw.normal(size=(300, 16)).astype(np.float32)
    points[100:160] = points[7] + 0.05 * draw.normal(size=(60, 16))
    points[200:240] = points[200]
    rows = dict(enumerate(points.tolist()))
    return rows | {1000: None, 1010: [0.0] * 16, 1020: [None] + [1.0] * 15, 1030: [float("nan")] * 16, 1040: [float("inf")] * 16, 1050: [1.0]}


@pytest.fixture(scope="module")
def table(spark, vectors):
    return spark.createDataFrame([(i, v, 1, 2) for i, v in vectors.items()], SCHEMA).repartition(4)


def test_neighbours_equal_all_pairs(spark, vectors, table):
    rows = nearest_neighbours(table, "vec_id", "embedding", F.col("record") % 10 == 0).collect()
    points = np.array([vectors[i] for i in range(300)], np.float64)
    assert {r.query_id for r in rows} == set(range(0, 300, 10))
    for query in range(0, 300, 10):
        distance = np.sqrt(((points - points[query]) ** 2).sum(1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(300), distance))[:10]
        own = sorted((r for r in rows if r.query_id == query), key=lambda r: r["rank"])
        assert [r.vec_id for r in own] == best.tolist() and np.allclose([r.score for r in own], distance[best], atol=1e-12)
    few = nearest_neighbours(table.where("vec_id < 3"), "vec_id", "embedding", F.col("record") == 0)
    assert few.count() == 2
    assert nearest_neighbours(table.limit(0), "vec_id", "embedding", F.lit(True)).count() == 0


def test_repeated_rows_and_mixed_lengths(spark):
    """The same row twice, an id with a usable and a zero vector, and a pair of a rarer length."""
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [1.0, 0.1]), (2, [0.0, 1.0]), (3, [5.0, 5.0, 5.0]), (4, [5.0, 5.0, 5.0]), (5, [0.0, 1.0]), (5, [0.0, 0.0]), (None, [1.0, 0.0])]
    table = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], SCHEMA)
    found = nearest_neighbours(table, "vec_id", "embedding", F.col("record") % 3 == 0).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in found) == [(0, 1, 1), (0, 2, 2), (0, 3, 5), (3, 1, 4)]
    linked = link_similar_vectors(table, "vec_id", "embedding").collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in linked if r.vec_id is not None) == [
        (0, 2, 0), (0, 2, 0), (1, 2, 0), (2, 1, 2), (3, 1, 3), (4, 1, 3), (5, 0, 5), (5, 1, 2)]
    assert len(linked) == len(rows)


def test_neighbouring_places_on_the_curve_are_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_windows_alone_find_most_neighbours(spark):
    """Copies with little noise, in groups larger than the number of neighbours asked for."""
    draw = np.random.default_rng(8)
    points = (np.repeat(draw.normal(size=(250, 16)), 12, axis=0) + 0.02 * draw.normal(size=(3000, 16))).astype(np.float32)
    table = spark.createDataFrame([(i, v, 1, 2) for i, v in enumerate(points.tolist())], SCHEMA)
    found, best = ({(r.query_id, r.vec_id) for r in nearest_neighbours(table, "vec_id", "embedding", F.col("record") % 50 == 0, exact=exact).collect()} for exact in (False, True))
    assert len(best) == 600 and len(found & best) >= 0.9 * len(best)


def test_collisions_equal_all_pairs():
    places = np.random.default_rng(1).normal(size=(50, 7))
    expected = (np.abs(places[:, None] - places) <= HALF_WINDOW).sum(2)
    assert all((count_collisions(places, at, 20) == expected[at:at + 20]).all() for at in (0, 20, 40))


def test_links_equal_all_pairs(vectors, table):
    points = np.array([vectors[i] for i in range(300)], np.float64)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    near = points @ points.T >= 0.95
    np.fill_diagonal(near, False)
    roots = join_roots(np.arange(300), *np.nonzero(near))
    rows = {r.vec_id: r for r in link_similar_vectors(table, "vec_id", "embedding").collect()}
    assert set(rows) == set(vectors)
    assert all((rows[i].n_links, rows[i].component_id) == (near[i].sum(), roots[i]) for i in range(300))
    assert all((rows[i].n_links, rows[i].component_id) == (0, i) for i in vectors if i >= 1000)
    assert link_similar_vectors(table.limit(0), "vec_id", "embedding").count() == 0


def test_components(spark):
    draw = random.Random(1)
    links = [(draw.randrange(200), draw.randrange(200)) for _ in range(90)] + [(300 + i, 301 + i) for i in range(40)] + [(500, 501 + i) for i in range(50)]
    roots = join_roots(np.arange(600), *np.array(links).T)
    rows = smallest_reachable(spark.createDataFrame(links, "u long, v long"), Scratch(spark, "test")).collect()
    assert {(r.node, r.component) for r in rows} == {(i, r) for i, r in enumerate(roots.tolist()) if i != r}
