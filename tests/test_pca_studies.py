"""Principal component studies against pandas and NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from ludolake.plans import model, pca_studies


def test_feature_matrix_matches_pandas(spark, sf001):
    games = model.games_with_links(spark, sf001).toPandas().set_index("steam_app_id")
    released = pd.to_datetime(games["release_date"])
    games["release_year"], games["release_month"] = released.dt.year, released.dt.month
    x = games[pca_studies.FEATURES].astype(float)
    x = x.fillna(x.median()).dropna(axis=1)
    z = ((x - x.mean()) / x.std(ddof=0).replace(0, np.inf)).sort_index()
    found = pca_studies.standardized_feature_matrix(spark, sf001).toPandas().pivot(index="steam_app_id", columns="feature", values="value")
    assert set(found.columns) == set(z.columns)
    np.testing.assert_allclose(found.sort_index()[z.columns], z, atol=1e-6)


@pytest.mark.parametrize("name, job", [
    ("genre", pca_studies.pca_genre_explained_variance), ("release_year", pca_studies.pca_release_year_explained_variance),
    ("film_success", pca_studies.pca_film_success_explained_variance)])
def test_components_match_an_eigendecomposition(spark, sf001, name, job):
    z, features = pca_studies.standardized_study(spark, sf001, pca_studies.study(name))
    rows = z.toPandas()
    values, vectors = np.linalg.eigh(np.cov(rows[features].astype(float).to_numpy().T))
    values, vectors = values[::-1], vectors[:, ::-1]
    variance = job(spark, sf001).toPandas().sort_values("component")
    np.testing.assert_allclose(variance["ratio"], (values / values.sum())[:6], atol=1e-8)
    np.testing.assert_allclose(variance["cumulative"], np.cumsum(values / values.sum())[:6], atol=1e-8)
    if name == "genre":
        loadings = pca_studies.pca_genre_loadings(spark, sf001).toPandas().pivot(index="feature", columns="component", values="loading")
        np.testing.assert_allclose(np.abs(loadings.loc[features]), np.abs(vectors[:, :6]), atol=1e-5)
        assert (loadings.max() >= -loadings.min()).all()
        scores = pca_studies.pca_genre_scores(spark, sf001).toPandas().set_index("steam_app_id")
        expected = rows.set_index("steam_app_id")[features].astype(float) @ loadings.loc[features, [1, 2]]
        np.testing.assert_allclose(scores.loc[expected.index, ["pc1", "pc2"]], expected, atol=1e-6)


def test_whole_study_returns_loadings_and_variance(spark, sf001):
    study = pca_studies.pca_study(spark, sf001).toPandas()
    loadings = pca_studies.pca_genre_loadings(spark, sf001).count()
    assert study["measure"].value_counts().to_dict() == {"loading": loadings, "ratio": 6, "cumulative": 6}
