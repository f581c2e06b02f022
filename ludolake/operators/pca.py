"""Feature preparation and principal component analysis.

Medians, moments and the covariance matrix are distributed aggregates; only
per-feature scalars and the d x d component matrix (d = number of features)
reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolake.operators.stats import exact_quantiles, scalar_row, unpivot_values


def impute_median(df: DataFrame, columns: Sequence[str], materialize) -> DataFrame:
    """Fill each column's nulls with its exact median (mean of the middle two for even counts)."""
    long_df = unpivot_values(df, columns)
    med = exact_quantiles(long_df, ["column_name"], "value", [0.5], materialize)
    medians = {r["column_name"]: r["q_0"] for r in med.collect()}  # one row per column
    return df.select(*[
        (F.coalesce(F.col(c).cast("double"), F.lit(medians[c])) if medians.get(c) is not None
         else F.col(c).cast("double")).alias(c) if c in columns else F.col(c)
        for c in df.columns])


def finite_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """The columns that hold no null, NaN or infinite value (one aggregate pass)."""
    bad = scalar_row(df.agg(*[
        F.count_if(F.col(c).isNull() | F.isnan(c) | (F.abs(F.col(c)) == F.lit(float("inf")))).alias(c)
        for c in columns]))
    return [c for c in columns if not bad.get(c)]


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Z-scores with the population deviation; a constant column becomes 0."""
    m = scalar_row(df.agg(*[F.avg(c).alias(f"m_{c}") for c in columns],
                          *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]))
    out = []
    for c in df.columns:
        if c in columns:
            mean, sd = m[f"m_{c}"], m[f"s_{c}"]
            if sd is None or sd == 0:
                out.append(F.lit(0.0).alias(c))
            else:
                out.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


@dataclass
class PcaFit:
    """Components (features x k, each signed so its largest-magnitude loading is positive)
    and the share of total variance of each component."""

    features: list[str]
    components: np.ndarray
    explained: np.ndarray


def fit_pca(df: DataFrame, features: Sequence[str], k: int) -> PcaFit | None:
    """Fit ``k`` principal components of the covariance matrix of ``features``."""
    from pyspark.ml.feature import PCA, VectorAssembler

    features = list(features)
    k = min(k, len(features))
    if k == 0:
        return None
    rows = df.select(*features)
    if rows.limit(2).count() < 2:
        return None
    vec = VectorAssembler(inputCols=features, outputCol="__features", handleInvalid="error").transform(rows)
    model = PCA(k=k, inputCol="__features", outputCol="__pcs").fit(vec.select("__features"))
    comps = model.pc.toArray().copy()
    for j in range(comps.shape[1]):
        idx = int(np.argmax(np.abs(comps[:, j])))
        if comps[idx, j] < 0:
            comps[:, j] = -comps[:, j]
    return PcaFit(features, comps, model.explainedVariance.toArray())


def project(df: DataFrame, fit: PcaFit, n: int, keep: Sequence[str]) -> DataFrame:
    """Component scores ``pc1..pcn``: dot products of the (standardized) features with the components."""
    scores = []
    for j in range(min(n, fit.components.shape[1])):
        expr = None
        for i, f in enumerate(fit.features):
            term = F.col(f) * F.lit(float(fit.components[i, j]))
            expr = term if expr is None else expr + term
        scores.append(expr.alias(f"pc{j + 1}"))
    return df.select(*keep, *scores)
