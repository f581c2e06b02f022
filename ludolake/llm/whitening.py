"""Whitening of vectors: principal components of all distinct vectors, each scaled to unit variance.

Tasks keep the scatter of the vectors they have seen as eigenvalues and
eigenvectors, and take in more by rank-one updates.  An update moves each
eigenvalue to a root of a secular equation between its old neighbours; parts
that an update does not touch are deflated.  Spectra of tasks are combined the
same way, in a tree.  A pass over all vectors then projects their covariance on
the basis found (Rayleigh-Ritz), which takes away what rounding left over.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolake.llm.tables import Scratch, map_parts

#: Vectors are compared as whole numbers: floor(SCALE * entry) + SHIFT, with entries cut at +-LARGEST.
SCALE, SHIFT, LARGEST = 64, 1_000_000, 2.0 ** 33
#: Spectra that one task combines.
WIDTH = 32
#: Passes over all vectors stop once whitened vectors are uncorrelated to this precision, or after so many.
PRECISION, PASSES = 1e-9, 4


def secular_roots(poles: np.ndarray, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(squares / (poles - x)) = 0, each as its nearest pole's place and the distance from it.

    ``poles`` ascend and differ.  Distances keep digits that the roots would lose.
    """
    def below(pole: np.ndarray, offset: np.ndarray) -> np.ndarray:
        """Whether the function, which rises from one pole to the next, is negative there."""
        with np.errstate(divide="ignore", invalid="ignore"):
            return 1 + (squares / (poles[None, :] - poles[pole][:, None] - offset[:, None])).sum(1) < 0

    own, width = np.arange(len(poles)), np.diff(poles, append=poles[-1] + squares.sum())
    upper = below(own, width / 2) & (own < len(poles) - 1)  # the root lies nearer to the next pole
    near = own + upper
    low, high = np.where(upper, -width / 2, 0), np.where(upper, 0, width)
    for _ in range(64):
        middle = (low + high) / 2
        more = below(near, middle)
        low, high = np.where(more, middle, low), np.where(more, high, middle)
    return near, (low + high) / 2


def add_rank_one(values: np.ndarray, basis: np.ndarray, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending eigenvalues and eigenvectors (columns) of the same matrix plus ``vector`` times itself."""
    z, values, basis = basis.T @ vector, values.copy(), basis.copy()
    tiny = 8 * np.finfo(float).eps * max(values[-1], z @ z)
    if not tiny:
        return values, basis
    # Deflation: of equal eigenvalues one takes the whole update; those that it hardly touches stay.
    for i in np.flatnonzero(np.diff(values) <= tiny):
        length = np.hypot(z[i], z[i + 1])
        if length:
            cos, sin = z[i + 1] / length, z[i] / length
            basis[:, [i, i + 1]] = basis[:, [i, i + 1]] @ np.array([[cos, sin], [-sin, cos]])
            z[i], z[i + 1] = 0, length
    moved = np.flatnonzero(np.abs(z) * np.sqrt(z @ z) > tiny)
    if len(moved):
        poles, squares = values[moved], z[moved] ** 2
        near, offset = secular_roots(poles, squares)
        # Column j: poles minus root j.  The update that has exactly these roots gives orthogonal eigenvectors.
        away = (poles[:, None] - poles[near][None, :]) - offset[None, :]
        apart = poles[:, None] - poles[None, :]
        np.fill_diagonal(apart, 1)
        fitted = np.sqrt(np.abs(np.prod(away / apart, axis=1))) * np.sign(z[moved])
        with np.errstate(divide="ignore", invalid="ignore"):
            turn = fitted[:, None] / away
        exact = ~np.isfinite(turn).all(0)  # a root on its pole
        turn[:, exact] = np.eye(len(poles))[:, near[exact]]
        basis[:, moved] = basis[:, moved] @ (turn / np.linalg.norm(turn, axis=0))
        values[moved] = poles[near] + offset
    order = np.argsort(values, kind="stable")
    return values[order], basis[:, order]


@dataclass
class Spectrum:
    """Scatter of ``n`` vectors around their mean, as eigenvalues and eigenvectors."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    basis: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def add(self, n: int, mean: np.ndarray, parts: np.ndarray) -> None:
        """Take in ``n`` vectors with this mean, whose scatter is the sum of each part times itself."""
        between = (mean - self.mean) * np.sqrt(self.n * n / (self.n + n))  # scatter of the two means
        for part in [*parts, between]:
            self.values, self.basis = add_rank_one(self.values, self.basis, part)
        self.mean = self.mean + (mean - self.mean) * (n / (self.n + n))
        self.n += n

    def add_rows(self, rows: np.ndarray) -> None:
        """Take in vectors.  More of them than entries are first turned into as many parts as a vector has entries."""
        mean = rows.mean(0)
        centred = rows - mean
        self.add(len(rows), mean, centred if len(rows) <= rows.shape[1] else np.linalg.qr(centred, mode="r"))

    def combine(self, other: Spectrum) -> None:
        self.add(other.n, other.mean, (other.basis * np.sqrt(np.maximum(other.values, 0))).T)


#: What is returned beside the key.
COLUMNS = {"component": "int", "n": "long", "deviation": "decimal(38,0)", "whitened": "double", "explained": "double", "identity_error": "double"}
SPECTRUM = "part long, n long, mean array<double>, spread array<double>, basis array<double>"


def _spectrum_row(part: int, s: Spectrum) -> dict:
    return {"part": [part], "n": [s.n], "mean": [s.mean.tolist()], "spread": [s.values.tolist()], "basis": [s.basis.ravel().tolist()]}


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size)


def incremental_spectrum(fit: DataFrame, size: int, scratch: Scratch) -> tuple[Spectrum, list[int]]:
    """Spectrum of the vectors (``cells``, ``size`` numbers each), combined from those of all partitions, and each entry's exact sum."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        own, sums = Spectrum.empty(size), np.zeros(size, object)
        for batch in batches:
            if batch.num_rows:
                cells = _matrix(batch.column(0), size)
                sums += cells.sum(0).astype(object)
                own.add_rows(cells.astype(float))
        if own.n:
            row = _spectrum_row(TaskContext.get().partitionId(), own)
            yield pa.record_batch(row | {"sums": pa.array([sums.tolist()], pa.list_(pa.decimal128(38, 0)))})

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        total = Spectrum.empty(size)
        for r in rows.sort_values("part").itertuples():
            total.combine(Spectrum(r.n, np.array(r.mean), np.array(r.spread), np.array(r.basis).reshape(size, size)))
        return pd.DataFrame(_spectrum_row(int(rows["part"].iloc[0]) // WIDTH, total))

    level, spectra = 0, scratch.keep(map_parts(fit.select("cells"), scan, f"{SPECTRUM}, sums array<decimal(38,0)>"), f"spectra-{size}-0")
    sums = spectra.select(F.posexplode("sums").alias("place", "sum")).groupBy("place").agg(F.sum("sum").alias("sum")).orderBy("place").collect()
    while spectra.count() > 1:
        level += 1
        spectra = scratch.keep(spectra.groupBy(F.expr(f"part div {WIDTH}")).applyInPandas(merge, SPECTRUM), f"spectra-{size}-{level}")
    r = spectra.first()
    return Spectrum(r["n"], np.array(r["mean"]), np.array(r["spread"]), np.array(r["basis"]).reshape(size, size)), [int(s["sum"]) for s in sums]


@dataclass
class Whitening:
    """Components (columns), falling variances and exact sums of ``n`` distinct vectors."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total: float
    error: float

    def usable(self, most: int, total: float) -> int:
        """How many of the first components have a variance beyond rounding."""
        return int((self.variances[:most] > 1e-12 * total).sum())

    def centred(self, cells: np.ndarray) -> np.ndarray:
        """Vectors minus their mean; whole parts first, so that nothing is lost to rounding."""
        whole, rest = np.array([divmod(s, self.n) for s in self.sums]).T
        return (cells - whole.astype(np.int64)) - rest.astype(float) / self.n

    def deviations(self, cells: np.ndarray) -> list[int]:
        """Exact sums over all entries of (n * entry - sum) squared."""
        whole, rest = np.array([divmod(s, self.n) for s in self.sums], object).T
        away = cells - whole.astype(np.int64)
        if len(cells) and (int(np.abs(away).max()) + 1) ** 2 * self.n ** 2 * cells.shape[1] < 1 << 63:
            return ((away * self.n - rest.astype(np.int64)) ** 2).sum(1).tolist()
        return [sum((int(a) * self.n - r) ** 2 for a, r in zip(row, rest)) for row in away]


def covariance_in(fit: DataFrame, model: Whitening) -> np.ndarray:
    """Covariance of all vectors along the model's components, from one pass."""
    size = len(model.sums)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros((size, size))
        for batch in batches:
            along = model.centred(_matrix(batch.column(0), size)) @ model.components
            own += along.T @ along
        yield pa.record_batch({"products": [own.ravel().tolist()]})

    products = (map_parts(fit.select("cells"), scan, "products array<double>").select(F.posexplode("products").alias("place", "value"))
                .groupBy("place").agg(F.sum("value").alias("value")).collect())
    found = np.zeros(size * size)
    found[[r["place"] for r in products]] = [r["value"] for r in products]
    return found.reshape(size, size) / model.n


def fit_whitening(fit: DataFrame, size: int, components: int, scratch: Scratch) -> Whitening:
    """Components of the vectors' covariance: incremental first, then refined over all vectors until the first ones are uncorrelated."""
    start, sums = incremental_spectrum(fit, size, scratch)
    model = Whitening(start.n, sums, start.basis[:, ::-1], start.values[::-1] / start.n, 0.0, np.inf)
    for left in range(PASSES, -1, -1):
        along = covariance_in(fit, model)
        k = model.usable(components, float(np.trace(along)))
        scale = np.sqrt(model.variances[:k])
        model.error = float(np.abs(along[:k, :k] / np.outer(scale, scale) - np.eye(k)).max(initial=0))
        if not left or model.total and model.error <= PRECISION:
            return model
        values, turn = np.linalg.eigh(along)
        model = Whitening(model.n, sums, np.linalg.qr(model.components @ turn[:, ::-1])[0], values[::-1], float(np.trace(along)), np.inf)


def whiten(df: DataFrame, key: str, vector: str, components: int = 16) -> DataFrame:
    """Per row and component: its ``whitened`` value, and how the component was found.

    Vectors are compared as whole numbers, ``floor(64 * entry) + 1000000``, and
    each distinct one counts once for the components.  Columns: the key,
    ``component`` (from 1, by falling variance), ``n`` (distinct vectors),
    ``deviation`` (exact sum of (n * entry - sum of the entry) squared),
    ``whitened``, ``explained`` (share of the variance) and ``identity_error``
    (how far the whitened vectors' covariance is from the identity).

    Rows whose vector is null, empty, or has a null or non-finite entry are left
    out; repeated rows and null keys are treated like others.  Vectors of each
    length have their own components.  Directions without variance have no
    component, so a single distinct vector, like an empty table, gives no rows.
    Entries beyond +-2^33 count as that.
    """
    usable = F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    cell = lambda x: F.floor(F.greatest(F.least(x.cast("double"), F.lit(LARGEST)), F.lit(-LARGEST)) * SCALE) + SHIFT
    rows = df.where(usable).select(F.col(key).alias("record"), F.transform(vector, cell).alias("cells"))
    scratch = Scratch(df.sparkSession, "whitening")
    distinct = scratch.keep(rows.select("cells").distinct(), "distinct")
    found = [_project(rows.where(F.size("cells") == size), fit_whitening(distinct.where(F.size("cells") == size), size, components, scratch), components)
             for size in sorted(r["size"] for r in distinct.select(F.size("cells").alias("size")).distinct().collect())]
    none = rows.where("false").select("record", *[F.lit(None).cast(kind).alias(name) for name, kind in COLUMNS.items()])
    return reduce(DataFrame.unionByName, found or [none]).withColumnRenamed("record", key)


def _project(rows: DataFrame, model: Whitening, components: int) -> DataFrame:
    size, k = len(model.sums), model.usable(components, model.total)
    axes = model.components[:, :k] / np.sqrt(model.variances[:k])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            m = batch.num_rows if k else 0
            if m:
                cells, each = _matrix(batch.column(1), size), pa.array(np.repeat(np.arange(m), k))
                yield pa.record_batch([
                    batch.column(0).take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)), pa.array(np.full(m * k, model.n)),
                    pa.array(model.deviations(cells), pa.decimal128(38, 0)).take(each), pa.array((model.centred(cells) @ axes).ravel()),
                    pa.array(np.tile(model.variances[:k] / model.total, m)), pa.array(np.full(m * k, model.error))], ["record", *COLUMNS])

    kind = rows.schema["record"].dataType.simpleString()
    return map_parts(rows, project, ", ".join(f"{name} {of}" for name, of in {"record": kind, **COLUMNS}.items()))
