"""Vectors as fixed-width bytes, which Spark moves and groups more cheaply than arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.llm.tables import map_batches


def usable(vector: str) -> Column:
    """Whether a vector is neither null nor zero and has finite numbers only."""
    values = F.col(vector)
    return F.coalesce(values.isNotNull() & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists(values, lambda x: x != 0), F.lit(False))


def vector_lengths(df: DataFrame, vector: str) -> list[int]:
    """The lengths that usable vectors of the table have; 1 for a table without any."""
    return sorted(r["n"] for r in df.where(usable(vector)).select(F.size(vector).alias("n")).distinct().collect()) or [1]


def pack_vectors(df: DataFrame, key: str, vector: str, n: int) -> tuple[DataFrame, np.dtype]:
    """Rows ``record`` (the key) and ``vector`` (bytes) for the usable vectors of ``n`` numbers, with the numbers' type."""
    dtype = np.dtype("<f4" if df.schema[vector].dataType.elementType.simpleString() == "float" else "<f8")
    fit = df.where(usable(vector) & (F.size(vector) == n)).select(F.col(key).alias("record"), F.col(vector).alias("vector"))

    def pack(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = batch.column(1).flatten().to_numpy().astype(dtype).reshape(-1, n) + dtype.type(0)  # one zero, not two
        return pa.record_batch([batch.column(0), pa.array([r.tobytes() for r in rows], pa.binary())], ["record", "vector"])

    return map_batches(fit, pack, f"record {df.schema[key].dataType.simpleString()}, vector binary"), dtype


def as_matrix(vectors: pa.Array | list[bytes], dtype: np.dtype, n: int) -> np.ndarray:
    """The vectors as rows, in double precision."""
    rows = vectors.to_pylist() if isinstance(vectors, pa.Array) else vectors
    return np.frombuffer(b"".join(rows), dtype).reshape(-1, n).astype(np.float64)
