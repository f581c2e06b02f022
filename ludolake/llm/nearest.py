"""Nearest neighbours along shifted space-filling curves, with an exact check.

Vectors are projected to a few dimensions and put in the order of a Hilbert
curve, several times with other projections and shifts.  Spark sorts each
order by ranges of its keys; around a query, the window of neighbouring keys
holds its candidates, and the windows of all curves are merged and reranked.

The neighbours found there also give every query a distance within which its
true ones must lie.  The rows of the first curve are kept in blocks, each with a
centre and a radius; an exact check of the blocks that can hold something nearer
adds what the windows missed.  Where vectors form groups, few blocks are left to compare;
where they have no structure, no order can tell near from far and most are.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ludolake.llm.tables import Scratch, map_batches
from ludolake.llm.vectors import as_matrix, pack_vectors, vector_lengths

#: Rows of a block, queries compared at once with it, and window rows on either side of a query.
BLOCK, QUERIES, WINDOW = 2048, 512, 400
BITS = 8


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of each point (rows of ``bits``-bit coordinates) on the Hilbert curve.

    From the highest bit down, a coordinate with the bit set mirrors the low bits
    of the first one, and one without it swaps them; a Gray code then orders the
    cells.  Dimensions times bits must be below 64.
    """
    x = points.astype(np.int64).T.copy()
    dims = len(x)
    for high in range(bits - 1, 0, -1):
        bit, low = 1 << high, (1 << high) - 1
        for d in range(dims):
            on = (x[d] & bit) != 0
            swap = np.where(on, 0, (x[0] ^ x[d]) & low)
            x[0] ^= np.where(on, low, swap)
            x[d] ^= swap
    for d in range(1, dims):
        x[d] ^= x[d - 1]
    turn = np.zeros_like(x[0])
    for high in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << high), (1 << high) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for high in range(bits - 1, -1, -1):
        for d in range(dims):
            key = key << 1 | (x[d] >> high & 1)
    return key


def _closest(queries: np.ndarray, rows: np.ndarray, within: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (query, row, distance) no further apart than the query's ``within``; distances come from the differences."""
    squares = (queries**2).sum(1)[:, None] + (rows**2).sum(1) - 2 * queries @ rows.T
    q, r = np.nonzero(squares <= within[:, None] ** 2 + 1e-9 * (1 + squares.max(initial=0)))
    distance = np.concatenate([np.sqrt(((queries[q[a:a + 100_000]] - rows[r[a:a + 100_000]]) ** 2).sum(1)) for a in range(0, max(1, len(q)), 100_000)])
    return q, r, distance


def _first(owner: np.ndarray, distance: np.ndarray, record: np.ndarray, k: int) -> np.ndarray:
    """Positions of each owner's ``k`` smallest (distance, record)."""
    order = np.lexsort((record, distance, owner))
    starts = np.flatnonzero(np.diff(owner[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[place < k]


def nearest_neighbours(df: DataFrame, key: str, vector: str, is_query: Column, k: int = 10, curves: int = 4, dims: int = 6, exact: bool = True) -> DataFrame:
    """The ``k`` nearest rows of every query (``is_query``: a condition on the column ``record``, the key): ``query_id``, ``rank`` from 1, the key and ``score``, the Euclidean distance.

    Ties go to the smaller key.  Keys are whole numbers; rows with a null key or
    an unusable vector (see :func:`~ludolake.llm.vectors.usable`) take no part,
    and vectors are compared with those of their own length.  A repeated row
    counts once; of several vectors with one key, the nearest counts.  With fewer
    candidates than ``k``, all are returned; an empty table gives no rows.  Without
    ``exact``, the windows alone decide, which spares comparing blocks.
    """
    known = df.where(F.col(key).isNotNull())
    return reduce(DataFrame.unionByName, [_neighbours(known, key, vector, n, is_query, k, curves, dims, exact) for n in vector_lengths(known, vector)])


def _neighbours(df: DataFrame, key: str, vector: str, n: int, is_query: Column, k: int, curves: int, dims: int, exact: bool) -> DataFrame:
    scratch = Scratch(df.sparkSession, "nearest")
    packed, dtype = pack_vectors(df, key, vector, n)
    packed = packed.distinct()
    # Of equal vectors, only the first k + 1 can be among anyone's k nearest; queries stay.
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("record"))
    rows = scratch.keep(packed.withColumn("query", F.coalesce(is_query, F.lit(False))), "rows")
    candidates = rows.withColumn("copy", copy).where(F.col("copy") <= k + 1).select("record", "vector", F.lit(True).alias("candidate"))
    marked = scratch.keep(candidates.join(rows.where("query").select("record", "vector", "query"), ["record", "vector"], "full")
                          .select("record", "vector", F.coalesce("candidate", F.lit(False)).alias("candidate"), F.coalesce("query", F.lit(False)).alias("query")), "marked")
    draw = np.random.default_rng(11)
    axes, shifts = draw.normal(size=(curves, n, dims)) , draw.random((curves, dims))

    def order(batch: pa.RecordBatch) -> pa.RecordBatch:
        points = as_matrix(batch.column(1), dtype, n)
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        keys = [hilbert_keys(np.clip((points @ axes[c] / 8 + 0.5 + (shifts[c] - 0.5) / 4) * (1 << BITS), 0, (1 << BITS) - 1)) for c in range(curves)]
        rows = np.tile(np.arange(len(points)), curves)
        return pa.record_batch([pa.array(np.repeat(np.arange(curves, dtype=np.int32), len(points))), pa.array(np.concatenate(keys)),
                                *[c.take(pa.array(rows)) for c in batch.columns]], ["curve", "place", *batch.schema.names])

    kind = "record long, vector binary, candidate boolean, query boolean"
    placed = (map_batches(marked.withColumn("record", F.col("record").cast("long")), order, f"curve int, place long, {kind}")
              .repartitionByRange("curve", "place", "record").sortWithinPartitions("curve", "place", "record"))
    placed = scratch.keep(placed, "placed")

    def search(batch: pa.RecordBatch) -> pa.RecordBatch:
        points, record = as_matrix(batch.column(1), dtype, n), batch.column(0).to_numpy()
        candidate, found = batch.column(2).to_numpy(zero_copy_only=False), []
        for at in np.flatnonzero(batch.column(3).to_numpy(zero_copy_only=False)):
            near = np.arange(max(0, at - WINDOW), min(len(points), at + WINDOW + 1))
            near = near[candidate[near] & (record[near] != record[at])]
            distance = np.sqrt(((points[near] - points[at]) ** 2).sum(1))
            best = np.lexsort((record[near], distance))[:k]
            found.append((np.full(len(best), record[at]), record[near[best]], distance[best]))
        parts = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        return pa.record_batch([pa.array(x) for x in parts], ["query_id", "other", "score"])

    pairs = "query_id long, other long, score double"
    columns = ["record", "vector", "candidate", "query"]
    ranked = Window.partitionBy("query_id").orderBy("score", "other")

    def first_k(found: DataFrame) -> DataFrame:
        nearest = found.groupBy("query_id", "other").agg(F.min("score").alias("score"))
        return nearest.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "other", "score")

    windows = scratch.keep(first_k(map_batches(placed.select(*columns), search, pairs)), "windows")
    if not exact:
        return windows.withColumnRenamed("other", key)
    reach = windows.where(F.col("rank") == k).select(F.col("query_id").alias("record"), F.col("score").alias("within"))

    def pack_blocks(size: int, with_reach: bool):
        def pack(batch: pa.RecordBatch) -> pa.RecordBatch:
            out = []
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                within = part.column(2).to_numpy() if with_reach else np.empty(0)
                out.append((part.column(0).to_numpy().tobytes(), b"".join(part.column(1).to_pylist()), within.tobytes()))
            return pa.record_batch([pa.array(x, pa.binary()) for x in zip(*out, strict=True)], ["records", "vectors", "within"])
        return pack

    block = "records binary, vectors binary, within binary"
    blocks = map_batches(placed.where("curve = 0 and candidate").select("record", "vector"), pack_blocks(BLOCK, False), block).drop("within")
    asked = placed.where("curve = 0 and query").select("record", "vector").join(reach, "record", "left").select("record", "vector", F.coalesce("within", F.lit(float("inf"))))
    asked = scratch.keep(map_batches(asked, pack_blocks(QUERIES, True), block).select(F.col("records").alias("asked"), F.col("vectors").alias("points"), "within"), "asked")

    def check(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for records, vectors, asked_records, points, within in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            record, rows = np.frombuffer(records, np.int64), as_matrix([vectors], dtype, n)
            query, at, reach_of = np.frombuffer(asked_records, np.int64), as_matrix([points], dtype, n), np.frombuffer(within, np.float64)
            centre = rows.mean(0)
            radius = np.sqrt(((rows - centre) ** 2).sum(1).max())
            open_ = np.flatnonzero(np.sqrt(((at - centre) ** 2).sum(1)) - radius <= reach_of * (1 + 1e-9) + 1e-12)
            q, r, distance = _closest(at[open_], rows, reach_of[open_])
            other = record[r] != query[open_[q]]
            q, r, distance = q[other], r[other], distance[other]
            best = _first(q, distance, record[r], k)
            found.append((query[open_[q[best]]], record[r[best]], distance[best]))
        return pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["query_id", "other", "score"])

    # The stated queries against all rows: a row here is a block of vectors.
    checked = map_batches(blocks.crossJoin(asked), check, pairs)
    return first_k(windows.drop("rank").unionByName(checked)).withColumnRenamed("other", key)
