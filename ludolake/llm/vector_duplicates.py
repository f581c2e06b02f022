"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Vectors that lie close together stay close on any line.  Every vector is
projected on many random lines and their places sorted; a pair collides on a
line when one lies in the window around the other.  Pairs with as many collisions as nearly all true
pairs have are verified by their cosine.  To keep the counting near-linear, the
signs of some further projections first sort the vectors into buckets, several
times over, so that nearly all true pairs share a bucket.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolake.llm.components import smallest_reachable
from ludolake.llm.simhash import join_roots
from ludolake.llm.tables import Scratch, map_batches
from ludolake.llm.vectors import as_matrix, pack_vectors, usable, vector_lengths

#: Vectors of a bucket compared in one piece, rows of it at a time, and how many a bucket holds on average.
CUT, ROWS, BUCKET = 2048, 256, 64
#: Lines, and half the width of the window around a vector's place on a line.
LINES, HALF_WINDOW = 32, 0.5


def needed_collisions(cosine: float, recall: float) -> int:
    """The count that a pair of unit vectors at ``cosine`` reaches with probability ``recall``."""
    hit = math.erf(HALF_WINDOW / math.sqrt(2 - 2 * cosine) / math.sqrt(2))
    below = 0.0
    for count in range(LINES + 1):
        below += math.comb(LINES, count) * hit**count * (1 - hit) ** (LINES - count)
        if below > 1 - recall:
            return count
    return LINES


def count_collisions(places: np.ndarray, at: int, rows: int) -> np.ndarray:
    """On how many lines (columns of ``places``) each vector lies in the window around each of the ``rows`` vectors from ``at`` on."""
    n, own = len(places), places[at:at + rows]
    counts = np.zeros(len(own) * n, np.int64)
    for line, centres in zip(places.T, own.T, strict=True):
        order = np.argsort(line)
        first, end = (np.searchsorted(line[order], centres + edge, side) for edge, side in ((-HALF_WINDOW, "left"), (HALF_WINDOW, "right")))
        inside = end - first
        # The places of all windows, one window after the other.
        found = np.arange(inside.sum()) + np.repeat(first - np.cumsum(inside) + inside, inside)
        counts += np.bincount(np.repeat(np.arange(len(own)) * n, inside) + order[found], minlength=len(counts))
    return counts.reshape(len(own), n)


def link_similar_vectors(df: DataFrame, key: str, vector: str, cosine: float = 0.95, recall: float = 0.999) -> DataFrame:
    """Per row: the key, ``n_links`` (other rows at ``cosine`` or more) and ``component_id`` (smallest key reachable by links).

    A pair exactly at ``cosine`` is found with a probability of about ``recall``,
    closer ones more surely; nothing below is linked.  Vectors are compared with
    those of their own length.  Rows whose key or vector is null, or whose vector
    is zero or not finite, have no links and their own key as component.  Repeated
    rows link like others; an empty table gives no rows.
    """
    known, fit = df.where(F.col(key).isNotNull()), F.col(key).isNotNull() & usable(vector)
    rest = df.where(~fit).select(key, F.lit(0).cast("long").alias("n_links"), F.col(key).alias("component_id"))
    return reduce(DataFrame.unionByName, [*(_linked(known, key, vector, n, cosine, recall) for n in vector_lengths(known, vector)), rest])


def _linked(df: DataFrame, key: str, vector: str, n: int, cosine: float, recall: float) -> DataFrame:
    scratch = Scratch(df.sparkSession, "vectors")
    packed, dtype = pack_vectors(df, key, vector, n)
    packed = scratch.keep(packed, "packed")
    # Equal vectors are compared once and weigh as many links as they have rows.
    distinct = scratch.keep(packed.groupBy("vector").agg(F.min("record").cast("long").alias("record"), F.count("*").alias("copies")), "distinct")
    bits = max(1, math.ceil(math.log2(max(2, distinct.count() / BUCKET))))
    agree = (1 - math.acos(cosine) / math.pi) ** bits
    tables = math.ceil(math.log(1 - recall) / math.log(1 - agree))
    needed = needed_collisions(cosine, recall)

    def projections() -> tuple[np.ndarray, np.ndarray]:
        draw = np.random.default_rng(5)
        return draw.normal(size=(n, tables * bits)), draw.normal(size=(n, LINES))

    def bucket_numbers(units: np.ndarray, sides: np.ndarray) -> np.ndarray:
        signs = (units @ sides > 0).reshape(len(units), tables, bits)
        return (signs * (1 << np.arange(bits, dtype=np.int64))).sum(2)

    def sort_in(batch: pa.RecordBatch) -> pa.RecordBatch:
        points = as_matrix(batch.column(0), dtype, n)
        numbers = bucket_numbers(points, projections()[0])
        rows = pa.array(np.repeat(np.arange(len(points)), tables))
        return pa.record_batch([pa.array((numbers + (np.arange(tables) << bits)).ravel()), *[c.take(rows) for c in batch.columns]],
                               ["bucket", *batch.schema.names])

    members = scratch.keep(map_batches(distinct, sort_in, "bucket long, vector binary, record long, copies long"), "buckets")
    cuts = (members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
            .select("bucket", F.ceil(F.col("n") / CUT).cast("int").alias("cuts")))
    own = F.pmod(F.xxhash64("record"), F.col("cuts")).cast("int")
    pieces = (members.join(cuts, "bucket").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
              .groupBy("bucket", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
              .agg(F.collect_list(F.struct("vector", "record", "copies", "own")).alias("members"))
              .select("bucket", (F.col("a") != F.col("b")).alias("across"), "members"))

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        sides, lines = projections()
        out = []
        for bucket, across, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
            points, record, copies, own_cut = found.values.flatten()
            record, copies, own_cut = record.to_numpy(), copies.to_numpy(), own_cut.to_numpy()
            units = as_matrix(points, dtype, n)
            numbers = bucket_numbers(units, sides)[:, :bucket >> bits]  # of the tables before this one
            units /= np.linalg.norm(units, axis=1, keepdims=True)
            places = (units @ lines).astype(np.float32)
            links, roots = np.zeros(len(units), np.int64), np.arange(len(units))
            for at in range(0, len(units), ROWS):
                part = slice(at, at + ROWS)
                near = count_collisions(places, at, ROWS) >= needed
                near[np.arange(len(near)), np.arange(at, at + len(near))] = False
                if across:
                    near &= own_cut[part, None] != own_cut
                row, other = np.nonzero(near)
                if len(row):
                    hit = (units[part] @ units.T)[row, other] >= cosine
                    row, other = row[hit] + at, other[hit]
                    # A pair counts in the first table where it shares a bucket.
                    for a in range(0, len(row), 100_000):
                        r, o = row[a:a + 100_000], other[a:a + 100_000]
                        new = ~(numbers[r] == numbers[o]).any(1)
                        links += np.bincount(r[new], copies[o[new]], len(units)).astype(np.int64)
                        roots = join_roots(roots, r[new], o[new])
            linked = np.flatnonzero(links)
            out.append((record[linked], links[linked], record[roots[linked]]))
        return pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], ["record", "links", "root"])

    found = scratch.keep(map_batches(pieces, compare, "record long, links long, root long"), "found")
    links = found.groupBy("record").agg(F.sum("links").alias("links"))
    reached = smallest_reachable(found.select(F.col("record").alias("u"), F.col("root").alias("v")), scratch)
    groups = (distinct.join(links, "record", "left").join(reached, F.col("record") == F.col("node"), "left")
              .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "record").alias("component_id")))
    linked = packed.join(groups, "vector").select(F.col("record").alias(key), "n_links", "component_id")
    return linked.withColumn("component_id", F.col("component_id").cast(df.schema[key].dataType))
