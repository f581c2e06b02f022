"""Deduplication, duplicate reports and dense surrogate keys.

"Keep the first row per key" is written as an aggregate (``min`` of a struct
led by the ordering columns), not as a window: the aggregate combines map-side,
so a key holding a third of all rows is reduced before the shuffle instead of
landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("ingest_seq",),
               descending: bool = False) -> DataFrame:
    """One row per ``keys``: the row with the smallest (or greatest) ``order`` values.

    Null keys form one group, as in pandas ``drop_duplicates``.  Column order
    of ``df`` is preserved.
    """
    keys, order = list(keys), list(order)
    payload = [c for c in df.columns if c not in keys and c not in order]
    if not payload and len(order) == 1:
        # Nothing to carry along: a plain min/max runs as a hash aggregate.
        pick_one = F.max(order[0]) if descending else F.min(order[0])
        return df.groupBy(*keys).agg(pick_one.alias(order[0])).select(*df.columns)
    packed = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                      *[F.col(c) for c in payload])
    pick = F.max(packed) if descending else F.min(packed)
    out = df.groupBy(*keys).agg(pick.alias("__first"))
    cols = []
    for c in df.columns:
        if c in keys:
            cols.append(F.col(c))
        elif c in order:
            cols.append(F.col(f"__first.o{order.index(c)}").alias(c))
        else:
            cols.append(F.col(f"__first.{c}").alias(c))
    return out.select(*cols)


def keep_first_in_sequence(df: DataFrame, key_sequence: Sequence[Sequence[str]],
                           order: Sequence[str] = ("ingest_seq",)) -> DataFrame:
    """Apply :func:`keep_first` for one key after another (not on the key tuple)."""
    for keys in key_sequence:
        df = keep_first(df, keys, order)
    return df


def distinct_rows(df: DataFrame, ignore: Sequence[str] = ("ingest_seq",)) -> DataFrame:
    """Drop exact duplicates, comparing every column except ``ignore``; the first by ``ignore`` survives."""
    data = [c for c in df.columns if c not in ignore]
    if not ignore:
        return df.distinct()
    return keep_first(df, data, list(ignore))


def union_padded(frames: Sequence[DataFrame]) -> DataFrame:
    """SQL ``UNION`` by column name: narrower frames are padded with NULL, then duplicates dropped."""
    return append_batches(frames).distinct()


def append_batches(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name (``UNION ALL``), padding missing columns with NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def duplicate_groups(df: DataFrame, ignore: Sequence[str] = ("ingest_seq",),
                     order: str = "ingest_seq", materialize=None, telling: Sequence[str] = ()) -> DataFrame:
    """Groups of two or more rows equal on every column except ``ignore``.

    Returns the group's columns, ``copies`` and ``first_<order>``; nulls are
    equal to nulls because grouping treats them as one value.

    With ``materialize`` (see :func:`dense_rank_ids`), rows are first counted by
    a 64-bit hash, and whole rows are compared only where a hash repeats.
    ``telling`` names columns that already differ between most rows; then just
    these are read and hashed, instead of all.
    """
    data = [c for c in df.columns if c not in ignore]
    if materialize is not None:
        hashed = F.xxhash64(*(telling or data)).alias("__hash")
        repeated = (df.groupBy(hashed).agg(F.count(F.lit(1)).alias("__rows"))
                    .filter("__rows > 1").select("__hash"))
        # Once written, its size is known, and a small table is broadcast instead of moving every row.
        repeated = materialize(repeated, "repeated_hashes")
        df = df.select("*", hashed).join(repeated, "__hash", "left_semi").drop("__hash")
    return (df.groupBy(*data)
            .agg(F.count(F.lit(1)).alias("copies"), F.min(order).alias(f"first_{order}"))
            .filter(F.col("copies") > 1))


def dense_rank_ids(df: DataFrame, order: Sequence[str], id_col: str, materialize,
                   ties: bool = False) -> DataFrame:
    """Add ``id_col`` = the 1-based rank of ``order``.

    Scales without a single-partition window: rows are range-partitioned and
    sorted on ``order``; each row's position inside its partition comes from
    ``monotonically_increasing_id``; the sorted rows are materialised (so both
    passes see the same partitions); then a per-partition count (one row per
    partition) gives each partition's offset, joined back by broadcast.

    ``order`` should be (nearly) unique, as for surrogate keys: equal keys
    share one range partition.  Without ``ties`` equal keys get consecutive
    ranks in any order (``ROW_NUMBER``); with ``ties=True`` they share the rank
    of their first row (``RANK``), from a window on the rank keys that the
    range partitioning already satisfies, so it adds no shuffle.

    ``materialize`` is a callable ``(DataFrame, label) -> DataFrame`` that
    writes its input and reads it back.
    """
    order = list(order)
    # No fixed partition count: AQE sizes the range shuffle from the data and
    # may only merge adjacent ranges, which keeps the global order intact.
    sorted_rows = (df.repartitionByRange(*order)
                   .sortWithinPartitions(*order)
                   .withColumn("__part", F.spark_partition_id())
                   .withColumn("__pos", F.monotonically_increasing_id()))
    if ties:
        sorted_rows = sorted_rows.withColumn("__pos", F.min("__pos").over(Window.partitionBy(*order)))
    stored = materialize(sorted_rows, f"ranked_{id_col}")
    # Position within the partition: the low 33 bits of the generated id.
    stored = stored.withColumn("__pos", F.col("__pos") - F.shiftleft(F.col("__part").cast("bigint"), 33))
    sizes = stored.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.select(
        "__part",
        (F.sum("__size").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"))
    # ``offsets`` has one row per partition, so broadcasting it is bounded.
    ranked = stored.join(F.broadcast(offsets), "__part")
    return ranked.select(
        (F.coalesce(F.col("__offset"), F.lit(0)) + F.col("__pos") + 1).alias(id_col), *df.columns)
