"""Groups of things that are linked directly or through others."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linked_groups(links: DataFrame, materialize: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Per thing in ``links`` (``left``, ``right``): ``member`` and ``first``, the smallest one that it reaches.

    Each step points all neighbours to the smallest one around, in turn for
    larger and for smaller neighbours, which takes few steps even for long chains.
    """
    edges, state, step = materialize(links.where("left <> right").select("left", "right").distinct(), "links"), None, 0
    while True:
        both = edges.unionByName(edges.select(F.col("right").alias("left"), F.col("left").alias("right")))
        least = both.groupBy("left").agg(F.least("left", F.min("right")).alias("least"))
        large = both.join(least, "left").where("right > left").select(F.col("right").alias("left"), F.col("least").alias("right")).where("left <> right").distinct()
        least = large.groupBy("left").agg(F.min("right").alias("least"))
        small = large.join(least, "left")
        edges = materialize(small.select(F.col("right").alias("left"), F.col("least").alias("right"))
                            .unionByName(least.select("left", F.col("least").alias("right"))).where("left <> right").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("left", "right").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("left").alias("member"), F.col("right").alias("first"))
        state, step = now, step + 1
