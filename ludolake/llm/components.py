"""Connected components of a graph of any size, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolake.llm.tables import Scratch


def _toward_smallest(links: DataFrame) -> DataFrame:
    """Point every neighbour of a node, and the node itself, to the smallest node among them.

    ``links`` has each node as ``u`` beside its neighbours ``v``.
    """
    smallest = links.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return links.join(smallest, "u")


def smallest_reachable(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Per node of ``links`` (``u``, ``v``), the smallest node that it reaches: columns ``node`` and ``component``.

    Each step first hangs a node's larger neighbours, then its smaller ones, on
    the smallest node around.  That keeps components whole, needs few steps even
    for long chains, and never gathers the neighbours of one node in one task:
    minima are combined before the shuffle and a node with many links is a
    skewed join, which Spark splits.  Nodes without links are not in the result.
    """
    edges = scratch.keep(links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links-0")
    state, step = None, 0
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _toward_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        near = _toward_smallest(large)
        small = near.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(near.select("u", F.col("m").alias("v")))
        step += 1
        edges = scratch.keep(small.where("u <> v").distinct(), f"links-{step}")
        scratch.drop(f"links-{step - 1}")
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = seen
