"""Weighted rendezvous hashing of records to shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.llm.tables import Scratch, number_rows


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard of a key, from 0: the one with the smallest exponential draw.

    Key and shard number give a uniform draw u, and -ln(u) / weight is compared
    over all shards, so a shard wins in proportion to its weight.  A key's draws
    do not depend on the other shards: a new shard takes keys only into itself,
    and a removed one gives away only its own.  A null key counts as a key.
    """
    def draw(shard: int) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key.cast("string"), F.lit(shard)), 11)
        return -F.log((bits.cast("double") + 0.5) / float(1 << 53)) / float(weights[shard])

    return F.array_min(F.array(*[F.struct(draw(s).alias("draw"), F.lit(s).alias("shard"))
                                 for s in range(len(weights))]))["shard"]


def shard_records(df: DataFrame, key: str, text: str, weights: Sequence[float] = (1.0,) * 8,
                  added_weight: float = 1.0) -> DataFrame:
    """Place every record in a shard and number the records of each shard from 0.

    Returns the key, ``size`` (UTF-8 bytes of the text plus 1 for the record's
    end), ``text_crc32``, ``shard``, ``slot`` and ``grown_shard``, the shard once
    one more of ``added_weight`` exists.  A null text counts as empty; repeated
    keys share their shard and get slots of their own; an empty table gives an
    empty result.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    placed = df.select(
        F.col(key), (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body.cast("binary")).alias("text_crc32"),
        rendezvous_shard(F.col(key), weights).alias("shard"),
        rendezvous_shard(F.col(key), [*weights, added_weight]).alias("grown_shard"),
        F.monotonically_increasing_id().alias("_row"))
    # Row numbers hold only for the run that makes them, hence the written copy.
    kept = Scratch(df.sparkSession, "shards").keep(placed, "placed")
    numbered = number_rows(kept.withColumn("_part", F.shiftright("_row", 33)), "shard", "_part", "_row", "slot")
    return numbered.select(key, "size", "text_crc32", "shard", "slot", "grown_shard")
