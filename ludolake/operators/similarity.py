"""Pairs of similar sets, found without comparing all pairs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def character_triples(text: Column) -> Column:
    """The distinct runs of three characters of a text; a shorter text is its own triple."""
    runs = F.transform(F.sequence(F.lit(1), F.length(text) - 2), lambda i: F.substring(text, i, F.lit(3)))
    return F.when(F.length(text) < 3, F.array(text)).otherwise(F.array_distinct(runs))


def similar_sets(sets: DataFrame, key: str, items: str, share: float, materialize: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Pairs ``left`` < ``right`` of keys whose sets have ``share`` or more of all their items in common, and that ``share``.

    Items are put in one order, by their hashes.  If ``a`` and ``b`` items have ``c``
    in common, at least ``3c - a - b + 1`` of these are neighbours in both sets, the
    ends included.  So sets that share half of their items or more have neighbours in
    common, which are far rarer than single items; below half, single items are used.

    Of these signs, the rarest of each set are enough to meet.  Sets that meet are
    told apart by 128 bits each at once, so few pairs are ever written.  ``key`` must
    be unique.
    """
    near = share >= 0.5
    hashes = F.array_sort(F.transform(items, lambda item: F.xxhash64(item))).alias("hashes")
    numbered = materialize(sets.select(F.monotonically_increasing_id().alias("id"), F.col(key).alias("key"), F.col(items).alias("items"), hashes), "numbered_sets")
    # An item sets one bit, so sets differ in no more bits than items.
    bits = [F.expr(f"aggregate(hashes, 0L, (bits, h) -> bits | IF(h & 64 = {half}, shiftleft(1L, CAST(h & 63 AS INT)), 0L))").alias(name) for name, half in (("low", 0), ("high", 64))]
    signs = F.expr("transform(sequence(0, size(hashes)), i -> xxhash64(coalesce(get(hashes, i - 1), 0L), coalesce(get(hashes, i), 1L)))") if near else F.col("hashes")
    each = numbered.select("id", F.size("hashes").alias("size"), *bits, F.explode(signs).alias("sign"))
    seen = each.groupBy("sign").agg(F.count("*").alias("sets"))
    ordered = each.join(seen, "sign").groupBy("id", "size", "low", "high").agg(F.array_sort(F.collect_list(F.struct("sets", "sign"))).alias("signs"))
    # Rounding must not shorten the part that is compared.
    spare = F.col("size") - F.ceil(F.col("size") * (2 * share - 1 if near else share) - 1e-9).cast("int") + 1
    first = materialize(ordered.select("id", "size", "low", "high", F.explode(F.slice("signs.sign", F.lit(1), spare)).alias("sign")), "rare_signs")
    apart = F.bit_count(F.col("l.low").bitwiseXOR(F.col("r.low"))) + F.bit_count(F.col("l.high").bitwiseXOR(F.col("r.high")))
    both_sizes = F.col("l.size") + F.col("r.size")
    met = materialize(first.alias("l").join(first.alias("r"), (F.col("l.sign") == F.col("r.sign")) & (F.col("l.id") < F.col("r.id"))
                                            & (F.least("l.size", "r.size") >= F.greatest("l.size", "r.size") * share - 1e-9)
                                            & (apart <= both_sizes * ((1 - share) / (1 + share)) + 1e-9))
                      .select(F.col("l.id").alias("one"), F.col("r.id").alias("other")).distinct(), "met_sets")
    both = (met.join(numbered.select(F.col("id").alias("one"), F.col("key").alias("a"), F.col("items").alias("a_items")), "one")
            .join(numbered.select(F.col("id").alias("other"), F.col("key").alias("b"), F.col("items").alias("b_items")), "other"))
    common = F.size(F.array_intersect("a_items", "b_items"))
    return both.select(F.least("a", "b").alias("left"), F.greatest("a", "b").alias("right"),
                       (common / (F.size("a_items") + F.size("b_items") - common)).alias("share")).where(F.col("share") >= share)
