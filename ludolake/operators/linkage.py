"""Which records of two tables are the same thing, judged by how well their attributes agree."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def chance_agreement(left: DataFrame, right: DataFrame, attribute: str) -> float:
    """How often two records of different things agree in an attribute: the chance that any two known values are equal."""
    def shares(df: DataFrame, name: str) -> DataFrame:
        return df.where(F.col(attribute).isNotNull()).groupBy(attribute).agg(F.count("*").alias(name))

    a, b = shares(left, "a"), shares(right, "b")
    both = a.join(b, attribute).agg(F.sum(F.col("a").cast("double") * F.col("b"))).first()[0] or 0.0
    pairs = (a.agg(F.sum("a")).first()[0] or 0) * (b.agg(F.sum("b")).first()[0] or 0)
    return min(max(both / pairs if pairs else 0.5, 1e-6), 0.99)


def learn_weights(patterns: list[tuple[int, tuple[int | None, ...], int]], chance: list[float], steps: int = 100) -> dict[tuple, float]:
    """Probability that a pair is a match, per pattern, by expectation-maximisation.

    A pattern is (title level, agreement of each attribute: 1, 0 or None if
    unknown, number of pairs).  How often attributes agree by chance is given; how
    often they do in matches, how matches and others spread over the title levels,
    and the share of matches are learned.  Unknown attributes say nothing.
    """
    levels = sorted({level for level, _, _ in patterns})
    of = np.array([levels.index(level) for level, _, _ in patterns])
    agree = np.array([[np.nan if a is None else a for a in own] for _, own, _ in patterns], float).reshape(len(patterns), len(chance))
    count = np.array([n for _, _, n in patterns], float)
    known, agrees = ~np.isnan(agree), np.nan_to_num(agree)
    in_match, other = np.full(len(chance), 0.9), np.array(chance)
    spread = np.stack([np.arange(1.0, len(levels) + 1), np.arange(len(levels), 0, -1.0)])  # the better level speaks for a match
    spread, share = spread / spread.sum(1, keepdims=True), 0.5

    def likelihood(rate: np.ndarray) -> np.ndarray:
        return np.where(known, np.where(agrees == 1, rate, 1 - rate), 1).prod(1)

    for _ in range(steps):
        match, rest = share * spread[0][of] * likelihood(in_match), (1 - share) * spread[1][of] * likelihood(other)
        sure = match / (match + rest)
        weight = count * sure
        share = min(max(weight.sum() / count.sum(), 1e-6), 1 - 1e-6)
        in_match = np.clip(((weight[:, None] * agrees * known).sum(0) + 0.9) / ((weight[:, None] * known).sum(0) + 1), 0.5, 0.9999)
        spread = np.stack([np.bincount(of, w, len(levels)) + 0.5 for w in (weight, count - weight)])
        spread /= spread.sum(1, keepdims=True)
    return {(level, *own): float(p) for (level, own, _), p in zip(patterns, sure)}


def agreement(left: Column, right: Column) -> Column:
    """1 if two values are equal, 0 if not, null if either is missing."""
    return (left == right).cast("int")


def match_records(pairs: DataFrame, left: DataFrame, right: DataFrame, attributes: list[str], least: float = 0.5) -> DataFrame:
    """One-to-one matches ``left_key``, ``right_key`` and ``probability`` among candidate pairs.

    ``pairs`` has both keys, ``level`` (how well titles agree), ``tie`` (an order
    of pairs that are equally likely) and each attribute's agreement.  Only the
    counts of the patterns reach the driver.
    """
    counted = pairs.groupBy("level", *attributes).count().collect()
    if not counted:
        return pairs.select("left_key", "right_key", F.lit(0.0).alias("probability"))
    weights = learn_weights([(r["level"], tuple(r[a] for a in attributes), r["count"]) for r in counted], [chance_agreement(left, right, a) for a in attributes])
    table = pairs.sparkSession.createDataFrame([(*pattern, p) for pattern, p in weights.items()],
                                               ", ".join(f"{c} int" for c in ["level", *attributes]) + ", probability double")
    same = [pairs[c].eqNullSafe(table[c]) for c in ["level", *attributes]]
    likely = pairs.join(F.broadcast(table), same).where(F.col("probability") >= least).select("left_key", "right_key", "tie", "probability", pairs["level"])
    order = F.struct("probability", "level", "tie")
    best = likely.groupBy("left_key").agg(F.max_by(F.struct("right_key", "probability", "level", "tie"), order).alias("best")).select("left_key", "best.*")
    return (best.groupBy("right_key").agg(F.max_by(F.struct("left_key", "probability"), order).alias("best"))
            .select("best.left_key", "right_key", "best.probability"))
