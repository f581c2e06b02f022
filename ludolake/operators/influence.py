"""Scores that the two sides of a graph pass on to each other."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Steps after which the next start is put together from the steps so far.
STEPS = 5


def influence_scores(links: DataFrame, materialize: Callable[[DataFrame, str], DataFrame], passed: float = 0.85, tolerance: float = 1e-10) -> tuple[DataFrame, DataFrame]:
    """``score`` per ``left`` and per ``right`` node of ``links``, which has one row for each linked pair.

    A left node passes its score on in proportion to ``to_right``, a right one in
    proportion to ``to_left``, or evenly if all are 0.  Of the score received, the
    share ``passed`` counts; the rest is the same for each node.  All scores sum to 1.

    Each step is written, so a lost executor costs one step.  After a few steps,
    the mix of them with the smallest remaining change is the next start, which
    needs far fewer steps than going on from the last one.
    """
    def share(weight: str, node: str) -> F.Column:
        total = F.sum(weight).over(Window.partitionBy(node))
        return F.when(total > 0, F.col(weight) / total).otherwise(1 / F.count("*").over(Window.partitionBy(node)))

    shares = materialize(links.select("left", "right", share("to_right", "left").alias("to_right"), share("to_left", "right").alias("to_left")), "shares")
    n = sum(shares.select(side).distinct().count() for side in ("left", "right"))
    own = F.lit((1 - passed) / max(n, 1))

    def received(scores: DataFrame, score: str, giver: str, taker: str) -> DataFrame:
        return (shares.join(scores.select(giver, F.col(score).alias("given")), giver).groupBy(taker)
                .agg((own + F.sum(F.col("given") * F.col(f"to_{taker}")) * passed).alias("score")))

    scores, change = shares.select("right").distinct().withColumn("s0", F.lit(1 / max(n, 1))), 1.0
    while n and change > tolerance:
        for i in range(STEPS):
            after = received(received(scores, f"s{i}", "right", "left"), "score", "left", "right")
            scores = materialize(scores.join(after.withColumnRenamed("score", f"s{i + 1}"), "right"), "scores")
        moves = [F.col(f"s{i + 1}") - F.col(f"s{i}") for i in range(STEPS)]
        products = scores.agg(F.sum(F.abs(moves[-1])), *[F.sum(a * b) for a in moves for b in moves]).first()
        change, gram = products[0], np.array(products[1:]).reshape(STEPS, STEPS)
        mix = np.linalg.lstsq(gram / (np.trace(gram) or 1), np.ones(STEPS), rcond=1e-14)[0]
        mix = mix / mix.sum() if change > tolerance else np.eye(STEPS)[-1]
        scores = scores.select("right", sum(F.col(f"s{i + 1}") * float(m) for i, m in enumerate(mix)).alias("s0"))
    return received(scores, "s0", "right", "left"), scores.withColumnRenamed("s0", "score")
