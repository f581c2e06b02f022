"""Rows whose measures, taken together, set them apart."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How often the share of rows beyond a value is halved: tails below a thousandth count alike.
HALVINGS = 10


def unusualness(df: DataFrame, measures: Sequence[str]) -> Column:
    """A column from 0 to 1: how far out a row's measures lie among those of all rows.

    A value scores a point each time the share of rows beyond it, on either side,
    is halved: one in the outer thousandth has ten.  That needs no assumption on
    how a measure is spread.  Points are squared before they are summed, so a few
    extreme measures weigh more than many slightly odd ones.  A missing measure
    scores nothing.  All rows are learned from, in one pass.
    """
    values = [F.when(~F.isnan(c), c) for c in (F.col(m).cast("double") for m in measures)]
    shares = [0.5 ** i for i in range(1, HALVINGS + 1)]
    bounds = df.agg(*[F.percentile_approx(v, [*shares, *[1 - s for s in shares]], 100_000) for v in values]).first()
    squares = []
    for value, bound in zip(values, bounds, strict=True):
        beyond = [*[value < low for low in (bound or [])[:HALVINGS]], *[value > high for high in (bound or [])[HALVINGS:]]]
        points = reduce(Column.__add__, [F.coalesce(b.cast("int"), F.lit(0)) for b in beyond], F.lit(0))
        squares.append(points * points)
    total = reduce(Column.__add__, squares)
    return total / (total + F.lit(len(squares) * HALVINGS))
