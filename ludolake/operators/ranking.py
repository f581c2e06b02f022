"""Sorting and top-k per group without holding a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ludolake.operators.dedup import dense_rank_ids


def sort_rows(df: DataFrame, keys: Sequence[tuple[str, bool]]) -> DataFrame:
    """Total order with PostgreSQL's null placement: nulls last ascending, first descending."""
    return df.orderBy(*[F.col(k).asc_nulls_last() if asc else F.col(k).desc_nulls_first() for k, asc in keys])


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k_max: int,
                    rank_col: str = "rank", salts: int = 0, salt_key: Sequence[str] = ()) -> DataFrame:
    """Rows ranked 1..k_max within each group by ``order`` (a total order), with ``rank_col``.

    A ``row_number`` filtered to ``<= k_max`` plans as a partial
    ``WindowGroupLimit`` before the exchange: every map task ships at most
    ``k_max`` rows per group, so a group holding a third of all rows is cut down
    before the shuffle.  ``salts`` adds an explicit first stage over
    (group, hash of ``salt_key`` modulo ``salts``) for sessions where that
    optimisation is switched off.  No row is dropped before it is ranked.
    """
    groups = list(groups)
    if salt_key and salts > 1:
        salted = df.withColumn("__salt", F.pmod(F.xxhash64(*[F.col(c) for c in salt_key]), F.lit(salts)))
        w1 = Window.partitionBy(*groups, "__salt").orderBy(*order)
        df = salted.withColumn("__r1", F.row_number().over(w1)).filter(F.col("__r1") <= k_max).drop("__r1", "__salt")
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= k_max)


def preview(df: DataFrame, keys: Sequence[tuple[str, bool]], n: int = 5) -> DataFrame:
    """The first ``n`` rows in a stated order (a bounded top-k)."""
    return sort_rows(df, keys).limit(n)


def distinct_values(df: DataFrame, expr, alias: str = "value") -> DataFrame:
    """The sorted domain of a column or expression, nulls last."""
    c = F.col(expr) if isinstance(expr, str) else expr
    return df.select(c.alias(alias)).distinct().orderBy(F.col(alias).asc_nulls_last())


def places_in_group(df: DataFrame, group: str, order: list[str], name: str, materialize) -> DataFrame:
    """Place of each row within its group, from 1; the rows of a large group stay spread over tasks."""
    ranked = dense_rank_ids(df, [group, *order], name, materialize)
    first = ranked.groupBy(group).agg(F.min(name).alias("__first"))
    return ranked.join(first, group).withColumn(name, F.col(name) - F.col("__first") + 1).drop("__first")
