"""Profiles, descriptive statistics and hypothesis tests as aggregate jobs.

Only aggregates of bounded size (one row per column, group or bin) are ever
produced; row-level data never passes through the Spark driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from pyspark.sql.types import BooleanType, NumericType, StringType


def null_profile(df: DataFrame, count_empty: bool = False,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: name, lower-case Spark SQL type, row count, nulls (and empty strings).

    All counts come from a single aggregate pass.
    """
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n{i}"))
        if count_empty:
            empty = (F.count_if(F.col(f.name) == F.lit("")) if isinstance(f.dataType, StringType)
                     else F.lit(0).cast("bigint"))
            aggs.append(empty.alias(f"e{i}"))
    one = df.agg(*aggs)
    rows = []
    for i, f in enumerate(fields):
        parts = [F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col("__rows").alias("rows"), F.col(f"n{i}").alias("nulls")]
        if count_empty:
            parts.append(F.col(f"e{i}").cast("bigint").alias("empty"))
        rows.append(F.struct(*parts))
    return one.select(F.inline(F.array(*rows)))


def unpivot_values(df: DataFrame, columns: Sequence[str], key: str = "column_name",
                   value: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Long form ``(keep..., key, value)`` of the given columns, values cast to double, nulls dropped."""
    pairs = F.array(*[F.struct(F.lit(c).alias(key), F.col(c).cast("double").alias(value)) for c in columns])
    return (df.select(*keep, F.inline(pairs)).filter(F.col(value).isNotNull()))


def exact_quantiles(long_df: DataFrame, groups: Sequence[str], value: str,
                    probs: Sequence[float], materialize) -> DataFrame:
    """Exact quantiles by linear interpolation at 0-based position (n - 1) p, per group.

    Equal values of a group become one counted row first, which combines
    map-side, so a value that most rows share costs no more than a rare one.
    The counted rows are range-partitioned; running counts inside each partition
    plus the rows of the partitions before it give every row the positions it
    covers, and each quantile picks the two rows that cover its neighbours.  No
    group has to fit one task.  Returns ``groups, n, q_<i>`` with one column per
    probability, in order.
    """
    groups = list(groups)
    counted = (long_df.select(*groups, F.col(value).cast("double").alias("__v")).filter(F.col("__v").isNotNull())
               .groupBy(*groups, "__v").agg(F.count(F.lit(1)).alias("__rows")))
    order = [*groups, "__v"]
    stored = materialize(counted.repartitionByRange(*order).withColumn("__part", F.spark_partition_id()), "counted_values")
    sizes = stored.groupBy("__part").agg(F.sum("__rows").alias("__size"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition, so the broadcast is bounded.
    offsets = F.broadcast(sizes.select("__part", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset")))
    running = Window.partitionBy("__part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = stored.withColumn("__end", F.sum("__rows").over(running)).join(offsets, "__part").select(
        *order, "__rows", (F.col("__offset") + F.col("__end")).alias("__end"))
    totals = placed.groupBy(*groups).agg(F.sum("__rows").alias("n"), F.max("__end").alias("__last"))
    same = [F.col(f"p.{g}").eqNullSafe(F.col(f"t.{g}")) for g in groups]
    joined = placed.alias("p").join(totals.alias("t"), reduce(and_, same) if same else F.lit(True))
    end = F.col("__end") - (F.col("__last") - F.col("n"))
    picks = []
    for i, p in enumerate(probs):
        position = (F.col("n") - 1) * F.lit(float(p))
        for side, at in (("lo", F.floor(position)), ("hi", F.ceil(position))):
            picks.append(F.max(F.when((at < end) & (at >= end - F.col("__rows")), F.col("__v"))).alias(f"__{side}{i}"))
    found = joined.groupBy(*[F.col(f"p.{g}").alias(g) for g in groups], "n").agg(*picks)
    between = [(F.col("n") - 1) * F.lit(float(p)) for p in probs]
    return found.select(*groups, "n", *[
        (F.col(f"__lo{i}") + (F.col(f"__hi{i}") - F.col(f"__lo{i}")) * (x - F.floor(x))).alias(f"q_{i}")
        for i, x in enumerate(between)])


def describe_numeric(df: DataFrame, materialize, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of numeric columns."""
    if columns is None:
        columns = [f.name for f in df.schema.fields
                   if isinstance(f.dataType, NumericType) and not isinstance(f.dataType, BooleanType)]
    long_df = unpivot_values(df, columns)
    moments = long_df.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"), F.min("value").alias("min"), F.max("value").alias("max"))
    quart = exact_quantiles(long_df, ["column_name"], "value", [0.25, 0.5, 0.75], materialize)
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    out = (names.join(moments, "column_name", "left")
           .join(quart.drop("n"), "column_name", "left"))
    return out.select(
        "column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean", "stddev",
        "min", F.col("q_0").alias("q1"), F.col("q_1").alias("median"), F.col("q_2").alias("q3"), "max")


def describe_text(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, distinct count, most frequent value (ties: smallest) and its frequency per text column."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    long_df = df.select(F.inline(pairs)).filter(F.col("value").isNotNull())
    freq = long_df.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("freq"))
    per_col = freq.groupBy("column_name").agg(
        F.sum("freq").alias("count"), F.count(F.lit(1)).alias("distinct"),
        F.min(F.struct((-F.col("freq")).alias("neg"), F.col("value"))).alias("__top"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    out = names.join(per_col, "column_name", "left")
    return out.select(
        "column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct"),
        F.col("__top.value").alias("top"), (-F.col("__top.neg")).cast("bigint").alias("freq"))


def value_counts(df: DataFrame, column: str, alias: str = "count") -> DataFrame:
    """Frequency of each non-null value."""
    return df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(alias))


def top_values(df: DataFrame, column: str, k: int = 10, skip: int = 0) -> DataFrame:
    """The most frequent non-null values, ties by value, ranks ``skip + 1 .. skip + k``."""
    counts = value_counts(df, column)
    ordered = counts.orderBy(F.col("count").desc(), F.col(column).asc()).limit(skip + k)
    ranked = ordered.select(
        F.row_number().over(Window.orderBy(F.col("count").desc(), F.col(column).asc())).alias("rank"),
        column, "count")
    return ranked.filter(F.col("rank") > skip)


def scalar_row(df: DataFrame) -> dict:
    """Collect a one-row aggregate as a dict (bounded: exactly one row)."""
    row = df.first()
    return row.asDict() if row is not None else {}


def equal_bins(value, lo: float, hi: float, bins: int) -> Column:
    """1-based equal-width bin of ``value`` over [lo, hi], the last bin closed.

    Consistent with the edges ``lo + (k - 1) * width``: a value below its
    computed bin's lower edge moves down one bin, one at or above the upper
    edge moves up (except in the last bin).  When lo == hi every value is in bin 1.
    """
    v = F.col(value) if isinstance(value, str) else value
    if hi == lo:
        return F.lit(1)
    width = (hi - lo) / bins
    k = F.least(F.floor((v - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    k = F.greatest(k, F.lit(1))
    lower = F.lit(lo) + (k - 1).cast("double") * F.lit(width)
    upper = F.lit(lo) + k.cast("double") * F.lit(width)
    k = F.when(v < lower, k - 1).when((v >= upper) & (k < bins), k + 1).otherwise(k)
    return F.greatest(F.least(k, F.lit(bins)), F.lit(1))


def histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram from min to max: bin, lower, upper, count; empty bins kept."""
    bounds = scalar_row(df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")))
    spark = df.sparkSession
    lo, hi = bounds.get("lo"), bounds.get("hi")
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return all_bins.select("bin", F.lit(None).cast("double").alias("lower"),
                               F.lit(None).cast("double").alias("upper"), F.lit(0).cast("bigint").alias("count"))
    lo, hi = float(lo), float(hi)
    width = (hi - lo) / bins
    counts = (df.filter(F.col(column).isNotNull())
              .groupBy(equal_bins(column, lo, hi, bins).alias("bin")).agg(F.count(F.lit(1)).alias("count")))
    return all_bins.join(counts, "bin", "left").select(
        "bin", (F.lit(lo) + (F.col("bin") - 1).cast("double") * F.lit(width)).alias("lower"),
        (F.lit(lo) + F.col("bin").cast("double") * F.lit(width)).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def _poisson1_cdf(kmax: int = 12) -> list[float]:
    out, acc, term = [], 0.0, math.exp(-1.0)
    for k in range(kmax):
        acc += term
        out.append(acc)
        term /= (k + 1)
    return out


#: Poisson(1) cumulative probabilities for k = 0..11, to turn a uniform draw into a weight.
POISSON1_CDF = _poisson1_cdf()


def poisson_weight(seed_cols: Sequence, replicate: Column, seed: int = 17) -> Column:
    """A deterministic Poisson(1) draw per row and replicate, from a 64-bit hash."""
    h = F.xxhash64(F.lit(seed), replicate, *seed_cols)
    u = (F.abs(h % F.lit(1 << 52)).cast("double") + F.lit(0.5)) / F.lit(float(1 << 52))
    w = F.lit(len(POISSON1_CDF))
    for k in reversed(range(len(POISSON1_CDF))):
        w = F.when(u < F.lit(POISSON1_CDF[k]), F.lit(k)).otherwise(w)
    return w


def bootstrap_mean_ci(df: DataFrame, group: str, value: str, row_key: Sequence[str],
                      replicates: int = 1000, level: float = 0.95, seed: int = 17) -> DataFrame:
    """Exact mean and a percentile Poisson-bootstrap interval per group.

    Each row gets an independent Poisson(1) weight per replicate from a hash
    of its key, so the resamples are reproducible and need no shuffle of
    rows: partial aggregation reduces (group, replicate) sums map-side.  The
    percentiles are then taken over ``replicates`` values per group.
    """
    rows = df.filter(F.col(group).isNotNull() & F.col(value).isNotNull()).select(
        group, F.col(value).cast("double").alias("__x"), *row_key)
    exact = rows.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.avg("__x").alias("mean"))
    exploded = rows.select(group, "__x", *row_key,
                           F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("__r"))
    exploded = exploded.withColumn("__w", poisson_weight([F.col(c) for c in row_key], F.col("__r"), seed))
    sums = exploded.groupBy(group, "__r").agg(
        F.sum(F.col("__w") * F.col("__x")).alias("__sx"), F.sum("__w").alias("__sw"))
    means = sums.filter(F.col("__sw") > 0).select(group, (F.col("__sx") / F.col("__sw")).alias("__m"))
    alpha = (1.0 - level) / 2.0
    ci = means.groupBy(group).agg(
        F.percentile("__m", alpha).alias("ci_low"), F.percentile("__m", 1.0 - alpha).alias("ci_high"))
    out = exact.join(ci, group, "left")
    # A group of equal values resamples to its mean up to rounding; keep the bounds around it.
    return out.select(group, "n", "mean",
                      F.least(F.coalesce("ci_low", "mean"), F.col("mean")).alias("ci_low"),
                      F.greatest(F.coalesce("ci_high", "mean"), F.col("mean")).alias("ci_high"))
