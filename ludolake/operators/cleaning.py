"""Row filters, projections and missing-value handling."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

#: Text spellings of a missing value in landed files.
MISSING_TOKENS = ["NA", "NaN", "nan", "NULL", ""]


def normalize_nulls(df: DataFrame, columns: Iterable[str] | None = None,
                    tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Float NaN and the exact missing tokens in text become SQL NULL, in one projection."""
    wanted = set(columns) if columns is not None else None
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if wanted is not None and f.name not in wanted:
            out.append(c)
        elif isinstance(f.dataType, (DoubleType, FloatType)):
            out.append(F.nanvl(c, F.lit(None).cast(f.dataType)).alias(f.name))
        elif isinstance(f.dataType, StringType) and tokens:
            out.append(F.when(~c.isin(*tokens), c).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def nan_to_null(c) -> Column:
    """NaN becomes null for one double column."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def exclude_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Deny-list filter; rows whose value is null survive, as in pandas."""
    return df.filter(~F.coalesce(F.col(column).isin(*values), F.lit(False)))


def keep_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Allow-list filter."""
    return df.filter(F.col(column).isin(*values))


def drop_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep rows where the given (or all) columns are present."""
    return df.dropna(how="any", subset=list(columns) if columns else None)


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """A constant per column for its nulls."""
    return df.fillna(dict(defaults))


def conform_columns(df: DataFrame, schema: str | Sequence[tuple[str, str]]) -> DataFrame:
    """Force a fixed column list: extra columns are dropped, absent ones become typed nulls.

    ``schema`` is a sequence of ``(name, type)`` pairs, in output order.
    """
    present = set(df.columns)
    return df.select(*[
        (F.col(n).cast(t) if n in present else F.lit(None).cast(t)).alias(n) for n, t in schema
    ])


def select_numeric(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Project the numeric columns (booleans are not numeric)."""
    return df.select(*[f.name for f in df.schema.fields
                       if isinstance(f.dataType, NumericType) and f.name not in exclude])


def recode_values(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Exact whole-cell corrections of one column; other values stay."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return df.withColumn(column, F.coalesce(F.try_element_at(m, F.col(column)), F.col(column)))


def select_rename(df: DataFrame, mapping: Mapping[str, str] | None = None,
                  drop: Sequence[str | int] = ()) -> DataFrame:
    """Drop columns by name or 0-based position, then rename the rest (dotted names are quoted)."""
    names = list(df.columns)
    dropped = {names[d] if isinstance(d, int) else d for d in drop}
    mapping = dict(mapping or {})
    return df.select(*[F.col(f"`{c}`").alias(mapping.get(c, c)) for c in names if c not in dropped])


def trim_outliers(df: DataFrame, column: str, upper: float | None = None, kth_largest: int | None = None) -> DataFrame:
    """Drop zeros and values at or above a cut-off.

    The cut-off is ``upper``, or the ``kth_largest`` value of the column (a
    bounded top-k read by the driver as one scalar).
    """
    if upper is None and kth_largest is not None:
        top = (df.filter(F.col(column).isNotNull()).select(column)
               .orderBy(F.col(column).desc()).limit(kth_largest).agg(F.min(column)).first()[0])
        upper = top
    out = df.filter(F.col(column) != 0)
    if upper is not None:
        out = out.filter(F.col(column) < F.lit(upper))
    return out


def patch_by_pattern(df: DataFrame, column: str, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Ordered, case-sensitive ``SET column = value WHERE column LIKE pattern``.

    Only ``%`` and ``_`` are special.  Later rules see the results of earlier
    ones; the rules fold into one ``aggregate`` over a literal rule array, so
    the plan stays one projection however many rules there are.
    """
    if not rules:
        return df
    rule_array = F.array(*[F.struct(F.lit(p.replace("\\", "\\\\")).alias("p"), F.lit(v).cast("string").alias("v")) for p, v in rules])
    folded = F.aggregate(rule_array, F.col(column),
                         lambda acc, r: F.when(F.like(acc, r["p"]), r["v"]).otherwise(acc))
    return df.withColumn(column, folded)


def null_for_keys(df: DataFrame, column: str, key: str, keys: Sequence) -> DataFrame:
    """Blank ``column`` on the rows whose ``key`` is listed."""
    return df.withColumn(column, F.when(~F.coalesce(F.col(key).isin(*keys), F.lit(False)), F.col(column)))
