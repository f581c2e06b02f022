"""Comparison helpers for tests: Spark results against DuckDB or pandas references."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import duckdb
import pandas as pd

RAW_TABLES = ["store_details_raw", "usage_stats_raw", "owner_lines_raw", "store_listing_raw", "studios_raw",
              "films_raw", "shows_raw", "film_genres", "show_genres", "stream_polls", "store_pages",
              "api_payloads"]


def duckdb_over(lake_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every raw table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = Path(lake_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, (datetime.date, datetime.datetime, pd.Timestamp)):
        ts = pd.Timestamp(v)
        return (ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts).isoformat()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) if abs(v) < 1e12 else float(f"{v:.{digits + 6}g}")
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def canonical(df: pd.DataFrame, digits: int = 6) -> list[tuple]:
    """Rows as sorted tuples with floats rounded and NaN as None."""
    rows = [tuple(_norm(v, digits) for v in row) for row in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(sdf, columns=None) -> pd.DataFrame:
    pdf = sdf.toPandas()
    if columns:
        pdf = pdf[columns]
    return pdf.astype(object).where(pdf.notna(), None)


def assert_same_rows(spark_df, expected: pd.DataFrame, digits: int = 6):
    """Order-insensitive equality of a Spark result and a pandas frame on the Spark columns."""
    got = spark_rows(spark_df)
    exp = expected[list(got.columns)]
    exp = exp.astype(object).where(exp.notna(), None)
    g, e = canonical(got, digits), canonical(exp, digits)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for a, b in zip(g, e):
        assert a == b, f"{a} != {b}"
