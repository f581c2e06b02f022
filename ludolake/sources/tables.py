"""Reading landed tables from a lake folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludolake.schemas import RAW_SCHEMAS


def table_path(lake_dir: str, name: str) -> str:
    """Location of one landed table inside a lake folder."""
    # Polls land in further files beside the first one.
    return f"{lake_dir.rstrip('/')}/{name}{'*' if name == 'stream_polls' else ''}.parquet"


def read_raw(spark: SparkSession, lake_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table with its declared schema.

    Column pruning and filters applied later reach the Parquet scan, so a job
    that needs two columns reads two columns.
    """
    if name not in RAW_SCHEMAS:
        raise KeyError(f"unknown raw table {name!r}")
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(lake_dir, name))


def read_query(spark: SparkSession, query: str) -> DataFrame:
    """A registered table or view by name, or the result of a SQL query over them."""
    text = query.strip()
    if " " not in text:
        return spark.table(text)
    return spark.sql(text)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """A table of an external database (the JDBC driver must be on the classpath)."""
    return spark.read.jdbc(url, table, properties=properties)
