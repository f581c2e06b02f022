"""Writing and consolidating lake tables: snapshots, master tables, latest copies."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ludolake.operators.cleaning import conform_columns
from ludolake.plans import cleaned
from ludolake.plans.zone import Lake
from ludolake.schemas import RAW_SCHEMAS, USAGE_RECORD_COLUMNS
from ludolake.sources.files import read_raw_csv

SNAPSHOT_COLUMN = "snapshot"


def write_snapshot(df: DataFrame, path: str, spark: SparkSession, run_ts: datetime | None = None,
                   fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as the snapshot of this run under ``path`` and return that snapshot.

    Snapshots are partitions ``snapshot=<UTC yyyyMMdd'T'HHmmss>``; with dynamic
    partition overwrite a rerun replaces only its own partition, and the
    latest copy is the greatest partition.
    """
    stamp = (run_ts or datetime.now(timezone.utc)).strftime("%Y%m%dT%H%M%S")
    writer = (df.withColumn(SNAPSHOT_COLUMN, F.lit(stamp)).write.mode("overwrite")
              .option("partitionOverwriteMode", "dynamic").partitionBy(SNAPSHOT_COLUMN))
    if fmt == "csv":
        # Keep padding exactly: the CSV writer trims values unless told not to.
        writer = (writer.option("header", True).option("escape", '"')
                  .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    writer.format(fmt).save(path)
    reader = spark.read.format(fmt)
    if fmt == "csv":
        schema = StructType([*df.schema.fields, StructField(SNAPSHOT_COLUMN, StringType())])
        reader = reader.schema(schema).option("header", True).option("multiLine", True).option("escape", '"')
    return reader.load(path).filter(F.col(SNAPSHOT_COLUMN) == stamp).drop(SNAPSHOT_COLUMN)


def import_csv_dump(spark: SparkSession, lake_dir: str, path: str, name: str) -> DataFrame:
    """Load a CSV dump of the raw table ``name`` as a typed table: a timestamped copy and a latest copy.

    ``path`` is a file, folder or glob of headed comma-separated UTF-8 files.
    A file is read by one task, as quoted fields may hold line breaks, so large
    dumps should come in several.
    """
    lake = Lake.of(spark, lake_dir)
    landed = read_raw_csv(spark, path, RAW_SCHEMAS[name])
    stamped = write_snapshot(landed, lake.lasting_path(f"imports/{name}"), spark)
    return lake.write(stamped, f"latest/{name}")


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the greatest snapshot partition under ``path`` (pruned to that partition)."""
    snaps = spark.read.parquet(path)
    latest = snaps.select(F.max(SNAPSHOT_COLUMN)).scalar()
    return snaps.filter(F.col(SNAPSHOT_COLUMN) == F.lit(latest)).drop(SNAPSHOT_COLUMN)


def replace_table(df: DataFrame, path: str, schema: list[tuple[str, str]] | None = None,
                  fmt: str = "parquet", jdbc: dict[str, str] | None = None) -> None:
    """A full refresh: cast to the declared column list (if given) and overwrite the table.

    ``path`` is a folder for file formats; with ``jdbc`` (``url`` plus connection
    properties) it is the target table of an external database.
    """
    out = conform_columns(df, schema) if schema else df
    if jdbc is not None:
        props = {k: v for k, v in jdbc.items() if k != "url"}
        out.write.mode("overwrite").jdbc(jdbc["url"], path, properties=props)
        return
    out.write.mode("overwrite").format(fmt).save(path)


def consolidate_snapshots(spark: SparkSession, prefix: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """Every file under ``prefix`` in one table, duplicates kept, with the file each row came from.

    The file path comes from the hidden ``_metadata`` column of the file
    source, so no listing happens on the driver beyond Spark's own.
    """
    df = spark.read.schema(schema).format(fmt).option("recursiveFileLookup", True).load(prefix)
    return df.select("*", F.col("_metadata.file_path").alias("source_file"))


STREAM_MASTER_COLUMNS = cleaned.STREAM_COLUMNS


def stream_master(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every landed poll row in one master table partitioned by poll date; nothing deduplicated."""
    lake = Lake.of(spark, lake_dir)

    def build() -> DataFrame:
        polls = lake.raw("stream_polls").select(*STREAM_MASTER_COLUMNS)
        dated = polls.withColumn("poll_date", F.to_date("snapshot_ts"))
        # Few files per date: AQE merges small dates into one writer and splits a large one.
        return dated.hint("rebalance", "poll_date")

    return lake.table("stream_master", build, partition_by=["poll_date"])


def consolidate_stream_snapshots(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Concatenate every landed stream poll into the master table, copies and late rows kept."""
    return stream_master(spark, lake_dir).select(*STREAM_MASTER_COLUMNS)


def latest_stream_snapshot(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The rows of the most recent poll, written as the latest copy beside the master table.

    The poll date is a monotone function of the poll time, so the newest poll
    lies in the greatest date partition: that date (a scalar subquery on the
    partition column) prunes the master table to one partition, and the newest
    poll time is then found within it.
    """
    lake = Lake.of(spark, lake_dir)

    def build() -> DataFrame:
        master = stream_master(spark, lake_dir)
        last_day = master.filter(F.col("poll_date") == master.select(F.max("poll_date")).scalar())
        newest = last_day.select(F.max("snapshot_ts")).scalar()
        return last_day.filter(F.col("snapshot_ts") == newest).drop("poll_date")

    return lake.table("stream_latest", build).select(
        "ingest_seq", "id", "user_name", "game_name", "viewer_count", "snapshot_ts")


def _usage_record_schema() -> list[tuple[str, str]]:
    types = dict(part.strip().split(" ", 1) for part in RAW_SCHEMAS["usage_stats_raw"].split(","))
    return [(c, types[c]) for c in USAGE_RECORD_COLUMNS] + [("ingest_seq", "bigint")]


def conform_usage_columns(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Landed usage statistics forced to the fixed 19-column record plus ``ingest_seq``."""
    return conform_columns(Lake.of(spark, lake_dir).raw("usage_stats_raw"), _usage_record_schema())
