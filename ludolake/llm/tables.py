"""Corpus tables, and intermediate tables that survive the loss of executors."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from ludolake.session import shared_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_tokenizer(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file's bytes; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class Recent(dict):
    """A bounded cache of ``make(key)`` in two generations.

    Once ``limit`` entries are new, those before them go; an entry that is used
    again in the meantime stays.  So rare keys cannot drive out frequent ones.
    """

    def __init__(self, make: Callable, limit: int):
        super().__init__()
        self.make, self.limit, self.older = make, limit, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class Scratch:
    """Intermediate tables of one job, in a new folder below the shared one.

    A kept table cuts the lineage: an executor lost later costs only the tasks
    of the stage at hand.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"
        self.written: set[str] = set()

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and continue from the written copy."""
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        self.written.add(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Remove a table that this object wrote and that nothing reads any more."""
        path = f"{self.folder}/{name}"
        if path in self.written:
            self.written.remove(path)
            jvm_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            jvm_path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(jvm_path, True)


def map_parts(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """Apply ``function`` to the Arrow batches of each partition; batches are bounded in bytes, so long texts stay within memory."""

    # Workers look for this package where the driver found it, unless they have it installed.
    environment, home = df.sparkSession.sparkContext.environment, str(Path(__file__).resolve().parents[2])
    paths = [p for p in environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if home not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, home])
    return df.mapInArrow(function, schema)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str | StructType) -> DataFrame:
    """Apply ``function`` to each Arrow batch (see :func:`map_parts`)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = function(batch)
            if out is not None and out.num_rows:
                yield out

    return map_parts(df, run, schema)


def number_rows(df: DataFrame, group: str, part: str, order: str, name: str) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, in column ``name``.

    ``part`` splits each group into bounded pieces (the task that wrote the
    row, say); pieces are numbered side by side and then shifted by the rows
    before them, so that no group has to fit one task.
    """
    before = (df.groupBy(group, part).agg(F.count("*").alias("_rows"))
              .select(group, part, (F.sum("_rows").over(Window.partitionBy(group).orderBy(part)) - F.col("_rows")).alias("_before")))
    within = F.row_number().over(Window.partitionBy(group, part).orderBy(order)) - 1
    return (df.withColumn("_within", within).join(before, [group, part])
            .withColumn(name, (F.col("_before") + F.col("_within")).cast("long"))
            .drop("_before", "_within"))
