"""Zone tables of one lake, materialised once per Spark session and state of its landed files.

Each job writes its result as Parquet under a run folder inside the shared
warehouse folder (see :func:`ludolake.session.warehouse_dir`) and continues
from the written copy.  That cuts lineage at every zone edge, so a lost
executor only recomputes the current stage, and a downstream job in the same
session reuses the published table instead of rebuilding it.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.session import warehouse_dir
from ludolake.sources.tables import read_raw


def landed_files(spark: SparkSession, folder: str) -> dict[str, list[int]]:
    """Path, size and time of every data file below a folder, however deep; empty files are left out.

    Spark lists them and hands the list over whole: asking for one file after
    another takes minutes once there are thousands.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return {}
    # Contents aren't selected, so they aren't read.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    return {path: [size, time] for path, size, time in files.select("path", "length", F.unix_millis("modificationTime")).collect()}


def _landed_files(spark: SparkSession, lake_dir: str) -> int:
    """A number that changes when files of the lake folder land, change or go."""
    return hash(tuple(sorted((path, *state) for path, state in landed_files(spark, lake_dir).items())))


#: Lakes that a table is being built for, the innermost last.
_building: ContextVar[tuple["Lake", ...]] = ContextVar("building", default=())


class Lake:
    """The raw tables of one lake folder and the zone tables built from them."""

    _open: dict[tuple[str, str, str, int], "Lake"] = {}

    def __init__(self, spark: SparkSession, lake_dir: str):
        self.spark = spark
        self.lake_dir = lake_dir.rstrip("/")
        self.run_dir = f"{warehouse_dir(spark)}/run-{uuid.uuid4().hex[:12]}"
        self._paths: dict[str, str] = {}
        self.metrics: dict[str, int | float | None] = {}
        #: Small in-memory results of this run (for example a PCA fit: a d x k matrix).
        self.results: dict[str, object] = {}

    @classmethod
    def of(cls, spark: SparkSession, lake_dir: str) -> "Lake":
        """The session's lake for ``lake_dir``.

        Once files land or change, a new one builds its tables anew; what earlier
        results read stays where it is.  While a table is built, the tables that it
        needs belong to the same lake, so the files are looked at once for all.
        """
        for lake in _building.get():
            if lake.spark is spark and lake.lake_dir == lake_dir.rstrip("/"):
                return lake
        key = cls._key(spark, lake_dir)
        lake = cls._open.get(key)
        if lake is None:
            lake = cls._open[key] = cls(spark, lake_dir)
        return lake

    @staticmethod
    def _key(spark: SparkSession, lake_dir: str) -> tuple[str, str, str, int]:
        return spark.sparkContext.applicationId, warehouse_dir(spark), lake_dir.rstrip("/"), _landed_files(spark, lake_dir)

    @classmethod
    def drop_outdated(cls, spark: SparkSession, lake_dir: str) -> int:
        """Delete what this session built from earlier states of the landed files; returns the number of such builds.

        Results that still read those tables can no longer be computed, so show or
        write them first.  Tables of other sessions and of streams stay.
        """
        current = cls._key(spark, lake_dir)
        outdated = [key for key in cls._open if key[:3] == current[:3] and key != current]
        for key in outdated:
            folder = spark._jvm.org.apache.hadoop.fs.Path(cls._open.pop(key).run_dir)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        return len(outdated)

    @classmethod
    def forget(cls) -> None:
        """Forget published tables so the next job rebuilds them (files stay)."""
        cls._open.clear()

    def raw(self, name: str) -> DataFrame:
        """One landed table, read with its declared schema."""
        return read_raw(self.spark, self.lake_dir, name)

    def path(self, name: str) -> str:
        return f"{self.run_dir}/{name}"

    def new_path(self, name: str) -> str:
        """A folder of this run that nothing has been written to."""
        return f"{self.path(name)}-{uuid.uuid4().hex[:8]}"

    def lasting_path(self, name: str) -> str:
        """A folder of this lake that later sessions find again, for jobs that resume where they stopped."""
        return f"{warehouse_dir(self.spark)}/lake-{hashlib.sha256(self.lake_dir.encode()).hexdigest()[:12]}/{name}"

    def has(self, name: str) -> bool:
        return name in self._paths

    def write(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as the zone table ``name`` (a full refresh) and read it back."""
        # A table written again gets a new folder: earlier results still read the old one.
        path = self.new_path(name) if name in self._paths else self.path(name)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._paths[name] = path
        return self.spark.read.parquet(path)

    def table(self, name: str, build: Callable[[], DataFrame],
              partition_by: Sequence[str] = ()) -> DataFrame:
        """The zone table ``name``, built and written on first use."""
        if name in self._paths:
            return self.spark.read.parquet(self._paths[name])
        outer = _building.set((*_building.get(), self))
        try:
            built = build()
        finally:
            _building.reset(outer)
        return self.write(built, name, partition_by)

    def scratch(self, df: DataFrame, label: str) -> DataFrame:
        """Materialise an intermediate result under a fresh name and read it back."""
        return self.write(df, f"_scratch/{label}-{uuid.uuid4().hex[:8]}")

    def record(self, metric: str, value) -> None:
        """Keep a job metric (for example a count of unparsed texts) and publish it as a report row."""
        self.metrics[metric] = value
        row = self.spark.createDataFrame([(metric, None if value is None else float(value))],
                                         "metric string, value double")
        self.write(row, f"reports/metrics/{metric}")

    def metrics_table(self) -> DataFrame:
        """Every metric published in this run, one row each."""
        return self.spark.read.parquet(*[p for name, p in self._paths.items() if name.startswith("reports/metrics/")])
