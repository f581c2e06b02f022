"""Session settings and the shared output location of the lake."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

#: Session settings the jobs are tuned for.  AQE re-plans joins at run time:
#: it broadcasts sides whose measured size is below the threshold, splits
#: skewed shuffle partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

#: Session property naming the folder the lake writes its zone tables to.
WAREHOUSE_CONF = "spark.ludolake.warehouse.dir"


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings above on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    return value or None


#: Folders made for local sessions that name no shared one, by application id.
_local_dirs: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Folder for intermediate tables that the driver and every executor reach.

    That is ``spark.checkpoint.dir``.  Only a session that runs in one process
    may do without it: it gets a new temporary folder.  On a cluster such a
    folder would differ from machine to machine, so the setting is required.
    """
    found = checkpoint_dir(spark)
    if found:
        return found.rstrip("/")
    context = spark.sparkContext
    if not context.master.startswith("local") or context.master.startswith("local-cluster"):
        raise RuntimeError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
    if context.applicationId not in _local_dirs:
        _local_dirs[context.applicationId] = tempfile.mkdtemp(prefix="run-")
    return _local_dirs[context.applicationId]


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for written zone tables.

    ``spark.ludolake.warehouse.dir`` wins; otherwise a ``ludolake`` folder in
    the shared folder (see :func:`shared_dir`).
    """
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return shared_dir(spark) + "/ludolake"
