"""Where jobs keep the tables and checkpoints they write.

Jobs that materialise data (loaded tables, quarantined lines, stream
checkpoints) write below the shared folder the cluster names in
``spark.checkpoint.dir``.  That folder must be reachable from every executor
(HDFS, object storage or a shared mount), so a lost executor never takes
written data with it.

Only a session running in local mode, where the driver and all executor
threads share one file system, may fall back to a fresh temporary folder
when the setting is missing.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _configured_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    for source in (sc.getConf().get, spark.conf.get):
        try:
            value = source("spark.checkpoint.dir", None)
        except Exception:
            value = None
        if value:
            return value
    return None


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written data, as the session names it."""
    configured = _configured_dir(spark)
    sc = spark.sparkContext
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderbase-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; configure a folder every executor can reach"
    )


def path_status(spark: SparkSession, path: str) -> str | None:
    """``"folder"`` or ``"file"``, or None if nothing is there.  Other failures raise."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(target):
        return None
    return "folder" if store.getFileStatus(target).isDirectory() else "file"


def count_paths(spark: SparkSession, pattern: str) -> int:
    """How many files or folders match a glob pattern."""
    target = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return len(target.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(target) or [])


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder below the shared folder for one run."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def new_stage_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for an intermediate table, which is of no use once the application has ended.

    All those of an application lie in ``stages-<application id>`` below the shared folder.
    """
    return new_run_dir(spark, f"stages-{spark.sparkContext.applicationId}/{label}")


def new_database_name(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex[:12]}"
