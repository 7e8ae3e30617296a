"""Session helpers: a configured SparkSession and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "matchlens",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and UTC as the session time zone."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               # The collected sets here are small (teams of a map, starts of a
               # lineup), so hash aggregation can hold many more groups per
               # task before falling back to sorting.
               .config("spark.sql.objectHashAggregate.sortBased.fallbackThreshold", "65536")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh temporary folder,
    which is then also registered as its checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    ckpt = spark.sparkContext.getCheckpointDir()
    if ckpt:
        return ckpt.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="matchlens-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/matchlens/{job}/{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, for rows that compress so well that joining partitions up by size would fill a task's memory."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_directory(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())
