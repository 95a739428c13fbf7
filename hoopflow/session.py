"""Session settings and the shared folder used for written tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI arithmetic, UTC session time, adaptive
# execution with skew handling and runtime broadcast of small join sides.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "hoopflow") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.ui.enabled", "false")
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, taken from the session's checkpoint setting.

    On a cluster `spark.checkpoint.dir` names durable shared storage; written
    tables and streaming checkpoints go below it. Only a local session without
    the setting gets a fresh folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running hoopflow jobs on a cluster")
    folder = tempfile.mkdtemp(prefix="hoopflow-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder."""
    return os.path.join(shared_dir(spark), "hoopflow", *parts)
