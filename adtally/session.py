"""Session helpers: a local session for tools and tests, and shared scratch folders.

Jobs that must cut lineage or stage output before swapping it in write under the
folder the cluster names in ``spark.checkpoint.dir``: a shared file system that
every executor and the driver can reach. A machine-local temporary folder would
break as soon as a task runs on another host, so none is ever chosen here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


# Settings the jobs are designed for, on a cluster as locally.
# * Joins are broadcast only from sizes measured at run time by adaptive
#   execution, never from plan-time estimates of compressed file sizes: the
#   dimension tables grow with the data.
# * Adaptive execution coalesces small shuffle partitions and splits skewed ones.
# * A stream looks up the files of each batch one by one; a few dozen tasks share
#   them, where Spark would start a task for every file.
# * UTC and ANSI mode: instants and casts behave the same on every machine.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def local_session(cores: int | str = "*", partitions: int = 8, app: str = "adtally") -> SparkSession:
    """A local session with :data:`RECOMMENDED_CONF`, no UI and no console progress bar."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; fails clearly when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set: set it to a shared folder (for example on HDFS or "
            "object storage) that every executor can reach"
        )
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder (not created yet)."""
    return f"{checkpoint_root(spark)}/adtally/{purpose}-{uuid.uuid4().hex}"
