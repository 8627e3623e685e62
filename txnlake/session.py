"""Session conventions: UTC time, adaptive execution and the shared work folder.

Jobs that write intermediate or result tables put them under the folder the cluster names in
``spark.checkpoint.dir``.  That folder must be on storage every executor can reach (HDFS, S3,
a shared mount).  Only when the setting is missing and Spark runs in local mode is a private
temporary folder created and registered, which is what tests and laptops need.
"""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

_lock = threading.Lock()

# Settings the jobs rely on: UTC calendar arithmetic and adaptive execution with skew-join
# splitting, so that joins on a hot key are split at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Many small landing files: list them in a few tasks instead of one task each.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # A table split by a column of few values is written to all its folders at once.  Otherwise every task first sorts its
    # rows by that column, which spills whole tables to disk.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Stored tables take a third less room than with the default codec.
    "spark.sql.parquet.compression.codec": "zstd",
}


def use_lake_conventions(spark: SparkSession) -> None:
    """Apply the session settings the jobs rely on (UTC session time zone, AQE)."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables and stream checkpoints.

    Read from ``spark.checkpoint.dir``; set to a fresh temporary folder only when it is unset
    and the session is local.
    """
    with _lock:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        context_dir = spark.sparkContext.getCheckpointDir()
        if configured and not context_dir:
            # Named in the session only: register it so that DataFrame.checkpoint() works too.
            spark.sparkContext.setCheckpointDir(configured)
        configured = configured or context_dir
        if configured:
            return configured.rstrip("/")
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a folder on shared storage for the cluster"
            )
        local = tempfile.mkdtemp(prefix="txnlake-work-")
        spark.sparkContext.setCheckpointDir(local)
        spark.conf.set("spark.checkpoint.dir", local)
        return spark.sparkContext.getCheckpointDir() or local


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the work root (not created until written)."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
