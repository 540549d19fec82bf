"""Spark session settings and the shared work folder of a job.

Results that jobs write and streaming checkpoints live under the folder the cluster names
in ``spark.checkpoint.dir``. On a cluster that folder is shared storage that survives the
loss of an executor; the helpers here only invent a local one when Spark runs in local mode
and nothing was configured.
"""

from __future__ import annotations

import math
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins and shuffle sizes from
# runtime statistics (it is what turns a small join side into a broadcast after measuring
# it, and what splits skewed join partitions), and a fixed UTC session zone keeps dates
# stable across machines.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "carteira", **conf: str) -> SparkSession:
    """Create or return a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scaled_settings(
    input_bytes: int,
    total_cores: int,
    target_partition_bytes: int = 256 * 1024**2,
) -> dict[str, str]:
    """Scan and shuffle settings for a job reading ``input_bytes`` on ``total_cores`` cores.

    Scan splits and shuffle partitions are sized to about ``target_partition_bytes`` so a
    task's data fits executor memory at any input size: 100 TB gives about 400,000 scan
    splits. Shuffles start with as many partitions, because some jobs (deduplication, joins of
    single claims and payments) shuffle whole rows; adaptive execution coalesces small ones.
    Partitions more than five times the median and above the target are split by adaptive
    skew handling.
    """
    partitions = max(2 * total_cores, math.ceil(input_bytes / target_partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes),
    }


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables of this session.

    Taken from ``spark.checkpoint.dir`` (or a folder already set on the context). Only a
    local-mode session without any setting gets a fresh folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    context = _context(spark)
    if not configured and context is not None:
        configured = context.getCheckpointDir()
    if not configured:
        master = context.master if context is not None else spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for checkpoints and results"
            )
        configured = tempfile.mkdtemp(prefix="carteira-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(configured)
    return configured


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a remote (Spark Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder under the shared checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return _join(root, "carteira-work", f"{purpose}-{uuid.uuid4().hex[:12]}")


def _join(root: str, *parts: str) -> str:
    if "://" in root:
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)


# The tables that materialize() has written in this process.
_intermediates: list[str] = []


def materialize(df: DataFrame, purpose: str = "intermediate") -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared work folder and continue from
    that table.

    Used for an intermediate table that several later branches read (ranks, tiles and
    their join-backs): without it every branch would recompute the table from the base
    tables. The written table cuts the lineage, survives the loss of executors (unlike a
    cached copy) and is computed once (an eager reliable checkpoint would compute it twice,
    once for the action and once to write the checkpoint files).
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    _intermediates.append(path)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def remove_intermediates(spark: SparkSession) -> int:
    """Delete the tables that :func:`materialize` has written in this process; return how many.

    For long-lived sessions, between jobs: results that are still to be read or written
    depend on these tables. Tables that jobs write as their output stay.
    """
    context = spark.sparkContext
    removed = 0
    while _intermediates:
        path = context._jvm.org.apache.hadoop.fs.Path(_intermediates.pop())
        removed += path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
    return removed
