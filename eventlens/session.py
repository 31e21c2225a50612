"""Spark session settings the library relies on."""

from __future__ import annotations

import gc
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs: event times are UTC, AQE re-plans joins and
# coalesces small shuffles at run time, and skewed join partitions are split.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "eventlens", extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(BASE_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Apply the settings that can change on a running session."""
    for key in ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled",
                "spark.sql.adaptive.coalescePartitions.enabled",
                "spark.sql.adaptive.skewJoin.enabled"):
        spark.conf.set(key, BASE_CONF[key])


def use_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder that driver and executors share.

    The location comes from ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a folder under the temporary directory.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to shared storage for this job")
        base = tempfile.mkdtemp(prefix="eventlens-checkpoints-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder.

    Streaming jobs keep their progress and state there, so it must be storage
    every executor and a restarted driver can reach.
    """
    return f"{use_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def free_unused_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of DataFrames that nothing refers to any more.

    Spark does so when the driver collects garbage, which a driver with little to do puts off while disks fill up.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
