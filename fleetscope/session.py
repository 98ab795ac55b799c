"""Spark session defaults for the library's jobs."""

from __future__ import annotations

import tempfile
import uuid
from functools import cache

from pyspark.sql import SparkSession

# Settings every job relies on: timestamps are zone-less wall-clock times, so the session zone is UTC;
# adaptive execution re-plans joins from runtime sizes and splits skewed shuffle partitions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Adaptive execution merges small shuffle partitions up to about 128 MB and splits skewed ones.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every Column function costs several JVM round trips per call;
    # plans are built from hundreds of calls, so it is left off outside debugging sessions.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(app_name: str = "fleetscope", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults; explicit ``conf`` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``, if any."""
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    return spark.conf.get("spark.checkpoint.dir", None) or None


@cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="fleetscope-")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path not used before, in the shared checkpoint folder.

    A local session without that setting gets a temporary folder; on a cluster it is an error, because
    executors could not read each other's files there."""
    shared = checkpoint_dir(spark)
    if not shared:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        shared = _local_folder()
    return f"{shared.rstrip('/')}/{name}-{uuid.uuid4().hex}"
