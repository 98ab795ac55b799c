"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


@cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="fleetscope-")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path not used before, in the folder that ``spark.checkpoint.dir`` names.

    A local session without the setting gets a temporary folder; a cluster without it is an error,
    because executors could not read each other's files.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local") or "cluster" in spark.sparkContext.master:
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = _local_folder()
    return f"{base.rstrip('/')}/{name}-{uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read back.

    Later steps then neither repeat the work before it nor depend on an executor that may be lost, and
    the planner knows the table's real size when it chooses between a broadcast and a shuffle.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
