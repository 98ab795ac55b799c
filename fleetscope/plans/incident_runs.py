"""Offline displays at the moments the incident job ran, kept per run and compared with earlier runs.

A registered display is offline at a run if no sample of it was taken earlier on the run's date.  Each run is
stored in a partition of its own, so a late or repeated run leaves the same history as runs in order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.operators.offline import first_seen, registered_macs
from fleetscope.sources.sinks import write_partitioned

_COUNTS = "company_id bigint, run timestamp, displays bigint, offline bigint, run_micros bigint"
_OFFLINE = "company_id bigint, run timestamp, mac string, run_micros bigint"


def record(telemetry: DataFrame, registry: DataFrame, runs: Sequence[dt.datetime], store: str) -> None:
    """Store which registered displays are offline at each of ``runs``, usually one.

    Only samples of the runs' dates are read.  Under ``store``, ``counts`` has a row per company and run, and
    ``offline`` a row per company, run and offline MAC."""
    if not runs:
        return
    spark = telemetry.sparkSession
    moments = spark.createDataFrame([(r,) for r in set(runs)], "run timestamp").withColumn("day", F.to_date("run"))
    seen = first_seen(telemetry, sorted({r.date() for r in runs})).join(moments, "day").where("first_ts < run").select("run", "mac")
    macs = registered_macs(registry)
    # One row per registered display and run is what is stored of a display that stays silent.
    offline = macs.join(F.broadcast(moments.select("run"))).join(seen, ["run", "mac"], "left_anti").withColumn("run_micros", F.unix_micros("run"))
    write_partitioned(offline.select("company_id", "run", "mac", "run_micros"), f"{store}/offline", ["run_micros"], files_per_partition=1)
    stored = spark.read.schema(_OFFLINE).parquet(f"{store}/offline").where(F.col("run").isin(list(runs)))
    displays = macs.groupBy("company_id").agg(F.count("*").alias("displays"))
    counts = displays.join(F.broadcast(moments.select("run"))).join(
        stored.groupBy("company_id", "run").agg(F.count("*").alias("offline")), ["company_id", "run"], "left")
    write_partitioned(counts.select("company_id", "run", "displays", F.coalesce("offline", F.lit(0)).alias("offline"), F.unix_micros("run").alias("run_micros")),
                      f"{store}/counts", ["run_micros"], files_per_partition=1)


def run_history(spark: SparkSession, store: str) -> DataFrame:
    """Per company and run: displays, offline ones, those that went offline since the run before on the same date,
    and both against the previous date (null or 0 where that date had no run)."""
    counts = spark.read.schema(_COUNTS).parquet(f"{store}/counts").drop("run_micros").withColumn("day", F.to_date("run"))
    offline = spark.read.schema(_OFFLINE).parquet(f"{store}/offline").drop("run_micros")
    runs = counts.select("run", "day").distinct()
    before = runs.withColumn("before", F.lag("run").over(Window.partitionBy("day").orderBy("run"))).drop("day")
    known = offline.select("company_id", "mac", F.col("run").alias("before"))
    new = offline.join(before, "run").join(known, ["company_id", "mac", "before"], "left_anti").groupBy("company_id", "run").agg(F.count("*").alias("newly_offline"))
    counts = counts.join(new, ["company_id", "run"], "left").na.fill(0, ["newly_offline"])
    so_far = Window.partitionBy("company_id", "day").orderBy("run").rowsBetween(Window.unboundedPreceding, 0)
    yesterday = counts.groupBy("company_id", F.date_add("day", 1).alias("day")).agg(
        F.max_by("offline", "run").alias("offline_yesterday"), F.sum("newly_offline").alias("incidents_yesterday"))
    out = counts.withColumn("incidents_today", F.sum("newly_offline").over(so_far)).join(yesterday, ["company_id", "day"], "left").na.fill(0, ["incidents_yesterday"])
    return out.select("company_id", "run", "displays", "offline", "newly_offline", "offline_yesterday", (F.col("offline") - F.col("offline_yesterday")).alias("delta"),
                      "incidents_today", "incidents_yesterday", (F.col("incidents_today") - F.col("incidents_yesterday")).alias("difference"))
