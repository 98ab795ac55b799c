"""Hourly snapshots of registered displays not yet seen on a day.

A registered MAC is *seen by* snapshot ``s`` of day ``D`` when some sample with that MAC has its minute on
``D`` and before ``s``.  Snapshots are D 01:00 ... D+1 00:00.  Seeing is monotone within a day, so the
per-MAC first sample of the day decides every snapshot: one partial aggregation over the samples and a
join against the registry (which grows with the fleet, not with the samples).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.parse import minute_of, written_on

SNAPSHOTS_PER_DAY = 24


def registered_macs(registry: DataFrame) -> DataFrame:
    """(company_id, mac): a MAC registered under two companies belongs to both."""
    return registry.select(F.col("fkEmpresa").alias("company_id"), F.col("mac_addres").alias("mac")).distinct()


def day_samples(telemetry: DataFrame, days: list[dt.date]) -> DataFrame:
    s = (telemetry.where(written_on("data_hora", days))
         .select("mac", minute_of("data_hora").alias("ts")).where(F.col("ts").isNotNull()))
    return s.withColumn("day", F.to_date("ts")).where(F.col("day").isin(days))


def first_seen(telemetry: DataFrame, days: list[dt.date]) -> DataFrame:
    """(mac, day, first_ts): each MAC's first sample minute on each of ``days``."""
    return day_samples(telemetry, days).groupBy("mac", "day").agg(F.min("ts").alias("first_ts"))


def days_with_samples(telemetry: DataFrame, days: list[dt.date]) -> DataFrame:
    """(day, has_samples) for each of ``days``."""
    present = day_samples(telemetry, days).groupBy("day").agg(F.lit(True).alias("has_samples"))
    all_days = telemetry.sparkSession.createDataFrame([(d,) for d in days], "day date")
    return all_days.join(present, "day", "left").select("day", F.coalesce("has_samples", F.lit(False)).alias("has_samples"))


def _snapshot_times(day: Column) -> Column:
    base = F.to_timestamp(day)
    return F.transform(F.sequence(F.lit(1), F.lit(SNAPSHOTS_PER_DAY)), lambda h: base + F.make_dt_interval(hours=h))


def snapshots(telemetry: DataFrame, registry: DataFrame, days: list[dt.date]) -> DataFrame:
    """(company_id, day, snapshot, mac, offline) for every registered MAC, day and hourly snapshot."""
    reg = registered_macs(registry).withColumn("day", F.explode(F.array(*[F.lit(d) for d in days])))
    g = reg.join(first_seen(telemetry, days), ["mac", "day"], "left")
    return (g.select("company_id", "day", "mac", "first_ts", F.explode(_snapshot_times(F.col("day"))).alias("snapshot"))
            .withColumn("offline", F.col("first_ts").isNull() | (F.col("first_ts") >= F.col("snapshot")))
            .drop("first_ts"))


def offline_displays(telemetry: DataFrame, registry: DataFrame, day: dt.date) -> DataFrame:
    return snapshots(telemetry, registry, [day]).select("company_id", "snapshot", "mac", "offline")


def newly_offline_rows(snaps: DataFrame) -> DataFrame:
    """Offline at a snapshot and not offline at the day's previous snapshot (all offline at the first)."""
    w = Window.partitionBy("company_id", "day", "mac").orderBy("snapshot")
    return (snaps.withColumn("_prev", F.lag("offline").over(w))
            .where(F.col("offline") & ~F.coalesce(F.col("_prev"), F.lit(False))).drop("_prev"))


def newly_offline(telemetry: DataFrame, registry: DataFrame, day: dt.date) -> DataFrame:
    snaps = snapshots(telemetry, registry, [day])
    return newly_offline_rows(snaps).select("company_id", "snapshot", "mac")


def offline_day_over_day(telemetry: DataFrame, registry: DataFrame, day: dt.date) -> DataFrame:
    """Offline count at each snapshot of ``day`` against the count at the previous day's last snapshot
    (null when the previous day has no samples at all)."""
    yesterday = day - dt.timedelta(days=1)
    snaps = snapshots(telemetry, registry, [yesterday, day])
    counts = snaps.groupBy("company_id", "day", "snapshot").agg(F.count_if("offline").alias("offline"))
    today = counts.where(F.col("day") == F.lit(day))
    last_before = (counts.where(F.col("snapshot") == F.lit(dt.datetime.combine(day, dt.time())))
                   .select("company_id", F.col("offline").alias("_y")))
    # Presence of samples on the previous day, keyed by the day it is compared with.
    has_prev = days_with_samples(telemetry, [yesterday]).select(F.date_add("day", 1).alias("day"), "has_samples")
    out = today.join(last_before, "company_id", "left").join(has_prev, "day", "left")
    y = F.when(F.col("has_samples"), F.col("_y"))
    return out.select("company_id", "snapshot", F.col("offline").cast("long").alias("offline"),
                      y.cast("long").alias("offline_yesterday"), (F.col("offline") - y).cast("long").alias("delta"))


def incidents_day_over_day(telemetry: DataFrame, registry: DataFrame, day: dt.date) -> DataFrame:
    """New offline incidents (rows of the newly-offline list) per company today and yesterday;
    yesterday counts 0 when it has no sample at all."""
    yesterday = day - dt.timedelta(days=1)
    snaps = snapshots(telemetry, registry, [yesterday, day])
    per_day = newly_offline_rows(snaps).groupBy("company_id", "day").agg(F.count("*").alias("n"))
    present = days_with_samples(telemetry, [yesterday])
    counted = (per_day.join(present, "day", "left")
               .groupBy("company_id")
               .agg(F.sum(F.when(F.col("day") == F.lit(day), F.col("n")).otherwise(0)).alias("today"),
                    F.sum(F.when((F.col("day") == F.lit(yesterday)) & F.col("has_samples"), F.col("n"))
                          .otherwise(0)).alias("yesterday")))
    companies = registered_macs(registry).select("company_id").distinct()
    out = companies.join(counted, "company_id", "left")
    t = F.coalesce(F.col("today"), F.lit(0)).cast("long")
    y = F.coalesce(F.col("yesterday"), F.lit(0)).cast("long")
    return out.select("company_id", t.alias("incidents_today"), y.alias("incidents_yesterday"), (t - y).alias("difference"))
