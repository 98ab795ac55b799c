"""What displays use up: traffic, disk space and the memory of their programs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.parse import nan_to_null
from fleetscope.operators.ingest import MIB
from fleetscope.operators.samples import LINE, distinct_lines, readable_samples


def data_volume_daily(telemetry: DataFrame) -> DataFrame:
    """Bytes sent and received per display and date, from counters that restart at every boot.

    A boot's bytes of a date are the rise of its greatest counter value over the dates before.  Greatest
    values ignore copies of a line, so each task sends one row per display, boot and date."""
    days = (readable_samples(telemetry, F.col("id_display").alias("display_id"), "boot_time", "upload", "download")
            .groupBy("display_id", "boot_time", F.to_date("ts").alias("day"))
            .agg(F.max("upload").alias("upload"), F.max("download").alias("download")))
    dates = Window.partitionBy("display_id", "boot_time").orderBy("day")
    rise = lambda c: F.when(F.col("boot_time").isNotNull(), F.max(c).over(dates.rowsBetween(Window.unboundedPreceding, 0)) - F.coalesce(
        F.max(c).over(dates.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (days.select("display_id", "day", rise("upload").alias("sent"), rise("download").alias("received"))
            .groupBy("display_id", "day").agg(F.coalesce(F.sum("sent"), F.lit(0)).alias("sent_bytes"),
                                              F.coalesce(F.sum("received"), F.lit(0)).alias("received_bytes")))


def disk_full_forecast(telemetry: DataFrame) -> DataFrame:
    """Days until each display's disk is full, by the least-squares growth of its daily greatest usage."""
    days = (readable_samples(telemetry, F.col("id_display").alias("display_id"), "disco_usado", "total_disco")
            .groupBy("display_id", F.to_date("ts").alias("day"))
            .agg(F.max("disco_usado").alias("used"), F.max("total_disco").alias("total")).where("used is not null"))
    known = days.groupBy("display_id").agg(
        F.count("*").alias("dates"), F.max_by("used", "day").alias("used_bytes"), F.max_by("total", "day").alias("total_bytes"),
        F.regr_slope(F.col("used").cast("double"), F.unix_date("day").cast("double")).alias("growth"))
    left = F.col("total_bytes") - F.col("used_bytes")
    return known.withColumn("days_left", F.when(left <= 0, 0.0).when(F.col("growth") >= 1, left / F.col("growth")))


def process_footprint_daily(processes: DataFrame) -> DataFrame:
    """Memory and CPU of every program per company and date, and on how many displays it runs.

    A program's memory in a snapshot is the sum over its processes.  Totals go from snapshot to display
    to company, so a program that runs everywhere reaches the last step as one row per display."""
    lines = distinct_lines(readable_samples(processes, F.col("id_empresa").alias("company_id"), F.col("id_display").alias("display_id"),
                                            F.col("nome").alias("program"), "memoria", nan_to_null("uso_cpu").alias("cpu"))
                           .where("company_id is not null"))
    snapshots = lines.groupBy("company_id", "program", "display_id", "ts").agg(
        F.sum("memoria").alias("memory"), F.sum("cpu").alias("cpu"), F.count("cpu").alias("readings"))
    key = ["company_id", F.to_date("ts").alias("day"), "program"]
    displays = snapshots.groupBy(*key, "display_id").agg(
        F.count("*").alias("snapshots"), F.sum("memory").alias("memory"), F.count("memory").alias("measured"),
        F.max("memory").alias("peak"), F.sum("cpu").alias("cpu"), F.sum("readings").alias("readings"))
    return displays.groupBy("company_id", "day", "program").agg(
        F.count("display_id").alias("displays"), F.sum("snapshots").alias("snapshots"),
        (F.try_divide(F.sum("memory"), F.sum("measured")) / MIB).alias("memory_mean_mb"), (F.max("peak") / MIB).alias("memory_peak_mb"),
        F.try_divide(F.sum("cpu"), F.sum("readings")).alias("cpu_mean"))
