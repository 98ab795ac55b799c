"""Period and daily figures from stored summaries, without reading earlier telemetry again.

A summary holds the minutes of one series and clock hour that have samples, and how many: at most sixty entries,
however often a display reports.  Summaries of the same hour join by adding their minutes, in any order, so each
daily run stores those of its own files and a late line needs no earlier file.  Silences are read off the joined
minutes.  Rolling periods start at the minute of a company's latest sample, so an hour is cut there into two
pieces; each lies wholly inside or outside every period.  Layout under the store: ``run=<landing day>``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.operators.gaps import CADENCE_MINUTES, GAP_THRESHOLD_MINUTES, SERIES, series_samples
from fleetscope.operators.ingest import for_file_days
from fleetscope.operators.samples import LINE

HOURS = "company_id bigint, zone_id bigint, display_id bigint, hour timestamp, seen array<struct<ts:timestamp,samples:bigint>>"


def _by_hour(minutes: DataFrame) -> DataFrame:
    return minutes.groupBy(*SERIES, F.date_trunc("hour", "ts").alias("hour")).agg(
        F.sort_array(F.collect_list(F.struct("ts", "samples"))).alias("seen"))


def summarise(telemetry: DataFrame) -> DataFrame:
    """One summary per series and clock hour with samples; lines uploaded twice count once."""
    lines = series_samples(telemetry).dropDuplicates(LINE)
    return _by_hour(lines.groupBy(*SERIES, "ts").agg(F.count("*").alias("samples")))


def joined(hours: DataFrame) -> DataFrame:
    """One summary per series and clock hour from several."""
    minutes = hours.select(*SERIES, F.inline("seen")).groupBy(*SERIES, "ts").agg(F.sum("samples").alias("samples"))
    return _by_hour(minutes)


def record(telemetry: DataFrame, store: str, run: dt.date) -> None:
    """Store the summaries of the files that landed on ``run``; a repeated run replaces its own."""
    summarise(for_file_days(telemetry, [run])).write.mode("overwrite").parquet(f"{store}/run={run}")


def read(spark: SparkSession, store: str) -> DataFrame:
    """All stored summaries, one per series and clock hour."""
    return joined(spark.read.schema(f"{HOURS}, run date").parquet(store))


def _downtime(before: Column, at: Column) -> Column:
    gap = F.floor((F.unix_seconds(at) - F.unix_seconds(before)) / 60)
    return F.when(gap > GAP_THRESHOLD_MINUTES, gap - CADENCE_MINUTES).otherwise(0).cast("long")


def pieces(hours: DataFrame) -> DataFrame:
    """``hours`` as grouped samples, which the period, daily and zone operators take in place of single ones.

    One or two rows per summary: company_id, zone_id, display_id, ts (the first minute), day, anchor (the
    company's latest sample), rows, downtime and outages.  A silence counts where it ends.
    """
    latest = hours.groupBy("company_id").agg(F.max(F.element_at("seen", -1)["ts"]).alias("anchor"))
    before = F.lag(F.element_at("seen", -1)["ts"]).over(Window.partitionBy(*SERIES).orderBy("hour"))
    hours = hours.withColumn("before", before).join(latest, "company_id")
    previous = lambda i: F.when(i == 0, F.col("before")).otherwise(F.get("seen", i - 1)["ts"])
    lost = F.transform("seen", lambda x, i: F.struct(x["ts"].alias("ts"), x["samples"].alias("samples"), _downtime(previous(i), x["ts"]).alias("downtime")))
    total = lambda values: F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)

    def piece(late: bool) -> Column:
        part = F.filter("lost", lambda x: (F.minute(x["ts"]) >= F.minute("anchor")) == F.lit(late))
        return F.struct(F.get(part, F.lit(0))["ts"].alias("ts"), total(part["samples"]).alias("rows"),
                        total(part["downtime"]).alias("downtime"), F.size(F.filter(part, lambda x: x["downtime"] > 0)).cast("long").alias("outages"))

    parts = hours.withColumn("lost", lost).select(*SERIES, "anchor", F.inline(F.array(piece(False), piece(True))))
    return parts.where("rows > 0").withColumn("day", F.to_date("ts"))
