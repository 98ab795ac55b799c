"""Daily availability as each landing day's run published it, with the corrections that late files bring.

Runs keep a summary per display and clock hour: the minutes with samples, as the bits of one number, and how
many samples there were.  Summaries of the same hour join by OR and by sum, whatever order the lines came in, and
every silence can be read off them.  So a run needs its own files and stored summaries, never earlier files.
Layout under the store: ``hours/run=<day>`` and ``revisions/run=<day>``; a repeated run replaces its own folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.operators.gaps import CADENCE_MINUTES, GAP_THRESHOLD_MINUTES, SERIES, series_samples
from fleetscope.operators.ingest import for_file_days
from fleetscope.operators.periods import calendar_availability
from fleetscope.operators.samples import LINE

HOURS = "company_id bigint, zone_id bigint, display_id bigint, hour timestamp, minutes bigint, samples bigint"
FIGURES = ("samples", "downtime", "displays")
REVISIONS = "company_id bigint, day date, revision int, samples bigint, downtime bigint, displays bigint, availability double, downtime_change bigint"


def hour_summaries(telemetry: DataFrame) -> DataFrame:
    """Per series and clock hour: ``minutes``, with bit m set if minute m has a sample, and ``samples``."""
    lines = series_samples(telemetry).dropDuplicates(LINE)
    return lines.groupBy(*SERIES, F.date_trunc("hour", "ts").alias("hour")).agg(
        F.bit_or(F.expr("shiftleft(1L, minute(ts))")).alias("minutes"), F.count("*").alias("samples"))


def joined(hours: DataFrame) -> DataFrame:
    """Summaries of the same hour as one."""
    return hours.groupBy(*SERIES, "hour").agg(F.bit_or("minutes").alias("minutes"), F.sum("samples").alias("samples"))


def _lost(gap: Column) -> Column:
    return F.when(gap > GAP_THRESHOLD_MINUTES, gap - CADENCE_MINUTES).otherwise(0)


def display_hours(hours: DataFrame) -> DataFrame:
    """``hours`` (one row per series and hour) with the first and last minute, counted from 1970, and the downtime
    and outages booked in the hour, those of a silence that began before it included."""
    start = F.floor(F.unix_seconds("hour") / 60)
    seen = F.expr("filter(sequence(0, 59), m -> (shiftright(minutes, m) & 1) = 1)")
    hours = hours.withColumn("seen", seen).withColumns({"first": start + F.element_at("seen", 1), "last": start + F.element_at("seen", -1)})
    before = F.lag("last").over(Window.partitionBy(*SERIES).orderBy("hour"))
    inside = F.zip_with(F.slice("seen", 2, 59), F.slice("seen", F.lit(1), F.size("seen") - 1), lambda b, a: _lost(b - a))
    lost = F.concat(inside.cast("array<bigint>"), F.array(F.coalesce(_lost(F.col("first") - before), F.lit(0)).cast("long")))
    return hours.withColumn("lost", lost).select(
        *SERIES, "hour", "samples", "first", "last", F.aggregate("lost", F.lit(0).cast("long"), lambda a, x: a + x).alias("downtime"),
        F.size(F.filter("lost", lambda x: x > 0)).cast("long").alias("outages"))


def company_days(hours: DataFrame) -> DataFrame:
    """Per company and date: samples, downtime, outages and displays, from summaries alone."""
    by_display = display_hours(hours).groupBy("company_id", F.to_date("hour").alias("day"), "display_id").agg(
        *(F.sum(c).alias(c) for c in ("samples", "downtime", "outages")))
    return by_display.groupBy("company_id", "day").agg(
        *(F.sum(c).alias(c) for c in ("samples", "downtime", "outages")), F.count("*").alias("displays"))


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table written run by run, or an empty one before the first run."""
    try:
        return spark.read.schema(f"{schema}, run date").parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"{schema}, run date")


def publish(telemetry: DataFrame, store: str, run: dt.date) -> None:
    """One daily run: read the files of ``run`` and publish every company's days whose figures they change.

    ``telemetry`` may hold other files too; their lines are not read.  Runs go in order of their days.  Repeating
    the last run gives the same result, and earlier revisions stay as they are.
    """
    spark = telemetry.sparkSession
    hour_summaries(for_file_days(telemetry, [run])).write.mode("overwrite").parquet(f"{store}/hours/run={run}")
    known = _stored(spark, f"{store}/hours", HOURS).where(F.col("run") <= F.lit(run))
    since = known.where(F.col("run") == F.lit(run)).agg(F.to_date(F.min("hour"))).first()[0]
    # Nothing before the first date with new lines can change; of it, only each display's last hour matters.
    new_days = F.col("hour") >= F.lit(since).cast("timestamp")
    earlier = known.where(~new_days).groupBy(*SERIES).agg(F.max("hour").alias("hour"))
    last = known.where(~new_days).join(earlier, [*SERIES, "hour"], "left_semi")
    figures = company_days(joined(known.where(new_days).unionByName(last))).where(F.col("day") >= F.lit(since))
    published = _stored(spark, f"{store}/revisions", REVISIONS).where(F.col("run") < F.lit(run))
    before = published.groupBy("company_id", "day").agg(F.max_by(F.struct("revision", *FIGURES), "revision").alias("b"))
    changed = figures.join(before, ["company_id", "day"], "left").where(
        ~F.struct(*FIGURES).eqNullSafe(F.struct(*(F.col(f"b.{c}").alias(c) for c in FIGURES))))
    revisions = changed.select("company_id", "day", (F.coalesce("b.revision", F.lit(0)) + 1).cast("int").alias("revision"), *FIGURES,
                               calendar_availability(F.col("downtime"), F.col("displays"), 1).alias("availability"),
                               (F.col("downtime") - F.col("b.downtime")).alias("downtime_change"))
    revisions.coalesce(1).write.mode("overwrite").parquet(f"{store}/revisions/run={run}")  # a row per company and changed day


def read_revisions(spark: SparkSession, store: str) -> DataFrame:
    """All published rows: company_id, day, run, revision, the figures, availability and downtime_change."""
    return _stored(spark, f"{store}/revisions", REVISIONS).select(
        "company_id", "day", "run", "revision", *FIGURES, "availability", "downtime_change")
