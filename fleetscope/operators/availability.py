"""Span availability: the share of a display's observed span on a date not lost to gaps.

Per (company, zone, display) and date, samples ordered by (ts, arquivo, linha); ``gap`` is the minutes
since the previous sample of the same date.  ``span`` is last minus first sample in minutes and
``off = sum(gap - 1.5)`` over gaps above 1.5 minutes; availability is ``min((span - off) / span * 100, 100)``
half-even at 2 dp, or 100 with fewer than two samples or a zero span.  The hourly variant charges a gap to
the hour of its closing sample even when it reaches back into an earlier hour, so it can go negative.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.parse import written_on
from fleetscope.functions.rounding import hundredths, round_half_even
from fleetscope.operators.gaps import ALERT_METRICS, SERIES, gap_samples

SPAN_GAP_MINUTES = 1.5


def _off(gap: Column) -> Column:
    return F.sum(F.when(gap > SPAN_GAP_MINUTES, gap - F.lit(SPAN_GAP_MINUTES)).otherwise(F.lit(0.0)))


def _span_minutes() -> Column:
    return ((F.unix_seconds(F.max("ts")) - F.unix_seconds(F.min("ts"))) / F.lit(60)).cast("long")


def span_value(n: Column, span: Column, off: Column) -> Column:
    value = F.least(F.try_divide((span - off).cast("double"), span.cast("double")) * 100.0, F.lit(100.0))
    return F.when((n < 2) | (span == 0), F.lit(100.0)).otherwise(round_half_even(value, 2))


def display_day_stats(samples: DataFrame) -> DataFrame:
    """Per (company, zone, display, day): samples, downtime, outages, span availability and, when the
    samples carry alert flags, the episodes of all metrics summed."""
    aggs = [F.count("*").alias("samples"), F.sum("downtime").alias("downtime"),
            F.count_if("is_outage").alias("outages"), _span_minutes().alias("_span"),
            _off(F.col("day_gap")).alias("_off")]
    if "cpu_start" in samples.columns:
        aggs.append(sum((F.count_if(f"{m}_start") for m in ALERT_METRICS), F.lit(0)).alias("alert_episodes"))
    out = samples.groupBy(*SERIES, "day").agg(*aggs)
    return (out.withColumn("availability", span_value(F.col("samples"), F.col("_span"), F.col("_off")))
               .drop("_span", "_off"))


def availability_span(telemetry: DataFrame) -> DataFrame:
    return display_day_stats(gap_samples(telemetry)).select(*SERIES, "day", "availability")


def _one_day(telemetry: DataFrame, day: dt.date | None) -> tuple[DataFrame, Column | None]:
    """Lines and sample filter for a single date: exact for date-local metrics, pushed to the scan."""
    if day is None:
        return telemetry, None
    return telemetry.where(written_on("data_hora", [day])), F.to_date("ts") == F.lit(day)


def availability_hourly_display(telemetry: DataFrame, day: dt.date | None = None) -> DataFrame:
    lines, only_day = _one_day(telemetry, day)
    s = gap_samples(lines, where=only_day).withColumn("hour", F.concat(F.date_format("ts", "HH"), F.lit("h")))
    hourly = (s.groupBy(*SERIES, "day", "hour")
              .agg(F.count("*").alias("n"), _span_minutes().alias("span"), _off(F.col("day_gap")).alias("off")))
    per_day = Window.partitionBy(*SERIES, "day")
    return (hourly.withColumn("_day_n", F.sum("n").over(per_day))
            .where(F.col("_day_n") >= 2)
            .select(*SERIES, "day", "hour",
                    span_value(F.col("n"), F.col("span"), F.col("off")).alias("availability")))


def mean_of_rounded(values_2dp: Column) -> Column:
    """Unweighted mean of 2-dp values, summed as integer hundredths, half-even at 2 dp."""
    return F.rint(F.sum(hundredths(values_2dp)) / F.count(values_2dp)) / F.lit(100.0)


def availability_hourly_zone(telemetry: DataFrame, day: dt.date | None = None) -> DataFrame:
    return (availability_hourly_display(telemetry, day)
            .groupBy("company_id", "zone_id", "day", "hour")
            .agg(mean_of_rounded(F.col("availability")).alias("availability")))


def display_daily_health(telemetry: DataFrame) -> DataFrame:
    return (display_day_stats(gap_samples(telemetry, alerts=True))
            .select(*SERIES, "day", "samples", "downtime", "outages", "availability", "alert_episodes"))
