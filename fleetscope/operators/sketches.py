"""Approximate aggregates that stay mergeable: per-hour latency percentiles and daily distinct displays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.parse import minute_of, nan_to_null
from fleetscope.operators.samples import LINE

QUANTILES = (0.5, 0.95, 0.99)
# Rank error of the percentile sketch is about n / accuracy.
PERCENTILE_ACCURACY = 10000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def latency_quantiles_hourly(telemetry: DataFrame) -> DataFrame:
    """Approximate p50/p95/p99 latency per (company, zone, clock hour) with the exact count ``n``.

    Lines are de-duplicated on the narrow projection; the percentile sketch is a partial aggregate, so a
    busy hour is merged from per-task sketches instead of being sorted in one task."""
    s = (telemetry.select(*LINE, F.col("id_empresa").alias("company_id"), F.col("id_zona").alias("zone_id"),
                          minute_of("data_hora").alias("ts"), nan_to_null("latencia").alias("latency"))
         .where(F.col("ts").isNotNull() & F.col("company_id").isNotNull() & F.col("zone_id").isNotNull()
                & (F.col("latency") >= 0))
         .dropDuplicates(LINE))
    pct = F.percentile_approx("latency", list(QUANTILES), PERCENTILE_ACCURACY)
    return (s.groupBy("company_id", "zone_id", F.date_trunc("hour", "ts").alias("hour"))
            .agg(F.count("*").alias("n"), pct.alias("p"))
            .select("company_id", "zone_id", "hour", "n", F.col("p")[0].alias("p50"),
                    F.col("p")[1].alias("p95"), F.col("p")[2].alias("p99")))


def active_displays_daily_approx(telemetry: DataFrame) -> DataFrame:
    """Approximate distinct reporting displays per (company, date); copies do not change a distinct count,
    so no de-duplication is needed."""
    s = (telemetry.select(F.col("id_empresa").alias("company_id"), F.col("id_display").alias("display_id"),
                          minute_of("data_hora").alias("ts"))
         .where(F.col("ts").isNotNull() & F.col("company_id").isNotNull()))
    return (s.groupBy("company_id", F.to_date("ts").alias("day"))
            .agg(F.approx_count_distinct("display_id", DISTINCT_RSD).alias("displays")))
