"""Zone-level metrics: daily status against the contract target, outage recurrence, period and
fortnight comparisons, fleet share and the company roll-ups built on them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.parse import written_on
from fleetscope.functions.rounding import round_binary_exact
from fleetscope.operators.availability import display_day_stats, mean_of_rounded
from fleetscope.operators.dimensions import DEFAULT_TARGET, contracts_on, with_zone_name
from fleetscope.operators.gaps import gap_samples, series_samples
from fleetscope.operators.periods import calendar_availability, days_before, period_sums, sample_counts

FORTNIGHT_DAYS = 14
FORTNIGHT_MINUTES = 20160
RECURRENCE_DAYS = 7
# Zone status bands: stable at target + margin or above, at risk from the target, critical below it.
STABLE_MARGIN = 3.0


def _trend(delta: Column, steady: str) -> Column:
    return F.when(delta > 0, F.lit("melhora")).when(delta < 0, F.lit("piora")).otherwise(F.lit(steady))


def _day_filter(day: dt.date | None) -> Column | None:
    return None if day is None else (F.to_date(F.col("ts")) == F.lit(day))


def zone_day_status(telemetry: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Per (company_id, zone_id, day): displays, mean display span availability (2 dp) and alert
    episodes.  With ``day`` only that date's samples are read, before any shuffle."""
    lines = telemetry if day is None else telemetry.where(written_on("data_hora", [day]))
    samples = gap_samples(lines, alerts=True, where=_day_filter(day))
    per_display = display_day_stats(samples)
    return (per_display.groupBy("company_id", "zone_id", "day")
            .agg(F.count("*").alias("displays"), mean_of_rounded(F.col("availability")).alias("uptime"),
                 F.sum("alert_episodes").cast("long").alias("alerts")))


def status_band(uptime: Column, target: Column) -> Column:
    return (F.when(uptime >= target + F.lit(STABLE_MARGIN), F.lit("Estável"))
             .when(uptime >= target, F.lit("Em Risco")).otherwise(F.lit("Crítico")))


def status_of_days(zone_days: DataFrame, contracts: DataFrame, zone_catalog: DataFrame) -> DataFrame:
    """Zone days (see ``zone_day_status``) with zone name, the target of that day's contract and the status."""
    targets = contracts_on(zone_days.select("company_id", "day").distinct(), contracts)
    target = F.coalesce("target", F.lit(DEFAULT_TARGET))
    return (with_zone_name(zone_days, zone_catalog).join(targets, ["company_id", "day"], "left")
            .select("company_id", "day", "zone_id", "zone_name", "displays", "uptime", target.alias("target"),
                    status_band(F.col("uptime"), target).alias("status"),
                    F.coalesce("alerts", F.lit(0)).cast("long").alias("alerts")))


def zone_status(telemetry: DataFrame, contracts: DataFrame, zone_catalog: DataFrame, day: dt.date) -> DataFrame:
    return status_of_days(zone_day_status(telemetry, day), contracts, zone_catalog).drop("day")


def company_kpis(zone_status_rows: DataFrame, by: Sequence[str] = ("company_id",)) -> DataFrame:
    return (zone_status_rows.groupBy(*by)
            .agg(F.sum("displays").cast("long").alias("displays"), F.count("*").alias("zones"),
                 F.count_if(F.col("alerts") > 0).alias("zones_with_alerts"),
                 mean_of_rounded(F.col("uptime")).alias("uptime")))


def extreme_zones(zone_status_rows: DataFrame, by: Sequence[str] = ("company_id",)) -> DataFrame:
    """Zones with the most and the fewest alert episodes; ties go to the lowest zone id."""
    return (zone_status_rows.groupBy(*by)
            .agg(F.max_by("zone_id", F.struct(F.col("alerts"), -F.col("zone_id"))).alias("critical_zone_id"),
                 F.min_by("zone_id", F.struct(F.col("alerts"), F.col("zone_id"))).alias("stable_zone_id")))


def recurrence_risk(outages: Column) -> Column:
    return (F.when(outages >= 5, F.lit("alto")).when(outages >= 3, F.lit("médio")).otherwise(F.lit("baixo")))


def zone_recurrences(telemetry: DataFrame) -> DataFrame:
    s = gap_samples(telemetry, anchor=True)
    recent = s.where(F.col("is_outage") & (F.col("ts") >= days_before("anchor", RECURRENCE_DAYS)))
    return (recent.groupBy("company_id", "zone_id").agg(F.count("*").alias("outages"))
            .select("company_id", "zone_id", "outages", recurrence_risk(F.col("outages")).alias("risk")))


def zone_outage_trend(telemetry: DataFrame) -> DataFrame:
    return (gap_samples(telemetry).where("is_outage")
            .groupBy("company_id", "zone_id", "day").agg(F.count("*").alias("outages")))


def zone_period_metrics(telemetry: DataFrame | None, samples: DataFrame | None = None) -> DataFrame:
    s = samples if samples is not None else gap_samples(telemetry, anchor=True)
    per_display = period_sums(s, ["company_id", "zone_id", "display_id"])
    z = (per_display.groupBy("company_id", "zone_id", "days")
         .agg(F.sum("down_cur").cast("long").alias("downtime"),
              F.sum("down_prev").cast("long").alias("downtime_previous"),
              F.count_if(F.col("rows_cur") > 0).alias("displays"),
              F.count_if(F.col("out_cur") > 0).alias("displays_with_outage"),
              F.sum("out_cur").cast("long").alias("outages"))
         .where(F.col("displays") > 0))
    a = calendar_availability(F.col("downtime"), F.col("displays"), F.col("days"))
    ap = calendar_availability(F.col("downtime_previous"), F.col("displays"), F.col("days"))
    return (z.withColumns({"availability": a, "availability_previous": ap})
            .withColumn("delta", round_binary_exact(F.col("availability") - F.col("availability_previous"), 2))
            .select("company_id", "zone_id", F.col("days").cast("int").alias("days"), "downtime",
                    "downtime_previous", "displays", "displays_with_outage", "outages", "availability",
                    "availability_previous", "delta", _trend(F.col("delta"), "estável").alias("trend")))


def _fortnight_availability(down: Column, capacity: Column) -> Column:
    return round_binary_exact(F.greatest(F.lit(0.0), F.lit(100.0) - down / capacity * 100.0), 2)


def zone_fortnight_comparison(telemetry: DataFrame | None, samples: DataFrame | None = None) -> DataFrame:
    s = samples if samples is not None else gap_samples(telemetry, anchor=True)
    _, outages = sample_counts(s)
    cur = F.col("ts") >= days_before("anchor", FORTNIGHT_DAYS)
    prev = (F.col("ts") >= days_before("anchor", 2 * FORTNIGHT_DAYS)) & ~cur
    per_display = (s.groupBy("company_id", "zone_id", "display_id")
                   .agg(F.sum(F.when(cur, F.col("downtime")).otherwise(0)).alias("down"),
                        F.sum(F.when(prev, F.col("downtime")).otherwise(0)).alias("down_prev"),
                        F.sum(F.when(cur, outages).otherwise(0)).alias("outages")))
    z = (per_display.groupBy("company_id", "zone_id")
         .agg((F.count("*") * F.lit(FORTNIGHT_MINUTES)).cast("long").alias("capacity"),
              F.sum("down").cast("long").alias("down"), F.sum("down_prev").cast("long").alias("down_previous"),
              F.sum("outages").cast("long").alias("outages")))
    z = (z.withColumns({"down_difference": F.col("down") - F.col("down_previous"),
                        "availability": _fortnight_availability(F.col("down"), F.col("capacity")),
                        "availability_previous": _fortnight_availability(F.col("down_previous"), F.col("capacity"))})
          .withColumn("delta", round_binary_exact(F.col("availability") - F.col("availability_previous"), 2))
          .withColumn("points", round_binary_exact(F.col("delta") * 100.0, 0).cast("long")))
    return z.select("company_id", "zone_id", "capacity", "down", "down_previous", "down_difference",
                    "availability", "availability_previous", "delta", "points",
                    _trend(F.col("delta"), "estavel").alias("trend"), "outages",
                    F.when(F.col("outages") > 1, F.lit("Sim")).otherwise(F.lit("Não")).alias("recurrence"))


def zone_fortnight_forecast(comparison: DataFrame) -> DataFrame:
    fa = round_binary_exact(F.least(F.lit(100.0), F.greatest(F.lit(0.0), F.col("availability") + F.col("delta"))), 2)
    return (comparison.withColumn("forecast_availability", fa)
            .select("company_id", "zone_id", "forecast_availability",
                    F.floor((F.lit(1.0) - F.col("forecast_availability") / 100.0) * F.col("capacity"))
                    .cast("long").alias("forecast_downtime")))


def company_display_counts(telemetry: DataFrame) -> DataFrame:
    """(company_id, fleet_displays): distinct displays a company ever reported, over all data."""
    return (series_samples(telemetry).select("company_id", "display_id").distinct()
            .groupBy("company_id").agg(F.count("*").alias("fleet_displays")))


def zone_fleet_share(telemetry: DataFrame) -> DataFrame:
    s = gap_samples(telemetry, anchor=True).where(F.col("ts") >= days_before("anchor", RECURRENCE_DAYS))
    per_display = s.groupBy("company_id", "zone_id", "display_id").agg(F.sum("downtime").alias("down"))
    z = (per_display.groupBy("company_id", "zone_id")
         .agg(F.sum("down").cast("long").alias("downtime"), F.count("*").alias("reporting")))
    return (z.join(company_display_counts(telemetry), "company_id")
            .select("company_id", "zone_id", "downtime", "reporting",
                    round_binary_exact(F.col("reporting") / F.col("fleet_displays") * 100.0, 2).alias("share")))


def zone_uptime_history(zone_day_rows: DataFrame, names: DataFrame, keep: int = 7) -> DataFrame:
    """Closed form of the daily zone-history job: per (company, zone name) the ``keep`` latest dates
    with an uptime; when two zones of a company share a name on a date the higher zone id wins."""
    named = zone_day_rows.join(names, "zone_id", "left")
    per_name = (named.groupBy("company_id", "zone_name", "day")
                .agg(F.max_by("uptime", "zone_id").alias("uptime")))
    w = Window.partitionBy("company_id", "zone_name").orderBy(F.col("day").desc())
    return (per_name.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= keep)
            .select("company_id", "zone_name", "day", "uptime"))
