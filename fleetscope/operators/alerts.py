"""Alert episodes: runs of consecutive samples over a metric's limit.

Per display and date, in sample order, an episode is a maximal run of samples whose reading is above the
limit (CPU 49 %, RAM 59 %, disk 59 %, latency 20 ms).  A null or NaN reading ends a run; a time gap does
not; a run may start at the first sample.  Episodes are counted by their first sample, so counting is a
plain sum over the zone's samples.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.parse import written_on
from fleetscope.operators.gaps import ALERT_METRICS, gap_samples

METRICS_WITH_TOTAL = ALERT_METRICS + ["total"]


def zone_day_episodes(telemetry: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Wide form: one row per (company_id, zone_id, day) with a column per metric and ``total``.
    Runs are date-local, so with ``day`` only that date's lines are read (pushed to the scan)."""
    if day is None:
        s = gap_samples(telemetry, alerts=True)
    else:
        s = gap_samples(telemetry.where(written_on("data_hora", [day])), alerts=True,
                        where=F.to_date("ts") == F.lit(day))
    per_metric = [F.count_if(f"{m}_start").alias(m) for m in ALERT_METRICS]
    out = s.groupBy("company_id", "zone_id", "day").agg(*per_metric)
    return out.withColumn("total", sum((F.col(m) for m in ALERT_METRICS), F.lit(0)).cast("long"))


def alert_episodes(telemetry: DataFrame) -> DataFrame:
    wide = zone_day_episodes(telemetry)
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("long").alias("episodes"))
                      for m in METRICS_WITH_TOTAL])
    return (wide.select("company_id", "zone_id", "day", F.explode(pairs).alias("_m"))
                .select("company_id", "zone_id", "day", "_m.metric", "_m.episodes"))
