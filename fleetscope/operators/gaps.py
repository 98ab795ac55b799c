"""Silences between samples: the gap before each sample, booked downtime and outages.

A display is expected to report once a minute and there is no status column, so an outage is a run of
missing minutes.  Per (company, zone, display) series ordered by (ts, arquivo, linha): ``gap`` is the
minutes since the previous sample and ``downtime = gap - 1`` when ``gap > 2`` (else 0), booked wholly on
the sample that ends the silence.  A silence still open at the end of the data is not booked.

Gaps are computed over all data first; periods and days are cut afterwards, so a silence that crosses a
period start is charged to the period of its closing sample.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.parse import minute_of, nan_to_null
from fleetscope.operators.ordered import DEFAULT_BUCKET_SECONDS, time_bucket, with_previous
from fleetscope.operators.samples import SAMPLE_ORDER

SERIES = ["company_id", "zone_id", "display_id"]

# Expected cadence and the gap above which minutes count as lost.
CADENCE_MINUTES = 1
GAP_THRESHOLD_MINUTES = 2

# Alert limits per metric: a sample is in violation when its reading is above the limit.
ALERT_LIMITS = {"cpu": ("cpu_percentual", 49.0), "ram": ("ram_percentual", 59.0),
                "disk": ("disco_percentual", 59.0), "latency": ("latencia", 20.0)}
ALERT_METRICS = list(ALERT_LIMITS)


def _minutes_between(earlier: Column, later: Column) -> Column:
    return ((F.unix_seconds(later) - F.unix_seconds(earlier)) / F.lit(60)).cast("long")


def series_samples(telemetry: DataFrame, *extra: Column | str) -> DataFrame:
    """Readable samples with all three ids set, renamed to the series columns."""
    return (telemetry
            .select("arquivo", "linha",
                    F.col("id_empresa").alias("company_id"), F.col("id_zona").alias("zone_id"),
                    F.col("id_display").alias("display_id"),
                    minute_of("data_hora").alias("ts"), *extra)
            .where(F.col("ts").isNotNull() & F.col("company_id").isNotNull()
                   & F.col("zone_id").isNotNull() & F.col("display_id").isNotNull()))


def gap_samples(telemetry: DataFrame, carry: Sequence[str] = (), alerts: bool = False,
                bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                extra: Sequence[Column | str] = (), where: Column | None = None,
                anchor: bool = False) -> DataFrame:
    """One row per distinct sample with its gap, downtime and outage flag.

    Columns: arquivo, linha, company_id, zone_id, display_id, ts, day, prev_ts, gap_minutes, downtime,
    is_outage, day_gap (the gap to the previous sample of the same date, null on a date's first sample),
    ``prev_<c>`` for each ``carry`` column, and with ``alerts`` one ``<metric>_start`` flag per alert
    metric that marks the first sample of a run over the limit within the display's date.  ``anchor``
    adds the time of the company's latest sample.
    """
    alert_cols = []
    if alerts:
        for metric, (source, limit) in ALERT_LIMITS.items():
            alert_cols.append(F.coalesce(nan_to_null(source) > F.lit(limit), F.lit(False)).alias(f"{metric}_over"))
    base = series_samples(telemetry, *alert_cols, *extra)
    if where is not None:
        # Only safe for date-local results (span, alerts): a filtered-out sample can close no gap.
        base = base.where(where)
    # Copies of a line collapse in a partial aggregation before any shuffle, on the narrow projection.
    base = base.withColumn("_bucket", time_bucket("ts", bucket_seconds))
    values = ["ts"] + list(carry) + ([f"{m}_over" for m in ALERT_METRICS] if alerts else [])
    s = with_previous(base.dropDuplicates(["arquivo", "linha"]), SERIES, SAMPLE_ORDER, values, "_bucket",
                      summary_of=base, latest=("company_id", "ts") if anchor else None)
    gap = _minutes_between(F.col("prev_ts"), F.col("ts"))
    day = F.to_date("ts")
    same_day = F.to_date("prev_ts") == day
    downtime = F.when(gap > GAP_THRESHOLD_MINUTES, gap - CADENCE_MINUTES).otherwise(F.lit(0)).cast("long")
    cols = {"day": day, "gap_minutes": gap, "downtime": downtime, "is_outage": downtime > 0,
            "day_gap": F.when(same_day, gap)}
    if alerts:
        for m in ALERT_METRICS:
            prev_over = F.when(same_day, F.col(f"prev_{m}_over"))
            cols[f"{m}_start"] = F.col(f"{m}_over") & ~F.coalesce(prev_over, F.lit(False))
    return s.withColumns(cols).drop("_bucket")


def downtime_gaps(telemetry: DataFrame) -> DataFrame:
    """Each sample with the minutes since its predecessor and the downtime it closes."""
    return gap_samples(telemetry).select("arquivo", "linha", *SERIES, "ts", "gap_minutes", "downtime")


def outage_episodes(telemetry: DataFrame) -> DataFrame:
    """One row per outage: the last sample before the silence, the first after it, minutes lost."""
    return (gap_samples(telemetry).where("is_outage")
            .select("arquivo", "linha", *SERIES, F.col("prev_ts").alias("last_seen"),
                    F.col("ts").alias("back_at"), "downtime"))
