"""Network series per display: one sample per minute, reboots, transfer rates and counter deltas.

Network samples are the first line (by arquivo, linha) of each (display, minute), ordered by minute.  A
sample is *rebooted* when its boot key (``boot_time`` before the second comma) differs from the previous
sample's, two nulls being equal; each display's first sample is rebooted.  Rates divide the transfer
level by the seconds since the previous sample (the level, not its difference, as the agents report it),
are zero on rebooted samples and are dropped when null.  Counter deltas are ``max(0, x - previous x)``
and zero on rebooted samples.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.labels import speed_text
from fleetscope.functions.parse import boot_key, minute_of, nan_to_null
from fleetscope.functions.rounding import round_binary_exact, round_half_even
from fleetscope.operators.ordered import DEFAULT_BUCKET_SECONDS, time_bucket, with_previous

MIB = 1024.0 ** 2
MINUTES_PER_DAY = 1440
TRAILING_MINUTES = 60
CONN_COLS = ["conn_established", "conn_listen", "conn_time_wait", "conn_close_wait", "conn_syn_sent"]
NETWORK_COLS = ["boot_time", "download", "upload", "dropin", "errin", "latencia", "mtu", *CONN_COLS]

# Link-type labels by MTU, and coverage bands (% of the day's minutes).
LOOPBACK_MTU = 65536
JUMBO_MTU = 9000
STANDARD_MTU = 1500
COVERAGE_BANDS = ((99.0, "Excelente"), (95.0, "Normal"), (90.0, "Degradado"))
LOW_COVERAGE = "Crítico"


def first_per_minute(telemetry: DataFrame, where: Column | None = None,
                     bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """The first readable line (by arquivo, linha) of each (display, minute); copies collapse into it.

    A partial aggregation keyed by (display, minute): each task keeps one candidate per minute before
    the shuffle, so neither copies nor a display that reports many times a minute move as a whole."""
    s = (telemetry.select("arquivo", "linha", F.col("id_display").alias("display_id"),
                          minute_of("data_hora").alias("ts"), *NETWORK_COLS)
         .where(F.col("ts").isNotNull() & F.col("display_id").isNotNull()))
    if where is not None:
        s = s.where(where)
    vals = ["arquivo", "linha", *NETWORK_COLS]
    first = (s.groupBy("display_id", "ts")
             .agg(F.min_by(F.struct(*vals), F.struct("arquivo", "linha")).alias("_f"))
             .select("display_id", "ts", "_f.*"))
    return first.withColumn("_bucket", time_bucket("ts", bucket_seconds))


def last_of_days(telemetry: DataFrame) -> DataFrame:
    """Each display's last network sample of every date, with the date as ``day``."""
    samples = first_per_minute(telemetry).drop("_bucket")
    columns = [c for c in samples.columns if c != "display_id"]
    last = samples.groupBy("display_id", F.to_date("ts").alias("day")).agg(F.max_by(F.struct(*columns), "ts").alias("l"))
    return last.select("display_id", "day", "l.*")


def last_before(last_samples: DataFrame, day: dt.date) -> DataFrame:
    """Of ``last_of_days`` rows, each display's latest before ``day``."""
    columns = [c for c in last_samples.columns if c not in ("display_id", "day")]
    past = last_samples.where(F.col("day") < F.lit(day)).groupBy("display_id").agg(F.max_by(F.struct(*columns), "ts").alias("l"))
    return past.select("display_id", "l.*")


def network_samples(telemetry: DataFrame, where: Column | None = None, earlier: DataFrame | None = None,
                    cumulative: bool = False) -> DataFrame:
    """Network samples with boot key, reboot flag, rates and counter deltas.

    With ``cumulative`` a rate is what a counter that rises since boot gained per second, not its level per second.
    ``earlier`` may add each display's last sample before those of ``telemetry`` (see ``last_before``)."""
    s = first_per_minute(telemetry, where)
    if earlier is not None:
        s = s.unionByName(earlier.withColumn("_bucket", time_bucket("ts")))
    s = s.withColumn("boot_key", boot_key("boot_time"))
    s = with_previous(s, ["display_id"], ["ts"], ["ts", "boot_key", "dropin", "errin", *(["download", "upload"] if cumulative else [])], "_bucket")
    rebooted = F.col("prev_ts").isNull() | ~F.col("boot_key").eqNullSafe(F.col("prev_boot_key"))
    secs = (F.unix_seconds("ts") - F.unix_seconds("prev_ts")).cast("double")

    def rate(level: str) -> Column:
        moved = F.col(level) - F.col(f"prev_{level}") if cumulative else F.col(level)
        raw = F.try_divide(round_half_even(moved / F.lit(MIB), 2), secs)
        return F.when(F.col("rebooted"), F.lit(0.0)).when(raw.isNull(), F.lit(None)).otherwise(
            round_half_even(F.greatest(F.lit(0.0), raw), 4))

    def delta(counter: str) -> Column:
        d = F.col(counter) - F.col(f"prev_{counter}")
        return F.when(F.col("rebooted"), F.lit(0)).when(d.isNull(), F.lit(None)).otherwise(F.greatest(F.lit(0), d)).cast("long")

    return (s.withColumn("rebooted", rebooted)
             .withColumns({"download_rate": rate("download"), "upload_rate": rate("upload"),
                           "dropin_delta": delta("dropin"), "errin_delta": delta("errin")})
             .drop("_bucket"))


def reboot_flags(telemetry: DataFrame) -> DataFrame:
    return network_samples(telemetry).select("display_id", "ts", "boot_key", "rebooted")


def network_rates(telemetry: DataFrame, cumulative: bool = False) -> DataFrame:
    return (network_samples(telemetry, cumulative=cumulative).where(F.col("download_rate").isNotNull() & F.col("upload_rate").isNotNull())
            .select("display_id", "ts", "download_rate", "upload_rate"))


def counter_deltas(telemetry: DataFrame) -> DataFrame:
    return network_samples(telemetry).select("display_id", "ts", "dropin_delta", "errin_delta")


def latest_sample(telemetry: DataFrame) -> DataFrame:
    """The readable line with the greatest (ts, arquivo, linha) per display, with its readings."""
    s = (telemetry.select("arquivo", "linha", F.col("id_display").alias("display_id"),
                          minute_of("data_hora").alias("ts"),
                          F.col("cpu_percentual").alias("cpu_pct"), F.col("ram_percentual").alias("ram_pct"),
                          F.col("disco_percentual").alias("disk_pct"), F.col("latencia").alias("latency_ms"),
                          F.col("temperatura_atual").alias("temp"))
         .where(F.col("ts").isNotNull()))
    vals = ["ts", "arquivo", "linha", "cpu_pct", "ram_pct", "disk_pct", "latency_ms", "temp"]
    return (s.groupBy("display_id").agg(F.max_by(F.struct(*vals), F.struct("ts", "arquivo", "linha")).alias("l"))
            .select("display_id", *[F.col(f"l.{v}").alias(v) for v in vals]))


def _last_minute(telemetry: DataFrame) -> DataFrame:
    return (telemetry.select(F.col("id_display").alias("display_id"), minute_of("data_hora").alias("ts"))
            .groupBy("display_id").agg(F.max("ts").alias("_last")))


def trailing_hour_series(telemetry: DataFrame) -> DataFrame:
    """Latency points of each display's last hour (both ends inclusive), labelled ``HH:mm:ss``.

    The display's latest minute comes from a partial aggregation.  Lines meet it by display and clock
    hour, of which the last hour touches two, so a display's lines are not gathered in one task."""
    start = F.col("_last") - F.expr(f"INTERVAL {TRAILING_MINUTES} MINUTES")
    hours = F.array_distinct(F.array(F.date_trunc("hour", start), F.date_trunc("hour", "_last")))
    last = _last_minute(telemetry).select(F.col("display_id").alias("id_display"), "_last", F.explode(hours).alias("_hour"))
    recent = (telemetry.withColumn("_hour", F.date_trunc("hour", minute_of("data_hora")))
              .join(last, ["id_display", "_hour"]).where(minute_of("data_hora") >= start))
    s = first_per_minute(recent)
    return s.select("display_id", "ts", F.date_format("ts", "HH:mm:ss").alias("label"),
                    round_binary_exact(F.col("latencia"), 1).alias("latency_ms"))


def coverage_status(coverage: Column) -> Column:
    out = None
    for limit, label in COVERAGE_BANDS:
        out = (F.when(coverage >= limit, F.lit(label)) if out is None
               else out.when(coverage >= limit, F.lit(label)))
    return out.otherwise(F.lit(LOW_COVERAGE))


def sample_coverage(telemetry: DataFrame) -> DataFrame:
    rates = network_rates(telemetry)
    per_day = rates.groupBy("display_id", F.to_date("ts").alias("day")).agg(F.count("*").alias("minutes"))
    cov = F.least(round_binary_exact(F.col("minutes") / F.lit(float(MINUTES_PER_DAY)) * 100.0, 1), F.lit(100.0))
    return (per_day.withColumn("coverage", cov)
            .select("display_id", "day", "minutes", "coverage", coverage_status(F.col("coverage")).alias("status")))


def hourly_stability(telemetry: DataFrame) -> DataFrame:
    s = network_samples(telemetry)
    return (s.groupBy("display_id", F.date_trunc("hour", "ts").alias("hour"))
            .agg(F.count("*").alias("n"), F.avg(nan_to_null("latencia")).alias("lat"),
                 F.coalesce(F.sum("dropin_delta"), F.lit(0)).cast("long").alias("dropped_packets"))
            .select("display_id", "hour",
                    round_binary_exact(F.least(F.col("n") / F.lit(60.0) * 100.0, F.lit(100.0)), 1).alias("stability"),
                    round_binary_exact(F.col("lat"), 1).alias("latency_avg"), "dropped_packets"))


def interface_type(mtu: Column) -> Column:
    return (F.when(mtu == LOOPBACK_MTU, F.lit("loopback")).when(mtu == JUMBO_MTU, F.lit("jumbo frame"))
             .otherwise(F.lit("padrão")))


def latest_network(samples: DataFrame) -> DataFrame:
    """Each display's latest network sample, all its columns."""
    cols = [c for c in samples.columns if c != "display_id"]
    return (samples.groupBy("display_id").agg(F.max_by(F.struct(*cols), "ts").alias("l"))
            .select("display_id", "l.*"))


def network_diagnostics(telemetry: DataFrame) -> DataFrame:
    last = latest_network(network_samples(telemetry))
    return last.select("display_id", "ts", interface_type(F.col("mtu")).alias("interface"),
                       (F.col("download") > 0).alias("has_download"), (F.col("latencia") < 100).alias("latency_ok"),
                       (F.col("mtu") == STANDARD_MTU).alias("mtu_standard"), *CONN_COLS,
                       "dropin_delta", "errin_delta")


def network_kpis(telemetry: DataFrame) -> DataFrame:
    rates = network_samples(telemetry).where(F.col("download_rate").isNotNull() & F.col("upload_rate").isNotNull())
    last = latest_network(rates.select("display_id", "ts", "download_rate", "upload_rate", "latencia"))
    return last.select("display_id", "ts", "download_rate", "upload_rate",
                       speed_text(F.col("download_rate")).alias("download_text"),
                       speed_text(F.col("upload_rate")).alias("upload_text"),
                       F.col("latencia").alias("latency_ms"))


def display_reboots_daily(telemetry: DataFrame) -> DataFrame:
    """Per display and date: network samples and reboots (boot-key changes after the display's first
    sample, which is a reboot only by convention and is left out here)."""
    s = network_samples(telemetry)
    return (s.groupBy("display_id", F.to_date("ts").alias("day"))
            .agg(F.count("*").alias("samples"),
                 F.count_if(F.col("rebooted") & F.col("prev_ts").isNotNull()).alias("reboots")))
