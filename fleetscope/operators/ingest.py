"""Raw landed lines to the trusted layer: ids renamed, units converted, bad lines set aside.

A landed line is identified by (arquivo, linha); an identical second upload is the same line.  Lines
belong to the day written in their file name (late lines stay with their file), which is also the
partition of the trusted tables, so rerunning a day rewrites only that day's company partitions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.parse import file_day, minute_of, parse_day_first
from fleetscope.functions.rounding import round_half_even
from fleetscope.operators.samples import LINE

GIB = 1024.0 ** 3
MIB = 1024.0 ** 2


def _scaled(c: str, divisor: float, alias: str) -> Column:
    return round_half_even(F.col(c) / F.lit(divisor), 2).alias(alias)


def for_file_days(raw: DataFrame, days: Sequence[dt.date] | None) -> DataFrame:
    """Lines whose file name carries one of ``days`` (all lines when None), with ``file_day``."""
    if days is not None:
        # A file of day F has "_dd_MM_yyyy_" of F in its name; the text test reaches the file scan.
        names = None
        for d in days:
            cond = F.col("arquivo").contains(d.strftime("_%d_%m_%Y_"))
            names = cond if names is None else names | cond
        raw = raw.where(names)
    out = raw.withColumn("file_day", file_day("arquivo"))
    if days is not None:
        out = out.where(F.col("file_day").isin(list(days)))
    return out


def normalize_telemetry(raw: DataFrame, days: Sequence[dt.date] | None = None) -> DataFrame:
    """Trusted telemetry: one row per line with a company and a readable time, plus ``file_day``."""
    lines = for_file_days(raw, days).dropDuplicates(LINE)
    ok = lines.where(F.col("id_empresa").isNotNull() & parse_day_first("data_hora").isNotNull())
    return ok.select(
        "arquivo", "linha", minute_of("data_hora").alias("ts"),
        F.col("id_empresa").alias("company_id"), F.col("id_display").alias("display_id"),
        F.col("id_zona").alias("zone_id"),
        _scaled("total_disco", GIB, "disk_total_gb"), _scaled("disco_usado", GIB, "disk_used_gb"),
        _scaled("disco_livre", GIB, "disk_free_gb"), F.col("disco_percentual").alias("disk_pct"),
        F.col("processador_nome").alias("cpu_name"), F.col("nucleos_fiscos").alias("cores_physical"),
        F.col("nucleos_totais").alias("cores_total"),
        _scaled("frequencia_max", 1000.0, "freq_max_ghz"), _scaled("frequencia_atual", 1000.0, "freq_ghz"),
        F.col("cpu_percentual").alias("cpu_pct"),
        _scaled("ram_total", GIB, "ram_total_gb"), _scaled("ram_disponivel", GIB, "ram_free_gb"),
        F.col("ram_percentual").alias("ram_pct"),
        _scaled("upload", MIB, "upload_mb"), _scaled("download", MIB, "download_mb"),
        "errin", "dropin", "mtu", F.col("latencia").alias("latency_ms"),
        "conn_established", "conn_listen", "conn_time_wait", "conn_close_wait", "conn_syn_sent",
        "mac", "ip", "boot_time",
        F.col("temperatura_atual").alias("temp"), F.col("temperatura_alta").alias("temp_high"),
        F.col("temperatura_critica").alias("temp_critical"),
        "file_day")


def normalize_processes(raw: DataFrame, days: Sequence[dt.date] | None = None) -> DataFrame:
    """Trusted processes: memory in MB, user and name as written, plus ``file_day``.

    Process lines are never uploaded twice, so no de-duplication shuffle is needed."""
    ok = for_file_days(raw, days).where(F.col("id_empresa").isNotNull() & parse_day_first("data_hora").isNotNull())
    return ok.select(
        "arquivo", "linha", minute_of("data_hora").alias("ts"),
        F.col("id_empresa").alias("company_id"), F.col("id_display").alias("display_id"),
        F.col("id_zona").alias("zone_id"), "pid", F.col("usuario").alias("user_name"),
        F.col("nome").alias("process_name"), _scaled("memoria", MIB, "memory_mb"),
        F.col("uso_cpu").alias("cpu_pct"), "mac", "ip", "file_day")


def quarantine(raw: DataFrame, days: Sequence[dt.date] | None = None) -> DataFrame:
    """Lines the trusted layer cannot take, with the first failing check as ``reason``."""
    lines = for_file_days(raw, days).select(*LINE, "data_hora", "id_empresa", "id_zona", "file_day").dropDuplicates(LINE)
    reason = (F.when(parse_day_first("data_hora").isNull(), F.lit("bad_time"))
               .when(F.col("id_empresa").isNull(), F.lit("no_company"))
               .when(F.col("id_zona").isNull(), F.lit("no_zone")))
    return lines.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*LINE, "reason", "file_day")


def minute_bucket(telemetry: DataFrame, processes: DataFrame) -> DataFrame:
    """Every distinct line of both feeds with its minute (null when unreadable)."""
    t = telemetry.select(F.lit("dados").alias("feed"), *LINE, "data_hora").dropDuplicates(LINE)
    p = processes.select(F.lit("processos").alias("feed"), *LINE, "data_hora")
    return t.unionByName(p).select("feed", *LINE, minute_of("data_hora").alias("ts"))


def dedupe_samples(telemetry: DataFrame) -> DataFrame:
    """One sample per (display, minute): the smallest (arquivo, linha), late lines included.

    A partial aggregation: each task keeps one candidate per (display, minute) before the shuffle."""
    s = (telemetry.select(F.col("id_display").alias("display_id"), minute_of("data_hora").alias("ts"), *LINE)
         .where(F.col("ts").isNotNull()))
    return (s.groupBy("display_id", "ts").agg(F.min(F.struct(*LINE)).alias("k"))
            .select("display_id", "ts", "k.arquivo", "k.linha"))


def late_sample_audit(telemetry: DataFrame) -> DataFrame:
    """Per landing day: distinct lines, extra copies, unreadable lines and lines from an earlier day."""
    per_line = (telemetry.groupBy(*LINE)
                .agg(F.count("*").alias("copies"), F.first("data_hora").alias("data_hora")))
    ts = parse_day_first("data_hora")
    return (per_line.withColumn("file_day", file_day("arquivo"))
            .groupBy("file_day")
            .agg(F.count("*").alias("lines"), (F.sum("copies") - F.count("*")).alias("repeated"),
                 F.count_if(ts.isNull()).alias("unreadable"),
                 F.count_if(F.to_date(ts) < F.col("file_day")).alias("late")))
