"""Process snapshots: the top memory users per snapshot and their pairing with telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.parse import minute_of
from fleetscope.functions.rounding import round_half_even
from fleetscope.operators.dimensions import registry_owner
from fleetscope.operators.samples import LINE

MIB = 1024.0 ** 2
GIB = 1024.0 ** 3
TOP_N = 5
SNAPSHOT = ["mac", "ip", "ts"]


def process_lines(processes: DataFrame) -> DataFrame:
    """Readable process lines with their minute.  Process lines are never uploaded twice."""
    return processes.withColumn("ts", minute_of("data_hora")).where(F.col("ts").isNotNull())


def top_processes(processes: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` lines with most memory per (mac, ip, minute); ties by pid, then arquivo, linha.

    ``row_number() <= n`` is planned as a group limit, so each task keeps at most ``n`` rows per
    snapshot before the shuffle."""
    w = Window.partitionBy(*SNAPSHOT).orderBy(F.col("memoria").desc(), "pid", "arquivo", "linha")
    return (process_lines(processes).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select(*SNAPSHOT, F.col("rank").cast("int").alias("rank"), "pid",
                    F.col("nome").alias("process_name"), round_half_even(F.col("memoria") / F.lit(MIB), 2).alias("memory_mb"),
                    *LINE, F.col("uso_cpu").alias("process_cpu_pct")))


def telemetry_lines(telemetry: DataFrame, *cols: str) -> DataFrame:
    """Distinct readable telemetry lines.  Copies collapse in a partial aggregation before any shuffle,
    so a heavily copied line never moves as a whole to one task."""
    return (telemetry.select(*LINE, "mac", "ip", minute_of("data_hora").alias("ts"), *cols)
            .where(F.col("ts").isNotNull()).dropDuplicates(LINE))


def telemetry_process_join(telemetry: DataFrame, processes: DataFrame) -> DataFrame:
    t = telemetry_lines(telemetry).select(F.col("arquivo").alias("t_arquivo"), F.col("linha").alias("t_linha"), *SNAPSHOT)
    p = process_lines(processes).select(F.col("arquivo").alias("p_arquivo"), F.col("linha").alias("p_linha"), *SNAPSHOT)
    return t.join(p, SNAPSHOT).select("t_arquivo", "t_linha", "p_arquivo", "p_linha", *SNAPSHOT)


def first_telemetry_per_minute(telemetry: DataFrame) -> DataFrame:
    """The first line (by arquivo, linha) of each (mac, ip, minute) with its hardware readings."""
    vals = ["arquivo", "linha", "cpu_percentual", "ram_percentual", "disco_percentual", "ram_total", "ram_disponivel"]
    s = (telemetry.select(*SNAPSHOT[:2], minute_of("data_hora").alias("ts"), *vals)
         .where(F.col("ts").isNotNull()))
    return (s.groupBy(*SNAPSHOT).agg(F.min_by(F.struct(*vals), F.struct(*LINE)).alias("t"))
            .select(*SNAPSHOT, "t.*"))


def top_processes_by_display(telemetry: DataFrame, processes: DataFrame, registry: DataFrame) -> DataFrame:
    """Per registered display and minute, the five largest processes with that minute's readings."""
    top = top_processes(processes).drop(*LINE)
    tel = first_telemetry_per_minute(telemetry)
    owners = registry_owner(registry)
    joined = top.join(tel, SNAPSHOT).join(owners, "mac")
    return joined.select(
        "company_id", "display_id", "ts", "rank", "pid", "process_name", "memory_mb", "process_cpu_pct",
        F.col("cpu_percentual").alias("cpu_pct"), F.col("ram_percentual").alias("ram_pct"),
        F.col("disco_percentual").alias("disk_pct"),
        round_half_even((F.col("ram_total") - F.col("ram_disponivel")) / F.lit(GIB), 2).alias("ram_used_gb"))
