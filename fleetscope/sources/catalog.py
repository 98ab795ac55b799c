"""Declared schemas of the landed tables and a reader that applies them.

Column names are the device agents' own.  Reading with a declared schema keeps the types fixed when files
drift and lets Spark push filters and column pruning down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TELEMETRY_SAMPLES = T.StructType([
    T.StructField("arquivo", T.StringType()),
    T.StructField("linha", T.LongType()),
    T.StructField("data_hora", T.StringType()),
    T.StructField("id_empresa", T.LongType()),
    T.StructField("id_display", T.LongType()),
    T.StructField("id_zona", T.LongType()),
    T.StructField("total_disco", T.LongType()),
    T.StructField("disco_usado", T.LongType()),
    T.StructField("disco_livre", T.LongType()),
    T.StructField("disco_percentual", T.DoubleType()),
    T.StructField("processador_nome", T.StringType()),
    T.StructField("nucleos_fiscos", T.IntegerType()),
    T.StructField("nucleos_totais", T.IntegerType()),
    T.StructField("frequencia_max", T.DoubleType()),
    T.StructField("frequencia_atual", T.DoubleType()),
    T.StructField("cpu_percentual", T.DoubleType()),
    T.StructField("ram_total", T.LongType()),
    T.StructField("ram_disponivel", T.LongType()),
    T.StructField("ram_percentual", T.DoubleType()),
    T.StructField("upload", T.LongType()),
    T.StructField("download", T.LongType()),
    T.StructField("errin", T.LongType()),
    T.StructField("dropin", T.LongType()),
    T.StructField("mtu", T.LongType()),
    T.StructField("latencia", T.DoubleType()),
    T.StructField("conn_established", T.IntegerType()),
    T.StructField("conn_listen", T.IntegerType()),
    T.StructField("conn_time_wait", T.IntegerType()),
    T.StructField("conn_close_wait", T.IntegerType()),
    T.StructField("conn_syn_sent", T.IntegerType()),
    T.StructField("mac", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("boot_time", T.StringType()),
    T.StructField("temperatura_atual", T.DoubleType()),
    T.StructField("temperatura_alta", T.DoubleType()),
    T.StructField("temperatura_critica", T.DoubleType()),
])

PROCESS_SAMPLES = T.StructType([
    T.StructField("arquivo", T.StringType()),
    T.StructField("linha", T.LongType()),
    T.StructField("data_hora", T.StringType()),
    T.StructField("id_empresa", T.LongType()),
    T.StructField("id_display", T.LongType()),
    T.StructField("id_zona", T.LongType()),
    T.StructField("pid", T.LongType()),
    T.StructField("usuario", T.StringType()),
    T.StructField("nome", T.StringType()),
    T.StructField("memoria", T.LongType()),
    T.StructField("uso_cpu", T.DoubleType()),
    T.StructField("mac", T.StringType()),
    T.StructField("ip", T.StringType()),
])

DISPLAY_REGISTRY = T.StructType([
    T.StructField("idDisplay", T.LongType()),
    T.StructField("mac_addres", T.StringType()),
    T.StructField("fkEmpresa", T.LongType()),
])

ZONE_CATALOG = T.StructType([
    T.StructField("idZona", T.LongType()),
    T.StructField("nome", T.StringType()),
])

SERVICE_CONTRACTS = T.StructType([
    T.StructField("fkEmpresa", T.LongType()),
    T.StructField("metaDisponibilidade", T.DoubleType()),
    T.StructField("sla", T.IntegerType()),
    T.StructField("periodo_inicial", T.TimestampType()),
    T.StructField("periodo_final", T.TimestampType()),
    T.StructField("ultima_referencia", T.TimestampType()),
])

ISSUE_FIELDS = T.StructType([
    T.StructField("summary", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("priority", T.StringType()),
    T.StructField("created", T.StringType()),
    T.StructField("resolutiondate", T.StringType()),
    # Kept as text even when it holds a JSON document; the zone is searched in that text.
    T.StructField("description", T.StringType()),
])

TICKET_EXPORTS = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("start_at", T.IntegerType()),
    T.StructField("max_results", T.IntegerType()),
    T.StructField("total", T.IntegerType()),
    T.StructField("issues", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("fields", ISSUE_FIELDS),
    ]))),
])

#: Field-service tickets as repeated searches found them.
TICKET_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("priority", T.StringType()),
    T.StructField("resolutiondate", T.StringType()),
])

#: The scheduler's log; ``finished_at`` is null for a run that failed.
JOB_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("job", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
])

#: Process files as newer agents upload them: CSV text in blocks, cut wherever the agent's buffer was full.
RAW_UPLOADS = T.StructType([
    T.StructField("arquivo", T.StringType()),
    T.StructField("bloco", T.LongType()),
    T.StructField("texto", T.StringType()),
])

SCHEMAS = {
    "telemetry_samples": TELEMETRY_SAMPLES,
    "process_samples": PROCESS_SAMPLES,
    "display_registry": DISPLAY_REGISTRY,
    "zone_catalog": ZONE_CATALOG,
    "service_contracts": SERVICE_CONTRACTS,
    "ticket_exports": TICKET_EXPORTS,
    "ticket_changes": TICKET_CHANGES,
    "job_runs": JOB_RUNS,
    "raw_uploads": RAW_UPLOADS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessors for the tables under one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def replaced(self, **tables: DataFrame) -> Tables:
        """The same tables but for those given."""
        other = Tables(self.spark, self.base_dir)
        vars(other).update(vars(self) | tables)
        return other

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
