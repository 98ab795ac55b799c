"""Shared pieces of the streaming jobs: the readable-line projection, the results sink and its reader."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.functions.parse import minute_of

LATENESS = "1 day"


def stream_lines(raw_stream: DataFrame, *cols) -> DataFrame:
    """Readable telemetry lines with all ids, renamed, with an event-time watermark of one day."""
    return (raw_stream
            .select("arquivo", "linha", F.col("id_empresa").alias("company_id"), F.col("id_zona").alias("zone_id"),
                    F.col("id_display").alias("display_id"), minute_of("data_hora").alias("ts"), *cols)
            .where(F.col("ts").isNotNull() & F.col("company_id").isNotNull() & F.col("zone_id").isNotNull()
                   & F.col("display_id").isNotNull())
            .withWatermark("ts", LATENESS))


def batch_writer(output_dir: str):
    """foreachBatch sink: each micro-batch's updated rows go to ``batch=<id>``, overwritten if the batch
    is replayed after a failure, so a restart never double-counts."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            os.path.join(output_dir, f"batch={batch_id}"))
    return write


def latest_rows(spark: SparkSession, output_dir: str, keys: list[str], schema: str) -> DataFrame:
    """The newest row per key across all written batches: the table as of the last batch."""
    df = spark.read.schema(schema + ", batch long").parquet(output_dir)
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch")
