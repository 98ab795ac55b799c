"""Readable telemetry samples: the parsed minute, the landing day and the identity of a line.

A landed line is identified by (arquivo, linha); an identical line uploaded twice is one sample.  Only
lines whose ``data_hora`` parses day first (with or without seconds) are samples; ``ts`` is that minute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.parse import file_day, minute_of

LINE = ["arquivo", "linha"]
SAMPLE_ORDER = ["ts", "arquivo", "linha"]


def with_minute(raw: DataFrame, text_col: str = "data_hora") -> DataFrame:
    """Add ``ts``, the sample minute of a raw telemetry or process line (null when unreadable)."""
    return raw.withColumn("ts", minute_of(text_col))


def readable_samples(raw: DataFrame, *cols: Column | str) -> DataFrame:
    """Lines with a readable time, projected to ``arquivo, linha, ts`` and ``cols``; copies not removed."""
    return (raw.select(*LINE, minute_of("data_hora").alias("ts"), *cols)
               .where(F.col("ts").isNotNull()))


def distinct_lines(raw: DataFrame) -> DataFrame:
    """One row per (arquivo, linha).  Copies are identical, so any one is kept; the aggregation is
    partial, so a heavily copied line costs one row per task before the shuffle."""
    return raw.dropDuplicates(LINE)


def with_file_day(df: DataFrame) -> DataFrame:
    return df.withColumn("file_day", file_day("arquivo"))
