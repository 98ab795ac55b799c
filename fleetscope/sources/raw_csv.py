"""Raw landing files: headed CSV per display and day, ``{feed}_{MAC}_{dd_MM_yyyy}_gw{NNN}.csv``.

A record is known by its file (``arquivo``) and the line it starts on (``linha``; the header is line 1), also
across re-uploads.  Quoted fields may hold line breaks.  Agents of different versions write different headers
(older ones have no temperature columns, and column order can change), so values are found by the names in the
file's own header; columns that a file lacks are null.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.parse import file_day
from fleetscope.sources.catalog import PROCESS_SAMPLES, TELEMETRY_SAMPLES
from fleetscope.sources.csv_records import csv_records

FEED_SCHEMAS = {"dados": TELEMETRY_SAMPLES, "processos": PROCESS_SAMPLES}


#: Lines of a file that are parsed together.
_BLOCK_LINES = 4096


def _blocks(lines: DataFrame, landing_prefix: str) -> DataFrame:
    """Files as blocks of whole lines.  A large file is read in several splits.

    Within a split the ids of rows rise.  A split has no more lines than bytes, so its start plus the number of a
    group of lines stays below the start of the file's next split: this sum puts the blocks in order."""
    row = F.monotonically_increasing_id()
    place = F.col("_metadata.file_block_start") + F.floor(row.bitwiseAND(F.lit((1 << 33) - 1)) / _BLOCK_LINES)
    ordered = F.array_sort(F.collect_list(F.struct("row", "value")))["value"]
    return (lines.select(F.concat(F.lit(landing_prefix), "_metadata.file_name").alias("arquivo"), place.alias("bloco"), row.alias("row"), "value")
            .groupBy("arquivo", "bloco").agg(F.concat(F.array_join(ordered, "\n"), F.lit("\n")).alias("texto")))


def read_raw_csv(spark: SparkSession, folder: str, feed: str, day: dt.date | None = None,
                 landing_prefix: str = "raw/") -> DataFrame:
    """Records of one feed's files (one day's when ``day`` is given, chosen by file name before anything is read)
    in the declared schema of its landed table.

    Raises FileNotFoundError when the day (or the folder) has no file of the feed with a line in it, so that a
    failed upload is not taken for a quiet day."""
    pattern = f"{feed}_*_{day.strftime('%d_%m_%Y')}_*.csv" if day else f"{feed}_*.csv"
    lines = spark.read.option("pathGlobFilter", pattern).option("lineSep", "\n").text(folder)
    if lines.isEmpty():
        raise FileNotFoundError(f"no {feed} files in {folder}" + (f" for {day}" if day else ""))
    fields = FEED_SCHEMAS[feed].fields
    records = csv_records(_blocks(lines, landing_prefix), [f.name for f in fields if f.name not in ("arquivo", "linha")])
    text = lambda f: F.rtrim(f.name) if f.name not in ("arquivo", "linha") else F.col(f.name)
    return records.select(*(text(f).try_cast(f.dataType).alias(f.name) for f in fields))


def upload_records(uploads: DataFrame, days: list[dt.date] | None = None) -> DataFrame:
    """Records of process files that were uploaded in blocks, as text.

    ``days`` keeps the files of these landing days.  A day without a file raises FileNotFoundError, so that a failed
    upload is not taken for a quiet day."""
    if days is not None:
        landed = file_day("arquivo")
        uploads = uploads.where(landed.isin(days))
        missing = set(days) - {r[0] for r in uploads.select(landed).distinct().collect()}
        if missing:
            raise FileNotFoundError(f"no uploaded files for {', '.join(map(str, sorted(missing)))}")
    return csv_records(uploads, [f.name for f in PROCESS_SAMPLES.fields if f.name not in ("arquivo", "linha")])


def read_trusted(spark: SparkSession, path: str, days: list[dt.date] | None = None,
                 companies: list[int] | None = None) -> DataFrame:
    """A trusted table written by ``plans.jobs.trusted_daily``; day and company filters prune partitions."""
    df = spark.read.parquet(path)
    if days is not None:
        df = df.where(F.col("file_day").isin(days))
    if companies is not None:
        df = df.where(F.col("company_id").isin(companies))
    return df
