"""Issue-tracker search exports to a flat ticket table.

Saved search pages hold ``issues[]``; consecutive pages can overlap and later exports repeat earlier
issues with their newer state.  One row per issue key is kept, from the export fetched last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.sources.catalog import TICKET_EXPORTS

# Issue times: ISO local time with milliseconds and a +hhmm offset.
ISSUE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSZ"

# The zone is written in the description as "Zona:" in any letter case, optional whitespace (the
# whitespace set of Python's str patterns) and ASCII digits.
ZONE_PATTERN = (r"(?i)zona:[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
                r"\x{202f}\x{205f}\x{3000}]*([0-9]+)")


def issue_time(text: Column) -> Column:
    """UTC instant of an issue time text; null when empty or in another format."""
    return F.try_to_timestamp(text, F.lit(ISSUE_TIME_FORMAT))


def zone_of(description: Column) -> Column:
    digits = F.regexp_extract(description, ZONE_PATTERN, 1)
    return F.when(digits == "", F.lit(None)).otherwise(digits.try_cast("decimal(38,0)").try_cast("long"))


def read_exports(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Saved search pages, Parquet or raw JSON responses, with the nested schema (description as text)."""
    return spark.read.schema(TICKET_EXPORTS).format(fmt).load(path)


def current_issues(exports: DataFrame) -> DataFrame:
    """One row per issue key with the raw fields of the copy from the latest export.

    A partial aggregation keyed by issue: overlapping pages and repeated exports collapse before the
    shuffle, so a heavily repeated issue costs one row per task."""
    issues = exports.select("fetched_at", F.explode("issues").alias("i"))
    return (issues.groupBy(F.col("i.key").alias("ticket"))
            .agg(F.max_by(F.col("i.fields"), F.col("fetched_at")).alias("f"))
            .select("ticket", "f.*"))


def ticket_ingest(exports: DataFrame) -> DataFrame:
    """(ticket, zone_id, created, resolved) per issue key; unreadable times become null."""
    return (current_issues(exports)
            .select("ticket", zone_of(F.col("description")).alias("zone_id"),
                    issue_time(F.col("created")).alias("created"),
                    issue_time(F.col("resolutiondate")).alias("resolved")))
