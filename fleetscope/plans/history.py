"""Daily zone history kept as flat, versioned state.

Each daily run upserts that date's entries and trims to the latest seven dates per key (the seven
latest *entries*, which may span more than seven days).  State is never overwritten in place: every run
writes a new version folder under the state directory and then lists it in a manifest table, and a run
reads the newest listed version.  A stopped run lists nothing, so a restart resumes from the last good
state; running a date again replaces that date's entries and changes nothing else.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.operators.dimensions import zone_names
from fleetscope.operators.gaps import series_samples
from fleetscope.operators.zones import company_kpis, extreme_zones, zone_day_status

KEEP_ENTRIES = 7
_MANIFEST = "_versions"


def _latest(spark: SparkSession, state_dir: str) -> tuple[int, str | None]:
    """(version, folder) of the newest committed version; (0, None) when nothing was committed yet.

    A version is committed by appending its number and folder to a small manifest table after its data
    is fully written, so a run that stops half-way leaves an unlisted folder that is never read."""
    try:
        row = (spark.read.parquet(os.path.join(state_dir, _MANIFEST))
               .agg(F.max_by("folder", "version").alias("folder"), F.max("version").alias("version")).first())
    except AnalysisException:
        return 0, None
    return int(row.version or 0), row.folder


def read_state(spark: SparkSession, state_dir: str, schema: str) -> DataFrame:
    """The newest committed version of a state table, or an empty table."""
    version, folder = _latest(spark, state_dir)
    if not version:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(os.path.join(state_dir, folder))


def write_state(spark: SparkSession, state_dir: str, df: DataFrame) -> str:
    """Write a new version into a folder of its own (never one that exists) and then list it."""
    version = _latest(spark, state_dir)[0] + 1
    folder = f"v{version:08d}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(os.path.join(state_dir, folder))
    (spark.range(1).select(F.lit(version).cast("long").alias("version"), F.lit(folder).alias("folder"))
     .write.mode("append").parquet(os.path.join(state_dir, _MANIFEST)))
    return os.path.join(state_dir, folder)


def upsert_and_trim(state: DataFrame, today: DataFrame, keys: Sequence[str], *days: dt.date,
                    keep: int = KEEP_ENTRIES) -> DataFrame:
    """Replace the rows of ``days`` in ``state`` with ``today`` and keep the ``keep`` latest dates per key."""
    merged = state.where(~F.col("day").isin(list(days))).unionByName(today)
    w = Window.partitionBy(*keys).orderBy(F.col("day").desc())
    return merged.withColumn("_r", F.dense_rank().over(w)).where(F.col("_r") <= keep).drop("_r")


COMPANY_SNAPSHOT_SCHEMA = ("company_id bigint, day date, displays bigint, zones bigint, zones_with_alerts bigint, "
                           "uptime double, critical_zone_id bigint, stable_zone_id bigint")
ZONE_UPTIME_SCHEMA = "company_id bigint, zone_name string, day date, uptime double"


def company_snapshot(telemetry: DataFrame, day: dt.date) -> DataFrame:
    """The day's company roll-up of zone status, one row per company with zone samples that day."""
    zs = zone_day_status(telemetry, day)
    return (company_kpis(zs).join(extreme_zones(zs), "company_id")
            .select("company_id", F.lit(day).alias("day"), "displays", "zones", "zones_with_alerts", "uptime",
                    "critical_zone_id", "stable_zone_id"))


def zone_uptime_today(telemetry: DataFrame, zone_catalog: DataFrame, day: dt.date) -> DataFrame:
    named = zone_day_status(telemetry, day).join(zone_names(zone_catalog, telemetry), "zone_id", "left")
    return (named.groupBy("company_id", "zone_name")
            .agg(F.max_by("uptime", "zone_id").alias("uptime"))
            .select("company_id", "zone_name", F.lit(day).alias("day"), "uptime"))


def run_zone_history_day(spark: SparkSession, telemetry: DataFrame, zone_catalog: DataFrame, state_dir: str,
                         day: dt.date, keep: int = KEEP_ENTRIES) -> None:
    """One daily run: upsert ``day`` into both state tables and trim them."""
    company_dir = os.path.join(state_dir, "company_snapshots")
    zone_dir = os.path.join(state_dir, "zone_uptime")
    companies = upsert_and_trim(read_state(spark, company_dir, COMPANY_SNAPSHOT_SCHEMA),
                                company_snapshot(telemetry, day), ["company_id"], day, keep=keep)
    write_state(spark, company_dir, companies)
    zones = upsert_and_trim(read_state(spark, zone_dir, ZONE_UPTIME_SCHEMA),
                            zone_uptime_today(telemetry, zone_catalog, day), ["company_id", "zone_name"], day, keep=keep)
    write_state(spark, zone_dir, zones)


def retained_company_days(telemetry: DataFrame, keep: int = KEEP_ENTRIES) -> DataFrame:
    """Closed form of the company snapshots left after daily runs over every date in order: the ``keep``
    latest dates on which each company had samples with a zone."""
    days = series_samples(telemetry).select("company_id", F.to_date("ts").alias("day")).distinct()
    w = Window.partitionBy("company_id").orderBy(F.col("day").desc())
    return days.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= keep).select("company_id", "day")
