"""The daily load: raw lines of both feeds into the trusted layer, with an account of every line.

Every load writes folders of its own and lists itself last, by writing its accounts.  Readers take the
newest listed load of each file day and feed.  So a load that fails changes nothing that can be read, and
loading a day again replaces that day alone.  Layout under the output folder, with ``load=<id>`` below
each: ``trusted/<feed>`` by company and file day, ``rejected/<feed>`` by file day, and ``accounts``.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators import ingest
from fleetscope.operators.samples import LINE
from fleetscope.sources.catalog import PROCESS_SAMPLES, TELEMETRY_SAMPLES
from fleetscope.sources.sinks import write_partitioned

#: Per feed, as in the landing files' names: how its lines are normalised, and their raw schema.
FEEDS = {"dados": (ingest.normalize_telemetry, TELEMETRY_SAMPLES),
         "processos": (ingest.normalize_processes, PROCESS_SAMPLES)}
COUNTS = ("files", "received", "lines", "written", "rejected")
_ACCOUNTS = "file_day date, feed string, " + ", ".join(f"{c} bigint" for c in COUNTS) + ", load string"
_REJECTED = "arquivo string, linha bigint, reason string, file_day date"


def _require_files(feed: str, raw: DataFrame, days: Sequence[dt.date]) -> None:
    found = {r.file_day for r in ingest.for_file_days(raw, days).select("file_day").distinct().collect()}
    absent = sorted(set(days) - found)
    if absent:
        raise FileNotFoundError(f"no {feed} files for " + ", ".join(map(str, absent)))


def _landed(raw: DataFrame, days: Sequence[dt.date] | None) -> DataFrame:
    """Per file day: its files, the rows received, and the different lines among them."""
    lines = ingest.for_file_days(raw, days).where("file_day is not null").groupBy("file_day", *LINE).agg(F.count("*").alias("copies"))
    files = lines.groupBy("file_day", "arquivo").agg(F.sum("copies").alias("received"), F.count("*").alias("lines"))
    return files.groupBy("file_day").agg(F.count("*").alias("files"), F.sum("received").alias("received"), F.sum("lines").alias("lines"))


def load_days(telemetry: DataFrame, processes: DataFrame, out_dir: str, days: Sequence[dt.date] | None = None) -> None:
    """Load the files of ``days`` (all when None) into the trusted layer under ``out_dir``.

    Lines without a company or a readable time are rejected and written with the reason.  Raises
    FileNotFoundError, before anything is written, when a requested day has no file of a feed; and fails
    unless the lines written and rejected add up to the lines received."""
    raw = {"dados": telemetry, "processos": processes}
    if days is not None:
        for feed, lines in raw.items():
            _require_files(feed, lines, days)
    spark = telemetry.sparkSession
    load = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex}"
    accounts = None
    for feed, (normalize, schema) in FEEDS.items():
        trusted, rejected = (f"{out_dir}/{kind}/{feed}/load={load}" for kind in ("trusted", "rejected"))
        rows = normalize(raw[feed], days).where("file_day is not null")
        write_partitioned(rows, trusted)
        # A line without a zone is listed by the quarantine, but the trusted layer takes it.
        bad = ingest.quarantine(raw[feed], days).where("file_day is not null and reason <> 'no_zone'")
        write_partitioned(bad, rejected, ("file_day",))
        count = lambda path, schema, name: spark.read.schema(schema).parquet(path).groupBy("file_day").agg(F.count("*").alias(name))
        account = (_landed(raw[feed], days)
                   .join(count(trusted, rows.schema, "written"), "file_day", "left")
                   .join(count(rejected, _REJECTED, "rejected"), "file_day", "left")
                   .na.fill(0, ["written", "rejected"]).select("file_day", F.lit(feed).alias("feed"), *COUNTS))
        accounts = account if accounts is None else accounts.unionByName(account)
    complete = F.when(F.col("lines") == F.col("written") + F.col("rejected"), F.col("lines")).otherwise(
        F.raise_error(F.concat(F.lit("lines are lost or doubled in the load of "), F.col("file_day").cast("string"))))
    # A row per day and feed; one file, so that the load is listed whole or not at all.
    accounts.withColumn("lines", complete).coalesce(1).write.parquet(f"{out_dir}/accounts/load={load}")


def _newest(spark: SparkSession, out_dir: str) -> DataFrame:
    """The account of each file day and feed from the last load that had files for it."""
    listed = spark.read.schema(_ACCOUNTS).parquet(f"{out_dir}/accounts")
    return listed.groupBy("file_day", "feed").agg(F.max(F.struct("load", *COUNTS)).alias("a")).select("file_day", "feed", "a.*")


def read_loaded(spark: SparkSession, out_dir: str, feed: str) -> DataFrame:
    """The trusted lines of a feed (``dados`` or ``processos``), each file day from its newest load."""
    normalize, schema = FEEDS[feed]
    columns = normalize(spark.createDataFrame([], schema)).schema
    lines = spark.read.schema(columns.add("load", "string")).parquet(f"{out_dir}/trusted/{feed}")
    newest = _newest(spark, out_dir).where(F.col("feed") == feed).select("file_day", "load")
    return lines.join(newest, ["file_day", "load"]).drop("load")


def day_accounts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per calendar date from the first to the last file day, and feed: whether files arrived, and what
    became of their lines."""
    newest = _newest(spark, out_dir).drop("load")
    dates = newest.agg(F.min("file_day").alias("a"), F.max("file_day").alias("b")).select(F.explode(F.sequence("a", "b")).alias("file_day"))
    expected = dates.withColumn("feed", F.explode(F.array(*map(F.lit, FEEDS))))
    return expected.join(newest, ["file_day", "feed"], "left").select(
        "file_day", "feed", F.when(F.col("files") > 0, "loaded").otherwise("missing").alias("status"),
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in COUNTS))
