"""The states that field-service tickets went through, from repeated searches for changed tickets.

A search tells what a ticket looked like when it was found and nothing about tickets it does not return.  Found
states are stored as they come.  A new search rebuilds the periods of its own tickets alone; readers take each
ticket's periods from the newest load that has them.  Layout under the store: ``found`` and ``periods``, both with
``load=<number>`` below.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FOUND = "change_id bigint, fetched_at timestamp, key string, status string, priority string, resolutiondate string"
PERIODS = "ticket string, valid_from timestamp, valid_to timestamp, status string, priority string, closed boolean, reopened boolean"
_STATE = ("status", "priority", "resolutiondate")


def periods(found: DataFrame) -> DataFrame:
    """One row per ticket and period in which its state stayed the same, the last one open-ended.

    Of several states found at the same time the greatest ``change_id`` counts, so repeated rows change nothing."""
    by_time = Window.partitionBy("ticket").orderBy("valid_from")
    state = F.struct(*_STATE)
    rows = found.groupBy(F.col("key").alias("ticket"), F.col("fetched_at").alias("valid_from")).agg(F.max_by(state, "change_id").alias("s"))
    rows = rows.withColumn("before", F.lag("s").over(by_time)).where(~F.col("s").eqNullSafe(F.col("before")))
    closed = F.coalesce(F.col("s.resolutiondate") != "", F.lit(False))
    rows = rows.withColumns({"valid_to": F.lead("valid_from").over(by_time), "closed": closed, "was_closed": F.coalesce(F.lag(closed).over(by_time), F.lit(False))})
    return rows.select("ticket", "valid_from", "valid_to", "s.status", "s.priority", "closed", (~F.col("closed") & F.col("was_closed")).alias("reopened"))


def add_search(found: DataFrame, store: str) -> None:
    """Store the tickets that one or several searches found, late ones too, and renew the periods of these tickets."""
    spark = found.sparkSession
    load = int(dt.datetime.now(dt.timezone.utc).timestamp() * 1e6)
    found.select("change_id", "fetched_at", "key", *_STATE).write.parquet(f"{store}/found/load={load}")
    known = spark.read.schema(f"{FOUND}, load bigint").parquet(f"{store}/found")
    touched = known.where(F.col("load") == load).select("key").distinct()
    periods(known.join(touched, "key", "left_semi")).write.parquet(f"{store}/periods/load={load}")


def read_history(spark: SparkSession, store: str) -> DataFrame:
    """The periods of all tickets."""
    rows = spark.read.schema(f"{PERIODS}, load bigint").parquet(f"{store}/periods")
    newest = rows.groupBy("ticket").agg(F.max("load").alias("load"))
    return rows.join(newest, ["ticket", "load"], "left_semi").drop("load")


def backlog_daily(history: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per date from ``first`` to ``last``: open and closed tickets at its end, and tickets that appeared, closed or
    were reopened on it.

    A period adds to the count of its state on the date it begins and takes from it on the date it ends, so each
    ticket's periods are read once, not once per date.  Counts run within a month; what came before it is added to
    its first date."""
    previous = F.lag("closed").over(Window.partitionBy("ticket").orderBy("valid_from"))
    marked = history.withColumn("was_closed", previous)
    begun = marked.select(F.to_date("valid_from").alias("day"), F.when(F.col("closed"), 0).otherwise(1).alias("open"), F.col("closed").cast("int").alias("closed"),
                          F.col("was_closed").isNull().cast("int").alias("appeared"), F.coalesce(F.col("closed") & ~F.col("was_closed"), F.lit(False)).cast("int").alias("closures"),
                          F.col("reopened").cast("int").alias("reopenings"))
    ended = history.where("valid_to is not null").select(F.to_date("valid_to").alias("day"), F.when(F.col("closed"), 0).otherwise(-1).alias("open"),
                                                         (-F.col("closed").cast("int")).alias("closed"), *(F.lit(0).alias(c) for c in ("appeared", "closures", "reopenings")))
    events = begun.unionByName(ended).groupBy("day").agg(*(F.sum(c).alias(c) for c in ("open", "closed", "appeared", "closures", "reopenings")))
    later_months = F.filter(F.sequence(F.trunc("day", "month"), F.lit(last).cast("date"), F.expr("interval 1 month")), lambda m: m > F.col("day"))
    others = ("appeared", "closures", "reopenings")
    rows = F.concat(F.array(F.struct("day", "open", "closed", *others)), F.transform(later_months, lambda m: F.struct(
        m.alias("day"), F.col("open"), F.col("closed"), *(F.lit(0).cast("long").alias(c) for c in others))))
    events = events.where(F.col("day").between(F.lit(first), F.lit(last))).select(F.inline(rows)).groupBy("day").agg(
        *(F.sum(c).alias(c) for c in ("open", "closed", *others)))
    days = history.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    so_far = Window.partitionBy(F.trunc("day", "month")).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    filled = days.join(events, "day", "left").na.fill(0)
    return filled.select("day", F.sum("open").over(so_far).alias("open"), F.sum("closed").over(so_far).alias("closed"), "appeared", "closures", "reopenings")
