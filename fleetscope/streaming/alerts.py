"""Alert episodes per display and date as telemetry lines stream in.

A late line can split or join runs, so lines are kept in state until the watermark, which allows for the
lateness, passes the end of their hour.  State is keyed per (company, zone, display, date, hour), so a
display that reports very often is spread over many keys.  Each update emits the hour's piece: the runs
counted inside it and, per metric, whether its first and its last line are over the limit.  ``stitch``
subtracts the runs that continue from one piece into the next non-empty hour of the same date, which
gives exactly the batch counts once the input is drained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.parse import nan_to_null
from fleetscope.operators.gaps import ALERT_LIMITS, ALERT_METRICS, SERIES
from fleetscope.operators.ordered import time_bucket
from fleetscope.streaming.state import stream_lines

BUCKET_SECONDS = 3600
PIECE_SCHEMA = ("company_id long, zone_id long, display_id long, day date, bucket long, "
                + ", ".join(f"{m} long, {m}_first boolean, {m}_last boolean" for m in ALERT_METRICS))


def episode_pieces(raw_stream: DataFrame) -> DataFrame:
    """Streaming per-(display series, date, hour) pieces of run counts and edge flags."""
    over = sum((F.when(nan_to_null(source) > F.lit(limit), 1 << i).otherwise(0)
                for i, (source, limit) in enumerate(ALERT_LIMITS.values())), F.lit(0))
    lines = stream_lines(raw_stream, over.alias("over"))
    hours = lines.groupBy(*SERIES, F.to_date("ts").alias("day"), F.window("ts", f"{BUCKET_SECONDS} seconds").alias("hour")).agg(
        F.collect_set(F.struct("ts", "arquivo", "linha", "over")).alias("lines"))  # a copy of a line adds nothing
    flags = F.transform(F.array_sort("lines"), lambda x: x["over"])  # one bit per metric, in order of time and file
    found = F.transform(F.array(flags), lambda a: F.struct(
        F.get(a, F.lit(0)).alias("first"), F.element_at(a, -1).alias("last"),
        F.transform(a, lambda x, i: x.bitwiseAND(F.bitwise_not(F.coalesce(F.get(a, i - 1), F.lit(0))))).alias("begun")))[0]
    has = lambda bits, i: F.getbit(bits, F.lit(i)) == 1
    runs = lambda i: F.size(F.filter("found.begun", lambda bits: has(bits, i))).cast("long")
    pieces = hours.select(*SERIES, "day", time_bucket("hour.start", BUCKET_SECONDS).alias("bucket"), found.alias("found"))
    return pieces.select(*SERIES, "day", "bucket", *(c for i, m in enumerate(ALERT_METRICS) for c in (
        runs(i).alias(m), has("found.first", i).alias(f"{m}_first"), has("found.last", i).alias(f"{m}_last"))))


def stitch(pieces: DataFrame) -> DataFrame:
    """Per (company, zone, day, metric) episodes from the latest piece of each hour, with ``total``."""
    w = Window.partitionBy(*SERIES, "day").orderBy("bucket")
    joined = {m: F.coalesce(F.lag(f"{m}_last").over(w) & F.col(f"{m}_first"), F.lit(False)) for m in ALERT_METRICS}
    per_piece = pieces.select(*SERIES, "day", *[(F.col(m) - F.when(j, 1).otherwise(0)).alias(m)
                                               for m, j in joined.items()])
    z = per_piece.groupBy("company_id", "zone_id", "day").agg(*[F.sum(m).alias(m) for m in ALERT_METRICS])
    z = z.withColumn("total", sum((F.col(m) for m in ALERT_METRICS), F.lit(0)))
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("long").alias("episodes"))
                      for m in ALERT_METRICS + ["total"]])
    return z.select("company_id", "zone_id", "day", F.explode(pairs).alias("_m")).select(
        "company_id", "zone_id", "day", "_m.metric", "_m.episodes")
