"""Running downtime and outage totals per display as telemetry lines stream in.

Lines may arrive up to one day after their minute, so a late line can split a silence that looked like
an outage.  Copies of a line are dropped first by Spark's keyed de-duplication within the watermark.
State is kept per (company, zone, display, hour): the number of lines and one bit per minute that has any,
however often an agent reports, and a display's hours are spread over tasks.  Each update emits the hour's
piece: samples, the downtime and outages between its own minutes, and its first and last minute.
``stitch`` adds the silences between consecutive pieces when the table is read, which gives exactly the
batch totals once the input is drained.  An hour's state is dropped when the watermark passes its end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.operators.gaps import CADENCE_MINUTES, GAP_THRESHOLD_MINUTES, SERIES
from fleetscope.operators.ordered import time_bucket
from fleetscope.streaming.state import stream_lines

BUCKET_SECONDS = 3600
PIECE_SCHEMA = ("company_id long, zone_id long, display_id long, bucket long, samples long, downtime long, "
                "outages long, first_ts long, last_ts long")


def _lost(minutes: Column) -> Column:
    """The minutes lost in each outage between the given minutes, which are in order."""
    gaps = F.transform(minutes, lambda m, i: m - F.coalesce(F.get(minutes, i - 1), m))
    return F.transform(F.filter(gaps, lambda gap: gap > GAP_THRESHOLD_MINUTES), lambda gap: gap - CADENCE_MINUTES)


def downtime_pieces(raw_stream: DataFrame) -> DataFrame:
    """Streaming per-(display series, hour) pieces, emitted on update."""
    lines = stream_lines(raw_stream).dropDuplicatesWithinWatermark(["arquivo", "linha"])
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.minute("ts"))
    hours = lines.groupBy(*SERIES, F.window("ts", f"{BUCKET_SECONDS} seconds").alias("hour")).agg(
        F.count("*").alias("samples"), F.bit_or(bit).alias("bits"))
    minutes = F.filter(F.sequence(F.lit(0), F.lit(59)), lambda m: F.getbit("bits", m) == 1)
    found = F.transform(F.array(minutes), lambda m: F.struct(
        _lost(m).alias("lost"), F.get(m, F.lit(0)).alias("first"), F.element_at(m, -1).alias("last")))[0]
    start = F.unix_seconds("hour.start")
    at = lambda minute: (start + F.col(minute) * 60) * 1000
    return hours.select(*SERIES, time_bucket("hour.start", BUCKET_SECONDS).alias("bucket"), "samples", "hour", found.alias("found")).select(
        *SERIES, "bucket", "samples", F.aggregate("found.lost", F.lit(0).cast("long"), lambda a, x: a + x).alias("downtime"),
        F.size("found.lost").cast("long").alias("outages"), at("found.first").alias("first_ts"), at("found.last").alias("last_ts"))


def stitch(pieces: DataFrame) -> DataFrame:
    """Totals per series from the latest piece of each hour: the pieces' own figures plus the silence
    between each piece and the previous non-empty hour of the same series."""
    w = Window.partitionBy(*SERIES).orderBy("bucket")
    gap = ((F.col("first_ts") - F.lag("last_ts").over(w)) / F.lit(60_000)).cast("long")
    lost = F.when(gap > GAP_THRESHOLD_MINUTES, gap - CADENCE_MINUTES).otherwise(F.lit(0))
    return (pieces.withColumn("_edge", lost)
            .groupBy(*SERIES)
            .agg(F.sum("samples").alias("samples"), (F.sum("downtime") + F.sum("_edge")).alias("downtime"),
                 (F.sum("outages") + F.count_if(F.col("_edge") > 0)).alias("outages")))
