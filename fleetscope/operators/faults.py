"""Outages seen together: zones that go dark, displays that fall silent in pairs, and what surrounded an outage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.parse import nan_to_null
from fleetscope.operators.gaps import SERIES, gap_samples, outage_episodes
from fleetscope.sources.tickets import ticket_ingest

# The zone of the displays' wall-clock times.
DISPLAY_ZONE = "America/Sao_Paulo"
# Silent displays that make a blackout.
BLACKOUT_DISPLAYS = 2


def _days(start: str | Column, end: str | Column) -> Column:
    """One row per date that a period touches, so that overlapping periods meet in a join by date."""
    return F.explode(F.sequence(F.to_date(start), F.to_date(end)))


def zone_blackouts(telemetry: DataFrame) -> DataFrame:
    """Runs of minutes in which at least two displays of a zone are silent.

    Starts and ends of silences are first summed per zone and minute, so the window over a zone holds at
    most one row per minute of the calendar, however many displays the zone has."""
    zone = ["company_id", "zone_id"]
    silences = outage_episodes(telemetry).select(
        *zone, "display_id", (F.col("last_seen") + F.expr("INTERVAL 1 MINUTE")).alias("start"), F.col("back_at").alias("end"))
    change = F.explode(F.array(F.struct(F.col("start").alias("minute"), F.lit(1).alias("change")),
                               F.struct(F.col("end").alias("minute"), F.lit(-1).alias("change"))))
    changes = silences.select(*zone, change.alias("c")).groupBy(*zone, F.col("c.minute").alias("minute")).agg(
        F.sum("c.change").alias("change"))
    w = Window.partitionBy(*zone).orderBy("minute")
    dark = F.col("silent") >= BLACKOUT_DISPLAYS
    levels = changes.withColumns({"silent": F.sum("change").over(w), "until": F.lead("minute").over(w)})
    begins = dark & (F.coalesce(F.lag("silent").over(w), F.lit(0)) < BLACKOUT_DISPLAYS)
    runs = (levels.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(w)).where(dark)
            .groupBy(*zone, "run").agg(F.min("minute").alias("started_at"), F.max("until").alias("ended_at"),
                                       F.max("silent").alias("displays_at_once")))
    last_minute = F.expr("ended_at - INTERVAL 1 MINUTE")
    by_day = runs.withColumn("day", _days("started_at", last_minute))
    silent = silences.select(*zone, "display_id", "start", "end", _days("start", F.expr("end - INTERVAL 1 MINUTE")).alias("day"))
    blackout = [*zone, "started_at", "ended_at", "displays_at_once"]
    return (by_day.join(silent, [*zone, "day"]).where("start < ended_at and end > started_at")
            .groupBy(*blackout, "display_id").agg(F.lit(1).alias("one"))
            .groupBy(*blackout).agg(F.count("*").alias("displays"))
            .select(*zone, "started_at", F.expr("(unix_seconds(ended_at) - unix_seconds(started_at)) div 60").alias("minutes"),
                    "displays", "displays_at_once"))


def _open_before(outages: DataFrame, tickets: DataFrame) -> DataFrame:
    """``outages`` with ``earlier``: tickets of the zone created before ``since`` and not resolved before it.

    A running balance of created and resolved tickets, per zone and date, on top of the balance that the
    zone's earlier dates leave.  A ticket resolved before it was created is never open."""
    sane = tickets.where("resolved is null or resolved >= created")
    marks = sane.select("zone_id", F.col("created").alias("since"), F.lit(1).alias("change")).union(
        sane.where("resolved is not null").select("zone_id", "resolved", F.lit(-1)))
    rows = outages.withColumn("change", F.lit(0)).unionByName(marks, allowMissingColumns=True).withColumn("day", F.to_date("since"))
    earlier_days = Window.partitionBy("zone_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    start = rows.groupBy("zone_id", "day").agg(F.sum("change").alias("n")).select(
        "zone_id", "day", F.coalesce(F.sum("n").over(earlier_days), F.lit(0)).alias("start"))
    # At the same instant an outage comes before the tickets, which are then not earlier.
    so_far = Window.partitionBy("zone_id", "day").orderBy("since", F.col("change") != 0).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("so_far", F.sum("change").over(so_far)).where("change = 0").join(start, ["zone_id", "day"])
            .withColumn("earlier", F.col("start") + F.col("so_far")).drop("change", "day", "start", "so_far"))


def outage_tickets(telemetry: DataFrame, exports: DataFrame) -> DataFrame:
    """Every outage with the tickets raised for its zone while it lasted, and those open at some time of it."""
    instant = lambda c: F.to_utc_timestamp(c, DISPLAY_ZONE)
    outages = outage_episodes(telemetry).drop("downtime").withColumns({"since": instant("last_seen"), "until": instant("back_at")})
    tickets = ticket_ingest(exports).where("zone_id is not null and created is not null")
    columns = ["arquivo", "linha", "company_id", "zone_id", "display_id", "last_seen", "back_at"]
    during = (outages.select("arquivo", "linha", "zone_id", "since", "until", _days("since", "until").alias("day"))
              .join(tickets.withColumn("day", F.to_date("created")), ["zone_id", "day"])
              .where("created between since and until").groupBy("arquivo", "linha")
              .agg(F.count("*").alias("raised"), F.count_if(F.expr("resolved is null or resolved >= since")).alias("unresolved"),
                   F.min_by("ticket", F.struct("created", "ticket")).alias("first_ticket")))
    none = lambda c: F.coalesce(c, F.lit(0))
    return _open_before(outages, tickets).join(during, ["arquivo", "linha"], "left").select(
        *columns, none("raised").alias("raised"), (F.col("earlier") + none("unresolved")).alias("open"), "first_ticket")


def _with_silence(outages: DataFrame, last_seen: str, back_at: str) -> DataFrame:
    """``outages`` with the first silent minute (``start``) and the minute of the return (``end``), as numbers."""
    minute = lambda c: F.floor(F.unix_seconds(c) / 60)
    return outages.withColumns({"start": minute(last_seen) + 1, "end": minute(back_at)})


def _meetings(silences: DataFrame, place: list[str]) -> DataFrame:
    """Pairs of silences of different displays at one ``place`` that share a minute; the other's columns are
    ``other_id``, ``other_start`` and ``other_end``.

    Silences meet by the hour, so a long history at one place is spread over many tasks, and a pair counts in the
    hour in which it begins to overlap."""
    by_hour = silences.withColumn("hour", F.explode(F.expr("sequence(start div 60, (end - 1) div 60)")))
    others = by_hour.select(*place, "hour", F.col("display_id").alias("other_id"), F.col("start").alias("other_start"), F.col("end").alias("other_end"))
    return by_hour.join(others, [*place, "hour"]).where(
        "display_id != other_id and start < other_end and other_start < end and hour = greatest(start, other_start) div 60")


def shared_fault_pairs(telemetry: DataFrame) -> DataFrame:
    """Pairs of a company's displays that are silent in the same minutes, in whatever zones they stand.

    A display that moved can be silent in two zones at once; its silences that overlap or touch are joined first,
    so every meeting of two silences is one occasion."""
    display = ["company_id", "display_id"]
    w = Window.partitionBy(*display).orderBy("start", "end")
    before = F.max("end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    runs = (_with_silence(outage_episodes(telemetry), "last_seen", "back_at").select(*display, "start", "end")
            .withColumn("begins", F.coalesce(F.col("start") > before, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("begins").over(w))
            .groupBy(*display, "run").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("run"))
    silent = runs.groupBy(*display).agg(F.sum(F.col("end") - F.col("start")).alias("minutes"))
    of = lambda side: silent.select("company_id", F.col("display_id").alias(f"display_{side}"), F.col("minutes").alias(f"minutes_{side}"))
    pairs = (_meetings(runs, ["company_id"]).where("display_id < other_id")
             .groupBy("company_id", F.col("display_id").alias("display_a"), F.col("other_id").alias("display_b"))
             .agg(F.sum(F.expr("least(end, other_end) - greatest(start, other_start)")).alias("minutes_both"), F.count("*").alias("occasions")))
    return (pairs.join(of("a"), ["company_id", "display_a"]).join(of("b"), ["company_id", "display_b"])
            .withColumn("minutes_either", F.expr("minutes_a + minutes_b - minutes_both"))
            .select("company_id", "display_a", "display_b", "minutes_both", "minutes_either",
                    (F.col("minutes_both") / F.col("minutes_either")).alias("overlap"), "occasions"))


def outage_evidence(telemetry: DataFrame) -> DataFrame:
    """Every outage with the signs that tell its cause: a reboot, a lost packet or heat just before it, and how many
    displays of the zone were silent at some time of it.  A sign is null where its readings are missing."""
    readings = ["boot_time", "latencia", "temperatura_atual", "temperatura_alta"]
    before = lambda c: nan_to_null(f"prev_{c}")
    outages = gap_samples(telemetry, carry=readings, extra=readings).where("is_outage").select(
        "arquivo", "linha", *SERIES, F.col("prev_ts").alias("last_seen"), F.col("ts").alias("back_at"),
        (F.col("boot_time") != F.col("prev_boot_time")).alias("rebooted"), (before("latencia") == -1).alias("packet_lost"),
        (before("temperatura_atual") >= before("temperatura_alta")).alias("overheated"))
    silences = _with_silence(outages, "last_seen", "back_at").select("arquivo", "linha", *SERIES, "start", "end")
    neighbours = (_meetings(silences, ["company_id", "zone_id"]).select("arquivo", "linha", "other_id").distinct()
                  .groupBy("arquivo", "linha").agg(F.count("*").alias("n")))
    return (outages.join(neighbours, ["arquivo", "linha"], "left")
            .withColumn("silent_neighbours", F.coalesce("n", F.lit(0))).drop("n"))
