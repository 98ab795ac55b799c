"""Ticket metrics over windows ending at a reporting moment: flow, repair time, SLA compliance and zone
ranking, plus the all-time backlog.  Tickets carry no company, so they are pooled.

Windows run from ``now - d days`` to ``now``, both ends inclusive.  Repair time is ``resolved - created``
in fractional minutes (negative values from clock errors are kept), defined when both times are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.rounding import round_binary_exact, round_half_even
from fleetscope.sources.tickets import current_issues

WINDOW_DAYS = (7, 14, 30)
ALL_TIME = 0


def with_repair(tickets: DataFrame) -> DataFrame:
    micros = F.unix_micros("resolved") - F.unix_micros("created")
    return tickets.withColumn("repair", micros.cast("double") / F.lit(60_000_000.0))


def _in_window(c: Column, now: dt.datetime, days: int) -> Column:
    return (c >= F.lit(now - dt.timedelta(days=days))) & (c <= F.lit(now))


def _windows(now: dt.datetime, days: Sequence[int], all_time: bool) -> list[tuple[int, Column]]:
    """(days, condition on ``resolved``) for each window, and ``(0, true)`` for all time."""
    out = [(d, _in_window(F.col("resolved"), now, d)) for d in days]
    if all_time:
        out.append((ALL_TIME, F.lit(True)))
    return out


def _rows(wide: DataFrame, days: Sequence[int], fields: dict[str, str]) -> DataFrame:
    """One row per window from a one-row table with a ``<field>_<days>`` column per window."""
    rows = F.array(*[F.struct(F.lit(d).alias("days"), *[F.col(f"{c}_{d}").alias(c) for c in fields])
                     for d in days])
    return (wide.select(F.explode(rows).alias("r"))
            .select(F.col("r.days").cast("int").alias("days"),
                    *[F.col(f"r.{c}").cast(t).alias(c) for c, t in fields.items()]))


def ticket_flow(tickets: DataFrame, now: dt.datetime, days: Sequence[int] = WINDOW_DAYS) -> DataFrame:
    """Per window: tickets created in it (opened) and tickets resolved in it (closed)."""
    aggs = []
    for d in days:
        aggs += [F.count_if(_in_window(F.col("created"), now, d)).alias(f"opened_{d}"),
                 F.count_if(_in_window(F.col("resolved"), now, d)).alias(f"closed_{d}")]
    return _rows(tickets.agg(*aggs), days, {"opened": "long", "closed": "long"})


def ticket_mttr(tickets: DataFrame, now: dt.datetime, days: Sequence[int] = WINDOW_DAYS) -> DataFrame:
    """Mean, min and max repair time of tickets resolved in each window (half-even, 1 dp) and over all
    tickets (``days = 0``, exact binary, 2 dp); zeros when no ticket qualifies.  One global aggregate."""
    t = with_repair(tickets).where(F.col("repair").isNotNull())
    aggs = []
    for d, cond in _windows(now, days, all_time=True):
        r = F.when(cond, F.col("repair"))

        def rnd(c: Column, d: int = d) -> Column:
            v = round_binary_exact(c, 2) if d == ALL_TIME else round_half_even(c, 1)
            return F.coalesce(v, F.lit(0.0))

        aggs += [F.count(r).alias(f"resolved_count_{d}"), rnd(F.avg(r)).alias(f"mttr_mean_{d}"),
                 rnd(F.min(r)).alias(f"mttr_min_{d}"), rnd(F.max(r)).alias(f"mttr_max_{d}")]
    return _rows(t.agg(*aggs), list(days) + [ALL_TIME],
                 {"resolved_count": "long", "mttr_mean": "double", "mttr_min": "double", "mttr_max": "double"})


def sla_compliance(tickets: DataFrame, now: dt.datetime, limits: Sequence[int],
                   days: Sequence[int] = WINDOW_DAYS) -> DataFrame:
    """Per repair-time limit (``sla_minutes``) and window: share of the tickets resolved in the window whose
    repair met the limit (exact binary, 1 dp; 0 when there are none).  One pass for all limits."""
    t = with_repair(tickets).where(F.col("repair").isNotNull())

    def share(cond: Column, limit: int) -> Column:
        met = F.count_if(cond & (F.col("repair") <= F.lit(float(limit))))
        return F.coalesce(round_binary_exact(F.try_divide(met, F.count_if(cond)) * 100.0, 1), F.lit(0.0))

    rows = [F.struct(F.lit(int(limit)).alias("sla_minutes"), F.lit(d).alias("days"), share(cond, limit).alias("compliance"))
            for limit in limits for d, cond in _windows(now, days, all_time=False)]
    return t.agg(F.array(*rows).alias("r")).select(F.explode("r").alias("r")).select("r.*")


def ticket_sla_compliance(tickets: DataFrame, now: dt.datetime, sla_minutes: int = 45,
                          days: Sequence[int] = WINDOW_DAYS) -> DataFrame:
    return sla_compliance(tickets, now, [sla_minutes], days).select("days", "compliance")


def ticket_zone_ranking(tickets: DataFrame, now: dt.datetime, days: Sequence[int] = WINDOW_DAYS) -> DataFrame:
    """Zones with the lowest and highest mean repair time (half-even, 1 dp) per window and over all
    time; ties go to the lowest zone id; nulls when no ticket has a zone."""
    t = with_repair(tickets).where(F.col("repair").isNotNull() & F.col("zone_id").isNotNull())
    wins = _windows(now, days, all_time=True)
    per_zone = t.groupBy("zone_id").agg(*[round_half_even(F.avg(F.when(c, F.col("repair"))), 1).alias(f"m_{d}")
                                          for d, c in wins])
    aggs = []
    for d, _ in wins:
        m = F.col(f"m_{d}")
        zone = F.when(m.isNotNull(), F.struct(F.col("zone_id"), m.alias("m")))
        aggs += [F.min_by(zone, F.when(m.isNotNull(), F.struct(m, F.col("zone_id")))).alias(f"b_{d}"),
                 F.max_by(zone, F.when(m.isNotNull(), F.struct(m, -F.col("zone_id")))).alias(f"w_{d}")]
    wide = per_zone.agg(*aggs)
    wide = wide.select(*[c for d, _ in wins for c in (
        F.col(f"b_{d}.zone_id").alias(f"best_zone_id_{d}"), F.col(f"b_{d}.m").alias(f"best_mttr_{d}"),
        F.col(f"w_{d}.zone_id").alias(f"worst_zone_id_{d}"), F.col(f"w_{d}.m").alias(f"worst_mttr_{d}"))])
    return _rows(wide, [d for d, _ in wins], {"best_zone_id": "long", "best_mttr": "double",
                                               "worst_zone_id": "long", "worst_mttr": "double"})


def ticket_backlog(exports: DataFrame) -> DataFrame:
    """All-time open (no resolution text) and closed tickets, counted before any date parsing."""
    issues = current_issues(exports)
    is_open = F.col("resolutiondate").isNull() | (F.col("resolutiondate") == "")
    return issues.agg(F.count_if(is_open).alias("open"), F.count_if(~is_open).alias("closed"))
