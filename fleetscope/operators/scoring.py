"""Company scores per rolling period: operational health, SLA breach forecast, operational risk and the
report labels built on them.

Every score reads one small table of per-(company, period) facts: downtime, outages and calendar
availability of the current and previous periods, the company's all-time display count, the pooled
ticket repair times of the matching windows and the contract target.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.labels import hours_minutes
from fleetscope.functions.rounding import round_binary_exact, round_half_even
from fleetscope.operators.dimensions import valid_contracts
from fleetscope.operators.periods import MINUTES_PER_DAY, PERIOD_DAYS, calendar_availability, period_totals
from fleetscope.operators.tickets import with_repair

# Health bands: (lower bound, points) for availability; (upper bound, points) for the others.
AVAILABILITY_POINTS = ((99.0, 45), (97.0, 38), (95.0, 30), (90.0, 20))
AVAILABILITY_FLOOR_POINTS = 10
DOWNTIME_SHARE_POINTS = ((0.01, 25), (0.03, 18), (0.05, 10))
DOWNTIME_SHARE_FLOOR_POINTS = 5
MTTR_POINTS = ((35.0, 20), (60.0, 15), (120.0, 8))
MTTR_FLOOR_POINTS = 3
OUTAGE_POINTS = ((0, 10), (2, 7), (5, 4))
OUTAGE_FLOOR_POINTS = 1
HEALTH_STATUS = ((85, "saudável"), (70, "degradada"), (50, "crítica"))
HEALTH_FLOOR_STATUS = "colapso"


def _bands_at_least(x: Column, bands, floor) -> Column:
    out = None
    for bound, pts in bands:
        out = F.when(x >= bound, F.lit(pts)) if out is None else out.when(x >= bound, F.lit(pts))
    return out.otherwise(F.lit(floor))


def _bands_at_most(x: Column, bands, floor) -> Column:
    out = None
    for bound, pts in bands:
        out = F.when(x <= bound, F.lit(pts)) if out is None else out.when(x <= bound, F.lit(pts))
    return out.otherwise(F.lit(floor))


def health_points(availability: Column, share: Column, mttr: Column, outages: Column) -> Column:
    return (_bands_at_least(availability, AVAILABILITY_POINTS, AVAILABILITY_FLOOR_POINTS)
            + _bands_at_most(share, DOWNTIME_SHARE_POINTS, DOWNTIME_SHARE_FLOOR_POINTS)
            + _bands_at_most(mttr, MTTR_POINTS, MTTR_FLOOR_POINTS)
            + _bands_at_most(outages, OUTAGE_POINTS, OUTAGE_FLOOR_POINTS)).cast("int")


def health_status(score: Column) -> Column:
    out = None
    for bound, label in HEALTH_STATUS:
        out = F.when(score >= bound, F.lit(label)) if out is None else out.when(score >= bound, F.lit(label))
    return out.otherwise(F.lit(HEALTH_FLOOR_STATUS))


def window_mttr(tickets: DataFrame, now: dt.datetime, days: Sequence[int] = PERIOD_DAYS) -> DataFrame:
    """(days, mttr, mttr_previous): mean repair (half-even, 1 dp; 0 when none) of tickets resolved in
    ``[now - d, now]`` and in ``[now - 2d, now - d]``."""
    t = with_repair(tickets).where(F.col("repair").isNotNull())
    aggs = []
    for d in days:
        cur = (F.col("resolved") >= F.lit(now - dt.timedelta(days=d))) & (F.col("resolved") <= F.lit(now))
        prev = ((F.col("resolved") >= F.lit(now - dt.timedelta(days=2 * d)))
                & (F.col("resolved") <= F.lit(now - dt.timedelta(days=d))))
        aggs += [F.avg(F.when(cur, F.col("repair"))).alias(f"c{d}"), F.avg(F.when(prev, F.col("repair"))).alias(f"p{d}")]
    wide = t.agg(*aggs)

    def r(c: str) -> Column:
        return F.coalesce(round_half_even(F.col(c), 1), F.lit(0.0))

    rows = F.array(*[F.struct(F.lit(d).alias("days"), r(f"c{d}").alias("mttr"), r(f"p{d}").alias("mttr_previous"))
                     for d in days])
    return wide.select(F.explode(rows).alias("x")).select(F.col("x.days").cast("int").alias("days"), "x.mttr", "x.mttr_previous")


def company_period_facts(telemetry: DataFrame | None, tickets: DataFrame, contracts: DataFrame,
                         ticket_now: dt.datetime, contract_now: dt.datetime,
                         samples: DataFrame | None = None) -> DataFrame:
    """One row per (company_id, days) with everything the scores read; ``samples`` are gap samples
    computed once by the caller, when several results share them."""
    totals = period_totals(telemetry, samples)
    target = valid_contracts(contracts, contract_now).select("company_id", "c.target")
    facts = (totals.join(target, "company_id", "left")
             .join(window_mttr(tickets, ticket_now), "days", "left"))
    capacity = (F.col("fleet_displays") * F.col("days") * F.lit(MINUTES_PER_DAY)).cast("double")
    return facts.withColumns({
        "availability": calendar_availability(F.col("downtime"), F.col("displays"), F.col("days")),
        "availability_previous": calendar_availability(F.col("downtime_previous"), F.col("displays_previous"),
                                                       F.col("days")),
        "share": F.col("downtime") / capacity,
        "share_previous": F.col("downtime_previous") / capacity,
        "target": F.coalesce(F.col("target"), F.lit(95.0)),
        "mttr": F.coalesce("mttr", F.lit(0.0)),
        "mttr_previous": F.coalesce("mttr_previous", F.lit(0.0))})


def health_score(facts: DataFrame) -> DataFrame:
    cur = health_points(F.col("availability"), F.col("share"), F.col("mttr"), F.col("outages"))
    prev = health_points(F.col("availability_previous"), F.col("share_previous"), F.col("mttr_previous"),
                         F.col("outages_previous"))
    return (facts.select("company_id", "days", cur.alias("score"), prev.alias("score_previous"))
            .select("company_id", "days", "score", health_status(F.col("score")).alias("status"), "score_previous",
                    (F.col("score") - F.col("score_previous")).cast("int").alias("change")))


def with_breach(facts: DataFrame) -> DataFrame:
    """Adds ``days_to_breach``: days until the period's downtime budget runs out at the current burn
    rate (null with no downtime, 0 once exceeded), and ``margin`` over the target."""
    budget = (F.lit(1.0) - F.col("target") / 100.0) * F.col("fleet_displays") * F.col("days") * F.lit(MINUTES_PER_DAY)
    burn = F.col("downtime") / F.col("days")
    dtb = (F.when(burn == 0, F.lit(None)).when(F.col("downtime") >= budget, F.lit(0))
           .otherwise(F.floor((budget - F.col("downtime")) / burn))).cast("long")
    return facts.withColumns({"days_to_breach": dtb,
                              "margin": round_binary_exact(F.col("availability") - F.col("target"), 2)})


def sla_breach_forecast(facts: DataFrame) -> DataFrame:
    return with_breach(facts).select("company_id", "days", "days_to_breach", "margin")


def risk_level(score: Column, days_to_breach: Column) -> Column:
    base = F.when(score >= 70, F.lit("alto")).when(score >= 40, F.lit("médio")).otherwise(F.lit("baixo"))
    return (F.when(days_to_breach <= 3, F.lit("alto"))
             .when((days_to_breach <= 7) & (base == "baixo"), F.lit("médio"))
             .otherwise(base))


def risk_score(facts: DataFrame) -> Column:
    return (F.when(F.col("availability") < F.col("availability_previous"), 35).otherwise(0)
            + F.when(F.col("downtime") > F.col("downtime_previous"), 25).otherwise(0)
            + F.when(F.col("mttr") > F.col("mttr_previous"), 20).otherwise(0)
            + F.when(F.col("outages") >= 5, 20).otherwise(0)).cast("int")


def operational_risk(facts: DataFrame) -> DataFrame:
    f = with_breach(facts).withColumn("score", risk_score(facts))
    return f.select("company_id", "days", "score", risk_level(F.col("score"), F.col("days_to_breach")).alias("level"))


def kpi_labels(facts: DataFrame) -> DataFrame:
    """Report labels per (company_id, days): downtime and projection as ``{h}h {mm}min``, the change
    from the previous period with an arrow (hours floored before the sign is dropped, as published),
    availability against target, health change in points and the breach text."""
    f = with_breach(facts)
    health = health_score(facts).select("company_id", "days", "change")
    f = f.join(health, ["company_id", "days"])
    diff = F.col("downtime") - F.col("downtime_previous")
    projection = F.greatest(F.lit(0), F.col("downtime") + diff)
    below = F.col("margin") < 0
    return f.select(
        "company_id", "days",
        hours_minutes(F.col("downtime")).alias("downtime_label"),
        hours_minutes(projection).alias("projection_label"),
        F.concat(F.when(diff <= 0, F.lit("▼")).otherwise(F.lit("▲")), F.lit(" "),
                 F.abs(F.floor(diff / F.lit(60))).cast("string"), F.lit("h que no período anterior")).alias("downtime_change_label"),
        F.concat(F.when(below, F.lit("▼")).otherwise(F.lit("▲")), F.lit(" "), F.abs(F.col("margin")).cast("string"),
                 F.lit("% "), F.when(below, F.lit("abaixo")).otherwise(F.lit("acima")), F.lit(" da meta")).alias("target_label"),
        F.concat(F.when(F.col("change") >= 0, F.lit("+")).otherwise(F.lit("")), F.col("change").cast("string"),
                 F.lit(" pts vs "), F.col("days").cast("string"), F.lit(" dias atrás")).alias("health_change_label"),
        F.when(F.col("days_to_breach").isNull(), F.lit("Sem risco no período"))
         .otherwise(F.concat(F.lit("Em "), F.col("days_to_breach").cast("string"), F.lit(" dias no ritmo atual")))
         .alias("breach_label"))
