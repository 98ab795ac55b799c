"""Rolling periods anchored at each company's latest sample, and the metrics cut from them.

For ``d`` in 7, 14 and 30 days and a company's latest sample time ``t``: a sample is *current* when
``ts >= t - d days`` and *previous* when ``t - 2d days <= ts < t - d days``.  Gaps are computed over all
data before tagging.  Each (sample, period) pair gets at most one row; older samples get none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.rounding import round_binary_exact, round_half_even
from fleetscope.operators.gaps import gap_samples

PERIOD_DAYS = (7, 14, 30)
MINUTES_PER_DAY = 1440


def days_before(ts: Column | str, days: int) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return c - F.expr(f"INTERVAL {int(days)} DAYS")


def tag_periods(samples: DataFrame, days: Sequence[int] = PERIOD_DAYS) -> DataFrame:
    """Add ``days`` and ``side`` ('current' or 'previous'), one row per (sample, period) that holds it.

    ``samples`` are gap samples with their company's ``anchor``."""
    tags = F.array(*[
        F.struct(F.lit(d).alias("days"),
                 F.when(F.col("ts") >= days_before("anchor", d), F.lit("current"))
                  .when(F.col("ts") >= days_before("anchor", 2 * d), F.lit("previous")).alias("side"))
        for d in days])
    return (samples.withColumn("_tag", F.explode(tags))
                   .where(F.col("_tag.side").isNotNull())
                   .withColumns({"days": F.col("_tag.days"), "side": F.col("_tag.side")})
                   .drop("_tag"))


def sample_counts(samples: DataFrame) -> tuple[Column, Column]:
    """How many samples and outages a row stands for: its own, or those of a group with ``rows`` and ``outages``."""
    if "outages" in samples.columns:
        return F.col("rows"), F.col("outages")
    return F.lit(1), F.col("is_outage").cast("int")


def period_sums(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per (``keys``, days): downtime, rows and outages of the current and the previous period.

    Every sample is read once for all periods; only the sums are unfolded to a row per period.  ``samples`` may
    be grouped, if no group crosses the start of a period."""
    rows, outages = sample_counts(samples)

    def sums(d: int) -> Column:
        cur = F.col("ts") >= days_before("anchor", d)
        prev = (F.col("ts") >= days_before("anchor", 2 * d)) & ~cur
        fields = {"days": F.lit(d)}
        for side, inside in (("cur", cur), ("prev", prev)):
            fields[f"down_{side}"] = F.sum(F.when(inside, F.col("downtime")).otherwise(0))
            fields[f"rows_{side}"] = F.sum(F.when(inside, rows).otherwise(0))
            fields[f"out_{side}"] = F.sum(F.when(inside, outages).otherwise(0))
        return F.struct(*[c.alias(n) for n, c in fields.items()])

    wide = samples.groupBy(*keys).agg(F.array(*[sums(d) for d in PERIOD_DAYS]).alias("_p"))
    return wide.select(*keys, F.explode("_p").alias("_p")).select(*keys, "_p.*")


def calendar_availability(downtime: Column, displays: Column, days: Column | int) -> Column:
    """``max(0, (1 - downtime / (displays * days * 1440)) * 100)``, exact-binary 2 dp; 100 when empty."""
    d = F.lit(days) if isinstance(days, int) else days
    capacity = displays * d * F.lit(MINUTES_PER_DAY)
    value = F.greatest(F.lit(0.0), (F.lit(1.0) - downtime.cast("double") / capacity.cast("double")) * 100.0)
    # greatest() skips nulls, so the empty case is decided before dividing.
    return F.when(F.coalesce(capacity, F.lit(0)) == 0, F.lit(100.0)).otherwise(round_binary_exact(value, 2))


def period_split(telemetry: DataFrame) -> DataFrame:
    return (tag_periods(gap_samples(telemetry, anchor=True))
            .select("arquivo", "linha", F.col("days").cast("int").alias("days"), "company_id", "display_id",
                    "ts", "downtime", "side"))


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)


def period_totals(telemetry: DataFrame | None, samples: DataFrame | None = None) -> DataFrame:
    """Per (company_id, days): current and previous downtime, rows and outages, displays per side,
    and ``fleet_displays``, the displays that the company ever had.

    Every company with samples gets all three periods without a join: its latest sample is the anchor
    itself, so it is current in every period."""
    per_display = period_sums(samples if samples is not None else gap_samples(telemetry, anchor=True),
                              ["company_id", "display_id"])
    totals = (per_display.groupBy("company_id", "days")
              .agg(F.sum("down_cur").alias("downtime"), F.sum("down_prev").alias("downtime_previous"),
                   F.sum("rows_cur").alias("rows"), F.sum("rows_prev").alias("rows_previous"),
                   F.sum("out_cur").alias("outages"), F.sum("out_prev").alias("outages_previous"),
                   F.count_if(F.col("rows_cur") > 0).alias("displays"),
                   F.count_if(F.col("rows_prev") > 0).alias("displays_previous"),
                   F.count("*").alias("fleet_displays")))
    return totals.select("company_id", F.col("days").cast("int").alias("days"),
                         *[_zero(c) for c in ["downtime", "downtime_previous", "rows", "rows_previous", "outages",
                                              "outages_previous", "displays", "displays_previous", "fleet_displays"]])


def availability_calendar(telemetry: DataFrame | None, samples: DataFrame | None = None) -> DataFrame:
    t = period_totals(telemetry, samples)
    return t.select("company_id", "days", "downtime", "displays",
                    calendar_availability(F.col("downtime"), F.col("displays"), F.col("days")).alias("availability"))


def row_uptime(rows: Column, downtime: Column) -> Column:
    """``(rows - downtime) / rows * 100`` half-even at 2 dp (can be negative); 0 when there are no rows."""
    value = F.try_divide((rows - downtime).cast("double"), rows.cast("double")) * 100.0
    return F.coalesce(round_half_even(value, 2), F.lit(0.0))


def uptime_rows(telemetry: DataFrame | None, samples: DataFrame | None = None) -> DataFrame:
    t = period_totals(telemetry, samples)
    return t.select("company_id", "days", "rows", "downtime",
                    row_uptime(F.col("rows"), F.col("downtime")).alias("uptime"))


def downtime_period_comparison(telemetry: DataFrame | None, samples: DataFrame | None = None) -> DataFrame:
    t = period_totals(telemetry, samples)
    diff = F.col("downtime") - F.col("downtime_previous")
    return t.select("company_id", "days", F.col("downtime").alias("current"),
                    F.col("downtime_previous").alias("previous"), diff.alias("difference"),
                    F.greatest(F.lit(0), F.col("downtime") + diff).cast("long").alias("projection"))


def daily_totals(telemetry: DataFrame | None, samples: DataFrame | None = None) -> DataFrame:
    """Per (company_id, day) with samples: rows, downtime (booked on the closing sample's date),
    outages and distinct displays."""
    samples = samples if samples is not None else gap_samples(telemetry)
    rows, outages = sample_counts(samples)
    return (samples.groupBy("company_id", "day", "display_id")
            .agg(F.sum(rows).alias("rows"), F.sum("downtime").alias("downtime"), F.sum(outages).alias("outages"))
            .groupBy("company_id", "day")
            .agg(F.sum("rows").alias("rows"), F.sum("downtime").alias("downtime"),
                 F.sum("outages").alias("outages"), F.count("*").alias("displays")))


def availability_daily(telemetry: DataFrame | None, samples: DataFrame | None = None) -> DataFrame:
    t = daily_totals(telemetry, samples)
    return t.select("company_id", "day", "downtime", "displays",
                    calendar_availability(F.col("downtime"), F.col("displays"), 1).alias("availability"))


def uptime_rows_daily(telemetry: DataFrame | None, samples: DataFrame | None = None) -> DataFrame:
    t = daily_totals(telemetry, samples)
    return t.select("company_id", "day", "rows", "downtime",
                    row_uptime(F.col("rows"), F.col("downtime")).alias("uptime"))


def company_outage_projection(telemetry: DataFrame, steps: int = 4) -> DataFrame:
    """Four-step linear projection of each company's outages per date (dates with at least one), floored
    at zero: ``max(0, a + i * (a - b))`` from the last value ``a`` and the one before ``b``."""
    daily = (gap_samples(telemetry).where("is_outage").groupBy("company_id", "day")
             .agg(F.count("*").alias("outages")))
    last_two = (daily.groupBy("company_id")
                .agg(F.max_by(F.struct("day", "outages"), "day").alias("a"), F.count("*").alias("n")))
    before = (daily.join(last_two, "company_id").where(F.col("day") < F.col("a.day"))
              .groupBy("company_id").agg(F.max_by("outages", "day").alias("b")))
    base = last_two.join(before, "company_id").where(F.col("n") >= 2)
    a = F.col("a.outages")
    return (base.select("company_id", a.alias("a"), F.col("b"),
                        F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"))
            .select("company_id", F.col("step").cast("int").alias("step"),
                    F.greatest(F.lit(0), F.col("a") + F.col("step") * (F.col("a") - F.col("b"))).cast("long").alias("value")))
