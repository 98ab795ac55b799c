"""Monthly account of downtime against what a company's contracts allow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.operators.dimensions import DEFAULT_TARGET, contracts_on
from fleetscope.operators.gaps import gap_samples

DAY_MINUTES = 1440


def monthly_contract_statement(telemetry: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per company and month: downtime, the downtime that each date's contract allows, and whether it was exceeded.

    Allowed shares are summed as decimals, so a downtime that equals the allowance is never a breach."""
    months = (gap_samples(telemetry).groupBy("company_id", F.trunc("day", "month").alias("month"), "display_id")
              .agg(F.sum("downtime").alias("downtime")).groupBy("company_id", "month")
              .agg(F.count("*").alias("displays"), F.sum("downtime").alias("downtime")))
    dates = months.select("company_id", "month", F.explode(F.sequence("month", F.last_day("month"))).alias("day"))
    lost = F.lit(100) - F.coalesce("target", F.lit(DEFAULT_TARGET)).cast("decimal(18,10)")
    share = (dates.join(contracts_on(dates.select("company_id", "day"), contracts), ["company_id", "day"], "left")
             .groupBy("company_id", "month").agg(F.sum(lost).cast("double").alias("percent_days")))
    possible = F.col("displays") * F.dayofmonth(F.last_day("month")) * DAY_MINUTES
    return (months.join(share, ["company_id", "month"]).withColumns({
        "possible": possible, "allowed": F.col("percent_days") * F.col("displays") * DAY_MINUTES / 100,
        "availability": F.greatest(F.lit(0.0), (1 - F.col("downtime") / possible) * 100)})
        .select("company_id", "month", "displays", "downtime", "possible", "allowed", "availability",
                (F.col("downtime") > F.col("allowed")).alias("breached")))
