"""Running totals over a whole table, without sending the table through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.storage import written


def running_totals(rows: DataFrame, order: Sequence[str], totals: Sequence[str]) -> DataFrame:
    """Add ``<name>_before`` for every column in ``totals``: its sum over all rows earlier in ``order``.

    Rows are partitioned by range and summed per partition.  The partition totals, one row each, give
    every partition its starting values, and a window adds the rest inside the partition.  The ranged
    rows are written first, so that a repeated task cannot see other partition borders.  Columns in
    ``totals`` must not be null.  ``rows`` should be narrow: it is shuffled twice.
    """
    ranged = written(rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "ranged")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_part").agg(*(F.sum(c).alias(c) for c in totals)).select(
        F.col("_part"), *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_start_{c}") for c in totals))
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.join(F.broadcast(starts), "_part")  # one row per partition
            .withColumns({f"{c}_before": F.col(f"_start_{c}") + F.coalesce(F.sum(c).over(within), F.lit(0))
                          for c in totals})
            .drop("_part", *(f"_start_{c}" for c in totals)))
