"""Contiguous shards of near-equal byte size, cut at equal steps of the global running size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.running import running_totals


def shard_by_size(rows: DataFrame, order: Sequence[str], size: str, n_shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (place in the shard, from 0) to every row.

    Rows keep their ``order`` across shards.  A row belongs to the shard in whose share of the total
    size its midpoint lies, so a shard misses its target by at most one row's size at either end.
    Rows of null size count as 0; if all sizes are 0, everything is in shard 0.  Equal rows are placed
    one after the other.  An empty table gives an empty table.  ``rows`` may have any other columns,
    names such as ``shard`` included: those are replaced.  Pass the columns that place a row and its
    key, not long texts.
    """
    keep = [c for c in rows.columns if c not in ("shard", "slot")]
    ranked = running_totals(
        rows.select(F.struct(*keep).alias("_row"), *(F.col(c).alias(f"_key{i}") for i, c in enumerate(order)),
                    F.coalesce(F.col(size), F.lit(0)).cast("long").alias("_size"), F.lit(1).cast("long").alias("_one")),
        [*(f"_key{i}" for i in range(len(order))), "_size", "_row"], ["_size", "_one"])
    total = max(1, ranked.agg(F.sum("_size")).first()[0] or 0)
    middle = F.col("_size_before") + F.col("_size") / 2
    placed = ranked.withColumn("shard", F.least(F.floor(middle * n_shards / total), F.lit(n_shards - 1)).cast("int"))
    first = placed.groupBy("shard").agg(F.min("_one_before").alias("_first"))
    return placed.join(F.broadcast(first), "shard").select(  # a row per shard
        "_row.*", "shard", (F.col("_one_before") - F.col("_first")).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to its own folder ``shard=N``, its rows in slot order within a file."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
