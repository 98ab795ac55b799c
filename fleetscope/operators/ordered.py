"""Previous-row values over ordered series, split into time buckets so that no series lands in one task.

A display's samples form a time series; most operators need the previous sample's values (``lag``).  A
plain ``Window.partitionBy(display)`` sends a whole series to one task, and one misconfigured display can
hold a large share of all rows.  Here the window runs per (series, time bucket).  Each bucket's first row
takes its predecessor from a small per-bucket summary: the last row of the nearest earlier non-empty
bucket of the same series.  The summary is a partial aggregation, so one row per bucket and task moves for
it, and the join back is on the window's own partitioning: the rows themselves are shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of the time buckets that split one series across tasks.
DEFAULT_BUCKET_SECONDS = 3600


def time_bucket(ts: Column | str, seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_seconds(c) / F.lit(seconds)).cast("long")


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
                  bucket: str, prefix: str = "prev_", summary_of: DataFrame | None = None,
                  latest: tuple[str, str] | None = None) -> DataFrame:
    """Add ``prefix + v`` holding ``v`` of the preceding row of the same ``keys`` series in ``order``.

    ``bucket`` names a column that never decreases along ``order`` within a series (a time bucket of the
    first order column).  ``keys`` must be non-null.  ``summary_of`` may give the same rows with copies,
    where removing those needs a shuffle that the summary can do without.  ``latest`` is a key and one of
    the values: ``anchor`` then holds the greatest such value of all rows with that key.  It travels with
    the summary, so a key with very many rows does not gather them.
    """
    keys, values = list(keys), list(values)
    w = Window.partitionBy(*keys, bucket).orderBy(*[F.col(c) for c in order])
    out = df.withColumns({"_pos": F.row_number().over(w), **{prefix + v: F.lag(v).over(w) for v in values}})
    last = ((df if summary_of is None else summary_of).groupBy(*keys, bucket)
            .agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_last")))
    carry = last.withColumn("_carry", F.lag("_last").over(Window.partitionBy(*keys).orderBy(bucket)))
    if latest:
        key, value = latest
        carry = carry.join(last.groupBy(key).agg(F.max(f"_last.{value}").alias("anchor")), key)
    out = out.join(carry.drop("_last"), [*keys, bucket], "left")
    first = F.col("_pos") == 1
    out = out.withColumns({prefix + v: F.when(first, F.col("_carry")[v]).otherwise(F.col(prefix + v))
                           for v in values})
    return out.drop("_pos", "_carry")
