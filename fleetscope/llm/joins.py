"""Joins that stay even when one key holds a large share of the rows, or when one side turns out small."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.storage import written

#: Tasks over which the rows of one key are spread.
SALTS = 16
#: Ids that are sent to every executor with their columns, some 8 MB; more of them are shuffled.
BROADCAST_ROWS = 100_000
#: Bits of the largest filter of ids, 8 MB.
FILTER_BITS = 1 << 26


def join_spread(rows: DataFrame, few: DataFrame, keys: Sequence[str], spread: Column, how: str = "inner") -> DataFrame:
    """Join ``rows`` to ``few``, which has one row per combination of ``keys`` at most.

    Each row of ``few`` is repeated for ``SALTS`` tasks; a row of ``rows`` meets the one that the hash of
    ``spread`` chooses.  Keys are not null.  The planner does not see how often ``few`` is repeated, so it must
    not choose a broadcast, which would pass all of that through the driver.
    """
    repeated = few.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(SALTS)).cast("int"))
    return salted.join(repeated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def _id_filter(few: DataFrame, id: str, bits: int) -> DataFrame:
    """One bit per hash of an id, 2^15 in each row (block, words)."""
    at = F.pmod(F.xxhash64(F.col(id).cast("long")), F.lit(bits))
    own = few.select(at.alias("at")).select(F.shiftright("at", 6).alias("word"), F.call_function(
        "shiftleft", F.lit(1).cast("long"), (F.col("at") % 64).cast("int")).alias("bits"))
    every = own.union(few.sparkSession.range(bits >> 6).select("id", F.lit(0).cast("long")))
    words = every.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    return words.groupBy(F.shiftright("word", 9).alias("block")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("word", "bits"))), lambda x: x["bits"]).alias("words"))


def join_ids(rows: DataFrame, few: DataFrame, id: str, how: str = "inner") -> DataFrame:
    """Join wide ``rows`` to ``few``, a written table of ids and numbers; ``how`` is inner or left_anti.

    However many ids there are, the driver and each executor hold at most a filter of ``FILTER_BITS``.  Rows
    that it rules out are not shuffled; the others, few more than those with a partner, meet their ids.
    """
    n = few.count()
    if n <= BROADCAST_ROWS:
        return rows.join(F.broadcast(few), id, how)
    bits = min(FILTER_BITS, 1 << (64 * n).bit_length())
    known = F.broadcast(written(_id_filter(few, id, bits), "filter"))
    at = F.pmod(F.xxhash64(F.col(id).cast("long")), F.lit(bits))
    word = F.get("words", (F.shiftright(at, 6) % 512).cast("int"))
    maybe = (F.shiftright(at, 15) == F.col("block")) & (F.getbit(word, (at % 64).cast("int")) == 1)
    met = rows.join(known, maybe, "left_semi").join(few.hint("merge"), id, how)
    return met if how == "inner" else rows.join(known, maybe, "left_anti").select(met.columns).union(met)
