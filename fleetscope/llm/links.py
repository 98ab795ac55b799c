"""Connected groups of linked documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.joins import join_spread
from fleetscope.llm.storage import written


def components(links: DataFrame) -> DataFrame:
    """Per node of ``links`` (a, b: long, not null): node and component, the smallest node it can reach.

    Alternates two steps until no link changes: every node links its larger neighbours to the smallest
    node it knows, then its smaller ones.  The number of rounds grows with the logarithm of the longest
    chain.  Only minima are formed per node, so a node with very many links does not burden one task.
    Nodes without links do not appear.
    """
    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()

    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = state(edges)
    while before[0]:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.min("u")).alias("m"))
        larger = join_spread(both.where("v > u"), least, ["u"], F.col("v")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = join_spread(larger, least, ["u"], F.col("v")).where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = written(smaller.union(least.select("u", F.col("m").alias("v"))).distinct(), "links")
        after = state(edges)
        if after == before:
            break
        before = after
    found = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return found.union(found.select("component", "component").distinct())
