"""Approximate nearest neighbours by windows on several Hilbert orderings."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.hilbert import Curves
from fleetscope.llm.running import running_totals
from fleetscope.llm.storage import written

#: Neighbouring vectors of one ordering that a task holds.
BLOCK = 4096
#: Queries that a task holds.
QUERIES = 16_384
#: Vectors and queries from which the curves and the windows' width are fitted.
SAMPLE, SAMPLE_QUERIES = 20_000, 400


def usable(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, embedding as doubles) whose vector is neither null nor zero nor holds anything but
    finite numbers, and has the most frequent length.  Of rows with equal vec_id the smallest vector stays."""
    v = vectors.where("vec_id is not null").select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    v = v.where(finite & F.exists("embedding", lambda x: x != 0)).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    v = written(v, "vectors")
    length = v.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return v.where(F.size("embedding") == (length["n"] if length else 0))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of a to all rows of b, up to rounding."""
    return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T


def window_share(sample: np.ndarray, curves: Curves, k: int, recall: float) -> float:
    """Share of an ordering that a window must reach to either side of a query, so that ``recall`` of the
    ``k`` nearest neighbours lie in the window of at least one curve.  Neighbours in a sample are
    farther away than in all rows, so the share is a careful one."""
    queries = np.arange(0, len(sample), max(1, len(sample) // SAMPLE_QUERIES))
    near = _distances(sample[queries], sample)
    near[np.arange(len(queries)), queries] = np.inf
    k = min(k, len(sample) - 1)
    near = np.argpartition(near, k - 1, axis=1)[:, :k]
    rank = curves.keys(sample).argsort(axis=1, kind="stable").argsort(axis=1)
    away = np.abs(rank[:, near] - rank[:, queries, None]).min(axis=0)
    return float(np.quantile(away, recall)) / len(sample)


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, n_curves: int = 4, recall: float = 0.97, seed: int = 5) -> DataFrame:
    """The ``k`` nearest other vectors found for every query: query_id, rank (from 1), vec_id, score.

    ``vectors`` has vec_id and embedding; other columns are not used.  ``is_query`` is a condition on
    vec_id.  Score is the Euclidean distance in double precision; ties go to the smaller vec_id.
    Vectors that ``usable`` leaves out take no part.  With ``k`` candidates or fewer all are returned.

    Equal vectors are searched as one, under their smallest vec_id, and each find then stands for the
    smallest ``k`` + 1 vec_ids that share it: no query needs more of them.
    """
    rows = usable(vectors)
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    copies = written(rows.withColumn("copy", copy).where(F.col("copy") <= k + 1), "copies")
    first = copies.where("copy = 1").select(F.col("vec_id").alias("first_id"), "embedding")
    asked = written(rows.where(is_query & F.col("vec_id").isNotNull()).join(first, "embedding").select(F.col("vec_id").alias("query_id"), "first_id"), "asked")
    distinct = first.join(asked.select("first_id").distinct().withColumn("asked", F.lit(True)), "first_id", "left").select(
        F.col("first_id").alias("vec_id"), "embedding", F.coalesce("asked", F.lit(False)).alias("asked"))
    found = _search(written(distinct, "distinct"), k, n_curves, recall, seed).unionByName(
        asked.select("first_id").distinct().select(F.col("first_id").alias("query_id"), F.col("first_id").alias("vec_id"), F.lit(0.0).alias("score")))
    shared = copies.join(first, "embedding").select(F.col("first_id").alias("vec_id"), F.col("vec_id").alias("copy_id"))
    rank = lambda key: F.row_number().over(Window.partitionBy(key).orderBy("score", "vec_id"))
    best = found.join(shared, "vec_id").select(F.col("query_id").alias("first_id"), F.col("copy_id").alias("vec_id"), "score").withColumn(
        "rank", rank("first_id")).where(F.col("rank") <= k + 1).drop("rank")
    return asked.join(best, "first_id").where("vec_id <> query_id").withColumn("rank", rank("query_id")).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(rows: DataFrame, k: int, n_curves: int, recall: float, seed: int) -> DataFrame:
    """The ``k`` nearest others found for every ``asked`` one of different vectors: query_id, vec_id, score.

    Every ordering is range-partitioned and cut into blocks.  A query goes to the blocks that its window
    touches, each block gives its nearest vectors by exact distance, and the finds of all blocks are
    merged.  The window's width comes from a sample: narrow for vectors with structure, and most of the
    table for pure noise, which has no order to use.
    """
    n = rows.count()
    answer = "query_id long, vec_id long, score double"
    if n < 2:
        return rows.sparkSession.createDataFrame([], answer)
    # The first rows by hash are a random sample, and the same one in every run.
    sample = np.asarray([r[0] for r in rows.orderBy(F.xxhash64("vec_id", F.lit(seed)), "vec_id").select("embedding").limit(SAMPLE).collect()])
    curves = Curves.fitted(sample, n_curves, seed)
    reach = min(n, max(BLOCK, math.ceil(window_share(sample, curves, k, recall) * n)))

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            keys = curves.keys(np.stack(b["embedding"]))
            yield pd.DataFrame({"curve": np.repeat(np.arange(n_curves, dtype=np.int32), len(b)), "place": keys.ravel(), "vec_id": np.tile(b["vec_id"], n_curves)})

    placed = running_totals(rows.mapInPandas(keyed, "curve int, place long, vec_id long").withColumn("one", F.lit(1).cast("long")),
                            ["curve", "place", "vec_id"], ["one"])
    ranked = written(placed.select("curve", "vec_id", (F.col("one_before") - F.col("curve") * n).alias("at")), "ranked")
    block = lambda at: F.floor(at / BLOCK).cast("int")
    parts = max(1, math.ceil(rows.where("asked").count() * min(1.0, (2 * reach + BLOCK) / n) / QUERIES))
    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    full = ranked.join(rows, "vec_id")
    blocks = full.select("curve", block(F.col("at")).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "vec_id", "embedding")
    touched = F.sequence(block(F.greatest(F.col("at") - reach, F.lit(0))), block(F.least(F.col("at") + reach, F.lit(n - 1))))
    queries = full.where("asked").select("curve", F.explode(touched).alias("block"), part.alias("part"), "vec_id", "embedding")

    def rerank(q: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(q) and len(b):
            ids, vectors = b["vec_id"].to_numpy(), np.stack(b["embedding"])
            order = np.argsort(ids)
            ids, vectors = ids[order], vectors[order]
            for at in range(0, len(q), 512):
                own, x = q["vec_id"].to_numpy()[at:at + 512], np.stack(q["embedding"][at:at + 512])
                near = _distances(x, vectors)
                near[own[:, None] == ids] = np.inf
                # Rounding may swap near ties, so all rows up to the k-th distance and a little more are measured exactly.
                limit = np.partition(near, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
                scale = 1e-9 * (1 + (x * x).sum(axis=1) + (vectors * vectors).sum(axis=1).max())
                for i, row in enumerate(near):
                    close = np.flatnonzero((row <= limit[i] + scale[i]) & np.isfinite(row))
                    exact = np.sqrt(((vectors[close] - x[i]) ** 2).sum(axis=1))
                    best = np.argsort(exact, kind="stable")[:k]
                    found.append(pd.DataFrame({"query_id": own[i], "vec_id": ids[close[best]], "score": exact[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    key = ["curve", "block", "part"]
    queries = queries.toDF(*queries.columns)  # columns of its own, as both sides come from one table
    found = queries.groupBy(key).cogroup(blocks.groupBy(key)).applyInPandas(rerank, answer)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).withColumn("rank", rank).where(
        F.col("rank") <= k).drop("rank")
