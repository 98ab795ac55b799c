"""Mixing sources to target weights: capped water-filling and a seeded sample that meets the targets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.storage import written

#: Steps into which a source's random order is cut, so that no task orders a whole source.
STEPS_LOG2 = 12


def fill_targets(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``sources`` (source, source_size, weight): its share of ``total``.

    Shares follow the weights.  A source stops at ``max_epochs`` times its size; what it cannot take
    goes to the others by weight, again and again until no source is above its limit.  Each pass sums
    the table once and raises one common level, the size per unit of weight.  Sources with null or zero
    size or weight get 0.
    """
    limit = F.coalesce(F.col("source_size"), F.lit(0)) * F.lit(float(max_epochs))
    weight = F.coalesce(F.col("weight"), F.lit(0)).cast("double")
    level, reached = 0.0, -1
    while True:
        full = (weight * level >= limit) if reached >= 0 else F.lit(False)
        row = sources.agg(F.sum(F.when(full, limit)).alias("taken"), F.sum(F.when(~full, weight)).alias("open"),
                          F.count_if(full).alias("full")).first()
        if not row["open"] or row["full"] == reached:
            break
        level, reached = (total - (row["taken"] or 0.0)) / row["open"], row["full"]
    return sources.withColumn("target", F.when(weight > 0, F.least(limit, weight * level)).otherwise(0.0))


def _draw(key: Column, seed: int) -> Column:
    return F.xxhash64(key, F.lit(seed))


def sample_plan(docs: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Per source: ``whole`` copies of every document, and ``last``, the last draw that gets one more.

    ``docs`` has doc_id, source and size.  A source's documents are put in a seeded random order and one
    more copy goes to the first of them, until the rest of the target is met within half a document.
    The order is cut into steps; totals per step find the step in which the target is met, and only that
    step's documents are ordered one by one.
    """
    plan = targets.withColumn("whole", F.coalesce(
        F.floor(F.try_divide("target", "source_size") + F.lit(1e-9)), F.lit(0)).cast("int")).withColumn(
        "rest", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))
    draw = _draw(F.col("doc_id"), seed)
    drawn = docs.select("source", "size", draw.alias("draw"), F.shiftright(draw, 64 - STEPS_LOG2).alias("step"))
    before = lambda *order: Window.partitionBy("source").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    steps = drawn.groupBy("source", "step").agg(F.sum("size").alias("size"))
    steps = steps.withColumn("before", F.coalesce(F.sum("size").over(before("step")), F.lit(0)))
    p, s = plan.alias("p"), steps.alias("s")
    crossing = written(
        s.join(p, F.col("s.source").eqNullSafe(F.col("p.source")))
        .where((F.col("p.rest") > 0) & (F.col("s.before") <= F.col("p.rest")) & (F.col("s.before") + F.col("s.size") > F.col("p.rest")))
        .select("s.source", "s.step", "s.before", "p.rest"), "crossing")
    c, d = crossing.alias("c"), drawn.groupBy("source", "step", "draw").agg(F.sum("size").alias("size")).alias("d")
    inside = d.join(c, F.col("d.source").eqNullSafe(F.col("c.source")) & (F.col("d.step") == F.col("c.step"))).select(
        "c.source", "d.draw", "d.size", "c.before", "c.rest")
    inside = inside.withColumn("here", F.col("before") + F.coalesce(F.sum("size").over(before("draw")), F.lit(0)))
    # Where no document of the step fits, the one before its first draw is the last.
    last = inside.groupBy("source").agg(F.coalesce(
        F.max(F.when(F.col("here") + F.col("size") / 2 <= F.col("rest"), F.col("draw"))),
        F.min("draw") - 1).alias("last"))
    p, t = plan.alias("p"), last.alias("t")
    everything = F.when((F.col("p.rest") > 0) & (F.col("p.rest") >= F.col("p.source_size")), F.lit(2**63 - 1))
    return p.join(t, F.col("p.source").eqNullSafe(F.col("t.source")), "left").select(
        "p.*", F.coalesce(F.col("t.last"), everything, F.lit(-2**63)).alias("last"))


def mix_plan(sizes: DataFrame, weights: DataFrame, share: float, max_epochs: float, seed: int) -> DataFrame:
    """A row per source: source, source_size, weight, target and how its documents are drawn.

    ``sizes`` has doc_id, source and size (words or tokens, not null); ``weights`` has source and weight.
    """
    s, w = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).alias("s"), weights.alias("w")
    sources = written(s.join(w, F.col("s.source").eqNullSafe(F.col("w.source")), "left")
                      .select("s.*", F.coalesce(F.col("w.weight"), F.lit(0)).alias("weight")), "sources")
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    return written(sample_plan(sizes, fill_targets(sources, total, max_epochs), seed), "plan")


def mixed(docs: DataFrame, weights: DataFrame, share: float = 1.5, max_epochs: float = 2.0,
          seed: int = 17, sizes: DataFrame | None = None) -> DataFrame:
    """Add source_size, target and ``copies``, how often the mix takes a document, to ``docs``.

    ``docs`` has doc_id, source and size (words or tokens, not null) and may have more columns; with
    long ones such as texts, give doc_id, source and size in ``sizes`` instead.  ``weights`` has a row per
    source: source and weight; a source without a weight is not taken.  The mix holds ``share`` times all
    sizes, as far as the limits of ``max_epochs`` allow.

    Null is a source like any other.  Rows with equal doc_id are taken equally often.  Documents of size
    0 are taken as their draw says and add nothing.  An empty table gives an empty table.  Columns named
    source_size, target or copies are replaced.  A source may hold any share of the rows: totals are
    formed before the shuffle, and the table of sources is joined by the size it turns out to have.
    """
    plan = mix_plan(docs if sizes is None else sizes, weights, share, max_epochs, seed)
    keep = [c for c in docs.columns if c not in ("source_size", "target", "copies")]
    d, p = docs.select(*keep).alias("d"), plan.alias("p")
    more = (_draw(F.col("d.doc_id"), seed) <= F.col("p.last")).cast("int")
    return d.join(p, F.col("d.source").eqNullSafe(F.col("p.source"))).select(
        "d.*", "p.source_size", "p.target", (F.col("p.whole") + more).alias("copies"))


def repeated(docs: DataFrame, sizes: DataFrame, weights: DataFrame, **settings) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it."""
    rows = docs.select("doc_id", "source", F.struct("*").alias("row"))
    mix = mixed(rows, weights, sizes=sizes, **settings).where("copies > 0")
    return mix.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def cyclic_weights(docs: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """A weight per source: ``weights`` in turn over the sources by code point, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int"))
    return docs.select("source").distinct().select("source", turn.alias("weight"))
