"""A Merkle manifest: one digest that stands for a whole dataset, and a proof for each of its rows.

Every group of rows has a tree whose leaves are in order of id, and the roots of all groups form a last
tree.  A leaf's place is the rank of its id in the bitmap of the group's ids; no rows are sorted.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.running import running_totals
from fleetscope.llm.storage import written

#: A task reduces this many levels of a subtree at once, so up to 4096 nodes.
LEVELS = 12
_STEP = pa.struct([("left", pa.string()), ("right", pa.string())])


def row_digest(*values: Column) -> Column:
    """SHA-256, as hex, of values that are null (``-``) or byte count, colon and text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts)), 256)


def _ranked(rows: DataFrame) -> tuple[DataFrame, int]:
    """``rows`` (row, group, id, node) with tree (its group's number), slot (the id's rank) and total (the group's
    ids), and the number of groups.

    The bitmap is kept in words of 64 ids.  Words without an id are left out, so its size never exceeds
    that of the ids.  The running totals of their set bits are its directory.
    """
    at = F.coalesce("id", F.lit(-2**63))
    rows = rows.withColumns({"word": F.shiftright(at, 6), "bit": at.bitwiseAND(F.lit(63)).cast("int")})
    words = rows.groupBy("group", "word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).withColumn("ids", F.bit_count("bits").cast("long"))
    words = written(running_totals(words, ["group", "word"], ["ids"]), "bitmap")
    groups = words.groupBy("group").agg(F.min("ids_before").alias("first"), F.sum("ids").alias("total")).withColumn("one", F.lit(1))
    groups = written(running_totals(groups, ["group"], ["one"]), "groups")
    named = groups.select(F.col("group").alias("g"), F.col("one_before").alias("tree"), "first", "total")
    directory = words.join(named, F.col("group").eqNullSafe(F.col("g"))).select("g", F.col("word").alias("w"), "bits", "tree", "total", (F.col("ids_before") - F.col("first")).alias("before"))
    lower = F.bit_count(F.expr("bits & ~shiftleft(-1L, bit)"))  # ids of the same word before this one
    placed = rows.join(directory, F.col("group").eqNullSafe(F.col("g")) & (F.col("word") == F.col("w")))
    return placed.select("row", "tree", (F.col("before") + lower).alias("slot"), "total", "node"), groups.count()


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def reduce_block(slots: np.ndarray, nodes: list[str], total: int, levels: int = LEVELS) -> tuple[pa.Array, str]:
    """The path of each node through the lowest levels of its tree, and the node it ends at.

    ``slots`` are those of one block of 2**``levels``, all of them used, in any order.  Different nodes in one
    slot are joined in ascending order to the slot's node; their path has a step more.
    """
    start = int(slots[0]) >> levels << levels
    local = slots - start
    level: list = [None] * min(1 << levels, total - start)
    shared: dict[int, set[str]] = {}
    for i, node in zip(local.tolist(), nodes, strict=True):
        if level[i] is not None and level[i] != node:
            shared.setdefault(i, {level[i]}).add(node)
        level[i] = node
    for i, several in shared.items():
        level[i] = _hash("".join(sorted(several)))
    height = min(levels, (total - 1).bit_length())
    known, left, right = [""], np.zeros((len(slots), height + 1), np.int64), np.zeros((len(slots), height + 1), np.int64)
    used = np.ones((len(slots), height + 1), bool)
    used[:, 0] = False
    for k in range(len(slots) if shared else 0):
        if several := shared.get(int(local[k])):
            known += ["".join(sorted(x for x in several if x < nodes[k])), "".join(sorted(x for x in several if x > nodes[k]))]
            used[k, 0], left[k, 0], right[k, 0] = True, len(known) - 2, len(known) - 1
    for h in range(1, height + 1):
        own = local >> (h - 1)
        other = own ^ 1
        at = np.where(other < len(level), len(known) + other, 0)
        left[:, h], right[:, h] = np.where(other < own, at, 0), np.where(other > own, at, 0)
        known += level
        level = [_hash("".join(level[i:i + 2])) for i in range(0, len(level), 2)]
    texts = pa.array(known, pa.string())
    steps = pa.StructArray.from_arrays([texts.take(pa.array(x[used])) for x in (left, right)], fields=list(_STEP))
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(used.sum(axis=1))), pa.int32()), steps), level[0]


def _climb(nodes: DataFrame, levels: int) -> DataFrame:
    """``nodes`` (tree, slot, total, node and others) with path, the steps to the root of its tree, and root."""

    def block(table: pa.Table) -> pa.Table:
        paths, top = reduce_block(table["slot"].to_numpy(), table["node"].to_pylist(), table["total"][0].as_py(), levels)
        return table.append_column("path", paths).append_column("root", pa.array([top] * len(table), pa.string()))

    blocks = nodes.withColumn("block", F.shiftright("slot", levels))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in blocks.schema)
    done = written(blocks.groupBy("tree", "block").applyInArrow(block, f"{fields}, path array<struct<left:string,right:string>>, root string"), "tree")
    if (done.agg(F.max("total")).first()[0] or 0) <= 1 << levels:
        return done.drop("block")
    tops = done.groupBy("tree", "block").agg(F.first("root").alias("node"), F.first("total").alias("total"))
    upper = _climb(tops.select("tree", F.col("block").alias("slot"), F.shiftright(F.col("total") + ((1 << levels) - 1), levels).alias("total"), "node"), levels)
    upper = upper.select("tree", F.col("slot").alias("block"), F.col("path").alias("rest"), F.col("root").alias("top"))
    return done.join(upper, ["tree", "block"]).withColumns({"path": F.concat("path", "rest"), "root": F.col("top")}).drop("block", "rest", "top")


def proofs(rows: DataFrame, leaf: Column, group: str, id: str, levels: int = LEVELS) -> DataFrame:
    """Per row of ``rows``: the struct row, leaf, subroot (the group's root), root and path.

    ``path`` lists the steps from the leaf to the root; each puts the digests ``left`` and ``right`` around
    the one before and hashes them (see ``folded``).  Groups are in order of their value, null first, by bytes.
    Ids are whole numbers; null comes first.  Rows that share group and id have one slot: equal leaves are one,
    different ones are hashed together.  Such rows should be few, as one task holds them.  ``levels`` is how much of
    a tree one task reduces; it does not change the result.
    """
    keyed = rows.select(F.struct("*").alias("row"), F.col(group).alias("group"), F.col(id).cast("long").alias("id"), leaf.alias("node"))
    ranked, groups = _ranked(keyed)
    done = _climb(ranked, levels)
    tops = done.groupBy("tree").agg(F.first("root").alias("node"))
    last = _climb(tops.select(F.lit(0).cast("long").alias("tree"), F.col("tree").cast("long").alias("slot"), F.lit(groups).cast("long").alias("total"), "node"), levels)
    last = last.select(F.col("slot").alias("tree"), F.col("path").alias("rest"), F.col("root").alias("top"))
    return done.join(last, "tree").select("row", F.col("node").alias("leaf"), F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("path", "rest").alias("path"))


def folded(leaf: Column, path: str = "path") -> Column:
    """The root that a leaf and the steps of a path give.  It equals the manifest's root only for the true leaf."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def path_digest(path: str = "path") -> Column:
    """One digest for a whole path: SHA-256 of its digests from the leaf up, left before right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)
