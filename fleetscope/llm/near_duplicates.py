"""N-gram Jaccard join: groups of documents whose sets of word shingles are similar."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm import signature_tree
from fleetscope.llm.joins import join_ids, join_spread
from fleetscope.llm.links import components
from fleetscope.llm.storage import written

#: Shingles whose sets one task compares; larger families of candidates are cut.
FAMILY_SHINGLES = 4_000_000
#: Bytes of text hashed at once.
CHUNK = 1 << 18
_rng = np.random.default_rng(7)
_BYTE = _rng.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_TURN = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Per text the sorted hashes of its distinct runs of ``width`` words.

    A-Z count as a-z; words end at ASCII white space.  A text of fewer words is one shingle, a text
    without words has none.
    """
    sets: list[np.ndarray] = []
    at = 0
    while at < len(texts):
        size, to = 0, at
        while to < len(texts) and (to == at or size + len(texts[to]) <= CHUNK):
            size += len(texts[to])
            to += 1
        part = texts[at:to]
        data = np.frombuffer(b" " + b" ".join(part).lower() + b" ", np.uint8)
        inside = (data != 32) & ((data < 9) | (data > 13))
        edge = np.diff(inside.astype(np.int8))
        first, end = np.flatnonzero(edge == 1) + 1, np.flatnonzero(edge == -1) + 1
        if len(first):
            place = np.arange(len(data)) - np.repeat(np.concatenate([[0], first]), np.diff(np.concatenate([[0], first, [len(data)]])))
            spread = _mix((place.astype(np.uint64) + np.uint64(1)) * _TURN) | np.uint64(1)
            word = _mix(np.add.reduceat(np.where(inside, _BYTE[data] * spread, np.uint64(0)), first) + (end - first).astype(np.uint64))
        else:
            word = np.empty(0, np.uint64)
        ends = np.cumsum([len(t) + 1 for t in part])
        borders = np.concatenate([[0], np.searchsorted(first, ends, "right")])
        run = word.copy()
        for k in range(1, width):
            run[:-k] = _mix(run[:-k] * _TURN) + word[k:]
        run = _mix(run).view(np.int64)
        for a, b in zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True):
            if b - a >= width:
                sets.append(np.unique(run[a:b - width + 1]))
            elif b > a:
                x = np.asarray([b - a], np.uint64)
                for k in range(a, b):
                    x = _mix(x * _TURN) + word[k]
                sets.append(_mix(x).view(np.int64))
            else:
                sets.append(np.empty(0, np.int64))
        at = to
    return sets


def _missing(n: int, percent: int) -> int:
    """How many shingles of a set of ``n`` a similar set may lack."""
    return n - -(-percent * n // 100)


def _extra(n: int) -> int:
    """Shingles that a set shows beyond the ``_missing`` + 1 that any partner must share one of.

    A partner shares that many more, so as many of the most common ones need not tie documents.
    """
    return max(n // 10, min(n // 3, 30))


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(x) for x in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int64), *arrays]))


def _parts(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Smaller batches, whose sets are in memory at once."""
    for batch in batches:
        yield from (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def _bytes(column: pa.Array) -> list[bytes]:
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def summaries(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: n, a 128-bit key of its set, its smallest shingles, and how many of those it has in
    common with any similar document."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            sets = shingle_sets(_bytes(batch["text"]), width)
            n = [len(s) for s in sets]
            low = [int(s.sum(dtype=np.int64)) for s in sets]
            high = [int(_mix(s.view(np.uint64)).sum(dtype=np.uint64).view(np.int64)) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(x, pa.int64()) for x in (n, low, high)),
                 _lists([s[: _missing(k, percent) + 1 + _extra(k)] for s, k in zip(sets, n, strict=True)]),
                 pa.array([1 + _extra(-(-percent * k // 100)) for k in n], pa.int64())],
                names=["doc_id", "n", "low", "high", "smallest", "common"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        summarise, "doc_id long, n long, low long, high long, smallest array<long>, common long")


def _in_several(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by shingle, those whose shingle another row has too."""
    held, matched = None, False  # the last row, which the next batch may match
    for batch in batches:
        shingle, doc = (batch[c].to_numpy() for c in ("shingle", "doc_id"))
        if not len(shingle):
            continue
        if held:
            shingle, doc = np.concatenate([held[0], shingle]), np.concatenate([held[1], doc])
        same = shingle[1:] == shingle[:-1]
        before, after = np.concatenate([[matched], same]), np.concatenate([same, [False]])
        keep = (before | after)[:-1]
        yield pa.record_batch({"shingle": shingle[:-1][keep], "doc_id": doc[:-1][keep]})
        held, matched = (shingle[-1:], doc[-1:]), bool(before[-1])
    if held and matched:
        yield pa.record_batch({"shingle": held[0], "doc_id": held[1]})


def candidate_families(summary: DataFrame) -> DataFrame:
    """Documents (doc_id, n, family) that may be similar to another; similar ones are in one family.

    Two similar documents have at least ``common`` of the shingles that they show in common.  So a
    document that shares fewer with all others has no partner.  Of the rest, each leaves out its
    ``common`` - 1 most frequent shingles, and the two still share one.  A passage that stands in many
    documents is among those left out, and does not tie them together.
    """
    shown = summary.where("n > 0").select(F.explode("smallest").alias("shingle"), "doc_id")
    shared = written(shown.repartition("shingle").sortWithinPartitions("shingle").mapInArrow(
        _in_several, "shingle long, doc_id long"), "shared")
    likely = shared.groupBy("doc_id").agg(F.count("*").alias("shared")).join(
        summary.select("doc_id", "n", "common"), "doc_id").where("shared >= common").select("doc_id", "n", "common")
    likely = written(likely, "likely")
    rows = written(join_ids(shared, likely.select("doc_id", "common"), "doc_id"), "shared")
    often = rows.groupBy("shingle").agg(F.count("*").alias("documents")).where("documents > 1")
    rarest = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("documents"), "shingle"))
    known = written(join_spread(rows, often, ["shingle"], F.col("doc_id")), "shared")
    ties = written(known.withColumn("place", rarest).where("place >= common").select("shingle", "doc_id"), "ties")
    first = ties.groupBy("shingle").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("other")).where("first < other")
    tied = join_spread(ties, first.drop("other"), ["shingle"], F.col("doc_id"))
    family = components(tied.select(F.col("doc_id").alias("a"), F.col("first").alias("b")).distinct())
    return likely.join(family, F.col("doc_id") == F.col("node")).select("doc_id", "n", F.col("component").alias("family"))


_SET = "family long, part long, doc_id long, known long, shingles array<long>"


def _link_task(percent: int):
    """Builds the signature tree of one task's sets and returns the links that its traversal finds."""
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        ids, known = rows["doc_id"].to_numpy(), rows["known"].to_numpy()
        lists = rows["shingles"].combine_chunks()
        lists = lists if isinstance(lists, pa.Array) else lists.chunk(0)
        ends, values = lists.offsets.to_numpy(), lists.values.to_numpy()
        found = signature_tree.link([values[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)], percent, known)
        a, b = np.asarray(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": ids[a], "b": ids[b]})
    return run


def similar_links(docs: DataFrame, families: DataFrame, width: int, percent: int,
                  family_shingles: int = FAMILY_SHINGLES) -> DataFrame:
    """Links (a, b) that connect every two documents of a family which a chain of similar pairs connects.

    A family is compared in one task if its sets are small enough.  Otherwise its documents are dealt
    to parts, and each part also gets the family's first document, which ties the parts of a large group
    of near copies together.  Only where a family is then still in several pieces are its parts compared
    two by two, leaving out pairs of documents already connected.
    """
    sizes = families.groupBy("family").agg(F.ceil(F.sum("n") / family_shingles).alias("parts"))
    dealt = written(join_spread(families, sizes, ["family"], F.col("doc_id")).withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), F.col("parts"))), "dealt")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            yield pa.RecordBatch.from_arrays([batch["family"], batch["part"], batch["doc_id"], batch["known"],
                                              _lists(shingle_sets(_bytes(batch["text"]), width))],
                                             names=[x.split()[0] for x in _SET.split(", ")])

    def compared(members: DataFrame) -> DataFrame:
        texts = join_ids(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), members, "doc_id")
        return texts.select("family", "part", "doc_id", "known", "text").mapInArrow(sets, _SET).groupBy(
            "family", "part").applyInArrow(_link_task(percent), "a long, b long")

    first = dealt.where("parts > 1 and doc_id = family").withColumn("own", F.col("part")).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).where("part <> own").drop("own")
    members = written(dealt.union(first.select(dealt.columns)).select(
        "doc_id", "family", "part", F.col("doc_id").alias("known")), "members")
    links = written(compared(members), "similar")
    large = written(dealt.where("parts > 1"), "large")
    if large.isEmpty():
        return links
    group = components(links)
    placed = large.join(group, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "family", "part", "parts", F.coalesce("component", "doc_id").alias("known"))
    broken = placed.groupBy("family").agg(F.min("known").alias("low"), F.max("known").alias("high")).where("low < high").select("family")
    # Part p meets part q in the task numbered by the smaller and the larger of the two.
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    pairs = join_spread(placed, broken, ["family"], F.col("doc_id")).withColumn("other", other).where("part <> other").select(
        "doc_id", "family", (F.least("part", "other") * F.col("parts") + F.greatest("part", "other")).alias("part"), "known")
    pairs = written(pairs, "pairs")
    return links if pairs.isEmpty() else links.union(written(compared(pairs), "similar"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, family_shingles: int = FAMILY_SHINGLES) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id that links lead to.

    Documents link when their sets of ``width``-word shingles have an intersection of at least
    ``percent`` hundredths of their union.  ``docs`` has doc_id (a whole number, not null) and text;
    other columns are not used.  Documents without words link with nothing.  Rows that repeat a doc_id
    are one document if their texts agree; otherwise their groups are joined.  An empty table gives an
    empty table.

    Equal sets are one class with one representative, so copies cost nothing further.  Representatives
    are split into families of possible partners, and a signature tree per family finds the links.
    """
    summary = written(summaries(docs, width, percent), "summaries")
    classes = written(summary.where("n > 0").groupBy("low", "high").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("rows")).where("rows > 1").drop("rows"), "classes")
    copies = written(join_spread(summary.where("n > 0").select("doc_id", "low", "high"), classes, ["low", "high"], F.col("doc_id"))
                     .where("doc_id <> first").select("doc_id", "first").distinct(), "copies")
    alone = join_ids(summary, copies.select("doc_id"), "doc_id", "left_anti").dropDuplicates(["doc_id"])
    families = written(candidate_families(alone), "families")
    links = similar_links(docs, families, width, percent, family_shingles)
    group = components(links.union(copies))
    return summary.select("doc_id", F.col("n").alias("n_shingles")).join(
        group, F.col("doc_id") == F.col("node"), "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
