"""Merkle manifests against trees built in plain Python."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetscope.llm import manifest


def joined(*digests):
    return sha256("".join(digests).encode()).hexdigest()


def root_by_hand(nodes):
    while len(nodes) > 1:
        nodes = [joined(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def table(spark, ids):
    rows = [(i, g, f"text {i}", "own") for i, g in ids]
    return spark.createDataFrame(rows, "id long, lang string, text string, path string").repartition(3)


def digest(i):
    text = f"text {i}"
    return joined(f"{len(str(i))}:{i}{len(text)}:{text}-")


def proofs(rows, levels=12):
    return manifest.proofs(rows, manifest.row_digest(F.col("id"), F.col("text"), F.lit(None)), "lang", "id", levels)


@pytest.mark.parametrize("levels", [12, 1, 3])
def test_roots_and_proofs(spark, levels):
    groups = {None: [7], "": [-200, -64, -1, 0, 63, 64, 2**40], "Z": list(range(0, 4000, 37)), "a": [1, 2], "é": [3, 2**62, -2**62]}
    got = proofs(table(spark, [(i, g) for g, ids in groups.items() for i in ids]), levels).withColumns({
        "folded": manifest.folded(F.col("leaf")), "forged": manifest.folded(F.sha2("leaf", 256)), "digest": manifest.path_digest()}).collect()
    subroots = {g: root_by_hand([digest(i) for i in sorted(ids)]) for g, ids in groups.items()}
    root = root_by_hand([subroots[g] for g in groups])
    assert len(got) == sum(map(len, groups.values()))
    for r in got:
        assert r["leaf"] == digest(r["row"]["id"]) and r["subroot"] == subroots[r["row"]["lang"]]
        assert r["root"] == r["folded"] == root != r["forged"] and r["row"]["path"] == "own"
        assert r["digest"] == joined(*(s["left"] + s["right"] for s in r["path"]))


def test_blocks_reduce_like_the_whole_tree():
    nodes = [joined(str(i)) for i in range(4097)]
    order = np.random.default_rng(1).permutation(4096)
    paths, top = manifest.reduce_block(order, [nodes[i] for i in order], 4097)
    _, last = manifest.reduce_block(np.asarray([4096]), nodes[4096:], 4097)
    assert joined(top, last) == root_by_hand(nodes) and {len(p) for p in paths.to_pylist()} == {12}


def test_repeated_and_missing_ids_have_proofs_too(spark):
    rows = spark.createDataFrame([(1, "x", "a"), (1, "x", "a"), (1, "x", "b"), (1, "x", "c"), (None, "x", "d"), (2, "x", None), (5, None, None)], "id long, lang string, text string")
    got = proofs(rows).withColumn("folded", manifest.folded(F.col("leaf"))).collect()
    assert len(got) == 7 and all(r["folded"] == r["root"] for r in got) and len({r["root"] for r in got}) == 1
    leaf = {(r["row"]["id"], r["row"]["text"]): r["leaf"] for r in got}
    shared = joined(*sorted(leaf[1, t] for t in "abc"))
    assert got[0]["root"] == root_by_hand([leaf[5, None], root_by_hand([leaf[None, "d"], shared, leaf[2, None]])])


def test_row_digest_counts_bytes_and_marks_nulls(spark):
    got = spark.createDataFrame([(1, "é", None)], "a long, b string, c string").select(manifest.row_digest(F.col("a"), F.col("b"), F.col("c"))).first()[0]
    assert got == joined("1:12:é-")


def test_empty_table(spark):
    assert proofs(table(spark, [(1, "a")]).where("id > 1")).count() == 0
