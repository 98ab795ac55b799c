"""Operators on documents against plain Python over the same rows."""

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetscope.llm import (
    byte_shards,
    language,
    line_frequency,
    near_duplicates,
    packing,
    queries,
    token_archive,
    water_filling,
)
from fleetscope.llm.storage import new_folder
from fleetscope.llm.text import word_count
from tests.llm.data import SCHEMA, documents, empty, rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.tokenizer_path())


def with_ids(tokenizer, end):
    return [(r[0], np.asarray([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, end], "<u4")) for r in rows()]


def test_archive_gives_back_every_document(spark, tokenizer):
    path = new_folder(spark, "archive")
    token_archive.write_archive(documents(spark), path, queries.tokenizer_path(), 2)
    places = token_archive.with_global_start(token_archive.read_archive(spark, path))
    assert "MapInArrow" not in places._jdf.queryExecution().executedPlan().toString()  # decoded once
    got = places.orderBy("doc_id").collect()
    start, expected = 0, []
    for doc_id, ids in with_ids(tokenizer, 2):
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert [tuple(r) for r in got] == expected


def test_packing_places_every_piece_without_gaps(spark, tokenizer):
    got = packing.pack(documents(spark), queries.tokenizer_path(), capacity=512).collect()
    pieces = [(d, k, at, len(ids[at:at + 512]), zlib.crc32(ids[at:at + 512].tobytes()))
              for d, ids in with_ids(tokenizer, 1) for k, at in enumerate(range(0, len(ids), 512))]
    assert sorted(tuple(r)[:5] for r in got) == sorted(pieces)
    sequences = defaultdict(list)
    for r in got:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for s in sequences.values():
        ends = np.cumsum([n for _, n in sorted(s)])
        assert ends[-1] <= 512 and [o for o, _ in sorted(s)] == [0, *ends[:-1]]
    assert len(sequences) <= 1.02 * sum(r["length"] for r in got) / 512 + 1


def shards_by_hand(sizes, n):
    total, before, out = sum(sizes), 0, []
    for s in sizes:
        out.append(min(n - 1, int((before + s / 2) * n / total)))
        before += s
    return out


def test_shards_are_contiguous_and_balanced(spark):
    docs = documents(spark).withColumn("bytes", F.octet_length(F.coalesce("text", F.lit(""))) + 1)
    got = byte_shards.shard_by_size(docs, ["doc_id"], "bytes", 4).orderBy("doc_id").collect()
    expected = shards_by_hand([len((r[1] or "").encode()) + 1 for r in rows()], 4)
    assert [r["shard"] for r in got] == expected
    seen = Counter()
    for r in got:
        assert r["slot"] == seen[r["shard"]]
        seen[r["shard"]] += 1


def test_mix_meets_targets(spark):
    docs = documents(spark).withColumn("size", word_count(F.col("text")))
    weights = water_filling.cyclic_weights(docs, (5.0, 2.0, 1.0))
    assert [tuple(r) for r in weights.orderBy(F.col("source").asc_nulls_last()).collect()] == [("s0", 5.0), ("s1", 2.0), ("s2", 1.0), (None, 5.0)]
    first, again = (sorted((r["doc_id"], r["size"], r["source"] or "", r["target"], r["copies"]) for r in water_filling.mixed(docs, weights).collect()) for _ in range(2))
    assert first == again and len(first) == len(rows())
    size, taken, target, largest = Counter(), Counter(), {}, Counter()
    for _, n, source, aim, copies in first:
        assert copies <= 2 or n == 0
        size[source] += n
        taken[source] += n * copies
        target[source] = aim
        largest[source] = max(largest[source], n)
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1
    for s in size:
        assert target[s] <= 2 * size[s] + 1e-6 and abs(taken[s] - target[s]) <= largest[s] / 2 + 1


def test_water_filling_by_hand(spark):
    sources = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 2.0), ("c", 100, 1.0), ("d", 0, 1.0), ("e", 50, 0.0)], "source string, source_size long, weight double")
    got = {r["source"]: r["target"] for r in water_filling.fill_targets(sources, 170.0, 2.0).collect()}
    assert got == {"a": 20.0, "b": 100.0, "c": 50.0, "d": 0.0, "e": 0.0}


def measures_by_hand(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures(spark):
    got = {r["doc_id"]: r for r in line_frequency.judge(documents(spark)).collect()}
    for doc_id, text, *_ in rows():
        r, m = got[doc_id], measures_by_hand(text)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == m
        assert r["base_failed"] == (m[0] < 50 or 100 * m[4] > 50 * m[0])


def test_frequent_lines_go_and_depleted_documents_with_them(spark):
    own = [" ".join(f"{'abcdefghi'[i]}w{k}" for k in range(60)) for i in range(9)]
    template = " ".join(f"menu{k}" for k in range(55))
    docs = [(i, f"{template}\n{own[i]}", "a") for i in range(8)] + [(8, f"{template}\nshort", "a"), (9, f"{template.upper()}\n{own[8]}", "b"), (10, own[8], None), (10, own[8], None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string")
    got = sorted((r["doc_id"], r["words_removed"], r["kept"]) for r in line_frequency.judge(frame, max_documents=5).collect())
    assert got == [(i, 55, True) for i in range(8)] + [(8, 55, False), (9, 0, True), (10, 0, True), (10, 0, True)]
    clean = {r["doc_id"]: r["text"] for r in line_frequency.clean(frame, max_documents=5).collect()}
    assert clean == {**{i: own[i] for i in range(8)}, 9: docs[9][1], 10: own[8]}


@pytest.mark.parametrize("n", [40, 400])
def test_frequent_lines_do_not_depend_on_the_size_of_the_host(spark, n):
    docs = [(i, "\n".join([f"{'abcdefghij'[i % 10]}{'abcdefghij'[i // 10 % 10]}{'abcdefghij'[i // 100]} own", *["often here"] * (i % 8 == 0), *["seldom here"] * (i % 40 == 0)]), None) for i in range(n)]
    got = line_frequency.judge(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()
    assert {r["doc_id"]: r["words_removed"] for r in got} == {i: 2 * (i % 8 == 0) for i in range(n)}


def groups_by_hand(texts, width, percent):
    upper = {c: c + 32 for c in range(65, 91)}
    sets = {}
    for i, t in texts:
        w = WORD.findall((t or "").translate(upper))
        sets[i] = {tuple(w[k:k + width]) for k in range(len(w) - width + 1)} if len(w) >= width else {tuple(w)} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return sorted((i, len(sets[i]), group[i]) for i in sets)


@pytest.mark.parametrize("width, percent, family", [(4, 85, 2_000_000), (5, 80, 900)])
def test_near_duplicates_lose_no_link(spark, width, percent, family):
    got = near_duplicates.near_duplicates(documents(spark), width, percent, family_shingles=family)
    assert sorted(map(tuple, got.collect())) == groups_by_hand([r[:2] for r in rows()], width, percent)


def test_languages_of_held_out_and_mixed_texts(spark):
    known = language.learn(documents(spark, seed=2, n=150))
    mixed = " ".join(r[1] for r in rows(seed=3)[:40] if r[2] == "de")[:600] + " " + " ".join(r[1] for r in rows(seed=3)[:40] if r[2] == "fr")[:400]
    texts = [*rows(seed=4), (-1, mixed, "de", *[None] * 5)]
    found = language.language_column(known, F.col("text")).alias("found")
    got = {r["doc_id"]: r["found"] for r in spark.createDataFrame(texts, SCHEMA).select("doc_id", found).collect()}
    assert all(got[r[0]]["lang"] == r[2] for r in texts[:60] if r[0] % 5)  # every fifth has an English passage
    assert set(got[-1]["languages"]) == {"de", "fr"} and 0.4 < got[-1]["score"] < 0.8
    for doc_id, text, *_ in texts:
        letters = any(c.isalpha() for c in text or "")
        assert (got[doc_id]["lang"] == "und") == (not letters) and 0 <= got[doc_id]["score"] <= 1


def test_empty_tables(spark):
    none = empty(spark)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert packing.pack(none, queries.tokenizer_path()).count() == 0
    assert line_frequency.judge(none).count() == 0
    assert byte_shards.shard_by_size(none, ["doc_id"], "n_chars", 4).count() == 0
    sized = none.withColumn("size", F.lit(1).cast("long"))
    assert water_filling.mixed(sized, water_filling.cyclic_weights(sized, (1.0,))).count() == 0
    assert none.select(language.language_column(language.learn(none), F.col("text"))).count() == 0
    path = new_folder(spark, "archive")
    token_archive.write_archive(none, path, queries.tokenizer_path(), 2)
    assert os.path.exists(path.removeprefix("file://")) and token_archive.read_archive(spark, path).count() == 0
